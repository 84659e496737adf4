"""Address fields from a reverse-geocoder style key/value map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys tried in order for each output field; the first present, non-empty
# value wins.
ADDRESS_FALLBACK = {
    "prefecture": ["state", "province", "region"],
    "city": ["city", "town", "village", "municipality", "county"],
    "street": ["road", "neighbourhood", "suburb"],
}
POSTCODE_KEY = "postcode"


def _value(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def first_present(m: Column, keys: list[str]) -> Column:
    """First value among ``keys`` that is present, not NULL and not empty."""
    return F.coalesce(*[F.nullif(_value(m, k), F.lit("")) for k in keys])


def address_fields(m: Column) -> list[Column]:
    """``[prefecture, city, street, pincode]`` columns from the map ``m``.

    The postcode is taken as given (an empty string stays empty).
    """
    return [first_present(m, keys).alias(name) for name, keys in ADDRESS_FALLBACK.items()] + [
        _value(m, POSTCODE_KEY).alias("pincode")]
