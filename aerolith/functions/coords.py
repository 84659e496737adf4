"""Parse free-text station geolocations into (lat, lon).

Parsing runs in stages (``clean_geolocation``, ``coordinate_tokens``,
``coordinate_pair``, ``orient``), each stage's result bound once, so no
regular expression runs more than once per row and the expression stays
small even where the optimizer inlines it into a pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Full-width digits, point, comma and minus, and their ASCII forms.
FULL_WIDTH = "０１２３４５６７８９．，－"
ASCII_FORM = "0123456789.,-"

# Optional '(' then two comma-separated tokens of digits, '.' and '-' at the
# start of the text; anything after them is ignored.
_PAIR = r"(?U)^\(?\s*([-0-9.]+)\s*,\s*([-0-9.]+)"


# White space removed from both ends of text fields: ASCII white space, the
# Unicode space separators, line and paragraph separators, and the
# ideographic space used in Japanese text.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003"
               "\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip_unicode(text: Column) -> Column:
    """Drop leading and trailing white space, Unicode spaces included."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_geolocation(text: Column) -> Column:
    """ASCII digits and marks, outer white space removed."""
    return strip_unicode(F.translate(text, FULL_WIDTH, ASCII_FORM))


def coordinate_tokens(clean: Column) -> Column:
    """The two leading number tokens as an array of text (NULL when absent)."""
    return F.when(F.regexp_like(clean, F.lit(_PAIR)),
                  F.array(F.regexp_extract(clean, _PAIR, 1), F.regexp_extract(clean, _PAIR, 2)))


def coordinate_pair(tokens: Column) -> Column:
    """``struct(a, b)`` from the tokens; both NULL unless both are numbers."""
    a, b = tokens.getItem(0).try_cast("double"), tokens.getItem(1).try_cast("double")
    ok = a.isNotNull() & b.isNotNull()
    return F.struct(F.when(ok, a).alias("a"), F.when(ok, b).alias("b"))


def orient(a: Column, b: Column) -> Column:
    """``struct(lat, lon)``: read as (lon, lat) only when |a| > 90 and |b| <= 90."""
    swap = (F.abs(a) > 90) & (F.abs(b) <= 90)
    return F.struct(F.when(swap, b).otherwise(a).alias("lat"),
                    F.when(swap, a).otherwise(b).alias("lon"))


def let(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` bound once (a lambda over a one-element
    array), so repeated references do not copy the expression. Meant for
    small dimension tables: lambda bodies are evaluated without code
    generation."""
    return F.transform(F.array(value), body).getItem(0)


def parse_geolocation(text: Column) -> Column:
    """``struct(lat, lon)`` from geolocation text; two NULLs when unreadable."""
    tokens = let(clean_geolocation(text), coordinate_tokens)
    pair = let(tokens, coordinate_pair)
    return let(pair, lambda p: orient(p["a"], p["b"]))


def with_lat_lon(df: DataFrame, text: str = "geolocation") -> DataFrame:
    """Add ``lat`` and ``lon`` parsed from the ``text`` column."""
    return df.withColumn("_geo", parse_geolocation(F.col(text))).withColumns(
        {"lat": F.col("_geo.lat"), "lon": F.col("_geo.lon")}).drop("_geo")
