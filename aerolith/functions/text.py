"""Typing of raw CSV text fields.

Acceptance is one regular expression per field, and parsing references the
raw text as few times as possible: a quarantine filter on these columns is
pushed down and inlined by the optimizer, so the expressions must stay small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolith.functions.coords import strip_unicode

# Accepted measure text once trimmed: empty, '-' or '#' (missing), NaN in
# any case, or a plain decimal with optional sign, point and exponent. Anything else (comma decimals, full-width digits, trailing
# flags) is unreadable.
MEASURE_TEXT = r"^(|-|#|(?i:nan)|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"
MISSING_MARKS = ["", "-", "#"]
_MEASURE_BODY = MEASURE_TEXT[1:-1]
FIELD_SEP = "\u0001"

# Accepted time layouts: yyyy-MM-dd HH:mm[:ss] (space or 'T'),
# yyyy/MM/dd HH:mm[:ss] and yyyyMMddHH.
TIME_TEXT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?"
             r"|[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?"
             r"|[0-9]{10})$")


def clean_id(text: Column) -> Column:
    """Trimmed id; empty becomes NULL. Leading zeros are never restored."""
    return F.nullif(strip_unicode(text), F.lit(""))


def measure_bad(text: Column) -> Column:
    """True when the text is present but, once trimmed, not an accepted measure."""
    return F.coalesce(~F.regexp_like(strip_unicode(text), F.lit(MEASURE_TEXT)), F.lit(False))


def any_measure_bad(texts: list[Column]) -> Column:
    """True when any of the texts is unreadable, tested with one pattern over
    the trimmed texts joined by a separator (cheap enough for a filter)."""
    joined = F.concat_ws(FIELD_SEP, *[F.coalesce(strip_unicode(t), F.lit("")) for t in texts])
    pattern = "^" + _MEASURE_BODY + "(" + FIELD_SEP + _MEASURE_BODY + "){" + str(len(texts) - 1) + "}$"
    return ~F.regexp_like(joined, F.lit(pattern))


def measure_value(text: Column) -> Column:
    """The measure as a double: NULL when missing or unreadable, NaN for 'nan'.

    Only text that passed the acceptance pattern is cast, so no cast fails.
    """
    t = strip_unicode(text)
    return (F.when(t.isNull() | t.isin(*MISSING_MARKS) | measure_bad(text),
                   F.lit(None).cast("double"))
            .when(F.lower(t) == "nan", F.lit(float("nan")))
            .otherwise(t.try_cast("double")))


def _canonical_time(t: Column) -> Column:
    # Any accepted layout as "yyyy-MM-dd HH:mm[:ss]" (fixed positions).
    compact = F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2), F.lit("-"),
                       F.substring(t, 7, 2), F.lit(" "), F.substring(t, 9, 2), F.lit(":00"))
    return F.when(F.length(t) == 10, compact).otherwise(F.translate(t, "/T", "- "))


def obsdate_value(text: Column) -> Column:
    """Observation time from text; NULL when empty or unreadable.

    Hour 24:00 (minutes and seconds zero) is midnight of the next day.
    Impossible dates or times are unreadable.
    """
    t = strip_unicode(text)
    n = _canonical_time(t)
    y, mo, d, h, mi = (F.substring(n, pos, size).cast("int")
                       for pos, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2)))
    s = F.coalesce(F.nullif(F.substring(n, 18, 2), F.lit("")).cast("int"), F.lit(0))
    at_24 = (h == 24) & (mi == 0) & (s == 0)
    # 24:00 rolls over to midnight of the next day, computed on the date.
    next_day = F.date_add(F.try_make_timestamp_ntz(y, mo, d, F.lit(0), F.lit(0), F.lit(0))
                          .cast("date"), 1)
    midnight = F.make_timestamp_ntz(F.year(next_day), F.month(next_day), F.dayofmonth(next_day),
                                    F.lit(0), F.lit(0), F.lit(0))
    value = F.when(at_24, midnight).otherwise(F.try_make_timestamp_ntz(y, mo, d, h, mi, s))
    return F.when(F.regexp_like(t, F.lit(TIME_TEXT)), value)


def obsdate_empty(text: Column) -> Column:
    return F.coalesce(strip_unicode(text) == "", F.lit(True))


def obsdate_bad(text: Column) -> Column:
    """True when the text is non-empty but not a readable time."""
    return ~obsdate_empty(text) & obsdate_value(text).isNull()
