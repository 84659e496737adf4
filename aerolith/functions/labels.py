"""Five-level severity labels.

Three schemes share one builder: an ordered chain of inclusive upper bounds,
where the first bound a value does not exceed names its level. A NULL value
gives a NULL label. NaN exceeds every bound (Spark orders NaN above all
numbers), so it is labelled with the worst level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolith.schema import LEVELS

# Guideline values for the ratio scheme (x / g banded at 1, 2, 3, 4).
GUIDELINES = {
    "so2": 0.10,    # ppm, hourly
    "ox": 0.06,     # ppm, hourly
    "spm": 0.20,    # mg/m3, hourly
    "co": 20.0,     # ppm, 8-hour rolling mean
    "pm25": 35.0,   # ug/m3, daily mean
}
RATIO_BANDS = (1.0, 2.0, 3.0, 4.0)
# Inclusive upper bounds of the first four levels for the daily mean of NO2 (ppm).
NO2_DAILY_CUTS = (0.04, 0.06, 0.12, 0.18)
# Means are rounded to this many decimals before they are compared with a
# bound, so summation error cannot push an exact bound into the next level.
MEAN_DECIMALS = 9


def banded(x: Column, uppers: Sequence[Column | float], levels: Sequence[str] = LEVELS) -> Column:
    """Label ``x`` by inclusive upper bounds; beyond the last bound is the last level."""
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for upper, level in zip(uppers, levels[:-1]):
        bound = upper if isinstance(upper, Column) else F.lit(float(upper))
        expr = expr.when(x <= bound, level)
    return expr.otherwise(levels[-1])


def ratio_label(x: Column, guideline: float) -> Column:
    """Band ``x / guideline`` at 1, 2, 3 and 4 (double division)."""
    return banded(x.cast("double") / F.lit(float(guideline)), RATIO_BANDS)


def rounded_mean(x: Column) -> Column:
    """A mean rounded for comparison with a bound (NaN stays NaN)."""
    return F.round(x.cast("double"), MEAN_DECIMALS)


def no2_daily_label(daily_mean: Column) -> Column:
    """Fixed NO2 bands on the (rounded) daily mean."""
    return banded(rounded_mean(daily_mean), NO2_DAILY_CUTS)


def quantile_label(x: Column, cuts: Column) -> Column:
    """Band ``x`` by a station's four cut points ``cuts`` (an array q20..q80).

    NULL when the value or the first cut point is NULL; tied cut points give
    the lowest band that fits.
    """
    uppers = [cuts.getItem(i) for i in range(4)]
    return F.when(cuts.isNull() | uppers[0].isNull(), F.lit(None).cast("string")).otherwise(
        banded(x, uppers))


def quantile_label_at(x: Column, uppers: list[Column]) -> Column:
    """As ``quantile_label`` with the four cut points as separate columns
    (cheaper per row than reading them out of an array)."""
    return F.when(uppers[0].isNull(), F.lit(None).cast("string")).otherwise(banded(x, uppers))


def level_rank(label: Column) -> Column:
    """Position of a label on the scale (0 = safe); NULL for NULL."""
    expr = None
    for i, level in enumerate(LEVELS):
        expr = F.when(label == level, i) if expr is None else expr.when(label == level, i)
    return expr


def level_name(rank: Column) -> Column:
    """Inverse of ``level_rank``."""
    return F.element_at(F.array(*[F.lit(v) for v in LEVELS]), rank.cast("int") + 1)
