"""Approximate reports for very long series: sketches with bounded error.

Quantile sketches are built per hashed sub-group of each group and combined
afterwards (see ``operators.quantiles.approx_quantiles_long``), so a group
holding a large share of the rows is sketched by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions import calendar as cal
from aerolith.functions.calendar import hour_start
from aerolith.operators.quantiles import approx_quantiles, approx_quantiles_long
from aerolith.plans import common
from aerolith.plans.analytics import with_prefecture
from aerolith.schema import QUANTILE_MEASURES, QUINTILE_PROBS

# Relative rank error 1/QUANTILE_ACCURACY, well inside the 1% allowed.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def station_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-station quintile cut points (NaN left out)."""
    return approx_quantiles(common.readings(spark, root), ["stationid"], QUANTILE_MEASURES,
                            QUINTILE_PROBS, QUANTILE_ACCURACY)


def distinct_hours_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate count of distinct reported hours per station and year."""
    df = common.readings(spark, root).filter(F.col("obsdate").isNotNull())
    t = F.col("obsdate")
    return df.groupBy("stationid", cal.year_of(t).alias("year")).agg(
        F.approx_count_distinct(cal.epoch_hours(hour_start(t)), DISTINCT_RSD).alias("approx_hours"))


def prefecture_pm25_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median of hourly PM2.5 per prefecture and month."""
    df = common.readings(spark, root).filter(
        F.col("obsdate").isNotNull() & F.col("pm25").isNotNull() & ~F.isnan("pm25"))
    df = with_prefecture(df.select("stationid", "obsdate", "pm25"), spark, root)
    t = F.col("obsdate")
    df = df.select("prefecture_en", cal.year_of(t).alias("year"),
                   F.month(t).cast("int").alias("month"), "pm25")
    long = approx_quantiles_long(df, ["prefecture_en", "year", "month"], ["pm25"], (0.5,),
                                 QUANTILE_ACCURACY)
    return long.select("prefecture_en", "year", "month", F.col("q")[0].alias("approx_median"),
                       F.col("n").alias("n_rows"))
