"""Gap-free hourly series: every station hour between a station's first and
last report, with missing values estimated by linear interpolation in time.

Readings are dealt out once, by station and month; versions are merged, hours
averaged and gaps filled where they then are. What a month needs from others,
the nearest values before and after it, comes from a table with one row for
each station and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions.calendar import epoch_hours, from_epoch_hours, hour_start
from aerolith.operators.dedup import latest_versions
from aerolith.plans import common
from aerolith.schema import MEASURES

MONTH = "month"
# Readings that one task merges and fills.
TASK_ROWS = 100_000


def hourly_values(readings: DataFrame) -> DataFrame:
    """One row per (station, hour): the mean of each measure over the merged
    readings of that hour (re-sent versions resolved, NaN counted as
    missing), and the number of readings. ``month`` tells how the rows are dealt out."""
    # The count comes from the file footers. A task sorts its rows several times, which should fit its memory.
    parts = max(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), readings.count() // TASK_ROWS)
    merged = latest_versions(readings.withColumn(MONTH, _month(F.col("obsdate"))), deal_by=("stationid", MONTH),
                             parts=parts)
    usable = {m: F.when(~F.isnan(m), F.col(m)) for m in MEASURES}
    return merged.groupBy("stationid", MONTH, hour_start(F.col("obsdate")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.avg(v).alias(m) for m, v in usable.items()])


def hour_grid(hourly: DataFrame) -> DataFrame:
    """Every hour from each station's first to its last reported hour."""
    span = hourly.groupBy("stationid").agg(F.min("hour").alias("_first"),
                                          F.max("hour").alias("_last"))
    days = span.withColumn("_day", F.explode(F.sequence(F.col("_first").cast("date"),
                                                        F.col("_last").cast("date"))))
    hours = days.withColumn("_h", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn(
        "hour", F.make_timestamp_ntz(F.year("_day"), F.month("_day"), F.dayofmonth("_day"),
                                     F.col("_h"), F.lit(0), F.lit(0)))
    return hours.filter(F.col("hour").between(F.col("_first"), F.col("_last"))).select(
        "stationid", "hour")


def _month(t: Column) -> Column:
    return F.year(t) * 12 + F.month(t)


def _around_months(hourly: DataFrame, measures: list[str]) -> DataFrame:
    """Per station and month, what lies outside it: the next reported hour, and for
    each measure the nearest value before (``_b_``) and after (``_a_``)."""
    ends = []
    for m in measures:
        t = F.when(F.col(m).isNotNull(), F.col("_t"))
        ends += [F.min(t).alias(f"_ft_{m}"), F.min_by(m, t).alias(f"_fv_{m}"),
                 F.max(t).alias(f"_lt_{m}"), F.max_by(m, t).alias(f"_lv_{m}")]
    months = hourly.groupBy("stationid", MONTH).agg(F.min("_t").alias("_first"), *ends)
    earlier = Window.partitionBy("stationid").orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("stationid").orderBy(F.col(MONTH).desc()).rowsBetween(Window.unboundedPreceding, -1)

    def point(kind: str, m: str) -> Column:
        t = F.col(f"_{kind}t_{m}")
        return F.when(t.isNotNull(), F.struct(t.alias("t"), F.col(f"_{kind}v_{m}").alias("v")))

    return months.select(
        "stationid", MONTH, F.last("_first").over(later).alias("_next_month"),
        *[F.last(point("l", m), ignorenulls=True).over(earlier).alias(f"_b_{m}") for m in measures],
        *[F.last(point("f", m), ignorenulls=True).over(later).alias(f"_a_{m}") for m in measures])


def interpolate_hours(hourly: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Fill the hours between reports: observed hourly means are kept; a missing value
    is interpolated linearly between the nearest observed hours before and after
    (no extrapolation past a station's first or last value)."""
    if MONTH not in hourly.columns:
        hourly = hourly.withColumn(MONTH, _month(F.col("hour")))
    # Said here, the join need not add it to one of its sides, and both read the same shuffle.
    hourly = hourly.filter(F.col("stationid").isNotNull() & F.col(MONTH).isNotNull()).withColumn(
        "_t", epoch_hours(F.col("hour")))
    group = Window.partitionBy("stationid", MONTH)
    # The next observed value is a running "last" over the reversed order: a
    # frame reaching to the end of the partition would be re-read per row.
    after = group.orderBy(F.col("_t").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = group.orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    point = {m: F.when(F.col(m).isNotNull(), F.struct(F.col("_t").alias("t"), F.col(m).alias("v"))) for m in measures}
    kept = ["stationid", MONTH, "_t", "n_readings", *measures]
    rows = hourly.select(*kept, F.last("_t").over(after).alias("_next"),
                         *[F.last(point[m], ignorenulls=True).over(after).alias(f"_n_{m}") for m in measures])
    # Only rows with a missing value or a gap behind them read the next value; others don't carry it.
    gap = F.col("_next").isNull() | (F.col("_next") > F.col("_t") + 1)
    rows = rows.select(*kept, "_next", *[
        F.when(gap | F.col(m).isNull(), F.col(f"_n_{m}")).alias(f"_n_{m}") for m in measures])
    rows = rows.select("*", *[F.last(point[m], ignorenulls=True).over(before).alias(f"_p_{m}") for m in measures])
    # The few rows of the months are hashed, so that the hours need no sorting for the join.
    rows = rows.join(_around_months(hourly, measures).hint("shuffle_hash"), ["stationid", MONTH]).select(
        "stationid", "_t", "n_readings", *measures, F.coalesce("_next", "_next_month", F.col("_t") + 1).alias("_next"),
        *[F.coalesce(f"_p_{m}", f"_b_{m}").alias(f"_p_{m}") for m in measures],
        *[F.coalesce(f"_n_{m}", f"_a_{m}").alias(f"_n_{m}") for m in measures])
    # A row stands for its own hour and for the unreported ones up to the next row.
    hours = rows.withColumn("_x", F.explode(F.sequence(F.lit(0), (F.col("_next") - F.col("_t") - 1).cast("int"))))
    own = F.col("_x") == 0
    filled, imputed = [], []
    for m in measures:
        p, n = F.col(f"_p_{m}"), F.col(f"_n_{m}")
        frac = (F.col("_t") + F.col("_x") - p["t"]) / (n["t"] - p["t"])
        seen = own & F.col(m).isNotNull()
        filled.append(F.when(seen, F.col(m)).when(
            p.isNotNull() & n.isNotNull(), p["v"] + (n["v"] - p["v"]) * frac).alias(m))
        imputed.append(F.when(~seen & p.isNotNull() & n.isNotNull(), F.lit(m)))
    return hours.select(
        "stationid", from_epoch_hours(F.col("_t") + F.col("_x")).alias("hour"), *filled,
        F.when(own, F.col("n_readings")).otherwise(F.lit(0)).alias("n_readings"),
        (~own).alias("imputed_hour"), F.array_compact(F.array(*imputed)).alias("imputed_measures"))


def missing_hour_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free hourly series per station with interpolated missing values."""
    return interpolate_hours(hourly_values(common.readings(spark, root)))
