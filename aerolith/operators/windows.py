"""Per-station time windows that do not put a whole station in one task.

A window partitioned by station alone sends every row of a station to one
task, and one logger station can hold a large share of all rows. Both the
rolling mean and the daily mean only ever look back a bounded span inside
one calendar day plus the tail of the previous day, so rows are partitioned
by (station, day bucket) instead: each row lives in the bucket of its own
date, and a row within ``lookback`` of the next midnight is also copied into
the next day's bucket. A day bucket then holds everything its rows' windows
need, the frame is an ordinary RANGE frame, and the copies are dropped after
the window. One shuffle serves both the rolling and the daily mean.

Longer windows are cut into time slices (``long_rolling_means``): whole slices
are added up from partial sums, and single rows are read only in the first and the
last slice of a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.calendar import epoch_micros, obs_date, time_of_day_micros

HOUR_MICROS = 3_600_000_000
NULL_TIME_SPREAD = 1024
# Slices of a long window; they divide an hour evenly.
WINDOW_SLICES = 48


def station_time_means(
    df: DataFrame,
    key: str = "stationid",
    ts: str = "obsdate",
    rolling: dict[str, str] | None = None,
    daily: dict[str, str] | None = None,
    lookback_hours: int = 8,
) -> DataFrame:
    """Add rolling and whole-day means per station.

    ``rolling`` maps an output name to a measure whose mean is taken over
    ``[t - lookback_hours, t]`` (both ends included; equal times share the
    frame; gaps shrink it). ``daily`` maps an output name to a measure whose
    mean over the row's calendar day is repeated on every row of that day.
    NULL values are skipped; NaN propagates. Rows with a NULL time get NULL
    means. Row count and all input columns are preserved.
    """
    rolling = rolling or {}
    daily = daily or {}
    if rolling and lookback_hours >= 24:
        df = long_rolling_means(df, rolling, lookback_hours, key, ts)
        if not daily:
            return df
        rolling, lookback_hours = {}, 0
    home = obs_date(F.col(ts))
    # The next day's frames reach back into this day when the time of day is
    # at least (24 - lookback) hours.
    late = time_of_day_micros(F.col(ts)) >= (24 - int(lookback_hours)) * HOUR_MICROS
    spill = F.when(late, F.date_add(home, 1)).otherwise(home)
    null_time = F.col(ts).isNull()
    # Rows without a time need no window; a hash of the row spreads them over
    # many partitions instead of one (station, NULL) group.
    salt = F.when(null_time, F.pmod(F.xxhash64(*df.columns), F.lit(NULL_TIME_SPREAD))).otherwise(0)
    copies = df.withColumn(
        "_bucket", F.explode(F.array_distinct(F.array(home, spill)))).withColumn(
        "_home", F.coalesce(F.col("_bucket") == home, F.lit(True))).withColumn("_salt", salt)
    # A copy only feeds the next day's rolling frames: it keeps the key, the
    # time and the rolled measures, and ships NULL for everything else.
    needed = {key, ts, *rolling.values(), "_bucket", "_home", "_salt"}
    copies = copies.select(*[F.col(c) if c in needed else F.when(F.col("_home"), F.col(c)).alias(c)
                             for c in copies.columns])
    part = Window.partitionBy(key, "_bucket", "_salt")
    frame = part.orderBy(epoch_micros(F.col(ts))).rangeBetween(
        -int(lookback_hours) * HOUR_MICROS, 0)
    out = copies
    for name, measure in rolling.items():
        out = out.withColumn(name, F.when(null_time, F.lit(None).cast("double")).otherwise(
            F.avg(F.col(measure)).over(frame)))
    for name, measure in daily.items():
        out = out.withColumn(name, F.when(null_time, F.lit(None).cast("double")).otherwise(
            F.avg(F.when(F.col("_home"), F.col(measure))).over(part)))
    return out.filter(F.col("_home")).drop("_bucket", "_home", "_salt")


def long_rolling_means(df: DataFrame, rolling: dict[str, str], lookback_hours: int,
                       key: str = "stationid", ts: str = "obsdate") -> DataFrame:
    """Add means over ``[t - lookback_hours, t]`` for windows of any length.

    ``rolling`` maps output names to measures, with the meaning it has in
    ``station_time_means``. A window always spans ``WINDOW_SLICES`` slices: it
    starts as far into its first slice as ``t`` lies in the last one. So a row is
    put into its own slice and, as a copy moved on by the length of the window,
    into the slice whose windows begin with it. Rows up to ``t`` and copies from
    ``t`` on are the two ends of the window; the slices between come from a table
    with one row per station and slice. No task holds more than two slices.
    """
    length = int(lookback_hours) * HOUR_MICROS
    width = length // WINDOW_SLICES
    null_time = F.col(ts).isNull()
    salt = F.when(null_time, F.pmod(F.xxhash64(*df.columns), F.lit(NULL_TIME_SPREAD))).otherwise(0)
    measures = sorted(set(rolling.values()))
    timed = df.withColumns({"_at": epoch_micros(F.col(ts)), "_salt": salt})
    sliced = timed.withColumn("_slice", F.floor(F.col("_at") / width).cast("long"))

    sums = sliced.filter(~null_time).groupBy(key, "_slice").agg(
        *[a for m in measures for a in (F.sum(m).alias(f"_s_{m}"), F.count(m).alias(f"_n_{m}"))])
    inner = Window.partitionBy(key).orderBy("_slice").rangeBetween(1 - WINDOW_SLICES, -1)
    whole = sums.select(F.col(key).alias("_key"), F.col("_slice").alias("_of"), *[
        F.coalesce(F.sum(f"_{k}_{m}").over(inner), F.lit(0)).alias(f"_{k}_{m}")
        for m in measures for k in "sn"])

    moved = F.array(F.struct(F.lit(True).alias("own"), F.col("_slice").alias("slice"), F.col("_at").alias("at")),
                    F.struct(F.lit(False).alias("own"), (F.col("_slice") + WINDOW_SLICES).alias("slice"),
                             (F.col("_at") + length).alias("at")))
    copies = sliced.withColumn("_c", F.explode(F.when(null_time, F.slice(moved, 1, 1)).otherwise(moved)))
    own = F.col("_c.own")
    rows = copies.select(*[F.col(c) if c in {key, *measures} else F.when(own, F.col(c)).alias(c)
                           for c in df.columns],
                         own.alias("_own"), F.col("_c.slice").alias("_slice"), F.col("_c.at").alias("_at"), "_salt")
    part = Window.partitionBy(key, "_slice", "_salt")
    upto = part.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    since = part.orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, 0)
    for m in measures:
        for kind, total in (("s", F.sum), ("n", F.count)):
            ends = [F.coalesce(total(F.when(mine, F.col(m))).over(frame), F.lit(0))
                    for mine, frame in ((F.col("_own"), upto), (~F.col("_own"), since))]
            rows = rows.withColumn(f"_e{kind}_{m}", ends[0] + ends[1])
    joined = rows.filter("_own").join(
        whole, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_of")), "left")
    means = {name: (F.col(f"_es_{m}") + F.col(f"_s_{m}")) / F.nullif(F.col(f"_en_{m}") + F.col(f"_n_{m}"), F.lit(0))
             for name, m in rolling.items()}
    return joined.select(*df.columns, *[mean.alias(name) for name, mean in means.items()])


def daily_station_means(df: DataFrame, measures: dict[str, str], key: str = "stationid",
                        ts: str = "obsdate") -> DataFrame:
    """One row per (station, date) with day means and the day's row count.

    A plain grouped aggregate: partial aggregation runs before the shuffle,
    and the grouping key includes the date, so no station lands whole in one
    task. Rows with a NULL time are left out.
    """
    return (df.filter(F.col(ts).isNotNull())
            .groupBy(key, obs_date(F.col(ts)).alias("date"))
            .agg(*[F.avg(m).alias(name) for name, m in measures.items()],
                 F.count(F.lit(1)).alias("n_rows")))
