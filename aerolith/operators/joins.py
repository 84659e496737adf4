"""Joins of the fact table with small dimensions.

A dimension is broadcast only after its row count has been checked; beyond
the limit the join is left to the planner (a shuffled sort-merge join, with
adaptive skew splitting). The count is a cheap job over the dimension alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.schema import STATION_COLUMNS

# Largest dimension (rows) that is shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def unique_stations(stations: DataFrame, key: str = "stationid") -> DataFrame:
    """Distinct station rows, keeping only ids that have exactly one distinct row.

    An id with several distinct rows (a moved mast, a renamed station) is
    ambiguous and is left out, so a join on it yields NULL place columns and
    never multiplies readings.
    """
    distinct = stations.select(key, *STATION_COLUMNS).distinct()
    counts = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_variants"))
    single = counts.filter(F.col("_variants") == 1).select(key)
    return distinct.join(single, key, "left_semi")


def ambiguous_station_ids(stations: DataFrame, key: str = "stationid") -> DataFrame:
    """Ids with two or more distinct enriched rows: ``key, n_rows, n_variants``."""
    rows = stations.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    variants = (stations.select(key, *STATION_COLUMNS).distinct()
                .groupBy(key).agg(F.count(F.lit(1)).alias("n_variants")))
    return rows.join(variants, key).filter(F.col("n_variants") >= 2).select(
        key, "n_rows", "n_variants")


def with_station(obs: DataFrame, stations: DataFrame, key: str = "stationid") -> DataFrame:
    """Left-join the seven station columns; unknown or ambiguous ids get NULLs."""
    dim = sized_broadcast(unique_stations(stations, key))
    return obs.join(dim, key, "left")


def with_holiday(obs: DataFrame, holiday_dates: DataFrame, date_col: str = "date",
                 out: str = "is_holiday") -> DataFrame:
    """``out`` is true when ``date_col`` is a holiday date; never NULL.

    The calendar is made distinct on date first, so a date with two holiday
    names cannot duplicate readings.
    """
    days = holiday_dates.select(F.col("date").alias("_hdate")).distinct().withColumn(
        "_hflag", F.lit(True))
    joined = obs.join(sized_broadcast(days), F.col(date_col) == F.col("_hdate"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_hflag"), F.lit(False))).drop(
        "_hdate", "_hflag")


def with_cut_points(df: DataFrame, cuts: DataFrame, key: str = "stationid") -> DataFrame:
    """Attach each station's cut-point arrays (one row per station)."""
    return df.join(sized_broadcast(cuts), key, "left")
