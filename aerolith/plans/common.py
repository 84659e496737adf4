"""Inputs shared by the jobs: readings, the holiday calendar and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions import calendar as cal
from aerolith.functions.compass import compass8
from aerolith.operators.holidays import holiday_calendar
from aerolith.operators.joins import with_holiday
from aerolith.sources.tables import read_readings, read_table

# Year range of the holiday calendar.
FIRST_YEAR = 2018
LAST_YEAR = 2025


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_readings(spark, root)


def calendar_table(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR) -> DataFrame:
    """Holiday calendar expanded from ``holiday_rules``, checkpointed once
    (it is a few hundred rows, bounded by the year range)."""
    return holiday_calendar(read_table(spark, root, "holiday_rules"), first_year,
                            last_year).checkpoint(eager=True)


def add_calendar(df: DataFrame, holidays: DataFrame, ts: str = "obsdate",
                 key: str = "stationid") -> DataFrame:
    """Calendar, holiday, time-of-day and peak-hour columns plus ``tid`` and ``sid``."""
    t = F.col(ts)
    out = df.withColumns({
        "date": cal.obs_date(t),
        "year": cal.year_of(t),
        "hour": cal.hour_of(t),
        "month_name": cal.month_name(t),
        "weekday_name": cal.weekday_name(t),
        "dow": cal.dow_sunday0(t),
        "is_weekend": cal.is_weekend(t),
    })
    out = with_holiday(out, holidays, "date")
    return out.withColumns({
        "time_of_day": cal.time_of_day(t),
        "is_peak_hour": cal.is_peak_hour(t),
        "tid": cal.time_id(t),
        "sid": cal.station_id(F.col(key)),
        "dayType": cal.day_type(F.col("is_weekend")),
        "workType": cal.work_type(F.col("is_holiday")),
        "tHT": cal.peak_type(F.col("is_peak_hour")),
    })


def add_compass(df: DataFrame, wd: str = "wd", out: str = "wd_dir") -> DataFrame:
    return df.withColumn(out, compass8(F.col(wd)))
