"""Holiday calendar jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.calendar import iso_date
from aerolith.operators.holidays import base_dates, derived_days
from aerolith.operators.holidays import holiday_calendar as expand_rules
from aerolith.plans import common
from aerolith.sources.sinks import write_dimension_csv
from aerolith.sources.tables import read_table


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Holidays 2018-2025 from the rules table, one row per date and name, by date."""
    return common.calendar_table(spark, root)


def holiday_substitutes(spark: SparkSession, root: str) -> DataFrame:
    """Bridge and substitute days derived from the base holiday dates."""
    base = base_dates(read_table(spark, root, "holiday_rules"), common.FIRST_YEAR,
                      common.LAST_YEAR)
    return derived_days(base)


def run_calendar(spark: SparkSession, rules: DataFrame, out_csv: str,
                 first_year: int = common.FIRST_YEAR, last_year: int = common.LAST_YEAR) -> int:
    """Write the calendar as headered CSV (dates as yyyy-MM-dd, ordered by date
    in a single part file) and return its row count."""
    cal = expand_rules(rules, first_year, last_year)
    return write_dimension_csv(cal.coalesce(1).select(
        iso_date(F.col("date")).alias("date"), "holiday_name"), out_csv)


# ---------------------------------------------------------------- cross-check SQL
# Independent DuckDB formulation of the calendar over the rules table, used
# by the tests.

_BASE_DATES_SQL = """
WITH years AS (SELECT CAST(range AS INT) AS y FROM range(2018, 2026)),
r AS (SELECT DISTINCT * FROM holiday_rules),
ry AS (SELECT * FROM r, years
       WHERE kind <> 'one_off' AND y >= coalesce(first_year, 2018) AND y <= coalesce(last_year, 2025)),
base AS (
  SELECT make_date(y, month, day) AS date, holiday_name FROM ry WHERE kind = 'fixed'
  UNION ALL
  SELECT CAST(make_date(y, month, 1) + INTERVAL (((8 - dayofweek(make_date(y, month, 1))) % 7)
         + 7 * (nth - 1)) DAY AS DATE), holiday_name FROM ry WHERE kind = 'nth_monday'
  UNION ALL
  SELECT make_date(y, month, CAST(floor(CASE WHEN month = 3 THEN 20.8431 ELSE 23.2488 END
         + 0.242194 * (y - 1980)) - floor((y - 1980) / 4) AS INT)), holiday_name
  FROM ry WHERE kind = 'equinox'
  UNION ALL
  SELECT on_date, holiday_name FROM r WHERE kind = 'one_off' AND year(on_date) BETWEEN 2018 AND 2025
    AND (first_year IS NULL OR year(on_date) >= first_year)
    AND (last_year IS NULL OR year(on_date) <= last_year))
"""

_DERIVED_SQL = _BASE_DATES_SQL + """,
days AS (SELECT DISTINCT date FROM base),
bridge AS (SELECT DISTINCT CAST(date + INTERVAL 1 DAY AS DATE) AS date FROM days
           WHERE CAST(date + INTERVAL 1 DAY AS DATE) NOT IN (SELECT date FROM days)
             AND CAST(date + INTERVAL 2 DAY AS DATE) IN (SELECT date FROM days)),
taken AS (SELECT date FROM days UNION SELECT date FROM bridge),
subst AS (
  SELECT DISTINCT (SELECT min(x) FROM (SELECT CAST(unnest(generate_series(s.date + INTERVAL 1 DAY,
                    s.date + INTERVAL 400 DAY, INTERVAL 1 DAY)) AS DATE) AS x) c
                   WHERE c.x NOT IN (SELECT date FROM taken)) AS date
  FROM days s WHERE dayofweek(s.date) = 0)
"""

HOLIDAY_SUBSTITUTES_SQL = _DERIVED_SQL + """
SELECT date, 'bridge' AS kind FROM bridge UNION ALL SELECT date, 'substitute' AS kind FROM subst
"""

HOLIDAY_CALENDAR_SQL = _DERIVED_SQL + """
SELECT DISTINCT date, holiday_name FROM (
  SELECT date, holiday_name FROM base
  UNION ALL SELECT date, 'bridge holiday' FROM bridge
  UNION ALL SELECT date, 'substitute holiday' FROM subst)
ORDER BY date, holiday_name
"""
