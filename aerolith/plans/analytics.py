"""Analytic reports built on the per-reading features.

Every aggregation groups on a key that includes a time part (hour, day,
month, year) or reduces to a small table first (distinct hours, daily
means), so partial aggregation shrinks the data before the shuffle and a
station with a large share of the rows is spread over many tasks. Windows
run only over such reduced tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.functions import calendar as cal
from aerolith.functions.calendar import epoch_hours, hour_start, obs_date
from aerolith.functions.compass import compass8
from aerolith.functions.labels import GUIDELINES, level_name, level_rank, ratio_label, rounded_mean
from aerolith.operators.joins import sized_broadcast, unique_stations, with_holiday
from aerolith.operators.quantiles import exact_quantiles
from aerolith.operators.windows import daily_station_means
from aerolith.plans import calendar as _calendar_sql
from aerolith.plans import common
from aerolith.plans import features as _features_sql
from aerolith.plans import stations as _stations_sql
from aerolith.plans.features import DAILY, co_rolling_8h, guideline_labels_frame
from aerolith.plans.stations import enriched_stations
from aerolith.schema import MEASURES, QUINTILE_PROBS

GUIDELINE_POLLUTANTS = ["so2", "ox", "spm", "co", "pm25", "no2"]


def _timed(spark: SparkSession, root: str) -> DataFrame:
    return common.readings(spark, root).filter(F.col("obsdate").isNotNull())


def station_prefectures(spark: SparkSession, root: str) -> DataFrame:
    """``stationid, prefecture_en`` for stations with one unambiguous row."""
    return unique_stations(enriched_stations(spark, root)).select("stationid", "prefecture_en")


def with_prefecture(df: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Attach each row's station prefecture (NULL for unknown or ambiguous ids)."""
    return df.join(sized_broadcast(station_prefectures(spark, root)), "stationid", "left")


def daily_worst_label(spark: SparkSession, root: str) -> DataFrame:
    """Per station-day, the worst guideline label and the pollutants reaching it."""
    lab = guideline_labels_frame(common.readings(spark, root)).filter(F.col("obsdate").isNotNull())
    day = lab.groupBy("stationid", obs_date(F.col("obsdate")).alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.max(level_rank(F.col(f"{p}_label"))).alias(f"_{p}") for p in GUIDELINE_POLLUTANTS])
    worst = F.greatest(*[F.col(f"_{p}") for p in GUIDELINE_POLLUTANTS])
    pols = F.array_compact(F.array(*[F.when(F.col(f"_{p}") == worst, F.lit(p))
                                     for p in sorted(GUIDELINE_POLLUTANTS)]))
    return day.select("stationid", "date", level_name(worst).alias("worst_label"),
                      pols.alias("pollutants"), "n_rows")


def exceedance_hours_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Per station-year, distinct hours above guideline for hourly SO2, Ox and SPM."""
    hourly = ["so2", "ox", "spm"]
    over = {p: ratio_label(F.col(p), GUIDELINES[p]) for p in hourly}
    per_hour = _timed(spark, root).groupBy("stationid", hour_start(F.col("obsdate")).alias("hour")).agg(
        *[F.max(F.when(lab.isNotNull() & (lab != "safe"), 1).otherwise(0)).alias(f"_{p}")
          for p, lab in over.items()])
    return per_hour.groupBy("stationid", cal.year_of(F.col("hour")).alias("year")).agg(
        *[F.sum(f"_{p}").cast("bigint").alias(f"{p}_hours") for p in hourly],
        F.count(F.lit(1)).alias("hours_reported"))


def pm25_exceedance_days(spark: SparkSession, root: str) -> DataFrame:
    """Per station-year, days whose PM2.5 daily mean exceeds 35, and the annual mean."""
    days = daily_station_means(common.readings(spark, root), {"pm25_daily_mean": "pm25"})
    m = F.col("pm25_daily_mean")
    return days.groupBy("stationid", F.year("date").cast("int").alias("year")).agg(
        F.sum(F.when(rounded_mean(m) > GUIDELINES["pm25"], 1).otherwise(0)).cast("bigint")
        .alias("days_over"),
        F.count(m).alias("days_valid"), F.avg(m).alias("annual_mean"))


def co_daily_max_8h(spark: SparkSession, root: str) -> DataFrame:
    """Per station-day, the greatest 8-hour rolling CO mean and its label."""
    roll = co_rolling_8h(spark, root).filter(F.col("obsdate").isNotNull())
    day = roll.groupBy("stationid", obs_date(F.col("obsdate")).alias("date")).agg(
        F.max("co_roll8h").alias("max_co_roll8h"))
    return day.withColumn("co_label", ratio_label(rounded_mean(F.col("max_co_roll8h")),
                                                  GUIDELINES["co"]))


def monthly_station_means(spark: SparkSession, root: str) -> DataFrame:
    """Per station, year and month: mean and non-NULL count of every measure."""
    t = F.col("obsdate")
    return _timed(spark, root).groupBy(
        "stationid", cal.year_of(t).alias("year"), F.month(t).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(m).alias(f"{m}_mean") for m in MEASURES],
        *[F.count(m).alias(f"{m}_n") for m in MEASURES])


def diurnal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station, weekday and hour: mean PM2.5, NO2 and Ox over all history."""
    t = F.col("obsdate")
    return _timed(spark, root).groupBy(
        "stationid", cal.dow_sunday0(t).alias("dow"), cal.hour_of(t).alias("hour")).agg(
        F.avg("pm25").alias("pm25_mean"), F.avg("no2").alias("no2_mean"),
        F.avg("ox").alias("ox_mean"), F.count(F.lit(1)).alias("n_rows"))


def peak_offpeak_no2(spark: SparkSession, root: str) -> DataFrame:
    """Per station, mean NO2 in traffic peak hours versus other hours."""
    df = _timed(spark, root).filter(F.col("no2").isNotNull())
    peak = cal.is_peak_hour(F.col("obsdate"))
    out = df.groupBy("stationid").agg(F.avg(F.when(peak, F.col("no2"))).alias("peak_mean"),
                                      F.avg(F.when(~peak, F.col("no2"))).alias("offpeak_mean"))
    return out.withColumn("ratio", F.when(F.col("offpeak_mean") != 0,
                                          F.col("peak_mean") / F.col("offpeak_mean")))


def holiday_effect_no2(spark: SparkSession, root: str) -> DataFrame:
    """Per station, mean NO2 on holidays, weekends and plain workdays."""
    df = _timed(spark, root).filter(F.col("no2").isNotNull()).select(
        "stationid", "obsdate", "no2", obs_date(F.col("obsdate")).alias("date"))
    df = with_holiday(df, common.calendar_table(spark, root), "date")
    kind = (F.when(F.col("is_holiday"), "holiday")
            .when(cal.is_weekend(F.col("obsdate")), "weekend").otherwise("workday"))
    return df.groupBy("stationid", kind.alias("day_kind")).agg(
        F.avg("no2").alias("no2_mean"), F.count(F.lit(1)).alias("n_rows"))


def wind_rose(spark: SparkSession, root: str) -> DataFrame:
    """Per station, readings by compass sector (calm or invalid as NULL) and shares."""
    counts = common.readings(spark, root).groupBy(
        "stationid", compass8(F.col("wd")).alias("wd_dir")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("stationid"))
    return counts.withColumn("share", F.col("n_rows") / total)


def pollution_by_wind_sector(spark: SparkSession, root: str) -> DataFrame:
    """Per station and compass sector, mean SO2, NO2 and SPM."""
    df = common.readings(spark, root).withColumn("wd_dir", compass8(F.col("wd"))).filter(
        F.col("wd_dir").isNotNull())
    return df.groupBy("stationid", "wd_dir").agg(
        F.avg("so2").alias("so2_mean"), F.avg("no2").alias("no2_mean"),
        F.avg("spm").alias("spm_mean"), F.count(F.lit(1)).alias("n_rows"))


def prefecture_daily_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Per prefecture and day, the mean of station PM2.5 daily means."""
    days = daily_station_means(common.readings(spark, root), {"pm25_daily_mean": "pm25"}).filter(
        F.col("pm25_daily_mean").isNotNull())
    days = with_prefecture(days, spark, root)
    return days.groupBy("prefecture_en", "date").agg(
        F.avg("pm25_daily_mean").alias("mean_pm25"), F.count(F.lit(1)).alias("n_stations"),
        F.max("pm25_daily_mean").alias("max_pm25"))


def top_no2_stations(spark: SparkSession, root: str) -> DataFrame:
    """Per prefecture and year, the three stations with the highest annual mean NO2."""
    annual = _timed(spark, root).groupBy("stationid", cal.year_of(F.col("obsdate")).alias("year")).agg(
        F.avg("no2").alias("no2_mean")).filter(F.col("no2_mean").isNotNull() & ~F.isnan("no2_mean"))
    annual = with_prefecture(annual, spark, root)
    ranked = annual.withColumn("rank", F.rank().over(
        Window.partitionBy("prefecture_en", "year").orderBy(F.col("no2_mean").desc())))
    return ranked.filter(F.col("rank") <= 3).select(
        "prefecture_en", "year", "stationid", "no2_mean", F.col("rank").cast("int"))


def _paired(spark: SparkSession, root: str, x: str, y: str) -> DataFrame:
    return common.readings(spark, root).filter(
        F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))


def no2_ox_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the Pearson correlation of hourly NO2 and Ox."""
    out = _paired(spark, root, "no2", "ox").groupBy("stationid").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.corr("no2", "ox").alias("_r"),
        F.var_pop("no2").alias("_vx"), F.var_pop("ox").alias("_vy"))
    ok = (F.col("n_pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return out.select("stationid", "n_pairs", F.when(ok, F.col("_r")).alias("corr"))


def no2_temperature_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the least-squares line of hourly NO2 against temperature."""
    out = _paired(spark, root, "no2", "temp").groupBy("stationid").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("temp").alias("_vt"),
        F.regr_slope("no2", "temp").alias("slope"),
        F.regr_intercept("no2", "temp").alias("intercept"),
        F.regr_r2("no2", "temp").alias("r2"))
    return out.filter((F.col("n") >= 2) & (F.col("_vt") > 0)).select(
        "stationid", "n", "slope", "intercept", "r2")


def longest_unhealthy_run(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the longest run of consecutive hours with Ox unhealthy or worse."""
    bad_level = level_rank(F.lit("unhealthy"))
    rank = level_rank(ratio_label(F.col("ox"), GUIDELINES["ox"]))
    hours = (_timed(spark, root).filter(rank >= bad_level)
             .select("stationid", hour_start(F.col("obsdate")).alias("hour")).distinct()
             .withColumn("_h", epoch_hours(F.col("hour"))))
    # Consecutive hours share h - row_number; the window runs over distinct
    # bad hours of a station, bounded by its time span.
    runs = hours.withColumn("_run", F.col("_h") - F.row_number().over(
        Window.partitionBy("stationid").orderBy("_h")))
    per_run = runs.groupBy("stationid", "_run").agg(F.count(F.lit(1)).alias("run_hours"),
                                                   F.min("hour").alias("run_start"))
    best = per_run.groupBy("stationid").agg(
        F.min(F.struct((-F.col("run_hours")).alias("neg"), F.col("run_start"))).alias("_b"))
    return best.select("stationid", (-F.col("_b.neg")).cast("bigint").alias("run_hours"),
                       F.col("_b.run_start").alias("run_start"))


def label_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Per station, counts of PM2.5 label changes between consecutive reading times.

    The label is that of the day's mean, so it only changes from one day to another.
    """
    days = daily_station_means(common.readings(spark, root), {"pm25_daily_mean": "pm25"})
    ranked = days.select("stationid", "date", level_rank(
        _features_sql.guideline_label_columns()["pm25_label"]).alias("_r")).filter(F.col("_r").isNotNull())
    prev = F.lag("_r").over(Window.partitionBy("stationid").orderBy("date"))
    pairs = ranked.withColumn("_p", prev).filter(F.col("_p") != F.col("_r"))
    return pairs.groupBy("stationid", level_name(F.col("_p")).alias("from_label"),
                         level_name(F.col("_r")).alias("to_label")).agg(
        F.count(F.lit(1)).alias("n"))


def station_year_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year, exact quintile cut points of temperature and NO2."""
    df = _timed(spark, root).withColumn("year", cal.year_of(F.col("obsdate")))
    return exact_quantiles(df.select("stationid", "year", "temp", "no2"), ["stationid", "year"],
                           ["temp", "no2"], QUINTILE_PROBS)


def station_daily_means_frame(spark: SparkSession, root: str) -> DataFrame:
    return daily_station_means(common.readings(spark, root), DAILY)


# ---------------------------------------------------------------- cross-check SQL
# Independent DuckDB formulations over the raw tables, used by the tests.

_M = ["so2", "no", "no2", "nox", "co", "ox", "nmhc", "ch4", "thc", "spm", "pm25",
      "sp", "wd", "ws", "temp", "hum"]


def _rank_sql(label: str) -> str:
    return f"list_position({_features_sql.LEVELS_SQL}, {label})"


def _name_sql(rank: str) -> str:
    return f"{_features_sql.LEVELS_SQL}[{rank}]"


MONTHLY_STATION_MEANS_SQL = f"""
SELECT stationid, CAST(year(obsdate) AS INT) AS year, CAST(month(obsdate) AS INT) AS month,
       count(*) AS n_rows, {', '.join(f'avg({m}) AS {m}_mean' for m in _M)},
       {', '.join(f'count({m}) AS {m}_n' for m in _M)}
FROM readings WHERE obsdate IS NOT NULL GROUP BY 1, 2, 3
"""

DIURNAL_PROFILE_SQL = """
SELECT stationid, CAST(dayofweek(obsdate) AS INT) AS dow, CAST(hour(obsdate) AS INT) AS hour,
       avg(pm25) AS pm25_mean, avg(no2) AS no2_mean, avg(ox) AS ox_mean, count(*) AS n_rows
FROM readings WHERE obsdate IS NOT NULL GROUP BY 1, 2, 3
"""

PEAK_OFFPEAK_NO2_SQL = """
WITH s AS (
  SELECT stationid,
    avg(CASE WHEN hour(obsdate) BETWEEN 7 AND 9 OR hour(obsdate) BETWEEN 17 AND 19 THEN no2 END) AS peak_mean,
    avg(CASE WHEN NOT (hour(obsdate) BETWEEN 7 AND 9 OR hour(obsdate) BETWEEN 17 AND 19) THEN no2 END) AS offpeak_mean
  FROM readings WHERE obsdate IS NOT NULL AND no2 IS NOT NULL GROUP BY 1)
SELECT stationid, peak_mean, offpeak_mean,
       CASE WHEN offpeak_mean <> 0 THEN peak_mean / offpeak_mean END AS ratio FROM s
"""

WIND_ROSE_SQL = f"""
WITH c AS (SELECT stationid, {_features_sql.compass_sql('wd')} AS wd_dir, count(*) AS n_rows FROM readings GROUP BY 1, 2)
SELECT stationid, wd_dir, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY stationid) AS share FROM c
"""

POLLUTION_BY_WIND_SECTOR_SQL = f"""
SELECT stationid, wd_dir, avg(so2) AS so2_mean, avg(no2) AS no2_mean, avg(spm) AS spm_mean,
       count(*) AS n_rows
FROM (SELECT *, {_features_sql.compass_sql('wd')} AS wd_dir FROM readings) WHERE wd_dir IS NOT NULL GROUP BY 1, 2
"""

EXCEEDANCE_HOURS_YEARLY_SQL = """
WITH h AS (
  SELECT stationid, date_trunc('hour', obsdate) AS hr,
    max(CASE WHEN so2 / CAST(0.10 AS DOUBLE) > 1 THEN 1 ELSE 0 END) AS s,
    max(CASE WHEN ox / CAST(0.06 AS DOUBLE) > 1 THEN 1 ELSE 0 END) AS o,
    max(CASE WHEN spm / CAST(0.20 AS DOUBLE) > 1 THEN 1 ELSE 0 END) AS p
  FROM readings WHERE obsdate IS NOT NULL GROUP BY 1, 2)
SELECT stationid, CAST(year(hr) AS INT) AS year, CAST(sum(s) AS BIGINT) AS so2_hours,
       CAST(sum(o) AS BIGINT) AS ox_hours, CAST(sum(p) AS BIGINT) AS spm_hours,
       count(*) AS hours_reported
FROM h GROUP BY 1, 2
"""

PM25_EXCEEDANCE_DAYS_SQL = """
WITH d AS (SELECT stationid, CAST(obsdate AS DATE) AS date, avg(pm25) AS m FROM readings
           WHERE obsdate IS NOT NULL GROUP BY 1, 2)
SELECT stationid, CAST(year(date) AS INT) AS year,
       CAST(sum(CASE WHEN round(m, 9) > 35 THEN 1 ELSE 0 END) AS BIGINT) AS days_over,
       count(m) AS days_valid, avg(m) AS annual_mean
FROM d GROUP BY 1, 2
"""

CO_DAILY_MAX_8H_SQL = f"""
WITH r AS (SELECT stationid, obsdate, avg(co) OVER (PARTITION BY stationid ORDER BY obsdate
             RANGE BETWEEN INTERVAL 8 HOURS PRECEDING AND CURRENT ROW) AS c
           FROM readings WHERE obsdate IS NOT NULL),
d AS (SELECT stationid, CAST(obsdate AS DATE) AS date, max(c) AS max_co_roll8h FROM r GROUP BY 1, 2)
SELECT stationid, date, max_co_roll8h,
  {_features_sql.guideline_sql('round(max_co_roll8h, 9)', 20.0)} AS co_label
FROM d
"""

NO2_OX_CORRELATION_SQL = """
SELECT stationid, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(no2) > 0 AND var_pop(ox) > 0 THEN corr(no2, ox) END AS corr
FROM readings WHERE no2 IS NOT NULL AND ox IS NOT NULL AND NOT isnan(no2) AND NOT isnan(ox)
GROUP BY 1
"""

NO2_TEMPERATURE_FIT_SQL = """
SELECT stationid, count(*) AS n, regr_slope(no2, temp) AS slope,
       regr_intercept(no2, temp) AS intercept, regr_r2(no2, temp) AS r2
FROM readings WHERE no2 IS NOT NULL AND temp IS NOT NULL AND NOT isnan(no2) AND NOT isnan(temp)
GROUP BY 1 HAVING count(*) >= 2 AND var_pop(temp) > 0
"""

LONGEST_UNHEALTHY_RUN_SQL = """
WITH b AS (SELECT DISTINCT stationid, date_trunc('hour', obsdate) AS hr FROM readings
           WHERE obsdate IS NOT NULL AND ox / CAST(0.06 AS DOUBLE) > 3),
g AS (SELECT stationid, hr, date_diff('hour', TIMESTAMP '1970-01-01', hr)
             - row_number() OVER (PARTITION BY stationid ORDER BY hr) AS grp FROM b),
r AS (SELECT stationid, count(*) AS run_hours, min(hr) AS run_start FROM g GROUP BY stationid, grp)
SELECT stationid, CAST(run_hours AS BIGINT) AS run_hours, run_start FROM (
  SELECT *, row_number() OVER (PARTITION BY stationid ORDER BY run_hours DESC, run_start) AS k FROM r)
WHERE k = 1
"""

LABEL_TRANSITIONS_SQL = f"""
WITH d AS (SELECT stationid, obsdate,
             avg(pm25) OVER (PARTITION BY stationid, CAST(obsdate AS DATE)) AS m
           FROM readings WHERE obsdate IS NOT NULL),
l AS (SELECT stationid, obsdate,
        {_rank_sql(_features_sql.guideline_sql('round(m, 9)', 35.0))} AS r FROM d),
t AS (SELECT stationid, obsdate, max(r) AS r FROM l WHERE r IS NOT NULL GROUP BY 1, 2),
p AS (SELECT stationid, r, lag(r) OVER (PARTITION BY stationid ORDER BY obsdate) AS pr FROM t)
SELECT stationid, {_name_sql('pr')} AS from_label, {_name_sql('r')} AS to_label, count(*) AS n
FROM p WHERE pr IS NOT NULL AND pr <> r GROUP BY 1, 2, 3
"""

STATION_YEAR_QUANTILES_SQL = """
SELECT stationid, CAST(year(obsdate) AS INT) AS year,
       quantile_cont(temp, [0.2, 0.4, 0.6, 0.8]) AS temp_q,
       quantile_cont(no2, [0.2, 0.4, 0.6, 0.8]) AS no2_q
FROM readings WHERE obsdate IS NOT NULL GROUP BY 1, 2
"""

DAILY_WORST_LABEL_SQL = f"""
WITH g AS ({_features_sql.GUIDELINE_LABELS_SQL}),
r AS (SELECT stationid, CAST(obsdate AS DATE) AS date, count(*) AS n_rows,
        {', '.join(f"max({_rank_sql(p + '_label')}) AS r_{p}" for p in GUIDELINE_POLLUTANTS)}
      FROM g WHERE obsdate IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, greatest({', '.join(f'r_{p}' for p in GUIDELINE_POLLUTANTS)}) AS worst FROM r)
SELECT stationid, date, {_name_sql('worst')} AS worst_label,
       list_filter([{', '.join(f"CASE WHEN r_{p} = worst THEN '{p}' END" for p in sorted(GUIDELINE_POLLUTANTS))}],
                   lambda x: x IS NOT NULL) AS pollutants, n_rows
FROM w
"""

HOLIDAY_EFFECT_NO2_SQL = f"""
WITH h AS (SELECT DISTINCT date FROM ({_calendar_sql.HOLIDAY_CALENDAR_SQL}))
SELECT stationid,
       CASE WHEN CAST(obsdate AS DATE) IN (SELECT date FROM h) THEN 'holiday'
            WHEN dayofweek(obsdate) IN (0, 6) THEN 'weekend' ELSE 'workday' END AS day_kind,
       avg(no2) AS no2_mean, count(*) AS n_rows
FROM readings WHERE obsdate IS NOT NULL AND no2 IS NOT NULL GROUP BY 1, 2
"""

PREFECTURE_DAILY_PM25_SQL = f"""
WITH u AS ({_stations_sql.UNIQUE_STATIONS_SQL}),
d AS (SELECT stationid, CAST(obsdate AS DATE) AS date, avg(pm25) AS m FROM readings
      WHERE obsdate IS NOT NULL GROUP BY 1, 2)
SELECT u.prefecture_en, d.date, avg(d.m) AS mean_pm25, count(*) AS n_stations, max(d.m) AS max_pm25
FROM d LEFT JOIN u USING (stationid) WHERE d.m IS NOT NULL GROUP BY 1, 2
"""

TOP_NO2_STATIONS_SQL = f"""
WITH u AS ({_stations_sql.UNIQUE_STATIONS_SQL}),
a AS (SELECT stationid, CAST(year(obsdate) AS INT) AS year, avg(no2) AS no2_mean FROM readings
      WHERE obsdate IS NOT NULL GROUP BY 1, 2),
k AS (SELECT u.prefecture_en, a.year, a.stationid, a.no2_mean,
             CAST(rank() OVER (PARTITION BY u.prefecture_en, a.year ORDER BY a.no2_mean DESC) AS INT) AS rank
      FROM a LEFT JOIN u USING (stationid) WHERE a.no2_mean IS NOT NULL AND NOT isnan(a.no2_mean))
SELECT * FROM k WHERE rank <= 3
"""
