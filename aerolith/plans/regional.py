"""Reports that reach beyond one station or one year.

Trends free of seasons, PM2.5 episodes that span stations and days, exposure
estimates between stations, the areas polluted air comes from, the feature table
as facts of a graph, and the conditions that go with polluted air.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.calendar import TIME_OF_DAY_BANDS, TIME_OF_DAY_OTHER, epoch_hours, station_id, time_id
from aerolith.functions.compass import SECTORS
from aerolith.functions.labels import GUIDELINES, ratio_label, rounded_mean
from aerolith.operators import geo
from aerolith.operators.airpaths import crossed_areas
from aerolith.operators.components import connected_components
from aerolith.operators.joins import sized_broadcast, unique_stations, with_cut_points
from aerolith.plans import common
from aerolith.plans.analytics import monthly_station_means
from aerolith.plans.features import (
    FEATURE_TABLE_SQL, build_features, checkpointed_cut_points, feature_table, flat_cut_points, guideline_label_columns,
    quantile_label_columns, station_daily_means, with_means,
)
from aerolith.plans.stations import enriched_stations
from aerolith.schema import LEVELS
from aerolith.session import written_table
from aerolith.sources.tables import read_table

POLLUTANTS = ["so2", "no", "no2", "nox", "co", "ox", "nmhc", "ch4", "thc", "spm", "pm25"]
SAME_VALUE = 1e-9
SAME_PLACE_KM = 0.001
PLACE_RELATIONS = ["prefecture_en", "city_en", "street_en", "pincode"]
WORD_BITS = 62  # states kept in one number
TIME_RELATIONS = ["hour", "year", "month_name", "weekday_name", "time_of_day", "dayType", "workType", "tHT"]

# Air is followed back from noon for so many hours, a day at most.
PATH_HOURS = 24
PATH_START_HOUR = 12
AREA_DEGREES = 0.25
# Columns that can set a condition, in the order in which they are combined: those
# with many values first, and several of those with few values at once.
CONDITION_STEPS = [["prefecture_en", "month_name"], ["wd_dir", "time_of_day"], ["dayType", "workType", "sp_label"],
                   ["ws_label", "temp_label", "hum_label"]]
CONDITION_COLUMNS = ["prefecture_en", "month_name", "time_of_day", "dayType", "workType", "wd_dir", "sp_label",
                     "ws_label", "temp_label", "hum_label"]
# Values of all these columns but the first are kept as four bits each of one number.
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]
CONDITION_VALUES = {
    "month_name": MONTHS,
    "time_of_day": [*dict.fromkeys([*(name for *_, name in TIME_OF_DAY_BANDS), TIME_OF_DAY_OTHER])],
    "dayType": ["weekend", "weekDay"], "workType": ["holiday", "workday"], "wd_dir": SECTORS,
    **{name: LEVELS for name in ("sp_label", "ws_label", "temp_label", "hum_label")}}
VALUE_BITS = 4
GUIDELINE_POLLUTANTS = ["so2", "ox", "spm", "co", "pm25", "no2"]
# A condition is reported if it holds for one in so many labelled readings.
CONDITION_SUPPORT = 100


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def pollutant_trends(spark: SparkSession, root: str) -> DataFrame:
    """Yearly change of each station and pollutant, and its significance.

    A seasonal Kendall test: monthly means are compared only with the same
    calendar month of other years. The slope is the median yearly change.
    """
    named = F.map_from_arrays(F.array(*map(F.lit, POLLUTANTS)), F.array(*[f"{p}_mean" for p in POLLUTANTS]))
    values = monthly_station_means(spark, root).select(
        "stationid", "year", "month", F.explode(named).alias("pollutant", "value")).filter(_finite(F.col("value")))
    series = ["stationid", "pollutant"]
    months = values.groupBy(*series, "month").agg(
        F.sort_array(F.collect_list(F.struct("year", "value"))).alias("v"))  # a value a year
    k = F.size("v")
    pairs = F.flatten(F.transform("v", lambda a: F.transform(
        F.filter("v", lambda b: b["year"] > a["year"]),
        lambda b: F.struct((b["value"] - a["value"]).alias("d"), (b["year"] - a["year"]).alias("years")))))
    by_month = months.select(*series, k.alias("k"), (k * (k - 1) * (2 * k + 5) / 18).alias("variance"),
                             pairs.alias("pairs"))
    spread = by_month.select(*series, F.explode("pairs").alias("p")).select(
        *series, F.when(F.abs("p.d") <= SAME_VALUE, 0.0).otherwise(F.col("p.d")).alias("d"), "p.years")
    slopes = spread.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.median(F.col("d") / F.col("years")).alias("slope_per_year"),
        F.sum(F.signum("d")).cast("long").alias("s"))
    totals = by_month.groupBy(*series).agg(F.sum("k").alias("n_months"), F.sum("variance").alias("variance"))
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("variance"))
    return slopes.join(totals, series).select(*series, "n_months", "n_pairs", "slope_per_year", "s", z.alias("z"))


def _located(stations: DataFrame) -> DataFrame:
    return stations.filter(F.col("lat").between(-90.0, 90.0) & F.col("lon").isNotNull() & ~F.isnan("lon"))


def _within_reach(points: DataFrame, stations: DataFrame) -> DataFrame:
    """``points`` (with lat, lon) beside every station at most 50 km away."""
    cells = geo.place_cells(stations.select(F.col("stationid").alias("near"), "lat", "lon")).select(
        "near", F.col("lat").alias("_slat"), F.col("lon").alias("_slon"), "_band", "_col")
    distance = geo.haversine_km(F.col("lat"), F.col("lon"), F.col("_slat"), F.col("_slon"))
    return (geo.point_cells(points).join(cells, ["_band", "_col"]).withColumn("km", distance)
            .filter(F.col("km") <= geo.DEFAULT_MAX_KM).drop("_band", "_col", "_slat", "_slon"))


def regional_pm25_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Polluted station-days joined over neighbouring stations and days.

    A station-day whose daily PM2.5 label is worse than safe is linked to those
    of the same or a neighbouring station on the same or the next day; an
    episode is everything linked over any number of steps.
    """
    stations = unique_stations(enriched_stations(spark, root))
    label = ratio_label(rounded_mean(F.col("pm25_daily_mean")), GUIDELINES["pm25"])
    # The key sorts by date first, so an episode's root is its first station-day.
    days = station_daily_means(spark, root).filter(F.col("date").isNotNull() & (label != "safe")).select(
        "stationid", "date", "pm25_daily_mean", F.concat_ws("|", "date", "stationid").alias("node")).checkpoint()
    located = _located(stations)
    near = _within_reach(located.select("stationid", "lat", "lon"), located).select("stationid", "near")
    near = near.union(days.select("stationid", F.col("stationid").alias("near"))).distinct()
    reach = days.join(near, "stationid").select(
        "node", "near", F.explode(F.array("date", F.date_add("date", 1))).alias("day"))
    other = days.select(F.col("stationid").alias("near"), F.col("date").alias("day"), F.col("node").alias("b"))
    roots = connected_components(reach.join(other, ["near", "day"]).select(F.col("node").alias("a"), "b"))
    member = days.join(roots, "node", "left").join(stations.select("stationid", "prefecture_en"), "stationid", "left")
    episodes = member.groupBy(F.coalesce("root", "node").alias("first")).agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count_distinct("stationid").alias("n_stations"), F.count(F.lit(1)).alias("n_station_days"),
        F.max("pm25_daily_mean").alias("peak_pm25"),
        F.array_sort(F.collect_set("prefecture_en")).alias("prefectures"))
    return episodes.select("start_date", F.expr("substring(first, 12)").alias("first_station"), "end_date",
                           "n_stations", "n_station_days", "peak_pm25", "prefectures")


def place_pm25_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Annual mean PM2.5 at every gazetteer place near a station.

    Stations within 50 km count by the inverse square of their distance; those
    at the place itself count alone.
    """
    yearly = station_daily_means(spark, root).filter(_finite(F.col("pm25_daily_mean"))).groupBy(
        F.col("stationid").alias("near"), F.year("date").alias("year")).agg(F.avg("pm25_daily_mean").alias("value"))
    places = _located(read_table(spark, root, "gazetteer").select("place_id", "lat", "lon"))
    # Estimated once for each point, so places that share a point agree.
    reached = _within_reach(places.select("lat", "lon").distinct(),
                            _located(unique_stations(enriched_stations(spark, root)))).join(yearly, "near")
    here = F.col("km") < SAME_PLACE_KM
    weight = F.when(~here, 1 / (F.col("km") * F.col("km")))
    points = reached.groupBy("lat", "lon", "year").agg(
        F.coalesce(F.avg(F.when(here, F.col("value"))),
                   F.sum(weight * F.col("value")) / F.sum(weight)).alias("estimate"),
        F.min("value").alias("least"), F.max("value").alias("most"), F.count(F.lit(1)).alias("n_stations"))
    return places.join(points, ["lat", "lon"]).select(
        "place_id", "year", F.greatest("least", F.least("most", "estimate")).alias("pm25_estimate"), "n_stations")


def hourly_states(readings: DataFrame, cuts: DataFrame) -> DataFrame:
    """``sid, relation, object, tid``: the distinct wind sectors and labels of each station and hour.

    A reading's states are kept as bits of two numbers, which are small to shuffle
    and merge by "or". Labels of single values are found first, so that only
    the measures with means over time are dealt out by day.
    """
    names = {"wd_dir": SECTORS, **{name: LEVELS for name in (*guideline_label_columns(), *quantile_label_columns())}}
    states = [(relation, value) for relation, values in names.items() for value in values]

    def bits(labels: dict[str, Column], word: int) -> Column:
        """The states that ``labels`` hold, of those with a place in this word."""
        found = F.lit(0).cast("long")
        for relation, label in labels.items():
            at = [divmod(states.index((relation, value)), WORD_BITS) for value in names[relation]]
            if any(w == word for w, _ in at):
                values = F.array(*[F.lit((w == word) << bit).cast("long") for w, bit in at])
                place = F.array_position(F.array(*[F.lit(v) for v in names[relation]]), label).cast("int")
                found = found.bitwiseOR(F.when(label.isNotNull(), F.element_at(values, place)).otherwise(
                    F.lit(0).cast("long")))
        return found

    guideline = guideline_label_columns()
    over_time = {name: guideline.pop(name) for name in ("co_label", "pm25_label", "no2_label")}
    timed = with_cut_points(readings, flat_cut_points(cuts)).filter(
        F.col("obsdate").isNotNull())
    single = common.add_compass(timed).withColumns({**guideline, **quantile_label_columns()})
    labels = {name: F.col(name) for name in names if name not in over_time}
    words = range(-(-len(states) // WORD_BITS))
    rows = with_means(single.select("stationid", "obsdate", "co", "pm25", "no2",
                                    *[bits(labels, w).alias(f"_w{w}") for w in words])).withColumns(over_time)
    labels = {name: F.col(name) for name in over_time}
    hours = rows.groupBy(station_id(F.col("stationid")).alias("sid"), time_id(F.col("obsdate")).alias("tid")).agg(
        *[F.bit_or(F.col(f"_w{w}").bitwiseOR(bits(labels, w))).alias(f"_w{w}") for w in words])
    listed = F.array(*[F.struct(F.lit(i // WORD_BITS).alias("word"), F.lit(i % WORD_BITS).alias("bit"),
                                F.lit(relation).alias("relation"), F.lit(value).alias("object"))
                       for i, (relation, value) in enumerate(states)])
    word = F.coalesce(*[F.when(F.col("s.word") == w, F.col(f"_w{w}")) for w in words])
    return hours.withColumn("s", F.explode(listed)).filter(F.getbit(word, F.col("s.bit")) == 1).select(
        "sid", "s.relation", "s.object", "tid")


def temporal_graph_facts(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as distinct facts: about places of stations, about
    hours, and about the state of a station in an hour."""
    readings = common.readings(spark, root)
    cuts = checkpointed_cut_points(readings)
    features = build_features(readings, enriched_stations(spark, root), common.calendar_table(spark, root), cuts=cuts)

    def facts(subject: str, relations: list[str]) -> DataFrame:
        named = F.create_map(*chain.from_iterable((F.lit(r), F.col(r).cast("string")) for r in relations))
        # Equal rows fuse before they are spread into facts.
        rows = features.select(F.col(subject).alias("subject"), *relations).distinct()
        return rows.select("subject", F.explode(named).alias("relation", "object"),
                           F.lit(None).cast("string").alias("time_id")).distinct()

    # The three kinds differ in their relations, and each holds a fact once.
    return facts("sid", PLACE_RELATIONS).union(facts("tid", TIME_RELATIONS)).union(
        hourly_states(readings, cuts)).filter(
        F.col("subject").isNotNull() & F.col("object").isNotNull())


def hourly_winds(readings: DataFrame, located: DataFrame) -> DataFrame:
    """Mean wind of each located station and clock hour, with the day whose paths meet it.

    ``east`` and ``north`` (m/s) point to where the wind comes from; ``back`` is
    how many hours before the start of the paths the hour begins.
    """
    ws, wd = F.col("ws"), F.radians("wd")
    hour = epoch_hours(F.col("obsdate")) - PATH_START_HOUR
    measured = readings.filter(F.col("obsdate").isNotNull() & ws.between(0, 99) & F.col("wd").between(0, 360)).select(
        (F.floor(hour / 24) + 1).cast("long").alias("day"), (24 - F.pmod(hour, F.lit(24))).cast("int").alias("back"),
        F.col("stationid").alias("near"), (ws * F.sin(wd)).alias("east"), (ws * F.cos(wd)).alias("north"))
    # Dealt out by day at once, so that paths find the means where they are made.
    hours = measured.repartition("day").groupBy("day", "back", "near").agg(
        F.avg("east").alias("east"), F.avg("north").alias("north"))
    places = located.filter(_finite(F.col("lon"))).select(
        F.col("stationid").alias("near"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"))
    return hours.join(sized_broadcast(places), "near")


def pm25_source_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas that air crossed on its way to the stations, and how often it ended in a polluted day.

    From each station-day with a PM2.5 label the air is followed back hour by
    hour, against the wind at the nearest station that measured one.
    """
    located = _located(unique_stations(enriched_stations(spark, root))).checkpoint()
    label = ratio_label(rounded_mean(F.col("pm25_daily_mean")), GUIDELINES["pm25"])
    paths = station_daily_means(spark, root).filter(F.col("pm25_daily_mean").isNotNull()).join(
        sized_broadcast(located), "stationid").select(
        F.unix_date("date").cast("long").alias("day"), "lat", "lon", (label != "safe").alias("polluted"))
    areas = crossed_areas(hourly_winds(common.readings(spark, root), located), paths, PATH_HOURS, AREA_DEGREES).groupBy(
        "cell_lat", "cell_lon").agg(F.sum("n_paths").alias("n_paths"), F.sum("n_polluted").alias("n_polluted"))
    return areas.withColumn("share", F.col("n_polluted") / F.col("n_paths"))


def _packed_values() -> Column:
    """The values of ``CONDITION_VALUES`` as one number, with zeros for NULL."""
    places = [F.coalesce(F.array_position(F.array(*map(F.lit, values)), F.col(name)), F.lit(0)).cast("long")
              for name, values in CONDITION_VALUES.items()]
    return reduce(Column.bitwiseOR, [F.shiftleft(place, VALUE_BITS * i) for i, place in enumerate(places)])


def _value_mask(names: list[str]) -> int:
    return sum((2 ** VALUE_BITS - 1) << VALUE_BITS * i for i, name in enumerate(CONDITION_VALUES) if name in names)


def _unpacked_values() -> list[Column]:
    places = [F.shiftright("packed", VALUE_BITS * i).bitwiseAND(F.lit(2 ** VALUE_BITS - 1)).cast("int")
              for i in range(len(CONDITION_VALUES))]
    return [F.when(place > 0, F.element_at(F.array(*map(F.lit, values)), F.greatest(place, F.lit(1)))).alias(name)
            for place, (name, values) in zip(places, CONDITION_VALUES.items())]


def pollution_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of place, season, time, wind and weather that go with polluted air.

    Readings are first added up by the values of all ten columns. Columns are then
    combined step by step: each row counts both with its value and without one.
    After each step only conditions with enough readings go on, because no
    condition can hold more often than a part of it. Nine of the columns travel
    as one number, which is small to shuffle.
    """
    counts = [f"{kind}_{p}" for p in GUIDELINE_POLLUTANTS for kind in ("n", "bad")]
    sums = [F.sum(c).alias(c) for c in counts]
    values = ["prefecture_en", "packed"]
    rows = written_table(feature_table(spark, root).filter(F.col("obsdate").isNotNull()).groupBy(
        "prefecture_en", _packed_values().alias("packed")).agg(*[a for p in GUIDELINE_POLLUTANTS for a in (
            F.count(f"{p}_label").alias(f"n_{p}"), F.count_if(F.col(f"{p}_label") != "safe").alias(f"bad_{p}"))]),
        "conditions")
    total = {c: n or 0 for c, n in rows.agg(*sums).first().asDict().items()}
    frequent = {p: (F.col(f"n_{p}") > 0) & (F.col(f"n_{p}") * CONDITION_SUPPORT >= total[f"n_{p}"])
                for p in GUIDELINE_POLLUTANTS}
    combined: list[str] = []
    for step in CONDITION_STEPS:
        for name in step:
            if name in CONDITION_VALUES:
                without = F.col("packed").bitwiseAND(F.lit(~_value_mask([name])).cast("long"))
                rows = rows.withColumn("packed", F.explode(F.array_distinct(F.array("packed", without))))
            else:
                rows = rows.withColumn(name, F.explode(F.array_distinct(F.array(name, F.lit(None)))))
        rows = written_table(rows.groupBy(*values).agg(*sums), "conditions")
        combined += step
        # At most CONDITION_SUPPORT conditions for each pollutant and set of columns.
        within = F.col("packed").bitwiseAND(F.lit(_value_mask(combined)).cast("long"))
        part = [F.col("prefecture_en"), within.alias("part")]
        kept = rows.groupBy(*part).agg(*sums).filter(reduce(or_, frequent.values())).select(
            F.struct("prefecture_en", "part").alias("_kept"))
        rows = rows.join(sized_broadcast(kept), F.struct(*part) == F.col("_kept"), "left_semi")
    found = F.array(*[F.when(frequent[p], F.struct(
        F.lit(p).alias("pollutant"), F.col(f"n_{p}").alias("n_rows"), F.col(f"bad_{p}").alias("n_polluted"),
        F.lit(total[f"bad_{p}"] / total[f"n_{p}"] if total[f"n_{p}"] else 0.0).alias("usual")))
        for p in GUIDELINE_POLLUTANTS])
    rules = rows.filter(F.col("prefecture_en").isNotNull() | (F.col("packed") != 0)).select(
        "prefecture_en", *_unpacked_values(), F.explode(F.array_compact(found)).alias("r"))
    return rules.select("r.pollutant", *CONDITION_COLUMNS, "r.n_rows", "r.n_polluted",
                        (F.col("r.n_polluted") / F.col("r.n_rows") / F.nullif("r.usual", F.lit(0.0))).alias("lift"))


# Cross-check in DuckDB: every combination of columns is counted, then the rare ones go.
_CONDITIONS_SQL = ", ".join(CONDITION_COLUMNS)

POLLUTION_CONDITIONS_SQL = f"""
WITH f AS (SELECT * FROM ({FEATURE_TABLE_SQL}) WHERE obsdate IS NOT NULL),
c AS (
  SELECT {_CONDITIONS_SQL}, {', '.join(f"count({p}_label) AS n_{p}, count(*) FILTER ({p}_label <> 'safe') AS bad_{p}"
                                       for p in GUIDELINE_POLLUTANTS)}
  FROM f GROUP BY CUBE ({_CONDITIONS_SQL})
  HAVING {' AND '.join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in CONDITION_COLUMNS)}),
p AS ({' UNION ALL '.join(f"SELECT '{p}' AS pollutant, {_CONDITIONS_SQL}, n_{p} AS n_rows, bad_{p} AS n_polluted FROM c"
                          for p in GUIDELINE_POLLUTANTS)}),
t AS (SELECT pollutant, n_rows AS n, n_polluted AS bad FROM p WHERE coalesce({_CONDITIONS_SQL}) IS NULL)
SELECT p.*, n_polluted / n_rows / nullif(bad / n, 0) AS lift
FROM p JOIN t USING (pollutant)
WHERE coalesce({_CONDITIONS_SQL}) IS NOT NULL AND n_rows > 0 AND n_rows * 100 >= n
"""
