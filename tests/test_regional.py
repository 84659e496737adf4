"""Trends, episodes, estimates and facts against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np

from aerolith.operators.airpaths import crossed_areas, nearest_points
from aerolith.operators.joins import unique_stations
from aerolith.plans import regional
from aerolith.plans.analytics import monthly_station_means
from aerolith.plans.stations import enriched_stations
from tests.compare import assert_same


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = (math.sin((q - p) / 2) ** 2
         + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _points(spark, root):
    return {r.stationid: (r.lat, r.lon) for r in unique_stations(enriched_stations(spark, root)).collect()
            if r.lat is not None and r.lon is not None and -90 <= r.lat <= 90}


def test_pollutant_trends(spark, sf0001):
    series = defaultdict(lambda: defaultdict(dict))
    for r in monthly_station_means(spark, sf0001).collect():
        for p in regional.POLLUTANTS:
            v = r[f"{p}_mean"]
            if v is not None and math.isfinite(v):
                series[r.stationid, p][r.month][r.year] = v
    want = {}
    for key, months in series.items():
        pairs = [(0.0 if abs(v[b] - v[a]) <= 1e-9 else v[b] - v[a], b - a)
                 for v in months.values() for a in v for b in v if b > a]
        if pairs:
            s = sum((d > 0) - (d < 0) for d, _ in pairs)
            var = sum(len(v) * (len(v) - 1) * (2 * len(v) + 5) / 18 for v in months.values())
            want[key] = (sum(map(len, months.values())), len(pairs), statistics.median(d / n for d, n in pairs), s,
                         0.0 if s == 0 else (s - math.copysign(1, s)) / math.sqrt(var))
    got = {(r.stationid, r.pollutant): tuple(r)[2:] for r in regional.pollutant_trends(spark, sf0001).collect()}
    assert got.keys() == want.keys() and want
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for k in want for a, b in zip(got[k], want[k]))


def test_states_of_an_hour_merge_before_they_are_spread(spark, sf0001):
    plan = regional.temporal_graph_facts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange hashpartitioning" in line and "time_id#" in line and "object#" in line
                   and "tid#" in line for line in plan.splitlines())
    assert "bit_or" in plan


def test_pollution_conditions(spark, sf0001):
    assert assert_same(regional.pollution_conditions(spark, sf0001), sf0001, regional.POLLUTION_CONDITIONS_SQL) > 0


def test_conditions_are_counted_by_small_keys(spark, sf0001):
    counted = spark.read.parquet(*regional.pollution_conditions(spark, sf0001).inputFiles())
    assert [name for name, kind in counted.dtypes if kind == "string"] == ["prefecture_en"]


def test_nearest_points_among_many():
    # Made-up points on a coarse grid, so that many distances are equal.
    rng = np.random.default_rng(3)
    for n in (1, 9, 400):
        (lat, lon), (to_lat, to_lon) = (np.round([35, 135] + rng.normal(size=(k, 2)), 1).T for k in (300, n))
        got = nearest_points(lat, lon, to_lat, to_lon)
        for i, point in enumerate(zip(lat, lon)):
            km, first = min((round(_km(point, goal), 9), j) for j, goal in enumerate(zip(to_lat, to_lon)))
            assert got[i] == (first if km <= 50 else -1)


def test_paths_are_not_compared_with_all_winds_around(spark, sf0001):
    plan = regional.pm25_source_areas(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "_band" not in plan and "/paths-" not in plan
    assert "FlatMapCoGroupsInPandas" in plan


def test_days_without_winds_or_paths(spark):
    winds = spark.createDataFrame([(1, 1, "a", 35.1, 135.1, 0.0, 10.0)],
                                  "day long, back int, near string, near_lat double, near_lon double, east double, north double")
    paths = spark.createDataFrame([(2, 35.1, 135.1, True), (2, 35.1, 135.1, False)],
                                  "day long, lat double, lon double, polluted boolean")
    assert [tuple(r) for r in crossed_areas(winds, paths, 24, 0.25).collect()] == [(35.0, 135.0, 2, 1)]
    assert crossed_areas(winds, paths.filter("day = 1"), 24, 0.25).count() == 0
