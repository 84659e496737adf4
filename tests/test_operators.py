"""Operators on small rows built here, and properties against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.operators import geo
from aerolith.operators.joins import ambiguous_station_ids, unique_stations, with_station
from aerolith.operators.windows import daily_station_means, station_time_means
from aerolith.schema import READING_SCHEMA

OBS = T.StructType([T.StructField("stationid", T.StringType()),
                    T.StructField("obsdate", T.TimestampNTZType()),
                    T.StructField("co", T.DoubleType()), T.StructField("pm25", T.DoubleType())])


def _at(h, m=0, day=1):
    return dt.datetime(2024, 3, day, 0, 0) + dt.timedelta(hours=h, minutes=m)


def _roll(spark, rows):
    df = spark.createDataFrame(rows, OBS)
    out = station_time_means(df, rolling={"r": "co"}, daily={"d": "pm25"})
    return out.orderBy("obsdate", "co").collect()


def test_rolling_frame_includes_both_ends(spark):
    rows = [("S", _at(h), float(h), None) for h in range(10)]
    got = {r.obsdate.hour: r.r for r in _roll(spark, rows)}
    assert got[8] == 4.0 and got[9] == 5.0


def test_rolling_gaps_and_peers(spark):
    rows = [("S", _at(0), 10.0, None), ("S", _at(8), 20.0, None), ("S", _at(17), 30.0, None),
            ("T", _at(3), 1.0, None), ("T", _at(3), 3.0, None)]
    got = [(r.stationid, r.r) for r in _roll(spark, rows)]
    assert sorted(got) == sorted([("S", 10.0), ("S", 15.0), ("S", 30.0), ("T", 2.0), ("T", 2.0)])


def test_rolling_crosses_midnight_and_nulls(spark):
    rows = [("S", _at(20), 4.0, None), ("S", _at(23), None, None), ("S", _at(27), 8.0, None),
            ("S", None, 100.0, 5.0), ("S", _at(30), float("nan"), None)]
    got = {r.obsdate: r.r for r in _roll(spark, rows)}
    assert got[_at(27)] == 6.0          # 20:00 and 03:00 next day, NULL skipped
    assert got[_at(20)] == 4.0
    assert got[None] is None
    assert math.isnan(got[_at(30)])


def test_daily_mean_repeats_and_skips_nulls(spark):
    rows = [("S", _at(1), None, 30.0), ("S", _at(5), None, None), ("S", _at(9), None, 50.0),
            ("S", _at(25), None, 7.0)]
    got = {r.obsdate: r.d for r in _roll(spark, rows)}
    assert got[_at(1)] == got[_at(5)] == got[_at(9)] == 40.0
    assert got[_at(25)] == 7.0
    days = daily_station_means(spark.createDataFrame(rows, OBS), {"m": "pm25"}).collect()
    assert sorted((r.date.day, r.m, r.n_rows) for r in days) == [(1, 40.0, 3), (2, 7.0, 1)]


def test_rolling_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for s in ["A", "B"]:
        t = dt.datetime(2024, 1, 1)
        for _ in range(400):
            t += dt.timedelta(minutes=rnd.choice([0, 10, 60, 60, 60, 240, 600]))
            rows.append((s, t, rnd.choice([None, round(rnd.random() * 5, 3)]), None))
    got = {(r.stationid, r.obsdate, r.co): r.r for r in _roll(spark, rows)}
    for s, t, co, _ in rows:
        window = [c for s2, t2, c, _ in rows if s2 == s and t - dt.timedelta(hours=8) <= t2 <= t
                  and c is not None]
        expect = sum(window) / len(window) if window else None
        g = got[(s, t, co)]
        assert (g is None and expect is None) or math.isclose(g, expect, rel_tol=1e-12)


def test_long_windows_match_brute_force(spark):
    rnd = random.Random(17)
    rows = [("A", None, 3.0, 1.0), ("B", None, None, None)]
    for s in ["A", "B"]:
        t = dt.datetime(1969, 12, 1)
        for _ in range(500):
            t += dt.timedelta(minutes=rnd.choice([0, 0, 10, 60, 600, 1440, 7200]))
            rows.append((s, t, rnd.choice([None, round(rnd.random() * 5, 3)]), 1.0))
    rows.append(("A", t + dt.timedelta(days=9), float("nan"), 2.0))
    df = spark.createDataFrame(rows, OBS)
    for hours in (24, 720):
        out = station_time_means(df, rolling={"r": "co"}, daily={"d": "pm25"}, lookback_hours=hours)
        assert out.columns == [*df.columns, "r", "d"]
        got = out.collect()
        assert len(got) == len(rows)
        for r in got:
            window = [c for s, t, c, _ in rows if r.obsdate and t and s == r.stationid and c is not None
                      and r.obsdate - dt.timedelta(hours=hours) <= t <= r.obsdate]
            expect = sum(window) / len(window) if window else None
            assert (r.r is None) == (expect is None)
            assert expect is None or math.isclose(r.r, expect, rel_tol=1e-12) or (
                math.isnan(r.r) and math.isnan(expect))


def test_nearest_place_matches_brute_force(spark):
    rnd = random.Random(11)
    places = [(i, 30 + rnd.random() * 15, 128 + rnd.random() * 18) for i in range(600)]
    places += [(1000, 89.9, 10.0), (1001, 89.95, -170.0), (1002, 0.0, 179.9), (1003, 0.0, -179.95)]
    points = [(30 + rnd.random() * 15, 128 + rnd.random() * 18) for _ in range(80)]
    # A town, where places are found in small cells, and two that tie at the edge of the first search.
    places += [(2000 + i, 36 + rnd.random() / 10, 140 + rnd.random() / 10) for i in range(300)]
    points += [(36 + rnd.random() / 8, 140 + rnd.random() / 8) for _ in range(40)]
    edge = math.degrees(50 / 16 / 6371)
    places += [(3001, 20.0 + edge, 100.0), (3000, 20.0 - edge, 100.0)]
    points += [(20.0, 100.0), (89.99, 100.0), (0.1, -179.99), (0.0, 180.2), (95.0, 10.0), (-91.0, 0.0)]
    pdf = spark.createDataFrame(places, "place_id long, lat double, lon double")
    qdf = spark.createDataFrame(points, "lat double, lon double")
    got = {(r.lat, r.lon): (r.place_id, r.distance_km) for r in geo.nearest_places(
        qdf, pdf, levels=(1 / 16, 1 / 4, 1.0)).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = (math.sin((p2 - p1) / 2) ** 2
             + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2)
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, x)))

    for lat, lon in points:
        if not -90 <= lat <= 90:
            assert (lat, lon) not in got
            continue
        cands = [(hav(lat, lon, plat, plon), pid) for pid, plat, plon in places]
        cands = [c for c in cands if c[0] <= 50.0]
        if not cands:
            assert (lat, lon) not in got
            continue
        dmin = min(c[0] for c in cands)
        best = min(pid for d, pid in cands if d <= dmin + 1e-9)
        assert got[(lat, lon)][0] == best, (lat, lon)


def test_cache_split_and_refresh_rerun(spark):
    cache = spark.createDataFrame([(35.0, 139.0, None, None, None, None),
                                   (36.0, 140.0, "P", "C", "S", "0123")], geo_schema())
    points = spark.createDataFrame([(35.0, 139.0), (36.0, 140.0), (36.0, 140.00001)],
                                   "lat double, lon double")
    places = spark.createDataFrame([(1, 36.0, 140.0001, {"state": "Q", "postcode": "0999"})],
                                   "place_id long, lat double, lon double, address map<string,string>")
    split = {(r.lat, r.lon): r.hit for r in geo.split_cached(points, cache).collect()}
    assert split == {(35.0, 139.0): True, (36.0, 140.0): True, (36.0, 140.00001): False}
    fresh = geo.refresh_cache(cache, points, places)
    rows = {(r.lat, r.lon): (r.prefecture, r.pincode) for r in fresh.collect()}
    assert rows[(36.0, 140.00001)] == ("Q", "0999") and rows[(35.0, 139.0)] == (None, None)
    assert fresh.count() == 3
    again = geo.split_cached(points, fresh).filter(~F.col("hit")).count()
    assert again == 0
    assert geo.refresh_cache(fresh, points, places).count() == 3


def geo_schema():
    return "lat double, lon double, prefecture string, city string, street string, pincode string"


def test_station_join_never_multiplies(spark):
    stations = spark.createDataFrame([
        ("01101010", "A", None, None, None, None, 1.0, 2.0),
        ("01101010", "A", None, None, None, None, 1.0, 2.0),
        ("02", "B", None, None, None, None, 1.0, 2.0),
        ("02", "B", None, None, None, None, 1.5, 2.0)],
        "stationid string, stationname string, prefecture_en string, city_en string, "
        "street_en string, pincode string, lat double, lon double")
    obs = spark.createDataFrame([("01101010",), ("1101010",), ("02",), ("03",)], "stationid string")
    out = {r.stationid: r.stationname for r in with_station(obs, stations).collect()}
    assert out == {"01101010": "A", "1101010": None, "02": None, "03": None}
    amb = [tuple(r) for r in ambiguous_station_ids(stations).collect()]
    assert amb == [("02", 2, 2)]
    assert unique_stations(stations).count() == 1


def test_sized_broadcast_falls_back_beyond_limit(spark):
    from aerolith.operators.joins import sized_broadcast
    big = spark.range(50).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(sized_broadcast(small, max_rows=10), "k")
        plain = big.join(sized_broadcast(small, max_rows=2), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
        assert hinted.count() == plain.count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_spread_only_when_under_split(spark):
    from aerolith.sources.tables import spread
    wide = spark.range(0, 1000, numPartitions=16)
    assert spread(wide, 8) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    spread_out = spread(narrow, 8)
    assert spread_out.rdd.getNumPartitions() == 8 and spread_out.count() == 1000


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _one_reading(spark, root):
    """A table of one reading, made up for the test: 1.5 m/s of wind, nothing else."""
    import datetime as dt

    from aerolith.schema import MEASURES, READING_SCHEMA
    at = dt.datetime(2024, 5, 1, 1)
    spark.createDataFrame([("00000001", at, *[1.5 if m == "ws" else None for m in MEASURES], at, "made-up.csv", 1)],
                          READING_SCHEMA).write.parquet(f"{root}/readings.parquet")
    return root
