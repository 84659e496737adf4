"""End-to-end jobs: written outputs, round trips, reruns and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aerolith.operators import geo
from aerolith.plans import calendar, stations
from aerolith.sources.sinks import write_export_csv, write_parquet
from aerolith.sources.tables import read_csv_records, read_raw_csv, read_table


def test_csv_round_trip_keeps_text(spark, tmp_out):
    # Made-up station rows for the test: leading zeros, padding, quotes.
    rows = [("01101010", ' 札幌 "北" ', "0600001"), ("00000001", None, "")]
    df = spark.createDataFrame(rows, "stationid string, stationname string, pincode string")
    write_export_csv(df, f"{tmp_out}/dim")
    back = read_raw_csv(spark, f"{tmp_out}/dim", ["stationid", "stationname", "pincode"])
    got = {r.stationid: (r.stationname, r.pincode) for r in back.collect()}
    assert got["01101010"] == (' 札幌 "北" ', "0600001")
    assert got["00000001"][0] is None


def test_only_files_with_quoted_line_breaks_are_read_whole(spark, tmp_out):
    os.makedirs(f"{tmp_out}/in")
    with open(f"{tmp_out}/in/large.csv", "w") as out:
        out.write("stationid,remarks\n" + '01,"a, b"\n' * 50_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        records = read_csv_records(spark, f"{tmp_out}/in")
        assert records.rdd.getNumPartitions() > 3
        assert records.filter("damaged_record IS NULL AND remarks = 'a, b'").count() == 50_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_enrichment_rerun_looks_nothing_up(spark, sf001, tmp_out):
    info = read_table(spark, sf001, "station_info")
    gaz = read_table(spark, sf001, "gazetteer")
    cache0 = f"{tmp_out}/cache0"
    write_parquet(read_table(spark, sf001, "geocache"), cache0)
    first = stations.run_enrichment(spark, info, [cache0], gaz, f"{tmp_out}/st1", f"{tmp_out}/cache1")
    assert first["stations"] == info.count()
    refreshed = spark.read.parquet(f"{tmp_out}/cache1")
    pts = stations.located_points(stations.with_coordinates(info))
    from aerolith.operators.geo import split_cached
    assert split_cached(pts, refreshed).filter(~F.col("hit")).count() == 0
    assert refreshed.select("lat", "lon").distinct().count() == refreshed.count()
    second = stations.run_enrichment(spark, info, [cache0, f"{tmp_out}/cache1"], gaz,
                                     f"{tmp_out}/st2", f"{tmp_out}/cache2")
    assert second["cache_entries"] == first["cache_entries"]
    a = read_raw_csv(spark, f"{tmp_out}/st1").collect()
    b = read_raw_csv(spark, f"{tmp_out}/st2").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_missing_geolocation_column_fails(spark):
    import pytest
    df = spark.createDataFrame([(" 1 ", "x")], "stationid string, place string")
    with pytest.raises(ValueError):
        stations.with_coordinates(df)
    ok = spark.createDataFrame([("1", "(139.7,35.6)")], "stationid string, ` GeoLocation ` string")
    assert stations.with_coordinates(ok).first().lat == 35.6


def test_calendar_csv(spark, sf001, tmp_out):
    rules = read_table(spark, sf001, "holiday_rules")
    n = calendar.run_calendar(spark, rules, f"{tmp_out}/cal")
    back = spark.read.option("header", True).csv(f"{tmp_out}/cal").collect()
    assert n == len(back) == calendar.holiday_calendar(spark, sf001).count()
    dates = [r.date for r in back]
    assert dates == sorted(dates) and all(len(d) == 10 and d[4] == "-" for d in dates)


def _single_parquet(folder: str) -> str:
    parts = [p for p in os.listdir(folder) if p.endswith(".parquet")]
    if len(parts) > 1:
        raise AssertionError("expected one part file")
    return os.path.join(folder, parts[0])


def test_failed_write_keeps_the_earlier_table(spark, tmp_out):
    path = f"{tmp_out}/table"
    assert write_parquet(spark.range(5), path) is None
    broken = spark.range(100).withColumn("id", F.when(F.col("id") == 99, F.raise_error(F.lit("broken"))).otherwise(
        F.col("id")))
    with pytest.raises(Exception, match="broken"):
        write_parquet(broken, path)
    assert spark.read.parquet(path).count() == 5 and os.listdir(tmp_out) == ["table"]
    replaced = write_parquet(spark.read.parquet(path).union(spark.range(3)), path)
    assert spark.read.parquet(path).count() == 8 and spark.read.parquet(replaced).count() == 5


def test_clustered_table_has_files_to_skip(spark, sf001, tmp_out):
    import pyarrow.parquet as pq
    readings = read_table(spark, sf001, "readings").filter("obsdate IS NOT NULL").select("stationid", "obsdate", "no2")
    station, month = readings.groupBy("stationid", F.date_trunc("month", "obsdate").cast("timestamp_ntz").alias("m")) \
        .count().orderBy(F.desc("count"), "stationid", "m").first()[:2]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        write_parquet(readings, f"{tmp_out}/t", cluster_by=["stationid", "obsdate"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    files = [pq.ParquetFile(f"{tmp_out}/t/{f}").metadata for f in os.listdir(f"{tmp_out}/t") if f.endswith(".parquet")]
    last = month + dt.timedelta(days=31)

    def may_match(meta):
        ids, times = (meta.row_group(0).column(i).statistics for i in (0, 1))
        return ids.min <= station <= ids.max and times.min <= last and times.max >= month

    assert len(files) >= 30 and sum(map(may_match, files)) <= len(files) / 5


def test_stopped_lookups_go_on_where_they_were(spark, tmp_out, monkeypatch):
    points = spark.createDataFrame([(35.0 + i / 10, 139.0) for i in range(20)], "lat double, lon double")
    places = spark.createDataFrame([(i, 35.0 + i / 10, 139.0, {"state": f"P{i}"}) for i in range(15)],
                                   "place_id long, lat double, lon double, address map<string,string>")
    known = spark.createDataFrame([(35.0, 139.0, "old", None, None, None)],
                                  "lat double, lon double, prefecture string, city string, street string, pincode string")
    path, lookup, calls = f"{tmp_out}/cache", geo.lookup_points, []

    def stops(part, *args):
        calls.append(part.count())
        if len(calls) == 3:
            raise KeyboardInterrupt
        return lookup(part, *args)

    monkeypatch.setattr(geo, "lookup_points", stops)
    with pytest.raises(KeyboardInterrupt):
        geo.extend_cache(points, places, path, known, block_points=4)
    stored = geo.read_cache(spark, path).count()
    assert stored == 1 + sum(calls[:2]) > 1
    assert geo.extend_cache(points, places, path, known, block_points=4) == 20 - stored
    assert geo.extend_cache(points, places, path, known) == 0
    want = {round(35.0 + i / 10, 1): f"P{i}" if i < 15 else None for i in range(20)} | {35.0: "old"}
    want[36.5] = want[36.6] = want[36.7] = want[36.8] = "P14"  # within 50 km of the last place
    geo.compact_cache(spark, path)
    got = {round(r.lat, 1): r.prefecture for r in geo.read_cache(spark, path).collect()}
    assert got == want and spark.read.parquet(path).count() == 20
