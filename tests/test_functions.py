"""Boundary cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions import calendar as cal
from aerolith.functions.address import address_fields
from aerolith.functions.coords import with_lat_lon
from aerolith.functions.labels import GUIDELINES, no2_daily_label, quantile_label, ratio_label
from aerolith.functions.text import clean_id, measure_bad, measure_value, obsdate_bad, obsdate_value
from aerolith.operators.joins import with_holiday

NAN = float("nan")


def test_coordinates(spark):
    cases = [
        ("(141.35,43.06)", 43.06, 141.35),
        ("43.06, 141.35", 43.06, 141.35),
        ("( -122.4 , 37.8 )", 37.8, -122.4),
        ("(10,20)", 10.0, 20.0),
        ("(200,100)", 200.0, 100.0),
        ("35,139abc", 35.0, 139.0),
        ("(１３９.７,３５.６)", 35.6, 139.7),
        ("　(139.7,35.6)　", 35.6, 139.7),
        ("34.5616,133.2113 (approx.)", 34.5616, 133.2113),
        (None, None, None),
        ("POINT(139 35)", None, None),
        ("+35,139", None, None),
        ("1.2.3,4", None, None),
        ("unknown", None, None),
        ("", None, None),
        ("35.1.5.1,139", None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "geolocation string")
    got = {r.geolocation: (r.lat, r.lon) for r in with_lat_lon(df).collect()}
    for text, lat, lon in cases:
        assert got[text] == (lat, lon), text


CAL_CASES = [
    (dt.datetime(2018, 1, 9, 22), "T2018010922", 2, "night", "weekDay", "workday", "nonPeakHour"),
    (dt.datetime(2024, 1, 1, 4), "T2024010104", 1, "late_night", "weekDay", "holiday", "nonPeakHour"),
    (dt.datetime(2024, 1, 6, 9), "T2024010609", 6, "late_morning", "weekend", "workday", "peakHour"),
    (dt.datetime(2024, 1, 7, 20), "T2024010720", 0, "evening", "weekend", "workday", "nonPeakHour"),
    (dt.datetime(2024, 1, 8, 7), "T2024010807", 1, "morning", "weekDay", "holiday", "peakHour"),
    (None, None, None, "night", "weekDay", "workday", "nonPeakHour"),
]


def test_calendar_parts(spark):
    schema = T.StructType([T.StructField("obsdate", T.TimestampNTZType())])
    df = spark.createDataFrame([(c[0],) for c in CAL_CASES], schema).withColumn(
        "date", cal.obs_date(F.col("obsdate")))
    holidays = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 8),),
                                      (dt.date(2024, 1, 8),)], "date date")
    t = F.col("obsdate")
    out = with_holiday(df, holidays).select(
        "obsdate", cal.time_id(t).alias("tid"), cal.dow_sunday0(t).alias("dow"),
        cal.time_of_day(t).alias("tod"), cal.day_type(cal.is_weekend(t)).alias("day"),
        cal.work_type(F.col("is_holiday")).alias("work"),
        cal.peak_type(cal.is_peak_hour(t)).alias("tht"))
    rows = {r.obsdate: tuple(r)[1:] for r in out.collect()}
    assert len(rows) == len(CAL_CASES)
    for case in CAL_CASES:
        assert rows[case[0]] == case[1:], case[0]


def test_hour_bands_all_day(spark):
    hours = [dt.datetime(2020, 6, 1, h) for h in range(24)]
    schema = T.StructType([T.StructField("t", T.TimestampNTZType())])
    df = spark.createDataFrame([(h,) for h in hours], schema)
    got = {r.t.hour: (r.tod, r.peak) for r in df.select(
        "t", cal.time_of_day(F.col("t")).alias("tod"),
        cal.is_peak_hour(F.col("t")).alias("peak")).collect()}
    for h in range(24):
        tod = ("late_night" if h <= 4 else "morning" if h <= 8 else "late_morning" if h <= 11
               else "afternoon" if h <= 16 else "evening" if h <= 20 else "night")
        assert got[h] == (tod, h in (7, 8, 9, 17, 18, 19)), h


def test_month_and_weekday_names(spark):
    schema = T.StructType([T.StructField("t", T.TimestampNTZType())])
    df = spark.createDataFrame([(dt.datetime(2024, 9, 2, 3),)], schema)
    r = df.select(cal.month_name(F.col("t")).alias("m"), cal.weekday_name(F.col("t")).alias("w")).first()
    assert (r.m, r.w) == ("September", "Monday")


def test_station_id_keeps_zeros_and_nulls(spark):
    df = spark.createDataFrame([("01101010",), (None,)], "s string")
    assert [r.sid for r in df.select(cal.station_id(F.col("s")).alias("sid")).collect()] == [
        "S01101010", None]


@pytest.mark.parametrize("name,tops", [
    ("so2", [0.10, 0.20, 0.30, 0.40]), ("ox", [0.06, 0.12, 0.18, 0.24]),
    ("spm", [0.20, 0.40, 0.60, 0.80]), ("co", [20, 40, 60, 80]), ("pm25", [35, 70, 105, 140]),
])
def test_ratio_band_edges(spark, name, tops):
    levels = ["safe", "moderate", "slightly_unhealthy", "unhealthy", "very_unhealthy"]
    values = [float(v) for v in tops] + [tops[-1] * 1.0001, -0.01, NAN, None]
    expect = levels[:4] + ["very_unhealthy", "safe", "very_unhealthy", None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.l for r in df.select(ratio_label(F.col("x"), GUIDELINES[name]).alias("l")).collect()]
    assert got == expect


def test_no2_daily_bands(spark):
    values = [0.04, 0.06, 0.12, 0.18, 0.181, 0.040000000000000015, None]
    expect = ["safe", "moderate", "slightly_unhealthy", "unhealthy", "very_unhealthy", "safe", None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r.l for r in df.select(no2_daily_label(F.col("x")).alias("l")).collect()] == expect


def test_quantile_label_ties_and_nulls(spark):
    rows = [(1.0, [1.0, 1.0, 2.0, 3.0]), (2.0, [1.0, 1.0, 2.0, 3.0]), (9.0, [1.0, 1.0, 2.0, 3.0]),
            (5.0, None), (None, [1.0, 2.0, 3.0, 4.0]), (NAN, [1.0, 2.0, 3.0, 4.0])]
    df = spark.createDataFrame(rows, "x double, q array<double>")
    got = [r.l for r in df.select(quantile_label(F.col("x"), F.col("q")).alias("l")).collect()]
    assert got == ["safe", "slightly_unhealthy", "very_unhealthy", None, None, "very_unhealthy"]


def test_address_fallback(spark):
    # Made-up gazetteer entries for the test.
    maps = [
        {"state": "A Prefecture", "city": "", "town": "Town", "road": "R1", "postcode": "012-3456"},
        {"province": "P", "village": "V", "suburb": "S"},
        {"region": "", "county": "C", "neighbourhood": "N", "postcode": ""},
        {"City": "wrong case", "state": " "},
        {},
    ]
    df = spark.createDataFrame([(i, m) for i, m in enumerate(maps)], "i int, m map<string,string>")
    got = {r.i: tuple(r)[1:] for r in df.select("i", *address_fields(F.col("m"))).collect()}
    assert got[0] == ("A Prefecture", "Town", "R1", "012-3456")
    assert got[1] == ("P", "V", "S", None)
    assert got[2] == (None, "C", "N", "")
    assert got[3] == (" ", None, None, None)
    assert got[4] == (None, None, None, None)


def test_measure_text(spark):
    cases = [("", None, False), (None, None, False), ("-", None, False), ("#", None, False),
             (" 0.012 ", 0.012, False), ("NaN", NAN, False), ("nan", NAN, False),
             ("1.20E-02", 0.012, False), ("-0.5", -0.5, False), ("+3", 3.0, False),
             ("0,012", None, True), ("０．００２", None, True), ("0.012*", None, True),
             ("1.2.3", None, True), ("Infinity", None, True)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    out = df.select("t", measure_value(F.col("t")).alias("v"), measure_bad(F.col("t")).alias("b"))
    got = {r.t: (r.v, r.b) for r in out.collect()}
    for text, value, bad in cases:
        v, b = got[text]
        assert b == bad, text
        if value is not None and math.isnan(value):
            assert math.isnan(v), text
        else:
            assert v == value, text


def test_obsdate_text(spark):
    cases = [("2018-03-19 13:00:00", dt.datetime(2018, 3, 19, 13), False),
             ("2018-03-19T13:00:00", dt.datetime(2018, 3, 19, 13), False),
             ("2018/03/19 13:00", dt.datetime(2018, 3, 19, 13), False),
             ("2018031913", dt.datetime(2018, 3, 19, 13), False),
             ("2018-03-19 24:00", dt.datetime(2018, 3, 20, 0), False),
             ("2018-12-31 24:00", dt.datetime(2019, 1, 1, 0), False),
             ("  2018-03-19 13:00:00 ", dt.datetime(2018, 3, 19, 13), False),
             ("", None, False), (None, None, False),
             ("2018-02-30 10:00:00", None, True), ("yesterday", None, True),
             ("2018-03-19 24:30", None, True)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    out = df.select("t", obsdate_value(F.col("t")).alias("v"), obsdate_bad(F.col("t")).alias("b"))
    got = {r.t: (r.v, r.b) for r in out.collect()}
    for text, value, bad in cases:
        assert got[text] == (value, bad), text


def test_clean_id(spark):
    df = spark.createDataFrame([("01101010 ",), ("",), ("1101010",)], "s string")
    assert [r.s for r in df.select(clean_id(F.col("s")).alias("s")).collect()] == [
        "01101010", None, "1101010"]


def test_iso_date_and_recast_key(spark):
    from aerolith.functions.calendar import iso_date
    from aerolith.sources.tables import recast_key
    df = spark.createDataFrame([(1101010, dt.date(2024, 1, 8))], "stationid long, d date")
    assert df.select(iso_date(F.col("d")).alias("s")).first().s == "2024-01-08"
    out = recast_key(df.select("d", "stationid"))
    assert out.columns == ["stationid", "d"] and dict(out.dtypes)["stationid"] == "string"
