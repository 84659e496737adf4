"""Approximate reports against exact brute force on the sf0.01 tables."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict

from pyspark.sql import functions as F

from aerolith.plans import approximate
from aerolith.schema import QUANTILE_MEASURES, QUINTILE_PROBS
from aerolith.sources.tables import read_table


def _rank_ok(sorted_vals, v, p, tol):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, v)
    hi = bisect.bisect_right(sorted_vals, v)
    return hi > lo and lo - tol * n <= p * n <= hi + tol * n


def test_station_quantiles_approx_rank_error(spark, sf001):
    rd = read_table(spark, sf001, "readings")
    got = {r.stationid: r for r in approximate.station_quantiles_approx(spark, sf001).collect()}
    series = defaultdict(list)
    for r in rd.select("stationid", *QUANTILE_MEASURES).collect():
        for m in QUANTILE_MEASURES:
            v = getattr(r, m)
            if v is not None and not math.isnan(v):
                series[(r.stationid, m)].append(v)
    assert set(got) == {r.stationid for r in rd.select("stationid").distinct().collect()}
    for sid, row in got.items():
        for m in QUANTILE_MEASURES:
            vals = sorted(series.get((sid, m), []))
            q = row[f"{m}_q"]
            if not vals:
                assert q is None
                continue
            assert all(_rank_ok(vals, v, p, 0.01) for v, p in zip(q, QUINTILE_PROBS)), (sid, m)


def test_distinct_hours_approx_error(spark, sf001):
    rd = read_table(spark, sf001, "readings").filter(F.col("obsdate").isNotNull())
    exact = {(r.stationid, r.year): r.n for r in rd.groupBy(
        "stationid", F.year("obsdate").alias("year")).agg(
        F.countDistinct(F.date_trunc("hour", "obsdate")).alias("n")).collect()}
    got = {(r.stationid, r.year): r.approx_hours
           for r in approximate.distinct_hours_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k in exact if abs(got[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact) and all(v > 0 for v in got.values())


def test_prefecture_median_approx_is_a_middle_value(spark, sf001):
    out = approximate.prefecture_pm25_median_approx(spark, sf001).collect()
    assert out
    from aerolith.plans.analytics import with_prefecture
    rd = read_table(spark, sf001, "readings").filter(
        F.col("obsdate").isNotNull() & F.col("pm25").isNotNull() & ~F.isnan("pm25"))
    rows = with_prefecture(rd.select("stationid", "obsdate", "pm25"), spark, sf001).select(
        "prefecture_en", F.year("obsdate").alias("y"), F.month("obsdate").alias("m"), "pm25").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.prefecture_en, r.y, r.m)].append(r.pm25)
    for r in out:
        vals = sorted(groups[(r.prefecture_en, r.year, r.month)])
        assert r.n_rows == len(vals)
        assert _rank_ok(vals, r.approx_median, 0.5, 0.01)
