"""Gap filling against a brute-force interpolation on rows built here."""

from __future__ import annotations

import datetime as dt
import math

from aerolith.plans.analytics import label_transitions
from aerolith.plans.series import hour_grid, interpolate_hours, missing_hour_imputation


def test_interpolation_matches_brute_force(spark):
    t0 = dt.datetime(2024, 2, 28, 20)
    obs = {0: 1.0, 1: None, 5: 5.0, 6: float("nan"), 30: 2.0}
    rows = [("S", t0 + dt.timedelta(hours=h), 1, v) for h, v in obs.items()]
    rows.append(("T", t0, 1, None))
    df = spark.createDataFrame(rows, "stationid string, hour timestamp_ntz, n_readings long, co double")
    df = df.selectExpr("stationid", "hour", "n_readings", "CASE WHEN isnan(co) THEN NULL ELSE co END AS co")
    out = {(r.stationid, r.hour): r for r in interpolate_hours(df, ["co"]).collect()}
    assert len([k for k in out if k[0] == "S"]) == 31
    known = {h: v for h, v in obs.items() if v is not None and not math.isnan(v)}
    for h in range(31):
        r = out[("S", t0 + dt.timedelta(hours=h))]
        if h in known:
            assert r.co == known[h] and r.imputed_measures == []
            continue
        before = max(k for k in known if k < h)
        after = min(k for k in known if k > h)
        expect = known[before] + (known[after] - known[before]) * (h - before) / (after - before)
        assert math.isclose(r.co, expect, rel_tol=1e-12)
        assert r.imputed_measures == ["co"]
        assert r.imputed_hour == (h not in obs)
    lone = out[("T", t0)]
    assert lone.co is None and lone.imputed_measures == []


def test_grid_crosses_days(spark):
    rows = [("S", dt.datetime(2024, 12, 31, 22)), ("S", dt.datetime(2025, 1, 1, 2))]
    df = spark.createDataFrame(rows, "stationid string, hour timestamp_ntz")
    hours = sorted(r.hour for r in hour_grid(df).collect())
    assert len(hours) == 5 and hours[0] == rows[0][1] and hours[-1] == rows[1][1]


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_hours_are_filled_where_readings_were_dealt_out(spark, sf0001):
    # Whole hours are never shuffled again: neither by hour nor, after the months were added up, by station.
    dealt = _exchanges(missing_hour_imputation(spark, sf0001))
    assert dealt and not any(", hour#" in line for line in dealt)


def test_label_transitions_shuffle_days_only(spark, sf0001):
    dealt = _exchanges(label_transitions(spark, sf0001))
    assert dealt and not any("_bucket#" in line or "obsdate#" in line for line in dealt)
