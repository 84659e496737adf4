"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import functions as F

TABLES = ["readings", "raw_readings", "station_info", "geocache", "gazetteer", "holiday_rules"]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    # Sort key that tolerates floats: round to 9 significant digits.
    out = []
    for v in row:
        n = _norm(v)
        out.append(repr(_round(n)))
    return tuple(out)


def _round(n):
    if n[0] == "f":
        return ("f", float(f"{n[1]:.9g}"))
    if n[0] == "l":
        return ("l", tuple(_round(x) for x in n[1]))
    return n


def _close(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same(spark_df, root: str, sql: str) -> int:
    cols, expected = duck_rows(root, sql)
    got_df = spark_df.select(*[F.col(f"`{c}`") for c in cols])
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got_s = sorted(([_norm(v) for v in r] for r in got), key=lambda r: _key_n(r))
    exp_s = sorted(([_norm(v) for v in r] for r in expected), key=lambda r: _key_n(r))
    bad = [(g, e) for g, e in zip(got_s, exp_s) if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(got)


def _key_n(row):
    return tuple(repr(_round(n)) for n in row)
