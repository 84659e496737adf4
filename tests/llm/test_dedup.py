"""Exact and near de-duplication against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aerolith.llm import exact, simhash

SCHEMA = "doc_id long, text string, digest string, run int"  # extra columns that could clash


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def _ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


ODD = [None, "", "Same text", "same TEXT", "sÄme text", "säme text", " same text", "x" * 200_000,
       "X" * 200_000, "same text", None, "Ä", "ä"]


@pytest.mark.parametrize("runs", [None, 1, 2, 50])
def test_exact_groups(spark, runs):
    rng = random.Random(5)
    texts = ODD + [f"copy {rng.randrange(40)}" for _ in range(400)] + ["hot"] * 300
    got = {r.doc_id: r for r in exact.exact_groups(_docs(spark, texts), runs=runs).collect()}
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(_ascii_lower(t), []).append(i)
    assert len(got) == len(texts)
    for lowered, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(lowered.encode()).hexdigest()


def test_drop_exact_copies_keeps_columns_and_empty_tables(spark):
    docs = _docs(spark, ODD)
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({_ascii_lower(t) for t in ODD})
    assert exact.exact_groups(docs.limit(0)).count() == 0


def test_exact_runs_no_python(spark):
    plan = exact.merge_runs(exact.digests(_docs(spark, ["a"])))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_runs_meet_by_exchange_between_partners_only(spark):
    merged = exact.merge_runs(exact.digests(_docs(spark, [f"text {i % 900}" for i in range(1000)])), runs=64)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # Dealing and two rounds of eight partners; no shuffle by digest.
    assert plan.count("Exchange") == 3 and "hashpartitioning" not in plan
    ranges = merged.groupBy(F.spark_partition_id().alias("p")).agg(
        F.min("digest").alias("low"), F.max("digest").alias("high")).orderBy("p").collect()
    assert len(ranges) == 64
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:]))


def _fingerprint(text, n=4):
    words = _ascii_lower(text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "one", "Two words", "a b c d", "A b\tc d e", "é É x y z z z z z"])
def test_fingerprint(text):
    assert simhash.text_fingerprint(text) % 2**64 == _fingerprint(text)


def _components(fps, bits):
    root = list(range(len(fps)))
    for i in range(len(fps)):
        for j in range(i):
            if bin((fps[i] ^ fps[j]) % 2**64).count("1") <= bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("bits", [0, 4])
def test_links_connect_all_close_fingerprints(spark, bits):
    # Random fingerprints, chains of neighbours four bits apart, and a dense cluster.
    rng = random.Random(bits)
    fps = [rng.getrandbits(64) for _ in range(60)]
    for base in fps[:8]:
        for _ in range(10):
            for b in rng.sample(range(64), 4):
                base ^= 1 << b
            fps.append(base)
    fps += [fps[9] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(80)]
    fps = [f - 2**64 if f >= 2**63 else f for f in dict.fromkeys(fps)]
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long"), bits).collect()
    at = {f: i for i, f in enumerate(fps)}
    for a, b in links:
        assert bin((a ^ b) % 2**64).count("1") <= bits
    root = list(range(len(fps)))
    for a, b in links:
        x, y = root[at[a]], root[at[b]]
        root = [min(x, y) if r in (x, y) else r for r in root]
    assert root == _components(fps, bits)


def test_manhattan_distance_of_counts_is_a_lower_bound(spark):
    rng = np.random.default_rng(1)
    fps = rng.integers(-2**63, 2**63, 200)
    rows = spark.createDataFrame([(int(f),) for f in fps], "fp long")
    counts = [r[0] for r in rows.select(simhash.segment_counts(rows.fp)).collect()]
    for i in range(1, len(fps)):
        a, b = int(fps[i]) % 2**64, int(fps[i - 1]) % 2**64
        expected = sum(abs(bin(a >> s & 3).count("1") - bin(b >> s & 3).count("1")) for s in range(0, 64, 2))
        assert bin((counts[i] ^ counts[i - 1]) % 2**64).count("1") == expected <= bin(a ^ b).count("1")


def test_near_groups(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [None, "", base, base + " more", "quite different text of a few words", base.upper(), " "]
    got = {r.doc_id: r for r in simhash.near_groups(_docs(spark, texts)).collect()}
    roots = _components([_fingerprint(t) for t in texts], 4)
    assert [got[i].component_id for i in range(len(texts))] == roots
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == [_fingerprint(t) for t in texts]
    kept = simhash.drop_near_copies(_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots))
    assert simhash.near_groups(_docs(spark, texts).limit(0)).count() == 0
