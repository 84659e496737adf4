"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its word shingles, and MinHash values of two documents
agree as often as their sets overlap. The forest keeps the documents in several
orders, each sorted by its own part of the signature. Rows with a long common
prefix stand next to each other, so every document meets its neighbours in each
order: where many are alike they share a deep prefix, elsewhere a short one is
enough. The orders are range-partitioned, so a region that holds a large part of
all documents is cut like any other.

Neighbours whose signatures are alike are candidates. Every link that joins
documents is confirmed on their full shingle sets. A dense group is first compared
with one of its members; further candidates are looked at only where that has not
joined them, so copies are never expanded into all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.components import connected_components
from aerolith.operators.joins import sized_broadcast
from aerolith.session import written_table
from aerolith.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 85
# Orders, and MinHash values by which each is sorted.
ORDERS = 12
DEPTH = 8
# Neighbours share at least so many values, and each row meets so many of them in each order.
LEAST_DEPTH = 3
NEIGHBOURS = 8
# Signatures of candidates may fall short of the wanted similarity by four standard errors.
SLACK = 4.0

_ODD = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _RANDOM.integers(0, 2**63, ORDERS * DEPTH, dtype=np.uint64)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    A-Z are lower-cased and words are split at ASCII white space. Fewer words than
    a shingle has are one shingle; without words the set is empty.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    shingles = np.full(len(found) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = (shingles ^ hashes[i:i + len(shingles)]) * _ODD
        shingles ^= shingles >> np.uint64(32)
    return np.unique(shingles)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """One 32-bit MinHash value for each place in the orders."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        part = (shingles[at:at + 1024, None] ^ _MASKS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return (least * _ODD >> np.uint64(32)).astype(np.uint32)


_SIGNATURE = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.binary())),
                        ("sketch", pa.binary())])


def signature(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    """Size and digest of a text's shingle set, its sort key in each order, and a
    sketch with one byte of each MinHash value."""

    def of(column: pa.Array) -> pa.Array:
        rows = []
        for value in column:
            shingles = shingle_set(value.as_py(), words)
            values = minhash(shingles)
            keys = [k.tobytes() for k in values.astype(">u4").reshape(ORDERS, DEPTH)]
            rows.append({"n": len(shingles), "digest": hashlib.sha256(shingles.tobytes()).digest()[:16],
                         "keys": keys, "sketch": values.astype(np.uint8).tobytes()})
        return pa.array(rows, _SIGNATURE)

    return F.arrow_udf(of, "n long, digest binary, keys array<binary>, sketch binary")(text)


def _shingles(text: str | Column, words: int) -> Column:
    def of(column: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), words).view(np.int64) for t in column], pa.list_(pa.int64()))
    return F.arrow_udf(of, "array<long>")(text)


# ---------------------------------------------------------------- candidates

def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _neighbours(batches: Iterator[pa.RecordBatch], least_equal: float) -> Iterator[pa.RecordBatch]:
    """Pairs of close rows with similar sketches, from rows sorted by order and key."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        order, keys, sketches, ids = batch.columns
        rows = [np.concatenate([order.to_numpy()[:, None], _matrix(keys, ">u4")[:, :LEAST_DEPTH]], axis=1),
                _matrix(sketches, "u1"), ids.to_numpy()]
        fresh = len(rows[2])
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
        region, sketch, doc = rows
        old = len(doc) - fresh
        found = []
        for step in range(1, min(NEIGHBOURS, len(doc) - 1) + 1):
            at = np.arange(max(old, step), len(doc))  # pairs that end in a new row
            at = at[(region[at] == region[at - step]).all(axis=1)]
            at = at[(sketch[at] == sketch[at - step]).sum(axis=1) >= least_equal]
            found.append((np.maximum(doc[at], doc[at - step]), np.minimum(doc[at], doc[at - step])))
        held = [part[-NEIGHBOURS:] for part in rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part), pa.int64())
                                              for part in zip(*found)], ["a", "b"])


def candidate_pairs(signatures: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``a, b``: documents with similar sketches that are neighbours in some order,
    ``a > b``. Takes ``id, keys, sketch``."""
    share, places = percent / 100, ORDERS * DEPTH
    least_equal = places * share - SLACK * (places * share * (1 - share)) ** 0.5
    rows = signatures.select(F.posexplode("keys").alias("order", "key"), "sketch", "id").select(
        "order", "key", "sketch", "id")
    return (rows.repartitionByRange("order", "key", "id").sortWithinPartitions("order", "key", "id")
            .mapInArrow(partial(_neighbours, least_equal=least_equal), "a long, b long").distinct())


# ---------------------------------------------------------------- links

def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y")).cast("long")
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .filter(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def _leaders(pairs: DataFrame) -> DataFrame:
    """``a, b``: for each document the smallest one within two candidate pairs."""
    both = pairs.select("a", "b").union(pairs.select("b", "a"))
    near = both.groupBy("a").agg(F.least("a", F.min("b")).alias("leader"))
    far = both.join(near.select(F.col("a").alias("b"), "leader"), "b").groupBy("a").agg(
        F.min("leader").alias("b"))
    return far.filter("a <> b")


def links(pairs: DataFrame, sets: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Confirmed links that connect all documents which confirmed pairs connect.

    Each document is compared with a leader that it shares with most of its
    group, and then only by those pairs that the leaders have not joined yet.
    """
    led = written_table(confirmed(_leaders(pairs), sets, percent), "links")
    a, b = (led.select(F.col("a").alias(end), F.col("b").alias(f"leader_{end}")) for end in "ab")
    apart = (pairs.join(a, "a", "left").join(b, "b", "left")
             .filter(F.coalesce("leader_a", "a") != F.coalesce("leader_b", "b")))
    return led.union(confirmed(apart, sets, percent))


def similar_groups(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                   words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of distinct ``words``-word shingles
    share at least ``percent`` per cent of their union. ``component_id`` is the
    smallest id reachable over links; that document is kept. NULL and empty texts
    have no shingles and are linked with nothing. Rows with a NULL id are kept,
    and lend their group no id. Ids must be unique otherwise.
    """
    table = written_table(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
                          .select("id", signature("text", words).alias("s")).select("id", "s.*"), "signatures")
    # Documents with equal sets are one from here on.
    same = ["n", "digest"]
    firsts = table.filter("n > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("member"))
    distinct = table.join(firsts.select(F.col("member").alias("id")), "id", "left_semi")
    pairs = written_table(candidate_pairs(distinct, percent), "candidates")
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    sets = written_table(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
                         .join(sized_broadcast(ends), "id", "left_semi").select("id", _shingles("text", words).alias("shingles")),
                         "shingle-sets")
    roots = connected_components(links(pairs, sets, percent))
    named = firsts.join(roots, F.col("member") == F.col("node"), "left").select(
        *same, F.coalesce("root", "member").alias("component"))
    component = F.coalesce(F.when(F.col("id").isNotNull(), F.col("component")), "id")
    return table.join(named, same, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar texts among all documents."""
    return similar_groups(read_table(spark, root, "documents"))
