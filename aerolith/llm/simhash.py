"""Near-duplicate documents by 64-bit SimHash fingerprints.

Every fingerprint is mapped to a vector of bit counts, one count per segment
of two bits. The Manhattan distance of two such vectors never exceeds the
number of differing bits, so fingerprints within ``max_bits`` lie close in
that space, and a grid finds them: the 32 counts form eight slabs, at most
``max_bits`` slabs can differ, so two close vectors agree in some choice of the
remaining slabs. Each choice is a cell; the rows of a cell are compared first
by Manhattan distance and then exactly by their bits.

Within a cell only the links that connect its rows are emitted, never all
pairs, so thousands of near copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.components import connected_components
from aerolith.session import written_table
from aerolith.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SLABS = 8
EVEN_BITS = 0x5555555555555555
# Cells up to this size are compared row against row in one vector operation.
SMALL_CELL = 12


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is
    set when more than half of the shingle hashes have it. A text with fewer
    words than a shingle is one shingle; without words the fingerprint is 0.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(w[i:] for i in range(words))) if len(w) >= words else [w]
    hashes = np.fromiter([digest(b" ".join(s), HASH_SEED) for s in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    """``bigint`` SimHash fingerprint of a text column."""

    def of(column: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), words) for t in column], pa.int64())

    return F.arrow_udf(of, "bigint")(text)


def segment_counts(fp: Column) -> Column:
    """The bit counts of the 32 two-bit segments, packed into 64 bits.

    Counts are written in unary (0: 00, 1: 01, 2: 11), so the number of bits
    in which two packed vectors differ is their Manhattan distance.
    """
    high = F.shiftright(fp, 1)
    some, both = fp.bitwiseOR(high), fp.bitwiseAND(high)
    even = F.lit(EVEN_BITS)
    return some.bitwiseAND(even).bitwiseOR(F.shiftleft(both.bitwiseAND(even), 1))


def _slab_masks(max_bits: int) -> list[int]:
    """Masks that keep each choice of the slabs that must agree."""
    if not 0 <= max_bits < SLABS:
        raise ValueError(f"max_bits must lie in 0..{SLABS - 1}")
    masks = [sum(0xFF << 8 * slab for slab in kept)
             for kept in combinations(range(SLABS), SLABS - max_bits)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def _cell_links(fp: np.ndarray, counts: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect all rows of one large cell which are within reach.

    Follows links outward from a row; each step compares it with the rows not
    reached yet, so a dense group costs little more than one pass.
    """
    found, left = [], np.arange(len(fp))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            row = reached.pop()
            near = np.bitwise_count(counts[left] ^ counts[row]) <= max_bits
            near[near] = np.bitwise_count(fp[left[near]] ^ fp[row]) <= max_bits
            if near.any():
                hits = left[near]
                found.append(np.stack([np.full(len(hits), fp[row]), fp[hits]]))
                reached.extend(hits.tolist())
                left = left[~near]
    return found


def _links(cell: np.ndarray, fp: np.ndarray, counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Links inside the cells of rows that are sorted by cell."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    found = []
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    for step in range(1, SMALL_CELL):
        at = np.flatnonzero((cell[step:] == cell[:-step]) & small[step:])
        if not len(at):
            break
        at = at[np.bitwise_count(counts[at] ^ counts[at + step]) <= max_bits]
        at = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
        found.append(np.stack([fp[at], fp[at + step]]))
    for s, n in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        found += _cell_links(fp[s:s + n], counts[s:s + n], max_bits)
    return np.unique(np.concatenate([np.zeros((2, 0), fp.dtype), *found], axis=1), axis=1)


def _link_cells(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by cell; only the cell still open is carried over."""
    def emit(rows: np.ndarray) -> pa.RecordBatch:
        links = _links(*rows.view(np.uint64), max_bits).view(np.int64)  # bits are counted unsigned
        return pa.RecordBatch.from_arrays([pa.array(end, pa.int64()) for end in links], ["a", "b"])

    open_rows: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        if not rows.shape[1]:
            continue
        last = np.searchsorted(rows[0], rows[0, -1])
        if last or open_rows and open_rows[0][0, 0] != rows[0, 0]:
            yield emit(np.concatenate([*open_rows, rows[:, :last]], axis=1))
            open_rows = []
        open_rows.append(rows[:, last:])
    if open_rows:
        yield emit(np.concatenate(open_rows, axis=1))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: pairs of distinct fingerprints within ``max_bits``, enough of
    them that everything connected through such pairs stays connected."""
    counted = prints.select("fp").distinct().withColumn("counts", segment_counts(F.col("fp")))
    masks = F.array(*[F.lit(m).cast("long") for m in _slab_masks(max_bits)])
    cells = counted.select("fp", "counts", F.posexplode(masks).alias("choice", "mask")).select(
        F.xxhash64("choice", F.col("counts").bitwiseAND(F.col("mask"))).alias("cell"), "fp", "counts")
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(lambda batches: _link_cells(batches, max_bits),
                                   "a long, b long").distinct()


def near_groups(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over any
    number of links. NULL and empty texts have fingerprint 0 and link like
    any other.
    """
    table = written_table(docs.select(F.col(id_col).alias("id"), fingerprint(text, words).alias("fp")),
                          "fingerprints")
    groups = table.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(table, max_bits))
    rooted = groups.join(roots, groups.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return table.join(named, "fp").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                     words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs``, with all columns, of which one per group stays:
    that with the smallest id. Ids must be unique; rows with a NULL id stay."""
    groups = near_groups(docs, text, id_col, words, max_bits)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias(id_col))
    return docs.join(copies, id_col, "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_groups(read_table(spark, root, "documents"))
