"""Packing documents into training sequences beside documents like them.

Documents are dealt to shards by content: a tree of splits, learned from a
sample, sends documents with similar weighted tokens to the same shard, however
many shards there are. Each shard holds a BM25 inverted index over the token
ids of its documents, with the frequencies of the whole table. Packing starts from a seed document and fills the
rest of its window with the unused documents that the index ranks best for the
seed. What does not fit of the last one opens the next window, as its seed. So
windows are full, and the documents in a window are like the one it begins with.

A shard holds a bounded number of documents and tokens; more documents mean more
shards. Where more documents are alike than a shard holds, several shards share
them. A task reads its documents in order and closes a shard when it is full, so
its memory is bounded however the documents are dealt.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.bpe import SLICE_ROWS, SPLIT_PATTERN, read_ranks
from aerolith.session import written_table
from aerolith.sources.tables import read_table

# The vocabulary of byte_bpe_50k.json as ranks, which a faster library reads.
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
END_ID = 0
ID_TYPE = np.dtype("<u4")
SHARD_DOCUMENTS = 4096
SHARD_TOKENS = 1 << 22
# Tokens in more than this share of a shard's documents are scored as a matrix.
COMMON_SHARE = 1 / 32
# The usual BM25 settings.
K1, B = 1.2, 0.75
# Splits are learned on this many documents a shard, in so many dimensions.
# Shards are planned smaller than allowed, since a sample meets sizes roughly.
SAMPLE_DOCUMENTS, DIMENSIONS, PLANNED_SHARE = 64, 64, 0.75
# The tree of splits has at most so many ends, which bounds the sample that the
# driver learns it from (64 MB). In larger tables several shards share an end.
MAX_GROUPS = 4096
PIECE_SCHEMA = ("doc_id long, start long, length long, ids array<int>, ids_crc32 long, "
                "doc_tokens long, sequence_id long, offset long")


# White space as the split pattern knows it, and the places before the last of
# several such characters, where a pre-token always ends if a word follows.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE_RUN = re.compile(f"[{_WHITE}]{{2}}")
_BEFORE_LAST = re.compile(f"(?<=[{_WHITE}])(?=[{_WHITE}][^{_WHITE}])")


class Tokenizer:
    """Token ids of texts, each with the end id.

    The split pattern looks ahead only to leave the last white space of a run to
    the word after it. Texts are cut there first, so a pattern without
    look-ahead, which is matched faster, gives the same pre-tokens.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN.replace(r"|\s+(?!\S)", ""),
                                          mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        parts = _BEFORE_LAST.split(text) if _WHITE_RUN.search(text) else [text]
        ids = [self.encoding.encode_to_numpy(part, disallowed_special=()) for part in parts]
        return np.concatenate([*ids, [END_ID]]).astype(ID_TYPE)


class Frequencies(NamedTuple):
    """What BM25 needs to know of a whole table."""
    documents: int
    tokens: int
    spread: np.ndarray  # in how many documents each token id occurs

    def idf(self) -> np.ndarray:
        return np.log1p((self.documents - self.spread + 0.5) / (self.spread + 0.5))

    def norm(self, sizes: np.ndarray | int) -> np.ndarray | float:
        return K1 * (1 - B + B * sizes * self.documents / self.tokens)


def count_frequencies(documents: Iterator[np.ndarray]) -> Frequencies:
    spread, count, tokens = np.zeros(0, np.int64), 0, 0
    for ids in documents:
        distinct = np.unique(ids)
        if distinct[-1] >= len(spread):
            spread = np.pad(spread, (0, int(distinct[-1]) + 1 - len(spread)))
        spread[distinct] += 1
        count, tokens = count + 1, tokens + len(ids)
    return Frequencies(count, tokens, spread)


class Embedding:
    """Points of documents: their BM25 weights through a random projection, so
    that documents which share much of their weight lie close together."""

    def __init__(self, table: Frequencies):
        self.table, self.idf = table, table.idf()
        signs = np.random.default_rng(0).integers(0, 2, (len(self.idf), DIMENSIONS), np.int8)
        self.directions = (2 * signs - 1).astype(np.float32)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        terms, counts = np.unique(ids, return_counts=True)
        weight = self.idf[terms] * counts / (counts + self.table.norm(len(ids)))
        return (weight / np.linalg.norm(weight)).astype(np.float32) @ self.directions[terms]


class Split(NamedTuple):
    """Points beyond ``cut`` in ``direction`` go to ``above``; ends are shard groups."""
    direction: np.ndarray
    cut: float
    below: Split | int
    above: Split | int


def learn_splits(points: np.ndarray, groups: int, first: int = 0) -> Split | int:
    """A tree that deals points to ``groups`` groups of about equal size, each
    split across the direction in which its points differ most."""
    if groups == 1 or len(points) < 2:
        return first
    _, directions = np.linalg.eigh(np.cov(points, rowvar=False))
    along = points @ directions[:, -1]
    at = min(max(1, len(points) * (groups // 2) // groups), len(points) - 1)
    cut = float(np.partition(along, (at - 1, at))[at - 1:at + 1].mean())
    return Split(directions[:, -1], cut, learn_splits(points[along <= cut], groups // 2, first),
                 learn_splits(points[along > cut], groups - groups // 2, first + groups // 2))


def group_of(point: np.ndarray, tree: Split | int) -> int:
    while isinstance(tree, Split):
        tree = tree.above if point @ tree.direction > tree.cut else tree.below
    return tree


class Bm25Index:
    """Inverted index of documents given as arrays of token ids, weighted by
    the frequencies of the table they come from (by default they are all of it)."""

    def __init__(self, documents: list[np.ndarray], table: Frequencies | None = None):
        table = table or count_frequencies(iter(documents))
        n = len(documents)
        sizes = np.array([len(d) for d in documents])
        terms = len(table.spread)
        # The keys of all tokens are the largest arrays here, so they are kept short.
        kind = np.uint32 if terms * n < 1 << 32 else np.int64
        keys = np.concatenate(documents).astype(kind, copy=False)
        keys *= kind(n)
        keys += np.repeat(np.arange(n, dtype=kind), sizes)
        keys, counts = np.unique(keys, return_counts=True)
        term, self.document = (part.astype(np.int64) for part in np.divmod(keys, kind(n)))
        self.starts = np.searchsorted(term, np.arange(terms + 1))
        spread = np.diff(self.starts)
        self.idf = table.idf()
        self.weight = self.idf[term] * counts * (K1 + 1) / (counts + table.norm(sizes[self.document]))
        # Scores by common tokens come from one matrix product for all seeds.
        common = np.flatnonzero(spread > n * COMMON_SHARE)
        column = np.full(terms, -1)
        column[common] = np.arange(len(common))
        dense = column[term] >= 0
        weights = np.zeros((len(common), n), np.float32)
        weights[column[term[dense]], self.document[dense]] = self.weight[dense]
        self.common_scores = (weights > 0).astype(np.float32).T @ weights
        # The other tokens of each document that some document shares.
        rare = np.flatnonzero(~dense & (spread[term] > 1))
        rare = rare[np.argsort(self.document[rare], kind="stable")]
        self.query_starts = np.searchsorted(self.document[rare], np.arange(n + 1))
        self.query_terms = term[rare]
        self.unused = np.ones(n, bool)
        self.seed: int | None = None

    def take(self, document: int) -> None:
        self.unused[document] = False

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for all distinct tokens of ``seed``."""
        terms = self.query_terms[self.query_starts[seed]:self.query_starts[seed + 1]]
        if not len(terms):
            return self.common_scores[seed]
        rows = np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in terms])
        return self.common_scores[seed] + np.bincount(self.document[rows], self.weight[rows], len(self.unused))

    def best(self, seed: int) -> int | None:
        """The unused document most like ``seed``, the first of equals, if any
        shares one of its tokens."""
        if seed != self.seed:
            self.seed, self.ranking = seed, self.scores(seed)
        left = self.ranking * self.unused
        top = int(left.argmax())
        return top if left[top] > 0 else None


def packing_order(documents: list[np.ndarray], table: Frequencies | None = None,
                  size: int = SEQUENCE_TOKENS) -> Iterator[int]:
    """Every document once: a window of ``size`` tokens is filled with the best
    unused neighbours of the document it begins with. Without any, or when a
    document ends with its window, the longest one left is the next seed."""
    index = Bm25Index(documents, table)
    by_length = iter(np.argsort([-len(d) for d in documents], kind="stable").tolist())
    seed: int | None = None
    end = 0
    for _ in documents:
        current = index.best(seed) if seed is not None else None
        if current is None:
            current = seed = next(d for d in by_length if index.unused[d])
        index.take(current)
        yield current
        start, end = end, end + len(documents[current])
        if end // size > start // size:
            seed = current if end % size else None


def cut_sequences(lengths: list[int], size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Lay documents end to end and cut them into sequences of ``size`` tokens.

    Yields ``document, start, length, sequence, offset`` for each piece. What
    is left at the end forms sequences whose sizes are powers of two, so that
    nothing is padded.
    """
    left = sum(lengths)
    sequence = offset = 0
    room = min(size, 1 << left.bit_length() - 1) if left else 0
    for document, length in enumerate(lengths):
        start = 0
        while start < length:
            piece = min(length - start, room - offset)
            yield document, start, piece, sequence, offset
            start, offset, left = start + piece, offset + piece, left - piece
            if offset == room and left:
                sequence, offset, room = sequence + 1, 0, min(size, 1 << left.bit_length() - 1)


_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.list_(pa.int32())), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _pack_shard(doc_ids: list[int], documents: list[np.ndarray], table: Frequencies, size: int,
                first_sequence: int) -> Iterator[pa.RecordBatch]:
    """Pieces of a shard's documents, in sequences numbered from ``first_sequence``."""
    order = list(packing_order(documents, table, size))
    pieces = cut_sequences([len(documents[d]) for d in order], size)
    while chunk := list(islice(pieces, 4096)):
        at, start, length, sequence, offset = map(list, zip(*chunk))
        of = [order[i] for i in at]
        ids = [documents[d][a:a + n] for d, a, n in zip(of, start, length)]
        listed = pa.ListArray.from_arrays(np.cumsum([0, *length], dtype=np.int32),
                                          np.concatenate(ids).view(np.int32))
        yield pa.RecordBatch.from_arrays([
            pa.array([doc_ids[d] for d in of], pa.int64()), pa.array(start, pa.int64()),
            pa.array(length, pa.int64()), listed, pa.array(map(zlib.crc32, ids), pa.int64()),
            pa.array([len(documents[d]) for d in of], pa.int64()),
            pa.array(np.array(sequence, np.int64) + first_sequence), pa.array(offset, pa.int64())],
            schema=_PIECES)


def share_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Ranks of the vocabulary to pack with, by default from ``TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast(
        read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that what is made of them takes little memory."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def coded_batches(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """``doc_id, ids, counted`` of batches of ids and texts; see ``_coded``."""
    tokenize = Tokenizer(ranks)
    spread, count, tokens = np.zeros(max(ranks.values(), default=0) + 1, np.int64), 0, 0
    names = ["doc_id", "ids", "counted"]
    for batch in _sliced(batches):
        ids = [tokenize(value.as_py() or "") for value in batch.column(1)]
        for document in ids:
            spread[np.unique(document)] += 1
        count, tokens = count + len(ids), tokens + sum(map(len, ids))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([d.tobytes() for d in ids], pa.binary()),
            pa.nulls(len(ids), pa.binary())], names)
    counted = np.array([count, tokens, *spread], "<i8").tobytes()
    yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                      pa.array([counted], pa.binary())], names)


def _coded(docs: DataFrame, text: str, id_col: str, ranks: Broadcast) -> DataFrame:
    """``doc_id, ids, counted``: the token ids of every document as packed
    integers. Each task adds a row without ids, whose ``counted`` holds the number
    of its documents, of their tokens, and of documents with each token id."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return coded_batches(batches, ranks.value)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        coded, "doc_id long, ids binary, counted binary")


def _documents(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py(), ID_TYPE) for value in column)


def table_frequencies(coded: DataFrame) -> Frequencies:
    """Frequencies over all documents; the vocabulary bounds what is collected."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total = np.frombuffer(value.as_py(), "<i8") + (total if len(total) else 0)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "n"])

    parts = coded.where(F.col("counted").isNotNull()).select("counted")
    rows = parts.mapInArrow(summed, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    totals = np.zeros(max((place for place, _ in rows), default=1) + 1, np.int64)
    for place, n in rows:
        totals[place] = n
    return Frequencies(int(totals[0]), int(totals[1]), totals[2:])


def _dealt(coded: DataFrame, table: Broadcast, shard_documents: int) -> tuple[DataFrame, int]:
    """``coded`` with a ``shard`` for each document, and the number of shards.

    The sample that splits are learned from also tells how many shards each
    end of the tree needs, so the documents themselves are read once.
    """
    count, tokens = table.value[:2]
    full = max(count / shard_documents, tokens / SHARD_TOKENS)
    documents = coded.where(F.col("ids").isNotNull()).select("doc_id", "ids")
    if full <= 1:
        return documents.withColumn("shard", F.lit(0)), 1
    groups = min(MAX_GROUPS, int(np.ceil(full / PLANNED_SHARE)))

    @F.arrow_udf("array<float>")
    def points(column: pa.Array) -> pa.Array:
        embed = Embedding(table.value)
        return pa.array([embed(ids) for ids in _documents(column)], pa.list_(pa.float32()))

    share = min(1.0, groups * SAMPLE_DOCUMENTS / count)
    drawn = documents.where(F.pmod(F.xxhash64("doc_id", "ids"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = drawn.select("doc_id", (F.octet_length("ids") / ID_TYPE.itemsize).alias("size"),
                          points("ids").alias("point")).toArrow().sort_by([("doc_id", "ascending"),
                                                                          ("size", "ascending")])
    drawn_points = np.array(sample["point"].to_pylist(), np.float32).reshape(-1, DIMENSIONS)
    splits = learn_splits(drawn_points, groups)
    ends = np.array([group_of(point, splits) for point in drawn_points], np.int64)
    held = np.maximum(np.bincount(ends, minlength=groups) / shard_documents,
                      np.bincount(ends, sample["size"].to_numpy(), groups) / SHARD_TOKENS)
    # Ends of too many like documents take several shards.
    parts = np.maximum(1, np.ceil(held * count / max(1, len(ends)))).astype(int)
    first = np.cumsum([0, *parts])
    tree = coded.sparkSession.sparkContext.broadcast((splits, first.tolist()))

    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        embed, (splits, first) = Embedding(table.value), tree.value
        for batch in _sliced(batches):
            shards = []
            for ids in _documents(batch.column(1)):
                group = group_of(embed(ids), splits)
                parts = first[group + 1] - first[group]
                shards.append(first[group])
                if parts > 1:
                    shards[-1] += batch.column(2)[len(shards) - 1].as_py() % parts
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shards, pa.int32())],
                                             ["doc_id", "ids", "shard"])

    salted = documents.withColumn("salt", F.xxhash64("doc_id", F.octet_length("ids")))
    return salted.mapInArrow(sharded, "doc_id long, ids binary, shard int"), int(first[-1])


def pack(docs: DataFrame, text: str = "text", id_col: str = "doc_id", ranks: Broadcast | None = None,
         size: int = SEQUENCE_TOKENS, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    One row per piece of a document: its ``ids``, where it starts in the
    document, and its place in a sequence. A document is followed by the end
    id 0; a NULL or empty text is that id alone. Every token lies in exactly
    one piece. All sequences but the last few of a shard have ``size`` tokens,
    and those have a power of two, so none needs padding. ``size`` must be a
    power of two. Token ids are written once below ``spark.checkpoint.dir``.
    """
    if size < 1 or size & size - 1:
        raise ValueError("size must be a power of two")
    spark = docs.sparkSession
    coded = written_table(_coded(docs, text, id_col, ranks or share_ranks(spark)), "token-ids")
    table = spark.sparkContext.broadcast(table_frequencies(coded))
    dealt, shards = _dealt(coded, table, shard_documents)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sequence, doc_ids, documents, tokens = None, 0, [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, doc_ids, documents, tokens
            if documents:
                for pieces in _pack_shard(doc_ids, documents, table.value, size, sequence):
                    last = pieces.column(6)[-1].as_py()
                    yield pieces
                sequence, doc_ids, documents, tokens = last + 1, [], [], 0

        for batch in batches:
            for shard, doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                          _documents(batch.column(2))):
                if shard != current:
                    yield from close()
                    current, sequence = shard, shard << 32
                elif len(documents) == shard_documents or tokens + len(ids) > SHARD_TOKENS:
                    yield from close()
                doc_ids.append(doc_id)
                documents.append(ids)
                tokens += len(ids)
        yield from close()

    return dealt.select("shard", "doc_id", "ids").repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "doc_id", "ids").mapInArrow(packed, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack(read_table(spark, root, "documents")).drop("ids")
