"""Byte-level BPE: text to token ids and back.

A text is cut into pre-tokens. A whole pre-token that is a vocabulary entry is
found through a minimal perfect hash; any other is merged pair by pair, lowest
rank first, with a heap over a linked list of its bytes. Texts repeat most of
their words, so each worker resolves a stretch of text once and keeps the ids
in a bounded cache.

The vocabulary is read where the plan is built and shipped to the executors
once (its size is fixed by the file, about a megabyte).
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.sources.tables import read_table

# How the published rank files expect text to be cut before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Stretches of text and pre-tokens whose ids a worker remembers (some 200 bytes each).
CACHE_ENTRIES = 350_000
# Long ones count by their length too: characters of text that are remembered at most.
CACHE_CHARACTERS = 20_000_000
# Rows that a worker codes and hands back at a time. Spark sends thousands at once,
# whose ids would take several times the memory of their texts.
SLICE_ROWS = 128


class PerfectHash:
    """Minimal perfect hash of a fixed set of byte strings.

    Level by level, keys that land alone in a slot are placed and the others
    go on to the next, smaller level; a key's index is the number of placed
    keys before its slot. Strings outside the set get some index too, so the
    caller compares the key stored there.
    """

    def __init__(self, keys: list[bytes]):
        hashes = self._hash(keys)
        left = np.arange(len(keys))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        order, placed = [], 0
        while len(left):
            size = max(2 * len(left), 16)
            slots = self._slots(hashes[left], len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            hit = alone[slots]
            self.levels.append((alone, placed + np.cumsum(alone) - alone))
            order.append(left[hit][np.argsort(slots[hit])])
            placed += int(hit.sum())
            left = left[~hit]
        self.order = np.concatenate(order) if order else np.zeros(0, np.int64)

    @staticmethod
    def _hash(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))

    @staticmethod
    def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
        return ((mixed ^ (mixed >> np.uint64(33))) % np.uint64(size)).astype(np.int64)

    def index(self, keys: list[bytes]) -> np.ndarray:
        """Position of each key in the original list, or that of some other key."""
        hashes = self._hash(keys)
        out = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level, (alone, before) in enumerate(self.levels):
            slots = self._slots(hashes[left], level, len(alone))
            hit = alone[slots]
            out[left[hit]] = self.order[before[slots[hit]]]
            left = left[~hit]
        return out


class Vocabulary:
    """Token ids of a rank file, with encoding and decoding."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.tokens = list(ranks)
        self.ids = np.fromiter(ranks.values(), np.int32, len(ranks))
        self.hash = PerfectHash(self.tokens)
        self._start()

    def _start(self) -> None:
        self.split = regex.compile(self.pattern).findall
        # 32-bit ids by stretch of text and by pre-token, which is a stretch of its own.
        self.cache: dict[str, bytes] = {}
        self.cached_characters = 0
        self.packed = [i.tobytes() for i in self.ids]
        self.bytes_of = np.empty(int(self.ids.max()) + 1, object)
        self.bytes_of[:] = b""
        self.bytes_of[self.ids] = self.tokens

    def __getstate__(self) -> dict:
        keep = ("ranks", "pattern", "tokens", "ids", "hash")
        return {k: v for k, v in self.__dict__.items() if k in keep}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is no vocabulary entry."""
        n, rank = len(piece), self.ranks.get
        after = list(range(1, n + 1))  # where the symbol at i ends
        before = list(range(-1, n))  # where the symbol that ends at i starts
        heap = [(r, i, i + 2) for i in range(n - 1)
                if (r := rank(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = after[i]
            if middle == 0 or middle >= end or after[middle] != end:
                continue  # one of the two symbols has been merged meanwhile
            after[middle], after[i], before[end] = 0, end, i
            if end < n and (r := rank(piece[i:after[end]])) is not None:
                heappush(heap, (r, i, after[end]))
            if i and (r := rank(piece[before[i]:end])) is not None:
                heappush(heap, (r, before[i], end))
        out, i = [], 0
        while i < n:
            out.append(rank(piece[i:after[i]]))
            i = after[i]
        return out

    def _learn(self, stretches: set[str]) -> None:
        """Resolve new stretches of text and remember their ids."""
        self.cached_characters += sum(map(len, stretches))
        cut = [(s, self.split(s)) for s in stretches]
        known = self.cache
        pieces = list({p for _, ps in cut for p in ps}.difference(known))
        raw = [p.encode() for p in pieces]
        found = self.hash.index(raw)
        for piece, key, at in zip(pieces, raw, found.tolist()):
            known[piece] = (self.packed[at] if self.tokens[at] == key
                            else array("i", self.merge(key)).tobytes())
        for stretch, ps in cut:
            if ps != [stretch]:
                known[stretch] = b"".join(map(known.__getitem__, ps))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; NULL counts as empty."""
        # Other patterns may have pre-tokens that go on after a space.
        parts = stretches if self.pattern == SPLIT_PATTERN else lambda text: [text]
        cut = [parts(t) if t else [] for t in texts]
        if len(self.cache) > CACHE_ENTRIES or self.cached_characters > CACHE_CHARACTERS:
            self.cache.clear()
            self.cached_characters = 0
        if new := set(chain.from_iterable(cut)).difference(self.cache):
            self._learn(new)
        get = self.cache.__getitem__
        return [np.frombuffer(b"".join(map(get, c)), np.int32) for c in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.bytes_of[ids].tolist())


_BLANK_RUN = re.compile(r"\s \s|\s \Z")


def stretches(text: str) -> list[str]:
    """Cut ``text`` before its spaces, where pre-tokens always end too.

    A pre-token holds no space but as its first character, unless it is a run
    of white space. Only a space with white space before it and more white
    space or the end of the text after it may lie inside such a run; a text
    that has one is left whole.
    """
    if _BLANK_RUN.search(text):
        return [text]
    first, *rest = text.split(" ")
    out = [" " + r for r in rest]
    return [first, *out] if first else out


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def share_vocabulary(spark: SparkSession, path: str | None = None,
                     pattern: str = SPLIT_PATTERN) -> Broadcast:
    """The vocabulary of a rank file, by default the multilingual one in
    ``TOKENIZER_DIR``, for ``encode`` and ``decode``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return spark.sparkContext.broadcast(Vocabulary(read_ranks(path), pattern))


def encoded(columns: Iterator[pa.Array], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Lists of token ids of text columns, ``SLICE_ROWS`` rows at a time."""
    for column in columns:
        for at in range(0, len(column), SLICE_ROWS):
            parts = vocabulary.encode(column.slice(at, SLICE_ROWS).to_pylist())
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate(parts))


def decoded(columns: Iterator[pa.Array], vocabulary: Vocabulary) -> Iterator[pa.Array]:
    """Binary texts of columns of token ids, ``SLICE_ROWS`` rows at a time."""
    for column in columns:
        values = column.values.to_numpy(zero_copy_only=False)
        for at in range(0, len(column), SLICE_ROWS):
            ends = column.slice(at, SLICE_ROWS).offsets.to_pylist()
            yield pa.array([vocabulary.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())


def encode(text: str | Column, vocabulary: Broadcast) -> Column:
    """``array<int>`` of token ids of a text column; NULL gives no ids."""

    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded(columns, vocabulary.value)

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: str | Column, vocabulary: Broadcast) -> Column:
    """``binary`` text of a column of token ids; NULL gives empty text."""

    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decoded(columns, vocabulary.value)

    return F.arrow_udf(text, "binary")(F.coalesce(ids, F.array().cast("array<int>")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again.

    ``ids_sha256`` is taken over the decimal ids joined by commas,
    ``decoded_sha256`` over the bytes that the ids decode to. A NULL text is
    an empty one: no ids, digests of nothing.
    """
    vocabulary = share_vocabulary(spark)
    docs = read_table(spark, root, "documents").select("doc_id", encode("text", vocabulary).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"))
