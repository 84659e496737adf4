"""Prefix trie of conversations, with what a shared prefix saves.

Conversations that begin with the same turns share the nodes of those turns. The
trie is built as a burst trie. Every conversation is a path of turn ids. Where
more paths than a container may hold pass through a prefix, that prefix becomes a
head: its container bursts by the next turn id, and the children that are still
too large become heads themselves. The others stay under their head, dealt to
containers by a hash of the next turn id. Containers are spread over the cluster,
sorted, and swept into nodes with a stack of open nodes. The heads, at most
``MAX_HEADS``, are swept the same way at the end.

Equal conversations are one path with a count before any container is filled, so
neither very common conversations nor very common openings fill a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.session import written_table

CONTAINER_PATHS = 1024
MAX_HEADS = 10_000
ID_BYTES = 16  # of the digest that identifies a turn
NO_MEMBERS = hashlib.sha256().hexdigest()

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                "saved_tokens", "ends_sha256"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*chunk), schema)], schema=schema)


# ---------------------------------------------------------------- paths

def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, sizes``: the turn ids of each conversation as one binary
    value, and the UTF-8 length of each turn's text."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_id = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256),
                          1, 2 * ID_BYTES)
    # Equal turn numbers go by role, the start of the text and the id.
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("start"),
                    turn_id.alias("id"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", turn.alias("t"))
    if conversations is not None:  # collect_list skips the NULL that stands for no turn
        rows = rows.unionByName(conversations.filter("conv_id IS NOT NULL").select("conv_id").distinct(),
                                allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.id", "")).alias("path"),
                          F.col("t.size").alias("sizes"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, smallest id and digest of the conversations with equal paths."""
    schema = pa.schema([("end", pa.string()), ("n", pa.int64()), ("first", pa.int64()), ("ends", pa.string())])

    def groups() -> Iterator[tuple]:
        for end, rows in groupby(_rows(batches), key=lambda row: row[0]):
            first = next(rows)[1]
            digest, n = hashlib.sha256(str(first).encode()), 1
            for _, conv_id in rows:
                digest.update(f",{conv_id}".encode())
                n += 1
            yield end, n, first, digest.hexdigest()

    yield from _batched(groups(), schema)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """``path, sizes, n, first, ends`` for each distinct path.

    The ids of equal conversations are streamed in order for their digest;
    everything else about them is aggregated before it is shuffled.
    """
    keyed = paths.withColumn("end", F.sha2("path", 256))
    members = (keyed.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
               .mapInArrow(_members, "end string, n long, first long, ends string"))
    return keyed.groupBy("end").agg(F.first("path").alias("path"), F.first("sizes").alias("sizes")).join(
        members, "end").drop("end")


# ---------------------------------------------------------------- heads

def _prefix(depth: Column) -> Column:
    return F.col("path").substr(F.lit(1), depth * ID_BYTES)


def with_heads(paths: DataFrame, most: int) -> DataFrame:
    """Add ``head``: the depth of the longest prefix that over ``most`` paths share.

    A prefix of such a prefix is shared as often, so the depth is found bit by
    bit, in a number of passes that grows with the logarithm of the longest path.
    """
    out = paths.withColumn("head", F.lit(0))
    longest = paths.agg(F.max(F.size("sizes"))).first()[0] or 0
    for step in (1 << bit for bit in reversed(range(longest.bit_length()))):
        deeper = F.col("head") + step
        # Paths that went deeper already count for the shorter prefixes that others try now.
        tried = F.transform(F.sequence(F.lit(step), deeper, F.lit(2 * step)),
                            lambda depth: F.when(F.size("sizes") >= depth, F.md5(_prefix(depth))))
        # Few enough to broadcast: of each length one prefix for ``most`` paths at best.
        shared = (out.select(F.explode(tried).alias("key")).filter("key IS NOT NULL").groupBy("key").count()
                  .filter(F.col("count") > most).select("key", F.lit(True).alias("shared")).checkpoint())
        if not shared.isEmpty():
            key = F.when(F.size("sizes") >= deeper, F.md5(_prefix(deeper)))
            out = out.withColumn("key", key).join(F.broadcast(shared), "key", "left").withColumn(
                "head", F.when(F.col("shared"), deeper).otherwise(F.col("head"))).drop("key", "shared")
    return out


# ---------------------------------------------------------------- sweep

class _Open:
    """A node whose subtree is being read."""

    __slots__ = ("size", "n", "first", "children", "leaves", "saved", "ends", "key", "waiting")

    def __init__(self, size: int = 0):
        self.size, self.n, self.first = size, 0, None
        self.children = self.leaves = self.saved = 0
        self.ends: str | None = None
        self.key: bytes | None = None  # the path, if an item ends here
        self.waiting: list[tuple] = []  # children that lack only their parent's first member

    def add(self, n: int, first: int, children: int, leaves: int, saved: int) -> None:
        self.n += n
        self.first = first if self.first is None else min(self.first, first)
        self.children += children
        self.leaves += leaves
        self.saved += saved


def _sweep(items: Iterable[tuple], top: _Open, base: int) -> Iterator[tuple]:
    """Nodes below ``top``, a node of depth ``base``, from items sorted by path.

    An item is ``path, sizes, n, first, ends, children, leaves, saved``: what is
    known of the node at the end of its path. A node is given out once its parent
    is complete, with the path of its item and the parent's first member; the
    children of ``top`` stay in ``top.waiting``.
    """
    path, nodes = b"", [top]

    def close() -> Iterator[tuple]:
        node, parent = nodes.pop(), nodes[-1]
        leaves = node.leaves if node.children else 1
        saved = node.saved + (node.n - 1) * node.size
        parent.add(node.n, node.first, 1, leaves, saved)
        parent.waiting.append((node.first, base + len(nodes), node.n, node.children, leaves, saved,
                               node.ends or NO_MEMBERS, node.key))
        for child in node.waiting:
            yield *child, node.first

    for item_path, sizes, n, first, ends, children, leaves, saved in items:
        depth, same = len(item_path) // ID_BYTES, base
        while same < base + len(nodes) - 1 and same < depth and (
                path[same * ID_BYTES:(same + 1) * ID_BYTES]
                == item_path[same * ID_BYTES:(same + 1) * ID_BYTES]):
            same += 1
        while len(nodes) - 1 > same - base:
            yield from close()
        nodes += [_Open(size) for size in sizes[same:depth]]
        nodes[-1].add(n, first, children, leaves, saved)
        nodes[-1].ends = ends or nodes[-1].ends
        nodes[-1].key = path = item_path
    while len(nodes) > 1:
        yield from close()


_SWEPT = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()),
                    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                    ("ends_sha256", pa.string()), ("head", pa.binary()), ("parent_conv_id", pa.int64()),
                    ("sizes", pa.list_(pa.int64()))])
SWEPT_SCHEMA = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
                "ends_sha256 string, head binary, parent_conv_id long, sizes array<long>")


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container, and a summary of it for its head.

    ``head`` is set in summaries and where the parent is the head; ``sizes`` only
    in summaries.
    """
    def swept() -> Iterator[tuple]:
        for (head, _), rows in groupby(_rows(batches), key=lambda row: row[:2]):
            base, top, sizes = len(head) // ID_BYTES, _Open(), []

            def items() -> Iterator[tuple]:
                for _, _, path, path_sizes, n, first, ends in rows:
                    sizes[:] = path_sizes[:base]
                    yield path, path_sizes, n, first, ends, 0, 0, 0

            yield from ((*node, None, parent, None) for *node, _, parent in _sweep(items(), top, base))
            yield from ((*node, head, None, None) for *node, _ in top.waiting)
            yield top.first, base, top.n, top.children, top.leaves, top.saved, top.ends, head, None, sizes
    yield from _batched(swept(), _SWEPT)


def _sweep_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The heads, with their path, their prefixes and the root, from summaries sorted by path."""
    top = _Open()

    def swept() -> Iterator[tuple]:
        yield from ((*node, None) for node in _sweep(_rows(batches), top, 0))
        if top.n:
            yield from ((*node, top.first, None) for node in top.waiting)
            yield (top.first, 0, top.n, top.children, top.leaves if top.children else 1, top.saved,
                   top.ends or NO_MEMBERS, b"", None, None)
    yield from _batched(swept(), _SWEPT)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      container_paths: int = CONTAINER_PATHS) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``. A node's members are the
    conversations that start with its turns. Returns ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (over
    its subtree, UTF-8 bytes that need not be read again because members share
    them) and ``ends_sha256`` of the ids of the conversations that end there.

    NULL roles and texts are empty, turns without a number come first, turns
    without a ``conv_id`` are ignored. ``conversations`` may list ids that count
    as members of the root even without a turn. An empty table has no nodes.
    """
    paths = written_table(distinct_paths(written_table(
        conversation_paths(turns, conversations), "conversation-paths")), "distinct-paths")
    total = paths.count()
    most = max(container_paths, -(-total // MAX_HEADS))
    headed = with_heads(paths, most)
    after = F.col("path").substr(F.col("head") * ID_BYTES + 1, F.lit(ID_BYTES))
    containers = headed.select(
        _prefix(F.col("head")).alias("prefix"),
        F.pmod(F.xxhash64(after), F.lit(2 * total // most + 1)).alias("bucket"),
        "path", "sizes", "n", "first", "ends")
    swept = written_table(containers.repartition("prefix", "bucket")
                          .sortWithinPartitions("prefix", "bucket", "path")
                          .mapInArrow(_sweep_containers, SWEPT_SCHEMA), "containers")
    heads = swept.filter("sizes IS NOT NULL").groupBy("head").agg(
        F.first("sizes").alias("sizes"), F.sum("n_convs").alias("n"), F.min("conv_id").alias("first"),
        F.max("ends_sha256").alias("ends"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens"))
    upper = written_table(heads.repartition(1).sortWithinPartitions("head")
                          .mapInArrow(_sweep_heads, SWEPT_SCHEMA), "heads")
    parents = upper.filter("head IS NOT NULL").select("head", F.col("conv_id").alias("head_member"))
    lower = swept.filter("sizes IS NULL").join(F.broadcast(parents), "head", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "head_member"))
    return lower.select(*NODE_COLUMNS).unionByName(upper.select(*NODE_COLUMNS))
