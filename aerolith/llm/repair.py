"""Cheapest repair of damaged conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns can be kept, given another role, deleted or
inserted, each at a price, and ``repair_plans`` finds the cheapest edits.

Only the order of roles and faults decides about edits, so each turn becomes one
of a few symbols. The symbol sequences of many conversations are compressed
together by Re-Pair: the most frequent pair of neighbours becomes a rule, again
and again. Each rule has one min-plus transfer matrix: for every pair of states
before and after its turns the lowest cost, and the edits as a rope that shares
the ropes of the rule's two halves. A rule is evaluated once, from its halves,
and serves every conversation in which it occurs.

Texts travel once, to be repaired; the plans are made from digests. A task streams
the turns and holds a few bytes for each turn of the conversation it is at.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.session import written_table

DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICES = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_PRICE = 5  # for a truncated turn that stays

SPACES = " \t\n\x0b\f\r"
# Turns whose symbols are compressed together, and the share of them in which a pair must occur.
BLOCK_TURNS = 65_536
LEAST_SHARE = 512

# States of the grammar: nothing yet, after the system turn, after a user, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ENDS = (START, ASSISTANT)
# The turn that may follow each state, besides a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, TRUNCATED, REMOVED = range(3)

Rope = str | tuple  # a text, or a pair of ropes


class Way(NamedTuple):
    """The cheapest edits between two states."""
    cost: int
    edits: Rope


Matrix = dict[tuple[int, int], Way]


def _spelled(rope: Rope) -> str:
    parts, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += part[::-1]
    return "".join(parts)


def _joined(a: Rope, b: Rope) -> Rope:
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= 64:
        return a + b
    return a, b


def _better(way: Way, other: Way | None) -> bool:
    """Cheaper, or as cheap and first in the order of characters.

    Equally cheap edits of the same turns are never a prefix of one another, since
    each insertion costs; so the best edits of two halves make the best whole.
    """
    if other is None or way.cost != other.cost:
        return other is None or way.cost < other.cost
    return way.edits is not other.edits and _spelled(way.edits) < _spelled(other.edits)


def _times(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: the edits of ``a`` followed by those of ``b``."""
    product: Matrix = {}
    for (i, k), first in a.items():
        for j in STATES:
            second = b.get((k, j))
            if second is None:
                continue
            way = Way(first.cost + second.cost, _joined(first.edits, second.edits))
            if _better(way, product.get((i, j))):
                product[i, j] = way
    return product


def _insertions() -> Matrix:
    """No insertion, one, or two; more would only add whole pairs."""
    ways = {}
    for i in STATES:
        j = i
        for n in range(3):
            ways.setdefault((i, j), Way(n * PRICES[INSERT], INSERT * n))
            j = NEXT[j]
    return ways


INSERTIONS = _insertions()


@cache
def _turn_matrix(symbol: int) -> Matrix:
    """Insertions before one turn and the edit of the turn itself."""
    role, fault = divmod(symbol, 3)
    edits: Matrix = {(i, i): Way(PRICES[DELETE], DELETE) for i in STATES}
    if fault != REMOVED:
        extra = TRUNCATED_PRICE if fault == TRUNCATED else 0
        edits |= {(i, NEXT[i]): Way(PRICES[KEEP if role == NEXT[i] else REROLE] + extra,
                                    KEEP if role == NEXT[i] else REROLE) for i in STATES}
        if role == SYSTEM:
            edits[START, SYSTEM] = Way(PRICES[KEEP] + extra, KEEP)
    return _times(INSERTIONS, edits)


def turn_symbol(role: str, fault: int) -> int:
    """One of twelve symbols: what the repair needs to know about a turn."""
    return INITIALS.get(role[:1], 0) * 3 + fault


def compress(sequences: list[bytes], least: int) -> tuple[list[np.ndarray], dict[int, tuple[int, int]]]:
    """Re-Pair: the sequences in terms of rules, and the two halves of each rule.

    Symbols up to 254 stand for themselves. The most frequent pair of neighbours
    is replaced until none occurs ``least`` times.
    """
    gap = 255  # keeps pairs within a sequence
    line = np.frombuffer(bytes([gap]).join(sequences), np.uint8).astype(np.int64)
    rules: dict[int, tuple[int, int]] = {}
    while len(line) > 1:
        inside = (line[:-1] != gap) & (line[1:] != gap)
        pairs, counts = np.unique((line[:-1] << 32 | line[1:])[inside], return_counts=True)
        if not len(pairs) or counts.max() < least:
            break
        pair = int(pairs[counts.argmax()])
        halves = pair >> 32, pair & 0xFFFFFFFF
        at = np.flatnonzero((line[:-1] == halves[0]) & (line[1:] == halves[1]))
        if halves[0] == halves[1]:  # in a run of equal symbols every second place begins a pair
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        rule = gap + 1 + len(rules)
        rules[rule] = halves
        line[at] = rule
        line = np.delete(line, at + 1)
        if len(at) < least:
            break
    return np.split(line, np.flatnonzero(line == gap)), rules


def cheapest_edits(sequences: list[bytes], least: int = 2) -> list[tuple[int, str]]:
    """Cost and edits of the cheapest repair of each symbol sequence.

    Of equally cheap repairs the one whose edits come first in the order of
    characters is taken.
    """
    distinct = list(dict.fromkeys(s for s in sequences if s))
    lines, rules = compress(distinct, least) if distinct else ([], {})
    matrices: dict[int, Matrix] = {}
    for rule, halves in rules.items():  # halves always have a matrix already
        a, b = (matrices.get(half) or _turn_matrix(half) for half in halves)
        matrices[rule] = _times(a, b)
    solved = {b"": (0, "")}
    for sequence, line in zip(distinct, lines):
        ways: Matrix = {(START, START): Way(0, "")}
        for symbol in line.tolist():
            if symbol != 255:
                ways = _times(ways, matrices.get(symbol) or _turn_matrix(symbol))
        ways = _times(ways, INSERTIONS)
        best = None
        for end in ENDS:
            if (START, end) in ways and _better(ways[START, end], best):
                best = ways[START, end]
        solved[sequence] = best.cost, _spelled(best.edits)
    return [solved[s] for s in sequences]


# ---------------------------------------------------------------- tables

PLAN_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
               "cost long, audit string")
_PLANS = pa.schema([(name, pa.string() if name == "audit" else pa.int64())
                    for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal",
                                 "cost", "audit")])
LEGAL = {"su", "ua", "au"}


def _order(text: Column) -> list[Column]:
    """Order of turns in a conversation. Equal turn numbers go by role, the start
    of the text and its digest, so that whole texts need not be compared."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.substring(text, 1, 32), F.sha2(text, 256)]


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))


def _described(turns: DataFrame) -> DataFrame:
    """Turns without their texts, in order, with what the plans need to know."""
    body = F.rtrim(F.col("text"), F.lit(SPACES))
    order = [c.alias(name) if name != "turn" else F.col(name)
             for name, c in zip(["turn", "role", "start", "digest"],
                                [F.col("turn"), F.col("role"), *_order(F.col("text"))[2:]])]
    return _filled(turns).select("conv_id", *order, (body == "").alias("blank"),
                                 F.right(body, F.lit(1)).isin(*".!?").alias("closed"),
                                 F.lit(True).alias("real"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*chunk), schema)], schema=schema)


def _examined(turns: Iterator[tuple]) -> tuple[list[int], bytes]:
    """Counts of gaps and faults of one conversation, and its symbols."""
    symbols, faults = bytearray(), defaultdict(int)
    first = last = None
    distinct = 0
    before = ""
    for _, turn, role, blank, closed, copy, real in turns:
        if not real:
            continue
        if turn is not None and turn != last:
            first = turn if first is None else first
            last, distinct = turn, distinct + 1
        fault = "blank" if blank else "duplicate" if copy > 1 else "" if closed else "truncated"
        faults[fault] += 1
        faults["illegal"] += bool(symbols) and before + role[:1] not in LEGAL
        before = role[:1]
        symbols.append(turn_symbol(role, {"": SOUND, "truncated": TRUNCATED}.get(fault, REMOVED)))
    gaps = last - first + 1 - distinct if distinct else 0
    return [gaps, *(faults[f] for f in ("blank", "duplicate", "truncated", "illegal"))], bytes(symbols)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def solved(block: list[tuple]) -> Iterator[tuple]:
        sequences = [symbols for *_, symbols in block]
        least = max(2, sum(map(len, sequences)) // LEAST_SHARE)
        for (conv_id, counts, _), (cost, audit) in zip(block, cheapest_edits(sequences, least)):
            yield conv_id, *counts, cost, audit

    def planned() -> Iterator[tuple]:
        block, held = [], 0
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            block.append((conv_id, *_examined(turns)))
            held += len(block[-1][-1]) + 1
            if held >= BLOCK_TURNS:
                yield from solved(block)
                block, held = [], 0
        if block:
            yield from solved(block)

    yield from _batched(planned(), _PLANS)


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``conv_id, turn, role, text``.

    ``gaps`` counts missing turn numbers. Each turn has at most one fault:
    ``blank`` (white space only), ``duplicate`` (role and text as in an earlier
    turn) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end). ``illegal``
    counts neighbours whose roles may not follow each other. ``audit`` has one
    letter for each edit in order: ``K``eep, ``R``erole, ``D``elete, ``I``nsert.

    Blank and duplicate turns are always deleted. NULL roles and texts count as
    one space; turns without a number come first. ``conversations`` may list ids
    that are reported even if no turn of theirs is left.
    """
    rows = _described(turns)
    if conversations is not None:
        ids = conversations.select("conv_id").distinct()
        rows = rows.unionByName(ids.withColumn("real", F.lit(False)), allowMissingColumns=True)
    same = ["conv_id", "role", "digest", "real"]
    order = [F.col("turn").asc_nulls_first(), "role", "start", "digest"]
    placed = rows.repartition("conv_id").selectExpr(
        "*", f"row_number() OVER (PARTITION BY {', '.join(same)} ORDER BY turn ASC NULLS FIRST) AS copy")
    return (placed.sortWithinPartitions("conv_id", *order, "copy")
            .select("conv_id", "turn", "role", "blank", "closed", "copy", "real")
            .mapInArrow(_plans, PLAN_SCHEMA))


REPAIRED_SCHEMA = "conv_id long, position long, edit string, role string, text string"
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                       ("role", pa.string()), ("text", pa.string())])


def _edited(audit: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that a repaired conversation has."""
    state = START
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        system = edit == KEEP and state == START and role[:1] == "s"
        state = SYSTEM if system else NEXT[state]
        yield edit, role if edit == KEEP else ROLES[state], text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def turns() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            audit = next(rows)[2]  # the plan is sorted before the turns
            given = ((role, text) for _, role, text in rows)
            for position, edited in enumerate(_edited(audit, given)):
                yield conv_id, position, *edited
    yield from _batched(turns(), _REPAIRED)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each repaired conversation, in order inside each partition.

    ``plans`` is the output of ``repair_plans`` for the same turns. ``edit`` tells
    how a turn came about; inserted turns have an empty text.
    """
    texts = _filled(turns).withColumn("planned", F.lit(1))
    audits = plans.select("conv_id", F.col("audit").alias("text"), F.lit(0).alias("planned"))
    return (texts.unionByName(audits, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "planned", *_order(F.col("text")))
            .select("conv_id", "role", "text").mapInArrow(_repaired, REPAIRED_SCHEMA))


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` over the lines ``role:text`` of ``repaired_turns``."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def totals() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                digest = hashlib.sha256()
                for n, (_, role, text) in enumerate(rows):
                    digest.update(f"{chr(10) * bool(n)}{role}:{text}".encode())
                yield conv_id, digest.hexdigest()
        yield from _batched(totals(), schema)

    return repaired.select("conv_id", "role", "text").mapInArrow(
        digests, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_plans`` with a digest of each repaired conversation."""
    plans = written_table(repair_plans(turns, conversations), "repair-plans")
    digests = repaired_digests(repaired_turns(turns, plans))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return plans.join(digests, plans.conv_id.eqNullSafe(digests.conv_id), "left").select(
        plans["*"], F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
