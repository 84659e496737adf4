"""Chat formatting by incremental rendering.

A template is a black box: a function from a list of turns to text. Successive
prefixes of a conversation are rendered, and where one output goes on from the
one before, the new part is the span of the added turn. A template that
changes what it rendered earlier is detected and reported.

Conversations are streamed turn by turn from sorted partitions. For a template
declared ``turnwise`` a worker holds a window of turns, never a whole
conversation, so its length has no bound. Any other template is given every
prefix in full, which takes time in proportion to the square of the length.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Turns of context for turnwise templates; see ``render_turns``.
CONTEXT_TURNS = 16
TURNS_SCHEMA = ("conv_id long, position long, role string, text string, formatted string, "
                "loss string, rewritten boolean")


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[list[Turn]], str]

def turnwise(template: Template) -> Template:
    """Declare that a template renders each turn by itself, whatever stands
    before it, so that long conversations need not be rendered from the start."""
    template.turnwise = True
    return template


OPEN, CLOSE = "### ", " </turn>\n"
_CONTROL = re.compile(r"[\\#<:]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_SPAN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*) </turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before each character that control strings start with,
    and before each backslash."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@turnwise
def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: ``### role: text </turn>`` for each turn."""
    return "".join(f"{OPEN}{escape(t.role)}: {escape(t.text)}{CLOSE}" for t in turns)


def read_marked_turn(span: str) -> Turn:
    """Role and text of one turn's span as ``marked_turns`` wrote it."""
    match = _SPAN.fullmatch(span)
    if match is None:
        raise ValueError("not the span of one turn")
    return Turn(unescape(match[1]), unescape(match[2]))


class Rendered(NamedTuple):
    turn: Turn
    span: str
    rewritten: bool


def render_turns(turns: Iterator[Turn], template: Template,
                 context: int = CONTEXT_TURNS) -> Iterator[Rendered]:
    """Each turn with the text that it adds to the rendered conversation.

    The whole prefix is rendered for each turn. Only for a ``turnwise`` template
    a rendering starts from the first turn and the last ``context`` turns once
    there are ``2 * context``, so that the work stays in proportion to the
    length. ``rewritten`` says that adding the turn changed
    earlier output; its span then starts at the first character that differs.
    """
    alone = getattr(template, "turnwise", False)
    window: list[Turn] = []
    before = template([])
    for turn in turns:
        if alone and len(window) >= 2 * context:
            window = [window[0], *window[-context:]]
            before = template(window)
        window.append(turn)
        after = template(window)
        kept = len(before) if after.startswith(before) else len(os.path.commonprefix([before, after]))
        yield Rendered(turn, after[kept:], kept < len(before))
        before = after


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _conversations(rows: Iterator[tuple]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Consecutive rows with an equal first value, read one at a time."""
    return groupby(rows, key=lambda row: row[0])


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 512) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*chunk), schema)], schema=schema)


_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
                    ("text", pa.string()), ("formatted", pa.string()), ("loss", pa.string()),
                    ("rewritten", pa.bool_())])


def format_turns(turns: DataFrame, template: Template = marked_turns,
                 read_turn: Callable[[str], Turn] = read_marked_turn,
                 learned_role: str = "assistant", context: int = CONTEXT_TURNS) -> DataFrame:
    """Format conversations given as ``conv_id, turn, role, text`` rows.

    Returns one row per turn, in conversation order inside each partition:
    ``position`` from 0, ``role`` and ``text`` as read back from the output,
    the ``formatted`` span that the turn adds, ``loss`` (the text of that span
    a model learns from, empty for other roles) and ``rewritten`` (the
    template changed earlier output when this turn was added). Joining the
    spans of a conversation gives its formatted text unless some turn is
    marked as rewritten, in which case role and text are those given. NULL
    roles and texts are empty. Equal turn numbers are ordered by role and
    text; repeated rows are turns of their own; a NULL turn number comes first.
    """

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def formatted() -> Iterator[tuple]:
            for conv_id, rows in _conversations(_rows(batches)):
                given = (Turn(role or "", text or "") for _, role, text in rows)
                for position, done in enumerate(render_turns(given, template, context)):
                    turn = done.turn if done.rewritten else read_turn(done.span)
                    yield (conv_id, position, turn.role, turn.text, done.span,
                           turn.text if turn.role == learned_role else "", done.rewritten)
        yield from _batched(formatted(), _TURNS)

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(spans, TURNS_SCHEMA))


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                      ("formatted_chars", pa.int64()), ("rewritten", pa.bool_())])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation from the output of ``format_turns``.

    Turn count, a digest of all roles and texts read back, length and digest
    of the text under the loss mask, and the length of the formatted text.
    Reads the turns in the order in which ``format_turns`` leaves them.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def totals() -> Iterator[tuple]:
            for conv_id, rows in _conversations(_rows(batches)):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                count = loss_chars = chars = 0
                changed = False
                for _, _, role, text, span, learned, rewritten in rows:
                    turns.update(f"{role}\n{text}\n".encode())
                    loss.update(learned.encode())
                    count, loss_chars, chars = count + 1, loss_chars + len(learned), chars + len(span)
                    changed |= rewritten
                yield conv_id, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, changed
        yield from _batched(totals(), _DIGESTS)

    return formatted.mapInArrow(digests, (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, rewritten boolean"))
