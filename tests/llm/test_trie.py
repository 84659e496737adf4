"""The conversation trie against one built from all prefixes in Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from aerolith.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def _expected(conversations):
    """Every node from the members of every prefix."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(c[:-1] == m for c in members if c)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
                     len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _table(spark, conversations):
    rows = [(i, n, *turn, "clash") for i, turns in conversations.items() for n, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return spark.createDataFrame(rows, SCHEMA), ids


def _conversations(seed):
    """Made-up conversations: hot openings, long shared ones, copies and one without a turn."""
    rng = random.Random(seed)
    words = [("user", "a"), ("assistant", "é"), ("user", ""), ("a", "user"), ("au", "ser")]
    hot, long = [("system", "Be kind.")], [("user", str(n)) for n in range(11)]
    found = {0: []}
    for i in range(1, 90):
        opening = rng.choice([hot, hot, long, long[:6], []])
        found[i * 7] = opening + [rng.choice(words) for _ in range(rng.randrange(4))]
    return found | {1000 + i: long for i in range(20)}


@pytest.mark.parametrize("container_paths", [1, 4, 1000])
def test_trie(spark, container_paths):
    conversations = _conversations(container_paths)
    got = trie.conversation_trie(*_table(spark, conversations), container_paths)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(conversations)


def test_missing_values_and_empty_table(spark):
    rows = [(1, None, None, "x", ""), (1, 0, "user", None, ""), (2, 5, "", "x", ""), (None, 0, "user", "y", "")]
    got = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))
    expected = _expected({1: [("", "x"), ("user", "")], 2: [("", "x")]})
    assert sorted(map(tuple, got.collect()), key=str) == expected
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
