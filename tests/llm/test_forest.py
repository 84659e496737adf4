"""MinHash near-duplicates against all pairs of full shingle sets."""

from __future__ import annotations

import random

import numpy as np

from aerolith.llm import forest

SCHEMA = "doc_id long, text string, id string, n int"  # extra columns that could clash


def _shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(docs):
    sets = {i: _shingles(t) for i, t in docs.items()}
    root = {i: i for i in docs}
    for i in docs:
        for j in docs:
            both = len(sets[i] & sets[j]) if i < j else 0
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in docs}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = [None, "", " \n ", "one two", "One TWO", "one two three", "a b c d e", "A b\tc d e", "Ä b c d e"]
    for size in (30, 200, 200, 200, 900):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        # Copies from nearly equal to clearly different, and chains of edits.
        texts += [_edited(rng, base, rng.randrange(1 + size // 25)) for _ in range(30)]
        for _ in range(10):
            base = _edited(rng, base, size // 60).split(" ")
            texts.append(" ".join(base))
    rng.shuffle(texts)
    docs = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    table = spark.createDataFrame([(i, t, "clash", 0) for i, t in docs.items()], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in forest.similar_groups(table).collect()}
    assert got == _expected(docs)


def test_large_group_of_different_copies(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(400)]
    docs = [(i, _edited(rng, base, 3), "", 0) for i in range(1500)] + [(None, "w1 w2", "", 0), (None, None, "", 0)]
    got = forest.similar_groups(spark.createDataFrame(docs, SCHEMA)).groupBy("component_id", "kept").count()
    assert sorted(map(tuple, got.collect()), key=str) == [(0, False, 1499), (0, True, 1), (None, True, 2)]


def test_empty_table(spark):
    assert forest.similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_minhash_estimates_similarity():
    rng = np.random.default_rng(2)
    errors = []
    for _ in range(200):
        pool = rng.integers(0, 2**63, 1200, dtype=np.uint64)
        x, y = np.unique(pool[:1000]), np.unique(pool[100:])
        share = np.mean(forest.minhash(x) == forest.minhash(y))
        errors.append(share - len(np.intersect1d(x, y)) / len(np.union1d(x, y)))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05
