"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from aerolith.operators.components import connected_components


def _brute(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_random_chains_stars_and_odd_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    links += [(i, i + 1) for i in range(1000, 1090)]  # a long chain
    links += [(2000, i) for i in range(2001, 2100)]  # a star
    links += [(5, 5), (None, 4), (7, None), links[0]]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in connected_components(df).collect()}
    assert got == _brute(links)


def test_no_links(spark):
    df = spark.createDataFrame([], "a long, b long")
    assert connected_components(df).count() == 0
