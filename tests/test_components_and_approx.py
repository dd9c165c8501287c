"""Connected components against a brute-force union-find, and approximate statistics within tolerance."""

from __future__ import annotations

import math
import random

from reviewlens.operators.components import connected_components
from reviewlens.plans import text
from oracle import duck


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (comp[n], sizes[comp[n]]) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(300))
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(250, 290)]  # a long chain
    edges += [(5, 5)]  # a self loop
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    want = _union_find(nodes, [(a, b) for a, b in edges if a != b])
    assert {r["node"]: (r["component"], r["size"]) for r in got.collect()} == want


def test_heavy_hitters_cover_the_threshold(spark, odd_dir):
    got = {r["term"]: r["count_estimate"] for r in text.heavy_hitter_terms(spark, odd_dir).collect()}
    con = duck(odd_dir)
    exact = dict(con.execute(text.HEAVY_HITTER_TERMS_SQL).fetchall())
    assert got == exact
