"""Similar documents, similar vectors and repeated passages against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from reviewlens.llm import jaccard_join, repeated_passages, vector_join


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[a] > root[b] and linked(a, b):
                    root[a] = root[b]
                    changed = True
    return root


@pytest.mark.parametrize("region_shingles", [2_000_000, 300])
def test_similar_documents_match_brute_force(docs, region_shingles):
    rows = {r["doc_id"]: shingles(r["text"]) for r in docs.where("doc_id IS NOT NULL").collect()}
    expected = components(list(rows), lambda a, b: bool(rows[a]) and 4 * len(rows[a] & rows[b]) >= 3 * len(rows[a] | rows[b]))
    got = jaccard_join.similar_documents(docs, region_shingles=region_shingles).collect()
    assert len(got) == docs.count()
    for r in got:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(rows[r["doc_id"]]), expected[r["doc_id"]])


def test_connect_finds_links_that_the_first_member_lacks():
    sets = [np.arange(k, k + 20, dtype=np.uint64) for k in (0, 2, 4, 50)]
    links = jaccard_join.connect(np.array([1, 2, 3, 4]), sets)
    assert sorted(map(sorted, links)) == [[1, 2], [2, 3]]


def test_one_of_each_keeps_distinct_texts_and_columns(docs, no_docs):
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[10] == 1 and not ids[20] and not ids[22]
    assert all(ids[k] == 1 for k in (30, 34, 40, 41, 50, 52, 129))
    assert jaccard_join.one_of_each(no_docs).count() == 0


def test_repeated_passages_match_brute_force(docs, no_docs):
    rows = [(r["doc_id"], (r["text"] or "").lower().split()) for r in docs.collect() if r["doc_id"] is not None]
    seen = Counter(tuple(w[k : k + 50]) for _, w in rows for k in range(len(w) - 49))
    covered = {(i, p) for i, w in rows for k in range(len(w) - 49) if seen[tuple(w[k : k + 50])] > 1 for p in range(k, k + 50)}
    got = {(r["doc_id"], p) for r in repeated_passages.repeated_passages(docs).collect() for p in range(r["start_word"], r["end_word"])}
    assert got == covered
    assert {30, 31, 32, 33, 34} <= {i for i, _ in got} and 100 not in {i for i, _ in got}
    assert repeated_passages.repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("block", [2048, 7])
def test_similar_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_join, "BLOCK_VECTORS", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(k, k % 2, (centres[k % 6] + draw.normal(size=8) * 0.25).tolist()) for k in range(90)]
    rows += [(200 + k, 1, rows[1][2]) for k in range(12)]
    odd = [(300, None, rows[0][2]), (301, 1, None), (302, 1, [0.0] * 8), (303, 1, [math.nan] * 8), (304, 1, [None] + [1.0] * 7), (305, 1, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    units = {i: (label, np.array(v) / np.linalg.norm(v)) for i, label, v in rows}
    linked = lambda a, b: units[a][0] == units[b][0] and units[a][1] @ units[b][1] >= 0.93
    expected = components(list(units), linked)
    got = {r["vec_id"]: r for r in vector_join.similar_vectors(frame).collect()}
    assert len(got) == len(rows) + len(odd)
    for i in units:
        assert got[i]["n_links"] == sum(linked(i, other) for other in units if other != i)
        assert got[i]["component_id"] == expected[i] and got[i]["kept"] == (expected[i] == i)
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _, _ in odd)
