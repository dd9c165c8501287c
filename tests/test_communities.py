"""Communities of graphs: planted groups, separate parts and quality against moving one node at a time."""

from __future__ import annotations

import random

from reviewlens.operators.communities import communities
from reviewlens.plans import graph
from reviewlens.plans.inputs import inputs


def modularity(edges: set, group: dict) -> float:
    weight: dict = {}
    for edge in edges:
        for node in edge:
            weight[group[node]] = weight.get(group[node], 0) + 1
    m = len(edges)
    return sum(group[a] == group[b] for a, b in edges) / m - sum((w / 2 / m) ** 2 for w in weight.values())


def one_at_a_time(edges: set) -> dict:
    """Groups by the Louvain method: single nodes move until nothing improves, then groups become nodes."""
    near: dict = {}
    for a, b in edges:
        near.setdefault(a, {})[b] = 1
        near.setdefault(b, {})[a] = 1
    group, total = {node: node for node in near}, 2 * len(edges)
    while True:
        degree = {node: sum(links.values()) for node, links in near.items()}
        place, weight, moved, busy = {node: node for node in near}, dict(degree), False, True
        while busy:
            busy = False
            for node in sorted(near):
                shared = {place[node]: 0}
                for other, links in near[node].items():
                    if other != node:
                        shared[place[other]] = shared.get(place[other], 0) + links
                weight[place[node]] -= degree[node]
                gain = {to: links - degree[node] * weight[to] / total for to, links in shared.items()}
                to = max(gain, key=gain.get)
                if gain[to] > gain[place[node]] + 1e-9:
                    place[node], busy, moved = to, True, True
                weight[place[node]] += degree[node]
        if not moved:
            return group
        group = {node: place[of] for node, of in group.items()}
        merged: dict = {}
        for node, links in near.items():
            row = merged.setdefault(place[node], {})
            for other, n in links.items():
                row[place[other]] = row.get(place[other], 0) + n
        near = merged


def test_planted_groups_and_separate_parts(spark):
    draw = random.Random(8)
    edges = [(a, b) for a in range(60) for b in range(a) if draw.random() < (0.6 if a // 15 == b // 15 else 0.02)]
    # A part of its own, repeated and reversed edges, self loops and null ends.
    rows = edges + [(b, a) for a, b in edges[:50]] + [(100, 101), (101, 102), (5, 5), (None, 3), (7, None), (200, 200)]
    table = spark.createDataFrame(rows, "src long, dst long")
    got = sorted(tuple(r) for r in communities(table).collect())
    assert got == [(k, k // 15 * 15, 15) for k in range(60)] + [(k, 100, 3) for k in (100, 101, 102)]
    assert communities(table.limit(0)).count() == 0


def test_reviewer_communities_are_as_good_as_moving_one_at_a_time(spark, odd_dir):
    edges = {(r["user_id"], r["business_id"]) for r in inputs(spark, odd_dir).fact().collect()}
    rows = graph.reviewer_communities(spark, odd_dir).collect()
    group = {r["node_id"]: r["community"] for r in rows}
    assert len(rows) == len(group) and {r["node_id"]: r["kind"] for r in rows} == {e[k]: kind for e in edges for k, kind in enumerate(("user", "business"))}
    members: dict = {}
    for node, community in group.items():
        members.setdefault(community, []).append(node)
    assert all(min(nodes) == community for community, nodes in members.items()) and all(r["size"] == len(members[r["community"]]) for r in rows)
    assert modularity(edges, group) >= 0.95 * modularity(edges, one_at_a_time(edges))
