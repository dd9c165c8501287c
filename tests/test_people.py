"""Similar reviewers, and factors for reviewers who joined after training."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from reviewlens.operators.liked_together import liked_together
from reviewlens.plans import dashboard, people


def against_every_pair(got: list, exact: dict, share: float) -> None:
    """Ranks, exact similarities, and their sum against the best ten of each reviewer."""
    lists: dict = {}
    for r in got:
        assert r["similarity"] == pytest.approx(exact[r["user_id"], r["neighbor_id"]], abs=1e-9)
        lists.setdefault(r["user_id"], []).append((r["rank"], -r["similarity"]))
    best: dict = {}
    for (user, _), similarity in exact.items():
        best.setdefault(user, []).append(similarity)
    assert set(lists) == set(best)
    for user, rows in lists.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, min(10, len(best[user])) + 1)) and [r[1] for r in rows] == sorted(r[1] for r in rows)
    assert sum(r["similarity"] for r in got) >= share * sum(sum(sorted(s)[-10:]) for s in best.values())


def test_businesses_liked_together(spark, sf01_dir, odd_dir):
    for path in (sf01_dir, odd_dir):
        assert_same(people.businesses_liked_together(spark, path), duck(path), people.BUSINESSES_LIKED_TOGETHER_SQL)


def test_reviewers_with_many_likes_are_counted_in_lists(spark):
    fact = spark.range(9 * 30).selectExpr("id % 9 AS user_id", "id div 9 AS business_id", "string(id div 9) AS business_sid", "5 AS user_rate_stars")
    got = liked_together(fact, 30, block=7).collect()
    assert len(got) == 30 * 29 and {(r["together"], r["confidence"], r["lift"]) for r in got} == {(9, 1.0, 1.0)}
    assert liked_together(fact.limit(0), 30).count() == 0


def test_map_tiles_add_up(spark, sf_dir, odd_dir):
    for path in (sf_dir, odd_dir):
        tiles = dashboard.map_clusters(spark, path)
        assert_same(tiles, duck(path), dashboard.MAP_CLUSTERS_SQL)
        assert tiles.groupBy("zoom").agg(F.sum("businesses").alias("b"), F.sum("reviews").alias("r")).select("b", "r").distinct().count() == 1


def test_likes_travel_to_a_user_as_lists(spark):
    from reviewlens.operators.friends import friend_favourites

    users = spark.createDataFrame([("a", ["b", "c", "b", "a", "x"]), ("b", []), ("c", None)], "user_id string, friends array<string>")
    rows = [("b", 1, 5), ("b", 2, 4), ("b", 2, 1), ("c", 2, 5), ("c", 3, 5), ("c", 4, 2), ("a", 3, 1), ("b", 0, 4)]
    fact = spark.createDataFrame([(u, i, f"k{i}", f"n{i}", 1, s) for u, i, s in rows], "user_sid string, business_id long, business_sid string, business_name string, business_is_open int, user_rate_stars int")
    top = friend_favourites(users, fact, 100, 100)
    assert sorted(tuple(r) for r in top.collect()) == [("a", 1, "k2", "n2", 2), ("a", 2, "k0", "n0", 1), ("a", 3, "k1", "n1", 1)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    # One row per liked business and friend is never shuffled, only the lists are.
    assert "hashpartitioning(user_id" in plan and not [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line and "item" in line.split("(", 1)[1].split(")")[0]]
