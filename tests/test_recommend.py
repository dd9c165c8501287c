"""Recommendation: splits, ALS quality on planted ratings, persistence and blocked top-n."""

from __future__ import annotations

import math
import os
import random

import pytest

from reviewlens.operators import recommend
from reviewlens.plans import recommend as plans
from reviewlens.plans.inputs import inputs


def _planted(spark):
    # Made-up ratings with a clear taste signal: same parity means 5, otherwise 1.
    rows = [(u, 1000 + i, 5 if u % 2 == i % 2 else 1) for u in range(60) for i in range(40)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rate int")


def test_blocked_top_n_matches_brute_force(spark):
    rng = random.Random(3)
    users = [(u, [rng.choice([0.0, 0.5, 1.0, 2.0]) for _ in range(3)]) for u in range(40)]
    items = [(100 + i, [rng.choice([0.0, 0.25, 1.0]) for _ in range(3)]) for i in range(70)]
    seen = [(u, 100 + i) for u in range(40) for i in range(70) if (u + i) % 9 == 0]
    targets = [(f"t{u}", u, k) for u, k in zip(range(40), [1, 3, 5, 10, 200] * 8)]
    uf = spark.createDataFrame(users, "id long, features array<double>")
    itf = spark.createDataFrame(items, "id long, features array<double>")
    cand = spark.createDataFrame([(100 + i,) for i in range(70) if i % 7 != 0], "item_id long")
    seen_df = spark.createDataFrame(seen, "user_id long, item_id long")
    tdf = spark.createDataFrame(targets, "target_id string, user_id long, k int")
    got = recommend.top_unseen_items(tdf, uf, itf, cand, seen_df, 70, 40, item_block=16, target_block=7)
    got_rows = sorted((r["target_id"], r["rank"], r["item_id"]) for r in got.collect())

    item_vec = dict(items)
    allowed = {100 + i for i in range(70) if i % 7 != 0}
    seen_set = set(seen)
    want = []
    for target, user, k in targets:
        u = dict(users)[user]
        scored = []
        for item in sorted(allowed):
            if (user, item) in seen_set:
                continue
            s = 0.0
            for a, b in zip(u, item_vec[item]):
                s = s + a * b
            scored.append((-s, item))
        scored.sort()
        want += [(target, rank + 1, item) for rank, (_, item) in enumerate(scored[:k])]
    assert got_rows == sorted(want)


def test_request_validation_order_of_checks(spark):
    users = spark.createDataFrame([("u1",)], "user_id string")
    # Made-up requests: unknown user wins over a bad n; retries collapse.
    requests = spark.createDataFrame(
        [
            ("q1", "u1", "Restaurants", 5, None),
            ("q1", "u1", "Restaurants", 5, None),
            ("q2", " u1", "all", 0, None),
            ("q3", "u1", "restaurants", None, None),
            ("q4", None, None, 10, None),
        ],
        "request_id string, user_id string, segment string, n int, requested_at timestamp",
    )
    got = {r["request_id"]: (r["status"], r["model"]) for r in recommend.validate_requests(requests, users, 1).collect()}
    assert got == {"q1": ("ok", "restaurants"), "q2": ("unknown_user", "all"), "q3": ("bad_n", "all"), "q4": ("unknown_user", "all")}


def test_grid_marks_exactly_one_best_with_tie_breaks():
    from reviewlens.plans.recommend import mark_best

    results = [(20, 0.4, 30, 1.0), (10, 0.6, 20, 1.0), (10, 0.2, 50, 1.0), (10, 0.2, 20, 1.0), (5, 0.1, 5, None)]
    flags = {(r[0], r[1], r[2]): r[4] for r in mark_best(results)}
    assert sum(flags.values()) == 1 and flags[(10, 0.2, 20)]


def test_block_scorer_edge_cases():
    import pandas as pd

    from reviewlens.operators.recommend import _block_top_k

    batch = pd.DataFrame(
        {
            "model": [""],
            "ib": [0],
            "target_ids": [["all-seen", "big-k", "no-seen", "ties"]],
            "ks": [[2, 10, 1, 2]],
            "target_features": [[[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [0.0, 0.0]]],
            "seen": [[[7, 8, 9], [8], None, []]],
            "item_ids": [[9, 7, 8]],
            "item_features": [[[1.0, 2.0], [3.0, 1.0], [2.0, 2.0]]],
        }
    )
    out = pd.concat(list(_block_top_k(iter([batch]))))
    got = {t: list(zip(g["item_id"], g["score"])) for t, g in out.groupby("target_id")}
    assert "all-seen" not in got
    assert got["big-k"] == [(9, 2.0), (7, 1.0)]
    # Items 7 and 8 tie at 4.0 at the cut-off; the smaller id is kept.
    assert got["no-seen"] == [(7, 4.0)]
    # Every score is 0: the smaller item ids win.
    assert got["ties"] == [(7, 0.0), (8, 0.0)]


@pytest.mark.parametrize("query", ["als_train_all", "als_train_restaurants"])
def test_models_beat_the_mean_on_held_out_ratings(spark, sf01_dir, query):
    from reviewlens.plans import recommend as queries

    row = getattr(queries, query)(spark, sf01_dir).first()
    assert row["test_rows"] > 0 and row["rmse"] < row["baseline_rmse"]


def test_final_models_fit_every_rating(spark, sf01_dir):
    report = {r["segment"]: r for r in plans.als_final_models(spark, sf01_dir).collect()}
    assert set(report) == {"all", "Restaurants"}
    for segment, row in report.items():
        ratings = inputs(spark, sf01_dir).ratings(segment).where("rate IS NOT NULL")
        assert row["train_rows"] == ratings.count()
        assert row["users"] == ratings.select("user_id").distinct().count()
        assert 0 < row["fit_rmse"] < row["baseline_rmse"]


def test_answers_including_reviewed_places(spark, sf01_dir):
    src = inputs(spark, sf01_dir)
    answers = plans.recommend_including_reviewed(spark, sf01_dir).toPandas()
    fact = src.fact().where("business_is_open = 1").select("user_sid", "business_sid").distinct().toPandas()
    reviewers = fact.groupby("business_sid")["user_sid"].agg(set)
    user_of = dict(src.table("rec_requests").select("request_id", "user_id").distinct().collect())
    assert len(answers) and answers["reviewed"].any() and not answers["reviewed"].all()
    for request, own in answers.sort_values(["request_id", "rank"]).groupby("request_id"):
        assert own["rank"].tolist() == list(range(1, len(own) + 1))
        assert own["score"].is_monotonic_decreasing
        for business, reviewed in zip(own["business_id"], own["reviewed"], strict=True):
            assert reviewers[business] - {user_of[request]}
            assert reviewed == (user_of[request] in reviewers[business])


def test_hit_rate_of_small_ratings(spark):
    # Users 1 and 2 are tested: 1 later likes item 12, 2 later likes item 13; user 3 has no past.
    rows = [(1, 11, 5, True), (2, 11, 4, True), (4, 12, 3, True), (5, 12, 3, True), (4, 13, 2, True), (1, 12, 5, False), (2, 13, 4, False), (3, 11, 5, False), (4, 11, 2, False), (5, 99, 5, False)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rate int, past boolean")
    users = spark.createDataFrame([(u, [1.0]) for u in (1, 2, 4, 5)], "id long, features array<double>")
    items = spark.createDataFrame([(11, [3.0]), (12, [1.0]), (13, [2.0])], "id long, features array<double>")
    row = recommend.hit_rate(ratings, lambda past: (users, items), 10, 10, k=1).first()
    assert tuple(row) == (2, 0.5, 0.5)
    nobody = recommend.hit_rate(ratings.where("past"), lambda past: (users, items), 10, 10).first()
    assert tuple(nobody) == (0, None, None)


def test_hit_rate_on_reviews(spark, sf01_dir):
    row = plans.recommendation_hit_rate(spark, sf01_dir).first()
    assert row["tested"] > 0 and 0 <= row["model_hit_rate"] <= 1 and 0 < row["popular_hit_rate"] <= 1


def test_best_items_of_many_slices_match_brute_force(monkeypatch):
    import numpy as np

    monkeypatch.setattr(recommend, "ITEM_SLICE", 16)
    rng = np.random.default_rng(5)
    users, items = rng.integers(0, 3, (30, 3)) / 10, rng.integers(0, 4, (100, 3)) / 10
    ids, ks = rng.permutation(100) + 7, rng.choice([1, 4, 30, 100], 30)
    seen = [None if u % 3 == 0 else rng.choice(ids, u) for u in range(30)]
    row, found, score = recommend._best_items(users, ks, seen, ids, items)
    for u in range(30):
        exact = (users[u, 0] * items[:, 0] + users[u, 1] * items[:, 1]) + users[u, 2] * items[:, 2]
        hidden = set() if seen[u] is None else set(seen[u].tolist())
        best = sorted((-s, i) for s, i in zip(exact.tolist(), ids.tolist()) if i not in hidden)[: ks[u]]
        assert list(zip((-score[row == u]).tolist(), found[row == u].tolist())) == best


def test_every_pair_of_blocks_is_scored_on_its_own(spark):
    factors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(40)], "id long, features array<double>")
    targets = spark.range(40).selectExpr("string(id) AS target_id", "id AS user_id", "2 AS k")
    seen = spark.createDataFrame([], "user_id long, item_id long")
    top = recommend.top_unseen_items(targets, factors, factors, spark.range(40).toDF("item_id"), seen, 40, 40, item_block=4, target_block=4)
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    # A group comes to Python alone; plain batches could hold thousands of block pairs at once.
    assert "FlatMapCoGroupsInPandas" in plan and "MapInPandas" not in plan.replace("FlatMapCoGroupsInPandas", "")
    assert top.where("rank = 1 AND item_id = 39").count() == 39


def test_items_that_cannot_enter_a_list_are_not_multiplied(monkeypatch):
    """Only the first slice of items is scored when all others are worse for everybody."""
    import numpy as np

    class Counted(np.ndarray):
        compared = 0

        def __matmul__(self, other):
            if other.ndim == 2:
                Counted.compared += len(self) * other.shape[1]
            return np.asarray(self) @ np.asarray(other)

    monkeypatch.setattr(recommend, "ITEM_SLICE", 16)
    users = np.ones((5, 2)).view(Counted)
    items = np.stack([np.arange(160.0), np.ones(160)], axis=1)
    row, found, _ = recommend._best_items(users, np.full(5, 3), [None] * 5, np.arange(160), items)
    assert found.reshape(5, 3).tolist() == [[159, 158, 157]] * 5
    assert Counted.compared == 5 * 16


def test_equal_scores_of_later_items_are_not_compared(monkeypatch):
    """Items that all score the same enter by id, so the first slice settles the list."""
    import numpy as np

    compared = []
    divmod_of = np.divmod
    monkeypatch.setattr(recommend, "ITEM_SLICE", 16)
    monkeypatch.setattr(np, "divmod", lambda found, width: compared.append(len(found)) or divmod_of(found, width))
    row, found, _ = recommend._best_items(np.ones((5, 2)), np.full(5, 3), [None] * 5, np.arange(160), np.ones((160, 2)))
    assert found.reshape(5, 3).tolist() == [[0, 1, 2]] * 5
    assert len(compared) == 1


def test_users_of_one_taste_are_scored_together(monkeypatch):
    import numpy as np

    monkeypatch.setattr(recommend, "TARGET_SLICE", 4)
    users = np.array([[1.0, 0.0], [0.0, 1.0]] * 4)
    order = recommend._by_taste(users, np.array([[1.0, 2.0], [3.0, 5.0]]))
    assert sorted(order.tolist()) == list(range(8))
    assert len({tuple(users[u]) for u in order[:4]}) == 1
