"""The shuffle path of dimension joins gives the broadcast path's answer, hot keys included."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from reviewlens.operators.joins import join_dimension
from reviewlens.plans import dashboard, facts, text


@pytest.fixture
def shuffle_joins(spark):
    spark.conf.set("reviewlens.join.broadcastMaxRows", "0")
    spark.conf.set("reviewlens.join.hotKeyRows", "40")
    yield
    spark.conf.unset("reviewlens.join.broadcastMaxRows")
    spark.conf.unset("reviewlens.join.hotKeyRows")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_split_matches_broadcast(spark, shuffle_joins, how):
    # One key holds a third of the rows, as a very popular business would.
    fact = spark.range(0, 900).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key")
    )
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k7", 4)], "key string, v int")
    split = join_dimension(fact, dim, "key", None, how)
    plain = fact.join(dim, "key", how)
    assert sorted(split.collect()) == sorted(plain.collect())


def test_queries_on_the_shuffle_path(spark, shuffle_joins, sf_dir):
    # Fresh folder spelling so the shared inputs are rebuilt under these settings.
    path = sf_dir.rstrip("/") + "/"
    con = duck(sf_dir)
    assert_same(facts.city_review_fact(spark, path), con, facts.CITY_REVIEW_FACT_SQL)
    assert_same(dashboard.facet_counts(spark, path), con, dashboard.FACET_COUNTS_SQL)
    assert_same(text.tf_idf_weights(spark, path), con, text.TF_IDF_WEIGHTS_SQL)


def test_hot_keys_beyond_the_broadcast_bound(spark, shuffle_joins, monkeypatch):
    from reviewlens.operators import joins

    monkeypatch.setattr(joins, "SMALL_HOT_LIST", 1)
    fact = spark.range(0, 600).select(F.col("id"), F.concat(F.lit("k"), (F.col("id") % 3).cast("string")).alias("key"))
    dim = spark.createDataFrame([("k0", 1), ("k1", 2), ("k1", 3)], "key string, v int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = join_dimension(fact, dim, "key", None, how)
        assert sorted(split.collect()) == sorted(fact.join(dim, "key", how).collect())


def test_null_keys_spread_over_tasks(spark, shuffle_joins):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fact = spark.range(0, 400).select(F.col("id"), F.when(F.col("id") % 4 == 0, F.lit("k1")).alias("key"))
        dim = spark.createDataFrame([("k1", 1), (None, 2)], "key string, v int")
        joined = join_dimension(fact, dim, "key", None, "left")
        sizes = [r["count"] for r in joined.where("key IS NULL").groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 300 and max(sizes) <= 120
        assert joined.where("key IS NULL AND v IS NOT NULL").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_recommendation_with_split_hot_users(spark, shuffle_joins):
    from reviewlens.operators.recommend import top_unseen_by_model

    users = spark.createDataFrame([(u, [float(u % 3), 1.0]) for u in range(10)], "id long, features array<double>")
    items = spark.createDataFrame([(100 + i, [float(i % 4), float(i % 5)]) for i in range(30)], "id long, features array<double>")
    candidates = spark.createDataFrame([(100 + i,) for i in range(30)], "item_id long")
    seen = spark.createDataFrame([(0, 101), (0, 105), (3, 110)], "user_id long, item_id long")
    # User 0 sends most of the requests, as a very active reviewer would.
    targets = spark.createDataFrame(
        [(f"r{i}", 0 if i % 3 else i % 10, 3, "m") for i in range(120)], "target_id string, user_id long, k int, model string"
    )
    split = top_unseen_by_model(targets, {"m": (users, items)}, candidates, seen, 30, 120, item_block=8, target_block=16, user_bound=10)
    spark.conf.set("reviewlens.join.broadcastMaxRows", "1000000")
    plain = top_unseen_by_model(targets, {"m": (users, items)}, candidates, seen, 30, 120, item_block=8, target_block=16, user_bound=10)
    assert sorted(split.collect()) == sorted(plain.collect())
    assert split.count() == 120 * 3


def test_scoring_spreads_a_hot_user_and_a_hot_item(spark, shuffle_joins):
    from reviewlens.operators.recommend import score_pairs

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # User 1 and item 1 each hold half of the pairs.
        pairs = spark.range(2000).selectExpr("if(id % 2 = 0, 1, id) AS user_id", "if(id % 2 = 1, 1, id) AS item_id")
        factors = spark.range(2001).selectExpr("id", "array(double(id), 1D) AS features")
        scored = score_pairs(pairs, factors, factors)
        tasks = [r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == 2000 and max(tasks) < 600
        assert scored.where("prediction != user_id * item_id + 1").count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_factors_of_many_users_do_not_pass_through_the_driver(spark):
    from reviewlens.operators.joins import fits_broadcast

    factors = spark.createDataFrame([], "id bigint, features array<double>")
    assert fits_broadcast(factors, 50_000) and not fits_broadcast(factors, 500_000)
