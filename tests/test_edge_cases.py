"""Hand-built rows for the rules that are easy to get wrong.

Names, cities and keys below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.categories import primary_category
from reviewlens.operators import dashboard, facts, ids, recommend
from reviewlens.sources import schemas


def _business(spark):
    rows = [
        ("b1", "One", "Toronto", 1, ["Food", "Restaurants"], 43.6, -79.4),
        ("b2", "Two", "North TORONTO", 1, ["Fast Food"], None, -79.3),
        ("b3", "Three", "toronto", 0, ["Nightlife"], 43.7, -79.5),
        ("b4", "Four", "Toronto ", 1, [], 43.8, -79.6),
        ("b5", "Five", "Mississauga", 1, ["Restaurants"], 43.5, -79.7),
        ("b6", "Six", None, 1, None, 43.4, -79.8),
    ]
    data = [
        (k, n, None, None, c, None, None, lat, lon, 3.5, 10, o, None, t, None) for k, n, c, o, t, lat, lon in rows
    ]
    return spark.createDataFrame(data, schemas.BUSINESS)


def _users(spark):
    base = [("u1", "Ann", 10, ["u3", "ghost", "u2"]), ("u2", "Bo", 10, []), ("u3", "Cy", 99, ["u1"])]
    data = [
        (k, n, rc, "2015-01-01", fr, 1, 2, 3, 0, None, 4.0, *([0] * 11)) for k, n, rc, fr in base
    ]
    return spark.createDataFrame(data, schemas.USERS)


def _review(spark):
    day = dt.date(2017, 5, 1)
    rows = [
        ("r1", "u1", "b1", 5), ("r2", "u1", "b1", 2), ("r3", "u1", "b2", 4), ("r4", "u2", "b1", 3),
        ("r5", "u2", "b3", 1), ("r6", "u2", "b4", 5), ("r7", "u3", "b5", 4), ("r8", "ghost", "b1", 5),
    ]
    return spark.createDataFrame([(r, u, b, s, day, "text", 1, 1, 1) for r, u, b, s in rows], schemas.REVIEW)


@pytest.fixture(scope="module")
def tiny(spark):
    business, users, review = _business(spark), _users(spark), _review(spark)
    bids = ids.business_dictionary(business)
    uids = ids.user_dictionary(users, bids.size)
    fact = facts.review_fact(business, review, users, bids, uids, 6, 3)
    return business, users, review, bids, uids, fact


def test_dense_ids_are_gapless_and_offset(tiny):
    _, _, _, bids, uids, _ = tiny
    assert sorted(tuple(r) for r in bids.table.collect()) == [(f"b{i + 1}", i) for i in range(6)]
    assert sorted(tuple(r) for r in uids.table.collect()) == [("u1", 7), ("u2", 8), ("u3", 9)]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    keys = spark.range(0, 5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    a = ids.dense_ids(keys.repartition(3), "key", partitions=3).table
    b = ids.dense_ids(keys.repartition(11), "key", partitions=11).table
    assert sorted(a.collect()) == sorted(b.collect())
    got = [r["id"] for r in a.orderBy("key").collect()]
    assert got == list(range(5000))


def test_city_match_and_primary_category(tiny):
    business, *_ = tiny
    city = {r["business_id"] for r in facts.city_filter(business).collect()}
    assert city == {"b1", "b2", "b3", "b4"}
    cats = dict(business.select("business_id", primary_category().alias("c")).collect())
    assert cats == {"b1": "Restaurants", "b2": "Others", "b3": "Nightlife", "b4": "Others", "b5": "Restaurants", "b6": "Others"}


def test_fact_keeps_repeats_and_drops_unknowns(tiny):
    *_, fact = tiny
    rows = fact.select("user_sid", "business_sid", "user_rate_stars").collect()
    assert len(rows) == 6
    assert sorted((r[0], r[1]) for r in rows).count(("u1", "b1")) == 2
    ratings = facts.ratings_category(fact, "Restaurants").collect()
    assert len(ratings) == 3 and {r["item_id"] for r in ratings} == {0}


def test_friend_lists_keep_order_and_drop_unknown(tiny):
    _, users, _, _, uids, _ = tiny
    got = {r["user_id"]: list(r["friend_ids"]) for r in ids.friend_id_lists(users, uids).collect()}
    assert got == {7: [9, 8], 8: [], 9: [7]}


def test_candidate_rules(spark, tiny):
    _, users, _, _, _, fact = tiny
    key = spark.createDataFrame([("u1",)], "user_sid string")
    literal = {r["item_id"] for r in recommend.candidates_reviewed_by_others(fact, users, key).collect()}
    unseen = {r["item_id"] for r in recommend.candidates_unseen(fact, users, key).collect()}
    assert literal == {0, 3}
    assert unseen == {3}
    ghost = spark.createDataFrame([("nobody",)], "user_sid string")
    assert recommend.candidates_unseen(fact, users, ghost).count() == 0
    assert recommend.candidates_reviewed_by_others(fact, users, ghost).count() == 0


def test_facet_counts_ignore_their_own_filter(spark, tiny):
    *_, fact = tiny
    sessions = spark.createDataFrame([("s1", "u1", [5], None)], "session_id string, user_id string, star_filter array<int>, category_filter array<string>")
    cube = dashboard.facet_cube(fact)
    counts = {(r["dimension"], r["value"]): r["count"] for r in dashboard.facet_counts(sessions, cube, 100).collect()}
    assert counts == {("stars", "2"): 1, ("stars", "4"): 1, ("stars", "5"): 1, ("category", "Restaurants"): 1, ("category", "Others"): 0}
    summary = dashboard.selection_summary(sessions, cube, 100).collect()[0]
    assert (summary["selected"], summary["total"]) == (1, 3)
