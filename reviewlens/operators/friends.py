"""Suggestions from what a reviewer's friends like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.joins import join_dimension

GOOD_STARS = (4, 5)


def friend_favourites(users: DataFrame, fact: DataFrame, review_rows: int, business_rows: int, k: int = 10) -> DataFrame:
    """The ``k`` open businesses that most of a user's friends like and the user has not reviewed.

    A friend likes a business after any review of it with 4 or 5 stars.
    Friendship needs no answer from the friend; unknown names and the user's
    own are ignored. Ties rank by business key, whose order the dense ids keep. ``review_rows`` bounds the
    likes and ``business_rows`` the businesses; a friend named by very many
    users is split over several tasks.
    """
    likes = fact.where((F.col("business_is_open") == 1) & F.col("user_rate_stars").isin(*GOOD_STARS))
    likes = likes.groupBy(F.col("user_sid").alias("friend")).agg(F.collect_set("business_id").alias("businesses"))
    friends = users.select("user_id", F.explode(F.array_distinct("friends")).alias("friend")).where("friend != user_id")
    liked = join_dimension(friends, likes, "friend", review_rows).select("user_id", "businesses", F.lit(False).alias("own"))
    reviewed = fact.groupBy(F.col("user_sid").alias("user_id")).agg(F.collect_set("business_id").alias("businesses")).withColumn("own", F.lit(True))
    # Lists of numbers travel to the user; they become rows only there.
    at_user = liked.unionByName(reviewed).repartition("user_id").select("user_id", "own", F.explode("businesses").alias("item"))
    counted = at_user.groupBy("user_id", "item").agg(F.count_if(~F.col("own")).alias("friends"), F.bool_or("own").alias("own")).where("NOT own")
    order = Window.partitionBy("user_id").orderBy(F.desc("friends"), "item")
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = fact.groupBy(F.col("business_id").alias("item")).agg(F.first("business_sid").alias("business_id"), F.first("business_name").alias("name"))
    named = join_dimension(ranked, names, "item", business_rows, salt_by=F.xxhash64("user_id"))
    return named.select("user_id", "rank", "business_id", "name", "friends")
