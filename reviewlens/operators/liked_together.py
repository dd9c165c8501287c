"""Businesses that the same reviewers like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.friends import GOOD_STARS
from reviewlens.operators.joins import join_dimension

# Likes of one reviewer that meet another like of theirs in one row.
BLOCK = 1000


def liked_together(fact: DataFrame, business_rows: int, support: int = 5, block: int = BLOCK) -> DataFrame:
    """``(business_id, other_id, together, confidence, lift)`` for pairs that at least ``support`` reviewers both like.

    A reviewer likes a business after any review of it with 4 or 5 stars.
    Businesses with fewer likes than ``support`` can't be in a pair and are
    left out first. Each pair is counted once, from the smaller id, and then
    given in both directions. A reviewer's likes are kept in lists of at most
    ``block``, so that one with very many spreads over several rows and tasks.
    ``business_rows`` bounds the businesses.
    """
    likes = fact.where(F.col("user_rate_stars").isin(*GOOD_STARS)).select("user_id", F.col("business_id").alias("item")).distinct()
    reviewers = likes.agg(F.countDistinct("user_id")).first()[0]
    fans = likes.groupBy("item").agg(F.count("*").alias("fans")).where(F.col("fans") >= support)
    common = join_dimension(likes, fans.select("item"), "item", business_rows, "left_semi")

    place = F.floor((F.row_number().over(Window.partitionBy("user_id").orderBy("item")) - 1) / F.lit(block))
    lists = common.withColumn("part", place).groupBy("user_id", "part").agg(F.collect_list("item").alias("others")).drop("part")
    pairs = join_dimension(common, lists, "user_id", None).select("item", F.explode(F.expr("filter(others, o -> o > item)")).alias("other"))
    counts = pairs.groupBy("item", "other").agg(F.count("*").alias("together")).where(F.col("together") >= support)

    both = counts.unionByName(counts.select(F.col("other").alias("item"), F.col("item").alias("other"), "together"))
    keys = fact.groupBy(F.col("business_id").alias("item")).agg(F.first("business_sid").alias("key"))
    named = fans.join(keys, "item")
    other = named.select(F.col("item").alias("other"), F.col("key").alias("other_id"), F.col("fans").alias("other_fans"))
    both = join_dimension(join_dimension(both, named, "item", business_rows), other, "other", business_rows)
    confidence = F.col("together") / F.col("fans")
    lift = F.col("together") * F.lit(reviewers) / (F.col("fans") * F.col("other_fans"))
    return both.select(F.col("key").alias("business_id"), "other_id", "together", confidence.alias("confidence"), lift.alias("lift"))
