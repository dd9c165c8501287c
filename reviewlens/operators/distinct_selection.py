"""Distinct businesses that dashboard sessions select, under any mix of filters.

Distinct counts don't add up over reviews, but they do over businesses: a
business has one category and a set of star values that it ever got. Counting
businesses by category and set of stars gives a table that no longer grows
with the reviews, and any session's answer is a sum over its rows. The same
table per reviewer answers for the session's own reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.dashboard import passes_category_filter
from reviewlens.operators.joins import join_dimension

_ANY = "*"


def _chosen(selection: str) -> Column:
    """A filter's values, sorted and once each; null if it selects nothing and so lets everything pass."""
    return F.when(F.size(selection) > 0, F.array_sort(F.array_distinct(selection)))


def star_sets(fact: DataFrame, *keys: str) -> DataFrame:
    """``businesses`` per ``keys``, category and set of star values."""
    each = fact.groupBy(*keys, "business_sid", "business_category").agg(F.array_sort(F.collect_set("user_rate_stars")).alias("stars"))
    return each.groupBy(*keys, "business_category", "stars").agg(F.count("*").alias("businesses"))


def _passes_stars() -> Column:
    return F.coalesce(F.col("star_filter").isNull() | F.arrays_overlap("star_filter", "stars"), F.lit(False))


def distinct_selection(sessions: DataFrame, fact: DataFrame, fact_businesses: int) -> DataFrame:
    """``(session_id, city_businesses, own_businesses)`` for every session.

    The first counts businesses with a matching review by anyone, the second
    those with one by the session's own user. ``fact_businesses`` bounds the
    businesses of ``fact``.
    """
    sessions = sessions.select("session_id", F.col("user_id").alias("user_sid"), _chosen("star_filter").alias("star_filter"), _chosen("category_filter").alias("category_filter"))

    # Each distinct pair of filters is answered once, however many sessions share it.
    city = star_sets(fact)
    every = city.groupBy("stars").agg(F.sum("businesses").alias("businesses")).select(F.lit(_ANY).alias("category"), "stars", "businesses")
    city = every.unionByName(city.select(F.concat(F.lit("="), "business_category").alias("category"), "stars", "businesses"))
    filters = sessions.select("star_filter", "category_filter").distinct()
    wanted = F.coalesce(F.transform("category_filter", lambda c: F.concat(F.lit("="), c)), F.array(F.lit(_ANY)))
    answers = (
        join_dimension(filters.withColumn("category", F.explode(wanted)), city, "category", 2 * fact_businesses)
        .where(_passes_stars())
        .groupBy(F.xxhash64("star_filter", "category_filter").alias("_hash"), "star_filter", "category_filter")
        .agg(F.sum("businesses").alias("city_businesses"))
    )

    own = star_sets(fact, "user_sid")
    own = join_dimension(sessions, own, "user_sid", None, salt_by=F.xxhash64("session_id"))
    own = own.where(_passes_stars() & passes_category_filter()).groupBy("session_id").agg(F.sum("businesses").alias("own_businesses"))

    s, a = sessions.alias("s"), answers.alias("a")
    same = F.col("s.star_filter").eqNullSafe(F.col("a.star_filter")) & F.col("s.category_filter").eqNullSafe(F.col("a.category_filter"))
    joined = s.join(a, (F.xxhash64("s.star_filter", "s.category_filter") == F.col("a._hash")) & same, "left").select("s.session_id", "city_businesses")
    return joined.join(own, "session_id", "left").select(
        "session_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("city_businesses", "own_businesses")]
    )
