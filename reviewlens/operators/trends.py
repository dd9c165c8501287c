"""How ratings and reviewers develop over the months and years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.categories import DEFAULT_CITY
from reviewlens.operators.facts import city_filter
from reviewlens.operators.joins import join_dimension


def business_rating_trend(business: DataFrame, review: DataFrame, business_rows: int, city: str = DEFAULT_CITY) -> DataFrame:
    """Reviews and average valid stars per city business and calendar month.

    Each ``review_id`` counts once and reviewers are not checked. Stars
    outside 1 to 5 count as reviews but not in the average; undated reviews
    belong to no month.
    """
    dated = review.select("review_id", "business_id", "stars", F.trunc("date", "month").alias("month")).where(
        F.col("month").isNotNull() & F.col("business_id").isNotNull()
    )
    local = join_dimension(dated, city_filter(business, city).select("business_id"), "business_id", business_rows, salt_by=F.xxhash64("review_id"))
    return (
        local.dropDuplicates(["review_id"])
        .groupBy("business_id", "month")
        .agg(F.count("*").alias("reviews"), F.avg(F.when(F.col("stars").between(1, 5), F.col("stars"))).alias("avg_stars"))
    )


def cohort_retention(users: DataFrame, fact: DataFrame) -> DataFrame:
    """Share of each sign-up year's city reviewers who review in each year from then on.

    A cohort has every member with a fact row, whenever it was written.
    Reviewers whose ``member_since`` doesn't begin with a date are left out.
    """
    active = fact.groupBy(F.col("user_sid").alias("user_id")).agg(F.collect_set(F.year("review_date")).alias("years"))
    signed_up = F.when(F.col("member_since").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring("member_since", 1, 10))
    cohorts = users.select("user_id", F.year(signed_up.try_cast("date")).alias("cohort")).where("cohort IS NOT NULL")
    # -1 stands for the membership itself, so that sizes and years come from one pass.
    years = F.explode(F.array_append(F.filter("years", lambda y: y >= F.col("cohort")), -1))
    counts = cohorts.join(active, "user_id").select("cohort", years.alias("year")).groupBy("cohort", "year").agg(F.count("*").alias("active"))
    by_cohort = counts.groupBy("cohort").agg(
        F.max(F.when(F.col("year") == -1, F.col("active"))).alias("cohort_size"),
        F.collect_list(F.when(F.col("year") != -1, F.struct("year", "active"))).alias("years"),
    )
    return by_cohort.select("cohort", "cohort_size", F.inline("years")).select(
        "cohort", "year", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share")
    )
