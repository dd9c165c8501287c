"""City businesses, the city review fact and the rating triples.

The business table is narrowed to the city first, so the big review table only
ever meets a small, filtered dimension. Reviews are never deduplicated here:
a repeated review row stays a repeated fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.categories import DEFAULT_CITY, in_city, primary_category
from reviewlens.operators.ids import Dictionary
from reviewlens.operators.joins import join_dimension

FACT_COLUMNS = (
    "business_id",
    "business_sid",
    "business_name",
    "business_latitude",
    "business_longitude",
    "business_category",
    "business_is_open",
    "user_rate_stars",
    "review_date",
    "user_id",
    "user_sid",
    "user_name",
)

WIDE_COLUMNS = (
    "business_id",
    "business_name",
    "business_neighborhood",
    "business_address",
    "business_city",
    "business_state",
    "business_postal_code",
    "business_latitude",
    "business_longitude",
    "business_category",
    "user_rate_stars",
    "user_id",
)


def city_filter(business: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Businesses whose city, lower-cased, contains ``city``; closed ones included."""
    return business.where(in_city("city", city))


def city_businesses(business: DataFrame, business_ids: Dictionary, city: str = DEFAULT_CITY) -> DataFrame:
    """Dense ``id`` plus all raw business columns for the city's businesses."""
    local = city_filter(business, city)
    joined = join_dimension(local, business_ids.table, "business_id", business_ids.size)
    return joined.select(F.col("bid").alias("id"), *[F.col(c) for c in business.columns])


def _city_dimension(business: DataFrame, business_ids: Dictionary, city: str) -> DataFrame:
    """The slim business side of the fact: key, dense id, name, place, open flag, category."""
    local = city_filter(business, city).select(
        F.col("business_id").alias("business_sid"),
        F.col("name").alias("business_name"),
        F.col("latitude").alias("business_latitude"),
        F.col("longitude").alias("business_longitude"),
        primary_category("categories").alias("business_category"),
        F.col("is_open").alias("business_is_open"),
    )
    ids = business_ids.table.select(F.col("business_id").alias("business_sid"), F.col("bid").alias("business_id"))
    return join_dimension(local, ids, "business_sid", business_ids.size)


def _user_dimension(users: DataFrame, user_ids: Dictionary) -> DataFrame:
    named = users.select(F.col("user_id").alias("user_sid"), F.col("name").alias("user_name"))
    ids = user_ids.table.select(F.col("user_id").alias("user_sid"), F.col("uid").alias("user_id"))
    return join_dimension(named, ids, "user_sid", user_ids.size)


def review_fact(
    business: DataFrame,
    review: DataFrame,
    users: DataFrame,
    business_ids: Dictionary,
    user_ids: Dictionary,
    business_rows: int,
    user_rows: int,
    city: str = DEFAULT_CITY,
    extra_review_columns: tuple[str, ...] = (),
) -> DataFrame:
    """One row per review of a city business by a known reviewer, with dense ids.

    ``business_rows`` and ``user_rows`` bound the two dimensions and decide
    between broadcast joins and shuffle joins that split hot keys. Reviews
    whose business is not in the city or whose reviewer is unknown vanish,
    null keys included.
    ``extra_review_columns`` carries further review columns (such as
    ``review_id`` or ``text``) through for callers that need them.
    """
    reviews = review.select(
        F.col("business_id").alias("business_sid"),
        F.col("user_id").alias("user_sid"),
        F.col("stars").alias("user_rate_stars"),
        F.col("date").alias("review_date"),
        *extra_review_columns,
    ).where(F.col("business_sid").isNotNull() & F.col("user_sid").isNotNull())
    # Slices of a hot key come from the small columns; hashing review text would cost more than it spreads.
    salt_columns = ["business_sid", "user_sid", "user_rate_stars", "review_date"] + (
        ["review_id"] if "review_id" in extra_review_columns else []
    )
    salt = F.xxhash64(*[F.col(c) for c in salt_columns])
    with_business = join_dimension(reviews, _city_dimension(business, business_ids, city), "business_sid", business_rows, salt_by=salt)
    with_user = join_dimension(with_business, _user_dimension(users, user_ids), "user_sid", user_rows, salt_by=salt)
    return with_user.select(*FACT_COLUMNS, *extra_review_columns)


def wide_fact(
    business: DataFrame,
    review: DataFrame,
    business_rows: int,
    city: str = DEFAULT_CITY,
    with_tags: bool = False,
) -> DataFrame:
    """String-keyed city reviews with the full address and primary category.

    Reviewers are not checked: unknown and null ``user_id`` stay. With
    ``with_tags`` the raw tag list is kept as ``business_categories``.
    """
    local = city_filter(business, city).select(
        "business_id",
        F.col("name").alias("business_name"),
        F.col("neighborhood").alias("business_neighborhood"),
        F.col("address").alias("business_address"),
        F.col("city").alias("business_city"),
        F.col("state").alias("business_state"),
        F.col("postal_code").alias("business_postal_code"),
        F.col("latitude").alias("business_latitude"),
        F.col("longitude").alias("business_longitude"),
        primary_category("categories").alias("business_category"),
        F.col("categories").alias("business_categories"),
    )
    reviews = review.select("business_id", F.col("stars").alias("user_rate_stars"), "user_id", "review_id").where(
        F.col("business_id").isNotNull()
    )
    salt = F.xxhash64("review_id", "user_id", "user_rate_stars")
    joined = join_dimension(reviews, local, "business_id", business_rows, salt_by=salt)
    columns = list(WIDE_COLUMNS) + (["business_categories"] if with_tags else [])
    return joined.select(*columns)


def ratings_from_fact(fact: DataFrame) -> DataFrame:
    """``(user_id, item_id, rate)`` for each fact row; repeats stay separate ratings."""
    return fact.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("business_id").cast("bigint").alias("item_id"),
        F.col("user_rate_stars").alias("rate"),
    )


def ratings_category(fact: DataFrame, category: str = "Restaurants") -> DataFrame:
    """Rating triples of businesses whose primary category is exactly ``category``."""
    return ratings_from_fact(fact.where(F.col("business_category") == F.lit(category)))


def recommendable_businesses(fact: DataFrame) -> DataFrame:
    """Open city businesses with at least one fact row: the candidate pool.

    Counting per business is a map-side partial aggregate, so a business with a
    third of all reviews still costs one small partial row per task.
    """
    return (
        fact.where(F.col("business_is_open") == 1)
        .groupBy(F.col("business_id").alias("item_id"), F.col("business_sid").alias("business_id"))
        .agg(F.count("*").alias("reviews"))
    )


def business_links(business: DataFrame, business_urls: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """Each city business with its outside link; rows of one business are identical copies."""
    links = business_urls.groupBy("business_id").agg(F.first("url", ignorenulls=True).alias("link"))
    return city_filter(business, city).select("business_id").join(links, "business_id", "left")
