"""Named queries for dictionaries, facts and ratings.

Each query takes ``(spark, base_dir)`` where ``base_dir`` holds the raw tables
as Parquet. The ``*_SQL`` constants state the same results in plain SQL over
tables named like the raw ones; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.categories import TOP_LEVEL_CATEGORIES, primary_category
from reviewlens.operators import facts, ids
from reviewlens.operators.tags import tagged_businesses
from reviewlens.plans.inputs import inputs

# ---------------------------------------------------------------------------
# Shared SQL building blocks (the same definitions the operators implement).

PRIMARY_CATEGORY_SQL_EXPR = (
    "CASE "
    + " ".join(f"WHEN list_contains(categories, '{c}') THEN '{c}'" for c in TOP_LEVEL_CATEGORIES)
    + " ELSE 'Others' END"
)

DICTIONARIES_SQL = """
bdict AS (
  SELECT business_id, row_number() OVER (ORDER BY business_id) - 1 AS bid
  FROM (SELECT DISTINCT business_id FROM business WHERE business_id IS NOT NULL)
),
nb AS (SELECT count(*) AS b FROM bdict),
udict AS (
  SELECT user_id, (SELECT b FROM nb) + row_number() OVER (ORDER BY user_id) AS uid
  FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
)"""

CITY_BUSINESS_SQL = f"""
city_biz AS (
  SELECT *, {PRIMARY_CATEGORY_SQL_EXPR} AS primary_category
  FROM business WHERE contains(lower(city), 'toronto')
)"""

FACT_SQL = f"""
{DICTIONARIES_SQL},
{CITY_BUSINESS_SQL},
fact AS (
  SELECT d.bid AS business_id, b.business_id AS business_sid, b.name AS business_name,
         b.latitude AS business_latitude, b.longitude AS business_longitude,
         b.primary_category AS business_category, b.is_open AS business_is_open,
         r.stars AS user_rate_stars, r.date AS review_date,
         ud.uid AS user_id, u.user_id AS user_sid, u.name AS user_name
  FROM review r
  JOIN city_biz b ON r.business_id = b.business_id
  JOIN bdict d ON d.business_id = b.business_id
  JOIN users u ON u.user_id = r.user_id
  JOIN udict ud ON ud.user_id = u.user_id
)"""

WIDE_FACT_SQL = f"""
{CITY_BUSINESS_SQL},
wide AS (
  SELECT b.business_id, b.name AS business_name, b.neighborhood AS business_neighborhood,
         b.address AS business_address, b.city AS business_city, b.state AS business_state,
         b.postal_code AS business_postal_code, b.latitude AS business_latitude,
         b.longitude AS business_longitude, b.primary_category AS business_category,
         r.stars AS user_rate_stars, r.user_id, b.categories AS business_categories
  FROM review r JOIN city_biz b ON r.business_id = b.business_id
)"""

# The reviewer a single-user query looks at by default: most fact rows, ties by key.
BUSIEST_REVIEWER_SQL = """
busiest AS (
  SELECT user_sid FROM fact GROUP BY user_sid ORDER BY count(*) DESC, user_sid LIMIT 1
)"""

# ---------------------------------------------------------------------------
# Dictionaries

BUSINESS_ID_DICTIONARY_SQL = f"WITH {DICTIONARIES_SQL} SELECT business_id, bid FROM bdict"


def business_id_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every business key with its dense id 0..B-1 in code-point order."""
    return inputs(spark, base_dir).business_ids.table


USER_ID_DICTIONARY_SQL = f"WITH {DICTIONARIES_SQL} SELECT user_id, uid FROM udict"


def user_id_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reviewer key with its dense id B+1..B+U in code-point order."""
    return inputs(spark, base_dir).user_ids.table


USERS_WITH_DENSE_IDS_SQL = f"""
WITH {DICTIONARIES_SQL}
SELECT ud.uid AS id, u.* EXCLUDE (user_id)
FROM users u JOIN udict ud ON u.user_id = ud.user_id"""


def users_with_dense_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewer profiles keyed by dense id instead of the string key."""
    src = inputs(spark, base_dir)
    return ids.users_with_dense_ids(src.table("users"), src.user_ids)


FRIEND_ID_LISTS_SQL = f"""
WITH {DICTIONARIES_SQL},
me AS (SELECT ud.uid, u.friends FROM users u JOIN udict ud ON u.user_id = ud.user_id),
exploded AS (
  SELECT uid, unnest(friends) AS friend, generate_subscripts(friends, 1) AS pos FROM me
),
resolved AS (
  SELECT e.uid, list(f.uid ORDER BY e.pos) AS friend_ids
  FROM exploded e JOIN udict f ON f.user_id = e.friend GROUP BY e.uid
)
SELECT me.uid AS user_id, coalesce(r.friend_ids, []::BIGINT[]) AS friend_ids
FROM me LEFT JOIN resolved r ON r.uid = me.uid"""


def friend_id_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reviewer's friend list translated to dense ids, in list order."""
    src = inputs(spark, base_dir)
    return ids.friend_id_lists(src.table("users"), src.user_ids)


# ---------------------------------------------------------------------------
# Businesses

PRIMARY_CATEGORY_SQL = f"SELECT business_id, {PRIMARY_CATEGORY_SQL_EXPR} AS primary_category FROM business"


def primary_category_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every business with its primary category from the priority list."""
    return inputs(spark, base_dir).table("business").select("business_id", primary_category("categories").alias("primary_category"))


CITY_BUSINESSES_SQL = f"""
WITH {DICTIONARIES_SQL}
SELECT d.bid AS id, b.* FROM business b JOIN bdict d ON b.business_id = d.business_id
WHERE contains(lower(b.city), 'toronto')"""


def city_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city's businesses, open and closed, with dense id and all raw columns."""
    return inputs(spark, base_dir).city_businesses()


BUSINESS_LINKS_SQL = """
WITH links AS (SELECT business_id, any_value(url) AS link FROM business_urls WHERE url IS NOT NULL GROUP BY business_id)
SELECT b.business_id, l.link FROM business b LEFT JOIN links l ON l.business_id = b.business_id
WHERE contains(lower(b.city), 'toronto')"""


def business_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city business with its outside page link, or null."""
    src = inputs(spark, base_dir)
    return facts.business_links(src.table("business"), src.table("business_urls"), src.city)


# ---------------------------------------------------------------------------
# Facts and ratings

CITY_REVIEW_FACT_SQL = f"WITH {FACT_SQL} SELECT * FROM fact"


def city_review_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews of city businesses by known reviewers, with dense ids and category."""
    return inputs(spark, base_dir).fact()


CITY_WIDE_FACT_SQL = f"WITH {WIDE_FACT_SQL} SELECT * EXCLUDE (business_categories) FROM wide"


def city_wide_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """String-keyed city reviews with full address and primary category."""
    return inputs(spark, base_dir).wide_fact()


RATINGS_ALL_SQL = f"WITH {FACT_SQL} SELECT user_id, business_id AS item_id, user_rate_stars AS rate FROM fact"


def ratings_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating triples of every city review, for the general model."""
    return inputs(spark, base_dir).ratings("all")


RATINGS_RESTAURANTS_SQL = (
    f"WITH {FACT_SQL} SELECT user_id, business_id AS item_id, user_rate_stars AS rate FROM fact "
    "WHERE business_category = 'Restaurants'"
)


def ratings_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating triples of city restaurants, for the restaurant model."""
    return inputs(spark, base_dir).ratings("Restaurants")


RECOMMENDABLE_BUSINESSES_SQL = f"""
WITH {FACT_SQL}
SELECT business_id AS item_id, business_sid AS business_id, count(*) AS reviews
FROM fact WHERE business_is_open = 1 GROUP BY 1, 2"""


def recommendable_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open city businesses with at least one fact row: every recommendation's pool."""
    return facts.recommendable_businesses(inputs(spark, base_dir).fact())


USER_ACTIVITY_LOOKUP_SQL = f"""
WITH {FACT_SQL}, {BUSIEST_REVIEWER_SQL}
SELECT fact.* FROM fact JOIN busiest USING (user_sid)"""


def busiest_reviewer(fact: DataFrame) -> DataFrame:
    """One-row table naming the reviewer with the most fact rows (ties by key).

    Single-user queries look at this reviewer when no key is given, so they
    always read the whole fact and find a reviewer that exists.
    """
    return (
        fact.groupBy("user_sid")
        .agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"), F.asc("user_sid"))
        .limit(1)
        .select("user_sid")
    )


def user_activity(fact: DataFrame, user_key: str | DataFrame) -> DataFrame:
    """All fact rows of one reviewer, matched exactly by raw key.

    ``user_key`` is a string or a one-column table of keys. An unknown, padded
    or null key gives no rows.
    """
    if isinstance(user_key, DataFrame):
        return fact.join(F.broadcast(user_key.select("user_sid").distinct()), "user_sid", "left_semi")
    if user_key is None:
        return fact.limit(0)
    return fact.where(F.col("user_sid") == F.lit(user_key))


def user_activity_lookup(spark: SparkSession, base_dir: str, user_key: str | None = None) -> DataFrame:
    """Fact rows of one reviewer; by default the busiest one."""
    fact = inputs(spark, base_dir).fact()
    key = user_key if user_key is not None else busiest_reviewer(fact)
    return user_activity(fact, key).select(*facts.FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Stage row counts

STAGE_ROW_COUNTS_SQL = f"""
WITH {FACT_SQL}
SELECT 'city_businesses' AS stage, (SELECT count(*) FROM city_biz) AS rows
UNION ALL SELECT 'city_review_fact', (SELECT count(*) FROM fact)
UNION ALL SELECT 'ratings_all', (SELECT count(*) FROM fact)
UNION ALL SELECT 'ratings_restaurants', (SELECT count(*) FROM fact WHERE business_category = 'Restaurants')
UNION ALL SELECT 'tagged_businesses', (SELECT count(*) FROM city_biz WHERE len(list_intersect(categories,
  [{", ".join(repr(c) for c in TOP_LEVEL_CATEGORIES)}, 'Others'])) > 0)"""


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each preparation stage, computed in one pass over the fact.

    The fact-based counts share a single scan through conditional aggregation
    instead of running one job per stage.
    """
    src = inputs(spark, base_dir)
    fact_counts = src.fact().agg(
        F.count("*").alias("city_review_fact"),
        F.count_if(F.col("business_category") == "Restaurants").alias("ratings_restaurants"),
    )
    business_counts = src.city_businesses().agg(F.count("*").alias("city_businesses"))
    tagged_counts = tagged_businesses(src.table("business"), src.city).agg(F.count("*").alias("tagged_businesses"))
    stages = [
        business_counts.select(F.lit("city_businesses").alias("stage"), F.col("city_businesses").alias("rows")),
        fact_counts.select(F.lit("city_review_fact").alias("stage"), F.col("city_review_fact").alias("rows")),
        fact_counts.select(F.lit("ratings_all").alias("stage"), F.col("city_review_fact").alias("rows")),
        fact_counts.select(F.lit("ratings_restaurants").alias("stage"), F.col("ratings_restaurants").alias("rows")),
        tagged_counts.select(F.lit("tagged_businesses").alias("stage"), F.col("tagged_businesses").alias("rows")),
    ]
    result = stages[0]
    for stage in stages[1:]:
        result = result.unionByName(stage)
    return result
