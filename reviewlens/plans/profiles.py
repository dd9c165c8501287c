"""Named queries for reviewer profiles, feedback counters and business tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.categories import GRAPH_TAGS
from reviewlens.operators import profiles, tags
from reviewlens.plans.facts import FACT_SQL, WIDE_FACT_SQL
from reviewlens.plans.inputs import inputs
from reviewlens.sources.schemas import COMPLIMENT_COLUMNS, VOTE_COLUMNS

_AXES_SQL = " UNION ALL ".join(
    [f"SELECT user_id, 'votes' AS family, '{c}' AS axis, {c} AS value FROM users" for c in VOTE_COLUMNS]
    + [f"SELECT user_id, 'compliments', '{c}', {c} FROM users" for c in COMPLIMENT_COLUMNS]
)

USER_FEEDBACK_TABLE_SQL = f"SELECT user_id, name, {', '.join(VOTE_COLUMNS + COMPLIMENT_COLUMNS)} FROM users"


def user_feedback_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reviewer's vote and compliment counters."""
    return profiles.user_feedback(inputs(spark, base_dir).table("users"))


FEEDBACK_AXES_SQL = _AXES_SQL


def feedback_axes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fourteen radar-chart axes per reviewer."""
    return profiles.feedback_axes(inputs(spark, base_dir).table("users"))


NORMALIZE_FEEDBACK_SQL = f"""
WITH axes AS ({_AXES_SQL})
SELECT user_id, family, axis,
       greatest(coalesce(value, 0), 0) / greatest(0.6, max(coalesce(value, 0)) OVER (PARTITION BY user_id, family)) AS share
FROM axes"""


def normalize_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radar axes scaled to 0..1 within each family, with a floor of 0.6."""
    return profiles.normalize_feedback(profiles.feedback_axes(inputs(spark, base_dir).table("users")))


USER_PROFILE_TABLE_SQL = f"""
WITH {FACT_SQL}
SELECT user_id AS user_sid, name AS user_name, member_since AS user_ys, elite AS user_elite,
       review_count AS user_review_count, average_stars AS user_as
FROM users WHERE user_id IN (SELECT user_sid FROM fact)"""


def user_profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dashboard header row per city reviewer."""
    src = inputs(spark, base_dir)
    return profiles.user_profiles(src.table("users"), src.fact())


USERS_WITH_FRIENDS_SQL = "SELECT user_id, friends, CAST(len(friends) AS INTEGER) AS n_friends FROM users WHERE len(friends) > 0"


def users_with_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewers who list at least one friend."""
    return profiles.users_with_friends(inputs(spark, base_dir).table("users"))


# ---------------------------------------------------------------------------
# Tags

BUSINESS_TAGS_SQL = """
SELECT business_id, CAST(pos - 1 AS INTEGER) AS pos, tag FROM (
  SELECT business_id, unnest(categories) AS tag, generate_subscripts(categories, 1) AS pos FROM business
)"""


def business_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per business tag with its position."""
    return tags.business_tags(inputs(spark, base_dir).table("business"))


_GRAPH_TAG_LIST_SQL = "[" + ", ".join("'" + t + "'" for t in GRAPH_TAGS) + "]"

TAGGED_BUSINESSES_SQL = f"""
SELECT business_id, categories FROM business
WHERE contains(lower(city), 'toronto') AND len(list_intersect(categories, {_GRAPH_TAG_LIST_SQL})) > 0"""


def tagged_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """City businesses carrying a top-level tag or the literal fallback tag."""
    return tags.tagged_businesses(inputs(spark, base_dir).table("business"))


UNTAGGED_BUSINESSES_SQL = """
SELECT business_id, name, city FROM business WHERE contains(lower(city), 'toronto') AND len(categories) = 0"""


def untagged_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """City businesses whose tag list is present but empty."""
    return tags.untagged_businesses(inputs(spark, base_dir).table("business"))


TAG_FREQUENCY_SQL = f"""
WITH {WIDE_FACT_SQL},
t AS (SELECT unnest(business_categories) AS tag FROM wide),
c AS (SELECT tag, count(*) AS occurrences FROM t GROUP BY tag)
SELECT tag, occurrences, CAST(row_number() OVER (ORDER BY occurrences DESC, tag) AS INTEGER) AS position FROM c"""


def tag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tag occurrences over the city's reviews, most frequent first."""
    return tags.tag_frequency(inputs(spark, base_dir).wide_fact(with_tags=True))


CATEGORY_REVIEW_COUNTS_SQL = f"""
WITH {WIDE_FACT_SQL},
c AS (SELECT business_category, count(*) AS reviews FROM wide GROUP BY 1)
SELECT business_category, reviews,
       CAST(row_number() OVER (ORDER BY reviews DESC, business_category) AS INTEGER) AS position FROM c"""


def category_review_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """City reviews per primary category, largest first."""
    return tags.category_review_counts(inputs(spark, base_dir).wide_fact())


CATEGORY_COUNT_TEXT_FILE_SQL = f"""
WITH ranked AS ({CATEGORY_REVIEW_COUNTS_SQL})
SELECT position, business_category || ',' || CAST(reviews AS VARCHAR) AS line FROM ranked"""


def category_count_text_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report lines of the per-category review counts, in position order."""
    return tags.category_count_lines(tags.category_review_counts(inputs(spark, base_dir).wide_fact()))


LATEST_REVIEWS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, review_id) AS INTEGER) AS position,
       review_id, business_id, stars, date
FROM review ORDER BY date DESC NULLS LAST, review_id LIMIT 20"""


def latest_reviews_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n most recent reviews, null dates last, ties by review id.

    The limit is the point of this query; Spark runs it as a per-task top-n
    and one merge of n rows per task.
    """
    review = inputs(spark, base_dir).table("review")
    order = [F.desc_nulls_last("date"), F.asc("review_id")]
    latest = review.select("review_id", "business_id", "stars", "date").orderBy(*order).limit(n)
    return latest.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "review_id", "business_id", "stars", "date")
