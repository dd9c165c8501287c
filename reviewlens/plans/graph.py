"""Named queries for the reviewer graph and the engaged-review graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.categories import GRAPH_TAGS
from reviewlens.operators import graph
from reviewlens.operators.communities import communities
from reviewlens.plans.facts import WIDE_FACT_SQL
from reviewlens.plans.inputs import inputs

TOP_SQL = f"""
{WIDE_FACT_SQL},
top AS (
  SELECT user_id, review_count, CAST(row_number() OVER (ORDER BY review_count DESC NULLS LAST, user_id) AS INTEGER) AS rank
  FROM users WHERE user_id IN (SELECT user_id FROM wide)
  ORDER BY review_count DESC NULLS LAST, user_id LIMIT 500
),
activity AS (SELECT user_id, business_id, business_category, user_rate_stars FROM wide WHERE user_id IN (SELECT user_id FROM top))"""


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    src = inputs(spark, base_dir)
    wide = src.wide_fact()
    return graph.top_user_activity(wide, graph.top_users(wide, src.table("users")))


TOP_USERS_SQL = f"WITH {TOP_SQL} SELECT * FROM top"


def top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 500 city reviewers with the largest profile review count."""
    src = inputs(spark, base_dir)
    return graph.top_users(src.wide_fact(), src.table("users"))


TOP_USER_ACTIVITY_SQL = f"WITH {TOP_SQL} SELECT * FROM activity"


def top_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """City review rows of the top reviewers."""
    return _activity(spark, base_dir)


USER_DEGREE_SQL = f"WITH {TOP_SQL} SELECT user_id, count(DISTINCT business_id) AS n_businesses FROM activity GROUP BY 1"


def user_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct businesses per top reviewer."""
    return graph.user_degree(_activity(spark, base_dir))


GRAPH_LINKS_SQL = f"WITH {TOP_SQL} SELECT DISTINCT user_id AS source, business_id AS target, user_rate_stars AS stars FROM activity"


def graph_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rating edges of the top reviewers."""
    return graph.graph_links(_activity(spark, base_dir))


BUSINESS_NODES_SQL = f"WITH {TOP_SQL} SELECT DISTINCT business_id, business_category FROM activity"


def business_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses reached by the top reviewers with their primary category."""
    return graph.business_nodes(_activity(spark, base_dir))


GRAPH_NODES_SQL = f"""
WITH {TOP_SQL}
SELECT user_id AS id, 'user' AS "group", count(DISTINCT business_id) AS value FROM activity GROUP BY 1
UNION ALL
SELECT business_id, business_category, count(DISTINCT user_id) FROM activity GROUP BY 1, 2"""


def graph_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewer and business nodes of the top-reviewer graph."""
    return graph.graph_nodes(_activity(spark, base_dir))


TOP_REVIEWER_GRAPH_SQL = GRAPH_NODES_SQL


def top_reviewer_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing-page graph's nodes; its links are :func:`graph_links`."""
    return graph.graph_nodes(_activity(spark, base_dir))


ATTACH_REVIEW_COUNT_SQL = f"""
WITH {WIDE_FACT_SQL}
SELECT w.user_id, w.business_id, w.user_rate_stars, u.review_count FROM wide w JOIN users u ON u.user_id = w.user_id"""


def attach_review_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """City review rows of known reviewers with their profile review count."""
    src = inputs(spark, base_dir)
    return graph.attach_review_count(src.wide_fact(), src.table("users"), src.rows("users"))


ENGAGED_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, useful, funny, cool FROM review WHERE useful > 0 AND funny > 0 AND cool > 0"""


def engaged_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews that drew useful, funny and cool votes."""
    return graph.engaged_reviews(inputs(spark, base_dir).table("review"))


_TAGS_SQL = "[" + ", ".join("'" + t + "'" for t in GRAPH_TAGS) + "]"

ENGAGED_BUSINESS_GRAPH_SQL = f"""
SELECT r.business_id, r.user_id, b.categories
FROM review r JOIN business b ON b.business_id = r.business_id
WHERE r.useful > 0 AND r.funny > 0 AND r.cool > 0
  AND contains(lower(b.city), 'toronto') AND len(list_intersect(b.categories, {_TAGS_SQL})) > 0"""


def engaged_business_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links from tagged city businesses to reviewers of their engaged reviews."""
    src = inputs(spark, base_dir)
    return graph.engaged_links(src.table("review"), src.table("business"), src.rows("business"), src.city)


ENGAGED_USER_NODES_SQL = f"""
WITH links AS ({ENGAGED_BUSINESS_GRAPH_SQL})
SELECT DISTINCT user_id, '2' AS "group" FROM links WHERE user_id IS NOT NULL"""


def engaged_user_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviewers of the engaged-review graph as nodes of group "2"."""
    return graph.engaged_user_nodes(engaged_business_graph(spark, base_dir))


def reviewer_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reviewers and businesses of the city, split into communities that mostly review the same places."""
    edges = inputs(spark, base_dir).fact().select(F.col("user_id").alias("src"), F.col("business_id").alias("dst")).distinct()
    kinds = edges.select(F.explode(F.array(F.struct(F.col("src").alias("node"), F.lit("user").alias("kind")), F.struct(F.col("dst").alias("node"), F.lit("business").alias("kind")))).alias("n"))
    return communities(edges).join(kinds.select("n.*").distinct(), "node").select(F.col("node").alias("node_id"), "kind", "community", "size")
