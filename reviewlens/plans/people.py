"""Named queries about what reviewers have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import neighbors
from reviewlens.operators.influence import influence
from reviewlens.operators.liked_together import liked_together
from reviewlens.plans.facts import FACT_SQL
from reviewlens.plans.inputs import inputs

# Every pair of reviewers with a business in common, and its exact similarity.
REVIEWER_SIMILARITY_SQL = """
WITH rated AS (
  SELECT r.user_id, r.business_id, avg(r.stars) AS mean
  FROM (SELECT DISTINCT ON (review_id) * FROM review) r
  JOIN business b ON b.business_id = r.business_id AND contains(lower(b.city), 'toronto')
  JOIN users u ON u.user_id = r.user_id
  WHERE r.stars BETWEEN 1 AND 5 GROUP BY 1, 2
),
centred AS (
  SELECT user_id, business_id, mean - avg(mean) OVER (PARTITION BY user_id) AS w
  FROM rated QUALIFY max(mean) OVER (PARTITION BY user_id) > min(mean) OVER (PARTITION BY user_id)
),
vectors AS (SELECT user_id, business_id, w / sqrt(sum(w * w) OVER (PARTITION BY user_id)) AS w FROM centred)
SELECT a.user_id, b.user_id AS neighbor_id, sum(a.w * b.w) AS similarity
FROM vectors a JOIN vectors b ON a.business_id = b.business_id AND a.user_id <> b.user_id
GROUP BY 1, 2 HAVING sum(a.w * b.w) > 0.000001"""


def user_similarity_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten reviewers whose ratings of city businesses are most like each reviewer's own."""
    reviews = inputs(spark, base_dir).fact(("review_id",)).where(F.col("user_rate_stars").between(1, 5)).dropDuplicates(["review_id"])
    ratings = reviews.select(F.col("user_sid").alias("user_id"), F.col("business_id").alias("item_id"), F.col("user_rate_stars").alias("stars"))
    return neighbors.similar_reviewers(neighbors.rating_vectors(ratings))


BUSINESSES_LIKED_TOGETHER_SQL = f"""
WITH {FACT_SQL},
likes AS (SELECT DISTINCT user_sid, business_sid FROM fact WHERE user_rate_stars IN (4, 5)),
fans AS (SELECT business_sid, count(*) AS n FROM likes GROUP BY 1),
pairs AS (
  SELECT a.business_sid AS business_id, b.business_sid AS other_id, count(*) AS together
  FROM likes a JOIN likes b ON a.user_sid = b.user_sid AND a.business_sid <> b.business_sid
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.business_id, p.other_id, p.together, p.together / f.n AS confidence,
       (p.together / f.n) / (o.n / (SELECT count(DISTINCT user_sid) FROM likes)) AS lift
FROM pairs p JOIN fans f ON f.business_sid = p.business_id JOIN fans o ON o.business_sid = p.other_id"""


def businesses_liked_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of city businesses that at least five reviewers both like."""
    src = inputs(spark, base_dir)
    return liked_together(src.fact(), src.rows("business"))


def reviewer_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reviewer's standing in the friend network, and how many list them as a friend."""
    src = inputs(spark, base_dir)
    return influence(src.table("users"), src.user_ids)
