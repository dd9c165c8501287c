"""Named queries for trends over time and suggestions from friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import friends, trends
from reviewlens.plans.facts import FACT_SQL
from reviewlens.plans.inputs import inputs

BUSINESS_RATING_TREND_SQL = """
SELECT r.business_id, CAST(date_trunc('month', r.date) AS DATE) AS month, count(*) AS reviews,
       avg(r.stars) FILTER (r.stars BETWEEN 1 AND 5) AS avg_stars
FROM (SELECT DISTINCT ON (review_id) * FROM review) r
JOIN business b ON b.business_id = r.business_id AND contains(lower(b.city), 'toronto')
WHERE r.date IS NOT NULL
GROUP BY 1, 2"""


def business_rating_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and average stars of each city business per month."""
    src = inputs(spark, base_dir)
    return trends.business_rating_trend(src.table("business"), src.table("review"), src.rows("business"), src.city)


REVIEWER_COHORT_RETENTION_SQL = f"""
WITH {FACT_SQL},
members AS (
  SELECT user_id, year(TRY_CAST(substr(member_since, 1, 10) AS DATE)) AS cohort FROM users
  WHERE regexp_matches(member_since, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND user_id IN (SELECT user_sid FROM fact)
),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members WHERE cohort IS NOT NULL GROUP BY 1)
SELECT m.cohort, year(f.review_date) AS year, any_value(s.cohort_size) AS cohort_size, count(DISTINCT f.user_sid) AS active,
       count(DISTINCT f.user_sid) / any_value(s.cohort_size) AS share
FROM fact f JOIN members m ON m.user_id = f.user_sid JOIN sizes s ON s.cohort = m.cohort
WHERE year(f.review_date) >= m.cohort
GROUP BY 1, 2"""


def reviewer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each sign-up year's city reviewers still reviewing in each later year."""
    src = inputs(spark, base_dir)
    return trends.cohort_retention(src.table("users"), src.fact())


FRIEND_FAVOURITES_SQL = f"""
WITH {FACT_SQL},
friend AS (SELECT DISTINCT user_id, unnest(friends) AS friend FROM users),
liked AS (
  SELECT f.user_id, l.business_sid AS business_id, any_value(l.business_name) AS name, count(DISTINCT f.friend) AS friends
  FROM friend f JOIN fact l ON l.user_sid = f.friend
  WHERE f.friend <> f.user_id AND l.business_is_open = 1 AND l.user_rate_stars IN (4, 5)
    AND NOT EXISTS (SELECT 1 FROM fact s WHERE s.user_sid = f.user_id AND s.business_sid = l.business_sid)
  GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, business_id) AS rank, business_id, name, friends
FROM liked QUALIFY rank <= 10"""


def friend_favourites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten open businesses per user that most of their friends like."""
    src = inputs(spark, base_dir)
    return friends.friend_favourites(src.table("users"), src.fact(), src.rows("review"), src.rows("business"))
