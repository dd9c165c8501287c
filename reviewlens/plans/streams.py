"""Named queries that run the streaming jobs to the end of their input and read the result.

The review and request tables are the stream sources, read file by file in
file order. Sinks and checkpoints go to fresh folders inside the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans.inputs import inputs
from reviewlens.session import scratch_path
from reviewlens.sources import schemas
from reviewlens.sources.io import stream_path
from reviewlens.streaming import jobs
from reviewlens.plans.dashboard import CATEGORY_HISTOGRAM_SQL
from reviewlens.plans.facts import CITY_REVIEW_FACT_SQL
from reviewlens.plans.recommend import REQUEST_VALIDATION_SQL

REVIEW_FACT_STREAM_SQL = CITY_REVIEW_FACT_SQL


def review_fact_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city review fact built incrementally from the review stream."""
    src = inputs(spark, base_dir)
    work = scratch_path(spark, "review-fact-stream")
    reviews = jobs.read_stream(spark, stream_path(base_dir, "review"), schemas.REVIEW)
    query = jobs.review_fact_stream(
        reviews, src.table("business"), src.table("users"), src.business_ids, src.user_ids,
        src.rows("business"), src.rows("users"), f"{work}/fact", f"{work}/checkpoint", src.city, available_now=True,
    )
    jobs.run_to_end(query)
    return spark.read.parquet(f"{work}/fact")


BUSINESS_RATING_STREAM_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) review_id, business_id, stars FROM review)
SELECT r.business_id, count(*) AS reviews, avg(CASE WHEN r.stars BETWEEN 1 AND 5 THEN r.stars END) AS avg_stars
FROM r JOIN business b ON b.business_id = r.business_id
WHERE contains(lower(b.city), 'toronto') GROUP BY r.business_id"""


def business_rating_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city business review count and average stars, maintained from the review stream."""
    src = inputs(spark, base_dir)
    work = scratch_path(spark, "business-rating-stream")
    reviews = jobs.read_stream(spark, stream_path(base_dir, "review"), schemas.REVIEW)
    query = jobs.business_rating_stream(reviews, src.table("business"), src.rows("business"), f"{work}/table", f"{work}/checkpoint", src.city, available_now=True)
    jobs.run_to_end(query)
    return jobs.read_snapshot(spark, f"{work}/table", "business_id string, reviews bigint, avg_stars double")


USER_CATEGORY_HISTOGRAM_STREAM_SQL = CATEGORY_HISTOGRAM_SQL


def user_category_histogram_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city reviewer's reviews per category, maintained from the review stream."""
    src = inputs(spark, base_dir)
    work = scratch_path(spark, "category-histogram-stream")
    reviews = jobs.read_stream(spark, stream_path(base_dir, "review"), schemas.REVIEW)
    query = jobs.user_category_histogram_stream(
        reviews, src.table("business"), src.table("users"), src.business_ids, src.user_ids,
        src.rows("business"), src.rows("users"), f"{work}/table", f"{work}/checkpoint", src.city, available_now=True,
    )
    jobs.run_to_end(query)
    return jobs.read_snapshot(spark, f"{work}/table", "user_sid string, business_category string, reviews bigint")


REQUEST_VALIDATION_STREAM_SQL = REQUEST_VALIDATION_SQL


def request_validation_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation of the request stream: serving queue and quarantine read back together."""
    src = inputs(spark, base_dir)
    work = scratch_path(spark, "request-validation-stream")
    requests = jobs.read_stream(spark, stream_path(base_dir, "rec_requests"), schemas.REC_REQUESTS)
    query = jobs.request_validation_stream(
        requests, src.table("users"), src.rows("users"), f"{work}/serving", f"{work}/quarantine", f"{work}/checkpoint", available_now=True
    )
    jobs.run_to_end(query)
    columns = ["request_id", "status", "model", "requested_at"]
    serving = spark.read.parquet(f"{work}/serving").select(*columns)
    quarantine = spark.read.parquet(f"{work}/quarantine").select(*columns)
    return serving.unionByName(quarantine)


DAILY_REQUEST_COUNTS_STREAM_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM rec_requests)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day,
       CASE WHEN segment = 'Restaurants' THEN 'restaurants' ELSE 'all' END AS model, count(*) AS requests
FROM r GROUP BY 1, 2"""


def daily_request_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct requests per UTC day and model, counted from the request stream."""
    work = scratch_path(spark, "daily-request-counts-stream")
    requests = jobs.read_stream(spark, stream_path(base_dir, "rec_requests"), schemas.REC_REQUESTS)
    query = jobs.daily_request_counts_stream(requests, f"{work}/table", f"{work}/checkpoint", available_now=True)
    jobs.run_to_end(query)
    return jobs.read_snapshot(spark, f"{work}/table", "day date, model string, requests bigint")


REQUEST_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) user_id, requested_at FROM rec_requests WHERE user_id IS NOT NULL),
p AS (SELECT *, lag(requested_at) OVER (PARTITION BY user_id ORDER BY requested_at) AS before FROM r),
v AS (
  SELECT *, sum(CASE WHEN requested_at <= before + INTERVAL 24 HOUR THEN 0 ELSE 1 END)
         OVER (PARTITION BY user_id ORDER BY requested_at ROWS UNBOUNDED PRECEDING) AS visit
  FROM p
)
SELECT user_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests FROM v GROUP BY user_id, visit"""


def request_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits of the recommender, joined from the request stream."""
    work = scratch_path(spark, "request-sessions")
    requests = jobs.read_stream(spark, stream_path(base_dir, "rec_requests"), schemas.REC_REQUESTS)
    jobs.run_to_end(jobs.request_sessions_stream(requests, f"{work}/table", f"{work}/checkpoint", available_now=True))
    return jobs.read_snapshot(spark, f"{work}/table", "user_id string, started_at timestamp, ended_at timestamp, requests bigint")
