"""Streaming jobs: several micro-batches, a stop and a restart, then the batch answer."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from oracle import assert_same, duck
from reviewlens.plans.inputs import inputs
from reviewlens.plans import dashboard, recommend, streams
from reviewlens.sources import schemas
from reviewlens.streaming import jobs


def _split_into_files(spark, base_dir, name, parts, order_col):
    """Write a table as several files, cut in file order, to drive several micro-batches."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    table = spark.read.parquet(f"{base_dir}/{name}.parquet").coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    total = table.count()
    step = -(-total // parts)
    for i in range(parts):
        part = table.where((F.col("_i") >= i * step) & (F.col("_i") < (i + 1) * step)).drop("_i")
        part.write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}"))
    return folder


def _files(folder):
    return [os.path.join(folder, d) for d in sorted(os.listdir(folder))]


def test_category_histogram_stream_survives_restart(spark, sf_dir):
    src = inputs(spark, sf_dir)
    source = _split_into_files(spark, sf_dir, "review", 4, "date")
    work = tempfile.mkdtemp(prefix="stream-work-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)

    def run():
        reviews = jobs.read_stream(spark, landing + "/*", schemas.REVIEW, max_bytes=1)
        query = jobs.user_category_histogram_stream(
            reviews, src.table("business"), src.table("users"), src.business_ids, src.user_ids,
            src.rows("business"), src.rows("users"), f"{work}/table", f"{work}/checkpoint", available_now=True,
        )
        jobs.run_to_end(query)

    files = _files(source)
    for f in files[:2]:
        shutil.copytree(f, os.path.join(landing, os.path.basename(f)))
    run()
    for f in files[2:]:
        shutil.copytree(f, os.path.join(landing, os.path.basename(f)))
    run()
    assert_same(jobs.read_snapshot(spark, f"{work}/table"), duck(sf_dir), dashboard.CATEGORY_HISTOGRAM_SQL)


def test_request_validation_stream_drops_late_retries(spark, sf_dir):
    source = _split_into_files(spark, sf_dir, "rec_requests", 3, "requested_at")
    work = tempfile.mkdtemp(prefix="stream-work-")
    src = inputs(spark, sf_dir)
    requests = jobs.read_stream(spark, source + "/*", schemas.REC_REQUESTS, max_bytes=1)
    query = jobs.request_validation_stream(requests, src.table("users"), src.rows("users"), f"{work}/ok", f"{work}/bad", f"{work}/ck", available_now=True)
    jobs.run_to_end(query)
    cols = ["request_id", "status", "model", "requested_at"]
    got = spark.read.parquet(f"{work}/ok").select(*cols).unionByName(spark.read.parquet(f"{work}/bad").select(*cols))
    assert_same(got, duck(sf_dir), recommend.REQUEST_VALIDATION_SQL)


def test_review_fact_stream_over_many_files(spark, sf_dir):
    src = inputs(spark, sf_dir)
    source = _split_into_files(spark, sf_dir, "review", 3, "date")
    work = tempfile.mkdtemp(prefix="stream-work-")
    reviews = jobs.read_stream(spark, source + "/*", schemas.REVIEW, max_bytes=1)
    query = jobs.review_fact_stream(
        reviews, src.table("business"), src.table("users"), src.business_ids, src.user_ids,
        src.rows("business"), src.rows("users"), f"{work}/fact", f"{work}/ck", available_now=True,
    )
    jobs.run_to_end(query)
    assert_same(spark.read.parquet(f"{work}/fact"), duck(sf_dir), streams.REVIEW_FACT_STREAM_SQL)


def test_business_ratings_count_resent_reviews_once(spark, sf_dir):
    source = _split_into_files(spark, sf_dir, "review", 3, "date")
    # A later file re-sends copies of reviews that already arrived.
    first = spark.read.parquet(os.path.join(source, "part00"))
    first.limit(50).write.mode("overwrite").parquet(os.path.join(source, "part99"))
    work = tempfile.mkdtemp(prefix="stream-work-")
    src = inputs(spark, sf_dir)
    reviews = jobs.read_stream(spark, source + "/*", schemas.REVIEW, max_bytes=1)
    query = jobs.business_rating_stream(
        reviews, src.table("business"), src.rows("business"), f"{work}/table", f"{work}/ck", available_now=True
    )
    jobs.run_to_end(query)
    assert_same(jobs.read_snapshot(spark, f"{work}/table"), duck(sf_dir), streams.BUSINESS_RATING_STREAM_SQL)


def test_daily_counts_keep_late_requests_and_drop_retries(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="stream-requests-")
    table = spark.read.parquet(f"{sf_dir}/rec_requests.parquet")
    # Files in no time order at all, then a file of retries of rows already seen.
    for i, part in enumerate(table.randomSplit([1.0, 1.0, 1.0], seed=9)):
        part.write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}"))
    table.limit(10).write.mode("overwrite").parquet(os.path.join(folder, "part99"))
    work = tempfile.mkdtemp(prefix="stream-work-")
    requests = jobs.read_stream(spark, folder + "/*", schemas.REC_REQUESTS, max_bytes=1)
    query = jobs.daily_request_counts_stream(requests, f"{work}/table", f"{work}/ck", available_now=True)
    jobs.run_to_end(query)
    assert_same(jobs.read_snapshot(spark, f"{work}/table"), duck(sf_dir), streams.DAILY_REQUEST_COUNTS_STREAM_SQL)


def _run_in_two_parts(spark, source, make_query):
    """Run a stream over the first files, stop, add the rest, and restart from the same checkpoint."""
    landing = tempfile.mkdtemp(prefix="stream-landing-")
    files = _files(source)
    half = max(1, len(files) // 2)
    for f in files[:half]:
        shutil.copytree(f, os.path.join(landing, os.path.basename(f)))
    jobs.run_to_end(make_query(landing + "/*"))
    for f in files[half:]:
        shutil.copytree(f, os.path.join(landing, os.path.basename(f)))
    jobs.run_to_end(make_query(landing + "/*"))


def test_review_fact_stream_restart_neither_loses_nor_repeats(spark, sf_dir):
    src = inputs(spark, sf_dir)
    source = _split_into_files(spark, sf_dir, "review", 4, "date")
    work = tempfile.mkdtemp(prefix="stream-work-")

    def make_query(path):
        reviews = jobs.read_stream(spark, path, schemas.REVIEW, max_bytes=1)
        return jobs.review_fact_stream(
            reviews, src.table("business"), src.table("users"), src.business_ids, src.user_ids,
            src.rows("business"), src.rows("users"), f"{work}/fact", f"{work}/ck", available_now=True,
        )

    _run_in_two_parts(spark, source, make_query)
    assert_same(spark.read.parquet(f"{work}/fact"), duck(sf_dir), streams.REVIEW_FACT_STREAM_SQL)


def test_request_validation_stream_restart_neither_loses_nor_repeats(spark, sf_dir):
    src = inputs(spark, sf_dir)
    source = _split_into_files(spark, sf_dir, "rec_requests", 4, "requested_at")
    work = tempfile.mkdtemp(prefix="stream-work-")

    def make_query(path):
        requests = jobs.read_stream(spark, path, schemas.REC_REQUESTS, max_bytes=1)
        return jobs.request_validation_stream(
            requests, src.table("users"), src.rows("users"), f"{work}/ok", f"{work}/bad", f"{work}/ck", available_now=True
        )

    _run_in_two_parts(spark, source, make_query)
    cols = ["request_id", "status", "model", "requested_at"]
    got = spark.read.parquet(f"{work}/ok").select(*cols).unionByName(spark.read.parquet(f"{work}/bad").select(*cols))
    assert_same(got, duck(sf_dir), recommend.REQUEST_VALIDATION_SQL)
