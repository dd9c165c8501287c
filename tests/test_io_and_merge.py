"""Readers, writers, ingest and keyed merging."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from reviewlens.plans import pipeline
from reviewlens.sources import io, schemas


def test_json_reader_cases(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    os.makedirs(os.path.join(folder, "business"))
    # Made-up raw lines: spaced and compact arrays, a tag with a comma, a missing key,
    # a float in an integer field, and a line that is not JSON.
    lines = [
        '{"business_id": "a", "categories": ["Food", "Bars"], "review_count": 3, "extra": 1}',
        '{"business_id":"b","categories":["Food,Bars"],"review_count":4.0}',
        '{"business_id": "c"}',
        "this is not json",
    ]
    with open(os.path.join(folder, "business", "part-0.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="typed-")
    flagged = io.scan_json_flagged(spark, os.path.join(folder, "business"), schemas.BUSINESS).collect()
    rows = {r["business_id"]: r for r in flagged if not r["_unreadable"]}
    assert sum(1 for r in flagged if r["_bad"]) == 2
    assert sum(1 for r in flagged if r["_unreadable"]) == 1
    assert rows["b"]["review_count"] is None
    assert rows["a"]["categories"] == ["Food", "Bars"] and rows["a"]["review_count"] == 3
    assert rows["b"]["categories"] == ["Food,Bars"]
    assert rows["c"]["categories"] is None
    assert out


def test_upsert_batches_resume(spark):
    table_dir = tempfile.mkdtemp(prefix="upsert-")
    b1 = spark.createDataFrame([("r1", 1)], "review_id string, v int")
    b2 = spark.createDataFrame([("r1", 2), ("r2", 2)], "review_id string, v int")
    pipeline.upsert_batches(spark, {"a": b1}, table_dir)
    final = pipeline.upsert_batches(spark, {"a": b1, "b": b2, "b again": b2}, table_dir)
    assert sorted(final.collect()) == [("r1", 2), ("r2", 2)]
    # Only the new batch is sent, then an old one once more.
    b3 = spark.createDataFrame([("r3", 3)], "review_id string, v int")
    assert pipeline.upsert_batches(spark, {"c": b3}, table_dir).count() == 3
    assert sorted(pipeline.upsert_batches(spark, {"a": b1}, table_dir).collect()) == [("r1", 2), ("r2", 2), ("r3", 3)]


def test_serving_table_lookup_pushes_filter(spark):
    path = tempfile.mkdtemp(prefix="serving-") + "/t"
    df = spark.range(0, 1000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"), F.col("id"))
    io.serving_table(df, path, "user_id", partitions=4)
    found = io.read_serving(spark, path, "user_id", "u42")
    assert [r["id"] for r in found.collect()] == [42]
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,u42)]" in found._jdf.queryExecution().executedPlan().toString()


def test_sql_over_named_views_with_parameters(spark):
    df = spark.createDataFrame([("a", 1), ("b", 5)], "k string, v int")
    got = io.sql_over_views(spark, {"small_table": df}, "SELECT k FROM small_table WHERE v > :low", {"low": 2})
    assert [r["k"] for r in got.collect()] == ["b"]


def test_text_report_is_one_sorted_file(spark):
    folder = tempfile.mkdtemp(prefix="report-") + "/r"
    lines = spark.createDataFrame([(2, "b,1"), (1, "a,3"), (3, "c,1")], "position int, line string").repartition(3)
    io.sink_text(lines, folder, "position")
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0])) as fh:
        assert fh.read().splitlines() == ["a,3", "b,1", "c,1"]
