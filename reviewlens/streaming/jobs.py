"""Incremental versions of the review and request jobs on Structured Streaming.

Every job keeps its progress in a checkpoint location, so a restart after a
stop resumes from the last committed micro-batch without losing or repeating
rows:

* the review fact is appended through the exactly-once file sink;
* keyed results (per-business ratings, per-reviewer category charts, daily
  request counts) are aggregated in the state store, and each micro-batch
  puts the keys it changed into a keyed table; only the parts that hold such
  keys are written, and a replayed batch puts the same rows there again;
* validated requests are split per micro-batch into a serving queue and a
  quarantine table, again one overwrite-only folder per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewlens.functions.categories import DEFAULT_CITY, in_city, segment_model
from reviewlens.operators import facts
from reviewlens.operators.ids import Dictionary
from reviewlens.operators.joins import join_dimension
from reviewlens.operators.visits import PAUSE_HOURS, join_visits
from reviewlens.sources.keyed_table import KeyedTable

_DAY_MICROS = 86_400_000_000


def read_stream(spark: SparkSession, path: str, schema: StructType, max_bytes: int = 10 << 30) -> DataFrame:
    """Stream the Parquet files under ``path`` in file order, up to ``max_bytes`` (one file at least) per micro-batch."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` to work through its input and stop."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def _trigger(writer, available_now: bool):
    """A continuous micro-batch stream, or with ``available_now`` one pass over what has arrived."""
    return writer.trigger(availableNow=True) if available_now else writer


# ---------------------------------------------------------------------------
# Keyed and per-batch tables

def _keyed_writer(table_dir: str, *key: str):
    """Put the changed rows of each micro-batch into the keyed table under ``table_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, table_dir.rstrip("/"), key).merge(batch)

    return write


def read_snapshot(spark: SparkSession, table_dir: str, empty_schema: str | None = None) -> DataFrame:
    """The state of a keyed result table after the last complete micro-batch.

    Before the first one, an empty table of ``empty_schema`` is returned when
    one is given.
    """
    return KeyedTable(spark, table_dir.rstrip("/"), ()).read(empty_schema)


def _per_batch_writer(routes: dict[str, tuple[str, object]]):
    """Write each route's rows of a micro-batch into ``<dir>/batch=<id>``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for _, (target, predicate) in routes.items():
                batch.where(predicate).write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """All per-batch folders of a routed stream output as one table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir).drop("batch")


# ---------------------------------------------------------------------------
# Review jobs

def review_fact_stream(
    reviews: DataFrame,
    business: DataFrame,
    users: DataFrame,
    business_ids: Dictionary,
    user_ids: Dictionary,
    business_rows: int,
    user_rows: int,
    sink_dir: str,
    checkpoint: str,
    city: str = DEFAULT_CITY,
    available_now: bool = False,
) -> StreamingQuery:
    """Append the city review fact of each micro-batch; static dimensions join every batch."""
    fact = facts.review_fact(business, reviews, users, business_ids, user_ids, business_rows, user_rows, city)
    writer = fact.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start(sink_dir)


def business_rating_stream(
    reviews: DataFrame,
    business: DataFrame,
    business_rows: int,
    table_dir: str,
    checkpoint: str,
    city: str = DEFAULT_CITY,
    available_now: bool = False,
) -> StreamingQuery:
    """Review count and average valid stars per city business, re-sent reviews counted once.

    A copy may come at any time, so every review id stays in the state store,
    which keeps its data on disk and in the checkpoint rather than in memory.
    """
    local = business.where(in_city("city", city)).select("business_id")
    city_reviews = join_dimension(
        reviews.select("review_id", "business_id", "stars"), local, "business_id", business_rows, how="left_semi",
        salt_by=F.xxhash64("review_id"),
    )
    distinct = city_reviews.dropDuplicates(["review_id"])
    ratings = distinct.groupBy("business_id").agg(
        F.count("*").alias("reviews"),
        F.avg(F.when(F.col("stars").between(1, 5), F.col("stars").cast("double"))).alias("avg_stars"),
    )
    writer = ratings.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).foreachBatch(_keyed_writer(table_dir, "business_id")).start()


def user_category_histogram_stream(
    reviews: DataFrame,
    business: DataFrame,
    users: DataFrame,
    business_ids: Dictionary,
    user_ids: Dictionary,
    business_rows: int,
    user_rows: int,
    table_dir: str,
    checkpoint: str,
    city: str = DEFAULT_CITY,
    available_now: bool = False,
) -> StreamingQuery:
    """Reviews per city reviewer and primary category, kept current per micro-batch."""
    fact = facts.review_fact(business, reviews, users, business_ids, user_ids, business_rows, user_rows, city)
    counts = fact.groupBy("user_sid", "business_category").agg(F.count("*").alias("reviews"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).foreachBatch(_keyed_writer(table_dir, "user_sid", "business_category")).start()


# ---------------------------------------------------------------------------
# Request jobs

def distinct_request_stream(requests: DataFrame) -> DataFrame:
    """Requests with retries removed, late requests kept.

    Every request id stays in the state store, so a retry adds no row however
    late it comes.
    """
    return requests.dropDuplicates(["request_id"])


def request_validation_stream(
    requests: DataFrame,
    users: DataFrame,
    user_rows: int,
    serving_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Validate requests as they arrive: ok ones go to serving, the rest to quarantine with a status."""
    known = users.select("user_id", F.lit(True).alias("_known"))
    distinct = distinct_request_stream(requests)
    joined = join_dimension(distinct, known, "user_id", user_rows, how="left", salt_by=F.xxhash64("request_id"))
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_user"))
        .when(F.col("n").isNull() | (F.col("n") < 1), F.lit("bad_n"))
        .otherwise(F.lit("ok"))
    )
    checked = joined.select(
        "request_id", status.alias("status"), segment_model("segment").alias("model"), "requested_at", "user_id", "n", "segment"
    )
    routes = {
        "serving": (serving_dir, F.col("status") == "ok"),
        "quarantine": (quarantine_dir, F.col("status") != "ok"),
    }
    writer = checked.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).foreachBatch(_per_batch_writer(routes)).start()


def utc_day(ts: str) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(_DAY_MICROS)).cast("int"))


def daily_request_counts_stream(
    requests: DataFrame, table_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Distinct requests per UTC day and model, late requests included."""
    distinct = distinct_request_stream(requests)
    counts = distinct.groupBy(utc_day("requested_at").alias("day"), segment_model("segment").alias("model")).agg(
        F.count("*").alias("requests")
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).foreachBatch(_keyed_writer(table_dir, "day", "model")).start()


def request_sessions_stream(
    requests: DataFrame, table_dir: str, checkpoint: str, pause_hours: int = PAUSE_HOURS, available_now: bool = False
) -> StreamingQuery:
    """Keep the table of visits under ``table_dir`` current; retries and requests without a user add nothing.

    A request may arrive days late and join two visits into one, so visits are
    never closed: each micro-batch is merged with the stored visits of its
    users. A micro-batch that is run again after a stop finds its own number
    in the table and is left out, so no request counts twice. The table and
    the checkpoint belong together; start both anew or neither.
    """
    distinct = distinct_request_stream(requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id", "requested_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
            return join_visits(new if old is None else old.select(new.columns).unionByName(new), pause_hours)

        single = batch.select("user_id", F.col("requested_at").alias("started_at"), F.col("requested_at").alias("ended_at"), F.lit(1).cast("bigint").alias("requests"))
        KeyedTable(batch.sparkSession, table_dir.rstrip("/"), ("user_id",)).merge(join_visits(single, pause_hours), f"batch-{batch_id}", combine)

    writer = distinct.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).foreachBatch(write).start()
