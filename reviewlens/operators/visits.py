"""Visits of the recommender: a user's requests with no long pause between them.

Visits join like single requests, so stored ones can take in requests that
arrive later: two belong together if the pause between them is short enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_HOURS = 24


def join_visits(visits: DataFrame, pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Join the visits of each user that lie at most ``pause_hours`` apart.

    Visits that start in the same stretch of that length always belong
    together. They are summed first, inside each task, so even the busiest
    user brings only one row per stretch to the window.
    """
    pause = pause_hours * 3_600_000_000
    stretch = F.expr(f"unix_micros(started_at) div {pause}")
    parts = visits.groupBy("user_id", stretch.alias("stretch")).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests")
    )
    order = Window.partitionBy("user_id").orderBy("started_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.coalesce(F.unix_micros("started_at") - F.unix_micros(reached) > pause, F.lit(True))
    numbered = parts.withColumn("first", first.cast("int")).withColumn("visit", F.sum("first").over(order))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests")
    ).drop("visit")
