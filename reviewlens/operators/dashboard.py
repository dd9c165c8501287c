"""Reviewer dashboard aggregates: histograms, linked facets, map markers and bounds.

The dashboard filters one reviewer's fact rows by star value and by primary
category. Instead of joining every session to every one of its user's fact
rows, the fact is first reduced to a small cube per reviewer, one row per
(star value, category) with its row count and coordinate bounds. Sessions
then join that cube, whose size per reviewer is bounded by the number of
star values times the number of categories, however active the reviewer is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import join_dimension

CUBE_KEYS = ("user_sid", "user_rate_stars", "business_category")

# Star values counted in a reviewer's rating spread.
STAR_VALUES = (1, 2, 3, 4, 5)


def has_coordinates(lat: str = "business_latitude", lon: str = "business_longitude") -> Column:
    """Both coordinates present; 0.0 counts as present."""
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


def rating_histogram(fact: DataFrame) -> DataFrame:
    """Reviews per reviewer and star value; null stars form their own group."""
    return fact.groupBy("user_sid", F.col("user_rate_stars").alias("stars")).agg(F.count("*").alias("reviews"))


def category_histogram(fact: DataFrame) -> DataFrame:
    """Reviews per reviewer and primary category."""
    return fact.groupBy("user_sid", "business_category").agg(F.count("*").alias("reviews"))


def facet_cube(fact: DataFrame) -> DataFrame:
    """Per reviewer, star value and category: row count and bounds of rows with coordinates."""
    located = has_coordinates()
    return fact.groupBy(*CUBE_KEYS).agg(
        F.count("*").alias("n"),
        F.min(F.when(located, F.col("business_latitude"))).alias("min_lat"),
        F.max(F.when(located, F.col("business_latitude"))).alias("max_lat"),
        F.min(F.when(located, F.col("business_longitude"))).alias("min_lon"),
        F.max(F.when(located, F.col("business_longitude"))).alias("max_lon"),
    )


def passes_star_filter(selection: Column | str = "star_filter", stars: Column | str = "user_rate_stars") -> Column:
    """A null or empty selection passes everything; otherwise the value must be listed."""
    sel = F.col(selection) if isinstance(selection, str) else selection
    value = F.col(stars) if isinstance(stars, str) else stars
    return F.coalesce(sel.isNull() | (F.size(sel) == 0) | F.array_contains(sel, value), F.lit(False))


def passes_category_filter(selection: Column | str = "category_filter", category: Column | str = "business_category") -> Column:
    """Exact, case-sensitive category match; null or empty selections pass everything."""
    sel = F.col(selection) if isinstance(selection, str) else selection
    value = F.col(category) if isinstance(category, str) else category
    return F.coalesce(sel.isNull() | (F.size(sel) == 0) | F.array_contains(sel, value), F.lit(False))


def sessions_with_cube(sessions: DataFrame, cube: DataFrame, cube_rows: int) -> DataFrame:
    """Each session beside its reviewer's cube rows, with both filter verdicts."""
    keyed = sessions.select(
        "session_id", F.col("user_id").alias("user_sid"), "star_filter", "category_filter"
    )
    joined = join_dimension(keyed, cube, "user_sid", cube_rows, salt_by=F.xxhash64("session_id"))
    return joined.withColumn("_star_ok", passes_star_filter()).withColumn("_cat_ok", passes_category_filter())


def facet_counts(sessions: DataFrame, cube: DataFrame, cube_rows: int) -> DataFrame:
    """Linked histograms per session: each dimension obeys the other's filter, not its own.

    Values present among the reviewer's rows stay with count 0 when the other
    filter empties them.
    """
    joined = sessions_with_cube(sessions, cube, cube_rows)
    stars = joined.groupBy("session_id", F.col("user_rate_stars").cast("string").alias("value")).agg(
        F.sum(F.when(F.col("_cat_ok"), F.col("n")).otherwise(0)).cast("bigint").alias("count")
    )
    categories = joined.groupBy("session_id", F.col("business_category").alias("value")).agg(
        F.sum(F.when(F.col("_star_ok"), F.col("n")).otherwise(0)).cast("bigint").alias("count")
    )
    return stars.select("session_id", F.lit("stars").alias("dimension"), "value", "count").unionByName(
        categories.select("session_id", F.lit("category").alias("dimension"), "value", "count")
    )


def selection_summary(sessions: DataFrame, cube: DataFrame, cube_rows: int) -> DataFrame:
    """Rows passing both filters and all rows of the session's reviewer; 0 and 0 without rows."""
    joined = sessions_with_cube(sessions, cube, cube_rows)
    per_session = joined.groupBy("session_id").agg(
        F.sum(F.when(F.col("_star_ok") & F.col("_cat_ok"), F.col("n")).otherwise(0)).cast("bigint").alias("selected"),
        F.sum("n").cast("bigint").alias("total"),
    )
    return (
        sessions.select("session_id")
        .join(per_session, "session_id", "left")
        .select(
            "session_id",
            F.coalesce("selected", F.lit(0).cast("bigint")).alias("selected"),
            F.coalesce("total", F.lit(0).cast("bigint")).alias("total"),
        )
    )


def selection_geo_bounds(sessions: DataFrame, cube: DataFrame, cube_rows: int) -> DataFrame:
    """Bounding box of the located rows each session selects; sessions without any give no row."""
    joined = sessions_with_cube(sessions, cube, cube_rows).where(
        F.col("_star_ok") & F.col("_cat_ok") & F.col("min_lat").isNotNull()
    )
    return joined.groupBy("session_id").agg(
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
    )


def facet_selected_rows(fact: DataFrame, session: DataFrame) -> DataFrame:
    """The fact rows one session selects, repeats kept.

    ``session`` is a table of (normally one) dashboard sessions; it is tiny and
    broadcast to the fact scan.
    """
    chosen = session.select(F.col("user_id").alias("user_sid"), "star_filter", "category_filter")
    joined = fact.join(F.broadcast(chosen), "user_sid")
    return joined.where(passes_star_filter() & passes_category_filter()).select(*fact.columns)


def map_points(fact: DataFrame) -> DataFrame:
    """Labelled markers for fact rows whose business has both coordinates."""

    def text(column: Column) -> Column:
        return F.coalesce(column, F.lit("null"))

    label = F.concat(
        text(F.col("business_name")),
        F.lit(" - User gave it "),
        text(F.col("user_rate_stars").cast("string")),
        F.lit(" stars at "),
        text(F.date_format("review_date", "yyyy-MM-dd")),
    )
    return fact.where(has_coordinates()).select(
        "user_sid",
        "business_sid",
        F.col("business_latitude").alias("latitude"),
        F.col("business_longitude").alias("longitude"),
        "business_category",
        label.alias("label"),
    )


def reviewer_summary(fact: DataFrame, users: DataFrame, user_rows: int) -> DataFrame:
    """One dashboard summary row per reviewer of the fact.

    Combines the profile's name and review count, fact row and distinct
    business counts, the 1..5 star spread, the most reviewed category (ties by
    code-point order) and the bounds of located rows.
    """
    located = has_coordinates()
    activity = fact.groupBy("user_sid").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("business_sid").alias("businesses"),
        F.array(*[F.count_if(F.col("user_rate_stars") == s) for s in STAR_VALUES]).alias("star_counts"),
        F.min(F.when(located, F.col("business_latitude"))).alias("min_lat"),
        F.max(F.when(located, F.col("business_latitude"))).alias("max_lat"),
        F.min(F.when(located, F.col("business_longitude"))).alias("min_lon"),
        F.max(F.when(located, F.col("business_longitude"))).alias("max_lon"),
    )
    favourite = (
        fact.groupBy("user_sid", "business_category")
        .agg(F.count("*").alias("n"))
        .groupBy("user_sid")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("business_category").alias("c")))["c"].alias("top_category"))
    )
    profile = users.select(F.col("user_id").alias("user_sid"), "name", "review_count")
    summary = activity.join(favourite, "user_sid")
    return join_dimension(summary, profile, "user_sid", user_rows).select(
        "user_sid",
        "name",
        "review_count",
        "fact_rows",
        "businesses",
        "star_counts",
        "top_category",
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
    )
