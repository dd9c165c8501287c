"""Named queries behind the reviewer dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import dashboard, map_tiles
from reviewlens.operators.distinct_selection import distinct_selection
from reviewlens.plans.facts import FACT_SQL
from reviewlens.plans.inputs import Inputs, inputs

# Star values times categories: the most cube rows one reviewer can have.
_CUBE_ROWS_PER_USER = 8 * 21


def _cube(src: Inputs) -> tuple[DataFrame, int]:
    return dashboard.facet_cube(src.fact()), src.rows("users") * _CUBE_ROWS_PER_USER


RATING_HISTOGRAM_SQL = f"""
WITH {FACT_SQL}
SELECT user_sid, user_rate_stars AS stars, count(*) AS reviews FROM fact GROUP BY 1, 2"""


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city reviewer's reviews per star value."""
    return dashboard.rating_histogram(inputs(spark, base_dir).fact())


CATEGORY_HISTOGRAM_SQL = f"""
WITH {FACT_SQL}
SELECT user_sid, business_category, count(*) AS reviews FROM fact GROUP BY 1, 2"""


def category_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city reviewer's reviews per primary category."""
    return dashboard.category_histogram(inputs(spark, base_dir).fact())


SESSION_SQL = """
sess AS (
  SELECT s.session_id, f.*,
    coalesce(s.star_filter IS NULL OR len(s.star_filter) = 0 OR list_contains(s.star_filter, f.user_rate_stars), false) AS star_ok,
    coalesce(s.category_filter IS NULL OR len(s.category_filter) = 0 OR list_contains(s.category_filter, f.business_category), false) AS cat_ok
  FROM dashboard_filters s JOIN fact f ON f.user_sid = s.user_id
)"""

FACET_COUNTS_SQL = f"""
WITH {FACT_SQL}, {SESSION_SQL}
SELECT session_id, 'stars' AS dimension, CAST(user_rate_stars AS VARCHAR) AS value,
       CAST(sum(CASE WHEN cat_ok THEN 1 ELSE 0 END) AS BIGINT) AS count
FROM sess GROUP BY 1, 3
UNION ALL
SELECT session_id, 'category', business_category, CAST(sum(CASE WHEN star_ok THEN 1 ELSE 0 END) AS BIGINT)
FROM sess GROUP BY 1, 3"""


def facet_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked star and category histograms of every dashboard session."""
    src = inputs(spark, base_dir)
    cube, bound = _cube(src)
    return dashboard.facet_counts(src.table("dashboard_filters"), cube, bound)


SELECTION_SUMMARY_SQL = f"""
WITH {FACT_SQL}, {SESSION_SQL}
SELECT d.session_id,
       CAST(coalesce(sum(CASE WHEN star_ok AND cat_ok THEN 1 ELSE 0 END), 0) AS BIGINT) AS selected,
       CAST(count(s.session_id) AS BIGINT) AS total
FROM dashboard_filters d LEFT JOIN sess s ON s.session_id = d.session_id
GROUP BY d.session_id"""


def selection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected and total fact rows of every dashboard session."""
    src = inputs(spark, base_dir)
    cube, bound = _cube(src)
    return dashboard.selection_summary(src.table("dashboard_filters"), cube, bound)


SELECTION_GEO_BOUNDS_SQL = f"""
WITH {FACT_SQL}, {SESSION_SQL}
SELECT session_id, min(business_latitude) AS min_lat, max(business_latitude) AS max_lat,
       min(business_longitude) AS min_lon, max(business_longitude) AS max_lon
FROM sess WHERE star_ok AND cat_ok AND business_latitude IS NOT NULL AND business_longitude IS NOT NULL
GROUP BY session_id"""


def selection_geo_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map bounds of what each dashboard session selects."""
    src = inputs(spark, base_dir)
    cube, bound = _cube(src)
    return dashboard.selection_geo_bounds(src.table("dashboard_filters"), cube, bound)


FACET_SELECTED_ROWS_SQL = f"""
WITH {FACT_SQL}, {SESSION_SQL},
chosen AS (
  SELECT session_id FROM sess WHERE star_ok AND cat_ok
  GROUP BY session_id ORDER BY count(*) DESC, session_id LIMIT 1
)
SELECT business_id, business_sid, business_name, business_latitude, business_longitude, business_category,
       business_is_open, user_rate_stars, review_date, user_id, user_sid, user_name
FROM sess WHERE star_ok AND cat_ok AND session_id = (SELECT session_id FROM chosen)"""


def fullest_session(sessions: DataFrame, summary: DataFrame) -> DataFrame:
    """One-row table: the session selecting the most rows, ties by smallest id."""
    best = summary.where(F.col("selected") > 0).orderBy(F.desc("selected"), F.asc("session_id")).limit(1).select("session_id")
    return sessions.join(F.broadcast(best), "session_id", "left_semi")


def facet_selected_rows(spark: SparkSession, base_dir: str, session_id: str | None = None) -> DataFrame:
    """Fact rows one dashboard session selects; by default the fullest session."""
    src = inputs(spark, base_dir)
    sessions = src.table("dashboard_filters")
    if session_id is None:
        cube, bound = _cube(src)
        chosen = fullest_session(sessions, dashboard.selection_summary(sessions, cube, bound))
    else:
        chosen = sessions.where(F.col("session_id") == F.lit(session_id))
    return dashboard.facet_selected_rows(src.fact(), chosen)


MAP_POINTS_SQL = f"""
WITH {FACT_SQL}
SELECT user_sid, business_sid, business_latitude AS latitude, business_longitude AS longitude, business_category,
       coalesce(business_name, 'null') || ' - User gave it ' || coalesce(CAST(user_rate_stars AS VARCHAR), 'null')
       || ' stars at ' || coalesce(strftime(review_date, '%Y-%m-%d'), 'null') AS label
FROM fact WHERE business_latitude IS NOT NULL AND business_longitude IS NOT NULL"""


def map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled map markers for every located city review."""
    return dashboard.map_points(inputs(spark, base_dir).fact())


REVIEWER_DASHBOARD_SUMMARY_SQL = f"""
WITH {FACT_SQL},
fav2 AS (
  SELECT user_sid, business_category AS top_category FROM (
    SELECT user_sid, business_category, row_number() OVER (PARTITION BY user_sid ORDER BY n DESC, business_category) AS rk
    FROM (SELECT user_sid, business_category, count(*) AS n FROM fact GROUP BY 1, 2)
  ) WHERE rk = 1
),
act AS (
  SELECT user_sid, count(*) AS fact_rows, count(DISTINCT business_sid) AS businesses,
    [count(*) FILTER (WHERE user_rate_stars = 1), count(*) FILTER (WHERE user_rate_stars = 2),
     count(*) FILTER (WHERE user_rate_stars = 3), count(*) FILTER (WHERE user_rate_stars = 4),
     count(*) FILTER (WHERE user_rate_stars = 5)] AS star_counts,
    min(business_latitude) FILTER (WHERE business_latitude IS NOT NULL AND business_longitude IS NOT NULL) AS min_lat,
    max(business_latitude) FILTER (WHERE business_latitude IS NOT NULL AND business_longitude IS NOT NULL) AS max_lat,
    min(business_longitude) FILTER (WHERE business_latitude IS NOT NULL AND business_longitude IS NOT NULL) AS min_lon,
    max(business_longitude) FILTER (WHERE business_latitude IS NOT NULL AND business_longitude IS NOT NULL) AS max_lon
  FROM fact GROUP BY user_sid
)
SELECT a.user_sid, u.name, u.review_count, a.fact_rows, a.businesses, a.star_counts, f.top_category,
       a.min_lat, a.max_lat, a.min_lon, a.max_lon
FROM act a JOIN fav2 f USING (user_sid) JOIN users u ON u.user_id = a.user_sid"""


def reviewer_dashboard_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per city reviewer: profile, activity, spread, favourite category, bounds."""
    src = inputs(spark, base_dir)
    return dashboard.reviewer_summary(src.fact(), src.table("users"), src.rows("users"))


MAP_CLUSTERS_SQL = """
WITH places AS (
  SELECT business_id, latitude, longitude, radians(latitude) AS p FROM business
  WHERE contains(lower(city), 'toronto') AND latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
),
counts AS (SELECT business_id, count(DISTINCT review_id) AS reviews FROM review GROUP BY 1),
tiles AS (
  SELECT z.zoom, CAST(floor(2 ** z.zoom * (longitude + 180) / 360) AS INTEGER) AS tile_x,
         CAST(floor(2 ** z.zoom * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2) AS INTEGER) AS tile_y, reviews, latitude, longitude
  FROM places LEFT JOIN counts USING (business_id), (SELECT CAST(range AS INTEGER) AS zoom FROM range(19)) z
)
SELECT zoom, tile_x, tile_y, count(*) AS businesses, coalesce(sum(reviews), 0)::BIGINT AS reviews, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM tiles GROUP BY 1, 2, 3"""


def map_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city's businesses as one marker per map tile, at zoom levels 0 to 18."""
    src = inputs(spark, base_dir)
    return map_tiles.map_clusters(src.table("business"), src.table("review"), src.rows("business"), src.city)


SELECTION_DISTINCT_BUSINESSES_SQL = f"""
WITH {FACT_SQL},
hits AS (
  SELECT s.session_id, f.business_sid, coalesce(f.user_sid = s.user_id, false) AS own
  FROM dashboard_filters s JOIN fact f
  ON coalesce(s.star_filter IS NULL OR len(s.star_filter) = 0 OR list_contains(s.star_filter, f.user_rate_stars), false)
  AND coalesce(s.category_filter IS NULL OR len(s.category_filter) = 0 OR list_contains(s.category_filter, f.business_category), false)
)
SELECT s.session_id, count(DISTINCT h.business_sid) AS city_businesses, count(DISTINCT CASE WHEN h.own THEN h.business_sid END) AS own_businesses
FROM dashboard_filters s LEFT JOIN hits h USING (session_id) GROUP BY s.session_id"""


def selection_distinct_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many city businesses match each dashboard session's filters, and how many of them its user reviewed."""
    src = inputs(spark, base_dir)
    return distinct_selection(src.table("dashboard_filters"), src.fact(), src.rows("business"))
