"""Named queries for candidates, requests, ALS training and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import als, recommend
from reviewlens.operators.facts import business_links as links_of
from reviewlens.plans.facts import BUSIEST_REVIEWER_SQL, FACT_SQL, busiest_reviewer
from reviewlens.plans.inputs import Inputs, inputs
from reviewlens.session import scratch_path

SEGMENTS = {"all": "all", "restaurants": "Restaurants"}

# How many of the busiest reviewers the candidate-pair query pairs by default.
DEFAULT_PAIR_TARGETS = 5


# ---------------------------------------------------------------------------
# Requests

REQUEST_USER_IDS_SQL = f"""
WITH {FACT_SQL},
req AS (SELECT DISTINCT ON (request_id) * FROM rec_requests)
SELECT r.request_id, ud.uid AS user_id FROM req r LEFT JOIN udict ud ON ud.user_id = r.user_id"""


def request_user_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct request's dense reviewer id, or null for unknown keys."""
    src = inputs(spark, base_dir)
    return recommend.request_user_ids(src.table("rec_requests"), src.user_ids.table, src.user_ids.size)


REQUEST_VALIDATION_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM rec_requests)
SELECT r.request_id,
       CASE WHEN u.user_id IS NULL THEN 'unknown_user' WHEN r.n IS NULL OR r.n < 1 THEN 'bad_n' ELSE 'ok' END AS status,
       CASE WHEN r.segment = 'Restaurants' THEN 'restaurants' ELSE 'all' END AS model,
       r.requested_at
FROM req r LEFT JOIN users u ON u.user_id = r.user_id"""


def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and model of every distinct recommendation request."""
    src = inputs(spark, base_dir)
    return recommend.validate_requests(src.table("rec_requests"), src.table("users"), src.rows("users"))


SEGMENT_MODEL_CHOICE_SQL = f"""
WITH {FACT_SQL},
req AS (SELECT DISTINCT ON (request_id) * FROM rec_requests),
r2 AS (
  SELECT r.request_id, CASE WHEN r.segment = 'Restaurants' THEN 'restaurants' ELSE 'all' END AS model, ud.uid
  FROM req r LEFT JOIN udict ud ON ud.user_id = r.user_id
)
SELECT request_id, model,
  CASE WHEN model = 'restaurants' THEN uid IN (SELECT user_id FROM fact WHERE business_category = 'Restaurants')
       ELSE uid IN (SELECT user_id FROM fact) END IS TRUE AS has_factors
FROM r2"""


def segment_model_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model per request and whether it has factors for the reviewer.

    A model has factors for exactly the reviewers occurring in its segment's
    ratings, so the check needs no trained model.
    """
    src = inputs(spark, base_dir)
    rated = {model: src.ratings(segment).select("user_id") for model, segment in SEGMENTS.items()}
    return recommend.segment_model_choice(src.table("rec_requests"), src.user_ids.table, src.user_ids.size, rated)


# ---------------------------------------------------------------------------
# Candidates

POOL_SQL = "pool AS (SELECT DISTINCT business_id AS item_id FROM fact WHERE business_is_open = 1)"

CANDIDATES_UNSEEN_SQL = f"""
WITH {FACT_SQL}, {BUSIEST_REVIEWER_SQL}, {POOL_SQL}
SELECT item_id FROM pool
WHERE item_id NOT IN (SELECT business_id FROM fact WHERE user_sid = (SELECT user_sid FROM busiest))"""


def candidates_unseen(spark: SparkSession, base_dir: str, user_key: str | None = None) -> DataFrame:
    """Open reviewed city businesses one reviewer has not reviewed; by default the busiest reviewer."""
    src = inputs(spark, base_dir)
    fact = src.fact()
    key = busiest_reviewer(fact) if user_key is None else spark.createDataFrame([(user_key,)], "user_sid string")
    return recommend.candidates_unseen(fact, src.table("users"), key)


CANDIDATES_REVIEWED_BY_OTHERS_SQL = f"""
WITH {FACT_SQL}, {BUSIEST_REVIEWER_SQL}
SELECT DISTINCT business_id AS item_id FROM fact
WHERE business_is_open = 1 AND user_sid <> (SELECT user_sid FROM busiest)"""


def candidates_reviewed_by_others(spark: SparkSession, base_dir: str, user_key: str | None = None) -> DataFrame:
    """Open businesses reviewed by someone other than one reviewer: the literal server rule."""
    src = inputs(spark, base_dir)
    fact = src.fact()
    key = busiest_reviewer(fact) if user_key is None else spark.createDataFrame([(user_key,)], "user_sid string")
    return recommend.candidates_reviewed_by_others(fact, src.table("users"), key)


CANDIDATE_PAIRS_SQL = f"""
WITH {FACT_SQL}, {POOL_SQL},
targets AS (SELECT user_sid, user_id FROM fact GROUP BY 1, 2 ORDER BY count(*) DESC, user_sid LIMIT {DEFAULT_PAIR_TARGETS}),
seen AS (SELECT DISTINCT user_id, business_id AS item_id FROM fact)
SELECT t.user_id, p.item_id FROM targets t, pool p
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = t.user_id AND s.item_id = p.item_id)"""


def busiest_reviewers(fact: DataFrame, k: int) -> DataFrame:
    """The k reviewers with the most fact rows, ties by key, as ``user_sid``."""
    return (
        fact.groupBy("user_sid")
        .agg(F.count("*").alias("_rows"))
        .orderBy(F.desc("_rows"), F.asc("user_sid"))
        .limit(k)
        .select("user_sid")
    )


def candidate_pairs(spark: SparkSession, base_dir: str, user_keys: list[str] | None = None) -> DataFrame:
    """Each target reviewer paired with every unseen pool business; by default the five busiest."""
    src = inputs(spark, base_dir)
    fact = src.fact()
    keys = (
        busiest_reviewers(fact, DEFAULT_PAIR_TARGETS)
        if user_keys is None
        else spark.createDataFrame([(k,) for k in user_keys], "user_sid string")
    )
    return recommend.candidate_pairs(fact, src.user_ids.table, keys)


# ---------------------------------------------------------------------------
# Training

def _cache(src: Inputs) -> dict:
    if not hasattr(src, "_models"):
        src._models = {}
    return src._models


def trained(src: Inputs, model: str, rank: int = als.RANK, reg_param: float = als.REG_PARAM, max_iter: int = als.MAX_ITER) -> als.Evaluation:
    """Train (once per session and folder) the named segment model and its holdout figures."""
    key = (model, rank, reg_param, max_iter)
    cache = _cache(src)
    if key not in cache:
        cache[key] = als.train_and_evaluate(src.ratings(SEGMENTS[model]), rank, reg_param, max_iter)
    return cache[key]


def _training_report(spark: SparkSession, segment: str, ev: als.Evaluation) -> DataFrame:
    row = (segment, als.RANK, float(als.REG_PARAM), als.MAX_ITER, int(ev.train_rows), int(ev.test_rows), ev.rmse, ev.baseline_rmse)
    return spark.createDataFrame(
        [row],
        "segment string, rank int, reg_param double, max_iter int, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double",
    )


def als_train_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the general model on all city ratings and report holdout error."""
    return _training_report(spark, "all", trained(inputs(spark, base_dir), "all"))


def als_train_restaurants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the restaurant model on city restaurant ratings and report holdout error."""
    return _training_report(spark, "Restaurants", trained(inputs(spark, base_dir), "restaurants"))


def final_model(src: Inputs, model: str) -> als.FinalModel | None:
    """The named segment's model on every rating, fitted once per session and folder."""
    cache = _cache(src)
    if ("final", model) not in cache:
        cache["final", model] = als.train_final(src.ratings(SEGMENTS[model]))
    return cache["final", model]


FINAL_REPORT = "segment string, rank int, reg_param double, max_iter int, train_rows bigint, users bigint, items bigint, fit_rmse double, baseline_rmse double"


def final_report(segment: str, final: als.FinalModel) -> tuple:
    """One row of ``FINAL_REPORT``."""
    return (segment, als.RANK, als.REG_PARAM, als.MAX_ITER, final.train_rows, final.users, final.items, final.fit_rmse, final.baseline_rmse)


def als_final_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the models to serve on every rating and report how well they fit."""
    src = inputs(spark, base_dir)
    fitted = [(segment, final_model(src, model)) for model, segment in SEGMENTS.items()]
    return spark.createDataFrame([final_report(segment, final) for segment, final in fitted if final], FINAL_REPORT)


def rating_split(spark: SparkSession, base_dir: str, seed: int = als.DEFAULT_SEED) -> DataFrame:
    """Every city rating labelled train or test, pairs kept on one side."""
    return als.split_ratings(inputs(spark, base_dir).ratings("all"), seed=seed)


def als_grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout RMSE over the rank, regularisation and iteration grids of both segments."""
    src = inputs(spark, base_dir)
    rows = []
    for segment, grid in (("all", als.GRID_ALL), ("Restaurants", als.GRID_RESTAURANTS)):
        rows += [(segment, *row) for row in mark_best(als.grid_search(src.ratings(segment), grid))]
    return spark.createDataFrame(rows, "segment string, rank int, reg_param double, max_iter int, rmse double, is_best boolean")


def mark_best(results: list[tuple[int, float, int, float | None]]) -> list[tuple[int, float, int, float | None, bool]]:
    """Flag exactly one best grid point: lowest RMSE, ties by smaller rank, then reg_param, then max_iter.

    Points without a score (no scorable holdout rows) are never best.
    """
    scored = [r for r in results if r[3] is not None]
    best = min(scored, key=lambda r: (r[3], r[0], r[1], r[2])) if scored else None
    return [(rank, reg, it, value, (rank, reg, it, value) == best) for rank, reg, it, value in results]


def als_model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the trained general model before and after a save and reload."""
    src = inputs(spark, base_dir)
    model = trained(src, "all").model
    path = scratch_path(spark, "model-roundtrip")
    als.save_model(model, path)
    loaded = als.load_model(path)
    pairs = src.ratings("all").select("user_id", "item_id").distinct()
    before = als.predict(model.userFactors, model.itemFactors, pairs).withColumnRenamed("prediction", "prediction_before")
    after = als.predict(loaded.userFactors, loaded.itemFactors, pairs).withColumnRenamed("prediction", "prediction_after")
    return before.join(after, ["user_id", "item_id"])


# ---------------------------------------------------------------------------
# Recommendations

def details(src: Inputs) -> DataFrame:
    """Display columns and links of city businesses by dense id."""
    links = links_of(src.table("business"), src.table("business_urls"), src.city)
    return recommend.business_details(src.city_businesses(), links)


def answer_requests_with(src: Inputs, models: dict[str, tuple[DataFrame, DataFrame]], exclude_seen: bool = True) -> DataFrame:
    """Every request answered with the given ``model -> (user_factors, item_factors)``."""
    return recommend.answer_requests(
        src.table("rec_requests"), src.user_ids.table, src.user_ids.size, src.fact(), models, details(src),
        src.rows("business"), src.rows("rec_requests"), exclude_seen,
    )


def trained_factors(src: Inputs) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Factor tables of both trained segment models."""
    out = {}
    for model in SEGMENTS:
        fitted = trained(src, model).model
        out[model] = (fitted.userFactors, fitted.itemFactors)
    return out


def recommend_for_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every recommendation request with the trained segment models."""
    src = inputs(spark, base_dir)
    answers = answer_requests_with(src, trained_factors(src))
    return answers.drop("item_id")


def recommend_including_reviewed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every request with the final models from all that others reviewed, the user's own places included."""
    src = inputs(spark, base_dir)
    fitted = {model: final_model(src, model) for model in SEGMENTS}
    nothing = spark.createDataFrame([], "id int, features array<double>")
    factors = {name: (f.model.userFactors, f.model.itemFactors) if f else (nothing, nothing) for name, f in fitted.items()}
    return answer_requests_with(src, factors, exclude_seen=False).drop("item_id")


def recommendation_hit_rate(spark: SparkSession, base_dir: str, split_date: str = "2017-01-01") -> DataFrame:
    """Hit rate of the general model and of plain popularity on reviews from ``split_date`` on."""
    src = inputs(spark, base_dir)
    rated = src.fact(("review_id",)).where(F.col("user_rate_stars").between(1, 5) & F.col("review_date").isNotNull()).dropDuplicates(["review_id"])
    ratings = rated.select(
        "user_id", F.col("business_id").alias("item_id"), F.col("user_rate_stars").alias("rate"), (F.col("review_date") < F.lit(split_date).cast("date")).alias("past")
    )
    path = scratch_path(spark, "dated-ratings")
    ratings.write.parquet(path)

    def fit(past: DataFrame) -> tuple[DataFrame, DataFrame]:
        model = als.fit_model(past, blocks=als.block_count(past.count()))
        return model.userFactors, model.itemFactors

    return recommend.hit_rate(spark.read.parquet(path), fit, src.rows("business"), src.rows("users"))


def recommend_all_reviewers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k best unseen open city businesses for every reviewer, by the general model."""
    src = inputs(spark, base_dir)
    fact = src.fact()
    model = trained(src, "all").model
    targets = src.ratings("all").select("user_id").distinct().select(
        F.col("user_id").cast("string").alias("target_id"), "user_id", F.lit(k).alias("k")
    )
    top = recommend.top_unseen_items(
        targets, model.userFactors, model.itemFactors, recommend.candidate_pool(fact), recommend.seen_items(fact),
        src.rows("business"), src.rows("users"),
    )
    return top.select(F.col("target_id").cast("bigint").alias("user_id"), F.col("rank").cast("int").alias("rank"), "item_id", "score")
