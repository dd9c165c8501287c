"""The batch preparation pipeline: raw tables in; dictionaries, facts, models, graphs and serving tables out.

Every output has its own job taking an input folder (raw tables, Parquet or
JSON lines) and an output folder, so a scheduler can run, retry and restart
each one on its own:

    python -m reviewlens.plans.pipeline city_review_fact --input RAW --output OUT

Jobs hand each other files: dictionaries as headerless CSV read back by
position, facts and ratings as JSON lines read back by declared schema,
models in Spark ML's format, serving tables as key-sorted Parquet. Row counts
are collected with ``observe`` while a job writes, so reporting them costs no
extra pass. Group names (``dictionaries``, ``facts``, ``graphs``, ``models``,
``serving``, ``full_refresh``) run several jobs in order.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.categories import DEFAULT_CITY
from reviewlens.operators import als, facts, fold_in, graph, ids, profiles, quality, recommend, tags, text
from reviewlens.operators.joins import join_dimension
from reviewlens.operators.reviewer_totals import merge_reviews, totals_table
from reviewlens.session import child_names, path_exists
from reviewlens.sources import io, schemas
from reviewlens.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class Job:
    """Where a job reads and writes, and how."""

    spark: SparkSession
    input_dir: str
    output_dir: str
    fmt: str = "parquet"
    city: str = DEFAULT_CITY
    overwrite: bool = False

    def path(self, *parts: str) -> str:
        return "/".join([self.output_dir.rstrip("/"), *parts])

    def raw(self, name: str) -> DataFrame:
        """A raw table by its declared schema, from Parquet tables or JSON-lines dumps."""
        return read_raw(self.spark, self.input_dir, name, self.fmt)

    def rows(self, name: str) -> int:
        return self.raw(name).count()

    def json(self, schema, *parts: str) -> DataFrame:
        """A stage output written as JSON lines, read back by its schema."""
        return self.spark.read.schema(schema).json(self.path(*parts))


def read_raw(spark: SparkSession, input_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw table by declared schema: ``<input_dir>/<name>.parquet`` or a JSON-lines folder ``<input_dir>/<name>``."""
    if fmt == "json":
        return io.scan_json(spark, f"{input_dir.rstrip('/')}/{name}", schemas.RAW_TABLES[name])
    return io.read_table(spark, input_dir, name)


def write_counted(df: DataFrame, write: Callable[[DataFrame], None], label: str) -> int:
    """Run ``write(df)`` while counting the rows written."""
    observation = Observation(label)
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def write_serving(spark: SparkSession, df: DataFrame, path: str, key: str) -> int:
    """Write a key-sorted serving table and count it from the Parquet footers.

    Range partitioning samples its input in a separate job, so the count is
    read back from file metadata instead of observed during the write.
    """
    io.serving_table(df, path, key)
    return spark.read.parquet(path).count()


def _dictionary(spark: SparkSession, path: str, schema, key: str, id_col: str) -> ids.Dictionary:
    table = io.scan_csv(spark, path, schema)
    return ids.Dictionary(table, table.count(), key, id_col)


def dictionary_versions(job: Job, name: str) -> list[int]:
    """Versions of which dictionary ``name`` is completely written, in ascending order."""
    root = job.path("dictionaries")
    numbers = sorted(int(n.split("=")[1]) for n in child_names(job.spark, root) if n.startswith("version="))
    return [n for n in numbers if path_exists(job.spark, f"{root}/version={n}/{name}/_SUCCESS")]


def dictionary_path(job: Job, name: str, version: int | None = None) -> str:
    """Folder of dictionary ``name``, by default in the newest version that has both dictionaries."""
    if version is None:
        complete = set(dictionary_versions(job, "business_ids")) & set(dictionary_versions(job, "user_ids"))
        if not complete:
            raise FileNotFoundError(f"{job.path('dictionaries')} holds no complete dictionaries; run the dictionary jobs first")
        version = max(complete)
    return job.path("dictionaries", f"version={version}", name)


def dictionaries(job: Job) -> tuple[ids.Dictionary, ids.Dictionary]:
    """Both dictionaries of the newest complete version."""
    return (
        _dictionary(job.spark, dictionary_path(job, "business_ids"), schemas.BUSINESS_IDS, "business_id", "bid"),
        _dictionary(job.spark, dictionary_path(job, "user_ids"), schemas.USER_IDS, "user_id", "uid"),
    )


def _fact(job: Job, extra: tuple[str, ...] = ()) -> DataFrame:
    business_ids, user_ids = dictionaries(job)
    return facts.review_fact(
        job.raw("business"), job.raw("review"), job.raw("users"), business_ids, user_ids,
        job.rows("business"), job.rows("users"), job.city, extra,
    )


def _stored_fact(job: Job) -> DataFrame:
    """The city review fact as its job wrote it; joined anew only where that job hasn't run."""
    return job.json(schemas.REVIEW_FACT, "review_fact") if path_exists(job.spark, job.path("review_fact", "_SUCCESS")) else _fact(job)


# ---------------------------------------------------------------------------
# Dictionaries

def business_id_dictionary(job: Job) -> dict:
    """Dense business ids as headerless CSV ``(business_id, bid)``, in a new version of the dictionaries."""
    found = ids.business_dictionary(job.raw("business"))
    version = max(dictionary_versions(job, "business_ids"), default=0) + 1
    io.sink_csv(found.table, dictionary_path(job, "business_ids", version))
    return {"business_id_dictionary": found.size}


def user_id_dictionary(job: Job) -> dict:
    """Dense user ids after the newest business ids, as headerless CSV ``(user_id, uid)`` beside them."""
    version = max(dictionary_versions(job, "business_ids"), default=0)
    businesses = io.scan_csv(job.spark, dictionary_path(job, "business_ids", version), schemas.BUSINESS_IDS).count()
    found = ids.user_dictionary(job.raw("users"), businesses)
    io.sink_csv(found.table, dictionary_path(job, "user_ids", version))
    return {"user_id_dictionary": found.size}


def id_dictionary_update(job: Job) -> dict:
    """Add new businesses and reviewers to the newest dictionaries; every stored id stays.

    The result is a new version, which all jobs read once both files are
    complete, so a stopped update leaves the old one in use. Without new keys
    nothing is written.
    """
    known = dictionaries(job)
    updated = ids.update_dictionaries(*known, job.raw("business"), job.raw("users"))
    if [d.size for d in updated] != [d.size for d in known]:
        version = max(dictionary_versions(job, "business_ids")) + 1
        for name, found in zip(("business_ids", "user_ids"), updated, strict=True):
            io.sink_csv(found.table.drop("is_new"), dictionary_path(job, name, version))
    return {"business_ids": updated[0].size, "user_ids": updated[1].size}


# ---------------------------------------------------------------------------
# Facts and ratings

def city_businesses(job: Job) -> dict:
    """The city's businesses with dense ids, as JSON lines."""
    business_ids, _ = dictionaries(job)
    table = facts.city_businesses(job.raw("business"), business_ids, job.city)
    return {"city_businesses": write_counted(table, lambda d: io.sink_json(d, job.path("city_businesses")), "city")}


def city_review_fact(job: Job) -> dict:
    """The city review fact, as JSON lines."""
    return {"city_review_fact": write_counted(_fact(job), lambda d: io.sink_json(d, job.path("review_fact")), "fact")}


def city_wide_fact(job: Job) -> dict:
    """The string-keyed city review table with category (the category table), as JSON lines."""
    wide = facts.wide_fact(job.raw("business"), job.raw("review"), job.rows("business"), job.city)
    return {"city_wide_fact": write_counted(wide, lambda d: io.sink_json(d, job.path("wide_fact")), "wide")}


def ratings_all(job: Job) -> dict:
    """Rating triples of all city reviews, as JSON lines."""
    triples = facts.ratings_from_fact(_stored_fact(job))
    return {"ratings_all": write_counted(triples, lambda d: io.sink_json(d, job.path("ratings", "all")), "all")}


def ratings_restaurants(job: Job) -> dict:
    """Restaurant triples from the category table (the wide fact) and both dictionaries."""
    business_ids, user_ids = dictionaries(job)
    wide = job.json(schemas.WIDE_FACT, "wide_fact").where(F.col("business_category") == "Restaurants")
    keyed = wide.select("business_id", "user_id", F.col("user_rate_stars").alias("rate"))
    keyed = join_dimension(keyed, business_ids.table, "business_id", business_ids.size)
    keyed = join_dimension(keyed, user_ids.table, "user_id", user_ids.size)
    triples = keyed.select(F.col("uid").alias("user_id"), F.col("bid").alias("item_id"), "rate")
    return {"ratings_restaurants": write_counted(triples, lambda d: io.sink_json(d, job.path("ratings", "restaurants")), "rest")}


# ---------------------------------------------------------------------------
# Graphs

def top_reviewer_graph(job: Job) -> dict:
    """Links, nodes and one graph document of the top city reviewers, from the category table."""
    spark = job.spark
    wide = job.json(schemas.WIDE_FACT, "wide_fact")
    activity = graph.top_user_activity(wide, graph.top_users(wide, job.raw("users")))
    links = graph.graph_links(activity)
    counts = {"graph_links": write_counted(links, lambda d: io.sink_json(d, job.path("graph", "links")), "links")}
    stored_links = spark.read.json(job.path("graph", "links"), schema="source string, target string, stars int")
    nodes = graph.graph_nodes(activity)
    counts["graph_nodes"] = write_counted(nodes, lambda d: io.sink_json(d, job.path("graph", "nodes")), "nodes")
    stored_nodes = spark.read.json(job.path("graph", "nodes"), schema="id string, `group` string, value long")
    # One document holding both lists; it is as large as the landing page draws.
    document = spark.range(1).select(
        stored_nodes.agg(F.collect_list(F.struct("id", "group", "value"))).scalar().alias("nodes"),
        stored_links.agg(F.collect_list(F.struct("source", "target", "stars"))).scalar().alias("links"),
    )
    document.coalesce(1).write.mode("overwrite").json(job.path("graph", "document"))
    return counts


def engaged_business_graph(job: Job) -> dict:
    """Links of engaged reviews of tagged city businesses, and their reviewer nodes."""
    links = graph.engaged_links(job.raw("review"), job.raw("business"), job.rows("business"), job.city)
    counts = {"engaged_links": write_counted(links, lambda d: io.sink_json(d, job.path("engaged", "links")), "elinks")}
    stored = job.spark.read.json(job.path("engaged", "links"), schema="business_id string, user_id string, categories array<string>")
    nodes = graph.engaged_user_nodes(stored)
    counts["engaged_user_nodes"] = write_counted(nodes, lambda d: io.sink_json(d, job.path("engaged", "user_nodes")), "enodes")
    return counts


# ---------------------------------------------------------------------------
# Text and serving tables

def user_terms_tfidf(job: Job) -> dict:
    """Top TF-IDF terms per reviewer, one serving table per polarity keyed by user_id."""
    stop_words = job.raw("stop_words")
    docs = _fact(job, ("review_id", "text")).select(
        "review_id", F.col("user_sid").alias("user_id"), text.polarity("user_rate_stars").alias("polarity"), "text"
    ).where(F.col("polarity").isNotNull()).dropDuplicates(["review_id"])
    terms = text.top_terms(text.tf_idf(text.term_counts(docs, stop_words, stop_words.count())))
    return {
        f"terms_{side}": write_serving(
            job.spark, terms.where(F.col("polarity") == side).drop("polarity"), job.path("serving", f"terms_{side}"), "user_id"
        )
        for side in ("good", "bad")
    }


def serving_tables(job: Job) -> dict:
    """Fact, profile and feedback tables sorted by user key for lookups."""
    users = job.raw("users")
    fact = _stored_fact(job)
    return {
        "fact": write_serving(job.spark, fact, job.path("serving", "fact"), "user_sid"),
        "profiles": write_serving(job.spark, profiles.user_profiles(users, fact), job.path("serving", "profiles"), "user_sid"),
        "feedback": write_serving(job.spark, profiles.user_feedback(users), job.path("serving", "feedback"), "user_id"),
    }


def category_count_text_file(job: Job) -> dict:
    """The per-category review counts as one sorted text file."""
    wide = facts.wide_fact(job.raw("business"), job.raw("review"), job.rows("business"), job.city)
    lines = tags.category_count_lines(tags.category_review_counts(wide))
    path = job.path("reports", "category_counts")
    return {"category_count_text_file": write_counted(lines, lambda d: io.sink_text(d, path, "position"), "report")}


# ---------------------------------------------------------------------------
# Input checks

def review_ingest_quarantine(job: Job) -> dict:
    """Clean reviews once each, quarantined reviews with their status, and counts per status."""
    statuses = quality.review_status(
        job.raw("review"), job.raw("users"), job.raw("business"), job.rows("users"), job.rows("business")
    )
    statuses.write.mode("overwrite").parquet(job.path("reviews", "checked"))
    checked = job.spark.read.parquet(job.path("reviews", "checked"))
    clean_ids = checked.where(F.col("status") == "ok").select("review_id")
    clean_reviews = job.raw("review").dropDuplicates(["review_id"]).join(clean_ids, "review_id", "left_semi")
    clean_reviews.write.mode("overwrite").parquet(job.path("reviews", "clean"))
    checked.where(F.col("status") != "ok").write.mode("overwrite").parquet(job.path("reviews", "quarantine"))
    return {row["status"]: int(row["rows"]) for row in quality.status_counts(checked).collect()}


def request_validation(job: Job) -> dict:
    """Valid requests to the serving queue, the rest with a status to quarantine."""
    checked = recommend.validate_requests(job.raw("rec_requests"), job.raw("users"), job.rows("users"))
    checked.write.mode("overwrite").parquet(job.path("requests", "checked"))
    stored = job.spark.read.parquet(job.path("requests", "checked"))
    stored.where(F.col("status") == "ok").write.mode("overwrite").parquet(job.path("requests", "serving"))
    stored.where(F.col("status") != "ok").write.mode("overwrite").parquet(job.path("requests", "quarantine"))
    return {row["status"]: int(row["rows"]) for row in stored.groupBy("status").agg(F.count("*").alias("rows")).collect()}


# ---------------------------------------------------------------------------
# Models and recommendations

def _train(job: Job, segment: str, folder: str) -> dict:
    """Fit, save and evaluate one segment model.

    A finished run leaves the model and its report; running again then fails
    unless ``overwrite`` is set. A run stopped after saving the model resumes
    from it and only re-evaluates.
    """
    spark = job.spark
    model_path = job.path("models", folder)
    report_path = job.path("models", f"{folder}_report")
    if not job.overwrite and path_exists(spark, f"{report_path}/_SUCCESS"):
        raise FileExistsError(f"model {model_path} exists; ask for overwrite to replace it")
    ratings = job.json(schemas.RATINGS, "ratings", folder)
    resumed = not job.overwrite and als.model_versions(spark, model_path) != []
    if resumed:
        ev = als.evaluate_model(ratings, als.load_model(model_path))
    else:
        ev = als.train_and_evaluate(ratings)
        als.save_model(ev.model, model_path, overwrite=job.overwrite)
    report = {
        "segment": segment, "rank": als.RANK, "reg_param": als.REG_PARAM, "max_iter": als.MAX_ITER,
        "train_rows": ev.train_rows, "test_rows": ev.test_rows, "rmse": ev.rmse, "baseline_rmse": ev.baseline_rmse,
    }
    spark.createDataFrame([report]).coalesce(1).write.mode("overwrite").json(report_path)
    return {**report, "resumed": resumed}


def als_train_all(job: Job) -> dict:
    """Fit, save and evaluate the general model."""
    return _train(job, "all", "all")


def als_train_restaurants(job: Job) -> dict:
    """Fit, save and evaluate the restaurant model."""
    return _train(job, "Restaurants", "restaurants")


def als_final_models(job: Job) -> dict:
    """Fit both segment models on every rating and save them for the server.

    Without ``overwrite``, a model that an earlier, stopped run finished is
    kept and only the missing one is fitted; if both exist, the job refuses.
    """
    report = {}
    names = ("all", "restaurants")
    finished = [] if job.overwrite else [n for n in names if als.model_versions(job.spark, job.path("models", f"{n}_final"))]
    if len(finished) == len(names):
        raise FileExistsError(f"final models exist under {job.path('models')}; ask for overwrite to replace them")
    for name in names:
        path = job.path("models", f"{name}_final")
        if name in finished:
            report[name] = {"resumed": True}
            continue
        final = als.train_final(job.json(schemas.RATINGS, "ratings", name))
        if final:
            als.save_model(final.model, path, overwrite=job.overwrite)
            report[name] = {"train_rows": final.train_rows, "fit_rmse": final.fit_rmse, "baseline_rmse": final.baseline_rmse}
    return report


def new_reviewer_factors(job: Job) -> dict:
    """Give reviewers in the ratings files whom a saved model doesn't know their factors, without training it again."""
    report = {}
    for name in ("all", "restaurants"):
        path = job.path("models", name)
        factors = fold_in.new_user_factors(als.load_model(path), job.json(schemas.RATINGS, "ratings", name), job.rows("business"))
        report[name] = als.save_new_users(job.spark, factors, path)
    return report


def _models(job: Job, suffix: str = "") -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each saved model loaded once, as factor tables."""
    out = {}
    for name in ("all", "restaurants"):
        model = als.load_model(job.path("models", f"{name}{suffix}"))
        out[name] = (model.userFactors, model.itemFactors)
    return out


def recommend_for_requests(job: Job) -> dict:
    """Answer every request with the saved models; one JSON line per request with its ranked list."""
    return _answer_requests(job, _models(job), "requests")


def recommend_including_reviewed(job: Job) -> dict:
    """The same with the final models and without leaving out what the user reviewed."""
    return _answer_requests(job, _models(job, "_final"), "requests_including_reviewed", exclude_seen=False)


def _answer_requests(job: Job, models: dict[str, tuple[DataFrame, DataFrame]], folder: str, exclude_seen: bool = True) -> dict:
    _, user_ids = dictionaries(job)
    fact = job.json(schemas.REVIEW_FACT, "review_fact")
    city = job.json(schemas.CITY_BUSINESSES, "city_businesses")
    links = facts.business_links(job.raw("business"), job.raw("business_urls"), job.city)
    answers = recommend.answer_requests(
        job.raw("rec_requests"), user_ids.table, user_ids.size, fact, models,
        recommend.business_details(city, links), job.rows("business"), job.rows("rec_requests"), exclude_seen,
    )
    shown = F.struct(*[c for c in answers.columns if c not in ("request_id", "item_id")])
    per_request = answers.groupBy("request_id").agg(F.array_sort(F.collect_list(shown)).alias("recommendations"))
    written = write_counted(per_request, lambda d: io.sink_json(d, job.path("recommendations", folder)), "answers")
    return {"answered_requests": written, "models_loaded": 2}


def recommend_all_reviewers(job: Job, k: int = 10) -> dict:
    """The k best unseen businesses per reviewer with the saved general model, keyed by user."""
    fact = job.json(schemas.REVIEW_FACT, "review_fact")
    model = als.load_model(job.path("models", "all"))
    targets = job.json(schemas.RATINGS, "ratings", "all").select("user_id").distinct().select(
        F.col("user_id").cast("string").alias("target_id"), "user_id", F.lit(k).alias("k")
    )
    top = recommend.top_unseen_items(
        targets, model.userFactors, model.itemFactors, recommend.candidate_pool(fact), recommend.seen_items(fact),
        job.rows("business"), job.rows("users"),
    ).select(F.col("target_id").cast("bigint").alias("user_id"), F.col("rank").cast("int").alias("rank"), "item_id", "score")
    return {"recommend_all_reviewers": write_serving(job.spark, top, job.path("recommendations", "reviewers"), "user_id")}


def reviewer_totals(job: Job) -> dict:
    """Add the input folder's city reviews to the stored per-reviewer totals.

    The folder's path names the batch: reviews of a folder that was merged
    before are not counted again.
    """
    table = totals_table(job.spark, job.path("reviewer_totals"))
    return {"buckets_written": merge_reviews(table, _fact(job, ("review_id",)), job.input_dir)}


# ---------------------------------------------------------------------------
# Ingest and merge

def ingest_raw_json(spark: SparkSession, json_dir: str, output_dir: str) -> dict[str, dict[str, int]]:
    """Read the raw JSON-lines dumps by declared schema and write typed Parquet tables.

    Lines that parse only in part (a mistyped value reads as null) are kept and
    counted as bad; lines of which nothing could be read are dropped. Returns,
    per table, the rows written, the bad lines and the dropped lines.
    """
    report = {}
    for name in ("business", "users", "review"):
        schema = schemas.RAW_TABLES[name]
        flagged = io.scan_json_flagged(spark, f"{json_dir.rstrip('/')}/{name}", schema)
        observation = Observation(f"ingest-{name}")
        counted = flagged.observe(
            observation,
            F.count_if(~F.col("_unreadable")).alias("rows"),
            F.count_if(F.col("_bad")).alias("bad_lines"),
            F.count_if(F.col("_unreadable")).alias("dropped_lines"),
        )
        good = counted.where(~F.col("_unreadable")).select(*[f.name for f in schema.fields])
        io.sink_parquet(good, io.table_path(output_dir, name))
        report[name] = {k: int(v) for k, v in observation.get.items()}
    return report


def upsert_batches(spark: SparkSession, batches: Mapping[str, DataFrame], table_dir: str, key: str = "review_id") -> DataFrame:
    """Merge arriving batches, in order, into a table keyed by ``key``.

    ``batches`` maps each batch's own id to its rows. Each merge writes only
    the parts of the table that the batch falls into. A batch whose id is
    committed is skipped, so a restart or a call with only new batches neither
    loses nor repeats one.
    """
    table = KeyedTable(spark, table_dir.rstrip("/"), (key,))
    for batch_id, batch in batches.items():
        table.merge(batch, batch_id)
    return table.read(next((b.schema for b in batches.values()), schemas.REVIEW))


# ---------------------------------------------------------------------------
# Job table and groups

JOBS: dict[str, Callable[[Job], dict]] = {
    "business_id_dictionary": business_id_dictionary,
    "user_id_dictionary": user_id_dictionary,
    "id_dictionary_update": id_dictionary_update,
    "city_businesses": city_businesses,
    "city_review_fact": city_review_fact,
    "city_wide_fact": city_wide_fact,
    "ratings_all": ratings_all,
    "ratings_restaurants": ratings_restaurants,
    "top_reviewer_graph": top_reviewer_graph,
    "engaged_business_graph": engaged_business_graph,
    "user_terms_tfidf": user_terms_tfidf,
    "serving_tables": serving_tables,
    "category_count_text_file": category_count_text_file,
    "review_ingest_quarantine": review_ingest_quarantine,
    "request_validation": request_validation,
    "als_train_all": als_train_all,
    "als_train_restaurants": als_train_restaurants,
    "als_final_models": als_final_models,
    "new_reviewer_factors": new_reviewer_factors,
    "reviewer_totals": reviewer_totals,
    "recommend_for_requests": recommend_for_requests,
    "recommend_including_reviewed": recommend_including_reviewed,
    "recommend_all_reviewers": recommend_all_reviewers,
}

GROUPS: dict[str, tuple[str, ...]] = {
    "dictionaries": ("business_id_dictionary", "user_id_dictionary"),
    "facts": ("city_businesses", "city_review_fact", "city_wide_fact", "ratings_all", "ratings_restaurants"),
    "graphs": ("top_reviewer_graph", "engaged_business_graph"),
    "models": ("als_train_all", "als_train_restaurants"),
    "serving": ("serving_tables", "user_terms_tfidf"),
}
GROUPS["full_refresh"] = (
    GROUPS["dictionaries"] + GROUPS["facts"] + GROUPS["graphs"] + GROUPS["models"] + GROUPS["serving"]
    + ("category_count_text_file", "review_ingest_quarantine", "request_validation", "recommend_for_requests", "recommend_all_reviewers")
)


def run(job: Job, name: str) -> dict[str, dict]:
    """Run one job or a group of jobs in order; returns each job's report."""
    names = GROUPS.get(name, (name,))
    return {n: JOBS[n](job) for n in names}


def main(argv: list[str] | None = None) -> int:
    """Command line: run one job or group against an input and an output folder."""
    parser = argparse.ArgumentParser(description="Run one preparation job or a group of jobs.")
    parser.add_argument("job", choices=sorted(JOBS) + sorted(GROUPS))
    parser.add_argument("--input", required=True, help="folder of raw tables")
    parser.add_argument("--output", required=True, help="folder the jobs write into")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"], help="format of the raw tables")
    parser.add_argument("--city", default=DEFAULT_CITY)
    parser.add_argument("--overwrite", action="store_true", help="replace saved models")
    args = parser.parse_args(argv)
    from reviewlens.session import build_session

    spark = build_session(f"reviewlens-{args.job}")
    job = Job(spark, args.input, args.output, args.format, args.city, args.overwrite)
    print(json.dumps(run(job, args.job), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
