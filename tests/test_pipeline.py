"""The batch jobs write what the queries compute, hand files to each other, and guard saved models."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from reviewlens.plans import facts, graph, pipeline, profiles, text
from reviewlens.sources import io, schemas


@pytest.fixture(scope="module")
def written(spark, sf_dir):
    job = pipeline.Job(spark, sf_dir, tempfile.mkdtemp(prefix="pipeline-"))
    pipeline.run(job, "dictionaries")
    pipeline.run(job, "facts")
    return job


def test_dictionaries_round_trip_through_csv(spark, sf_dir, written):
    con = duck(sf_dir)
    business_ids = io.scan_csv(spark, pipeline.dictionary_path(written, "business_ids"), schemas.BUSINESS_IDS)
    user_ids = io.scan_csv(spark, pipeline.dictionary_path(written, "user_ids"), schemas.USER_IDS)
    assert_same(business_ids, con, facts.BUSINESS_ID_DICTIONARY_SQL)
    assert_same(user_ids, con, facts.USER_ID_DICTIONARY_SQL)


def test_fact_and_ratings_files(spark, sf_dir, written):
    con = duck(sf_dir)
    assert_same(written.json(schemas.REVIEW_FACT, "review_fact"), con, facts.CITY_REVIEW_FACT_SQL)
    assert_same(written.json(schemas.RATINGS, "ratings", "all"), con, facts.RATINGS_ALL_SQL)
    assert_same(written.json(schemas.RATINGS, "ratings", "restaurants"), con, facts.RATINGS_RESTAURANTS_SQL)
    city = spark.read.schema(schemas.CITY_BUSINESSES).json(written.path("city_businesses"))
    assert_same(city, con, facts.CITY_BUSINESSES_SQL)


def test_models_refuse_to_overwrite_and_answer_requests(spark, written):
    first = pipeline.run(written, "models")
    assert first["als_train_all"]["rmse"] is not None
    with pytest.raises(FileExistsError):
        pipeline.run(written, "als_train_all")
    report = pipeline.run(written, "recommend_for_requests")["recommend_for_requests"]
    assert report["answered_requests"] > 0
    answers = spark.read.json(written.path("recommendations", "requests")).collect()
    for row in answers:
        ranks = [r["rank"] for r in row["recommendations"]]
        assert ranks == list(range(1, len(ranks) + 1))
        scores = [r["score"] for r in row["recommendations"]]
        assert scores == sorted(scores, reverse=True)


def test_graph_jobs_write_their_files(spark, sf_dir, written):
    con = duck(sf_dir)
    pipeline.run(written, "graphs")
    links = spark.read.json(written.path("graph", "links"), schema="source string, target string, stars int")
    nodes = spark.read.json(written.path("graph", "nodes"), schema="id string, `group` string, value long")
    assert_same(links, con, graph.GRAPH_LINKS_SQL)
    assert_same(nodes, con, graph.GRAPH_NODES_SQL)
    document = spark.read.json(written.path("graph", "document")).first()
    assert (len(document["nodes"]), len(document["links"])) == (nodes.count(), links.count())
    assert_same(spark.read.json(written.path("engaged", "links")).select("business_id", "user_id", "categories"), con, graph.ENGAGED_BUSINESS_GRAPH_SQL)
    assert spark.read.json(written.path("engaged", "user_nodes")).count() == len(con.execute(graph.ENGAGED_USER_NODES_SQL).fetchall())


def test_serving_jobs_write_their_tables(spark, sf_dir, written):
    con = duck(sf_dir)
    report = pipeline.run(written, "serving")
    assert_same(spark.read.parquet(written.path("serving", "fact")), con, facts.CITY_REVIEW_FACT_SQL)
    assert_same(spark.read.parquet(written.path("serving", "profiles")), con, profiles.USER_PROFILE_TABLE_SQL)
    assert_same(spark.read.parquet(written.path("serving", "feedback")), con, profiles.USER_FEEDBACK_TABLE_SQL)
    terms = {side: spark.read.parquet(written.path("serving", f"terms_{side}")).count() for side in ("good", "bad")}
    wanted = dict(con.execute(f"SELECT polarity, count(*) FROM ({text.USER_TERMS_TFIDF_SQL}) GROUP BY 1").fetchall())
    assert terms == wanted == {side: report["user_terms_tfidf"][f"terms_{side}"] for side in terms}


def test_command_line_runs_one_job(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="pipeline-cli-")
    assert pipeline.main(["business_id_dictionary", "--input", sf_dir, "--output", out]) == 0
    assert io.scan_csv(spark, f"{out}/dictionaries/version=1/business_ids", schemas.BUSINESS_IDS).count() > 0


def test_jobs_read_json_line_dumps(spark, sf_dir):
    raw = tempfile.mkdtemp(prefix="raw-json-")
    for name in ("business", "users", "review"):
        io.sink_json(spark.read.parquet(f"{sf_dir}/{name}.parquet"), f"{raw}/{name}")
    job = pipeline.Job(spark, raw, tempfile.mkdtemp(prefix="pipeline-json-"), fmt="json")
    pipeline.run(job, "dictionaries")
    pipeline.run(job, "city_review_fact")
    assert_same(job.json(schemas.REVIEW_FACT, "review_fact"), duck(sf_dir), facts.CITY_REVIEW_FACT_SQL)


def test_final_models_answer_with_reviewed_places(spark, written):
    report = pipeline.run(written, "als_final_models")["als_final_models"]
    assert report["all"]["fit_rmse"] < report["all"]["baseline_rmse"]
    with pytest.raises(FileExistsError):
        pipeline.run(written, "als_final_models")
    assert pipeline.run(written, "recommend_including_reviewed")["recommend_including_reviewed"]["answered_requests"] > 0
    answers = spark.read.json(written.path("recommendations", "requests_including_reviewed"))
    assert answers.where("exists(recommendations, r -> r.reviewed)").count() > 0


def test_dictionary_update_without_new_keys_changes_nothing(spark, sf_dir, written):
    before = pipeline.dictionary_path(written, "user_ids")
    pipeline.run(written, "id_dictionary_update")
    assert pipeline.dictionary_path(written, "user_ids") == before
    assert_same(io.scan_csv(spark, before, schemas.USER_IDS), duck(sf_dir), facts.USER_ID_DICTIONARY_SQL)


def test_updates_in_a_row_keep_every_id(spark, sf_dir):
    raw, out = tempfile.mkdtemp(prefix="raw-keys-"), tempfile.mkdtemp(prefix="pipeline-keys-")
    job = pipeline.Job(spark, raw, out)
    known: dict[str, int] = {}
    for step, (businesses, users) in enumerate([("bd", "mq"), ("abd", "mnq"), ("abcdz", "lmnopq")]):
        for name, column, keys in (("business", "business_id", businesses), ("users", "user_id", users)):
            rows = spark.createDataFrame([(k,) for k in keys], f"{column} string")
            schema = schemas.RAW_TABLES[name]
            rows.select(*[F.col(column) if f.name == column else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode("overwrite").parquet(io.table_path(raw, name))
        pipeline.run(job, "id_dictionary_update" if step else "dictionaries")
        found = {r[0]: r[1] for d in pipeline.dictionaries(job) for r in d.table.collect()}
        assert set(found) == set(businesses + users) and len(set(found.values())) == len(found)
        assert found.items() >= known.items()
        known = found
    assert known == {"b": 0, "d": 1, "m": 3, "q": 4, "a": 5, "n": 6, "c": 7, "z": 8, "l": 9, "o": 10, "p": 11}
