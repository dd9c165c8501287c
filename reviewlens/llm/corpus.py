"""Named queries over the corpus tables, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import (
    decontamination,
    fill_in_middle,
    jaccard_join,
    license_scan,
    mixing,
    periodic_runs,
    personal_data,
    quality_ranking,
    repeated_passages,
    sharding,
    token_counts,
    token_files,
    vector_join,
)
from reviewlens.llm.frames import read_table, stored
from reviewlens.session import scratch_path

SHARDS = 40


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the exact spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    return found.drop("base")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), token_counts.load_vocabulary())


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    taken = F.col("mix.epochs") * F.col("mix.size") + F.col("mix.last")
    return mixing.mix_sources(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard of every document and its place there; shards have near equal bytes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    slots = stored(sharding.slot_map(docs, SHARDS), "slot-map")
    placed = sharding.shard_documents(docs, slots).select(
        "doc_id",
        sharding.record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "placed.shard",
        "placed.virtual_slot",
    )
    return sharding.positions(placed, slots).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out of the training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_ranking.train_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = quality_ranking.score_quality(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or edited."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once, as word spans of their documents."""
    return repeated_passages.repeated_passages(read_table(spark, sf_dir, "documents"))


def similar_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near-identical documents that every document belongs to."""
    return jaccard_join.similar_documents(read_table(spark, sf_dir, "documents"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return vector_join.similar_vectors(read_table(spark, sf_dir, "embeddings"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents declare."""
    return license_scan.find_licenses(read_table(spark, sf_dir, "documents"), license_scan.notices(spark))


def periodic_text(docs: DataFrame) -> DataFrame:
    """The runs of repeated words of every document, and digests of them and of the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` describe the run
    with the most periods; of equal ones the first, then the shortest period.
    """
    runs = F.col("periodic.runs")
    most = F.reduce(
        runs, F.get(runs, F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    )
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (
        periodic_runs.collapse_runs(docs.select("doc_id", "text"))
        .select("doc_id", runs.alias("runs"), most.alias("most"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"))
        .select(
            "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
        )
    )


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files they were written to."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def middle_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document was rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text, form = F.col("fim.text"), F.col("fim.form")
    return fill_in_middle.fill_in_middle(docs).select(
        "doc_id", F.col("fim.units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2(text, 256).alias("output_sha256"), F.sha2(fill_in_middle.restored_text(text, form), 256).alias("restored_sha256"),
    )
