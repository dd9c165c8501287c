"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix and shard documents.

``run`` applies the stages in order to the ``documents`` table of a folder.
Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontamination, jaccard_join, mixing, quality_ranking, sharding
from reviewlens.llm.frames import free_name, read_table, stored

SHARDS = 40


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    model = quality_ranking.train_quality(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "score")
    return quality_ranking.score_quality(docs, model, into=score).where(F.col(score) >= 0.5).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-identical ones."""
    return jaccard_join.one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut each source to its share of the mix."""
    return mixing.take_mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard, in a struct with its virtual slot."""
    return sharding.shard_documents(docs, stored(sharding.slot_map(docs, SHARDS), "slot-map"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The finished corpus: every document of the mix with its shard."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
