"""Mix sources to target weights by exact word budgets.

Every document gets a random but repeatable key from a hash of its id. The
corpus is range-sorted by source and key; running sums of words (sums per range first,
then within the one range where the budget ends) give the exact cut of each
source. A budget above the source's size takes the whole source once per
epoch and cuts the last one. The cuts are one row per source, so applying
them is a pass over the documents without a shuffle.

Only sources, keys and word counts are shuffled, never texts. A source that
holds most of the corpus spreads over many ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import free_name, stored

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs without white space); 0 for a null text."""
    edges = text.rlike(rf"\A({SPACE}|\z)").cast("int") + text.rlike(rf"{SPACE}\z").cast("int")
    return F.coalesce(F.size(F.split(F.when(text.isNotNull(), text), f"{SPACE}+")) - edges, F.lit(0)).cast("long")


def budgets(sizes: Mapping[str | None, int], weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``total`` times all words. No source gives more than ``most`` times its
    size; what is left over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left = total * sum(sizes.values())
    target: dict[str | None, float] = {}
    open_sources = list(order)
    while open_sources:
        share = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if share * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: share * weight[s] for s in open_sources}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_sources = [s for s in open_sources if s not in full]
    return target


def mixing_key(seed: int) -> Column:
    """The random but repeatable place of a document in its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def source_cuts(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """``(source, source_size, target, epochs, cut_key, cut_words)``, one row per source.

    A document is taken ``epochs`` times whole; in the last epoch, keys below
    ``cut_key`` are taken whole and the document at ``cut_key`` gives its
    first ``cut_words`` words. The number of sources must fit the driver.
    """
    spark = docs.sparkSession
    order = [F.col("source").asc_nulls_last(), F.col("key")]
    ordered = docs.select("source", mixing_key(seed).alias("key"), word_count(F.col("text")).alias("size")).repartitionByRange(*order)
    rows = stored(ordered.withColumn("range", F.spark_partition_id()), "mix")

    # One row per range and source: no more than partitions and sources together.
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sizes = {r["source"]: r["words"] for r in sums.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    plan = []
    for source, target in budgets(sizes, weights, total, most).items():
        size, budget = sizes[source], round(target)
        epochs = budget // size if size else 0
        plan.append((source, size, float(target), epochs, budget - epochs * size))
    goals = spark.createDataFrame(plan, "source string, source_size long, target double, epochs long, rest long")

    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    # The one range of each source in which the last epoch ends.
    placed = sums.withColumn("before", before).alias("s").join(F.broadcast(goals).alias("g"), F.expr("s.source <=> g.source AND before <= rest AND rest < before + words"))
    ends = placed.select(F.col("s.source").alias("of"), F.col("range").alias("in"), "before", "rest")
    near = rows.join(F.broadcast(ends), F.expr("source <=> of AND range = in"))
    keys = near.groupBy("source", "before", "rest", "key").agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
    at = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("key")) - F.col("words")
    cuts = (
        keys.withColumn("at", at)
        .where("at <= rest AND rest < at + words")
        .select(F.col("source").alias("of"), F.col("key").alias("cut_key"), F.expr("(rest - at) div copies").alias("cut_words"))
    )
    return goals.join(F.broadcast(cuts), F.expr("source <=> of"), "left").select("source", "source_size", "target", "epochs", "cut_key", "cut_words")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2.0, seed: int = 11) -> DataFrame:
    """``docs`` with ``mix``, a struct of ``(size, source_size, target, epochs, last)``.

    ``docs`` has ``doc_id``, ``source`` and ``text``. ``epochs`` counts the
    whole passes over the document, ``last`` the words taken in the last,
    partial pass; together they meet each source's target to the word. Null
    texts have size 0. A null source is a source of its own. Repeated rows
    have one key and share what is taken at the cut, so a rerun agrees.
    """
    cuts = source_cuts(docs, weights, total, most, seed)
    mix = free_name(docs, "mix")
    sized = docs.select(F.struct(*docs.columns).alias("d"), mixing_key(seed).alias("key"), word_count(F.col("text")).alias("size"))
    last = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.col("cut_words")).otherwise(0).cast("long")
    return sized.join(F.broadcast(cuts), F.expr("d.source <=> source")).select(
        "d.*", F.struct("size", "source_size", "target", "epochs", last.alias("last")).alias(mix)
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document repeated once per pass, its text cut in a partial last pass.

    Same columns as ``docs``. Documents of which nothing is taken are left out.
    """
    mixed = mix_sources(docs, **options)
    mix, part = mixed.columns[-1], free_name(mixed, "pass")
    whole = F.col(f"{mix}.last") >= F.col(f"{mix}.size")
    passes = F.col(f"{mix}.epochs") + F.when(F.col(f"{mix}.last") > 0, 1).otherwise(0)
    rows = mixed.where((passes > 0) & (F.col(f"{mix}.size") > 0)).withColumn(part, F.explode(F.sequence(F.lit(1).cast("long"), passes)))
    cut = (F.col(part) > F.col(f"{mix}.epochs")) & ~whole
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.greatest(F.col(f"{mix}.last"), F.lit(1)).cast("int"))
    rows = rows.withColumn("text", F.when(cut, F.array_join(words, " ")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(cut, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)
