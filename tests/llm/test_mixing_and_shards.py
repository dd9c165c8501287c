"""Source budgets, the mixed corpus, slot maps and shards."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from reviewlens.llm import mixing, sharding


def test_budgets_reshare_what_a_full_source_leaves():
    got = mixing.budgets({"a": 10, "b": 100, None: 100})
    assert got == {"a": 20.0, "b": 295 / 3, None: 590 / 3}
    assert mixing.budgets({}) == {}


def test_mix_meets_every_target_and_reruns_agree(docs, no_docs):
    rows = mixing.mix_sources(docs).select("doc_id", "text", "source", "mix.*").collect()
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").split())
        own = r["epochs"] * r["size"] + r["last"]
        assert own <= 2 * r["size"]
        taken[r["source"]] += own
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).select("doc_id", "text", "source", "mix.*").collect()))
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.take_mix(no_docs).count() == 0


def test_words_are_counted_up_to_any_line_end(spark):
    rows = [("a \u2028",), ("\u2028",), ("a\u0085",), ("a b\u2029 ",), ("\n",), ("a\n",), ("",), (None,), (" a  b\r\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "text string").select(mixing.word_count(F.col("text"))).collect()]
    assert got == [2, 1, 1, 2, 0, 1, 0, 0, 2]


def test_copies_in_a_heavy_slot_stay_together(spark):
    # Two slots only, so each is far too heavy for a shard; one text is larger than a shard.
    texts = spark.range(1200).select(F.col("id").alias("doc_id"), F.expr("CASE WHEN id < 500 THEN 'most common' WHEN id < 600 THEN 'common too' ELSE concat('text ', id % 150) END AS text"))
    slots = sharding.slot_map(texts, 5, slots=2)
    rows = sharding.shard_documents(texts, slots, count=2).select("text", "placed.shard").collect()
    homes = {}
    for r in rows:
        homes.setdefault(r["text"], set()).add(r["shard"])
    assert len(rows) == 1200 and len(homes["most common"]) <= 3
    assert all(len(s) == 1 for t, s in homes.items() if t != "most common")
    loads = Counter(r["shard"] for r in rows)
    assert max(loads.values()) <= 1.2 * min(loads.values())


def test_shards_are_even_and_copies_stay_together(spark, docs, no_docs):
    many = docs.select("doc_id", "text").unionAll(spark.range(3000).select(F.col("id") + 5000, F.concat(F.lit("text "), F.col("id") % 2500)))
    slots = sharding.slot_map(many, 4)
    rows = sharding.shard_documents(many, slots).select("doc_id", "text", "placed.*").collect()
    assert len(rows) == many.count()
    loads = Counter()
    for r in rows:
        loads[r["shard"]] += len((r["text"] or "").encode()) + 16
    assert max(loads.values()) <= 1.05 * min(loads.values())
    assert all(len({r["shard"] for r in rows if r["text"] == f"text {k}"}) == 1 for k in range(0, 50))
    assert sharding.shard_documents(no_docs, sharding.slot_map(no_docs, 4)).count() == 0


def test_a_heavy_text_is_divided_and_maps_have_versions(spark, scratch_dir):
    hot = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    slots = sharding.slot_map(hot, 8)
    loads = Counter(r["shard"] for r in sharding.shard_documents(hot, slots).select("placed.shard").collect())
    assert len(loads) == 8 and max(loads.values()) <= 1.1 * min(loads.values())
    path = f"{scratch_dir}/slots"
    assert sharding.save_slot_map(slots, path) == 1
    more = sharding.slot_map(hot, 9, current=sharding.load_slot_map(spark, path, 1))
    assert sharding.save_slot_map(more, path) == 2
    before = {r["slot"]: r["shard"] for r in slots.collect()}
    moved = sum(r["bytes"] for r in more.collect() if before.get(r["slot"]) not in (None, r["shard"]))
    assert moved <= 0.2 * sum(r["bytes"] for r in slots.collect())
