"""Put documents into shards of near equal size through fixed virtual slots.

Records are hashed by their text into thousands of virtual slots, so copies
stay together. Bytes are summed per slot, and a small table maps slots to
shards. The table has a version; rebalancing edits it, moving as few slots
as needed, and the records never need to be hashed anew. A heavy slot is
divided by a second hash of the text. If one text alone is that heavy, its
copies are divided by document id, but the pieces share a shard as long as
they fit into one.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import free_name
from reviewlens.session import child_names

SLOTS = 4096
# Parts that a heavy slot is divided into.
PARTS = 256


def record_bytes(text: Column) -> Column:
    """Stored size of a record: its UTF-8 bytes and 16 more for the rest of the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def _levels(slots: int) -> list[Column]:
    """The slot of a record at each level of division: by text, by a second hash of the text, by document id.

    Numbers of different levels never meet.
    """
    text = F.coalesce("text", F.lit(""))
    first = F.pmod(F.xxhash64(text), F.lit(slots)).cast("long")
    second = F.lit(slots) + first * PARTS + F.pmod(F.xxhash64(text, F.lit(1)), F.lit(PARTS))
    third = F.lit(slots * (1 + PARTS)) + (second - slots) * PARTS + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS))
    return [first, second, third]


def _parent(slot: int, slots: int) -> int:
    """The slot that ``slot`` was divided from."""
    level_start = slots * (1 + PARTS)
    return slots + (slot - level_start) // PARTS if slot >= level_start else (slot - slots) // PARTS


def _families(sizes: Mapping[int, int], slots: int) -> list[list[int]]:
    """The slots in groups, largest first: the pieces of one text together, every other slot alone."""
    families: dict[int, list[int]] = {}
    for slot in sorted(sizes):
        families.setdefault(_parent(slot, slots) if slot >= slots * (1 + PARTS) else slot, []).append(slot)
    return sorted(families.values(), key=lambda f: (-sum(sizes[s] for s in f), f))


def assign_slots(sizes: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None, slack: float = 0.005, slots: int = SLOTS) -> dict[int, int]:
    """A shard for each slot, with near equal bytes per shard.

    Slots of ``current`` stay where they are unless their shard holds more
    than ``slack`` over the mean; what is new or must move goes, largest
    first, to the lightest shard. Pieces of one text move together, in
    bundles of at most one shard.
    """
    mean = sum(sizes.values()) / shards
    load = [0] * shards
    placed: dict[int, int] = {}
    moving: list[tuple[int, list[int]]] = []
    for family in _families(sizes, slots):
        held, total = [], 0
        for slot in family:
            shard = (current or {}).get(slot, -1)
            if 0 <= shard < shards and load[shard] + sizes[slot] <= mean * (1 + slack):
                placed[slot] = shard
                load[shard] += sizes[slot]
                continue
            if held and total + sizes[slot] > mean:
                moving.append((total, held))
                held, total = [], 0
            held.append(slot)
            total += sizes[slot]
        if held:
            moving.append((total, held))
    heap = [(load[s], s) for s in range(shards)]
    heapq.heapify(heap)
    for size, bundle in sorted(moving, key=lambda m: (-m[0], m[1])):
        before, shard = heapq.heappop(heap)
        placed |= dict.fromkeys(bundle, shard)
        heapq.heappush(heap, (before + size, shard))
    return placed


def slot_map(docs: DataFrame, shards: int, slots: int = SLOTS, current: DataFrame | None = None) -> DataFrame:
    """``(slot, level, rows, bytes, shard)``, one row per used slot.

    A slot that holds over a quarter of a shard is divided into ``PARTS``;
    there are fewer than ``4 * shards`` such slots at each of the two levels.
    ``current`` is an earlier map to keep to as far as sizes allow.
    """
    names = ["first", "second", "third"]
    records = docs.select(*[c.alias(n) for c, n in zip(_levels(slots), names, strict=True)], record_bytes(F.col("text")).alias("bytes"))
    rows: dict[int, tuple[int, int, int]] = {}
    limit, heavy = None, []
    for level, name in enumerate(names):
        inside = records.where(F.col(names[level - 1]).isin(heavy)) if level else records
        sums = inside.groupBy(name).agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes")).collect()
        if limit is None:
            limit = sum(r["bytes"] for r in sums) / shards / 4
        heavy = [r[name] for r in sums if r["bytes"] > limit] if level < 2 else []
        divided = set(heavy)
        rows |= {r[name]: (level, r["rows"], r["bytes"]) for r in sums if r[name] not in divided}
        if not heavy:
            break
    before = {r["slot"]: r["shard"] for r in current.select("slot", "shard").collect()} if current is not None else None
    shard = assign_slots({s: b for s, (_, _, b) in rows.items()}, shards, before, slots=slots)
    return docs.sparkSession.createDataFrame(
        [(s, level, n, b, shard[s]) for s, (level, n, b) in sorted(rows.items())], "slot long, level int, rows long, bytes long, shard int"
    )


def save_slot_map(slots: DataFrame, path: str) -> int:
    """Store a map as the next version under ``path``; returns the version."""
    version = max((int(n.split("=")[1]) for n in child_names(slots.sparkSession, path) if n.startswith("version=")), default=0) + 1
    slots.coalesce(1).write.parquet(f"{path}/version={version}")
    return version


def load_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of a map."""
    return spark.read.parquet(f"{path}/version={version}")


def shard_documents(docs: DataFrame, slots: DataFrame, count: int = SLOTS) -> DataFrame:
    """``docs`` with ``placed``, a struct of ``(virtual_slot, shard)``, by a map made with ``count`` slots.

    ``docs`` has ``doc_id`` and ``text``. Null texts go with empty ones. A
    record whose slot the map lacks (added later) follows its hash.
    """
    name = free_name(docs, "placed")
    shards = slots.agg(F.max("shard")).first()[0]
    shards = 1 if shards is None else shards + 1
    lookup = slots.select("slot", "shard")
    start = count * (1 + PARTS)
    # What was divided: second-level slots with pieces in the map, and first-level slots with parts or pieces there.
    parts = slots.where("level = 2").select(F.expr(f"{count} + (slot - {start}) div {PARTS}").alias("part")).distinct()
    whole = slots.where("level = 1").select(F.col("slot").alias("part")).unionAll(parts).select(F.expr(f"(part - {count}) div {PARTS}").alias("whole")).distinct()
    first, second, third = _levels(count)
    d = docs.select(F.struct(*docs.columns).alias("_row"), first.alias("_first"), second.alias("_second"), third.alias("_third"))
    d = d.join(F.broadcast(whole), F.col("_first") == F.col("whole"), "left").join(F.broadcast(parts), F.col("_second") == F.col("part"), "left")
    slot = F.when(F.col("part").isNotNull(), F.col("_third")).when(F.col("whole").isNotNull(), F.col("_second")).otherwise(F.col("_first"))
    d = d.select("_row", slot.alias("_slot")).join(F.broadcast(lookup), F.col("_slot") == F.col("slot"), "left")
    shard = F.coalesce("shard", F.pmod("_slot", F.lit(shards)).cast("int"))
    return d.select("_row.*", F.struct(F.col("_slot").alias("virtual_slot"), shard.alias("shard")).alias(name))


def positions(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Number the records of each shard from 0 without gaps, as column ``slot``.

    ``rows`` has ``virtual_slot``, ``shard``, ``doc_id`` and ``text_crc32``.
    Each slot starts where the slots before it in its shard end, so only the
    records of one slot are sorted together.
    """
    start = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot")) - F.col("rows")
    starts = slots.select(F.col("slot").alias("virtual_slot"), start.alias("start"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return rows.join(F.broadcast(starts), "virtual_slot").withColumn("slot", (F.col("start") + within - 1).cast("long")).drop("start", "virtual_slot")
