"""Exact Jaccard similarity join of documents on word shingles, as a metric-space join.

Jaccard distance is a metric, so pivots can divide the documents into regions
that are joined on their own, as long as each region also gets the documents
near its boundary. Two kinds of pivots are used.

1. Single shingles. Every document lies in the region of its first shingle in
   a fixed order. A partner within the distance limit misses at most a quarter
   of a document's shingles, so it lies in the region of one of the first
   quarter: the document is replicated to those regions and no others. Most
   documents share hardly anything there and are finished after one look.
2. Documents. What is left forms groups of documents that share a region. A
   group too large for one task is divided by pivot documents: each document
   goes to its nearest pivot and, by the triangle inequality, to every pivot
   that is at most twice the limit further away. Regions divide again until
   they fit. A region that pivots don't divide (all its documents alike) is
   compared block by block.

Within a region only links between documents that are not yet connected are
looked for, so a group of alike documents costs a few comparisons each
instead of all pairs. Documents with equal shingle sets are joined once.

Pivot documents alone would not do: nearly all documents are at distance 1
from each other, and every region would get every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.frames import map_batches, stored, with_keys
from reviewlens.llm.repeats import combine, rows_of_key, scattered
from reviewlens.llm.words import mix, shingle_sets
from reviewlens.operators.components import component_labels

SHINGLE_WORDS = 5
# Smallest similarity of a link, in percent.
MIN_PERCENT = 75
# Shingles of a region that one task joins (8 bytes each).
REGION_SHINGLES = 2_000_000
# Shingles that a task sorts together before a shuffle.
PART_SHINGLES = 1_000_000
# Documents of a region that one task compares with its pivots.
SLICE_MEMBERS = 20_000


def least_common(size, percent: int = MIN_PERCENT):
    """Shingles that a set of ``size`` shares with any set similar enough."""
    return -(-size * percent // 100)


def _extra(size):
    """Shingles that two similar documents must share in their first regions, less one."""
    return size // 8


def _set_id(shingles: np.ndarray) -> np.uint64:
    """An id of a whole shingle set."""
    total = np.add.reduce(shingles, keepdims=True) * np.uint64(3)
    return mix(total ^ np.bitwise_xor.reduce(shingles, keepdims=True) ^ np.uint64(len(shingles)))[0]


def document_sets(docs: DataFrame, percent: int, whole: bool) -> DataFrame:
    """``(doc_id, n_shingles, set_id, shingles)`` of each document.

    ``shingles`` holds the sorted 64-bit hashes: all of them if ``whole``,
    else those of the first regions. Documents without words have no set id.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, parts = [], [], []
            for _, found in shingle_sets(batch, SHINGLE_WORDS):
                n = len(found)
                sizes.append(n)
                ids.append(int(_set_id(found).view(np.int64)) if n else None)
                keep = n if whole else n - least_common(n, percent) + 1 + _extra(n)
                parts.append(found[:keep].tobytes() if n else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(parts, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "shingles"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").transform(map_batches, build, f"doc_id {id_type}, n_shingles long, set_id long, shingles binary")


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row slices with about ``PART_SHINGLES`` shingles each, which bounds what a task holds in memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("shingles")).to_numpy(zero_copy_only=False)) // 8
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + PART_SHINGLES, side="right")))
            yield batch.slice(row, end - row)
            row = end


def _concatenated(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set ids, all shingles of a batch, and the row of each shingle."""
    parts = [np.frombuffer(s, dtype=np.uint64) for s in batch.column("shingles").to_pylist()]
    shingles = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return batch.column("set_id").to_numpy(), shingles, np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _near_enough(sets: DataFrame, percent: int) -> DataFrame:
    """Ids of sets that share enough in their first regions to have a partner at all."""

    def regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            ids, shingles, row = _concatenated(batch)
            witness, known = combine(shingles)
            shared = np.bincount(row[known & ~witness], minlength=len(ids))
            needed = 1 + _extra(least_common(batch.column("n_shingles").to_numpy(), percent))
            keys = np.concatenate([shingles[witness], scattered(ids.view(np.uint64))])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.view(np.int64)),
                    pa.array(np.concatenate([ids[row[witness]], ids])),
                    pa.array(np.concatenate([known[witness].astype(np.int32), (shared - needed).astype(np.int32)])),
                ],
                names=["key", "set_id", "found"],
            )

    rows = sets.transform(map_batches, regions, "key long, set_id long, found int").withColumn("rows", rows_of_key())
    found = F.when((F.col("found") == 0) & (F.col("rows") > 1), 1).otherwise(F.col("found"))
    return rows.groupBy("set_id").agg(F.sum(found).alias("found")).where("found >= 0").select("set_id")


def _shared_regions(sets: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: each set with the pivot member of every region that it lies in or is replicated to.

    Regions are taken in the order of how few sets share their shingle.
    Shingles of a single set come first and lead to no one, so only shared
    ones are looked at, and a set with too few of them has no partner.
    """

    def owners(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            ids, shingles, row = _concatenated(batch)
            order = np.argsort(shingles, kind="stable")
            keys, begin = np.unique(shingles[order], return_index=True)
            members = pa.ListArray.from_arrays(pa.array(np.append(begin, len(order)).astype(np.int32)), pa.array(ids[row[order]]))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), members], names=["key", "members"])

    rows = sets.transform(map_batches, owners, "key long, members array<long>")
    rows = rows.withColumn("sharing", F.sum(F.size("members")).over(Window.partitionBy("key"))).where("sharing > 1")
    rows = rows.select("key", "sharing", F.explode("members").alias("set_id")).join(sets.select("set_id", "n_shingles"), "set_id")
    place = F.row_number().over(Window.partitionBy("set_id").orderBy("sharing", "key"))
    shared = F.count("*").over(Window.partitionBy("set_id"))
    least = F.ceil(F.col("n_shingles") * percent / 100)
    near = stored(rows.withColumn("place", place).withColumn("shared", shared).where(F.col("place") <= F.col("shared") - least + 1).select("key", "set_id"), "regions")
    pivots = stored(near.groupBy("key").agg(F.min("set_id").alias("pivot"), F.count("*").alias("n")).where("n > 1").select("key", "pivot"), "pivots")
    return near.join(pivots, "key").select(F.col("set_id").alias("src"), F.col("pivot").alias("dst")).where("src != dst").distinct()


def overlap(sets: list[np.ndarray], one: np.ndarray) -> np.ndarray:
    """Number of elements that each sorted set shares with ``one``."""
    if not len(one) or not sets:
        return np.zeros(len(sets), dtype=np.int64)
    values = np.concatenate(sets)
    hit = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    ends = np.cumsum([len(s) for s in sets])
    total = np.concatenate([[0], np.cumsum(hit)])
    return total[ends] - total[ends - [len(s) for s in sets]]


def connect(ids: np.ndarray, sets: list[np.ndarray], percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which are connected by links of at least ``percent``.

    Grows one component at a time: each member is compared with the sets
    that have no component yet, all at once.
    """
    values, codes = np.unique(np.concatenate(sets), return_inverse=True) if sets else (np.zeros(0), np.zeros(0, np.int64))
    size = np.array([len(s) for s in sets])
    begin = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    mark = np.zeros(len(values), dtype=bool)
    left, flat = np.arange(len(sets)), codes
    links = []
    while len(left) > 1:
        queue = [int(left[0])]
        flat, left = flat[size[left[0]] :], left[1:]
        while queue and len(left):
            one = queue.pop()
            own = codes[begin[one] : begin[one + 1]]
            mark[own] = True
            shared = np.add.reduceat(mark[flat], np.concatenate([[0], np.cumsum(size[left])[:-1]]), dtype=np.int64)
            mark[own] = False
            near = 100 * shared >= percent * (size[one] + size[left] - shared)
            if near.any():
                found = left[near].tolist()
                links += [(int(ids[one]), int(ids[other])) for other in found]
                queue += found
                flat = flat[np.repeat(~near, size[left])]
                left = left[~near]
    return links


def _divided(regions: DataFrame, large: DataFrame, percent: int, level: int) -> DataFrame:
    """Large regions divided by about 16 pivot documents each, with the documents near each boundary.

    Each task reads the pivots of a slice of a region first and then streams
    the region's documents past them.
    """
    reach = 2 * (1 - percent / 100) + 1e-9
    chance = F.pmod(F.xxhash64("set_id", F.lit(level)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    slices = F.ceil(F.col("members") / SLICE_MEMBERS).cast("int")
    rows = regions.join(large, "region")
    pivots = rows.where(chance < 16 / F.col("members")).withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("set_id"), slices).cast("int"))
    columns = ["region", "slice", "member", "set_id", "n_shingles", "shingles"]
    both = pivots.withColumn("member", F.lit(False)).select(columns).unionByName(rows.withColumn("member", F.lit(True)).select(columns))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, names, sets = None, [], []
        for batch in batches:
            region, row = [], []
            columns = (batch.column(c).to_pylist() for c in ("region", "slice", "member", "set_id", "shingles"))
            for k, (parent, part, member, name, text) in enumerate(zip(*columns, strict=True)):
                if at != (parent, part):
                    at, names, sets = (parent, part), [], []
                own = np.frombuffer(text, dtype=np.uint64)
                if not member:
                    names.append(name)
                    sets.append(own)
                    continue
                shared = overlap(sets, own)
                distance = 1 - shared / (np.array([len(s) for s in sets]) + len(own) - shared)
                near = np.flatnonzero(distance <= distance.min() + reach) if len(sets) else []
                new = mix(np.array([parent ^ names[q] ^ level for q in near] or [parent], dtype=np.int64).view(np.uint64)).view(np.int64)
                region += new.tolist()
                row += [k] * len(new)
            taken = batch.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(region, pa.int64()), *(taken.column(c) for c in ("set_id", "n_shingles", "shingles", "region"))],
                names=["region", "set_id", "n_shingles", "shingles", "parent"],
            )

    dealt = both.repartition("region", "slice").sortWithinPartitions("region", "slice", "member", "set_id")
    return dealt.transform(map_batches, assign, "region long, set_id long, n_shingles long, shingles binary, parent long")


def _in_blocks(regions: DataFrame, sizes: DataFrame, limit: int) -> DataFrame:
    """Regions that pivots don't divide, as blocks such that any two documents meet in one."""
    blocks = F.greatest(F.lit(1), F.ceil(F.col("total") * 2 / limit)).cast("int")
    rows = regions.join(sizes, "region").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "set_id", "n_shingles", "shingles")


def _links(regions: DataFrame, percent: int, limit: int) -> DataFrame:
    """``(src, dst)`` links within regions, enough to connect all that is connected."""

    def join(region: pd.DataFrame) -> pd.DataFrame:
        region = region.sort_values("set_id").drop_duplicates("set_id")
        sets = [np.frombuffer(s, dtype=np.uint64) for s in region["shingles"]]
        return pd.DataFrame(connect(region["set_id"].to_numpy(), sets, percent), columns=["src", "dst"]).astype("int64")

    found = []
    level = 0
    while True:
        sizes = stored(regions.groupBy("region").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("members")), "region-sizes")
        large = sizes.where((F.col("total") > limit) & (F.col("members") > 2))
        small = with_keys(regions, sizes.where((F.col("total") <= limit) | (F.col("members") == 2)), "region")
        found.append(small.groupBy("region").applyInPandas(join, "src long, dst long"))
        if large.isEmpty():
            break
        parts = stored(_divided(regions, large, percent, level), "regions")
        # A region with a part nearly as large as itself is not divided by pivots.
        inner = parts.groupBy("parent", "region").agg(F.count("*").alias("n")).groupBy("parent").agg(F.max("n").alias("n"))
        stuck = large.join(inner.withColumnRenamed("parent", "region"), "region").where(F.col("n") > 0.7 * F.col("members")).select("region", "total")
        stuck = stored(stuck, "undivided")
        found.append(_in_blocks(regions, stuck, limit).groupBy("region").applyInPandas(join, "src long, dst long"))
        regions = parts.join(stuck.select(F.col("region").alias("parent")), "parent", "left_anti").drop("parent")
        level += 1
    return reduce(DataFrame.unionAll, found)


def similar_documents(docs: DataFrame, percent: int = MIN_PERCENT, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when they share at least ``percent`` of the union of their
    distinct five-word shingles. ``component_id`` is the smallest id that a
    document reaches by links, itself included. A text of fewer words is one
    shingle; a null text or one without words has none and no links. A row
    without an id has no component. Rows that repeat an id are one document
    with the links of all its texts.
    """
    sets = stored(document_sets(docs, percent, whole=False), "first-regions")
    named = sets.where(F.col("doc_id").isNotNull() & F.col("set_id").isNotNull())
    # Copies are left out by their ids, so the shingles themselves need no shuffle.
    pairs = named.select("doc_id", "set_id")
    firsts = pairs.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(pairs.join(firsts, "set_id").where("doc_id != first").select(F.xxhash64("doc_id", "set_id").alias("row")), "copies")
    distinct = with_keys(named.withColumn("row", F.xxhash64("doc_id", "set_id")), copies, "row", "left_anti")
    near = stored(_near_enough(distinct, percent), "near")
    members = with_keys(named.select("doc_id", "set_id"), near, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    chosen = with_keys(docs.select("doc_id", "text"), members, "doc_id")
    whole = stored(document_sets(chosen, percent, whole=True).where("set_id IS NOT NULL").drop("doc_id"), "whole-sets")
    if not whole.groupBy("set_id").count().where("count > 1").isEmpty():  # repeated rows
        whole = whole.dropDuplicates(["set_id"])

    groups = component_labels(_shared_regions(whole, percent)).toDF("set_id", "region")
    regions = stored(whole.join(groups, "set_id").select("region", "set_id", "n_shingles", "shingles"), "regions")
    linked = component_labels(_links(regions, percent, region_shingles)).toDF("set_id", "linked")

    # A document belongs to the group of its set; equal sets are one group.
    owners = named.select("doc_id", "set_id").join(linked, "set_id", "left").select("doc_id", F.coalesce("linked", "set_id").alias("group"))
    owners = stored(owners.distinct(), "owners")
    first = owners.groupBy("group").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    several = owners.join(first, "group")
    repeated_ids = several.groupBy("doc_id").agg(F.min("first").alias("first"), F.max("first").alias("last"))
    if repeated_ids.where("first != last").isEmpty():
        component = repeated_ids.select("doc_id", F.col("first").alias("component_id"))
    else:  # an id with several texts joins their groups
        component = component_labels(several.select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))).toDF("doc_id", "component_id")
    rows = sets.select("doc_id", "n_shingles")
    return rows.join(component, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of similar ones: the smallest id.

    Rows that repeat an id are one document, of which one row stays. Rows
    without an id and texts without words all stay.
    """
    found = similar_documents(docs, percent).where("component_id != doc_id").select("doc_id")
    kept = with_keys(docs, stored(found, "similar"), "doc_id", "left_anti")
    again = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return kept
    return with_keys(kept, again, "doc_id", "left_anti").unionByName(with_keys(kept, again, "doc_id").dropDuplicates(["doc_id"]))
