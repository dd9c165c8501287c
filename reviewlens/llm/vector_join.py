"""Exact range join of embedding vectors in metric space.

Vectors are scaled to length one, where a cosine limit is a limit on the
straight distance. Pivot vectors divide each label into cells: a vector lives
in the cell of its nearest pivot and visits every other cell that may hold a
partner. By the triangle inequality a cell can be left out when its pivot is
further from the vector than the nearest one by over twice the limit, or
further than the cell's radius plus the limit. All partners of a vector come
to its home cell, so cells are joined independently.

A cell is read as a stream, its residents first: memory holds one bounded
block of residents and one batch of visitors, however many there are. Equal
vectors are joined once and counted by their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.frames import map_batches, stored
from reviewlens.operators.components import component_labels

MIN_COSINE = 0.93
# Residents of a cell that are held in memory together.
BLOCK_VECTORS = 2048
# Most pivots, over all labels; they are shipped to every task.
MAX_PIVOTS = 20_000


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as double precision vectors of length one."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _usable(vector: str):
    """Vectors that can link: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda v: v != 0)


def _cells(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Each vector in its home cell and in the cells it visits."""
    spark = vectors.sparkSession
    sizes = vectors.groupBy("part").agg(F.count("*").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    # About one pivot for every block of residents.
    share = min(1.0 / BLOCK_VECTORS, MAX_PIVOTS / max(1, total))
    place = F.pmod(F.xxhash64("vector", F.lit(5)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rows = vectors.where(place < share).select("part", "vector").orderBy(place).limit(2 * MAX_PIVOTS).collect()
    pivots: dict[int, np.ndarray] = {}
    for part in {r["part"] for r in rows}:
        own = sorted(list(r["vector"]) for r in rows if r["part"] == part)
        pivots[part] = _unit(pa.array(own, pa.list_(pa.float64())))
    limit = np.sqrt(2 - 2 * min_cosine) + 1e-9

    def nearest(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        parts = batch.column("part").to_numpy()
        for part in np.unique(parts):
            rows = np.flatnonzero(parts == part)
            units = _unit(batch.column("vector").take(pa.array(rows)))
            around = pivots.get(part, units[:0])
            distance = np.sqrt(np.maximum(0, 2 - 2 * units @ around.T)) if len(around) else np.zeros((len(rows), 1))
            yield part, rows, distance, distance.argmin(axis=1)

    def radii(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, distance, home in nearest(batch):
                size = np.zeros(distance.shape[1])
                np.maximum.at(size, home, distance.min(axis=1))
                yield pa.RecordBatch.from_pydict({"part": np.full(len(size), part), "cell": np.arange(len(size)), "radius": size, "n": np.bincount(home, minlength=len(size))})

    found = vectors.transform(map_batches, radii, "part long, cell long, radius double, n long").groupBy("part", "cell").agg(F.max("radius").alias("radius"), F.sum("n").alias("n"))
    reach, blocks = {}, {}
    for r in found.orderBy("part", "cell").collect():
        reach.setdefault(r["part"], []).append(r["radius"])
        blocks.setdefault(r["part"], []).append(-(-r["n"] // BLOCK_VECTORS))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("node").to_numpy()
            for part, rows, distance, home in nearest(batch):
                near = (distance <= distance.min(axis=1, keepdims=True) + 2 * limit) & (distance <= np.array(reach[part]) + limit)
                near[np.arange(len(rows)), home] = True
                row, cell = np.nonzero(near)
                count = np.maximum(1, np.array(blocks[part]))[cell]
                block = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, cell, count = np.repeat(row, count), np.repeat(cell, count), np.repeat(count, count)
                visits = (cell != home[row]) | (block != ids[rows[row]] % count)
                taken = batch.take(pa.array(rows[row]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), part)), pa.array(cell), pa.array(block), pa.array(visits), *(taken.column(c) for c in ("node", "copies", "vector"))],
                    names=["part", "cell", "block", "visits", "node", "copies", "vector"],
                )

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.transform(map_batches, assign, f"part long, cell long, block long, visits boolean, node long, copies long, vector {kind}")


def _links(nodes, counts, others) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (nodes, counts, others)], names=["node", "links", "other"])


class _Cell:
    """The residents of one block of a cell, their link counts and their components so far."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.root: np.ndarray | None = None

    def settle(self, min_cosine: float) -> pa.RecordBatch:
        """Join the residents with each other; returns edges that connect each component."""
        self.ids, self.copies, self.units = (np.concatenate(c) for c in zip(*self.parts, strict=True))
        near = self.units @ self.units.T >= min_cosine
        np.fill_diagonal(near, False)
        self.links = near @ self.copies + self.copies - 1
        self.root = np.full(len(self.ids), -1)
        for first in range(len(self.ids)):
            if self.root[first] < 0:
                self.root[first], queue = first, [first]
                while queue:
                    new = np.flatnonzero(near[queue.pop()] & (self.root < 0))
                    self.root[new] = first
                    queue += new.tolist()
        other = self.root != np.arange(len(self.root))
        return _links(self.ids[other], np.zeros(other.sum()), self.ids[self.root[other]])

    def visit(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray, min_cosine: float) -> pa.RecordBatch:
        """Count visitors as partners; returns one edge from a visitor to each component it touches."""
        near = units @ self.units.T >= min_cosine
        self.links += copies @ near
        nodes, others = [], []
        for k in np.flatnonzero(near.any(axis=1)):
            roots = np.unique(self.root[near[k]])
            nodes += [ids[k]] * len(roots)
            others += self.ids[roots].tolist()
            if len(roots) > 1:
                self.root[np.isin(self.root, roots)] = roots[0]
        return _links(nodes, [0] * len(nodes), others)


def _join_cells(batches: Iterable[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Links of the residents of each cell, from rows sorted by cell with residents first.

    A row with ``node`` equal to ``other`` has the node's number of links; the
    other rows are edges.
    """
    cell, at = _Cell(), None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("part", "cell", "block", "visits")], axis=1)
        cuts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1), [True]])) if len(keys) else np.zeros(1, int)
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            rows, (*key, visits) = batch.slice(begin, end - begin), keys[begin].tolist()
            if key != at:
                if cell.parts:
                    if cell.root is None:
                        yield cell.settle(min_cosine)
                    yield _links(cell.ids, cell.links, cell.ids)
                cell, at = _Cell(), key
            new = rows.column("node").to_numpy(), rows.column("copies").to_numpy(), _unit(rows.column("vector"))
            if not visits:
                cell.parts.append(new)
            elif cell.parts:
                if cell.root is None:
                    yield cell.settle(min_cosine)
                yield cell.visit(*new, min_cosine)
    if cell.parts:
        if cell.root is None:
            yield cell.settle(min_cosine)
        yield _links(cell.ids, cell.links, cell.ids)


def similar_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, label, embedding)``.

    Vectors with one label link when their cosine, in double precision, is at
    least ``min_cosine``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, itself included,
    and ``kept`` marks the vector that has it. Rows with a null label or id,
    and vectors that are null, zero or hold a null or non-finite component,
    link with nothing, nor do vectors of different lengths.
    """
    rows = vectors.select("vec_id", "label", "embedding").withColumn("usable", _usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    named = rows.select("vec_id", "usable", F.xxhash64("label", F.size("embedding")).alias("part"), F.when(F.col("usable"), F.xxhash64("label", "embedding")).alias("node"))
    distinct = rows.where("usable").groupBy(
        F.xxhash64("label", F.size("embedding")).alias("part"), F.xxhash64("label", "embedding").alias("node"), F.col("embedding").alias("vector")
    ).agg(F.count("*").alias("copies"))
    cells = _cells(stored(distinct, "vectors"), min_cosine)
    sorted_cells = cells.repartition("part", "cell", "block").sortWithinPartitions("part", "cell", "block", "visits")
    found = stored(sorted_cells.transform(map_batches, lambda batches: _join_cells(batches, min_cosine), "node long, links long, other long"), "vector-links")
    counts = found.where("node = other").groupBy("node").agg(F.sum("links").alias("n_links"))
    groups = component_labels(found.where("node != other").toDF("src", "links", "dst")).toDF("node", "group")
    owners = named.where("usable").join(counts, "node").join(groups, "node", "left").select("vec_id", "n_links", F.coalesce("group", "node").alias("group"))
    owners = stored(owners, "vector-groups")
    smallest = owners.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    linked = owners.join(smallest, "group").select("vec_id", "n_links", "component_id")
    alone = named.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
