"""Communities of a graph: groups with more links inside than chance would give (modularity).

Every node starts as a community of its own and moves, round by round, to the
neighbouring community that raises modularity most. All nodes decide at the
same time, so each round draws anew which communities may lose members and
which may gain them; no two nodes ever swap places. When moves bring no more,
each community becomes one node of a smaller graph, whose nodes move in turn.
Then the single nodes move once more from where they ended up, which mends
early mistakes, until a whole pass brings nothing.

Weights are whole numbers and ties go to the smaller id, so the same graph
gives the same communities. Each round is written to the shared scratch
folder; a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.joins import join_dimension
from reviewlens.session import written

# Gain in modularity below which moving stops, and the rounds that it is looked for in.
MIN_GAIN = 0.003
PATIENCE = 4


def _may_gain(community: str, draw: int) -> Column:
    """Whether a community takes members in this round; all others may lose some."""
    return F.xxhash64(F.lit(draw), F.col(community)) % 2 == 0


def _round(links: DataFrame, nodes: DataFrame, size: int, total: int, draw: int) -> DataFrame:
    """``nodes`` with ``inside``, the weight of their links within their community, and ``next``, where they go."""
    weights = nodes.groupBy("community").agg(F.sum("degree").alias("weight"))
    nodes = join_dimension(nodes, weights.withColumnRenamed("weight", "own_weight"), "community", size)
    near = join_dimension(links, nodes.select(F.col("node").alias("other"), "community"), "other", size)
    near = near.groupBy("node", "community").agg(F.sum("links").alias("shared"))
    near = join_dimension(near, nodes.select("node", "degree", F.col("community").alias("own")), "node", size)
    near = join_dimension(near, weights, "community", size)
    other = F.col("community") != F.col("own")
    gain = F.col("shared") - F.col("degree") * F.col("weight") / total
    best = near.groupBy("node").agg(
        F.max(F.when(other & _may_gain("community", draw), F.struct(gain.alias("gain"), (-F.col("community")).alias("to")))).alias("best"),
        F.sum(F.when(~other, F.col("shared"))).alias("shared"),
    )
    shared = F.coalesce("shared", F.lit(0))
    stay = shared - F.col("degree") * (F.col("own_weight") - F.col("degree")) / total
    moves = ~_may_gain("community", draw) & (F.col("best.gain") > stay + 1e-9)
    return nodes.join(best, "node", "left").select(
        "node", "degree", "loops", "community",
        (shared + F.col("loops")).alias("inside"),
        F.when(moves, -F.col("best.to")).otherwise(F.col("community")).alias("next"),
    )


def _modularity(nodes: DataFrame, total: int) -> float:
    weight = F.col("weight").cast("decimal(19,0)")
    sums = nodes.groupBy("community").agg(F.sum("degree").alias("weight"), F.sum("inside").alias("inside"))
    inside, squares = sums.agg(F.sum("inside"), F.sum(weight * weight)).first()
    return inside / total - int(squares) / total**2


def _settle(links: DataFrame, nodes: DataFrame, total: int, draw: int) -> tuple[float, DataFrame, int]:
    """Move nodes until it brings no more: the best modularity, its ``(node, community)`` and the next draw."""
    size, seen, best = nodes.count(), [], None
    while len(seen) <= PATIENCE or seen[-1] - seen[-1 - PATIENCE] >= MIN_GAIN:
        step = written(_round(links, nodes, size, total, draw), "community-round")
        seen.append(_modularity(step, total))
        if best is None or seen[-1] > best[0]:
            best = (seen[-1], step.select("node", "community"))
        nodes = step.select("node", "degree", "loops", F.col("next").alias("community"))
        draw += 1
    return *best, draw


def _merged(links: DataFrame, nodes: DataFrame, labels: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """The graph whose nodes are the communities of ``labels``."""
    ends = join_dimension(links, labels, "node", size).drop("node").withColumnRenamed("community", "node")
    ends = join_dimension(ends, labels.toDF("other", "to"), "other", size)
    between = written(ends.groupBy("node", F.col("to").alias("other")).agg(F.sum("links").alias("links")), "community-links")
    loops = between.where("node = other").select("node", F.col("links").alias("within"))
    merged = nodes.drop("community").join(labels, "node").groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree"), F.sum("loops").alias("loops"))
    merged = merged.join(loops, "node", "left").select("node", "degree", (F.col("loops") + F.coalesce("within", F.lit(0))).alias("loops"), F.col("node").alias("community"))
    return between.where("node <> other"), written(merged, "community-nodes")


def communities(edges: DataFrame) -> DataFrame:
    """``(node, community, size)`` for every node of ``edges`` (``src``, ``dst``, whole numbers).

    ``community`` is the smallest node of its community. Direction doesn't
    matter; repeated edges count once, self loops and edges with a null end
    not at all. Nodes that no path connects never share a community.
    """
    ends = edges.where("src <> dst").select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    links = written(ends.select(F.col("e.src").cast("bigint").alias("node"), F.col("e.dst").cast("bigint").alias("other"), F.lit(1).alias("links")).distinct(), "community-links")
    total = links.count()
    nodes = written(links.groupBy("node").agg(F.count("*").alias("degree")).select("node", "degree", F.lit(0).cast("bigint").alias("loops"), F.col("node").alias("community")), "community-nodes")
    size, labels, found, draw = nodes.count(), nodes.select("node", "community"), -1.0, 0
    while total:
        start = found
        found, labels, draw = _settle(links, nodes.drop("community").join(labels, "node"), total, draw)
        gained = True
        while gained:
            small_links, small_nodes = _merged(links, nodes, labels, size)
            higher, moved, draw = _settle(small_links, small_nodes, total, draw)
            gained = higher - found >= MIN_GAIN
            if higher > found:
                found = higher
                labels = written(join_dimension(labels, moved.toDF("community", "to"), "community", size).select("node", F.col("to").alias("community")), "communities")
        if found - start < MIN_GAIN:
            break
    named = labels.groupBy("community").agg(F.min("node").alias("first"), F.count("*").alias("size"))
    return join_dimension(labels, named, "community", size).select("node", F.col("first").alias("community"), "size")
