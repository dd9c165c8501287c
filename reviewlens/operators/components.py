"""Connected components of large graphs by repeated contraction.

In each round every node joins the neighbour that comes first in a random
order, drawn anew per round, and the edges are rewritten to the joined nodes.
A constant share of the nodes disappears each time, so the rounds grow with
the logarithm of the graph, whatever its shape, and later rounds are small.
Each round's result is written to the shared scratch folder, so no plan grows
with the number of rounds and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import written


def _first(node: str, salt: int):
    """A node with its place in the round's random order."""
    return F.struct(F.xxhash64(F.lit(salt), F.col(node)).alias("place"), F.col(node).alias("node"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``src``, ``dst``).

    ``component`` is the smallest node id of the component. Self loops,
    repeated edges and edges with a null end are ignored; a node that has no
    others is left out.
    """
    current = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).where(
        edges["src"].isNotNull() & edges["dst"].isNotNull() & (edges["src"] != edges["dst"])
    )
    current = written(current.distinct(), "edges")
    parents: list[DataFrame] = []
    while not parents or not current.isEmpty():
        salt = len(parents)
        both = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.min(_first("dst", salt)).alias("other"))
        parent = written(nearest.select(F.col("src").alias("node"), F.least("other", _first("src", salt))["node"].alias("root")), "parents")
        parents.append(parent)
        moved = current.join(parent.toDF("src", "a"), "src").join(parent.toDF("dst", "b"), "dst").where("a != b")
        current = written(moved.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "edges")
    labels = parents.pop()
    while parents:
        labels = parents.pop().join(labels.toDF("root", "final"), "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    labels = written(labels, "labels")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component, size)`` where component is the smallest node id of the component.

    ``nodes`` has one column ``node`` (comparable ids); ``edges`` has ``src``
    and ``dst``. Self loops and repeated edges are ignored; nodes without edges
    form components of their own.
    """
    labels = component_labels(edges)
    labelled = written(
        nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "components"
    )
    sizes = labelled.groupBy("component").agg(F.count("*").alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")
