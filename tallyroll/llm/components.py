"""Connected components of an undirected graph given as a table of links.

Alternating star contraction: each round links every node's larger neighbours
to its least neighbour, then every node's smaller neighbours to the least of
them, until each component is one star around its least node. A round is two
grouped minima and two joins, the number of rounds grows with the logarithm of
the graph, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.storage import checkpointed


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a sum over their hashes; equal for equal sets of edges."""
    mixed = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def _linked_to_least(links: DataFrame, keep_nodes: bool) -> DataFrame:
    """Link what each node is linked to with the least of it, or the node itself if that is less.

    ``keep_nodes`` links the node to its least neighbour too; else only larger
    neighbours are linked. The minima are stored before the join, so that both of
    its sides come straight from a shuffle, and Spark can split the node in the
    middle of a large star.
    """
    least = checkpointed(links.groupBy("node").agg(F.min("root").alias("least")))
    joined = links.join(least, "node")
    if keep_nodes:
        moved = joined.filter("root > least").select(F.col("root").alias("node"),
                                                     F.col("least").alias("root"))
        return checkpointed(moved.union(least).distinct())
    return checkpointed(joined.filter("root > node").select(
        F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node in ``links`` except the roots themselves.

    ``root`` is the least node that ``node`` can reach. Links with a null end
    and links from a node to itself say nothing and are ignored.
    """
    edges = checkpointed(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"),
                     (F.col(left) != F.col(right)).alias("proper"))
        .filter("proper").select("node", "root").distinct())
    state = _state(edges)
    while state[0]:
        large = _linked_to_least(edges.union(edges.select("root", "node")), keep_nodes=False)
        edges = _linked_to_least(large, keep_nodes=True)
        before, state = state, _state(edges)
        if state == before:
            break
    return edges
