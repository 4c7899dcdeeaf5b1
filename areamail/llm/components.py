"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areamail.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b``; direction, repeats, self-links and
    links with a NULL end do not matter. Returns ``node`` and ``component`` for
    every node with a link to another node; an empty table gives an empty result.

    Each pass points every node at the smallest neighbour of its neighbour, then
    at its own smallest neighbour, until each component is a star around its
    smallest node. Passes grow with the logarithm of the longest chain. The
    smallest neighbours are stored before they are joined back, so a node with
    very many links is split over tasks like any skewed join key.
    """
    arcs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")) \
        .where("a is not null and b is not null and node != low").distinct()
    arcs, before = written(arcs, "links"), None
    while True:
        state = arcs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or state[0] == 0:
            return arcs.select("node", F.col("low").alias("component"))
        before = state
        arcs = written(_toward_own_lowest(written(_toward_lowest(arcs), "links-jumped")), "links")


def _lowest(arcs: DataFrame) -> DataFrame:
    return written(arcs.groupBy("node").agg(F.min("low").alias("lowest")), "links-lowest")


def _toward_lowest(arcs: DataFrame) -> DataFrame:
    """(node, low) becomes (node, smallest neighbour of low)."""
    lowest = _lowest(arcs).withColumnRenamed("node", "low")
    return arcs.join(lowest, "low", "left").select("node", F.coalesce("lowest", "low").alias("low")).distinct()


def _toward_own_lowest(arcs: DataFrame) -> DataFrame:
    """(node, low) becomes (low, smallest neighbour of node), and each node keeps its smallest neighbour."""
    lowest = _lowest(arcs)
    others = arcs.join(lowest, "node").where("low != lowest").select(F.col("low").alias("node"),
                                                                       F.col("lowest").alias("low"))
    return lowest.select("node", F.col("lowest").alias("low")).union(others).distinct()
