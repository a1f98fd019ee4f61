"""Connected components by alternating star contraction.

Each round links every node to smaller nodes only, first through its larger and then through
its smaller neighbours, so a chain of n nodes shrinks in about log(n) rounds rather than n.
Groups are reduced with partial aggregates and joined on keys that adaptive execution can
split, so one node or component may hold most of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bioevidence.session import cut_lineage


def _fingerprint(edges: DataFrame):
    """Row count and an order-free hash of a set of edges."""
    h = F.xxhash64("node", "low")
    return edges.agg(F.count("*"), F.sum(F.shiftright(h, 20)), F.bit_xor(h)).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; a component is named by its smallest node.

    ``edges`` has two columns of one orderable type.  Direction, repeats, loops and rows with a
    null end don't matter; a node that only has loops is not returned.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    links = cut_lineage(links)
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.filter("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("m").alias("low"))
        # An edge to the node's own smallest neighbour is kept for nodes without larger ones.
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(least, "node").filter("low != m").select(F.col("low").alias("node"), F.col("m").alias("low"))
        links = cut_lineage(small.unionByName(least.withColumnRenamed("m", "low")).distinct())
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node"), "low").distinct()
    return links.unionByName(roots).select("node", F.col("low").alias("component"))
