"""Choosing few molecules that stand for many: covers of target sets, and diverse subsets.

Both follow a fixed order of preference, as if molecules were looked at one after another.  Many
are decided at once: whoever comes first among all that compete with it is sure to be chosen.  So
each round settles a large part of what is left, wherever it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def greedy_cover(groups: DataFrame, hits: DataFrame) -> DataFrame:
    """(group, pick, member, n_new, new_items, n_covered): members picked until all of a group's items are covered.

    ``groups`` has rows (group, item) and ``hits`` rows (member, item).  The member that covers most
    items not yet covered is always picked next, ties to the smaller one.  Items that no member
    covers are left out.

    A member that comes before all others that share an open item with it is sure to be picked with
    just these items, whatever else is picked before.  So all such members are picked in one round.
    """
    # Of members with the same items only the smallest can ever be picked.
    sets = hits.distinct().groupBy("member").agg(F.array_sort(F.collect_list("item")).alias("items"))
    firsts = sets.groupBy("items").agg(F.min("member").alias("member")).select("member", F.explode("items").alias("item"))
    left = cut_lineage(groups.distinct().join(firsts, "item").select("group", "member", "item"))
    picks = None
    while not left.isEmpty():
        gain = F.count("*").over(Window.partitionBy("group", "member"))
        first = left.withColumn("place", F.struct((-gain).alias("loss"), "member")).groupBy("group", "item").agg(F.min("place").alias("place"))
        picked = first.groupBy("group", "place").agg(F.array_sort(F.collect_list("item")).alias("new_items")).where(F.size("new_items") == -F.col("place.loss"))
        picked = cut_lineage(picked.select("group", "place.member", "new_items"))
        picks = picked if picks is None else picks.unionByName(picked)
        covered = picked.select("group", F.explode("new_items").alias("item"))
        left = cut_lineage(left.join(covered, ["group", "item"], "left_anti").select("group", "member", "item"))
    if picks is None:
        picks = left.select("group", "member", F.array("item").alias("new_items"))
    in_order = Window.partitionBy("group").orderBy(F.desc("n_new"), "member")
    return picks.withColumn("n_new", F.size("new_items").cast("bigint")).select(
        "group", F.row_number().over(in_order).alias("pick"), "member", "n_new", "new_items", F.sum("n_new").over(in_order).alias("n_covered")
    )


def first_come(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, representative): nodes taken in order unless linked to one taken before.

    ``nodes`` has rows (node, place) with a sortable place of its own for each node, and ``edges`` rows (a, b)
    in both directions.  A node that is taken represents itself, and any other is represented by the first
    taken node that it is linked to.
    """
    placed = lambda side: nodes.select(F.col("node").alias(side), F.col("place").alias(f"place_{side}"))
    # Only earlier nodes matter to a node, so each link is kept once, from the later one.
    links = edges.join(placed("a"), "a").join(placed("b"), "b").where(F.col("place_b") < F.col("place_a"))
    links = cut_lineage(links.select("a", "b"))
    open_nodes, left, taken = nodes.select("node"), links, None
    while not open_nodes.isEmpty():
        new = cut_lineage(open_nodes.join(left.select(F.col("a").alias("node")), "node", "left_anti"))
        taken = new if taken is None else taken.unionByName(new)
        # What is linked to a new one is settled, and no longer stands before others.
        out = cut_lineage(left.join(new.withColumnRenamed("node", "b"), "b", "left_semi").select(F.col("a").alias("node")).distinct())
        left = left.join(out.withColumnRenamed("node", "a"), "a", "left_anti").join(out.withColumnRenamed("node", "b"), "b", "left_anti")
        left = cut_lineage(left.select("a", "b"))
        open_nodes = cut_lineage(open_nodes.join(new.unionByName(out), "node", "left_anti"))
    if taken is None:
        return nodes.select("node", F.col("node").alias("representative"))
    stand_in = links.join(taken.withColumnRenamed("node", "b"), "b").join(placed("b"), "b").groupBy("a").agg(F.min_by("b", "place_b").alias("of"))
    # No two taken nodes are linked, so a taken one has no other to stand in for it.
    return nodes.join(stand_in, nodes.node == stand_in.a, "left").select("node", F.coalesce("of", "node").alias("representative"))
