"""The molecule–target measurement graph: connected components and PageRank.

The graph is bipartite: one node per molecule, one per target, an edge where at least one
activity row holds both.  Components are found on the targets alone.  For PageRank, molecules
with the same set of targets have the same rank, so they become one weighted node before the
iteration starts.  Iteration state is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components


def measurement_edges(activities: DataFrame) -> DataFrame:
    """Distinct (molecule, target) pairs of activity rows with a molecule id."""
    return (
        activities.where(F.col("molecule_chembl_id").isNotNull())
        .select(F.col("molecule_chembl_id").alias("m"), F.col("target_chembl_id").alias("t"))
        .distinct()
    )


def target_labels(edges: DataFrame) -> DataFrame:
    """(t, label): the smallest target id of each target's component.

    Each target is linked to the smallest target of each of its molecules, which joins the same
    targets as the molecules do with one link per edge at most.
    """
    smallest = F.min("t").over(Window.partitionBy("m"))
    links = edges.select("t", smallest.alias("low")).where(F.col("t") != F.col("low")).distinct()
    found = connected_components(links)
    targets = edges.select("t").distinct()
    return targets.join(found, targets.t == found.node, "left").select("t", F.coalesce("component", "t").alias("label"))


def components(edges: DataFrame) -> DataFrame:
    """(node_kind, node_id, component): every node with the smallest target id of its component."""
    labels = cut_lineage(target_labels(edges))
    lows = edges.groupBy("m").agg(F.min("t").alias("t"))
    targets = labels.select(F.lit("target").alias("node_kind"), F.col("t").alias("node_id"), F.col("label").alias("component"))
    molecules = lows.join(labels, "t").select(F.lit("molecule").alias("node_kind"), F.col("m").alias("node_id"), F.col("label").alias("component"))
    return targets.unionByName(molecules)


def with_component_size(nodes: DataFrame) -> DataFrame:
    """Add the number of nodes (both kinds) in each node's component."""
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select("node_kind", "node_id", "component", "component_size")


def molecule_classes(edges: DataFrame) -> DataFrame:
    """(m, t, deg_m, w): the edges of one molecule per distinct target set, with the set's molecules ``w``.

    Target sets are told apart by their size and two 64-bit hashes.
    """
    sets = edges.groupBy("m").agg(
        F.count(F.lit(1)).alias("deg_m"), F.bit_xor(F.xxhash64("t")).alias("h1"), F.bit_xor(F.xxhash64("t", F.lit(1))).alias("h2")
    )
    classes = sets.groupBy("deg_m", "h1", "h2").agg(F.min("m").alias("m"), F.count(F.lit(1)).alias("w"))
    return edges.join(classes.select("m", "deg_m", "w"), "m")


def _side_balanced_start(e: DataFrame, deg_t: DataFrame, n: int, damping: float) -> DataFrame:
    """Initial target ranks holding each component's exact share of rank on its target side.

    At the fixed point a component c with T_c targets and M_c molecules holds |c|/N of the
    rank, split so that R_T − R_M = (1 − d)(T_c − M_c) / (N(1 + d)).  Starting from those side
    totals (spread evenly over the component's targets) leaves nothing in the slowest modes
    of a bipartite graph — the alternation between the two sides — so the power iteration
    converges at the rate of the remaining spectrum.
    """
    labels = cut_lineage(target_labels(e.select("m", "t")))
    t_count = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tc"))
    classes = e.groupBy("m", "w").agg(F.min("t").alias("t"))
    m_count = classes.join(labels, "t").groupBy("label").agg(F.sum("w").alias("mc"))
    sizes = t_count.join(m_count, "label", "left").fillna(0, ["mc"])
    size = F.col("tc") + F.col("mc")
    side_t = (size / F.lit(float(n)) + F.lit((1.0 - damping) / (n * (1.0 + damping))) * (F.col("tc") - F.col("mc"))) / 2.0
    per_target = sizes.select("label", (side_t / F.col("tc")).alias("rank"))
    return cut_lineage(deg_t.join(labels, "t").join(per_target, "label").select("t", "deg_t", "rank"))


def pagerank(
    edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-8, steps_per_check: int = 10, balanced_start: bool = True
) -> DataFrame:
    """PageRank of the target nodes of the undirected bipartite graph; ranks of all nodes sum to 1.

    r(v) = (1 − d)/N + d · Σ r(u)/deg(u) over neighbours u.  A full step maps target ranks to
    the rank of each class of molecules and back, where a class counts as often as it has
    molecules.  With ``balanced_start`` the iteration starts from each component's exact side
    totals (see :func:`_side_balanced_start`), else from 1/N.  The loop stops when no target
    rank moves by more than ``rel_tol`` of itself over ``steps_per_check`` steps; a full step
    contracts the error by at least d², so the remaining error is of the same order.  Returns
    (target_chembl_id, rank, degree).
    """
    e = cut_lineage(molecule_classes(edges))
    # Every step shuffles the edges, so they hold numbers instead of ids.
    targets = cut_lineage(e.groupBy("t").agg(F.sum("w").alias("deg_t")).withColumn("number", F.monotonically_increasing_id()))
    classes = cut_lineage(e.select("m").distinct().withColumn("class", F.monotonically_increasing_id()))
    numbered = e.join(targets.select("t", "number"), "t").join(classes, "m")
    e = cut_lineage(numbered.select(F.col("class").alias("m"), F.col("number").alias("t"), F.col("deg_m").cast("int"), "w"))
    deg_t = targets.select(F.col("number").alias("t"), "deg_t")
    molecules = e.agg(F.sum(F.col("w") / F.col("deg_m"))).first()[0] or 0
    n = max(1, round(molecules) + deg_t.count())
    base = (1.0 - damping) / n
    if balanced_start:
        ranks = _side_balanced_start(e, deg_t, n, damping)
    else:
        ranks = cut_lineage(deg_t.withColumn("rank", F.lit(1.0 / n)))
    while True:
        current = ranks
        for _ in range(steps_per_check):
            share_t = current.select("t", "deg_t", (F.col("rank") / F.col("deg_t")).alias("share"))
            of_class = F.lit(base) + F.lit(damping) * F.sum("share").over(Window.partitionBy("m"))
            back = e.join(share_t, "t").select("t", "deg_t", (F.col("w") * of_class / F.col("deg_m")).alias("share"))
            current = back.groupBy("t", "deg_t").agg((F.lit(base) + F.lit(damping) * F.sum("share")).alias("rank"))
        current = cut_lineage(current)
        change = F.abs(F.col("n.rank") - F.col("o.rank")) / F.col("n.rank")
        moved = current.alias("n").join(ranks.alias("o"), "t").agg(F.max(change)).first()[0]
        ranks = current
        if moved is None or moved <= rel_tol:
            break
    named = ranks.withColumnRenamed("t", "number").drop("deg_t").join(targets, "number")
    return named.select(F.col("t").alias("target_chembl_id"), "rank", F.col("deg_t").cast("bigint").alias("degree"))
