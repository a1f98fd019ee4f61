"""One potency per molecule from assays that read systematically high or low.

Within a target, a value is taken as the molecule's potency plus the assay's shift.  Potencies and
shifts minimise the squared errors plus the squared shifts.  For given shifts the best potency is a
plain mean, which leaves one linear equation per assay.  Conjugate gradients solve the equations of
each target, with a step length of its own.  All targets take their steps together, and those that
are solved drop out.  Each step joins and groups the values of molecules that several assays tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

TARGET, MOLECULE = "target_chembl_id", "molecule_chembl_id"
# Pairs of numbers for so many assays take less than what Spark broadcasts on its own.
SMALL = 500_000


def assay_shifts(values: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """(target_chembl_id, assay, shift) of every assay that shares a molecule with another one of its target.

    ``values`` is (target_chembl_id, molecule_chembl_id, assay, value), one row per key.  Shifts are
    within ``tolerance`` of the exact ones; those of assays left out are 0.
    """
    tested = values.groupBy(TARGET, MOLECULE).agg(F.count("*").alias("assays"), F.avg("value").alias("mean")).where("assays > 1")
    tested = cut_lineage(tested.withColumn("molecule", F.monotonically_increasing_id()))
    shared = values.join(tested, [TARGET, MOLECULE])
    sums = shared.groupBy(TARGET, "assay").agg(
        F.count("*").alias("n"), F.sum(F.col("value") - F.col("mean")).alias("rest"), (1 + F.sum(1 - 1 / F.col("assays"))).alias("scale")
    )
    assays = cut_lineage(sums.withColumn("node", F.monotonically_increasing_id()))
    links = cut_lineage(shared.join(assays.select(TARGET, "assay", "node"), [TARGET, "assay"]).select("molecule", "node"))
    state = assays.select(TARGET, "node", "n", "scale", F.lit(0.0).alias("shift"), "rest", (F.col("rest") / F.col("scale")).alias("way"))
    total = lambda term: F.sum(term).over(Window.partitionBy(TARGET))
    n_open = n_linked = assays.count()
    solved = assays.select("node", F.lit(0.0).alias("shift")).limit(0)
    while n_open:
        ways = state.select("node", "way")
        met = links.join(F.broadcast(ways) if n_open <= SMALL else ways, "node")
        pulled = met.select("node", F.avg("way").over(Window.partitionBy("molecule")).alias("mean")).groupBy("node").agg(F.sum("mean").alias("pull"))
        moved = state.join(pulled, "node").withColumn("change", (1 + F.col("n")) * F.col("way") - F.col("pull"))
        moved = moved.withColumns({"size": total(F.col("rest") * F.col("rest") / F.col("scale")), "curve": total(F.col("way") * F.col("change"))})
        moved = moved.withColumn("step", F.coalesce(F.try_divide("size", "curve"), F.lit(0.0)))
        moved = moved.withColumns({"shift": F.col("shift") + F.col("step") * F.col("way"), "rest": F.col("rest") - F.col("step") * F.col("change")})
        moved = moved.withColumns({"error": total(F.col("rest") * F.col("rest")), "left": total(F.col("rest") * F.col("rest") / F.col("scale"))})
        way = F.col("rest") / F.col("scale") + F.coalesce(F.try_divide("left", "size"), F.lit(0.0)) * F.col("way")
        # No eigenvalue of the equations is below 1, so a target's shifts are at least as close as its rest is small.
        is_open = (F.col("error") > tolerance * tolerance) & ~F.isnan("error")
        moved = cut_lineage(moved.select(TARGET, "node", "n", "scale", "shift", "rest", way.alias("way"), is_open.alias("is_open")))
        before, n_open = n_open, moved.where("is_open").count()
        if n_open < before:
            solved = solved.unionByName(moved.where("not is_open").select("node", "shift"))
        state = moved.where("is_open").drop("is_open")
        if 0 < n_open <= n_linked / 2:
            links, n_linked = cut_lineage(links.join(state.select("node"), "node", "left_semi")), n_open
    return assays.select(TARGET, "assay", "node").join(solved, "node").drop("node")


def adjusted_potency(values: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Per target and molecule: its number of assays, plain mean and mean after the assays' shifts are taken off."""
    values = cut_lineage(values)
    shift = F.coalesce("shift", F.lit(0.0))
    return (
        values.join(assay_shifts(values, tolerance), [TARGET, "assay"], "left")
        .groupBy(TARGET, MOLECULE)
        .agg(F.count("*").alias("n_assays"), F.avg("value").alias("mean_pchembl"), F.avg(F.col("value") - shift).alias("adjusted_pchembl"))
    )
