"""Predicted potency of every measured molecule on every panel target.

A prediction is the target's mean potency plus the molecule's effect: how far the molecule lies
above or below the mean of the targets it was measured on.  The effect expected from structure
alone is learned by ridge regression on SMILES fragments, and counts as much as ``PRIOR_PAIRS``
measurements beside the molecule's own.  So a molecule without other measurements still gets a
prediction of its own.

All sums are taken per molecule, so the regression reads one row per molecule, once.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .activities import measured_potency, panel_with_ids
from .similarity import fragments

PRIOR_PAIRS = 0.3
# Up to 4096 features, the regression is solved in a single pass over the rows.
FEATURES = 1 << 11
# Predicted where no pair at all was measured outside the held-out ones: 1 micromolar.
UNKNOWN_PCHEMBL = 6.0


def held_out_measurement(molecule: Column, target: Column) -> Column:
    """Test pairs: the final digits of the two ids (0 if there is none) sum to 8 or 9 modulo 10."""
    last = [F.coalesce(F.regexp_extract(c, r"([0-9])\z", 1).try_cast("int"), F.lit(0)) for c in (molecule, target)]
    return F.pmod(last[0] + last[1], F.lit(10)) >= 8


def with_structure_effect(molecules: DataFrame) -> DataFrame:
    """``molecules`` (smiles, n_pairs, effect) with ``expected``, the effect expected from structure alone."""
    known = molecules.where("n_pairs > 0")
    if known.isEmpty():
        return molecules.withColumn("expected", F.lit(0.0))
    parts = F.concat(*(fragments(F.coalesce("smiles", F.lit("")), size) for size in (1, 2, 3)))
    hashed = HashingTF(inputCol="_parts", outputCol="_features", numFeatures=FEATURES)
    ridge = LinearRegression(
        featuresCol="_features", labelCol="effect", weightCol="n_pairs", predictionCol="expected", regParam=0.1, solver="normal"
    )
    model = ridge.fit(hashed.transform(known.withColumn("_parts", parts)))
    return model.transform(hashed.transform(molecules.withColumn("_parts", parts))).drop("_parts", "_features")


def panel_screen(activities: DataFrame, panel: DataFrame) -> DataFrame:
    """(molecule_chembl_id, diana_objetivo, pchembl, predicted_pchembl) for pairs to test, and for test pairs.

    Every molecule with a potency on any target is paired with the panel targets it was not
    measured on (``pchembl`` null) and with its held-out ones (``pchembl`` measured).  Potencies of
    held-out pairs are never used to predict.
    """
    # The panel is a handful of rows.
    targets = {r["target_chembl_id"]: r["diana_objetivo"] for r in panel_with_ids(panel).collect()}
    molecule, target = F.col("molecule_chembl_id"), F.col("target_chembl_id")
    on_panel = target.isin(*targets)
    pairs = (
        measured_potency(activities)
        .groupBy("molecule_chembl_id", "target_chembl_id")
        .agg(F.avg("pchembl").alias("pchembl"), F.min("canonical_smiles").alias("smiles"))
        .withColumn("held_out", on_panel & held_out_measurement(molecule, target))
    )
    pairs = cut_lineage(pairs)
    levels = cut_lineage(pairs.where("not held_out").groupBy("target_chembl_id").agg(F.avg("pchembl").alias("level"), F.count("*").alias("n")))
    overall = levels.agg(F.sum(F.col("level") * F.col("n")) / F.sum("n")).first()[0]
    level_of = dict(levels.where(on_panel).select("target_chembl_id", "level").collect())

    effect = F.when(~F.col("held_out"), F.col("pchembl") - F.col("level"))
    tested = F.collect_list(F.when(on_panel, F.struct("target_chembl_id", "pchembl")))
    molecules = (
        pairs.join(levels.drop("n"), "target_chembl_id", "left")
        .groupBy("molecule_chembl_id")
        .agg(
            F.min("smiles").alias("smiles"),
            F.count(effect).alias("n_pairs"),
            F.coalesce(F.avg(effect), F.lit(0.0)).alias("effect"),
            F.map_from_entries(tested).alias("tested"),
        )
    )
    molecules = with_structure_effect(cut_lineage(molecules))

    default = UNKNOWN_PCHEMBL if overall is None else overall
    rows = [
        F.struct(F.lit(t).alias("target"), F.lit(name).alias("diana_objetivo"), F.lit(level_of.get(t, default)).alias("level"))
        for t, name in targets.items()
    ]
    own = (F.col("n_pairs") * F.col("effect") + PRIOR_PAIRS * F.col("expected")) / (F.col("n_pairs") + PRIOR_PAIRS)
    return (
        molecules.select("*", F.inline(F.array(*rows)))
        .withColumn("pchembl", F.try_element_at("tested", "target"))
        .where(F.col("pchembl").isNull() | held_out_measurement(molecule, F.col("target")))
        .select("molecule_chembl_id", "diana_objetivo", "pchembl", (F.col("level") + own).alias("predicted_pchembl"))
    )
