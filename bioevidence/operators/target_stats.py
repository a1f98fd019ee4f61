"""Per panel target summaries of the silver layer and of the landed activities."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lenient_number
from ..schemas import TIER_VERY_HIGH
from ..session import cut_lineage
from .activities import measured_potency, panel_with_ids

ASSAYS_PER_BLOCK = 200
PAIRS_PER_TASK = 500_000


def tier_counts(silver_rows: DataFrame) -> DataFrame:
    """Rows and distinct molecules per (panel target, potency tier) that occurs."""
    return silver_rows.groupBy("diana_objetivo", "nivel_potencia").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id_farmaco").alias("n_molecules"),
    )


def yearly_trend(silver_rows: DataFrame) -> DataFrame:
    """Rows, molecules, mean potency and very potent rows per (panel target, year)."""
    return silver_rows.groupBy("diana_objetivo", "anio").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id_farmaco").alias("n_molecules"),
        F.avg("pchembl").alias("mean_pchembl"),
        F.count_if(F.col("nivel_potencia") == TIER_VERY_HIGH).alias("n_muy_alta"),
    )


def _ordered_pairs(sorted_entries) -> F.Column:
    """All (earlier, later) name pairs of an array sorted by panel position."""
    return F.flatten(
        F.transform(
            sorted_entries,
            lambda x, i: F.transform(
                F.slice(sorted_entries, i + 2, F.size(sorted_entries) + 1),
                lambda y: F.struct(x["diana_objetivo"].alias("diana_a"), y["diana_objetivo"].alias("diana_b")),
            ),
        )
    )


def pair_overlap(silver_rows: DataFrame, panel: DataFrame) -> DataFrame:
    """Shared molecules and Jaccard overlap for every pair of panel targets.

    Each molecule's distinct targets (at most one entry per panel target) are sorted by
    panel position and turned into its target pairs, which are then counted; no join pairs
    rows of the data with each other.  The list of panel pairs comes the same way from the
    panel table, which holds a handful of rows.
    """
    entries = F.array_sort(F.collect_set(F.struct("panel_pos", "diana_objetivo")))
    per_molecule = silver_rows.groupBy("id_farmaco").agg(entries.alias("ts"))
    shared = (
        per_molecule.select(F.explode(_ordered_pairs(F.col("ts"))).alias("p"))
        .groupBy(F.col("p.diana_a").alias("diana_a"), F.col("p.diana_b").alias("diana_b"))
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    sizes = silver_rows.groupBy("diana_objetivo").agg(F.count_distinct("id_farmaco").alias("n"))
    panel_pairs = (
        panel_with_ids(panel)
        .agg(F.array_sort(F.collect_set(F.struct("panel_pos", "diana_objetivo"))).alias("ts"))
        .select(F.explode(_ordered_pairs(F.col("ts"))).alias("p"))
        .select("p.diana_a", "p.diana_b")
    )
    sa = sizes.select(F.col("diana_objetivo").alias("diana_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("diana_objetivo").alias("diana_b"), F.col("n").alias("n_b"))
    out = (
        panel_pairs.join(sa, "diana_a", "left")
        .join(sb, "diana_b", "left")
        .join(shared, ["diana_a", "diana_b"], "left")
        .select(
            "diana_a",
            "diana_b",
            F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
            F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
            F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared"),
        )
    )
    union = F.col("n_a") + F.col("n_b") - F.col("n_shared")
    return out.withColumn("jaccard", F.when(union > 0, F.col("n_shared") / union))


def assay_summary(activities: DataFrame) -> DataFrame:
    """Rows, molecules and usable pChEMBL per (assay, target) over all landed activities."""
    p = lenient_number("pchembl_value")
    return (
        activities.select(
            "assay_chembl_id",
            "target_chembl_id",
            "molecule_chembl_id",
            F.when(p > 0, p).alias("_p"),
        )
        .groupBy("assay_chembl_id", "target_chembl_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("molecule_chembl_id").alias("n_molecules"),
            F.count("_p").alias("n_pchembl"),
            F.avg("_p").alias("mean_pchembl"),
        )
    )


def assay_values(activities: DataFrame) -> DataFrame:
    """(target_chembl_id, molecule_chembl_id, assay, value): the best potency each assay of a target gave a molecule."""
    return measured_potency(activities).groupBy("target_chembl_id", "molecule_chembl_id", F.col("assay_chembl_id").alias("assay")).agg(F.max("pchembl").alias("value"))


def assay_agreement(activities: DataFrame, block: int = ASSAYS_PER_BLOCK) -> DataFrame:
    """How far the potencies of every two assays of a target differ over the molecules they share.

    An assay's value for a molecule is its best one, so repeated landings change nothing.  Values
    are paired within one target and molecule, never across a whole target.  A molecule that very
    many assays of a target tested has its assays dealt into blocks of about ``block``, and each
    two blocks are paired on their own.  There are as many tasks as the number of pairs asks for,
    so a task's share doesn't grow with the table.
    """
    pair = ["target_chembl_id", "molecule_chembl_id"]
    values = cut_lineage(assay_values(activities))
    tested = values.groupBy(*pair).agg(F.count("*").alias("assays"))
    pairs = tested.agg(F.sum(F.col("assays").cast("double") * F.col("assays") / 2)).first()[0] or 0
    tasks = max(1, ceil(pairs / PAIRS_PER_TASK))
    blocks = tested.select(*pair, F.ceil(F.col("assays") / block).alias("blocks")).where(F.col("blocks") > 1)
    dealt = values.join(blocks, pair, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("assay"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    # Both sides say which block meets which, so every two assays meet exactly once.
    a = dealt.select(*pair, F.col("own").alias("block_a"), every.alias("block_b"), F.col("assay").alias("assay_a"), F.col("value").alias("_a"))
    b = dealt.select(*pair, every.alias("block_a"), F.col("own").alias("block_b"), F.col("assay").alias("assay_b"), F.col("value").alias("_b"))
    meeting, names = [*pair, "block_a", "block_b"], ["target_chembl_id", "assay_a", "assay_b"]
    return (
        a.repartition(tasks, *meeting).join(b.repartition(tasks, *meeting), meeting)
        .where(F.col("assay_a") < F.col("assay_b"))
        .select(*names, F.abs(F.col("_a") - F.col("_b")).alias("gap"))
        .repartition(tasks, *names)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("n_shared"), F.avg("gap").alias("mean_abs_diff"), F.max("gap").alias("max_abs_diff"))
    )
