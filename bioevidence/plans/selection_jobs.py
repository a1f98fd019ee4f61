"""Jobs that choose molecules to order for testing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.activities import measured_potency, silver
from ..operators.molecules import profile
from ..operators.selection import first_come, greedy_cover
from ..operators.similarity import FRAGMENT, similar_structures
from ..session import cut_lineage, run_dir
from ..sources.sinks import write_csv
from ..sources.tables import Tables
from .association_jobs import current_associations

log = logging.getLogger(__name__)

POTENT = 7.0


def disease_probe_set(spark: SparkSession, folder: str, potent: float = POTENT) -> DataFrame:
    """For each disease, few potent molecules that together hit every associated target that any of them hits.

    The picks are also written as a headed CSV, with the target ids as JSON text.
    """
    t = Tables(spark, folder)
    genes = t.targets.where("ensembl_id is not null").select("target_chembl_id", F.col("ensembl_id").alias("item"))
    strong = measured_potency(t.activities).where(F.col("pchembl") >= potent).select("target_chembl_id", F.col("molecule_chembl_id").alias("member"))
    hits = strong.distinct().join(genes, "target_chembl_id").select("member", "item")
    listed = t.diseases.select("disease_id")
    associated = current_associations(spark, folder, ["score"]).join(listed, "disease_id", "left_semi")
    picks = greedy_cover(associated.select(F.col("disease_id").alias("group"), F.col("target_id").alias("item")), hits)
    names = {"group": "disease_id", "member": "molecule_chembl_id", "new_items": "new_target_ids"}
    picks = cut_lineage(picks.withColumnsRenamed(names))
    path = run_dir(spark, "disease_probe_set")
    write_csv(picks, path)
    log.info("probe sets in %s", path)
    return picks


def diverse_potent_molecules(spark: SparkSession, folder: str, potent: float = POTENT, min_similarity: float = 0.6) -> DataFrame:
    """The panel's potent molecules, most potent first, each chosen unless it is like one chosen before.

    Molecules of one structure are alike, so only the first of them can be chosen and structures
    are compared in their place.  One without a structure is like no other.
    """
    t = Tables(spark, folder)
    rows = silver(t.activities, t.panel_targets)
    structure = rows.groupBy("id_farmaco").agg(F.min("smiles").alias("smiles"))
    place = F.struct((-F.col("max_pchembl")).alias("weakness"), "id_farmaco")
    found = profile(rows).where(F.col("max_pchembl") >= potent).select("id_farmaco", "max_pchembl").join(structure, "id_farmaco")
    # A molecule without a structure is a node of its own.  Its id can't be a structure because of the first character.
    node = F.when(F.length("smiles") >= FRAGMENT, F.concat(F.lit("="), "smiles")).otherwise(F.concat(F.lit("#"), "id_farmaco"))
    found = cut_lineage(found.select("id_farmaco", "max_pchembl", node.alias("node"), place.alias("place")))
    # Links are many, so they hold numbers instead of texts.
    nodes = found.groupBy("node").agg(F.min("place").alias("place")).withColumn("number", F.monotonically_increasing_id())
    nodes = cut_lineage(nodes)
    structures = nodes.where("node like '=%'").select("number", F.expr("substring(node, 2)").alias("smiles"))
    edges = cut_lineage(similar_structures(structures, min_similarity, "number").select("a", "b"))
    both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    chosen = first_come(nodes.select(F.col("number").alias("node"), "place"), both_ways).withColumnRenamed("node", "number")
    leaders = nodes.select(F.col("number").alias("representative"), F.col("place.id_farmaco").alias("leader"))
    return found.join(nodes.select("node", "number"), "node").join(chosen.join(leaders, "representative"), "number").select(
        "id_farmaco", "max_pchembl", (F.col("id_farmaco") == F.col("leader")).alias("is_chosen"), F.col("leader").alias("representative")
    )
