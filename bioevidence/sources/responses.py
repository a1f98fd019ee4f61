"""Landed API responses: association pages and known-drug responses.

Responses are unnested with ``posexplode`` straight from the nested Parquet columns, so only
the fields a job touches are read (nested column pruning).  Bad responses are never dropped
silently: the ``*_status`` functions classify every landed response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import entries_to_map

_DISEASE = "payload.data.disease"
_ASSOC_ROWS = "payload.data.disease.associatedTargets.rows"
_KNOWN_DRUGS = "payload.data.target.knownDrugs"


def _array_length(arr: Column) -> Column:
    """Number of elements, 0 for a null array (in ANSI and legacy modes alike)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def association_occurrences(pages: DataFrame) -> DataFrame:
    """One row per element of each usable page's associated-target rows.

    Pages without a payload, data block or disease give no rows; a page fetched again gives
    its rows again.  Score arrays become id-to-score maps in which a repeated id keeps its
    later score; ``target_classes`` lists the class labels in order (empty when absent).
    """
    usable = pages.where(F.col(_DISEASE).isNotNull())
    exploded = usable.select(
        "response_id",
        F.col(f"{_DISEASE}.id").alias("disease_id"),
        "page_index",
        "fetched_at",
        F.posexplode(F.col(_ASSOC_ROWS)).alias("row_pos", "r"),
    )
    return exploded.select(
        "response_id",
        "disease_id",
        "page_index",
        "fetched_at",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.col("r.target.id").alias("target_id"),
        F.col("r.target.approvedSymbol").alias("symbol"),
        F.col("r.target.approvedName").alias("name"),
        F.col("r.score").alias("score"),
        entries_to_map(F.col("r.datatypeScores")).alias("datatype_scores"),
        entries_to_map(F.col("r.datasourceScores")).alias("datasource_scores"),
        F.coalesce(
            F.transform(F.col("r.target.targetClass"), lambda e: e["label"]),
            F.array().cast("array<string>"),
        ).alias("target_classes"),
    )


def association_page_status(pages: DataFrame) -> DataFrame:
    """Every landed page as 'ok', 'failed' (no payload or data) or 'unknown_disease'."""
    status = (
        F.when(F.col("payload").isNull() | F.col("payload.data").isNull(), F.lit("failed"))
        .when(F.col(_DISEASE).isNull(), F.lit("unknown_disease"))
        .otherwise(F.lit("ok"))
    )
    n = F.when(status == "ok", _array_length(F.col(_ASSOC_ROWS))).otherwise(F.lit(0))
    return pages.select(
        "response_id",
        "request_disease_id",
        "fetched_at",
        status.alias("status"),
        n.cast("int").alias("n_rows"),
    )


def drug_response_status(responses: DataFrame) -> DataFrame:
    """Every landed drug response as 'ok', 'failed', 'unknown_target' or 'no_drug_block'."""
    status = (
        F.when(F.col("payload").isNull() | F.col("payload.data").isNull(), F.lit("failed"))
        .when(F.col("payload.data.target").isNull(), F.lit("unknown_target"))
        .when(F.col(_KNOWN_DRUGS).isNull(), F.lit("no_drug_block"))
        .otherwise(F.lit("ok"))
    )
    n = F.when(status == "ok", _array_length(F.col(f"{_KNOWN_DRUGS}.rows"))).otherwise(F.lit(0))
    return responses.select(
        "response_id",
        "request_target_id",
        "fetched_at",
        status.alias("status"),
        n.cast("int").alias("n_rows"),
    )


def drug_records(responses: DataFrame) -> DataFrame:
    """One row per known-drug record of each response with a drug block, repeats included."""
    exploded = responses.where(F.col(_KNOWN_DRUGS).isNotNull()).select(
        "response_id",
        F.col("request_target_id").alias("target_id"),
        "fetched_at",
        F.posexplode(F.col(f"{_KNOWN_DRUGS}.rows")).alias("row_pos", "d"),
    )
    return exploded.select(
        "response_id",
        "target_id",
        "fetched_at",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.col("d.drug.id").alias("drug_id"),
        F.col("d.drug.name").alias("drug_name"),
        F.col("d.drug.drugType").alias("drug_type"),
        F.col("d.drug.maximumClinicalTrialPhase").alias("max_phase"),
        F.col("d.phase").alias("phase"),
        F.col("d.status").alias("status"),
    )
