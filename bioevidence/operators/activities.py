"""Activity selection and the silver layer.

Selection keeps the IC50/nM records of the panel targets and tags each with its panel name
and position.  The panel is a small fixed table: the planner broadcasts it (its size is
checked against ``spark.sql.autoBroadcastJoinThreshold`` from the file statistics), so the
activities are never shuffled for the join and the hot target cannot skew one.  The silver layer reads the numbers, drops unusable
rows and grades the rest by potency; it keeps ``panel_pos`` and ``activity_id`` beside the
published columns so that order-dependent rollups have a total order to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import default_if_null, lenient_number, lenient_year, plain_decimal, strict_number
from ..schemas import (
    MEDIUM_MIN,
    NO_NAME,
    SELECTED_TYPE,
    SELECTED_UNITS,
    SILVER_COLUMNS,
    TIER_LOW,
    TIER_MEDIUM,
    TIER_VERY_HIGH,
    VERY_HIGH_MIN,
)

# Columns silver carries beyond the published eight: the row order of each molecule.
ORDER_COLUMNS = ["panel_pos", "activity_id"]


def panel_with_ids(panel: DataFrame) -> DataFrame:
    """Panel rows that name a target id: (diana_objetivo, target_chembl_id, panel_pos)."""
    return panel.where(F.col("target_chembl_id").isNotNull()).select(
        "diana_objetivo", "target_chembl_id", "panel_pos"
    )


def is_selected_measurement(type_col: str = "standard_type", units_col: str = "standard_units") -> Column:
    """IC50 in nM, compared exactly: case and blanks count."""
    return (F.col(type_col) == F.lit(SELECTED_TYPE)) & (F.col(units_col) == F.lit(SELECTED_UNITS))


def measured_potency(activities: DataFrame, *more: str) -> DataFrame:
    """IC50/nM records on any target with a molecule and a positive ``pchembl``, read as in silver.

    Columns named in ``more`` are kept, too.
    """
    p = lenient_number("pchembl_value")
    usable = activities.where(is_selected_measurement() & F.col("molecule_chembl_id").isNotNull() & (p > 0))
    return usable.select("target_chembl_id", "assay_chembl_id", "molecule_chembl_id", "canonical_smiles", p.alias("pchembl"), *more)


def select_panel(activities: DataFrame, panel: DataFrame) -> DataFrame:
    """Panel activities measured as IC50 in nM, tagged with ``diana_objetivo`` and ``panel_pos``.

    Every activities column is kept; repeated rows stay.
    """
    tags = panel_with_ids(panel)
    return activities.where(is_selected_measurement()).join(tags, "target_chembl_id", "inner")


def potency_tier(pchembl: Column | str) -> Column:
    """'Muy Alta' from pChEMBL 7, 'Media' from 5, else 'Baja' (also for null)."""
    p = F.col(pchembl) if isinstance(pchembl, str) else pchembl
    return (
        F.when(p >= F.lit(VERY_HIGH_MIN), F.lit(TIER_VERY_HIGH))
        .when(p >= F.lit(MEDIUM_MIN), F.lit(TIER_MEDIUM))
        .otherwise(F.lit(TIER_LOW))
    )


def read_measurements(selected: DataFrame, strict: bool = False) -> DataFrame:
    """Project selected rows onto the silver columns, numbers read but nothing dropped yet."""
    read = strict_number if strict else lenient_number
    return selected.select(
        "diana_objetivo",
        F.col("molecule_chembl_id").alias("id_farmaco"),
        default_if_null("molecule_pref_name", NO_NAME).alias("nombre"),
        read("standard_value").alias("ic50_nm"),
        read("pchembl_value").alias("pchembl"),
        lenient_year("document_year").alias("anio"),
        F.col("canonical_smiles").alias("smiles"),
        *ORDER_COLUMNS,
    )


def keeps_silver() -> Column:
    """The silver filter: a molecule id and positive IC50 and pChEMBL (null drops the row)."""
    return (
        F.col("id_farmaco").isNotNull()
        & F.coalesce(F.col("ic50_nm") > 0, F.lit(False))
        & F.coalesce(F.col("pchembl") > 0, F.lit(False))
    )


def to_silver(selected: DataFrame, strict: bool = False) -> DataFrame:
    """Silver rows of the selected activities, with the order columns kept.

    ``strict`` reads numbers only when written as plain numbers instead of deleting the
    characters that are not digits or '.'.
    """
    return (
        read_measurements(selected, strict)
        .where(keeps_silver())
        .select(*SILVER_COLUMNS[:-1], potency_tier("pchembl").alias("nivel_potencia"), *ORDER_COLUMNS)
    )


def silver(activities: DataFrame, panel: DataFrame, strict: bool = False) -> DataFrame:
    """Silver rows straight from the landed activities and the panel."""
    return to_silver(select_panel(activities, panel), strict)


def published(silver_rows: DataFrame) -> DataFrame:
    """The eight published silver columns."""
    return silver_rows.select(*SILVER_COLUMNS)


def kept_raw() -> Column:
    """The silver filter written on raw activities columns (before projection)."""
    return (
        F.col("molecule_chembl_id").isNotNull()
        & F.coalesce(lenient_number("standard_value") > 0, F.lit(False))
        & F.coalesce(lenient_number("pchembl_value") > 0, F.lit(False))
    )


def kept_records(selected: DataFrame) -> DataFrame:
    """Selected activities rows (all their columns) that the silver filter keeps."""
    return selected.where(kept_raw())


def rejects(selected: DataFrame) -> DataFrame:
    """Selected rows the silver layer drops, each with the first reason that applies."""
    reason = (
        F.when(F.col("molecule_chembl_id").isNull(), F.lit("missing_molecule"))
        .when(~F.coalesce(lenient_number("standard_value") > 0, F.lit(False)), F.lit("bad_ic50"))
        .otherwise(F.lit("bad_pchembl"))
    )
    return selected.where(~kept_raw()).select(
        "activity_id",
        "diana_objetivo",
        "molecule_chembl_id",
        "standard_value",
        "pchembl_value",
        reason.alias("reason"),
    )


def validity_flags(selected: DataFrame) -> DataFrame:
    """Per panel target: selected rows, rows silver keeps, and the flags silver ignores."""
    return selected.groupBy("diana_objetivo").agg(
        F.count(F.lit(1)).alias("n_selected"),
        F.count_if(kept_raw()).alias("n_silver"),
        F.count_if(F.col("potential_duplicate") == 1).alias("n_potential_duplicate"),
        F.count_if(F.col("data_validity_comment").isNotNull()).alias("n_validity_comment"),
        F.count_if(~F.coalesce(F.col("standard_relation") == "=", F.lit(False))).alias("n_not_equal"),
    )


def ligand_efficiency_stats(kept: DataFrame) -> DataFrame:
    """Per panel target: kept rows and mean LE / LLE over rows that report them as numbers."""
    le = plain_decimal(F.col("ligand_efficiency.le"))
    lle = plain_decimal(F.col("ligand_efficiency.lle"))
    return (
        kept.select("diana_objetivo", le.alias("le"), lle.alias("lle"))
        .groupBy("diana_objetivo")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("le").alias("n_le"),
            F.avg("le").alias("mean_le"),
            F.avg("lle").alias("mean_lle"),
        )
    )
