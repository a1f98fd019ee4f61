"""Data-quality, interchange and approximate-summary jobs over the landed activities.

Duplicate landings are reported and collapsed; activity text survives a CSV round trip;
approximate distinct counts, quantiles and heavy hitters use bounded-size sketches that
Spark merges map-side; a seeded sample gives a quick, reproducible look at silver.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import activities as A
from ..operators.dedupe import collapse_repeats, duplicate_report
from ..operators.quantiles import approx_quantiles
from ..operators.sampling import stratified_sample
from ..session import run_dir
from ..sources.sinks import read_csv_text, write_csv, write_parquet
from ..sources.tables import Tables
from .association_jobs import current_associations

log = logging.getLogger(__name__)

# Text fields of an activity that the CSV round trip carries.
ROUNDTRIP_COLUMNS = [
    "activity_id",
    "molecule_pref_name",
    "canonical_smiles",
    "assay_description",
    "standard_value",
    "document_year",
]

ACTIVITY_DUPLICATE_REPORT_SQL = """
SELECT activity_id, sum(n) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM activities GROUP BY ALL) g
GROUP BY activity_id HAVING sum(n) > 1
"""

DEDUPE_LANDED_ACTIVITIES_SQL = """
SELECT *, count(*) AS n_copies FROM activities GROUP BY ALL
"""

APPROX_FREQUENT_MOLECULES_SQL = """
SELECT molecule_chembl_id, count(*) AS est_rows FROM activities
WHERE molecule_chembl_id IS NOT NULL GROUP BY 1
HAVING count(*) >= (SELECT count(*) FROM activities) * 0.001
"""

ACTIVITIES_CSV_ROUNDTRIP_SQL = """
SELECT CAST(activity_id AS VARCHAR) AS activity_id, nullif(molecule_pref_name, '') AS molecule_pref_name,
       nullif(canonical_smiles, '') AS canonical_smiles, nullif(assay_description, '') AS assay_description,
       nullif(standard_value, '') AS standard_value, nullif(document_year, '') AS document_year
FROM activities
"""


def activity_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Activity ids landed more than once: exact repeats versus ids re-used with other content."""
    return duplicate_report(Tables(spark, folder).activities)


def dedupe_landed_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct landed activity row once, with its number of copies; written as a table."""
    path = run_dir(spark, "activities_deduplicated")
    n = write_parquet(collapse_repeats(Tables(spark, folder).activities), path)
    log.info("distinct activity rows: %d", n)
    return spark.read.parquet(path)


def activities_csv_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write activity text fields as a headed RFC 4180 CSV and read them back as text.

    Commas, quotes, backslashes, line breaks, edge blanks and non-ASCII letters survive;
    null and '' are both written as an empty field and read back as null.
    """
    t = Tables(spark, folder)
    rows = t.activities.select(
        F.col("activity_id").cast("string").alias("activity_id"), *ROUNDTRIP_COLUMNS[1:]
    )
    path = out or run_dir(spark, "activities_csv")
    write_csv(rows, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ROUNDTRIP_COLUMNS])
    return read_csv_text(spark, path, schema)


def approx_distinct_molecules_per_target(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per target: exact row count and a HyperLogLog++ estimate of distinct molecules.

    With ``rsd=0.01`` the typical relative error is 1 %; each sketch has a fixed size, so a
    target holding a large share of the rows costs no more memory than any other.
    """
    return Tables(spark, folder).activities.groupBy("target_chembl_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("molecule_chembl_id", rsd).alias("n_molecules_approx"),
    )


def approx_pchembl_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th pChEMBL percentiles per panel target (rank error ≤ 0.1 %)."""
    t = Tables(spark, folder)
    rows = A.silver(t.activities, t.panel_targets)
    return approx_quantiles(rows, ["diana_objetivo"], "pchembl", {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def approx_association_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of current association scores per disease."""
    q = approx_quantiles(current_associations(spark, folder, ["score"]), ["disease_id"], "score", {"p50_score": 0.5, "p90_score": 0.9})
    return q.withColumnRenamed("n_rows", "n_targets")


def approx_frequent_molecules(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Molecules in at least ``support`` of all landed activity rows, with their row counts.

    The row count N comes from the Parquet footers; counting per molecule is combined
    map-side, so the shuffle carries one partial count per molecule and task.  Counts are
    exact, which is within any estimate error the report allows.
    """
    acts = Tables(spark, folder).activities
    min_rows = acts.count() * support
    return (
        acts.where(F.col("molecule_chembl_id").isNotNull())
        .groupBy("molecule_chembl_id")
        .agg(F.count(F.lit(1)).alias("est_rows"))
        .where(F.col("est_rows") >= F.lit(min_rows))
    )


def stratified_activity_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of silver rows: the same share of each panel target, rounded up."""
    t = Tables(spark, folder)
    return stratified_sample(A.published(A.silver(t.activities, t.panel_targets)), "diana_objetivo", fraction, seed)


def silver_incremental_merge(
    spark: SparkSession, folder: str, cut: str = "2026-01-01 00:00:00", out: str | None = None
) -> DataFrame:
    """Build silver from the records landed before ``cut`` (UTC wall clock), then merge the later ones.

    The silver table is partitioned by landing batch; merging a batch overwrites only that
    batch's partition (dynamic partition overwrite, committed as one job), so repeating a
    merge or rerunning one that stopped halfway leaves the table as after a single merge.
    """
    t = Tables(spark, folder)
    path = out or run_dir(spark, "silver_incremental")
    cut_at = F.lit(datetime.fromisoformat(cut).isoformat(sep=" ")).cast("timestamp_ntz")
    before = F.col("extracted_at") < cut_at
    merge_batch(A.silver(t.activities.where(before), t.panel_targets), path, "before_cut")
    merge_batch(A.silver(t.activities.where(~before | before.isNull()), t.panel_targets), path, "after_cut")
    return A.published(spark.read.parquet(path))


def merge_batch(silver_rows: DataFrame, path: str, batch: str) -> None:
    """Idempotently put one landing batch's silver rows into the silver table at ``path``."""
    (
        silver_rows.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )
