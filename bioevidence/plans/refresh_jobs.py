"""Keep the silver, association and known-drug tables current and report what each refresh changed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import activities as A
from ..operators import associations as AS
from ..operators import drugs as D
from ..session import run_dir, versions
from ..sources.tables import Tables
from .association_jobs import merge_associations, merge_known_drugs
from .quality_jobs import merge_batch


def _content(df: DataFrame) -> Column:
    """A digest of the whole row that doesn't depend on the order of map entries."""
    fields = [
        (F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, T.MapType) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields
    ]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def table_changes(name: str, before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: row counts before and after, and how many whole rows came and went.

    Repeated rows count as often as they come, so a changed row is one removed and one added.
    """
    rows = after.select(_content(after).alias("row"), F.lit(0).alias("b"), F.lit(1).alias("a"))
    if before is not None:
        rows = rows.unionByName(before.select(_content(before).alias("row"), F.lit(1).alias("b"), F.lit(0).alias("a")))
    per_row = rows.groupBy("row").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return per_row.agg(
        total("b").alias("n_before"),
        total("a").alias("n_after"),
        total(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("n_added"),
        total(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("n_removed"),
    ).select(F.lit(name).alias("table_name"), "*")


def refresh(
    spark: SparkSession, base: str, batch: str, activities: DataFrame, panel: DataFrame, pages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Merge one landed batch into the three tables kept under ``base``; return what changed.

    Repeating a batch, or running it again after a stop, leaves the tables as after one run: the
    silver rows of a batch replace those of the same batch, and pages and responses are merged
    into the newest finished version of their table.  Silver's changes are told against the other
    batches, those of the other two tables against their last version.
    """
    silver = f"{base}/silver_activities"
    rows = A.silver(activities, panel)
    merge_batch(rows, silver, batch)
    rows = spark.read.schema(rows.withColumn("batch", F.lit(batch)).schema).parquet(silver)
    changes = table_changes("silver_activities", A.published(rows.where(F.col("batch") != batch)), A.published(rows))

    old, number = versions(spark, f"{base}/latest_associations")
    new = merge_associations(spark, pages, old, f"{base}/latest_associations/version={number}")
    before = spark.read.parquet(old).select(*AS.LATEST_COLUMNS) if old else None
    changes = changes.unionByName(table_changes("latest_associations", before, new.select(*AS.LATEST_COLUMNS)))

    old, number = versions(spark, f"{base}/latest_known_drugs", done="records/_SUCCESS")
    new = merge_known_drugs(spark, responses, old, f"{base}/latest_known_drugs/version={number}")
    before = spark.read.parquet(f"{old}/records").select(*D.LATEST_DRUG_COLUMNS) if old else None
    return changes.unionByName(table_changes("latest_known_drugs", before, new.select(*D.LATEST_DRUG_COLUMNS)))


def evidence_refresh(spark: SparkSession, folder: str, cut: str = "2026-01-01 00:00:00", base: str | None = None) -> DataFrame:
    """Load what landed before ``cut`` (UTC wall clock), refresh with the rest, and report the refresh.

    The tables stay under ``base``, by default a new folder of the shared one.
    """
    t, base = Tables(spark, folder), base or run_dir(spark, "evidence")
    at = F.lit(datetime.fromisoformat(cut).isoformat(sep=" ")).cast("timestamp_ntz")

    def landed(early: bool) -> list[DataFrame]:
        def part(df: DataFrame, time: str) -> DataFrame:
            before = F.coalesce(F.col(time) < at, F.lit(False))
            return df.where(before if early else ~before)

        pages, responses = part(t.association_pages, "fetched_at"), part(t.drug_responses, "fetched_at")
        return [part(t.activities, "extracted_at"), t.panel_targets, pages, responses]

    refresh(spark, base, "first_load", *landed(True))
    return refresh(spark, base, "refresh", *landed(False))
