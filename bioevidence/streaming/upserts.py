"""Keyed tables kept current from streaming updates.

A streaming aggregation in update mode emits, per micro-batch, the new value of every key
it touched.  Each batch is written to its own ``batch_id`` partition, so a batch replayed after a
failure replaces its own output instead of adding to it; the current table is, per key, the row of its latest batch.

Once many batches have come, :func:`compact` writes the current table as a new base, and reads
start from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import versions

BATCHES_PER_BASE = 20


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch's updated keys idempotently under ``path``.

    A batch without rows is written, too, so the table has its columns before anything has landed.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/updates/batch_id={batch_id}")

    return write


def _since_base(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame | None]:
    """(updates that came after the newest base, that base or None)."""
    updates = spark.read.parquet(f"{path}/updates")
    base, _ = versions(spark, f"{path}/bases", "upto=")
    if base is None:
        return updates, None
    upto = int(base.rpartition("=")[2])
    return updates.where(F.col("batch_id") > upto), spark.read.parquet(base).withColumn("batch_id", F.lit(upto))


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row written by its latest batch."""
    updates, base = _since_base(spark, path)
    if base is not None:
        updates = updates.unionByName(base)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, "v.*")


def compact(spark: SparkSession, path: str, keys: list[str], batches: int = BATCHES_PER_BASE) -> None:
    """Write the current table as a new base if at least ``batches`` batches came since the last.

    Call it between runs of the stream.  Nothing is removed, so open reads stay valid.
    """
    updates, _ = _since_base(spark, path)
    seen = updates.agg(F.count_distinct("batch_id").alias("n"), F.max("batch_id").alias("last")).first()
    if seen["n"] >= batches:
        current_rows(spark, path, keys).write.parquet(f"{path}/bases/upto={seen['last']}")
