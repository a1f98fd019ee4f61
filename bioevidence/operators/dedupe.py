"""Exact repeated landings of activity records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` with ``n_copies``; nulls compare equal, nested values by field.

    Grouping by every column lets Spark count copies map-side, so a row landed many times
    costs one partial record per task before the shuffle.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_report(df: DataFrame, key: str = "activity_id") -> DataFrame:
    """Ids held by more than one row: rows, distinct rows, and whether they conflict.

    Repeated ids are found first, from the ids alone; only their rows are compared as a whole.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(key)
    return (
        collapse_repeats(df.join(repeated, key, "left_semi"))
        .groupBy(key)
        .agg(F.sum("n_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select(key, F.col("n_rows").cast("bigint"), "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"))
    )
