"""Exact and approximate quantiles per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Distinct values per range partition of the exact median (sized from the data, not the session).
VALUES_PER_RANGE = 1_000_000


def exact_median(df: DataFrame, keys: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group; with an even count, the mean of the two middle values.

    Equal values are counted first, combined before the shuffle, so a value that fills a group
    is one row.  The counted values are range-partitioned on (group, value).  Running totals in
    each partition, offset by the totals of the partitions before it, give the ranks that each
    value covers, and only the values that cover a middle rank are kept.  No task holds a group.
    """
    counted = cut_lineage(df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    n_parts = partitions or max(1, math.ceil(counted.count() / VALUES_PER_RANGE))
    ranged = cut_lineage(
        counted.repartitionByRange(n_parts, *[F.col(k) for k in keys], F.col("_v")).withColumn("_pid", F.spark_partition_id())
    )
    totals = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        *keys,
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*keys)).alias("_n"),
    )
    running = ranged.withColumn("_last", F.sum("_c").over(Window.partitionBy("_pid", *keys).orderBy("_v")))
    ranked = running.join(offsets, ["_pid", *keys]).withColumn("_last", F.col("_last") + F.col("_off"))
    covers = lambda rank: (F.col("_last") >= rank) & (F.col("_last") - F.col("_c") < rank)
    middle = covers(F.floor((F.col("_n") + 1) / 2)) | covers(F.floor(F.col("_n") / 2) + 1)
    return ranked.where(middle).groupBy(*keys).agg(F.avg("_v").alias("median"))


def approx_quantiles(
    df: DataFrame, keys: list[str], value: str, probs: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group (Greenwald–Khanna sketches, merged map-side).

    The relative rank error is about ``1 / accuracy``; each sketch is bounded in size
    whatever the group's row count.
    """
    cols = [F.percentile_approx(value, p, accuracy).alias(name) for name, p in probs.items()]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *cols)
