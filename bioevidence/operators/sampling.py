"""Reproducible row samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash ranges per stratum; only the rows of one of them are ranked.
RANGES_LOG2 = 12


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """From each stratum of n rows, exactly ``n * fraction`` rows, rounded up, without replacement.

    Equal rows are numbered, and a row's place is a hash of the seed, its values and its number.
    So the sample depends on the rows and the seed alone, not on files, tasks or order.  The rows
    with the smallest hashes are kept: whole hash ranges first, then a part of one range.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    cols = df.columns
    nulls = F.concat_ws("", *(F.col(c).isNull().cast("int").cast("string") for c in cols))
    rows = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_n")))
        .withColumn("_hash", F.xxhash64(F.lit(seed), "_copy", nulls, *cols))
        .withColumn("_range", F.shiftrightunsigned("_hash", 64 - RANGES_LOG2))
    )
    counts = rows.groupBy(stratum, "_range").agg(F.count(F.lit(1)).alias("_c"))
    of_stratum = Window.partitionBy(stratum)
    wanted = F.ceil(F.sum("_c").over(of_stratum).cast("decimal(20,0)") * F.lit(Decimal(str(fraction))))
    upto = F.sum("_c").over(of_stratum.orderBy("_range"))
    cuts = counts.select(
        F.col(stratum).alias("_s"), F.col("_range").alias("_r"), (wanted - upto + F.col("_c")).alias("_left"), "_c"
    ).where(F.col("_left") > 0)
    near = rows.join(cuts, F.col(stratum).eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    whole = near.where(F.col("_left") >= F.col("_c")).select(*cols)
    place = F.row_number().over(Window.partitionBy(stratum, "_range").orderBy("_hash", *cols))
    part = near.where(F.col("_left") < F.col("_c")).withColumn("_place", place)
    return whole.unionByName(part.where(F.col("_place") <= F.col("_left")).select(*cols))
