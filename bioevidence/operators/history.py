"""Evidence as it stood at any moment: periods of association scores, and what was measured by then."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["disease_id", "target_id"]


def score_periods(occurrences: DataFrame) -> DataFrame:
    """(disease_id, target_id, valid_from, valid_to, score, n_fetches): the periods in which a score was in force.

    Of a pair's occurrences fetched at the same time the latest response counts, and of those in one
    response the first row.  Fetches that follow each other with the same score are one period.
    It lasts until the next one begins; the last has no end.  A null is a score like any other.
    """
    newest = F.struct("response_id", (-F.col("row_pos")).alias("first_row"))
    fetches = occurrences.groupBy(*PAIR, "fetched_at").agg(F.max_by("score", newest).alias("score"))
    # All windows share one shuffle.  A pair has few fetches, however large the corpus is.
    in_time = Window.partitionBy(*PAIR).orderBy("fetched_at")
    numbered = fetches.withColumns(
        {"n": F.row_number().over(in_time), "all": F.count("*").over(Window.partitionBy(*PAIR)), "before": F.lag("score").over(in_time)}
    )
    starts = numbered.where((F.col("n") == 1) | ~F.col("score").eqNullSafe(F.col("before")))
    return starts.select(
        *PAIR,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
        "score",
        (F.coalesce(F.lead("n").over(in_time), F.col("all") + 1) - F.col("n")).cast("bigint").alias("n_fetches"),
    )


def scores_at(periods: DataFrame, moment: datetime | Column) -> DataFrame:
    """The periods in force at ``moment``, at most one for each disease and target."""
    at = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp_ntz")
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def known_by(asked: DataFrame, events: DataFrame, block: str = "day") -> DataFrame:
    """What had happened to a key by each moment that is asked for.

    ``asked`` has distinct rows (key, at) and ``events`` rows (key, at, value).  The result has, per
    row asked: n_known, best_known and last_known for the events at or before ``at``, and n_all for all
    events of the key.

    A key may hold a large part of all events.  They are summed up per block of time first.  Only blocks with a
    moment asked for are looked into, each on its own.
    """
    at_block = F.date_trunc(block, "at").alias("block")
    events, asked = events.select("key", "at", "value", at_block), asked.select("key", "at", at_block)
    sums = events.groupBy("key", "block").agg(F.count("*").alias("n"), F.max("value").alias("best"), F.max("at").alias("last"))
    wanted = asked.groupBy("key", "block").agg(F.lit(True).alias("is_asked"))
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sums.join(wanted, ["key", "block"], "full").select(
        "key",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.max("best").over(earlier).alias("best_before"),
        F.max("last").over(earlier).alias("last_before"),
        F.coalesce(F.sum("n").over(Window.partitionBy("key")), F.lit(0)).alias("n_all"),
        "is_asked",
    )
    inside = events.join(wanted, ["key", "block"], "left_semi").withColumn("is_asked", F.lit(False))
    line = inside.unionByName(asked.withColumn("is_asked", F.lit(True)), allowMissingColumns=True)
    # Events of the very moment count, so the frame ends with the last row of equal time.
    so_far = Window.partitionBy("key", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    happened = ~F.col("is_asked")
    within = line.select(
        "key", "block", "at", "is_asked",
        F.count_if(happened).over(so_far).alias("n"),
        F.max("value").over(so_far).alias("best"),
        F.max(F.when(happened, F.col("at"))).over(so_far).alias("last"),
    )
    return within.where("is_asked").drop("is_asked").join(blocks.where("is_asked"), ["key", "block"]).select(
        "key",
        "at",
        (F.col("n_before") + F.col("n")).alias("n_known"),
        F.greatest("best_before", "best").alias("best_known"),
        F.greatest("last_before", "last").alias("last_known"),
        "n_all",
    )


def evidence_at_fetch(occurrences: DataFrame, targets: DataFrame, measured: DataFrame) -> DataFrame:
    """Each association occurrence with the measurements on its target known when it was fetched.

    ``measured`` has one row (target_chembl_id, extracted_at, pchembl) per measurement.  A gene can
    stand for several measured targets, whose measurements are added up.
    """
    moments = occurrences.select("target_id", "fetched_at").where("target_id is not null").distinct()
    genes = targets.select(F.col("ensembl_id").alias("target_id"), F.col("target_chembl_id").alias("key"))
    asked = moments.join(genes, "target_id").withColumnRenamed("fetched_at", "at")
    events = measured.select(F.col("target_chembl_id").alias("key"), F.col("extracted_at").alias("at"), F.col("pchembl").alias("value"))
    known = asked.join(known_by(asked.select("key", "at").distinct(), events), ["key", "at"]).groupBy("target_id", F.col("at").alias("fetched_at"))
    known = known.agg(
        F.sum("n_known").alias("n_known"),
        F.sum(F.col("n_all") - F.col("n_known")).alias("n_later"),
        F.max("best_known").alias("best_known_pchembl"),
        F.max("last_known").alias("last_measured_at"),
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return occurrences.join(known, ["target_id", "fetched_at"], "left").select(
        "response_id", "row_pos", "disease_id", "target_id", "fetched_at", "score",
        count("n_known"), count("n_later"), "best_known_pchembl", "last_measured_at",
    )
