"""Mix sources to target weights with the cube method.

Each document has an expected number of copies, its source's target divided by its source's
size.  Whole copies are certain.  The fraction is an inclusion probability, and the cube method
turns all of a source's probabilities into 0 or 1 along directions that change neither the
expected number of documents nor the expected number of words.  Blocks of documents walk on
their own.  Each leaves at most two documents open, and those walk on together until two are
left per source, the landing.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioevidence.llm.tables import documents, ranked, stored
from bioevidence.llm.text import n_words

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
BLOCK = 5_000
OPEN = 1e-9


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in order, null last, weigh ``weights`` in turn and share ``share`` times the sum of
    all sizes.  No target exceeds ``max_epochs`` times its source; what is over is shared by
    weight among the others until all fit.
    """
    sources = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_epochs)
    rows = ranked(sources, F.asc_nulls_last("source")).withColumns({"weight": weight, "most": limit})
    rate, full = 0.0, -1
    while True:
        # A source is full once the common rate per weight would take it over its limit.
        at = F.col("most") <= F.col("weight") * rate
        n, used, free, total = rows.agg(
            F.count_if(at), F.sum(F.when(at, F.col("most"))), F.sum(F.when(~at, F.col("weight"))), F.sum("source_size")
        ).first()
        if n == full or not free:
            break
        full, rate = n, (share * total - (used or 0.0)) / free
    return rows.select("source", "source_size", F.least("most", F.col("weight") * rate).alias("target"))


def walk(chances: list[float], sizes: list[float], rng: random.Random, land: bool) -> list[float]:
    """Move inclusion probabilities to 0 or 1 without changing their sum or the sum of chance * size.

    Three open units have one direction that keeps both sums.  A random one of its two ends
    settles at least one of them, and expected values stay.  The last two are left open, or with
    ``land`` are settled keeping the sizes only, and the very last by its own chance.
    """
    p, active = list(chances), []

    def settle(units: list[int], direction: list[float]) -> None:
        up = min((1 - p[i]) / d if d > 0 else -p[i] / d for i, d in zip(units, direction) if d)
        down = min(p[i] / d if d > 0 else (p[i] - 1) / d for i, d in zip(units, direction) if d)
        move = up if rng.random() * (up + down) < down else -down
        for i, d in zip(units, direction):
            p[i] += move * d
            if p[i] < OPEN or p[i] > 1 - OPEN:
                p[i] = float(round(p[i]))

    for i, chance in enumerate(p):
        if not OPEN < chance < 1 - OPEN:
            p[i] = float(round(chance))
            continue
        active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[k] for k in active)
            direction = [c - b, a - c, b - a]
            settle(active, direction if any(direction) else [1.0, -1.0, 0.0])
            active = [k for k in active if 0 < p[k] < 1]
    if land:
        if len(active) == 2:
            a, b = (sizes[k] for k in active)
            settle(active, [b / (a + b), -a / (a + b)] if a + b else [1.0, -1.0])
            active = [k for k in active if 0 < p[k] < 1]
        for k in active:
            p[k] = float(rng.random() < p[k])
    return p


def balanced_sample(units: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """``units`` (group, key, size, chance) with every chance turned into 0.0 or 1.0.

    Within each group, the number chosen and their total size stay within about two units of
    what the chances promise.  Equal input gives an equal result, however it is partitioned.
    """
    schema = units.schema

    def step(land: bool):
        def settle(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["key", "size", "chance"], ignore_index=True)
            rng = random.Random(f"{seed} {part['group'][0]} {part['block'][0]} {len(part)}")
            part["chance"] = walk(part["chance"].tolist(), part["size"].tolist(), rng, land)
            return part[schema.names]

        return settle

    done, left, rounds = None, units, 0
    while True:
        blocks = left.groupBy("group").agg(F.ceil(F.count("*") / block).alias("blocks"))
        last = (blocks.agg(F.max("blocks")).first()[0] or 0) <= 1
        dealt = left.join(blocks.withColumnRenamed("group", "of"), F.col("group") == F.col("of"))
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("key", F.lit(rounds)), "blocks"))
        # Dealt out anew: rows joined by group would leave all blocks of a large group in one task.
        dealt = dealt.select(*schema.names, "block").repartition("group", "block")
        moved = dealt.groupBy("group", "block").applyInPandas(step(last), schema)
        if last:
            return moved if done is None else done.unionByName(moved)
        moved = stored(moved, "balanced_sample")
        still_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled = moved.filter(~still_open)
        done = settled if done is None else done.unionByName(settled)
        left, rounds = moved.filter(still_open), rounds + 1


def mixed(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS, seed: int = 0,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row (doc_id, text, source).

    Columns named in ``carried`` follow, so that rows can be told apart whatever their doc_id.

    ``size`` is the number of words of the whole text and ``copies`` how often the mix takes it,
    0 to ``max_epochs``.  Rows without source are a source of their own, the last.  Empty texts
    have size 0 and are taken like others of their source.  Repeated rows are separate units.  A
    source without words has target 0 and none of its rows is taken.
    """
    rows = stored(docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), *carried), "document_sizes")
    targets = source_targets(rows, weights, share, max_epochs)
    targets = stored(targets.withColumn("group", F.xxhash64(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))), "source_targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.col("group").alias("of"), F.col("source_size"), F.col("target"), rate.alias("rate"))
    group = F.xxhash64(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    units = rows.withColumn("group", group).join(rates, F.col("group") == F.col("of"))
    # Everything that the result needs goes along, so the sample needs no join back.
    units = units.select(
        "group", F.col("doc_id").alias("key"), "size", (F.col("rate") - F.floor("rate")).alias("chance"),
        "source", "source_size", "target", F.floor("rate").alias("whole"), *carried,
    )
    sample = balanced_sample(units, seed)
    return sample.select(
        F.col("key").alias("doc_id"), "source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("long")).alias("copies"),
        *carried,
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their source's target and the words that the mix takes of each."""
    return mixed(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
