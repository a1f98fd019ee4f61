"""From landed documents to training shards, in five stages.

Each stage takes the documents that the one before kept.  ``run`` stores what a stage returns as
a Parquet table in the shared folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioevidence.llm.decontamination import without_leaks
from bioevidence.llm.hilbert import hilbert_shards
from bioevidence.llm.mixing import mixed
from bioevidence.llm.quality_model import THRESHOLD, fitted, scorer
from bioevidence.llm.simhash import near_duplicates
from bioevidence.llm.tables import documents, stored, unused, with_row_ids


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, accepts."""
    score = scorer(fitted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.filter(score("text") >= THRESHOLD)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Exactly one row of a group stays: of rows that repeat the smallest id any one, and a row without
    doc_id only if no row of the group has one.
    """
    rows, row_id = with_row_ids(docs)
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_id)
    found = near_duplicates(rows.select(name.alias("doc_id"), "text"), shingle=3, max_bits=3)
    copies = found.filter("doc_id != component_id").select(f"doc_id.{row_id}")
    return rows.join(copies, row_id, "left_anti").select(*docs.columns)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each row as often as the mix takes it: not at all, once or twice.

    Rows without doc_id and rows that repeat one are taken on their own account.
    """
    rows, row_id = with_row_ids(docs)
    times = unused(rows, "times")
    copies = mixed(rows, carried=(row_id,)).filter("copies > 0").select(row_id, F.col("copies").alias(times))
    taken = rows.join(copies, row_id).withColumn(times, F.explode(F.sequence(F.lit(1), times)))
    return taken.select(*docs.columns)


def clustered_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard, clustered by language, source and length."""
    return hilbert_shards(docs, ["lang", "source", "n_chars"], n_shards=24, key="doc_id")


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmark_passages),
    ("source mixing", mixed_sources),
    ("sharding", clustered_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result has their shards."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
