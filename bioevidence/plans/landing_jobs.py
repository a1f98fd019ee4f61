"""Loading raw files as they land: JSON records, JSON responses and CSV files of unknown layout.

Each job stores what it could read as a typed table and what it could not as text, both under a
fresh run folder, and logs the paths and how many rows went where.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import ACTIVITY, ASSOCIATION_PAGE, DRUG_RESPONSE
from ..session import run_dir
from ..sources.csv_types import COLUMN_TYPE, column_types, read_texts, typed
from ..sources.json_text import read_json_lines, with_payload
from ..sources.responses import association_occurrences, drug_records

log = logging.getLogger(__name__)


def load_activities(spark: SparkSession, path: str) -> DataFrame:
    """Activity records from JSON-lines files, with broken lines set aside.

    One dataset holds both, in a partition each: ``is_broken=false`` is the typed table,
    ``is_broken=true`` has the broken lines in ``broken_text``.  A line is parsed once.
    """
    rows = read_json_lines(spark, path, ACTIVITY)
    out, seen = run_dir(spark, "activities_from_json"), Observation("lines")
    counted = rows.observe(seen, F.count(F.lit(1)).alias("all"), F.count_if("is_broken").alias("broken"))
    counted.write.partitionBy("is_broken").parquet(out)
    log.info("%s: %d lines, %d of them broken; stored in %s", path, seen.get["all"], seen.get["broken"], out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


def _set_aside(responses: DataFrame, job: str) -> DataFrame:
    """``responses`` stored with typed payloads; those with unreadable text stand in a partition of their own."""
    spark, out, seen = responses.sparkSession, run_dir(responses.sparkSession, job), Observation("responses")
    rows = responses.withColumn("is_broken", F.col("broken_text").isNotNull())
    counted = rows.observe(seen, F.count(F.lit(1)).alias("all"), F.count_if("is_broken").alias("broken"))
    counted.write.partitionBy("is_broken").parquet(out)
    log.info("%d responses, %d of them broken; stored in %s", seen.get["all"], seen.get["broken"], out)
    return spark.read.schema(rows.schema).parquet(out).where(~F.col("is_broken"))


def load_associations(pages: DataFrame) -> DataFrame:
    """Disease-target associations of response pages whose ``payload`` is JSON text."""
    return association_occurrences(_set_aside(with_payload(pages, ASSOCIATION_PAGE), "associations_from_json"))


def load_known_drugs(responses: DataFrame) -> DataFrame:
    """Known-drug records of responses whose ``payload`` is JSON text."""
    return drug_records(_set_aside(with_payload(responses, DRUG_RESPONSE), "known_drugs_from_json"))


def load_unknown_csv(spark: SparkSession, path: str) -> DataFrame:
    """The column types of all CSV files under ``path`` together, which are stored as one typed table."""
    texts = read_texts(spark, path)
    found = [] if texts is None else column_types(texts).collect()
    if found:
        out = run_dir(spark, "typed_csv")
        typed(texts, {r["column_name"]: r["column_type"] for r in found}).write.parquet(out)
        log.info("%s stored as a typed table in %s", path, out)
    return spark.createDataFrame(found, COLUMN_TYPE)
