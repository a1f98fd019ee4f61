"""Activity records read as a stream, with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import ACTIVITY
from ..session import file_system


def activity_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the activity records landed under ``path`` (a folder of Parquet files, or one file).

    The schema is declared, never inferred, so a new file with drifted columns cannot change
    the stream's types.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(ACTIVITY).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    store, at = file_system(spark, path)
    if store.getFileStatus(at).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(parent)
    return reader.load(path)
