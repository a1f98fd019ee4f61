"""Intermediate tables in the shared folder, so that costly steps run once and survive lost executors."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bioevidence.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer if ``df`` has such a column."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def with_row_ids(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a value of its own for every row, and the name of that column.

    Rows read straight from files are known by their place there, so nothing is stored.  Others
    are stored with a number, so that it holds however often they are read.
    """
    name = unused(df, "row_id")
    try:
        place = df.metadataColumn("_metadata")
        return df.withColumn(name, F.struct(place["file_path"].alias("file"), place["row_index"].alias("at"))), name
    except AnalysisException:
        return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def documents(spark, folder: str) -> DataFrame:
    """The landed documents of a folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark, folder: str) -> DataFrame:
    """The landed web pages of a folder: page_id, url, html."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with its 0-based ``rank`` in the given order and the number of ``all_rows``.

    Rows are sorted by ranges over many tasks.  Only the row count of each range is added up in
    one place.  The sorted rows are stored, so ranks hold however often the result is read.
    """
    at = F.monotonically_increasing_id()
    rows = stored(df.orderBy(*order).withColumn("rank", at), "ranked")
    part = F.shiftright("rank", 33)
    counts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        F.col("part").alias("range_no"),
        (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
        F.sum("n").over(everything).alias("all_rows"),
    )
    # One row of three numbers per sorted range, so the rows themselves need no second shuffle.
    placed = rows.join(F.broadcast(offsets), part == offsets.range_no)
    rank = F.col("before") + F.col("rank").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("rank", rank).drop("range_no", "before")
