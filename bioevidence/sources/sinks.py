"""Writing tables and headed CSV files.

Every writer goes through Spark's output committer, so a lost executor only reruns its
tasks and a finished write is complete.  Counts are taken with ``observe`` during the write
instead of a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.literals import from_literal, to_literal

# CSV options for RFC 4180 output: quotes doubled, blanks kept, null and '' both empty.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}

# CSV options to read such output back: every column as text, quoted line breaks allowed.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as a Parquet table at ``path`` and return its row count."""
    obs = Observation("rows")
    writer = df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["n"])


NESTED = (T.ArrayType, T.MapType, T.StructType)


def text_columns(df: DataFrame, python: bool = False) -> DataFrame:
    """Turn arrays, maps and structs into text so a flat file can hold them: JSON, or Python literals."""
    cols = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, NESTED):
            value = (to_literal(value, field.dataType) if python else F.to_json(value)).alias(field.name)
        cols.append(value)
    return df.select(cols)


def write_csv(df: DataFrame, path: str, python: bool = False) -> None:
    """Write ``df`` as a headed CSV dataset; nested values are written as JSON text or as Python literals."""
    text_columns(df, python).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_literal_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV dataset whose nested values are Python literals.  An empty field is null."""
    flat = [T.StructField(f.name, T.StringType() if isinstance(f.dataType, NESTED) else f.dataType) for f in schema.fields]
    rows = read_csv_text(spark, path, T.StructType(flat))
    return rows.select(*(from_literal(f.name, f.dataType).alias(f.name) if isinstance(f.dataType, NESTED) else F.col(f.name) for f in schema.fields))


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV dataset with every column as text (or with a declared schema)."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def replace_table(df: DataFrame, name: str, path: str) -> None:
    """Create table ``name`` at ``path``, or replace it if it exists; never appends."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
