"""CSV files of unknown layout, read as one typed table.

Types are found over all files together, so a column that holds whole numbers in one file and
decimals in another is a double in both, and codes with leading zeros stay text.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import file_system
from .sinks import CSV_READ_OPTIONS

# Digits without leading zeros, and the same with a fraction and an exponent.  Blanks count.
_WHOLE = r"^-?(0|[1-9][0-9]*)\z"
_DECIMAL = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
COLUMN_TYPE = "column_name string, column_type string, n_values bigint"


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their column names.  Only the first line of each file is read."""
    found: dict[tuple[str, ...], list[str]] = {}
    java = spark._jvm.java.io
    for file in sorted(spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()):
        store, at = file_system(spark, file)
        lines = java.BufferedReader(java.InputStreamReader(store.open(at), "UTF-8"))
        line = lines.readLine()
        lines.close()
        if line:
            found.setdefault(tuple(next(csv.reader([line.removeprefix("﻿")]))), []).append(file)
    return found


def read_texts(spark: SparkSession, path: str) -> DataFrame | None:
    """All files as one table of text, joined by column name; None without files.

    Empty fields are null, and so are columns that a file lacks.
    """
    table = None
    for header, files in files_by_header(spark, path).items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        part = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(files)
        table = part if table is None else table.unionByName(part, allowMissingColumns=True)
    return table and table.select(*(F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in table.columns))


def column_types(texts: DataFrame) -> DataFrame:
    """(column_name, column_type, n_values): the narrowest of bigint, double and string that fits all values.

    A column without values is a string.  All columns are judged in one pass.
    """

    def judged(name: str) -> Column:
        value = F.col(f"`{name}`")
        whole = F.when(value.isNotNull(), value.rlike(_WHOLE) & value.try_cast("bigint").isNotNull())
        kind = F.when(F.bool_and(whole), F.lit("bigint")).when(F.bool_and(value.rlike(_DECIMAL)), F.lit("double")).otherwise(F.lit("string"))
        return F.struct(F.lit(name).alias("column_name"), kind.alias("column_type"), F.count(value).alias("n_values"))

    return texts.agg(F.array(*map(judged, texts.columns)).alias("found")).select(F.inline("found"))


def typed(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    """``texts`` with the type found for each column."""
    return texts.select(*(F.col(f"`{c}`").cast(types[c]).alias(c) for c in texts.columns))
