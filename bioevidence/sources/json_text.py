"""Records and responses that land as JSON text.

Text that cannot be read never stops a load and never gets lost: it is set aside as it landed.
Fields that the declared schema doesn't name are ignored, and absent ones are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNREAD = "_unread_text"


def _landed_type(field: T.StructField) -> T.StructField:
    """Times are read as text first, so that every fraction of a second is accepted."""
    timed = isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType))
    return T.StructField(field.name, T.StringType() if timed else field.dataType)


def json_records(lines: DataFrame, schema: T.StructType, text: str = "value") -> DataFrame:
    """One row per line of JSON: the columns of ``schema``, ``is_broken`` and ``broken_text``.

    A line is broken if it isn't one whole JSON object or if a value doesn't fit its column.  It
    has null in all columns of the schema and keeps its text in ``broken_text``.
    """
    landed = T.StructType([*map(_landed_type, schema.fields), T.StructField(_UNREAD, T.StringType())])
    record = F.from_json(text, landed, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _UNREAD})
    read = lines.select(F.col(text).alias("_line"), record.alias("_record"))
    values = {f.name: F.col("_record").getField(f.name) for f in schema.fields}
    typed = {f.name: values[f.name].try_cast(f.dataType) for f in schema.fields}
    times = [f.name for f in schema.fields if _landed_type(f).dataType != f.dataType]
    misfit = [values[c].isNotNull() & typed[c].isNull() for c in times]
    # The reader takes the first value of a line and passes over what follows, so that is looked for here.
    line = F.trim("_line", F.lit(" \t\r"))
    alone = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    whole = line.startswith("{") & line.endswith("}") & alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    broken = ~whole | F.col("_record").isNull() | F.col(f"_record.{_UNREAD}").isNotNull()
    for wrong in misfit:
        broken = broken | wrong
    read = read.withColumn("is_broken", F.coalesce(broken, F.lit(True)))
    return read.select(
        *(F.when(~F.col("is_broken"), column).alias(name) for name, column in typed.items()),
        "is_broken",
        F.when(F.col("is_broken"), F.col("_line")).alias("broken_text"),
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of the JSON-lines files under ``path``, as :func:`json_records` gives them."""
    return json_records(spark.read.option("lineSep", "\n").text(path), schema)


def typed_payload(text: Column | str, schema: T.DataType) -> Column:
    """A response's JSON text as a value of the declared ``schema``, null if it cannot be read.

    The text may differ from the schema in any object: new fields are ignored, absent ones are
    null, and a value of another type is cast ('0.5' gives 0.5), or null if it has no such meaning.
    """
    return F.try_variant_get(F.try_parse_json(text), "$", schema.simpleString())


def with_payload(responses: DataFrame, schema: T.StructType) -> DataFrame:
    """Responses whose ``payload`` is JSON text, with the typed payload that ``schema`` declares for them.

    ``broken_text`` is the text of a payload that cannot be read, else null.  A failed request
    without any payload isn't broken.
    """
    text = F.col("payload")
    unread = text.isNotNull() & F.try_parse_json(text).isNull()
    return responses.withColumns({"payload": typed_payload(text, schema["payload"].dataType), "broken_text": F.when(unread, text)})
