"""One raw CSV dataset per panel target: read the ones present and union them by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import read_csv_text

# Name of a panel target's raw dataset inside the raw folder, from its lower-case name.
RAW_DATASET = "raw_{name}.csv"


def panel_dataset_path(base: str, name: str, pattern: str = RAW_DATASET) -> str:
    """Path of the raw dataset of panel name ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{pattern.format(name=name.lower())}"


def read_panel_files(
    spark: SparkSession, base: str, names: list[str], pattern: str = RAW_DATASET
) -> DataFrame | None:
    """Read each panel name's raw CSV dataset if present, every column as text, and union them.

    ``names`` are the panel names in panel order.  Rows are tagged with the upper-case name as
    ``diana_objetivo``.  The union goes by column name, so reordered headers line up and a
    column missing from one dataset is null there.  Absent datasets are skipped; when all
    are absent the result is ``None`` and nothing downstream should be written.
    """
    frames = []
    for name in names:
        try:
            df = read_csv_text(spark, panel_dataset_path(base, name, pattern))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                continue
            raise
        frames.append(df.withColumn("diana_objetivo", F.lit(name.upper())))
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def panel_names(panel: DataFrame) -> list[str]:
    """Panel names in panel order (the panel is a small fixed table)."""
    return [r["diana_objetivo"] for r in panel.orderBy("panel_pos").select("diana_objetivo").collect()]
