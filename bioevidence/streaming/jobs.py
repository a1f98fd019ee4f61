"""Streaming jobs: the silver layer, the molecule profile and daily landing counts.

All three read the activity records as a stream with the declared schema, keep their
progress (and aggregation state) in a checkpoint folder under the session's shared working
folder, and can be stopped and restarted without losing or repeating rows.  Run with
``trigger(availableNow=True)`` they process everything landed so far and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import lenient_number
from ..operators import activities as A
from ..operators.molecules import first_name, targets_in_panel_order
from ..session import lasting_dir
from ..sources.tables import Tables, table_path
from .sources import activity_stream
from .upserts import batch_writer, compact, current_rows

# How long a landing day stays open for late records (records land up to 45 days late).
DAY_LATENESS = "46 days"


def utc_instant(wall_clock: str) -> F.Column:
    """The instant of a UTC wall-clock time (``TIMESTAMP_NTZ``), whatever the session time zone.

    Event-time watermarks need an instant; a plain cast would read the wall clock in the
    session's zone instead of UTC.
    """
    c = F.col(wall_clock)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )


def start_silver_stream(
    spark: SparkSession, source: str, panel: DataFrame, sink: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append the silver rows of streamed activity records to the Parquet table ``sink``.

    The file sink commits each micro-batch in its metadata log together with the source
    offsets in ``checkpoint``, so a restart resumes after the last committed batch: no row
    is lost and none is written twice.  Late records are treated like any other.
    """
    rows = A.silver(activity_stream(spark, source, max_files_per_trigger), panel)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def start_profile_stream(
    spark: SparkSession, source: str, panel: DataFrame, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-molecule profile current in ``table`` as activity records stream in.

    The aggregation state (counts, sums, the panel-bounded target set and the first row by
    (panel_pos, activity_id)) lives in the checkpoint, so a late record updates its
    molecule's name and target list exactly as a batch rerun would.
    """
    rows = A.silver(activity_stream(spark, source, max_files_per_trigger), panel)
    profile = rows.groupBy("id_farmaco").agg(
        F.count(F.lit(1)).alias("num_apariciones"),
        targets_in_panel_order().alias("lista_dianas"),
        F.avg("pchembl").alias("potencia_media"),
        F.max("pchembl").alias("max_pchembl"),
        first_name().alias("nombre"),
    )
    writer = profile.writeStream.outputMode("update").foreachBatch(batch_writer(table)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_daily_counts_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, lateness: str = DAY_LATENESS,
) -> StreamingQuery:
    """Keep landed-record counts per (UTC day of ``extracted_at``, target) current in ``table``.

    Days are one-day tumbling windows over the landing instant, which start at UTC midnight;
    the watermark keeps each day open for ``lateness`` after the latest landing time seen,
    then drops its state.
    """
    rows = activity_stream(spark, source, max_files_per_trigger).withColumn("_landed", utc_instant("extracted_at"))
    p = lenient_number("pchembl_value")
    counts = (
        rows.withWatermark("_landed", lateness)
        .groupBy(F.window("_landed", "1 day").alias("w"), "target_chembl_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.coalesce(A.is_selected_measurement(), F.lit(False))).alias("n_ic50_nm"),
            F.count_if(F.coalesce(p > 0, F.lit(False))).alias("n_pchembl"),
        )
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")).alias("day"),
            "target_chembl_id",
            "n_rows",
            "n_ic50_nm",
            "n_pchembl",
        )
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(batch_writer(table)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_profile(spark: SparkSession, table: str) -> DataFrame:
    """The current molecule profile kept by :func:`start_profile_stream`."""
    cur = current_rows(spark, table, ["id_farmaco"])
    return cur.select(
        "id_farmaco",
        "num_apariciones",
        F.size("lista_dianas").cast("bigint").alias("num_dianas"),
        "lista_dianas",
        "potencia_media",
        "max_pchembl",
        "nombre",
    )


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current daily landing counts kept by :func:`start_daily_counts_stream`."""
    return current_rows(spark, table, ["day", "target_chembl_id"])


def silver_activities_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Silver layer maintained from the landed activities read as a stream, until caught up."""
    base = lasting_dir(spark, "silver_stream", folder)
    panel = Tables(spark, folder).panel_targets
    q = start_silver_stream(spark, table_path(folder, "activities"), panel, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return A.published(spark.read.parquet(f"{base}/table"))


def molecule_profile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-molecule profile kept current from the streamed activities, until caught up."""
    base = lasting_dir(spark, "profile_stream", folder)
    panel = Tables(spark, folder).panel_targets
    q = start_profile_stream(spark, table_path(folder, "activities"), panel, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    compact(spark, f"{base}/table", ["id_farmaco"])
    return read_profile(spark, f"{base}/table")


def daily_extract_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records per UTC day and target, kept current from the stream, until caught up."""
    base = lasting_dir(spark, "daily_counts_stream", folder)
    q = start_daily_counts_stream(spark, table_path(folder, "activities"), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    compact(spark, f"{base}/table", ["day", "target_chembl_id"])
    return read_daily_counts(spark, f"{base}/table")


DAILY_EXTRACT_COUNTS_STREAM_SQL = """
SELECT CAST(extracted_at AS DATE) AS day, target_chembl_id, count(*) AS n_rows,
       count(*) FILTER (WHERE standard_type = 'IC50' AND standard_units = 'nM') AS n_ic50_nm,
       count(*) FILTER (WHERE TRY_CAST(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) > 0) AS n_pchembl
FROM activities GROUP BY 1, 2
"""
