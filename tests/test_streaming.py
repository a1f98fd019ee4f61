"""Streaming jobs: several micro-batches, a restart with new files, and a rerun with none."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from bioevidence.plans import activity_jobs as AJ
from bioevidence.schemas import SILVER_COLUMNS
from bioevidence.sources.tables import Tables
from bioevidence.streaming import jobs as ST

from conftest import assert_same, data_dir, duck


@pytest.fixture(scope="module")
def landing(spark):
    """The odd activities landed as three files by landing day, so late rows arrive out of order."""
    folder = data_dir("odd")
    acts = Tables(spark, folder).activities
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = F.to_date("extracted_at").cast("string")
    bounds = sorted(r[0] for r in acts.select(day.alias("d")).distinct().collect())
    cuts = [bounds[len(bounds) // 3], bounds[2 * len(bounds) // 3]]
    chunks = [day < cuts[0], (day >= cuts[0]) & (day < cuts[1]), day >= cuts[1]]
    for cond in chunks:
        acts.where(cond).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    return folder, f"{base}/landing", base


def _run_twice(start, landing_dir, base, **kw):
    """Process the files present, then run again on the same checkpoint with nothing new."""
    q = start(landing_dir, f"{base}/out", f"{base}/ck", max_files_per_trigger=1, **kw)
    q.awaitTermination()
    q = start(landing_dir, f"{base}/out", f"{base}/ck", max_files_per_trigger=1, **kw)
    q.awaitTermination()


def test_silver_stream_restart_neither_loses_nor_repeats(spark, landing):
    folder, landing_dir, _ = landing
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    panel = Tables(spark, folder).panel_targets
    _run_twice(lambda src, sink, ck, **kw: ST.start_silver_stream(spark, src, panel, sink, ck, **kw), landing_dir, base)
    got = spark.read.parquet(f"{base}/out").select(*SILVER_COLUMNS)
    assert_same(got, duck(folder), AJ.SILVER_ACTIVITIES_SQL)


def test_profile_stream_follows_row_order_not_arrival(spark, landing):
    folder, landing_dir, _ = landing
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    panel = Tables(spark, folder).panel_targets
    _run_twice(lambda src, sink, ck, **kw: ST.start_profile_stream(spark, src, panel, sink, ck, **kw), landing_dir, base)
    assert_same(ST.read_profile(spark, f"{base}/out"), duck(folder), AJ.MOLECULE_PROFILE_SQL)


def test_daily_counts_stream_counts_late_rows_in_their_day(spark, landing):
    folder, landing_dir, _ = landing
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _run_twice(lambda src, sink, ck, **kw: ST.start_daily_counts_stream(spark, src, sink, ck, **kw), landing_dir, base)
    assert_same(ST.read_daily_counts(spark, f"{base}/out"), duck(folder), ST.DAILY_EXTRACT_COUNTS_STREAM_SQL)


def _activities_on(spark, folder, day, n, first_id):
    """``n`` made-up copies of one landed record, landed at noon of ``day``."""
    one = Tables(spark, folder).activities.limit(1)
    copies = one.withColumn("activity_id", F.explode(F.sequence(F.lit(first_id), F.lit(first_id + n - 1)))).withColumn("activity_id", F.col("activity_id").cast("long"))
    return copies.withColumn("extracted_at", F.lit(f"{day} 12:00:00").cast("timestamp_ntz")).coalesce(1)


def test_registered_stream_resumes_and_counts_late_rows_in_their_day(spark):
    """Files land between runs: late ones within the allowed lateness count, older ones are dropped."""
    folder, landing = data_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = []
    for i, (day, n) in enumerate([("2026-03-01", 5), ("2026-02-10", 3), ("2026-03-02", 1), ("2025-06-01", 4)]):
        _activities_on(spark, folder, day, n, 100 * i).write.mode("append").parquet(f"{landing}/activities.parquet")
        got.append({str(r.day): r.n_rows for r in ST.daily_extract_counts_stream(spark, landing).collect()})
    assert got[0] == {"2026-03-01": 5}
    assert got[1] == {"2026-03-01": 5, "2026-02-10": 3}
    assert got[3] == got[2] == {"2026-03-01": 5, "2026-02-10": 3, "2026-03-02": 1}


def test_compacted_updates_give_the_same_table(spark):
    from bioevidence.streaming import upserts as U

    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    write, want = U.batch_writer(path), {}
    for batch in range(7):
        rows = [(k, batch * 10 + k) for k in range(batch, batch + 3)]
        want |= dict(rows)
        write(spark.createDataFrame(rows, "k int, v int"), batch)
        U.compact(spark, path, ["k"], batches=3)
        assert dict(tuple(r) for r in U.current_rows(spark, path, ["k"]).collect()) == want
    assert U._since_base(spark, path)[0].select("batch_id").distinct().count() < 3


@pytest.mark.parametrize("job", [ST.silver_activities_stream, ST.molecule_profile_stream, ST.daily_extract_counts_stream])
def test_nothing_landed_gives_empty_tables(spark, small, job):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, small)
    t.activities.limit(0).write.parquet(f"{folder}/activities.parquet")
    t.panel_targets.write.parquet(f"{folder}/panel_targets.parquet")
    assert job(spark, folder).collect() == []
