"""The shared working folder comes from the session, and jobs leave session settings alone."""

from __future__ import annotations

from bioevidence.plans import activity_jobs as AJ
from bioevidence.session import run_dir, shared_root

from conftest import data_dir

WATCHED = [
    "spark.sql.ansi.enabled",
    "spark.sql.shuffle.partitions",
    "spark.sql.session.timeZone",
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.mapKeyDedupPolicy",
]


def test_shared_root_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert configured.rstrip("/").split("/")[-1] in shared_root(spark)


def test_every_run_gets_its_own_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))


def test_jobs_do_not_change_session_settings(spark):
    before = {k: spark.conf.get(k, None) for k in WATCHED}
    AJ.multitarget_candidates(spark, data_dir("sf0.001")).count()
    AJ.target_potency_stats(spark, data_dir("sf0.001")).count()
    assert {k: spark.conf.get(k, None) for k in WATCHED} == before
