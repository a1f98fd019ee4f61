"""Idempotent merges, dynamic partition overwrite, CSV round trips and panel-file scans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bioevidence.operators import associations as AS
from bioevidence.plans import activity_jobs as AJ
from bioevidence.plans import association_jobs as SJ
from bioevidence.plans import quality_jobs as QJ
from bioevidence.sources.panel_files import panel_dataset_path, read_panel_files
from bioevidence.sources.responses import association_occurrences
from bioevidence.sources.sinks import read_csv_text, write_csv
from bioevidence.sources.tables import Tables

from conftest import data_dir, spark_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _bag(df, drop=()):
    return sorted(spark_rows(df.drop(*drop)), key=repr)


def test_latest_associations_any_grouping_order_or_repeat(spark, folder):
    pages = Tables(spark, folder).association_pages
    occ = association_occurrences(pages)
    whole = AS.latest(occ)
    early = occ.where(F.col("response_id") % 2 == 0)
    late = occ.where(F.col("response_id") % 2 == 1)
    step = AS.latest(early, AS.latest(late))
    again = AS.latest(occ, whole)
    assert _bag(whole) == _bag(step) == _bag(again)


def test_merge_associations_writes_new_table_and_repeat_is_noop(spark, folder):
    pages = Tables(spark, folder).association_pages
    base = _fresh()
    first = SJ.merge_associations(spark, pages.where(F.col("response_id") % 3 == 0), None, f"{base}/v1")
    second = SJ.merge_associations(spark, pages, f"{base}/v1", f"{base}/v2")
    third = SJ.merge_associations(spark, pages, f"{base}/v2", f"{base}/v3")
    assert first.count() > 0
    assert _bag(second) == _bag(third) == _bag(AS.latest(association_occurrences(pages)))


def test_known_drugs_merge_later_valid_response_wins_and_repeat_is_noop(spark, folder):
    resp = Tables(spark, folder).drug_responses
    base = _fresh()
    a = resp.where(F.col("response_id") % 2 == 0)
    b = resp.where(F.col("response_id") % 2 == 1)
    SJ.merge_known_drugs(spark, b, None, f"{base}/v1")
    two_steps = SJ.merge_known_drugs(spark, a, f"{base}/v1", f"{base}/v2")
    repeated = SJ.merge_known_drugs(spark, resp, f"{base}/v2", f"{base}/v3")
    whole = SJ.latest_known_drugs(spark, folder)
    assert _bag(two_steps) == _bag(repeated) == _bag(whole)


def test_incremental_silver_merge_repeat_gives_same_table(spark, folder):
    out = os.path.join(_fresh(), "silver")
    once = _bag(QJ.silver_incremental_merge(spark, folder, out=out))
    twice = _bag(QJ.silver_incremental_merge(spark, folder, out=out))
    assert once == twice == _bag(AJ.silver_activities(spark, folder))


def test_extract_panel_keeps_datasets_of_names_without_rows(spark, folder, tmp_path):
    out = str(tmp_path / "raw")
    full = AJ.extract_panel_activities(spark, folder, out=out)
    names = {r[0] for r in full.select("diana_objetivo").distinct().collect()}
    assert len(names) >= 2
    keep = sorted(names)[0]
    before = spark.read.parquet(out).where(F.col("diana_objetivo") == keep).count()
    # A second landing holding rows of the other names only: the kept name's dataset must survive.
    other = os.path.join(_fresh(), "landing")
    t = Tables(spark, folder)
    panel = t.panel_targets
    drop_ids = [r[0] for r in panel.where(F.col("diana_objetivo") == keep).select("target_chembl_id").collect()]
    t.activities.where(~F.col("target_chembl_id").isin(drop_ids)).write.parquet(f"{other}/activities.parquet")
    panel.write.parquet(f"{other}/panel_targets.parquet")
    second = AJ.extract_panel_activities(spark, other, out=out)
    assert keep not in {r[0] for r in second.select("diana_objetivo").distinct().collect()}
    assert spark.read.parquet(out).where(F.col("diana_objetivo") == keep).count() == before
    current = AJ.raw_datasets(spark, out)
    assert current.where(F.col("diana_objetivo") == keep).count() == before
    assert _bag(current.where(F.col("diana_objetivo") != keep).select(*second.columns)) == _bag(second)
    again = AJ.extract_panel_activities(spark, other, out=out)
    assert _bag(again) == _bag(second)


# Made-up text for the test: awkward characters a CSV writer must quote or keep.
AWKWARD = [
    ("1", "a,b", 'say "hi"', "line one\nline two", "ends with \\", " padded "),
    ("2", "émoji 🧪", "", None, "tab\there", "\\\"mixed\\\""),
    ("3", "crlf\r\nend", "'single'", "#hash", ",", '"'),
]


def test_csv_round_trip_keeps_awkward_text(spark):
    cols = ["a", "b", "c", "d", "e", "f"]
    df = spark.createDataFrame(AWKWARD, ",".join(f"{c} string" for c in cols))
    path = os.path.join(_fresh(), "awkward")
    write_csv(df, path)
    back = read_csv_text(spark, path)
    assert back.columns == cols
    want = sorted([tuple(None if v == "" else v for v in row) for row in AWKWARD])
    assert sorted(tuple(r) for r in back.collect()) == want


def test_panel_files_skip_absent_and_align_by_name(spark):
    base = _fresh()
    full = spark.createDataFrame([("1", "m1", "5"), ("2", "m2", None)], "activity_id string, molecule_chembl_id string, standard_value string")
    write_csv(full, panel_dataset_path(base, "AAA"))
    reordered = spark.createDataFrame([("7", "3"),], "standard_value string, activity_id string")
    write_csv(reordered, panel_dataset_path(base, "CCC"))
    got = read_panel_files(spark, base, ["AAA", "BBB", "CCC"])
    rows = sorted(tuple(r) for r in got.select("diana_objetivo", "activity_id", "molecule_chembl_id", "standard_value").collect())
    assert rows == [("AAA", "1", "m1", "5"), ("AAA", "2", "m2", None), ("CCC", "3", None, "7")]
    assert read_panel_files(spark, base, ["XXX", "YYY"]) is None


def test_later_runs_merge_into_the_stored_tables(spark, folder):
    """New pages and responses land between two runs over the same folder; the tables keep what left it."""
    landing, t = _fresh(), Tables(spark, folder)
    jobs = {"association_pages": SJ.latest_associations, "drug_responses": SJ.latest_known_drugs}
    for table, job in jobs.items():
        landed, half = getattr(t, table), F.col("response_id") % 2 == 0
        landed.where(half).write.parquet(f"{landing}/{table}.parquet")
        first = job(spark, landing)
        kept = _bag(first)
        landed.where(~half).write.mode("overwrite").parquet(f"{landing}/{table}.parquet")
        spark.catalog.refreshByPath(f"{landing}/{table}.parquet")
        assert _bag(job(spark, landing)) == _bag(job(spark, folder)) != kept
        assert _bag(first) == kept


def test_target_file_reloads_as_the_table(spark, folder):
    want = SJ.top_targets(spark, folder)
    got = SJ.top_targets_reload(spark, folder)
    assert got.dtypes == want.dtypes
    assert _bag(got) == _bag(want.replace("", None, ["gene_symbol", "gene_name"]))


def test_job_fails_for_a_disease_without_pages_and_for_an_unknown_gene(spark, folder):
    pages = Tables(spark, folder).association_pages
    with pytest.raises(LookupError, match="EFO_none"):
        SJ.require_usable(pages, spark.createDataFrame([("EFO_none",)], "disease_id string"))
    with pytest.raises(LookupError, match="no such gene"):
        AJ.sample_gene_activities(spark, folder, gene="no such gene")


def test_catalog_table_is_replaced_by_a_second_run(spark, folder):
    first = {tuple(r) for r in AJ.gold_activity_summary(spark, folder, "replaced_by_test").collect()}
    assert {tuple(r) for r in AJ.gold_activity_summary(spark, folder, "replaced_by_test").collect()} == first
