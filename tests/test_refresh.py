"""The refresh of stored evidence tables, compared with SQL over what has landed before and after."""

from __future__ import annotations

from collections import Counter

from bioevidence.plans import activity_jobs, association_jobs, refresh_jobs
from bioevidence.sources.tables import Tables

from conftest import duck, duck_rows

TABLES = {
    "silver_activities": activity_jobs.SILVER_ACTIVITIES_SQL,
    "latest_associations": association_jobs.LATEST_ASSOCIATIONS_SQL,
    "latest_known_drugs": association_jobs.LATEST_KNOWN_DRUGS_SQL,
}
LANDED_AT = {"activities": "extracted_at", "association_pages": "fetched_at", "drug_responses": "fetched_at"}


def contents(con) -> dict[str, Counter]:
    return {name: Counter(map(repr, duck_rows(con, sql))) for name, sql in TABLES.items()}


def test_refresh_reports_what_changed_and_can_be_repeated(spark, small, tmp_path):
    con = duck(small)
    after = contents(con)
    for table, at in LANDED_AT.items():
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{small}/{table}.parquet') WHERE {at} < '2026-01-01'")
    before = contents(con)
    want = {
        (name, before[name].total(), after[name].total(), (after[name] - before[name]).total(), (before[name] - after[name]).total())
        for name in TABLES
    }
    got = refresh_jobs.evidence_refresh(spark, small, base=str(tmp_path))
    assert {tuple(r) for r in got.collect()} == want
    t = Tables(spark, small)
    late = t.activities.where("extracted_at >= timestamp_ntz'2026-01-01 00:00:00'")
    again = refresh_jobs.refresh(spark, str(tmp_path), "refresh", late, t.panel_targets, t.association_pages, t.drug_responses)
    for r in again.collect():
        assert r.n_after == after[r.table_name].total()
        assert r.table_name == "silver_activities" or (r.n_added, r.n_removed) == (0, 0)
