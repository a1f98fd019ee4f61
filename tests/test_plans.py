"""Physical plans: pushdown, pruning, broadcast of the panel, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from bioevidence.operators import activities as A
from bioevidence.operators import associations as AS
from bioevidence.plans import association_jobs
from bioevidence.sources.responses import association_occurrences
from bioevidence.sources.tables import Tables

from conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_silver_pushes_filters_prunes_columns_and_broadcasts_the_panel(tables):
    text = plan(A.silver(tables.activities, tables.panel_targets))
    assert "EqualTo(standard_type,IC50)" in text and "EqualTo(standard_units,nM)" in text
    assert "BroadcastHashJoin" in text
    scan = text.split("ReadSchema:")[1].split("\n")[0]
    assert "assay_description" not in scan and "ligand_efficiency" not in scan
    assert "EvalPython" not in text


def test_top_n_limits_each_task_before_the_shuffle(tables):
    top = AS.rank_within_disease(AS.latest(association_occurrences(tables.association_pages)), 100)
    assert "WindowGroupLimit" in plan(top)


def test_disease_filter_reaches_the_scan_of_the_pages(spark):
    rows = association_jobs.current_associations(spark, data_dir("sf0.01"), ["score"]).where("disease_id = 'X'")
    scan = next(part for part in plan(rows).split("\n\n") if "PushedFilters" in part)
    assert "EqualTo" in scan and "disease.id" in scan


def test_counting_targets_builds_and_shuffles_no_score_maps(spark):
    text = plan(association_jobs.disease_target_counts(spark, data_dir("sf0.01")))
    assert "map_from_entries" not in text and "datatype_scores" not in text and "target_classes" not in text
