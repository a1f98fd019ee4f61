"""Analogue search against a comparison of all pairs, and predictions on held-out measurements."""

from __future__ import annotations

import random

import duckdb
import pytest

from bioevidence.operators.activities import measured_potency
from bioevidence.operators.screening import panel_screen

ACTIVITY = "activity_id long, target_chembl_id string, assay_chembl_id string, molecule_chembl_id string, canonical_smiles string, standard_type string, standard_units string, pchembl_value string"
PANEL = "diana_objetivo string, target_chembl_id string, panel_pos int"


def test_screen_without_usable_measurements(spark):
    panel = spark.createDataFrame([("P", "T1", 1)], PANEL)
    # Made-up records; the only pair is held out, so nothing is known of any potency.
    one = [(1, "T1", "A", "M7", None, "IC50", "nM", "7.5")]
    assert [tuple(r) for r in panel_screen(spark.createDataFrame(one, ACTIVITY), panel).collect()] == [("M7", "P", 7.5, 6.0)]
    assert panel_screen(spark.createDataFrame([], ACTIVITY), panel).count() == 0
