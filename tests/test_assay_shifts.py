"""Potencies corrected for their assays against the exact least-squares solution of each target."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from bioevidence.operators import assay_shifts
from bioevidence.operators.assay_shifts import adjusted_potency
from bioevidence.operators.target_stats import assay_values
from bioevidence.sources.tables import Tables

SCHEMA = "target_chembl_id string, molecule_chembl_id string, assay string, value double"


def exact(rows):
    """{(target, molecule): (assays, mean, potency)} from a dense solution."""
    found, targets = {}, defaultdict(list)
    for target, *rest in rows:
        targets[target].append(rest)
    for target, values in targets.items():
        molecules, assays = (sorted({v[i] for v in values}) for i in (0, 1))
        left, right = np.zeros((len(values) + len(assays), len(molecules) + len(assays))), np.zeros(len(values) + len(assays))
        for k, (molecule, assay, value) in enumerate(values):
            left[k, molecules.index(molecule)] = left[k, len(molecules) + assays.index(assay)] = 1
            right[k] = value
        left[len(values) :, len(molecules) :] = np.eye(len(assays))
        best = np.linalg.lstsq(left, right, rcond=None)[0]
        for i, molecule in enumerate(molecules):
            own = [v for m, _, v in values if m == molecule]
            found[target, molecule] = (len(own), sum(own) / len(own), best[i])
    return found


def assert_exact(got, rows):
    want = exact(rows)
    got = {(r.target_chembl_id, r.molecule_chembl_id): (r.n_assays, r.mean_pchembl, r.adjusted_pchembl) for r in got.collect()}
    assert got.keys() == want.keys()
    for key, (n, mean, best) in want.items():
        assert got[key][0] == n
        assert got[key][1:] == pytest.approx((mean, best), rel=1e-5)


def test_shifted_assays_and_a_chain_of_them(spark):
    rng = random.Random(1)
    rows = [("wide", f"m{i}", f"a{j}", 6 + i % 5 / 3 + j / 4 + rng.random() / 10) for i in range(60) for j in range(6) if rng.random() < 0.5]
    # Neighbours in the chain share one molecule each, so a shift has to travel all the way.
    rows += [("chain", f"m{i}", f"a{i + side}", 5.0 + side * 2 + i % 3) for i in range(25) for side in (0, 1)]
    rows += [("single", f"m{i}", "a0", 4.0 + i) for i in range(3)]
    assert_exact(adjusted_potency(spark.createDataFrame(rows, SCHEMA)), rows)


def test_landed_activities(spark, small):
    values = assay_values(Tables(spark, small).activities)
    assert_exact(adjusted_potency(values), [tuple(r) for r in values.select("target_chembl_id", "molecule_chembl_id", "assay", "value").collect()])


def test_no_values(spark):
    assert adjusted_potency(spark.createDataFrame([], SCHEMA)).collect() == []


def test_targets_that_are_solved_drop_out(spark, monkeypatch):
    """A long chain of assays takes many steps, and the simple targets beside it only few."""
    rows = [("chain", f"m{i}", f"a{i + side}", 5.0 + side * 2 + i % 3) for i in range(12) for side in (0, 1)]
    rows += [(f"pair{t}", "m", assay, value) for t in range(20) for assay, value in (("a", 5.0 + t / 10), ("b", 6.0))]
    stored = []

    def cut(df):
        df = df.localCheckpoint()
        if "is_open" in df.columns:
            stored.append(df.count())
        return df

    monkeypatch.setattr(assay_shifts, "cut_lineage", cut)
    assert_exact(adjusted_potency(spark.createDataFrame(rows, SCHEMA)), rows)
    assert stored[0] == 13 + 40 and stored[-1] == 13
