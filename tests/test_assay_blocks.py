"""Assay agreement with the assays of a molecule dealt into blocks."""

from __future__ import annotations

import pytest

from bioevidence.operators import target_stats
from bioevidence.operators.target_stats import assay_agreement
from bioevidence.plans.activity_jobs import POTENCY_ASSAY_AGREEMENT_SQL
from bioevidence.sources.tables import Tables

from conftest import assert_same, duck


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_blocks_of_assays_change_nothing(spark, small, block):
    assert_same(assay_agreement(Tables(spark, small).activities, block), duck(small), POTENCY_ASSAY_AGREEMENT_SQL)


def test_more_pairs_take_more_tasks(spark, small, monkeypatch):
    monkeypatch.setattr(target_stats, "PAIRS_PER_TASK", 20)
    got = assay_agreement(Tables(spark, small).activities)
    assert got.rdd.getNumPartitions() > 8 == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same(got, duck(small), POTENCY_ASSAY_AGREEMENT_SQL)
