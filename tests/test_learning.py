"""Learning jobs beat their simple baselines on held-out molecules and targets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bioevidence.operators import activities as A
from bioevidence.operators import learning as L
from bioevidence.plans import learning_jobs as LJ
from bioevidence.plans.association_jobs import current_associations
from bioevidence.sources.tables import Tables

from conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def silver(spark, folder):
    t = Tables(spark, folder)
    return A.published(A.silver(t.activities, t.panel_targets)).withColumn("_test", L.held_out_molecule())


def test_test_rows_are_the_held_out_molecules(silver):
    ids = [r[0] for r in silver.where(F.col("_test")).select("id_farmaco").distinct().collect()]
    assert ids and all(int("".join(c for c in i if c.isdigit())) % 10 in (8, 9) for i in ids)


def test_tier_classifier_beats_majority_class(spark, folder, silver):
    out = LJ.potency_tier_classifier(spark, folder).toPandas()
    assert len(out) == silver.where(F.col("_test")).count()
    majority = silver.where(~F.col("_test")).groupBy("nivel_potencia").count().orderBy(F.desc("count")).first()[0]
    accuracy = (out.actual == out.predicted).mean()
    assert accuracy >= (out.actual == majority).mean() + 0.05
    assert set(out.predicted) <= {"Muy Alta", "Media", "Baja"}


def test_pchembl_regressor_beats_per_target_mean(spark, folder, silver):
    out = LJ.pchembl_regressor(spark, folder).toPandas()
    means = silver.where(~F.col("_test")).groupBy("diana_objetivo").agg(F.avg("pchembl").alias("mu")).toPandas()
    base = out.diana_objetivo.map(dict(zip(means.diana_objetivo, means.mu)))
    rmse = np.sqrt(((out.pchembl - out.predicted_pchembl) ** 2).mean())
    assert rmse <= 0.95 * np.sqrt(((out.pchembl - base) ** 2).mean())


def test_association_regressor_halves_mean_error(spark, folder):
    out = LJ.association_score_regressor(spark, folder).toPandas()
    assoc = current_associations(spark, folder).withColumn("_test", L.held_out_pair())
    mean = assoc.where(~F.col("_test") & F.col("score").isNotNull()).agg(F.avg("score")).first()[0]
    assert (out.score - out.predicted_score).abs().mean() <= 0.5 * (out.score - mean).abs().mean()
