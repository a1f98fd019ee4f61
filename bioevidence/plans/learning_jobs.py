"""Learning jobs: potency tier and pChEMBL from structure, association score from evidence.

Each job trains on the rows its split rule marks as training rows and returns one row per
held-out test row with the actual and predicted value, so quality can be measured on
molecules (or disease–target pairs) the model has never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activities as A
from ..operators import learning as L
from ..sources.tables import Tables
from .association_jobs import current_associations


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.published(A.silver(t.activities, t.panel_targets))


def potency_tier_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted potency tier of each held-out measurement, from structure and target."""
    rows = _silver(spark, folder).withColumn("_test", L.held_out_molecule())
    model = L.fit_tier_classifier(rows.where(~F.col("_test")))
    pred = L.predict_tier(model, rows.where(F.col("_test")))
    return pred.select("id_farmaco", "diana_objetivo", F.col("nivel_potencia").alias("actual"), "predicted")


def pchembl_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted pChEMBL of each held-out measurement, from structure and target."""
    rows = _silver(spark, folder).withColumn("_test", L.held_out_molecule())
    model = L.fit_pchembl_regressor(rows.where(~F.col("_test")))
    pred = L.predict_pchembl(model, rows.where(F.col("_test")))
    return pred.select("id_farmaco", "diana_objetivo", "pchembl", F.col("prediction").alias("predicted_pchembl"))


def association_score_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted overall association score of each held-out disease–target pair."""
    rows = current_associations(spark, folder, ["score", "datatype_scores"]).withColumn("_test", L.held_out_pair())
    model = L.fit_score_regressor(rows.where(~F.col("_test") & F.col("score").isNotNull()))
    pred = L.predict_score(model, rows.where(F.col("_test")))
    return pred.select("disease_id", "target_id", "score", F.col("prediction").alias("predicted_score"))
