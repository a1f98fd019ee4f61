"""Supervised models of potency and association evidence, trained with Spark ML.

Molecules are described by hashed character n-grams of their SMILES (1- to 3-grams) and the
target by a one-hot code; hashing keeps the feature space fixed whatever the number of
molecules, and training runs as distributed Spark ML jobs.  Rows are split into train and
test by a rule on the ids, so a molecule (or target) is never in both.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import score_of

# Datatype evidence ids of the association scores, the regressor's features.
DATATYPES = [
    "genetic_association",
    "somatic_mutation",
    "known_drug",
    "affected_pathway",
    "literature",
    "rna_expression",
    "animal_model",
]


def held_out_molecule(id_col: str = "id_farmaco") -> Column:
    """Test rows: the digits of the molecule id, read as an integer, are 8 or 9 modulo 10."""
    digits = F.regexp_replace(F.col(id_col), "[^0-9]", "")
    last = F.substring(digits, -1, 1).try_cast("int")
    return F.coalesce(last.isin(8, 9), F.lit(False))


def held_out_pair(a: str = "disease_id", b: str = "target_id") -> Column:
    """Test rows: last digit of ``a`` plus last digit of ``b`` is 8 or 9 modulo 10."""
    da = F.substring(F.regexp_replace(F.col(a), "[^0-9]", ""), -1, 1).try_cast("int")
    db = F.substring(F.regexp_replace(F.col(b), "[^0-9]", ""), -1, 1).try_cast("int")
    return F.coalesce(F.pmod(da + db, F.lit(10)).isin(8, 9), F.lit(False))


def structure_features() -> list:
    """Stages turning ``smiles`` and ``diana_objetivo`` into a ``features`` vector."""
    return [
        NGram(n=2, inputCol="_chars", outputCol="_g2"),
        NGram(n=3, inputCol="_chars", outputCol="_g3"),
        HashingTF(inputCol="_chars", outputCol="_h1", numFeatures=1 << 8),
        HashingTF(inputCol="_g2", outputCol="_h2", numFeatures=1 << 12),
        HashingTF(inputCol="_g3", outputCol="_h3", numFeatures=1 << 13),
        StringIndexer(inputCol="diana_objetivo", outputCol="_target_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="_target_ix", outputCol="_target_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["_h1", "_h2", "_h3", "_target_vec"], outputCol="features"),
    ]


def _with_chars(df: DataFrame) -> DataFrame:
    return df.withColumn("_chars", F.split(F.coalesce(F.col("smiles"), F.lit("")), ""))


def fit_tier_classifier(train: DataFrame) -> PipelineModel:
    """Multinomial logistic regression of ``nivel_potencia`` on structure and target."""
    stages = structure_features() + [
        StringIndexer(inputCol="nivel_potencia", outputCol="_label"),
        LogisticRegression(labelCol="_label", featuresCol="features", regParam=0.05, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(_with_chars(train))


def predict_tier(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted`` tier names."""
    labels = model.stages[-2].labels
    out = model.transform(_with_chars(rows))
    out = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(out)
    return out


def fit_pchembl_regressor(train: DataFrame) -> PipelineModel:
    """Ridge regression of ``pchembl`` on structure and target."""
    stages = structure_features() + [
        LinearRegression(labelCol="pchembl", featuresCol="features", regParam=0.1, elasticNetParam=0.0, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(_with_chars(train))


def predict_pchembl(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(_with_chars(rows))


def evidence_features(assoc: DataFrame) -> DataFrame:
    """One column per datatype score (0.0 when absent) and their ``features`` vector."""
    cols = [score_of(F.col("datatype_scores"), k).alias(f"_dt_{k}") for k in DATATYPES]
    wide = assoc.select("*", *cols)
    return VectorAssembler(inputCols=[f"_dt_{k}" for k in DATATYPES], outputCol="features").transform(wide)


def fit_score_regressor(train: DataFrame) -> PipelineModel:
    """Gradient-boosted trees of the overall score on the datatype scores."""
    gbt = GBTRegressor(labelCol="score", featuresCol="features", maxIter=60, maxDepth=4, seed=7)
    return Pipeline(stages=[gbt]).fit(evidence_features(train))


def predict_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(evidence_features(rows))
