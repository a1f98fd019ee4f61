"""Disease–target associations: the current association, top-N ranking and classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import first_label, round_exact, score_of
from ..schemas import (
    CATEGORY_CLINICAL,
    CATEGORY_GENETIC,
    CATEGORY_INVESTIGATION,
    CATEGORY_LITERATURE,
)

# Columns of the current-association table; ``row_pos`` is kept to break ties on re-merge.
LATEST_COLUMNS = [
    "disease_id",
    "target_id",
    "symbol",
    "name",
    "score",
    "datatype_scores",
    "datasource_scores",
    "target_classes",
    "fetched_at",
    "response_id",
]

# Datatype evidence read by the top-targets table: genetic, clinical and literature.
DATATYPE_EVIDENCE = {"genetic": ["genetic_association"], "clinical": ["known_drug"], "literature": ["literature"]}
# Datasource evidence read by the landscape: the larger of the two genetic sources.
DATASOURCE_EVIDENCE = {
    "genetic": ["ot_genetics_portal", "gene_burden"],
    "clinical": ["known_drug"],
    "literature": ["europepmc"],
}

# Thresholds of the landscape categories, tested on rounded scores.
GENETIC_HIGH = 0.3
CLINICAL_HIGH = 0.4
GENETIC_LOW = 0.1
LITERATURE_HIGH = 0.4


def _recency() -> Column:
    """Order of occurrences: later fetch, then larger response id, then earlier row."""
    return F.struct(F.col("fetched_at"), F.col("response_id"), (-F.col("row_pos")).alias("neg_row_pos"))


def latest(occurrences: DataFrame, current: DataFrame | None = None, carry: list[str] | None = None) -> DataFrame:
    """The current association of each (disease, target): its most recent occurrence.

    ``current`` is an earlier result of this function; merging new occurrences into it gives
    the same table as computing over all occurrences at once, in any grouping or order, and
    merging the same occurrences twice changes nothing (the winner is an argmax over a total
    order).  The result keeps ``row_pos`` for later merges, or
    has just the columns ``carry`` beside the two keys.
    """
    keys = ["disease_id", "target_id"]
    cols = LATEST_COLUMNS + ["row_pos"]
    rows = occurrences.select(*cols)
    if current is not None:
        rows = rows.unionByName(current.select(*cols))
    # The keys come from the grouping itself, so a filter on them reaches the scan.
    kept = carry or [c for c in cols if c not in keys]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*kept), _recency()).alias("w"))
    return picked.select(*keys, "w.*")


def rank_within_disease(assoc: DataFrame, n: int) -> DataFrame:
    """The ``n`` associations of each disease with the highest unrounded score (ties by target id).

    Spark plans this as a window group limit: each task keeps its own top ``n`` per disease
    before the shuffle, so a disease with many associations sends few rows.
    """
    w = Window.partitionBy("disease_id").orderBy(F.desc_nulls_last("score"), F.asc("target_id"))
    return assoc.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def evidence_scores(scores: str, sources: dict[str, list[str]], places: int) -> list[Column]:
    """Genetic, clinical and literature scores from an id-to-score map, rounded exactly."""
    out = []
    for kind, ids in sources.items():
        vals = [score_of(F.col(scores), i) for i in ids]
        v = vals[0] if len(vals) == 1 else F.greatest(*vals)
        out.append(round_exact(v, places).alias(f"{kind}_score"))
    return out


def category(genetic: str = "genetic_score", clinical: str = "clinical_score", literature: str = "literature_score") -> Column:
    """Evidence category, first match wins, on already rounded scores."""
    g, c, lit_ = F.col(genetic), F.col(clinical), F.col(literature)
    return (
        F.when(g > GENETIC_HIGH, F.lit(CATEGORY_GENETIC))
        .when((c > CLINICAL_HIGH) & (g < GENETIC_LOW), F.lit(CATEGORY_CLINICAL))
        .when(lit_ > LITERATURE_HIGH, F.lit(CATEGORY_LITERATURE))
        .otherwise(F.lit(CATEGORY_INVESTIGATION))
    )


def top_targets(assoc: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` targets per disease with overall and datatype evidence scores (4 places)."""
    top = rank_within_disease(assoc, n)
    ev = evidence_scores("datatype_scores", DATATYPE_EVIDENCE, 4)
    return top.select(
        "disease_id",
        F.col("target_id").alias("ensembl_id"),
        F.col("symbol").alias("gene_symbol"),
        F.col("name").alias("gene_name"),
        round_exact("score", 4).alias("score_overall"),
        ev[0].alias("score_genetic"),
        ev[1].alias("score_clinical"),
        ev[2].alias("score_literature"),
        F.col("datatype_scores").alias("raw_datatype_scores"),
    )


def landscape(assoc: DataFrame, n: int = 50, by: str = "datasource") -> DataFrame:
    """Top ``n`` targets per disease classified by evidence (scores rounded to 3 places).

    ``by='datasource'`` reads the datasource scores (the larger genetic source, known_drug,
    europepmc); ``by='datatype'`` reads genetic_association, known_drug and literature.
    """
    if by == "datasource":
        ev = evidence_scores("datasource_scores", DATASOURCE_EVIDENCE, 3)
    elif by == "datatype":
        ev = evidence_scores("datatype_scores", DATATYPE_EVIDENCE, 3)
    else:
        raise ValueError("by must be 'datasource' or 'datatype'")
    top = rank_within_disease(assoc, n)
    scored = top.select(
        "disease_id",
        "target_id",
        "symbol",
        "name",
        first_label("target_classes").alias("target_class"),
        round_exact("score", 3).alias("overall_score"),
        *ev,
    )
    return scored.withColumn("category", category())


def category_counts(land: DataFrame) -> DataFrame:
    """Classified targets per (disease, category), largest first."""
    return (
        land.groupBy("disease_id", "category")
        .agg(F.count(F.lit(1)).alias("n_targets"))
        .orderBy("disease_id", F.desc("n_targets"), "category")
    )


def evidence_matrix(assoc: DataFrame, scores: str = "datatype_scores", name: str = "datatype") -> DataFrame:
    """Per (disease, evidence id): associations carrying it, mean and best score.

    ``scores`` picks the map (``datatype_scores`` or ``datasource_scores``) and ``name`` the
    output column of the evidence id.
    """
    return (
        assoc.select("disease_id", F.explode(scores).alias(name, "s"))
        .groupBy("disease_id", name)
        .agg(F.count(F.lit(1)).alias("n_targets"), F.avg("s").alias("mean_score"), F.max("s").alias("max_score"))
    )


def refetch_drift(occurrences: DataFrame) -> DataFrame:
    """Associations seen in two or more responses: first and latest overall score."""
    earliest = F.struct(F.col("fetched_at"), F.col("response_id"), F.col("row_pos"))
    return (
        occurrences.groupBy("disease_id", "target_id")
        .agg(
            F.count_distinct("response_id").alias("n_fetches"),
            F.min_by("score", earliest).alias("first_score"),
            F.max_by("score", _recency()).alias("latest_score"),
        )
        .where(F.col("n_fetches") >= 2)
        .withColumn("delta", F.col("latest_score") - F.col("first_score"))
    )
