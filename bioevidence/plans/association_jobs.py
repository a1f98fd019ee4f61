"""Jobs over landed association pages and known-drug responses.

Associations: unnest and validate the pages, keep the current association of each disease
and target, rank each disease's targets and classify them by evidence.  Drugs: unnest and
validate the responses, keep each target's current drug records and pair them with the
classified targets.  The ``*_SQL`` constants state the results in SQL for DuckDB over the
landed tables (views under their names) and are compared with the jobs by the test suite.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import round_exact, score_map_from_text
from ..operators import activities as A
from ..operators import associations as AS
from ..operators import drugs as D
from ..schemas import CATEGORY_GENETIC, DEFAULT_DISEASE, TIER_VERY_HIGH
from ..session import lasting_dir, run_dir, versions
from ..sources.responses import association_occurrences, association_page_status, drug_records, drug_response_status
from ..sources.sinks import read_csv_text, replace_table, write_csv, write_parquet
from ..sources.tables import Tables
from .activity_jobs import MEASURED_POTENCY_SQL, SILVER_ACTIVITIES_SQL

log = logging.getLogger(__name__)

# Keeps, for each id of a score array, only its last element (DuckDB lambdas are 1-based).
_LAST_WINS = """coalesce(map_from_entries(list_transform(
      list_filter({a}, lambda e, i: e.id IS NOT NULL
                  AND len(list_filter(list_slice({a}, i + 1, len({a})), lambda x: x.id = e.id)) = 0),
      lambda e: struct_pack(key := e.id, value := e.score))), MAP {{}})"""

ASSOCIATION_OCCURRENCES_SQL = f"""
WITH p AS (
  SELECT response_id, payload.data.disease.id AS disease_id, page_index, fetched_at,
         payload.data.disease.associatedTargets.rows AS rs
  FROM association_pages WHERE payload.data.disease IS NOT NULL),
u AS (
  SELECT response_id, disease_id, page_index, fetched_at,
         unnest(rs) AS r, generate_subscripts(rs, 1) - 1 AS row_pos
  FROM p)
SELECT response_id, disease_id, page_index, fetched_at, CAST(row_pos AS INTEGER) AS row_pos,
       r.target.id AS target_id, r.target.approvedSymbol AS symbol, r.target.approvedName AS name,
       r.score AS score,
       {_LAST_WINS.format(a="r.datatypeScores")} AS datatype_scores,
       {_LAST_WINS.format(a="r.datasourceScores")} AS datasource_scores,
       coalesce(list_transform(r.target.targetClass, lambda c: c.label), []::VARCHAR[]) AS target_classes
FROM u
"""

FLATTEN_ASSOCIATIONS_SQL = ASSOCIATION_OCCURRENCES_SQL

VALIDATE_ASSOCIATION_PAGES_SQL = """
SELECT response_id, request_disease_id, fetched_at,
       CASE WHEN payload IS NULL OR payload.data IS NULL THEN 'failed'
            WHEN payload.data.disease IS NULL THEN 'unknown_disease' ELSE 'ok' END AS status,
       CAST(CASE WHEN payload.data.disease IS NOT NULL
                 THEN coalesce(len(payload.data.disease.associatedTargets.rows), 0) ELSE 0 END AS INTEGER) AS n_rows
FROM association_pages
"""

_LATEST_WITH_POS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY disease_id, target_id
                               ORDER BY fetched_at DESC, response_id DESC, row_pos ASC) AS rn
  FROM ({ASSOCIATION_OCCURRENCES_SQL}) o) x
WHERE rn = 1
"""

LATEST_ASSOCIATIONS_SQL = f"""
SELECT disease_id, target_id, symbol, name, score, datatype_scores, datasource_scores, target_classes,
       fetched_at, response_id
FROM ({_LATEST_WITH_POS_SQL}) l
"""


def _top_sql(n: int) -> str:
    return f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY disease_id ORDER BY score DESC NULLS LAST, target_id) AS rk
  FROM ({LATEST_ASSOCIATIONS_SQL}) l WHERE disease_id IN (SELECT disease_id FROM diseases)) t
WHERE rk <= {n}
"""


def _round_sql(x: str, places: int) -> str:
    return f"CAST(printf('%.{places}f', {x}) AS DOUBLE)"


def _score_sql(m: str, key: str) -> str:
    return f"coalesce({m}['{key}'], 0.0)"


TOP_TARGETS_SQL = f"""
SELECT disease_id, target_id AS ensembl_id, symbol AS gene_symbol, name AS gene_name,
       {_round_sql("score", 4)} AS score_overall,
       {_round_sql(_score_sql("datatype_scores", "genetic_association"), 4)} AS score_genetic,
       {_round_sql(_score_sql("datatype_scores", "known_drug"), 4)} AS score_clinical,
       {_round_sql(_score_sql("datatype_scores", "literature"), 4)} AS score_literature,
       datatype_scores AS raw_datatype_scores
FROM ({_top_sql(100)}) t
ORDER BY disease_id, score_overall DESC, ensembl_id
"""


TOP_TARGETS_RELOAD_SQL = f"""
SELECT * REPLACE (nullif(gene_symbol, '') AS gene_symbol, nullif(gene_name, '') AS gene_name)
FROM ({TOP_TARGETS_SQL}) t
"""


def _landscape_sql(genetic: str, clinical: str, literature: str) -> str:
    return f"""
SELECT *, CASE WHEN genetic_score > 0.3 THEN '{AS.CATEGORY_GENETIC}'
               WHEN clinical_score > 0.4 AND genetic_score < 0.1 THEN '{AS.CATEGORY_CLINICAL}'
               WHEN literature_score > 0.4 THEN '{AS.CATEGORY_LITERATURE}'
               ELSE '{AS.CATEGORY_INVESTIGATION}' END AS category
FROM (
  SELECT disease_id, target_id, symbol, name,
         CASE WHEN len(target_classes) > 0 THEN target_classes[1] ELSE 'Unknown' END AS target_class,
         {_round_sql("score", 3)} AS overall_score,
         {_round_sql(genetic, 3)} AS genetic_score,
         {_round_sql(clinical, 3)} AS clinical_score,
         {_round_sql(literature, 3)} AS literature_score
  FROM ({_top_sql(50)}) t) s
"""


TARGET_LANDSCAPE_SQL = _landscape_sql(
    f"greatest({_score_sql('datasource_scores', 'ot_genetics_portal')}, {_score_sql('datasource_scores', 'gene_burden')})",
    _score_sql("datasource_scores", "known_drug"),
    _score_sql("datasource_scores", "europepmc"),
)

TARGET_LANDSCAPE_BY_DATATYPE_SQL = _landscape_sql(
    _score_sql("datatype_scores", "genetic_association"),
    _score_sql("datatype_scores", "known_drug"),
    _score_sql("datatype_scores", "literature"),
)

LANDSCAPE_CATEGORY_COUNTS_SQL = f"""
SELECT disease_id, category, count(*) AS n_targets FROM ({TARGET_LANDSCAPE_SQL}) l
GROUP BY ALL ORDER BY disease_id, n_targets DESC, category
"""

PANEL_EVIDENCE_SQL = f"""
WITH top AS (
  SELECT target_id, score FROM (
    SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, target_id) AS rk
    FROM ({LATEST_ASSOCIATIONS_SQL}) l WHERE disease_id = '{DEFAULT_DISEASE}') x
  WHERE rk <= 25)
SELECT p.diana_objetivo, p.ensembl_id, coalesce({_round_sql("t.score", 4)}, 0.0) AS score_open_targets
FROM panel_targets p LEFT JOIN top t ON t.target_id = p.ensembl_id
"""

ASSOCIATION_EVIDENCE_MATRIX_SQL = f"""
SELECT disease_id, k AS datatype, count(*) AS n_targets, avg(v) AS mean_score, max(v) AS max_score
FROM (SELECT disease_id, unnest(map_keys(datatype_scores)) AS k, unnest(map_values(datatype_scores)) AS v
      FROM ({LATEST_ASSOCIATIONS_SQL}) l) x
GROUP BY ALL
"""

ASSOCIATION_DATASOURCE_MATRIX_SQL = f"""
SELECT disease_id, k AS datasource, count(*) AS n_targets, avg(v) AS mean_score, max(v) AS max_score
FROM (SELECT disease_id, unnest(map_keys(datasource_scores)) AS k, unnest(map_values(datasource_scores)) AS v
      FROM ({LATEST_ASSOCIATIONS_SQL}) l) x
GROUP BY ALL
"""

DISEASE_TARGET_COUNTS_SQL = f"""
SELECT d.disease_id, d.name, d.therapeutic_area,
       count(l.target_id) AS n_targets, count(*) FILTER (WHERE l.score >= 0.5) AS n_strong,
       max(l.score) AS max_score
FROM diseases d LEFT JOIN ({LATEST_ASSOCIATIONS_SQL}) l ON l.disease_id = d.disease_id
GROUP BY ALL
"""

ASSOCIATION_REFETCH_DRIFT_SQL = f"""
SELECT disease_id, target_id, count(DISTINCT response_id) AS n_fetches,
       arg_min(score, (fetched_at, response_id, row_pos)) AS first_score,
       arg_max(score, (fetched_at, response_id, -row_pos)) AS latest_score,
       arg_max(score, (fetched_at, response_id, -row_pos)) - arg_min(score, (fetched_at, response_id, row_pos)) AS delta
FROM ({ASSOCIATION_OCCURRENCES_SQL}) o
GROUP BY disease_id, target_id
HAVING count(DISTINCT response_id) >= 2
"""

DRUG_RECORDS_SQL = """
WITH p AS (SELECT response_id, request_target_id, fetched_at, payload.data.target.knownDrugs.rows AS rs
           FROM drug_responses WHERE payload.data.target.knownDrugs IS NOT NULL),
u AS (SELECT response_id, request_target_id, fetched_at, unnest(rs) AS d, generate_subscripts(rs, 1) - 1 AS row_pos
      FROM p)
SELECT response_id, request_target_id AS target_id, fetched_at, CAST(row_pos AS INTEGER) AS row_pos,
       d.drug.id AS drug_id, d.drug.name AS drug_name, d.drug.drugType AS drug_type,
       d.drug.maximumClinicalTrialPhase AS max_phase, d.phase AS phase, d.status AS status
FROM u
"""

FLATTEN_KNOWN_DRUGS_SQL = DRUG_RECORDS_SQL

VALIDATE_DRUG_RESPONSES_SQL = """
SELECT response_id, request_target_id, fetched_at, status,
       CAST(CASE WHEN status = 'ok' THEN coalesce(len(payload.data.target.knownDrugs.rows), 0) ELSE 0 END
            AS INTEGER) AS n_rows
FROM (SELECT *, CASE WHEN payload IS NULL OR payload.data IS NULL THEN 'failed'
                     WHEN payload.data.target IS NULL THEN 'unknown_target'
                     WHEN payload.data.target.knownDrugs IS NULL THEN 'no_drug_block' ELSE 'ok' END AS status
      FROM drug_responses) r
"""

LATEST_KNOWN_DRUGS_SQL = f"""
WITH v AS (SELECT * FROM ({VALIDATE_DRUG_RESPONSES_SQL}) s WHERE status IN ('ok', 'no_drug_block')),
w AS (SELECT arg_max(response_id, (fetched_at, response_id)) AS response_id FROM v GROUP BY request_target_id)
SELECT target_id, response_id, row_pos, drug_id, drug_name, drug_type, max_phase, phase, status
FROM ({DRUG_RECORDS_SQL}) d WHERE response_id IN (SELECT response_id FROM w)
"""

TARGET_DRUGS_SQL = f"""
SELECT l.disease_id, l.target_id, l.symbol AS target_symbol, l.category AS target_category,
       d.drug_name, d.drug_type, d.phase AS trial_phase,
       coalesce(nullif(d.status, ''), 'Unknown') AS trial_status
FROM ({TARGET_LANDSCAPE_SQL}) l JOIN ({LATEST_KNOWN_DRUGS_SQL}) d ON d.target_id = l.target_id
"""

DRUG_PHASE_SUMMARY_SQL = f"""
SELECT target_id, count(*) AS n_records, count(DISTINCT drug_id) AS n_drugs, max(phase) AS max_phase,
       coalesce(bool_or(phase = 4.0), false) AS has_phase4,
       count(*) FILTER (WHERE status = 'Completed') AS n_completed
FROM ({LATEST_KNOWN_DRUGS_SQL}) d GROUP BY target_id
"""

DRUG_REPURPOSING_CANDIDATES_SQL = f"""
SELECT l.disease_id, d.drug_id, min(d.drug_name) AS drug_name, count(DISTINCT l.target_id) AS n_targets,
       list_sort(list_distinct(list(l.target_id))) AS target_ids, max(d.phase) AS best_phase
FROM ({TARGET_LANDSCAPE_SQL}) l JOIN ({LATEST_KNOWN_DRUGS_SQL}) d ON d.target_id = l.target_id
WHERE d.drug_id IS NOT NULL
GROUP BY l.disease_id, d.drug_id
HAVING count(DISTINCT l.target_id) >= 2
"""

UNTAPPED_GENETIC_TARGETS_SQL = f"""
SELECT disease_id, target_id, symbol, genetic_score, literature_score, overall_score
FROM ({TARGET_LANDSCAPE_SQL}) l
WHERE category = '{CATEGORY_GENETIC}'
  AND target_id NOT IN (SELECT target_id FROM ({LATEST_KNOWN_DRUGS_SQL}) d WHERE drug_id IS NOT NULL)
"""

TARGET_CLASS_SUMMARY_SQL = f"""
SELECT disease_id, target_class, count(*) AS n_targets, avg(overall_score) AS mean_overall,
       count(*) FILTER (WHERE category = '{CATEGORY_GENETIC}') AS n_emerging
FROM ({TARGET_LANDSCAPE_SQL}) l GROUP BY ALL
"""

CLASSIFIED_TARGET_POTENCY_SQL = f"""
WITH m AS (
  SELECT t.ensembl_id, a.molecule_chembl_id,
         TRY_CAST(regexp_replace(a.pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) AS p
  FROM activities a JOIN targets t ON t.target_chembl_id = a.target_chembl_id
  WHERE a.standard_type = 'IC50' AND a.standard_units = 'nM' AND a.molecule_chembl_id IS NOT NULL),
s AS (SELECT ensembl_id, count(*) AS n, count(DISTINCT molecule_chembl_id) AS nm, max(p) AS best
      FROM m WHERE p > 0 GROUP BY 1)
SELECT l.disease_id, l.target_id, l.category, coalesce(s.n, 0) AS n_measurements,
       coalesce(s.nm, 0) AS n_molecules, s.best AS best_pchembl
FROM ({TARGET_LANDSCAPE_SQL}) l LEFT JOIN s ON s.ensembl_id = l.target_id
"""

DISEASE_CANDIDATE_MOLECULES_SQL = f"""
WITH m AS (
  SELECT t.ensembl_id, a.molecule_chembl_id, avg(a.pchembl) AS mean_p, max(a.pchembl) AS best_p
  FROM ({MEASURED_POTENCY_SQL}) a JOIN targets t USING (target_chembl_id) GROUP BY ALL)
SELECT l.disease_id, m.molecule_chembl_id, count(*) AS n_targets,
       list(l.target_id ORDER BY l.target_id) AS target_ids,
       sum(l.score * m.mean_p) AS evidence_potency, max(m.best_p) AS best_pchembl
FROM ({LATEST_ASSOCIATIONS_SQL}) l JOIN diseases d ON d.disease_id = l.disease_id
JOIN m ON m.ensembl_id = l.target_id
WHERE l.score IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
ORDER BY l.disease_id, evidence_potency DESC, m.molecule_chembl_id
"""

CATEGORY_DRUG_COVERAGE_SQL = f"""
WITH l AS ({TARGET_LANDSCAPE_SQL}), d AS ({LATEST_KNOWN_DRUGS_SQL}),
pt AS (SELECT target_id, count(*) AS n_records, count(drug_id) > 0 AS has_drug FROM d GROUP BY 1)
SELECT l.disease_id, l.category, count(*) AS n_targets,
       count(*) FILTER (WHERE coalesce(pt.has_drug, false)) AS n_with_drugs,
       coalesce(sum(pt.n_records), 0) AS n_drug_records,
       (SELECT count(DISTINCT d.drug_id) FROM l l2 JOIN d ON d.target_id = l2.target_id
        WHERE l2.disease_id = l.disease_id AND l2.category = l.category) AS n_distinct_drugs
FROM l LEFT JOIN pt ON pt.target_id = l.target_id
GROUP BY l.disease_id, l.category
"""


def occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Unnested association rows of every usable landed page."""
    return association_occurrences(Tables(spark, folder).association_pages)


def current_associations(spark: SparkSession, folder: str, carry: list[str] | None = None) -> DataFrame:
    """The current association of each disease and target, with all columns or those of ``carry``."""
    return AS.latest(occurrences(spark, folder), carry=carry)


def require_usable(pages: DataFrame, requested: DataFrame) -> None:
    """Fail when a requested disease has no usable association page.

    Only the page headers are read (the disease id of each page), not the associations.
    """
    usable = pages.where(F.col("payload.data.disease").isNotNull()).select(
        F.col("payload.data.disease.id").alias("disease_id")
    )
    missing = requested.select("disease_id").join(usable, "disease_id", "left_anti").first()
    if missing is not None:
        raise LookupError(f"no usable association page for disease {missing['disease_id']}")


def _requested(spark: SparkSession, folder: str, diseases: list[str] | None) -> DataFrame:
    listed = Tables(spark, folder).diseases.select("disease_id")
    if diseases is not None:
        listed = listed.where(F.col("disease_id").isin(diseases))
    return listed


def _ranked_input(spark: SparkSession, folder: str, diseases: list[str] | None) -> DataFrame:
    requested = _requested(spark, folder, diseases)
    require_usable(Tables(spark, folder).association_pages, requested)
    return current_associations(spark, folder).join(requested, "disease_id", "left_semi")


def flatten_associations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per disease–target association occurrence of the landed pages, with score maps."""
    return occurrences(spark, folder)


def validate_association_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every landed association page (ok, failed, unknown disease); written as a report."""
    path = run_dir(spark, "association_page_status")
    write_parquet(association_page_status(Tables(spark, folder).association_pages), path)
    return spark.read.parquet(path)


def merge_associations(spark: SparkSession, pages: DataFrame, table: str | None, out: str) -> DataFrame:
    """Merge new pages into the associations table at ``table`` (if any), writing ``out``.

    The result replaces a stored association only with an occurrence that wins the recency
    rule, so reapplying pages, or rerunning after a stop, leaves the same table.  A run
    writes a new folder and never touches the table it read.
    """
    current = spark.read.parquet(table) if table else None
    write_parquet(AS.latest(association_occurrences(pages), current), out)
    return spark.read.parquet(out)


def latest_associations(spark: SparkSession, folder: str) -> DataFrame:
    """The associations table: each disease–target pair from its most recent usable fetch.

    The landed pages are merged into the table that earlier runs over this folder left, and the
    result is its next version.
    """
    base = lasting_dir(spark, "associations", folder)
    stored, number = versions(spark, base)
    log.info("associations table: %s/version=%d", base, number)
    table = merge_associations(spark, Tables(spark, folder).association_pages, stored, f"{base}/version={number}")
    return table.select(*AS.LATEST_COLUMNS)


def top_targets(spark: SparkSession, folder: str, n: int = 100, diseases: list[str] | None = None) -> DataFrame:
    """Top ``n`` targets of each requested disease with datatype evidence scores.

    Fails when a requested disease has no usable page.  Writes a headed CSV (maps as JSON
    text) and creates or replaces the table ``alzheimer_targets``.
    """
    top = AS.top_targets(_ranked_input(spark, folder, diseases), n)
    base = run_dir(spark, "top_targets")
    write_parquet(top, f"{base}/table")
    table = spark.read.parquet(f"{base}/table")
    ordered = table.orderBy("disease_id", F.desc("score_overall"), "ensembl_id")
    write_csv(ordered, f"{base}/csv")
    replace_table(table, "alzheimer_targets", f"{base}/catalog")
    return ordered


def top_targets_reload(spark: SparkSession, folder: str) -> DataFrame:
    """The top-targets file read back with typed columns and its evidence scores as a map.

    The file is a headed CSV with the scores as JSON text.  Text columns come back as written,
    with null for an empty field.
    """
    top = AS.top_targets(_ranked_input(spark, folder, None), 100)
    path = run_dir(spark, "top_targets_file")
    write_csv(top, path)
    log.info("top-targets file: %s", path)
    nested = [f.name for f in top.schema.fields if isinstance(f.dataType, T.MapType)]
    declared = T.StructType([T.StructField(f.name, T.StringType() if f.name in nested else f.dataType) for f in top.schema.fields])
    return read_csv_text(spark, path, declared).withColumns({c: score_map_from_text(c) for c in nested})


def _landscape(spark, folder, n=50, by="datasource", diseases=None) -> DataFrame:
    return AS.landscape(_ranked_input(spark, folder, diseases), n, by)


def target_landscape(spark: SparkSession, folder: str, n: int = 50, diseases: list[str] | None = None) -> DataFrame:
    """Top ``n`` targets per disease classified by datasource evidence; written as CSV.

    Logs the number of targets per category.
    """
    base = run_dir(spark, "target_landscape")
    write_parquet(_landscape(spark, folder, n, "datasource", diseases), f"{base}/table")
    table = spark.read.parquet(f"{base}/table")
    write_csv(table, f"{base}/csv")
    counts = table.groupBy("category").count().collect()
    log.info("targets per category: %s", {r["category"]: r["count"] for r in counts})
    return table


def target_landscape_by_datatype(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Landscape classified on datatype evidence, where clinical (known-drug) evidence shows."""
    return _landscape(spark, folder, n, "datatype")


def landscape_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Classified top targets per disease and evidence category."""
    return AS.category_counts(_landscape(spark, folder))


def panel_evidence(spark: SparkSession, folder: str, disease: str = DEFAULT_DISEASE, n: int = 25) -> DataFrame:
    """Each panel gene's overall score for ``disease`` when among its top ``n`` targets, else 0."""
    t = Tables(spark, folder)
    assoc = current_associations(spark, folder, ["score"]).where(F.col("disease_id") == disease)
    top = AS.rank_within_disease(assoc, n).select("target_id", "score")
    return t.panel_targets.join(top, t.panel_targets["ensembl_id"] == top["target_id"], "left").select(
        "diana_objetivo",
        "ensembl_id",
        F.coalesce(round_exact("score", 4), F.lit(0.0)).alias("score_open_targets"),
    )


def association_evidence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per disease and datatype: current associations carrying it, mean and best score."""
    return AS.evidence_matrix(current_associations(spark, folder))


def association_datasource_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per disease and evidence datasource: current associations carrying it, mean and best score."""
    return AS.evidence_matrix(current_associations(spark, folder), "datasource_scores", "datasource")


def disease_target_counts(spark: SparkSession, folder: str, strong: float = 0.5) -> DataFrame:
    """Per listed disease: current associated targets, strong ones and the best score."""
    t = Tables(spark, folder)
    per = current_associations(spark, folder, ["score"]).groupBy("disease_id").agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.count_if(F.col("score") >= strong).alias("n_strong"),
        F.max("score").alias("max_score"),
    )
    return t.diseases.join(per, "disease_id", "left").select(
        "disease_id",
        "name",
        "therapeutic_area",
        F.coalesce("n_targets", F.lit(0)).cast("bigint").alias("n_targets"),
        F.coalesce("n_strong", F.lit(0)).cast("bigint").alias("n_strong"),
        "max_score",
    )


def association_refetch_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Associations fetched more than once: first and latest overall score and their difference."""
    return AS.refetch_drift(occurrences(spark, folder))


def flatten_known_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per drug record of each landed known-drug response with a drug block."""
    return drug_records(Tables(spark, folder).drug_responses)


def validate_drug_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every landed drug response, so failures are not read as 'no drugs'."""
    path = run_dir(spark, "drug_response_status")
    write_parquet(drug_response_status(Tables(spark, folder).drug_responses), path)
    return spark.read.parquet(path)


def _current_drugs(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_drugs(Tables(spark, folder).drug_responses)


def merge_known_drugs(spark: SparkSession, responses: DataFrame, table: str | None, out: str) -> DataFrame:
    """Merge new drug responses into the known-drugs table at ``table`` (if any), writing ``out``.

    The table holds each target's winning response (``winners``) and that response's drug
    records (``records``).  A target's records are replaced only by a later valid response,
    and a record is identified by (target, response, position), so reapplying responses or
    rerunning after a stop leaves the same table.  The run writes a new folder.
    """
    winners = D.winning_responses(responses)
    records = drug_records(responses).join(winners.select("response_id"), "response_id", "left_semi")
    records = records.select(*D.LATEST_DRUG_COLUMNS)
    if table:
        winners = winners.unionByName(spark.read.parquet(f"{table}/winners"))
        records = records.unionByName(spark.read.parquet(f"{table}/records"))
    winners = D.pick_winners(winners)
    records = records.join(winners.select("target_id", "response_id"), ["target_id", "response_id"], "left_semi")
    records = records.dropDuplicates(["target_id", "response_id", "row_pos"])
    write_parquet(winners, f"{out}/winners")
    write_parquet(records, f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def latest_known_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """The known-drugs table: each target's records from its most recent valid response.

    The landed responses are merged into the table that earlier runs over this folder left, and
    the result is its next version.
    """
    base = lasting_dir(spark, "known_drugs", folder)
    stored, number = versions(spark, base, done="records/_SUCCESS")
    log.info("known-drugs table: %s/version=%d", base, number)
    table = merge_known_drugs(spark, Tables(spark, folder).drug_responses, stored, f"{base}/version={number}")
    return table.select(*D.LATEST_DRUG_COLUMNS)


def target_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Each classified top target paired with its current drug records; written as CSV."""
    pairs = D.pair_with_targets(_landscape(spark, folder), _current_drugs(spark, folder))
    base = run_dir(spark, "target_drugs")
    write_parquet(pairs, f"{base}/table")
    table = spark.read.parquet(f"{base}/table")
    write_csv(table, f"{base}/csv")
    log.info("target-drug pairs: %s", base)
    return table


def drug_phase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per target: drug records, distinct drugs and how far in clinical development they went."""
    return D.phase_summary(_current_drugs(spark, folder))


def drug_repurposing_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Drugs that act on two or more of a disease's classified top targets."""
    return D.repurposing(_landscape(spark, folder), _current_drugs(spark, folder))


def untapped_genetic_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Genetically supported top targets without a known drug record."""
    return D.untapped_genetic(_landscape(spark, folder), _current_drugs(spark, folder))


def target_class_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per disease and target class: classified targets, mean overall score, emerging ones."""
    return (
        _landscape(spark, folder)
        .groupBy("disease_id", "target_class")
        .agg(
            F.count(F.lit(1)).alias("n_targets"),
            F.avg("overall_score").alias("mean_overall"),
            F.count_if(F.col("category") == CATEGORY_GENETIC).alias("n_emerging"),
        )
    )


def category_drug_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per disease and category: targets with drugs, drug records and distinct drugs."""
    return D.category_coverage(_landscape(spark, folder), _current_drugs(spark, folder))


def classified_target_potency(spark: SparkSession, folder: str) -> DataFrame:
    """Each classified top target's IC50/nM measurements through the target dictionary.

    Measurements are aggregated once per gene id (a gene may map to several target ids);
    the dictionary is first restricted to the landscape's genes, so the side joined to the
    activities is small and the planner broadcasts it.
    """
    t = Tables(spark, folder)
    land = _landscape(spark, folder)
    genes = land.select(F.col("target_id").alias("ensembl_id")).distinct()
    mapping = t.targets.select("target_chembl_id", "ensembl_id").join(genes, "ensembl_id", "left_semi")
    measured = (
        A.measured_potency(t.activities)
        # One row per molecule and target before the join, so a target with many rows stays small.
        .groupBy("target_chembl_id", "molecule_chembl_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("pchembl").alias("p"))
        .join(mapping, "target_chembl_id", "inner")
        .groupBy("ensembl_id")
        .agg(
            F.sum("n").alias("n_measurements"),
            F.count_distinct("molecule_chembl_id").alias("n_molecules"),
            F.max("p").alias("best_pchembl"),
        )
    )
    return land.join(measured, land["target_id"] == measured["ensembl_id"], "left").select(
        "disease_id",
        "target_id",
        "category",
        F.coalesce("n_measurements", F.lit(0)).cast("bigint").alias("n_measurements"),
        F.coalesce("n_molecules", F.lit(0)).cast("bigint").alias("n_molecules"),
        "best_pchembl",
    )


def disease_candidate_molecules(spark: SparkSession, folder: str, min_targets: int = 2) -> DataFrame:
    """Molecules that act on several associated targets of a disease, best supported first.

    A molecule's evidence potency adds up, over those targets, the association score times its
    mean pChEMBL there.  Every listed disease is ranked on its own, and the ranking is also
    written as a headed CSV with the target ids as JSON text.
    """
    t = Tables(spark, folder)
    genes = t.targets.where(F.col("ensembl_id").isNotNull()).select("target_chembl_id", F.col("ensembl_id").alias("target_id"))
    per_target = (
        A.measured_potency(t.activities)
        # One row per molecule and target before the joins, so a target with many rows stays small.
        .groupBy("target_chembl_id", "molecule_chembl_id")
        .agg(F.sum("pchembl").alias("total"), F.count(F.lit(1)).alias("n"), F.max("pchembl").alias("best"))
        .join(genes, "target_chembl_id")
        .groupBy("molecule_chembl_id", "target_id")
        .agg((F.sum("total") / F.sum("n")).alias("mean"), F.max("best").alias("best"))
    )
    # Molecules on too few targets can't qualify for any disease.
    several = (
        per_target.groupBy("molecule_chembl_id")
        .agg(F.collect_list(F.struct("target_id", "mean", "best")).alias("on"))
        .where(F.size("on") >= min_targets)
        .select("molecule_chembl_id", F.inline("on"))
    )
    scored = current_associations(spark, folder, ["score"]).where(F.col("score").isNotNull())
    scored = scored.join(t.diseases.select("disease_id"), "disease_id", "left_semi").select("disease_id", "target_id", "score")
    found = (
        scored.join(several, "target_id")
        .groupBy("disease_id", "molecule_chembl_id")
        .agg(
            F.count(F.lit(1)).alias("n_targets"),
            F.array_sort(F.collect_list("target_id")).alias("target_ids"),
            F.sum(F.col("score") * F.col("mean")).alias("evidence_potency"),
            F.max("best").alias("best_pchembl"),
        )
        .where(F.col("n_targets") >= min_targets)
    )
    base = run_dir(spark, "disease_candidate_molecules")
    write_parquet(found, f"{base}/table")
    ranking = spark.read.parquet(f"{base}/table").orderBy("disease_id", F.desc("evidence_potency"), "molecule_chembl_id")
    write_csv(ranking, f"{base}/csv")
    return ranking


def panel_target_dossier(spark: SparkSession, folder: str, disease: str = DEFAULT_DISEASE) -> DataFrame:
    """One row per panel gene: silver measurements, potent ones, disease score and drug records."""
    t = Tables(spark, folder)
    silver_rows = A.silver(t.activities, t.panel_targets)
    per_target = silver_rows.groupBy("diana_objetivo").agg(
        F.count(F.lit(1)).alias("n_silver"),
        F.count_distinct("id_farmaco").alias("n_molecules"),
        F.count_if(F.col("nivel_potencia") == TIER_VERY_HIGH).alias("n_muy_alta"),
        F.avg("pchembl").alias("mean_pchembl"),
    )
    scores = (
        current_associations(spark, folder)
        .where(F.col("disease_id") == disease)
        .select(F.col("target_id").alias("ensembl_id"), F.col("score").alias("disease_score"))
    )
    drugs = _current_drugs(spark, folder).groupBy(F.col("target_id").alias("ensembl_id")).agg(
        F.count(F.lit(1)).alias("n_drug_records")
    )
    return (
        t.panel_targets.join(per_target, "diana_objetivo", "left")
        .join(scores, "ensembl_id", "left")
        .join(drugs, "ensembl_id", "left")
        .select(
            "diana_objetivo",
            "panel_pos",
            F.coalesce("n_silver", F.lit(0)).cast("bigint").alias("n_silver"),
            F.coalesce("n_molecules", F.lit(0)).cast("bigint").alias("n_molecules"),
            F.coalesce("n_muy_alta", F.lit(0)).cast("bigint").alias("n_muy_alta"),
            "mean_pchembl",
            "disease_score",
            F.coalesce("n_drug_records", F.lit(0)).cast("bigint").alias("n_drug_records"),
        )
    )


PANEL_TARGET_DOSSIER_SQL = f"""
SELECT p.diana_objetivo, p.panel_pos, coalesce(st.n, 0) AS n_silver, coalesce(st.nm, 0) AS n_molecules,
       coalesce(st.nma, 0) AS n_muy_alta, st.mean_p AS mean_pchembl, l.score AS disease_score,
       coalesce(dr.n, 0) AS n_drug_records
FROM panel_targets p
LEFT JOIN (SELECT diana_objetivo, count(*) AS n, count(DISTINCT id_farmaco) AS nm,
                  count(*) FILTER (WHERE nivel_potencia = 'Muy Alta') AS nma, avg(pchembl) AS mean_p
           FROM ({SILVER_ACTIVITIES_SQL}) s GROUP BY 1) st ON st.diana_objetivo = p.diana_objetivo
LEFT JOIN (SELECT target_id, score FROM ({LATEST_ASSOCIATIONS_SQL}) x WHERE disease_id = '{DEFAULT_DISEASE}') l
       ON l.target_id = p.ensembl_id
LEFT JOIN (SELECT target_id, count(*) AS n FROM ({LATEST_KNOWN_DRUGS_SQL}) y GROUP BY 1) dr
       ON dr.target_id = p.ensembl_id
"""
