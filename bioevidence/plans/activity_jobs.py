"""Jobs of the activity flow: raw extract → silver → gold, candidates and summaries.

Each job takes the session and the folder of landed tables and returns its result as a
DataFrame.  Jobs with a sink write it under a fresh folder of the session's shared working
folder (see :mod:`bioevidence.session`) and return the table read back from there, so the
result is computed once and later actions reuse the written files.

The ``*_SQL`` constants state the same results in plain SQL over the landed tables (views
named after them); the test suite runs them in DuckDB against the jobs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activities as A
from ..operators import molecules as M
from ..operators import target_stats as S
from ..operators.assay_shifts import adjusted_potency
from ..operators.quantiles import exact_median
from ..schemas import ACTIVITY_COLUMNS, DEFAULT_GENE
from ..session import lasting_dir, run_dir, versions
from ..sources.sinks import replace_table, write_csv, write_parquet
from ..sources.tables import Tables

log = logging.getLogger(__name__)

SELECTED_SQL = """
SELECT a.*, p.diana_objetivo, p.panel_pos
FROM activities a
JOIN (SELECT diana_objetivo, target_chembl_id, panel_pos FROM panel_targets
      WHERE target_chembl_id IS NOT NULL) p USING (target_chembl_id)
WHERE a.standard_type = 'IC50' AND a.standard_units = 'nM'
"""

_READ_SQL = f"""
SELECT diana_objetivo, molecule_chembl_id AS id_farmaco,
       coalesce(molecule_pref_name, 'Sin nombre') AS nombre,
       TRY_CAST(regexp_replace(standard_value, '[^0-9.]', '', 'g') AS DOUBLE) AS ic50_nm,
       TRY_CAST(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) AS pchembl,
       coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(document_year, '^\\s+|\\s+$', '', 'g'),
                '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS INTEGER), 0) AS anio,
       canonical_smiles AS smiles, panel_pos, activity_id
FROM ({SELECTED_SQL}) sel
"""

# Silver rows with the two order columns (panel_pos, activity_id) kept.
SILVER_WITH_ORDER_SQL = f"""
SELECT diana_objetivo, id_farmaco, nombre, ic50_nm, pchembl, anio, smiles,
       CASE WHEN pchembl >= 7 THEN 'Muy Alta' WHEN pchembl >= 5 THEN 'Media' ELSE 'Baja' END
         AS nivel_potencia,
       panel_pos, activity_id
FROM ({_READ_SQL}) m
WHERE id_farmaco IS NOT NULL AND ic50_nm > 0 AND pchembl > 0
"""

SILVER_ACTIVITIES_SQL = f"""
SELECT diana_objetivo, id_farmaco, nombre, ic50_nm, pchembl, anio, smiles, nivel_potencia
FROM ({SILVER_WITH_ORDER_SQL}) s
"""

_STRICT_NUMBER_SQL = """CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'),
  '^[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
  THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"""

SILVER_ACTIVITIES_STRICT_SQL = f"""
SELECT diana_objetivo, id_farmaco, nombre, ic50_nm, pchembl, anio, smiles,
       CASE WHEN pchembl >= 7 THEN 'Muy Alta' WHEN pchembl >= 5 THEN 'Media' ELSE 'Baja' END
         AS nivel_potencia
FROM (
  SELECT diana_objetivo, molecule_chembl_id AS id_farmaco,
         coalesce(molecule_pref_name, 'Sin nombre') AS nombre,
         {_STRICT_NUMBER_SQL.format(c="standard_value")} AS ic50_nm,
         {_STRICT_NUMBER_SQL.format(c="pchembl_value")} AS pchembl,
         coalesce(TRY_CAST(nullif(regexp_extract(regexp_replace(document_year, '^\\s+|\\s+$', '', 'g'),
                  '^([+-]?[0-9]+)(\\.[0-9]*)?$', 1), '') AS INTEGER), 0) AS anio,
         canonical_smiles AS smiles
  FROM ({SELECTED_SQL}) sel) m
WHERE id_farmaco IS NOT NULL AND ic50_nm > 0 AND pchembl > 0
"""

_PROFILE_SQL = f"""
SELECT id_farmaco,
       count(*) AS num_apariciones,
       count(DISTINCT diana_objetivo) AS num_dianas,
       list_transform(list_sort(list_distinct(list({{'pos': panel_pos, 'name': diana_objetivo}}))),
                      lambda x: x.name) AS lista_dianas,
       avg(pchembl) AS potencia_media,
       max(pchembl) AS max_pchembl,
       min({{'pos': panel_pos, 'id': activity_id, 'nombre': nombre}}).nombre AS nombre
FROM ({SILVER_WITH_ORDER_SQL}) s
GROUP BY id_farmaco
"""

MOLECULE_PROFILE_SQL = f"""
SELECT id_farmaco, num_apariciones, num_dianas, lista_dianas, potencia_media, max_pchembl, nombre
FROM ({_PROFILE_SQL}) p
"""

MULTITARGET_CANDIDATES_SQL = f"""
SELECT id_farmaco, num_apariciones, lista_dianas, potencia_media, nombre
FROM ({_PROFILE_SQL}) p
WHERE num_apariciones >= 2
ORDER BY num_apariciones DESC, id_farmaco
"""

MULTITARGET_CANDIDATES_BY_TARGET_SQL = f"""
SELECT id_farmaco, num_dianas AS num_apariciones, lista_dianas, potencia_media, nombre
FROM ({_PROFILE_SQL}) p
WHERE num_dianas >= 2
ORDER BY num_apariciones DESC, id_farmaco
"""

TOP_CANDIDATES_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_apariciones DESC, id_farmaco) AS INTEGER) AS posicion,
       id_farmaco, nombre, lista_dianas, num_apariciones
FROM ({MULTITARGET_CANDIDATES_SQL}) c
ORDER BY posicion
LIMIT 10
"""

GOLD_ACTIVITY_SUMMARY_SQL = f"""
SELECT diana_objetivo, count(*) AS total FROM ({SILVER_ACTIVITIES_SQL}) s GROUP BY diana_objetivo
"""

POTENCY_TIER_COUNTS_SQL = f"""
SELECT diana_objetivo, nivel_potencia, count(*) AS n_rows, count(DISTINCT id_farmaco) AS n_molecules
FROM ({SILVER_ACTIVITIES_SQL}) s GROUP BY ALL
"""

TARGET_POTENCY_STATS_SQL = f"""
SELECT diana_objetivo, count(*) AS n_rows, count(DISTINCT id_farmaco) AS n_molecules,
       min(pchembl) AS min_pchembl, max(pchembl) AS max_pchembl, avg(pchembl) AS mean_pchembl,
       median(pchembl) AS median_pchembl, median(ic50_nm) AS median_ic50_nm
FROM ({SILVER_ACTIVITIES_SQL}) s GROUP BY diana_objetivo
"""

YEARLY_ACTIVITY_TREND_SQL = f"""
SELECT diana_objetivo, anio, count(*) AS n_rows, count(DISTINCT id_farmaco) AS n_molecules,
       avg(pchembl) AS mean_pchembl, count(*) FILTER (WHERE nivel_potencia = 'Muy Alta') AS n_muy_alta
FROM ({SILVER_ACTIVITIES_SQL}) s GROUP BY ALL
"""

TARGET_PAIR_OVERLAP_SQL = f"""
WITH s AS (SELECT DISTINCT diana_objetivo, id_farmaco FROM ({SILVER_ACTIVITIES_SQL}) x),
p AS (SELECT diana_objetivo, panel_pos FROM panel_targets WHERE target_chembl_id IS NOT NULL),
n AS (SELECT diana_objetivo, count(*) AS n FROM s GROUP BY 1),
sh AS (SELECT a.diana_objetivo AS diana_a, b.diana_objetivo AS diana_b, count(*) AS n_shared
       FROM s a JOIN s b ON a.id_farmaco = b.id_farmaco AND a.diana_objetivo <> b.diana_objetivo
       GROUP BY 1, 2)
SELECT pa.diana_objetivo AS diana_a, pb.diana_objetivo AS diana_b,
       coalesce(na.n, 0) AS n_a, coalesce(nb.n, 0) AS n_b, coalesce(sh.n_shared, 0) AS n_shared,
       CASE WHEN coalesce(na.n, 0) + coalesce(nb.n, 0) - coalesce(sh.n_shared, 0) > 0
            THEN coalesce(sh.n_shared, 0) / (coalesce(na.n, 0) + coalesce(nb.n, 0) - coalesce(sh.n_shared, 0))
       END AS jaccard
FROM p pa JOIN p pb ON pa.panel_pos < pb.panel_pos
LEFT JOIN n na ON na.diana_objetivo = pa.diana_objetivo
LEFT JOIN n nb ON nb.diana_objetivo = pb.diana_objetivo
LEFT JOIN sh ON sh.diana_a = pa.diana_objetivo AND sh.diana_b = pb.diana_objetivo
"""

DUAL_POTENT_MOLECULES_SQL = f"""
SELECT id_farmaco, count(DISTINCT diana_objetivo) AS n_targets,
       list_transform(list_sort(list_distinct(list({{'pos': panel_pos, 'name': diana_objetivo}}))),
                      lambda x: x.name) AS lista_dianas,
       max(pchembl) AS best_pchembl, count(*) AS n_rows
FROM ({SILVER_WITH_ORDER_SQL}) s
WHERE nivel_potencia = 'Muy Alta'
GROUP BY id_farmaco
HAVING count(DISTINCT diana_objetivo) >= 2
"""

BEST_MOLECULES_PER_TARGET_SQL = f"""
SELECT diana_objetivo, CAST(rank AS INTEGER) AS rank, id_farmaco, mean_pchembl, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY diana_objetivo ORDER BY mean_pchembl DESC, id_farmaco) AS rank
  FROM (SELECT diana_objetivo, id_farmaco, avg(pchembl) AS mean_pchembl, count(*) AS n_rows
        FROM ({SILVER_ACTIVITIES_SQL}) s GROUP BY 1, 2) g) r
WHERE rank <= 10
"""

SELECTIVE_POTENT_MOLECULES_SQL = f"""
SELECT id_farmaco, min(diana_objetivo) AS diana_objetivo, avg(pchembl) AS mean_pchembl, count(*) AS n_rows
FROM ({SILVER_ACTIVITIES_SQL}) s
GROUP BY id_farmaco
HAVING count(DISTINCT diana_objetivo) = 1 AND avg(pchembl) >= 7
"""

ASSAY_SUMMARY_SQL = """
SELECT assay_chembl_id, target_chembl_id, count(*) AS n_rows,
       count(DISTINCT molecule_chembl_id) AS n_molecules,
       count(*) FILTER (WHERE p > 0) AS n_pchembl, avg(p) FILTER (WHERE p > 0) AS mean_pchembl
FROM (SELECT *, TRY_CAST(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) AS p
      FROM activities) a
GROUP BY 1, 2
"""

# Positive pChEMBL of IC50/nM records on any target.
MEASURED_POTENCY_SQL = """
SELECT * FROM (
  SELECT target_chembl_id, assay_chembl_id, molecule_chembl_id,
         TRY_CAST(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) AS pchembl
  FROM activities
  WHERE standard_type = 'IC50' AND standard_units = 'nM' AND molecule_chembl_id IS NOT NULL)
WHERE pchembl > 0
"""

POTENCY_ASSAY_AGREEMENT_SQL = f"""
WITH v AS (SELECT target_chembl_id AS t, molecule_chembl_id AS m, assay_chembl_id AS a, max(pchembl) AS p
           FROM ({MEASURED_POTENCY_SQL}) GROUP BY ALL)
SELECT x.t AS target_chembl_id, x.a AS assay_a, y.a AS assay_b, count(*) AS n_shared,
       avg(abs(x.p - y.p)) AS mean_abs_diff, max(abs(x.p - y.p)) AS max_abs_diff
FROM v x JOIN v y ON x.t = y.t AND x.m = y.m AND x.a < y.a
GROUP BY ALL
"""

MOLECULE_PANEL_MATRIX_SQL = f"""
SELECT id_farmaco,
       avg(pchembl) FILTER (WHERE panel_pos = 1) AS pos1,
       avg(pchembl) FILTER (WHERE panel_pos = 2) AS pos2,
       avg(pchembl) FILTER (WHERE panel_pos = 3) AS pos3,
       avg(pchembl) FILTER (WHERE panel_pos = 4) AS pos4,
       CAST((count(*) FILTER (WHERE panel_pos = 1) > 0)::INT + (count(*) FILTER (WHERE panel_pos = 2) > 0)::INT
          + (count(*) FILTER (WHERE panel_pos = 3) > 0)::INT + (count(*) FILTER (WHERE panel_pos = 4) > 0)::INT
         AS INTEGER) AS n_positions
FROM ({SILVER_WITH_ORDER_SQL}) s
GROUP BY id_farmaco
"""

SILVER_REJECTS_SQL = f"""
SELECT activity_id, diana_objetivo, molecule_chembl_id, standard_value, pchembl_value,
       CASE WHEN molecule_chembl_id IS NULL THEN 'missing_molecule'
            WHEN NOT coalesce(ic50 > 0, false) THEN 'bad_ic50'
            ELSE 'bad_pchembl' END AS reason
FROM (SELECT *, TRY_CAST(regexp_replace(standard_value, '[^0-9.]', '', 'g') AS DOUBLE) AS ic50,
             TRY_CAST(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) AS pch
      FROM ({SELECTED_SQL}) sel) x
WHERE NOT (molecule_chembl_id IS NOT NULL AND coalesce(ic50 > 0, false) AND coalesce(pch > 0, false))
"""

ACTIVITY_ROW_COUNTS_SQL = f"""
SELECT 'landed' AS stage, count(*) AS n_rows FROM activities
UNION ALL SELECT 'selected', count(*) FROM ({SELECTED_SQL}) a
UNION ALL SELECT 'silver', count(*) FROM ({SILVER_ACTIVITIES_SQL}) b
UNION ALL SELECT 'candidates', count(*) FROM ({MULTITARGET_CANDIDATES_SQL}) c
"""

_PLAIN_DECIMAL_SQL = """CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'),
  '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"""

LIGAND_EFFICIENCY_STATS_SQL = f"""
SELECT diana_objetivo, count(*) AS n_rows, count(le) AS n_le, avg(le) AS mean_le, avg(lle) AS mean_lle
FROM (SELECT diana_objetivo,
             {_PLAIN_DECIMAL_SQL.format(c="ligand_efficiency.le")} AS le,
             {_PLAIN_DECIMAL_SQL.format(c="ligand_efficiency.lle")} AS lle
      FROM ({SELECTED_SQL}) sel
      WHERE molecule_chembl_id IS NOT NULL
        AND TRY_CAST(regexp_replace(standard_value, '[^0-9.]', '', 'g') AS DOUBLE) > 0
        AND TRY_CAST(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) > 0) k
GROUP BY diana_objetivo
"""

ACTIVITY_VALIDITY_FLAGS_SQL = f"""
SELECT diana_objetivo, count(*) AS n_selected,
       count(*) FILTER (WHERE molecule_chembl_id IS NOT NULL
         AND TRY_CAST(regexp_replace(standard_value, '[^0-9.]', '', 'g') AS DOUBLE) > 0
         AND TRY_CAST(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) > 0) AS n_silver,
       count(*) FILTER (WHERE potential_duplicate = 1) AS n_potential_duplicate,
       count(*) FILTER (WHERE data_validity_comment IS NOT NULL) AS n_validity_comment,
       count(*) FILTER (WHERE standard_relation IS NULL OR standard_relation <> '=') AS n_not_equal
FROM ({SELECTED_SQL}) sel
GROUP BY diana_objetivo
"""

TARGET_SELECTIVITY_PROFILE_SQL = f"""
WITH pt AS (SELECT id_farmaco, diana_objetivo, avg(pchembl) AS m FROM ({SILVER_ACTIVITIES_SQL}) s GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY id_farmaco ORDER BY m DESC, diana_objetivo) AS rk,
             count(*) OVER (PARTITION BY id_farmaco) AS n FROM pt)
SELECT a.id_farmaco, a.n AS n_targets, a.diana_objetivo AS best_target, a.m AS best_mean_pchembl,
       b.diana_objetivo AS second_target, b.m AS second_mean_pchembl, a.m - b.m AS selectivity_gap
FROM r a JOIN r b ON a.id_farmaco = b.id_farmaco AND a.rk = 1 AND b.rk = 2
"""

RESOLVE_GENE_TARGETS_SQL = """
SELECT lower(gene_symbol) AS gene_key, min(target_chembl_id) AS target_chembl_id, count(*) AS n_matches
FROM targets WHERE gene_symbol IS NOT NULL GROUP BY 1
"""

SAMPLE_GENE_ACTIVITIES_SQL = """
SELECT activity_id, target_chembl_id, molecule_chembl_id, standard_type, standard_relation,
       standard_value, standard_units, pchembl_value
FROM activities
WHERE target_chembl_id = (SELECT min(target_chembl_id) FROM targets WHERE lower(gene_symbol) = lower('krva'))
  AND standard_type = 'IC50'
ORDER BY activity_id NULLS FIRST, molecule_chembl_id NULLS FIRST, pchembl_value NULLS FIRST
LIMIT 10
"""


def _silver_rows(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    t = Tables(spark, folder)
    return A.silver(t.activities, t.panel_targets, strict)


def build_silver(spark: SparkSession, folder: str, strict: bool = False, out: str | None = None) -> DataFrame:
    """Write the silver table (with its order columns) and return it read back.

    Logs the total row count, taken during the write, and the count per panel target.
    """
    path = out or run_dir(spark, "silver_activities_strict" if strict else "silver_activities")
    n = write_parquet(_silver_rows(spark, folder, strict), path)
    table = spark.read.parquet(path)
    per_target = {r["diana_objetivo"]: r["count"] for r in table.groupBy("diana_objetivo").count().collect()}
    log.info("silver rows: %d; per target: %s", n, per_target)
    return table


def silver_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Silver layer: the panel's IC50/nM records cleaned, typed and graded by potency.

    Numbers are read by deleting every character other than digits and '.', so censored or
    oddly written values still count; rows without a molecule or a positive IC50 and
    pChEMBL are dropped.  The table is written and its counts are logged.
    """
    return A.published(build_silver(spark, folder))


def silver_activities_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Silver layer that reads numbers only when written as plain numbers."""
    return A.published(build_silver(spark, folder, strict=True))


def extract_panel_activities(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the IC50/nM records of each panel target as one raw dataset per panel name.

    Each run adds a landing to the raw folder, partitioned by ``diana_objetivo``, and returns it.
    :func:`raw_datasets` reads the latest of each panel name: a name with rows gets a new dataset, one without
    rows leaves its earlier dataset untouched, and a rerun gives the same datasets.  Logs
    the row count of every dataset that it lands.
    """
    t = Tables(spark, folder)
    base = out or lasting_dir(spark, "raw_activities", folder)
    _, number = versions(spark, base, "landing=")
    path = f"{base}/landing={number}"
    rows = A.select_panel(t.activities, t.panel_targets).select(*ACTIVITY_COLUMNS, "diana_objetivo")
    rows.write.partitionBy("diana_objetivo").parquet(path)
    landed = spark.read.schema(rows.schema).parquet(path)
    counts = landed.groupBy("diana_objetivo").count().collect()
    log.info("raw rows per panel name in %s: %s", path, {r["diana_objetivo"]: r["count"] for r in counts})
    return landed


def raw_datasets(spark: SparkSession, base: str) -> DataFrame:
    """The current raw dataset of every panel name: the rows of the latest landing that had any."""
    landings = spark.read.parquet(base)
    latest = landings.groupBy("diana_objetivo").agg(F.max("landing").alias("landing"))
    return landings.join(latest, ["diana_objetivo", "landing"], "left_semi").drop("landing")


def gold_activity_summary(spark: SparkSession, folder: str, table: str = "moleculas_alzheimer") -> DataFrame:
    """Publish silver as the gold table ``table`` (created or replaced) and count it per target in SQL."""
    rows = A.published(_silver_rows(spark, folder))
    replace_table(rows, table, run_dir(spark, "gold_" + table))
    return spark.sql(
        f"SELECT diana_objetivo, count(*) AS total FROM {table} GROUP BY diana_objetivo"
    )


def multitarget_candidates(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """Molecules measured at least twice across the panel, most frequent first.

    Occurrences count silver rows (repeats included).  The candidates are written as a
    headed CSV with lists as JSON text, and the first ten are logged as a preview.
    """
    return _candidates_job(spark, folder, min_count, "rows", "multitarget_candidates")


def multitarget_candidates_by_target(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """Molecules measured on at least two distinct panel targets, most targets first."""
    return _candidates_job(spark, folder, min_count, "targets", "multitarget_candidates_by_target")


def _candidates_job(spark, folder, min_count, count_by, job) -> DataFrame:
    base = run_dir(spark, job)
    cands = M.candidates(_silver_rows(spark, folder), min_count, count_by)
    write_parquet(cands, f"{base}/table")
    table = spark.read.parquet(f"{base}/table")
    write_csv(table.orderBy(F.desc("num_apariciones"), "id_farmaco"), f"{base}/csv")
    if count_by == "rows":
        top = M.preview(table).collect()
        log.info("first candidates: %s", [(r["nombre"], r["lista_dianas"], r["num_apariciones"]) for r in top])
    return table.orderBy(F.desc("num_apariciones"), F.asc("id_farmaco"))


def molecule_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-molecule rollup of all silver rows: occurrences, targets, potency and first name."""
    return M.profile(_silver_rows(spark, folder))


def top_candidates_preview(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The first ``k`` multi-target candidates with their place in the ranking."""
    return M.preview(M.candidates(_silver_rows(spark, folder)), k)


def potency_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows and distinct molecules per panel target and potency tier."""
    return S.tier_counts(_silver_rows(spark, folder))


def target_potency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel target: counts, pChEMBL range, mean and median, and median IC50."""
    rows = _silver_rows(spark, folder)
    base = rows.groupBy("diana_objetivo").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id_farmaco").alias("n_molecules"),
        F.min("pchembl").alias("min_pchembl"),
        F.max("pchembl").alias("max_pchembl"),
        F.avg("pchembl").alias("mean_pchembl"),
    )
    measures = ("pchembl", "ic50_nm")
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures)))
    medians = exact_median(rows.select("diana_objetivo", each.alias("m")).select("diana_objetivo", "m.*"), ["diana_objetivo", "measure"], "value")
    wide = medians.groupBy("diana_objetivo").agg(
        *(F.max(F.when(F.col("measure") == m, F.col("median"))).alias(f"median_{m}") for m in measures)
    )
    return base.join(wide, "diana_objetivo", "left")


def yearly_activity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel target and publication year: rows, molecules, mean potency, very potent rows."""
    return S.yearly_trend(_silver_rows(spark, folder))


def target_pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules shared by every pair of panel targets, with their Jaccard overlap."""
    t = Tables(spark, folder)
    return S.pair_overlap(_silver_rows(spark, folder), t.panel_targets)


def dual_potent_molecules(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules with pChEMBL at least 7 on two or more distinct panel targets."""
    return M.dual_potent(_silver_rows(spark, folder))


def best_molecules_per_target(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` molecules of each panel target by mean pChEMBL on that target."""
    return M.best_per_target(_silver_rows(spark, folder), k)


def selective_potent_molecules(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules measured on one panel target only, with mean pChEMBL at least 7 there."""
    return M.selective_potent(_silver_rows(spark, folder))


def assay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per assay and target over all landed activities: rows, molecules, usable pChEMBL."""
    return S.assay_summary(Tables(spark, folder).activities)


def potency_assay_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and pair of assays: shared molecules, and the mean and largest potency difference."""
    return S.assay_agreement(Tables(spark, folder).activities)


def assay_adjusted_potency(spark: SparkSession, folder: str) -> DataFrame:
    """Per target and molecule: one potency from all its assays, corrected for assays that read high or low."""
    return adjusted_potency(S.assay_values(Tables(spark, folder).activities))


def molecule_panel_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Molecule by panel position (1 to 4) matrix of mean pChEMBL."""
    return M.panel_matrix(_silver_rows(spark, folder))


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Selected panel records that silver drops, with the reason; written as a quarantine table."""
    t = Tables(spark, folder)
    path = run_dir(spark, "silver_rejects")
    n = write_parquet(A.rejects(A.select_panel(t.activities, t.panel_targets)), path)
    log.info("rejected rows: %d", n)
    return spark.read.parquet(path)


def activity_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage: landed, selected for the panel, silver, and candidates.

    The first three come from one pass over the landed activities (a left join to the
    broadcast panel and conditional counts); the candidate count from the rollup.
    """
    t = Tables(spark, folder)
    tags = A.panel_with_ids(t.panel_targets).select("target_chembl_id").distinct().withColumn("_panel", F.lit(True))
    tagged = t.activities.join(tags, "target_chembl_id", "left")
    selected = F.coalesce(F.col("_panel"), F.lit(False)) & F.coalesce(A.is_selected_measurement(), F.lit(False))
    flow = tagged.agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(selected).alias("selected"),
        F.count_if(selected & A.kept_raw()).alias("silver"),
    ).select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n_rows")) for s in ("landed", "selected", "silver")])
        ).alias("r")
    )
    cands = M.candidates(_silver_rows(spark, folder)).agg(
        F.struct(F.lit("candidates").alias("stage"), F.count(F.lit(1)).alias("n_rows")).alias("r")
    )
    return flow.unionByName(cands).select("r.stage", F.col("r.n_rows").cast("bigint").alias("n_rows"))


def ligand_efficiency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel target: mean ligand efficiency (LE) and lipophilic efficiency (LLE) of silver rows."""
    t = Tables(spark, folder)
    return A.ligand_efficiency_stats(A.kept_records(A.select_panel(t.activities, t.panel_targets)))


def activity_validity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel target: selected rows, rows silver keeps, and duplicate/validity/censoring flags."""
    t = Tables(spark, folder)
    return A.validity_flags(A.select_panel(t.activities, t.panel_targets))


def target_selectivity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Molecules on two or more panel targets: best and second-best target by mean pChEMBL, and the gap."""
    return M.selectivity(_silver_rows(spark, folder))


def resolve_gene_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Every gene symbol, ignoring case, resolved to its smallest target id."""
    t = Tables(spark, folder)
    return (
        t.targets.where(F.col("gene_symbol").isNotNull())
        .groupBy(F.lower("gene_symbol").alias("gene_key"))
        .agg(F.min("target_chembl_id").alias("target_chembl_id"), F.count(F.lit(1)).alias("n_matches"))
    )


def lookup_target(targets: DataFrame, gene: str) -> str:
    """Smallest target id whose gene symbol equals ``gene`` ignoring case; fails without a match."""
    row = targets.where(F.lower("gene_symbol") == F.lower(F.lit(gene))).agg(F.min("target_chembl_id")).first()
    if row is None or row[0] is None:
        raise LookupError(f"no target has gene symbol {gene!r}")
    return row[0]


def sample_gene_activities(spark: SparkSession, folder: str, gene: str = DEFAULT_GENE, k: int = 10) -> DataFrame:
    """The first ``k`` IC50 records of the target a gene name resolves to, written as CSV."""
    t = Tables(spark, folder)
    target = lookup_target(t.targets, gene)
    sample = (
        t.activities.where((F.col("target_chembl_id") == F.lit(target)) & (F.col("standard_type") == "IC50"))
        .select(
            "activity_id",
            "target_chembl_id",
            "molecule_chembl_id",
            "standard_type",
            "standard_relation",
            "standard_value",
            "standard_units",
            "pchembl_value",
        )
        .orderBy(
            F.asc_nulls_first("activity_id"),
            F.asc_nulls_first("molecule_chembl_id"),
            F.asc_nulls_first("pchembl_value"),
        )
        .limit(k)
    )
    base = run_dir(spark, "sample_gene_activities")
    write_parquet(sample, f"{base}/table")
    table = spark.read.parquet(f"{base}/table")
    write_csv(table, f"{base}/csv")
    log.info("sample of %s: %s", gene, base)
    return table

