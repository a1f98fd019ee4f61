"""Jobs over the history of the evidence: scores by period, and measurements known at each fetch."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as H
from ..operators.activities import measured_potency
from ..session import run_dir
from ..sources.sinks import write_parquet
from ..sources.tables import Tables
from .association_jobs import ASSOCIATION_OCCURRENCES_SQL, occurrences

log = logging.getLogger(__name__)

ASSOCIATION_SCORE_HISTORY_SQL = f"""
WITH o AS ({ASSOCIATION_OCCURRENCES_SQL}),
k AS (SELECT disease_id, target_id, fetched_at, score FROM o
      QUALIFY row_number() OVER (PARTITION BY disease_id, target_id, fetched_at ORDER BY response_id DESC, row_pos) = 1),
c AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND score IS NOT DISTINCT FROM lag(score) OVER w THEN 0 ELSE 1 END AS is_new
      FROM k WINDOW w AS (PARTITION BY disease_id, target_id ORDER BY fetched_at)),
p AS (SELECT *, sum(is_new) OVER (PARTITION BY disease_id, target_id ORDER BY fetched_at) AS period FROM c),
g AS (SELECT disease_id, target_id, period, min(fetched_at) AS valid_from, first(score) AS score, count(*) AS n_fetches FROM p GROUP BY ALL)
SELECT disease_id, target_id, valid_from, lead(valid_from) OVER (PARTITION BY disease_id, target_id ORDER BY period) AS valid_to, score, n_fetches
FROM g
"""

EVIDENCE_AT_FETCH_SQL = f"""
WITH o AS ({ASSOCIATION_OCCURRENCES_SQL}),
m AS (SELECT t.ensembl_id, a.extracted_at, TRY_CAST(regexp_replace(a.pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) AS p
      FROM activities a JOIN targets t ON t.target_chembl_id = a.target_chembl_id
      WHERE a.standard_type = 'IC50' AND a.standard_units = 'nM' AND a.molecule_chembl_id IS NOT NULL),
k AS (SELECT q.target_id, q.fetched_at, count(*) FILTER (WHERE m.extracted_at <= q.fetched_at) AS n_known,
             count(*) FILTER (WHERE m.extracted_at > q.fetched_at) AS n_later,
             max(m.p) FILTER (WHERE m.extracted_at <= q.fetched_at) AS best,
             max(m.extracted_at) FILTER (WHERE m.extracted_at <= q.fetched_at) AS last
      FROM (SELECT DISTINCT target_id, fetched_at FROM o) q JOIN m ON m.ensembl_id = q.target_id AND m.p > 0 GROUP BY 1, 2)
SELECT o.response_id, o.row_pos, o.disease_id, o.target_id, o.fetched_at, o.score, coalesce(k.n_known, 0) AS n_known,
       coalesce(k.n_later, 0) AS n_later, k.best AS best_known_pchembl, k.last AS last_measured_at
FROM o LEFT JOIN k ON k.target_id = o.target_id AND k.fetched_at = o.fetched_at
"""


def association_score_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history table: every association's scores with the periods in which they were in force.

    :func:`~bioevidence.operators.history.scores_at` looks up the scores of any moment in it.
    """
    path = run_dir(spark, "association_score_history")
    n = write_parquet(H.score_periods(occurrences(spark, folder)), path)
    log.info("%d periods of association scores in %s", n, path)
    return spark.read.parquet(path)


def evidence_at_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetched association with what had been measured on its target by then, and nothing from later."""
    t = Tables(spark, folder)
    return H.evidence_at_fetch(occurrences(spark, folder), t.targets, measured_potency(t.activities, "extracted_at"))
