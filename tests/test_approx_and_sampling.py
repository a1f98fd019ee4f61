"""Approximate summaries within their stated error bounds; the sample's reproducibility and size."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bioevidence.plans import activity_jobs as AJ
from bioevidence.plans import association_jobs as SJ
from bioevidence.plans import quality_jobs as QJ

from conftest import data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_molecule_estimates(spark, folder):
    got = {r["target_chembl_id"]: (r["n_rows"], r["n_molecules_approx"]) for r in QJ.approx_distinct_molecules_per_target(spark, folder).collect()}
    exact = dict(
        (t, (n, d))
        for t, n, d in duck(folder).execute(
            "SELECT target_chembl_id, count(*), count(DISTINCT molecule_chembl_id) FROM activities GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    errors = []
    for t, (n, d) in exact.items():
        assert got[t][0] == n
        if d == 0:
            assert got[t][1] == 0
        else:
            errors.append(abs(got[t][1] - d) / d)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, v, q):
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p - target) <= 0.01 * n + 1 for p in positions)


def test_pchembl_quantiles_rank_error(spark, folder):
    from bioevidence.plans.activity_jobs import SILVER_ACTIVITIES_SQL

    con = duck(folder)
    groups = {}
    for d, p in con.execute(f"SELECT diana_objetivo, pchembl FROM ({SILVER_ACTIVITIES_SQL}) s").fetchall():
        groups.setdefault(d, []).append(p)
    rows = QJ.approx_pchembl_quantiles(spark, folder).collect()
    assert {r["diana_objetivo"] for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[r["diana_objetivo"]])
        assert r["n_rows"] == len(vals)
        for col, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert _rank_ok(vals, r[col], q), (r["diana_objetivo"], col)


def test_association_score_quantiles_rank_error(spark, folder):
    con = duck(folder)
    groups = {}
    for d, s in con.execute(f"SELECT disease_id, score FROM ({SJ.LATEST_ASSOCIATIONS_SQL}) l").fetchall():
        groups.setdefault(d, []).append(s)
    rows = QJ.approx_association_score_quantiles(spark, folder).collect()
    assert {r["disease_id"] for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[r["disease_id"]])
        assert r["n_targets"] == len(vals)
        assert _rank_ok(vals, r["p50_score"], 0.5) and _rank_ok(vals, r["p90_score"], 0.9)


def test_frequent_molecules_bounds(spark, folder):
    con = duck(folder)
    total = con.execute("SELECT count(*) FROM activities").fetchone()[0]
    counts = dict(con.execute("SELECT molecule_chembl_id, count(*) FROM activities WHERE molecule_chembl_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in QJ.approx_frequent_molecules(spark, folder).collect()}
    for m, c in counts.items():
        if c >= 0.001 * total:
            assert m in got
        if c < 0.0009 * total:
            assert m not in got
    for m, est in got.items():
        assert abs(est - counts[m]) <= math.ceil(0.0001 * total)


def test_sample_takes_an_exact_share_whatever_the_file_splits(spark, folder):
    from collections import Counter

    from bioevidence.operators.sampling import stratified_sample
    from bioevidence.plans.activity_jobs import SILVER_ACTIVITIES_SQL

    silver = [tuple(r) for r in duck(folder).execute(SILVER_ACTIVITIES_SQL).fetchall()]
    have, per = Counter(silver), Counter(r[0] for r in silver)
    got = Counter(tuple(r) for r in QJ.stratified_activity_sample(spark, folder, 0.05, seed=3).collect())
    assert all(have[row] >= k for row, k in got.items())
    assert Counter(r[0] for r in got.elements()) == {d: -(-5 * n // 100) for d, n in per.items()}
    rows = AJ.silver_activities(spark, folder)
    for df in (rows.repartition(1), rows.repartition(9).orderBy(F.rand(1))):
        assert Counter(tuple(r) for r in stratified_sample(df, "diana_objetivo", 0.05, 3).collect()) == got
    assert Counter(tuple(r) for r in stratified_sample(rows, "diana_objetivo", 0.05, 4).collect()) != got


def test_sample_numbers_repeated_rows(spark):
    from bioevidence.operators.sampling import stratified_sample

    df = spark.createDataFrame([("a", 1, None)] * 700 + [("a", None, 1)] * 300 + [(None, 2, 2)] * 3, "s string, x int, y int")
    got = stratified_sample(df, "s", 0.1, 1)
    assert got.where("s = 'a'").count() == 100 and got.where("s is null").count() == 1
    assert 50 <= got.where("x = 1").count() <= 85


def test_median_counts_a_repeated_value_once(spark):
    from bioevidence.operators import quantiles

    rows = spark.range(100_000).selectExpr("'g' as g", "if(id < 90000, 5.0D, cast(id as double)) as v")
    counted = []
    original = quantiles.cut_lineage
    quantiles.cut_lineage = lambda df: counted.append(original(df)) or counted[-1]
    try:
        assert quantiles.exact_median(rows, ["g"], "v", partitions=16).first()["median"] == 5.0
    finally:
        quantiles.cut_lineage = original
    assert counted[1].count() == 10_001
    assert counted[1].groupBy("_pid").count().agg(F.max("count")).first()[0] < 3_000


def test_exact_median_with_a_hot_group_ties_and_both_parities(spark):
    import random
    import statistics

    from bioevidence.operators.quantiles import exact_median

    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(20001)]
    rows += [("even", v) for v in (1.0, 2.0, 2.0, 9.0)]
    rows += [("one", 4.5), ("nulls", None), ("nulls", 3.0), ("nulls", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: r[1] for r in exact_median(df, ["g"], "v", partitions=16).collect()}
    want = {}
    for g, v in rows:
        if v is not None:
            want.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in want.items()}
