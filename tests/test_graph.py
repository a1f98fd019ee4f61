"""Graph jobs against brute force: union-find components and an exact PageRank solve."""

from __future__ import annotations

import numpy as np
import pytest

from bioevidence.operators import graph as G
from bioevidence.plans import graph_jobs as GJ

from conftest import data_dir, duck


def _edges(folder):
    return duck(folder).execute(
        "SELECT DISTINCT molecule_chembl_id, target_chembl_id FROM activities WHERE molecule_chembl_id IS NOT NULL"
    ).fetchall()


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, t in edges:
        parent[find(("molecule", m))] = find(("target", t))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(n[1] for n in members if n[0] == "target")
        for n in members:
            label[n] = (smallest, len(members))
    return label


def _exact_pagerank(edges, d=0.85):
    nodes = sorted({("molecule", m) for m, _ in edges} | {("target", t) for _, t in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for m, t in edges:
        a[ix[("molecule", m)], ix[("target", t)]] = 1
        a[ix[("target", t)], ix[("molecule", m)]] = 1
    p = a / a.sum(axis=0)
    r = np.linalg.solve(np.eye(len(nodes)) - d * p, np.full(len(nodes), (1 - d) / len(nodes)))
    return {n[1]: r[i] for n, i in ix.items() if n[0] == "target"}, a


def test_components_on_literal_graph(spark):
    rows = [("m1", "T2"), ("m1", "T3"), ("m2", "T3"), ("m3", "T9"), ("m3", "T9"), ("m4", "T1")]
    edges = spark.createDataFrame(rows, "m string, t string").distinct()
    got = {(r[0], r[1]): (r[2], r[3]) for r in G.with_component_size(G.components(edges)).collect()}
    assert got[("molecule", "m2")] == ("T2", 4)
    assert got[("target", "T9")] == ("T9", 2)
    assert got[("target", "T1")] == ("T1", 2)
    assert len(got) == 8


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_components_match_union_find(spark, sf):
    folder = data_dir(sf)
    want = _union_find(_edges(folder))
    got = {(r[0], r[1]): (r[2], r[3]) for r in GJ.molecule_target_components(spark, folder).collect()}
    assert got == want


def test_pagerank_matches_exact_fixed_point(spark):
    folder = data_dir("sf0.001")
    edges = _edges(folder)
    exact, a = _exact_pagerank(edges)
    got = {r[0]: (r[1], r[2]) for r in GJ.target_molecule_rank(spark, folder).collect()}
    assert set(got) == set(exact)
    for t, (rank, degree) in got.items():
        assert abs(rank - exact[t]) <= 1e-6 * exact[t]
        assert degree == len({m for m, x in edges if x == t})


def test_long_chains_shrink_in_few_rounds(spark, monkeypatch):
    from bioevidence.operators import components as C

    rounds, original = [], C.cut_lineage
    monkeypatch.setattr(C, "cut_lineage", lambda df: rounds.append(1) or original(df))
    chain = spark.range(1, 3000).selectExpr("id as a", "id - 1 as b").unionAll(spark.createDataFrame([(5000, 5001), (7, 7), (None, 9)], "a long, b long"))
    got = {r.node: r.component for r in C.connected_components(chain).collect()}
    assert got == {i: 0 for i in range(3000)} | {5000: 5000, 5001: 5000}
    assert len(rounds) <= 16


def test_molecules_with_the_same_targets_are_one_node(spark):
    edges = spark.createDataFrame([(f"m{i}", t) for i in range(50) for t in ("A", "B")] + [("x", "A")], "m string, t string")
    got = sorted(tuple(r) for r in G.molecule_classes(edges).collect())
    assert got == [("m0", "A", 2, 50), ("m0", "B", 2, 50), ("x", "A", 1, 1)]


def test_steps_of_pagerank_hold_numbers_instead_of_ids(spark, monkeypatch):
    kept, cut = [], G.cut_lineage
    monkeypatch.setattr(G, "cut_lineage", lambda df: kept.append(df.schema) or cut(df))
    edges = spark.createDataFrame([("M1", "T1"), ("M1", "T2"), ("M2", "T2"), ("M3", "T3")], "m string, t string")
    ranks = {r.target_chembl_id: (r.rank, r.degree) for r in G.pagerank(edges).collect()}
    assert {t: degree for t, (_, degree) in ranks.items()} == {"T1": 1, "T2": 2, "T3": 1} and abs(ranks["T3"][0] - 1 / 6) < 1e-9
    steps = [schema for schema in kept if "rank" in schema.names]
    assert steps and all(schema["t"].dataType.simpleString() == "bigint" for schema in steps)
