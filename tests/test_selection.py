"""Chosen molecules, compared with going through them one after another."""

from __future__ import annotations

import collections
import random

import pytest

from bioevidence.operators import selection
from bioevidence.operators.selection import first_come, greedy_cover
from bioevidence.plans import association_jobs, selection_jobs
from bioevidence.plans.activity_jobs import MOLECULE_PROFILE_SQL, SILVER_WITH_ORDER_SQL

from conftest import data_dir, duck


def plain_cover(items, hits):
    left, picks = {i for i in items if any(i in h for h in hits.values())}, []
    while left:
        member = min(hits, key=lambda m: (-len(hits[m] & left), m))
        new = hits[member] & left
        left -= new
        picks.append((member, sorted(new)))
    return picks


def test_cover_equals_picking_one_at_a_time(spark):
    rng = random.Random(1)
    hits = {f"m{i:02}": set(rng.choices(range(25), k=rng.choice([1, 1, 2, 4, 7]))) for i in range(60)}
    groups = {g: set(rng.sample(range(30), n)) for g, n in (("a", 30), ("b", 12), ("c", 1), ("d", 0))}
    pairs = lambda sets: [(k, i) for k, items in sets.items() for i in items] * 2
    got = greedy_cover(spark.createDataFrame(pairs(groups), "group string, item int"), spark.createDataFrame(pairs(hits), "member string, item int"))
    found = collections.defaultdict(list)
    for r in got.orderBy("group", "pick").collect():
        assert (r.pick, r.n_new, r.n_covered) == (len(found[r.group]) + 1, len(r.new_items), sum(len(n) for _, n in found[r.group]) + len(r.new_items))
        found[r.group].append((r.member, r.new_items))
    assert {g: plain_cover(items, hits) for g, items in groups.items() if plain_cover(items, hits)} == found


def test_members_that_share_nothing_are_picked_at_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(selection, "cut_lineage", lambda df: stored.append(df) or df.localCheckpoint())
    hits = [(f"m{n}", 10 * n + i) for n in range(1, 7) for i in range(n)]
    got = greedy_cover(spark.createDataFrame([("g", i) for _, i in hits], "group string, item int"), spark.createDataFrame(hits, "member string, item int"))
    assert [r.member for r in got.orderBy("pick").collect()] == ["m6", "m5", "m4", "m3", "m2", "m1"] and len(stored) == 3


def test_nothing_to_cover(spark):
    assert greedy_cover(spark.createDataFrame([], "group string, item int"), spark.createDataFrame([("m", 1)], "member string, item int")).count() == 0


def plain_choice(order, alike):
    chosen, stands_for = [], {}
    for node in order:
        before = [c for c in chosen if (c, node) in alike]
        stands_for[node] = before[0] if before else node
        chosen += [] if before else [node]
    return stands_for


@pytest.mark.parametrize("n_links", [0, 40, 400])
def test_first_come_equals_going_in_order(spark, n_links):
    rng = random.Random(n_links)
    order = rng.sample(range(80), 80)
    links = {tuple(rng.sample(range(80), 2)) for _ in range(n_links)} | {(order[i], order[i + 1]) for i in range(20)}
    links |= {(b, a) for a, b in links}
    nodes = spark.createDataFrame([(n, i) for i, n in enumerate(order)], "node int, place int")
    got = first_come(nodes, spark.createDataFrame(list(links), "a int, b int"))
    assert {r.node: r.representative for r in got.collect()} == plain_choice(order, links)


def test_first_come_stores_each_link_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(selection, "cut_lineage", lambda df: stored.append(df.count()) or df.localCheckpoint())
    links = [(a, b) for a in range(40) for b in range(40) if a != b]
    nodes = spark.createDataFrame([(n, -n) for n in range(40)], "node int, place int")
    got = first_come(nodes, spark.createDataFrame(links, "a int, b int"))
    assert {r.representative for r in got.collect()} == {39} and max(stored) == len(links) // 2


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_probe_sets_of_landed_tables(spark, sf):
    con = duck(data_dir(sf))
    potent = con.execute(f"""
        SELECT DISTINCT a.molecule_chembl_id, t.ensembl_id FROM activities a JOIN targets t ON t.target_chembl_id = a.target_chembl_id
        WHERE a.standard_type = 'IC50' AND a.standard_units = 'nM' AND a.molecule_chembl_id IS NOT NULL AND t.ensembl_id IS NOT NULL
          AND TRY_CAST(regexp_replace(a.pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) >= 7""").fetchall()
    hits, groups = collections.defaultdict(set), collections.defaultdict(set)
    for molecule, target in potent:
        hits[molecule].add(target)
    for disease, target in con.execute(f"SELECT disease_id, target_id FROM ({association_jobs.LATEST_ASSOCIATIONS_SQL}) WHERE disease_id IN (SELECT disease_id FROM diseases)").fetchall():
        groups[disease].add(target)
    want = {(d, i, m, tuple(new)) for d, items in groups.items() for i, (m, new) in enumerate(plain_cover(items, hits), 1)}
    got = selection_jobs.disease_probe_set(spark, data_dir(sf)).collect()
    assert {(r.disease_id, r.pick, r.molecule_chembl_id, tuple(r.new_target_ids)) for r in got} == want and len(got) == len(want) > 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_diverse_molecules_of_landed_tables(spark, sf):
    con = duck(data_dir(sf))
    rows = con.execute(f"""
        SELECT p.id_farmaco, p.max_pchembl, s.smiles FROM ({MOLECULE_PROFILE_SQL}) p
        JOIN (SELECT id_farmaco, min(smiles) AS smiles FROM ({SILVER_WITH_ORDER_SQL}) GROUP BY 1) s USING (id_farmaco) WHERE p.max_pchembl >= 7""").fetchall()
    parts = {m: {s[i : i + 3] for i in range(len(s or "") - 2)} if s else set() for m, _, s in rows}
    alike = {(a, b) for a in parts for b in parts if a != b and parts[a] and len(parts[a] & parts[b]) >= 0.6 * len(parts[a] | parts[b]) - 1e-9}
    want = plain_choice([m for m, _, _ in sorted(rows, key=lambda r: (-r[1], r[0]))], alike)
    got = selection_jobs.diverse_potent_molecules(spark, data_dir(sf)).collect()
    assert {r.id_farmaco: r.representative for r in got} == want and len(got) == len(want) > 0
    assert all(r.is_chosen == (r.id_farmaco == r.representative) for r in got)
