"""Phrase collocations against plain counting of every phrase of small made-up texts."""

from __future__ import annotations

import collections
import random
import re

import pyarrow as pa
import pytest

from bioevidence.llm import collocations
from odd_documents import documents

SCHEMA = "text string, lang string, n long, path string, id long"


def plain(rows, top, least, longest):
    counts, n_words = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n_words[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = set()
        for phrase, a in frequent.items():
            parts = {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}
            inside |= {p for p in parts if a >= frequent[p]}
        ranked = []
        for phrase in frequent.keys() - inside:
            a = frequent[phrase]
            score, k = min((1000 * a * n_words[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n_words[lang], -score))
    return sorted(found)


def texts(seed):
    """Texts over few words, some of them odd, with a passage that many repeat."""
    rng = random.Random(seed)
    words = ["a", "A", "b", "c", "\x01d", "é", "É", "\x1ce", "\x85", "b\x00", "x", "y", "z"]
    rows = [(None, "en"), ("", None), (" \t\n..", "en"), ("a" * 500, "de")]
    for i in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "\r\x0b", ":"]) for _ in range(rng.randint(1, 60)))
        rows.append((text + "one and the same passage in all" * (i % 3), rng.choice(["en", "en", "de", None])))
    return rows + rows[-3:]


@pytest.mark.parametrize("at_once", [1, 20, 1 << 20])
def test_every_word_begins_one_run_and_sees_what_follows(monkeypatch, at_once):
    monkeypatch.setattr(collocations, "TEXT_AT_ONCE", at_once)
    rows = texts(at_once)
    batch = pa.RecordBatch.from_pylist([{"text": t, "lang": lang} for t, lang in rows])
    found = collections.Counter()
    for lang, run, new in collocations.runs_of_words(batch, 2):
        found.update((lang, *run[i : i + 3]) for i in range(new))
    want = collections.Counter()
    for lang in {lang for _, lang in rows}:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), ".".join(t or "" for t, of in rows if of == lang))
        run = re.findall(rb"[^ \t]+", re.sub("[.,;:!?\n-\r]", " . ", lower).encode())
        want.update(("und" if lang is None else lang, *run[i : i + 3]) for i in range(len(run)))
    assert found == want


@pytest.mark.parametrize("budget, short_codes, top", [(1 << 20, 65535, 50), (20, 4, 50), (200, 2, None)])
def test_phrases_equal_plain_counting(spark, monkeypatch, budget, short_codes, top):
    # Small budgets split common prefixes over several words.  With few short codes most words
    # travel by their full numbers.
    monkeypatch.setattr(collocations, "SHORT_CODES", short_codes)
    rows = texts(budget)
    df = spark.createDataFrame([(*r, 1, "p", 2) for r in rows], SCHEMA).repartition(3)
    got = collocations.collocations(df, top=top, least=5, longest=4, budget=budget).collect()
    want = plain(rows, top, 5, 4)
    assert len(want) > 50 and sorted(map(tuple, got)) == want


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 4_000_000_000, 9_000_000_000_000, 5_000_000_000, 4_000_000_001
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert row.select(collocations.strength("a", "n", "l", "r")).first()[0] == 1000 * a * n // (left * right)


def test_a_salt_without_shared_numbers_is_chosen(spark, monkeypatch):
    real = collocations.word_id
    # Under the first salt all words get one number.
    monkeypatch.setattr(collocations, "word_id", lambda salt: real(salt) if salt else real(0) * 0 + 1)
    rows = texts(1)
    df = spark.createDataFrame([(*r, 1, "p", 2) for r in rows], SCHEMA)
    assert sorted(map(tuple, collocations.collocations(df, top=20, least=5, longest=3).collect())) == plain(rows, 20, 5, 3)


def test_odd_and_missing_documents(spark):
    assert collocations.collocations(documents(spark, empty=True), top=10).count() == 0
    found = collocations.collocations(documents(spark), top=10).collect()
    assert {r.lang for r in found} <= {"en", "und"} and all(r.a >= 100 for r in found)
