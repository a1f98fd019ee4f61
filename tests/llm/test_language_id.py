"""Language profiles against plain n-gram counting on small made-up texts."""

from __future__ import annotations

import collections
import random
import unicodedata

import pytest

from bioevidence.llm import language_id
from odd_documents import documents

ODD = [None, "", " \n", "123 +", "́", "a", "Ab a'b", "É é ß", "日本 語", "İI", "a  b c", "😀x", "word " * 50 + "1" + "tail" * 30]


def plain_counts(text):
    letter = lambda c: unicodedata.category(c)[0] in "LM"
    lower = lambda c: c.lower() if len(c.lower()) == 1 else c
    spaced = "".join(lower(c) if letter(c) else " " for c in text or "")
    counts = collections.Counter()
    for word in spaced.split(" "):
        counts.update(word)
    padded = " " + " ".join(w for w in spaced.split(" ") if w) + " "
    for n in (2, 3):
        counts.update(g for i in range(len(padded) - n + 1) if (g := padded[i : i + n]).strip() and " " not in g[1:-1])
    return counts


def spelled(gram):
    return "".join(chr(c) for i in (2, 1, 0) if (c := gram >> 21 * i & (1 << 21) - 1))


@pytest.mark.parametrize("at_once", [1 << 20, 7, 1])
def test_counts_of_whole_texts(monkeypatch, at_once):
    monkeypatch.setattr(language_id, "LETTERS_AT_ONCE", at_once)
    for text in ODD:
        grams, counts = language_id.gram_counts(text)
        assert dict(zip(map(spelled, grams.tolist()), counts.tolist())) == plain_counts(text), text


def made_up(lang, n, rng):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["ter", "sun", "ve"], "cc": ["kö", "äs", "mi"]}[lang]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_nearest_profile_equals_plain_distances(spark):
    rng, size = random.Random(3), 30
    rows = [(made_up(lang, rng.randint(1, 40), rng), lang) for lang in ["aa", "bb", "cc"] for _ in range(20)] + [(None, "aa"), ("x", None)]
    df = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    order = lambda counts: [g for g, _ in sorted(counts.items(), key=lambda c: (-c[1], [len(c[0]), *map(ord, c[0])]))][:size]
    profiles = {
        lang: order(sum((plain_counts(t) for t, of in rows if of == lang), collections.Counter())) for lang in ["aa", "bb", "cc"]
    }
    learned = language_id.language_profiles(df, size)
    got = collections.defaultdict(list)
    for r in learned.orderBy("lang", "place").collect():
        got[r.lang].append(spelled(r.gram))
    assert got == profiles
    texts = [(i, made_up(rng.choice(["aa", "bb", "cc"]), rng.randint(1, 9), rng)) for i in range(40)]
    found = spark.createDataFrame(texts, "id int, text string").select("text", language_id.language_of(learned, size)("text").alias("f")).collect()
    for r in found:
        own = order(plain_counts(r.text))
        far = {lang: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(own)) for lang, p in profiles.items()}
        best, *others = sorted(far.values())
        assert r.f.lang == min(far, key=lambda k: (far[k], k)) and r.f.score == pytest.approx(1 - best / min(others + [size * len(own)]))


def test_held_out_texts_get_their_language(spark, medium):
    judged = language_id.document_languages(spark, medium)
    assert judged.columns == ["doc_id", "held_out", "lang_pred", "score"]
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    held_out = judged.join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.98 * len(held_out) > 100


def test_odd_texts_and_no_known_language(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "id int, text string")
    learned = language_id.language_profiles(documents(spark))
    found = {r.id: r.f for r in df.select("id", language_id.language_of(learned)("text").alias("f")).collect()}
    assert [found[i].lang == "und" for i in range(len(ODD))] == [True] * 5 + [False] * 8
    assert all(0 <= f.score <= 1 for f in found.values())
    nothing = language_id.language_profiles(documents(spark, empty=True))
    assert {tuple(r.f) for r in df.select(language_id.language_of(nothing)("text").alias("f")).collect()} == {("und", 0.0)}
