"""The search for benchmark passages against plain edit distances over every window and place."""

import random

import numpy as np

from bioevidence.llm.decontamination import PassageIndex, letters, without_leaks
from odd_documents import prose

PHRASE = "which of the following statements is correct"


def noise(rng, n):
    return "".join(rng.choices("etaoinshrdlucmfw", k=n))


def edited(rng, text, times):
    """The text after so many random edits."""
    for _ in range(times):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "q", "z" + text[i]]) + text[i + 1 :]
    return text


def fewest_edits_anywhere(item, text):
    """Fewest edits between any 64 letters of the item and any part of the text."""
    windows = np.lib.stride_tricks.sliding_window_view(letters(item), 64)
    cost = np.tile(np.arange(65), (len(windows), 1))
    best = cost[:, -1].min()
    for letter in letters(text):
        new = np.minimum(cost[:, 1:] + 1, cost[:, :-1] + (windows != letter))
        cost = np.concatenate([np.zeros((len(windows), 1), int), new], axis=1)
        for i in range(1, 65):
            cost[:, i] = np.minimum(cost[:, i], cost[:, i - 1] + 1)
        best = min(best, cost[:, -1].min())
    return best


def test_search_equals_plain_edit_distances():
    rng = random.Random(5)
    items = [(i, noise(rng, 20) + PHRASE + noise(rng, 30)) for i in range(6)]
    texts = []
    for n in range(24):
        source = "".join(map(chr, letters(items[n % 6][1])))
        start = rng.randrange(len(source) - 66)
        texts.append(noise(rng, 30) + edited(rng, source[start : start + 66], n % 7) + noise(rng, 20) + PHRASE)
    found = PassageIndex(items).search(texts)
    want = [[i for i, item in items if fewest_edits_anywhere(item, text) <= 3] for text in texts]
    assert [[hit[0] for hit in hits] for hits in found] == want
    assert 5 < sum(map(bool, want)) < 24


def test_a_phrase_that_many_items_share_is_no_passage(monkeypatch):
    rng = random.Random(6)
    items = [(i, noise(rng, 60) + PHRASE + noise(rng, 60)) for i in range(200)]
    text = "".join(noise(rng, 180) + PHRASE for _ in range(200))
    index = PassageIndex(items)
    # None of the 40,000 pairs of an item and a place may get an alignment of its own.
    monkeypatch.setattr("bioevidence.llm.decontamination.closest_window", None)
    assert index.search([text]) == [[]]


def test_shared_runs_worked_through_in_parts_give_the_same(monkeypatch):
    rng = random.Random(7)
    items = [(i, noise(rng, 60) + PHRASE + noise(rng, 60)) for i in range(20)]
    texts = [noise(rng, 50) + item[20:130] + noise(rng, 50) + PHRASE for _, item in items]
    whole = PassageIndex(items).search(texts)
    monkeypatch.setattr("bioevidence.llm.decontamination.HITS_AT_ONCE", 10)
    assert PassageIndex(items).search(texts) == whole
    assert [[hit[0] for hit in hits] for hits in whole] == [[i] for i, _ in items]


def test_columns_of_any_name_stay(spark):
    benchmark = spark.createDataFrame([(i, prose(i, 40)) for i in range(6)], "item_id long, text string")
    docs = spark.createDataFrame([(1, prose(2, 40), "a", "b"), (2, prose(90, 40), "c", "d"), (3, None, "e", "f")], "doc_id long, text string, digest string, _digest string")
    kept = without_leaks(docs, benchmark, block_bytes=500).orderBy("doc_id")
    assert kept.columns == docs.columns
    assert [tuple(r)[::2] for r in kept.collect()] == [(2, "c"), (3, "e")]
