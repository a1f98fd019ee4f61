"""Aligned tokenizers against plain comparison of byte offsets; texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bioevidence.llm import token_alignment
from odd_documents import documents, prose

SCHEMA = "doc_id long, text string, row string, a string, n string"
FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a", " a  b ", "<|endoftext|> <s> </s>", "▁x", "ﬁne ½", "日本語 テキスト", "😀👍🏽", "\x00\x01 x", "a\r\n\tb", "naïve café", "x" * 300, "tab nbsp　wide"]


@pytest.fixture(scope="module")
def files():
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken") as ranks, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as model:
        return ranks.read(), model.read()


@pytest.fixture(scope="module")
def plain():
    """A function from a text to its tokens as (id, first byte, end), by the libraries themselves."""
    byte_level = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    assert set(letters) == set(ByteLevel.alphabet())

    def spans(ids, raw):
        found, at = [], 0
        for i, data in zip(ids, raw):
            found.append((i, at, at := at + len(data)))
        return found

    def tokens(text):
        a = byte_level.encode(" " + text, add_special_tokens=False)
        raw_a = [bytes(letters[c] for c in t) for t in a.tokens]
        b = pieces.encode(text)
        raw_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(pieces.id_to_piece, b))]
        same = text and b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode()
        return (spans(a.ids, raw_a), spans(b, raw_b)) if same else ([], [])

    return tokens


def expected(texts, tokens):
    found, holders = [], collections.Counter()
    for text in texts:
        a, b = tokens(text or "")
        links = [(i, k) for i, s, e in a for k, t, f in b if s < f and t < e]
        ends = sorted({e for _, _, e in a} & {f for _, _, f in b})
        groups = [([i for i, s, e in a if p < e <= q], [k for k, t, f in b if p < f <= q]) for p, q in zip([0, *ends], ends)]
        holders.update(set(links))
        found.append((len(a), len(b), groups, links))
    top = collections.Counter()
    for (i, _), n in holders.items():
        top[i] = max(top[i], n)
    rows = []
    for n_a, n_b, groups, links in found:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(holders[link] == top[link[0]] for link in links)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        rows.append((n_a, n_b, len(groups), len(links), best, sum(holders[link] for link in links), digest))
    return rows, [g for _, _, g, _ in found]


@pytest.mark.parametrize("at_once", [1, 30])
def test_texts_in_parts_have_the_same_tokens(monkeypatch, files, at_once):
    both = token_alignment.tokenizers(*files)
    texts = [t or "" for t in ODD] + [prose(i, 30) + " é1 2 ... 3" for i in range(20)]
    whole = [both.encode(t) for t in texts]
    monkeypatch.setattr(token_alignment, "TEXT_AT_ONCE", at_once)
    assert [both.encode(t) for t in texts] == whole


@pytest.mark.parametrize("known_links", [1 << 20, 100, 0])
def test_links_and_groups_equal_plain_comparison(spark, files, plain, known_links):
    # With few known links the others are joined.
    rng = random.Random(known_links)
    texts = ODD + [prose(i % 7, rng.randint(1, 30)) + rng.choice(["", ".", "  ", "é1 2"]) for i in range(40)]
    df = spark.createDataFrame([(i, t, "r", "a", "n") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows, groups = expected(texts, plain)
    got = {r[0]: tuple(r)[1:] for r in token_alignment.link_strengths(df, *files, known_links=known_links).collect()}
    assert [got[i] for i in range(len(texts))] == rows
    found = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in token_alignment.aligned_groups(df, *files).collect()}
    assert [found[i] for i in range(len(texts))] == groups


def test_galloping_gives_ranks():
    rng = random.Random(5)
    for _ in range(200):
        short, long = (sorted(rng.sample(range(1, 300), rng.randint(0, 40 * n))) for n in (1, 5))
        assert token_alignment.gallop(short, long) == [sum(x < end for x in long) for end in short]


def test_odd_and_missing_documents(spark, files):
    assert token_alignment.link_strengths(documents(spark, empty=True), *files).count() == 0
    found = token_alignment.link_strengths(documents(spark), *files).collect()
    assert len(found) == 12 and sum(r.n_a == 0 == r.count_sum for r in found) == 2 and found[0].groups_sha256 is not None
