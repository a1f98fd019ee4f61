"""Token counts of long words and rare characters equal those of the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from bioevidence.llm.token_counts import PairMerges

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def merges():
    with open(VOCABULARY, encoding="utf-8") as f:
        return PairMerges(f.read())


def library_counts(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_both_ways_to_merge_leave_the_same_symbols(merges):
    rng = random.Random(1)
    pieces = [bytes(rng.choices(b"aaaabbcdehlnorst", k=rng.randint(1, 40))) for _ in range(2000)]
    pieces += [b"a" * n for n in range(1, 60)]
    assert merges.surviving_long(pieces).tolist() == merges.surviving_short(pieces).tolist()


def test_words_of_any_length(merges):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aeinorstlhdcm", k=n)) for n in (999, 1000, 1001, 300_000)]
    texts += ["ab" * 5000 + " x", "a" * 20_001, "漢字" * 3000, "é" * 2000 + "1" * 2000]
    assert merges.count(texts) == library_counts(texts)


def test_characters_of_every_script(merges):
    rng = random.Random(3)
    codes = [*range(0x80, 0x3000), *range(0xA000, 0xD7FF), *range(0x10000, 0x20000), *range(0x32300, 0x33500)]
    texts = [
        "".join(rng.choice(["a", "S", "1", "!", " ", "'s", "Σ", "́", *map(chr, rng.choices(codes, k=5))]) for _ in range(12))
        for _ in range(20_000)
    ]
    assert merges.count(texts) == library_counts(texts)
