"""Texts encoded in parts have the tokens of the whole text; the texts are made up."""

from __future__ import annotations

import os

import pytest

from bioevidence.llm import packing
from odd_documents import prose

TEXTS = [prose(1, 60), "k" * 400, "a  b   c \n d " * 20, "it's 12 345 x_y 日本 語 ... ! é" * 9, " ", "x" * 50 + " " + "y" * 50]


@pytest.mark.parametrize("at_once", [1, 7, 64])
def test_parts_change_no_token(monkeypatch, at_once):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        tokens = packing.encoder(f.read())
    monkeypatch.setattr(packing, "TEXT_AT_ONCE", at_once)
    for text in TEXTS:
        assert packing.encoded(text, tokens).tolist() == tokens.encode_ordinary(text)
