"""Small documents with everything that real tables hold now and then; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int, fp string, chance double, block int, host string"


def prose(seed: int, n: int) -> str:
    """``n`` made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun", "ve"]) for _ in range(rng.randint(2, 4))) for _ in range(n))


def rows() -> list[tuple]:
    """Nulls, empty and blank texts, copies, near copies, a repeated row and a very long text."""
    long = prose(1, 60_000)
    texts = [None, "", " \t\n", "one", "Two words", prose(2, 80), prose(2, 80), prose(2, 80).upper(), long, "é ß 日本 😀 \x85 x", prose(3, 40)]
    found = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", None, 7, 1, "x", 0.5, 3, "h") for i, t in enumerate(texts)]
    return [*found, found[-1]]


def documents(spark, empty: bool = False):
    return spark.createDataFrame([] if empty else rows(), SCHEMA)
