"""Quality score by a factorisation machine.

A text becomes a sparse vector: the shares of its hashed words, and numbers on its structure and
length.  The machine adds a weight per feature and, for every pair of features, the product of
their values and of their low-rank vectors.  The sum over all pairs equals half of (square of
the sum less sum of the squares), so scoring is linear in the number of words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bioevidence.llm.tables import documents

BUCKETS = 1 << 14
RANK = 4
MAX_FIT_ROWS = 6000
EPOCHS = 12
BATCH = 128
THRESHOLD = 0.7
# Bytes whose shares of a text tell prose from lists, code, shouting and noise.
BYTE_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"\n", b"@/\\_=+~^", b"()[]{}\"'-"]
STATISTICS = len(BYTE_KINDS) + 6


def features(text: str | None) -> tuple[list[int], list[float], list[float]]:
    """(word buckets, their shares, statistics) of a whole text; all zero for one without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [], [], [0.0] * STATISTICS
    size, counts = len(data), Counter(words)
    shares: dict[int, float] = {}
    for word, n in counts.items():
        bucket = zlib.crc32(word.lower()) % BUCKETS
        shares[bucket] = shares.get(bucket, 0.0) + n
    norm = sum(v * v for v in shares.values()) ** 0.5
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]
    kinds = [float(histogram[list(kind)].sum()) / size for kind in BYTE_KINDS]
    return (
        list(shares),
        [v / norm for v in shares.values()],
        [
            *(k**0.5 for k in kinds),
            min(len(words) / size * 4, 2.0),
            np.log1p(len(words)) / 10,
            len(counts) / len(words),
            1 - len(set(lines)) / len(lines),
            max(counts.values()) / len(words),
            1.0,
        ],
    )


class FactorisationMachine:
    """Weights and low-rank vectors of word buckets and statistics, fitted with Adam on log loss."""

    def __init__(self, seed: int = 0):
        n = BUCKETS + STATISTICS
        self.bias = 0.0
        self.weights = np.zeros(n, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (n, RANK)).astype(np.float32)

    def _sums(self, rows: list[tuple]) -> tuple[np.ndarray, ...]:
        """Features of all rows end to end, and what each row's sums over them are."""
        spots = np.concatenate([np.r_[np.asarray(b, np.int64), BUCKETS : BUCKETS + STATISTICS] for b, _, _ in rows])
        values = np.concatenate([np.r_[v, s] for _, v, s in rows]).astype(np.float32)
        first = np.cumsum([0] + [len(b) + STATISTICS for b, _, _ in rows[:-1]])
        parts = self.vectors[spots] * values[:, None]
        total = np.add.reduceat(parts, first)
        pairs = 0.5 * (total**2 - np.add.reduceat(parts**2, first)).sum(1)
        return spots, values, first, parts, total, self.bias + np.add.reduceat(self.weights[spots] * values, first) + pairs

    def scores(self, rows: list[tuple]) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        if not rows:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._sums(rows)[-1].astype(float), -30, 30)))

    def fit(self, rows: list[tuple], labels: np.ndarray, seed: int = 0, rate: float = 0.02, decay: float = 1e-4) -> None:
        """Fit to rows of features; without any row, every score stays near one half."""
        rng, state, t = np.random.default_rng(seed), {}, 0

        def adam(name: str, param: np.ndarray, grad: np.ndarray) -> None:
            m, v = state.setdefault(name, (np.zeros_like(param), np.zeros_like(param)))
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)

        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for start in range(0, len(rows), BATCH):
                t += 1
                at = order[start : start + BATCH]
                spots, values, first, parts, total, raw = self._sums([rows[i] for i in at])
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[at]).astype(np.float32) / len(at)
                each = np.repeat(np.arange(len(at)), np.diff(np.r_[first, len(spots)]))
                slope = error[each] * values
                grad_w = np.bincount(spots, slope, len(self.weights)).astype(np.float32) + decay * self.weights
                pull = slope[:, None] * (total[each] - parts)
                grad_v = np.stack([np.bincount(spots, pull[:, k], len(self.weights)) for k in range(RANK)], 1)
                adam("w", self.weights, grad_w)
                adam("v", self.vectors, grad_v.astype(np.float32) + decay * self.vectors)
                self.bias -= rate * float(error.sum())


def held_out(doc_id: str) -> Column:
    """A fixed quarter of all documents, by a checksum of the id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fitted(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> FactorisationMachine:
    """Learn quality (0 or 1) from at most ``max_rows`` labelled documents that are not held out.

    The sample is the same in every run.  Texts stay on the executors; only their features, at
    most ``BUCKETS`` numbers each, come to the driver.  Null labels are left out.
    """
    usable = labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("y"))
    usable = usable.filter(~held_out("doc_id")).dropDuplicates(["doc_id"])
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    shape = "buckets array<int>, shares array<float>, statistics array<float>"

    @F.pandas_udf(shape)
    def described(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(t) for t in texts], columns=["buckets", "shares", "statistics"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "y", described("text").alias("f"))
    rows = sorted(found.select("doc_id", "y", "f.*").toPandas().itertuples(index=False), key=lambda r: (r.doc_id, len(r.buckets)))
    machine = FactorisationMachine()
    if rows:
        machine.fit([(r.buckets, r.shares, r.statistics) for r in rows], np.array([r.y for r in rows], np.float32))
    return machine


def scorer(machine: FactorisationMachine):
    """Column function: quality score (0 to 1) of a whole text; null and empty texts get one, too."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [machine.scores([features(t) for t in texts[i : i + 256]]) for i in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate(parts or [np.zeros(0)]))

    return scored


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict, learned from the labelled documents."""
    docs = documents(spark, folder)
    score = scorer(fitted(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
