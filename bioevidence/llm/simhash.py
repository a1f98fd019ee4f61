"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is embedded as 32 bit counts, one per two-bit segment.  The Manhattan
distance of two such vectors is never above the Hamming distance of the fingerprints.  The
vector is cut into blocks, enough that two fingerprints within the allowed distance differ by
at most one count in some block.  Each block is a grid with cells of one count: a fingerprint
lies in its own cell and looks into the neighbouring cells one count below, so an equi-join
on cells finds every pair in reach, and the exact Hamming distance settles each.

Equal fingerprints are one node, so exact copies cost nothing beyond the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioevidence.llm.tables import documents, stored
from bioevidence.operators.components import connected_components

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
SEGMENTS = 32
LOW_BITS = 0x5555555555555555


def fingerprint_of(text: str | None, shingle: int) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) < shingle:
        tokens, shingle = [b" ".join(tokens)], 1
    ones, total = np.zeros(64, np.int64), len(tokens) - shingle + 1
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = tokens[start : start + SHINGLES_AT_ONCE + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(shingle: int):
    """Column function: SimHash of a text over word shingles of the given length."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return hashed


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in 1 to ``max_bits`` bits, each at least once.

    ``prints`` has one row (fp, id) per distinct fingerprint.
    """
    blocks = max(2, (max_bits + 2) // 2)
    width = -(-SEGMENTS // blocks)
    # The two bits of each segment are added without a carry: both set gives 2, one gives 1.
    low, high = f"(fp & {LOW_BITS}L)", f"(shiftrightunsigned(fp, 1) & {LOW_BITS}L)"
    cells = prints.withColumn("counts", F.expr(f"shiftleft({low} & {high}, 1) | ({low} ^ {high})")).select(
        "fp",
        "id",
        F.posexplode(
            F.array(
                *(
                    F.shiftrightunsigned("counts", 2 * width * i).bitwiseAND((1 << 2 * min(width, SEGMENTS - width * i)) - 1)
                    for i in range(blocks)
                )
            )
        ).alias("block", "cell"),
    )
    below = f"""transform(filter(sequence(0, {width - 1}), j -> (shiftrightunsigned(cell, 2 * j) & 3) > 0),
                          j -> cell - shiftleft(1L, 2 * j))"""
    looks = cells.select("fp", "id", "block", F.explode(F.expr(f"concat(array(cell), {below})")).alias("at"), F.col("cell").alias("own"))
    a, b = looks.alias("a"), cells.alias("b")
    found = a.join(
        b,
        F.expr(
            f"a.block = b.block and a.at = b.cell and bit_count(a.fp ^ b.fp) between 1 and {int(max_bits)}"
            " and (a.at != a.own or a.fp < b.fp)"
        ),
    )
    return found.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id): each document's fingerprint and the smallest doc_id it is linked to.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and components
    join links of links.  Texts are read whole with A-Z lower-cased.  A null, empty or blank text
    has fingerprint 0 and is linked like any other.  Repeated rows are returned as often as they
    come.  A row without doc_id gets the component of equal fingerprints, or null if none of
    them has a doc_id.  Other columns are ignored, whatever their names.
    """
    prints = stored(docs.select("doc_id", fingerprint(shingle)("text").alias("fp")), "simhash")
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
    linked = connected_components(close_pairs(firsts.filter("id is not null"), max_bits))
    groups = firsts.join(linked, firsts.id == linked.node, "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and near-duplicate component."""
    found = near_duplicates(documents(spark, folder), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
