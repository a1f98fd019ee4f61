"""Near duplicates against a comparison of every pair of fingerprints."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from bioevidence.llm.simhash import close_pairs, fingerprint_of, near_duplicates
from odd_documents import documents, rows


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest id reachable from each id over links of at most ``max_bits`` bits."""
    found = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, f in prints:
            low = min(found[j] for j, g in prints if (f ^ g).bit_count() <= max_bits)
            changed, found[i] = changed or low != found[i], low
    return found


def test_fingerprints_and_components_of_odd_documents(spark):
    want = [(r[0], plain_fingerprint(r[1])) for r in rows()]
    label = components(want, 3)
    got = near_duplicates(documents(spark)).collect()
    assert sorted((r.doc_id, r.fp % (1 << 64), r.component_id) for r in got) == sorted((i, f, label[i]) for i, f in want)


def test_hash_of_shingles_is_sparks_own(spark):
    assert spark.sql("select xxhash64('a b c')").first()[0] == xxhash.xxh64_intdigest("a b c", 42) - (1 << 64) * (xxhash.xxh64_intdigest("a b c", 42) >> 63)


@pytest.mark.parametrize("max_bits", [1, 2, 3, 5])
def test_every_close_pair_is_found(spark, max_bits):
    rng = random.Random(max_bits)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(12)}
    prints = sorted(prints)
    df = spark.createDataFrame([(f - (1 << 64) * (f >> 63), i) for i, f in enumerate(prints)], "fp long, id long")
    got = {tuple(sorted(r)) for r in close_pairs(df, max_bits).collect()}
    assert got == {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= max_bits}


def test_null_ids_and_no_rows(spark):
    df = documents(spark).select(F.lit(None).cast("long").alias("doc_id"), "text").limit(2)
    assert {r.component_id for r in near_duplicates(df).collect()} == {None}
    assert near_duplicates(documents(spark, empty=True)).count() == 0


def test_long_texts_are_read_whole():
    words = [str(i) for i in range(70_000)]
    assert fingerprint_of(" ".join(words), 3) == fingerprint_of("\n".join(words), 3) != fingerprint_of(" ".join(words[:65_000]), 3)
