"""The corpus jobs as a whole, on small landed tables, against plain versions of every column."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bioevidence.llm import decontamination, hilbert, mixing, quality_model, quality_rules, simhash, token_counts, warc
from odd_documents import documents, prose, rows
from test_simhash import components, plain_fingerprint

TEXTS = [(r[0], r[1]) for r in rows()]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def landed(spark):
    """A folder with odd documents, pages with the same texts, labels and a benchmark of two items."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = documents(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    pages = [(i, "http://a.org/x", t) for i, (_, t) in enumerate(TEXTS)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    labels = [(i, i % 2, 0) for i, _ in TEXTS]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, prose(3, 40)), (2, prose(99, 40))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def listed(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_archive(spark, landed):
    first = {}
    want = []
    for i, (_, text) in enumerate(TEXTS):
        data = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        same = first.setdefault(data, i)
        want.append((i, len(data), digest, "response" if same == i else "revisit", None if same == i else same))
    got = warc.warc_round_trip(spark, landed)
    assert listed(got, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(want, key=repr)


def test_shards(spark, landed):
    got = hilbert.document_shards(spark, landed)
    want = [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode()), "rows", None) for i, t in TEXTS]
    assert listed(got, "doc_id", "size", "text_crc32", "law", "grown_shard") == sorted(want, key=repr)
    slots = defaultdict(list)
    for r in got.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(24))
    assert max(map(len, slots.values())) == 1


def test_shards_keep_columns_of_any_name(spark):
    names = ["_rank", "_cell", "_part", "rank", "cell", "row", "key", "part", "n", "side0", "range0"]
    docs = documents(spark).select("doc_id", "size", *(F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names))
    got = hilbert.hilbert_shards(docs, ["size", "doc_id"], 3, "doc_id")
    assert got.columns == [*docs.columns, "curve", "shard", "slot"]
    assert listed(got, *docs.columns) == listed(docs, *docs.columns)


def test_near_duplicates(spark, landed):
    prints = [(i, plain_fingerprint(t)) for i, t in TEXTS]
    low = components(prints, 3)
    got = simhash.simhash_near_duplicates(spark, landed)
    assert listed(got, "doc_id", "fingerprint", "component_id") == sorted(((i, f"{f:016x}", low[i]) for i, f in prints), key=repr)


def test_quality_rules(spark, landed):
    want = []
    for i, text in TEXTS:
        found, windows, seen, repeated = words(text), Counter(), set(), 0
        for k in range(len(found) - 4):
            windows[tuple(found[k : k + 5])] += 1
        hit = {j for k in range(len(found) - 4) if windows[tuple(found[k : k + 5])] > 1 for j in range(k, k + 5)}
        for line in (text or "").split("\n"):
            repeated += bool(words(line)) and line in seen
            seen.add(line)
        failed = len(found) < 10 or 100 * len(hit) > 20 * len(found)
        want.append((i, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(hit), failed))
    got = quality_rules.host_quality_rules(spark, landed)
    assert listed(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(want, key=repr)
    assert got.filter("base_failed and kept").count() == 0


def test_mix(spark, landed):
    sizes, source = Counter(), {r[0]: r[3] for r in rows()}
    for i, text in TEXTS:
        sizes[source[i]] += len(words(text))
    got = mixing.document_mix(spark, landed)
    assert listed(got, "doc_id", "size", "source_size") == sorted(((i, len(words(t)), sizes[source[i]]) for i, t in TEXTS), key=repr)
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    # Excess over twice a source's size is reshared by weight until no source is above.
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        rate = (total - sum(2 * sizes[s] for s in full)) / (sum(w for s, w in weight.items() if s not in full) or 1)
        above = {s for s in weight if s not in full and weight[s] * rate > 2 * sizes[s]}
        if not above:
            break
        full |= above
    for r in got.collect():
        s = source[r.doc_id]
        assert r.target == pytest.approx(2 * sizes[s] if s in full else weight[s] * rate)
        assert 0 <= r.taken <= 2 * r.size and (r.size == 0 or r.taken % r.size == 0)


def test_benchmark_leaks(spark, landed):
    got = decontamination.benchmark_leaks(spark, landed)
    assert listed(got, "doc_id", "item_id") == [(i, 1) for i, t in TEXTS if t == prose(3, 40)]


def test_token_counts(spark, landed):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    counts = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    got = token_counts.document_token_counts(spark, landed)
    assert listed(got, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(((*c, c[2] > 2048) for c in counts), key=repr)


def test_quality_scores(spark, landed):
    got = quality_model.document_quality(spark, landed).collect()
    assert sorted((r.doc_id, r.held_out) for r in got) == sorted((i, zlib.crc32(str(i).encode()) % 4 == 2) for i, _ in TEXTS)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
