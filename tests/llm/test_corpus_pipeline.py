"""Corpus stages on documents with missing and repeated ids."""

from __future__ import annotations

import collections

import corpus_pipeline
from odd_documents import prose

SCHEMA = "doc_id long, text string, source string"


def test_the_mix_takes_rows_without_or_with_repeated_ids(spark):
    # Ids are missing in source a, all the same in b and unique in c.
    docs = [({"a": None, "b": 7}.get(s, 1000 + i), f"{s}{i} " * 5, s) for s in "abc" for i in range(200)]
    df = spark.createDataFrame(docs, SCHEMA)
    taken = collections.Counter(r.source for r in corpus_pipeline.mixed_sources(spark, df, "").collect())
    want = {r.source: r.target / 5 for r in corpus_pipeline.mixed(df).select("source", "target").distinct().collect()}
    assert set(want) == set("abc") and all(abs(taken[s] - n) <= 3 for s, n in want.items())


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    # Groups with a repeated smallest id, with and without a missing id, and without any id.
    ids = [[5, 5, 9], [None, 8, 8], [None, None, None], [3], [None]]
    docs = [(i, prose(n, 80), "a") for n, group in enumerate(ids) for i in group]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(docs, SCHEMA), "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted((prose(n, 80), i) for n, i in enumerate([5, 8, 0, 3, 0]))
