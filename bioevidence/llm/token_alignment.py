"""Tokens of one tokenizer matched to those of another over the same texts.

Both tokenizers cut the same bytes, so each token is known by where it ends.  The shorter list of
ends drives a galloping search through the longer one: steps double until they pass an end, then
a binary search finds its rank.  Ends found in both lists cut the tokens into groups that cover the
same bytes.  The ranks of neighbouring ends give the range of tokens that overlap each token.

Overlapping tokens are linked, and a link is as good as the number of documents that hold it.
Counts of the most common links are sent to all tasks.  The others, none of which is common, are
looked up by a join.
"""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioevidence.llm.packing import BETWEEN_WORDS, encoder
from bioevidence.llm.tables import documents, stored

TEXT_AT_ONCE = 1 << 20
# Links whose document counts every task knows.
KNOWN_LINKS = 1 << 20
PROFILE = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, times array<int>"
GROUPS = "doc_id long, groups array<struct<a: array<int>, b: array<int>>>"


class Tokenizers:
    """Both tokenizers, from a rank file's text and a piece model's bytes."""

    def __init__(self, ranks: str, model: bytes):
        self.a, self.b = encoder(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths_a, self.lengths_b = np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))
        # Each id as text, followed by what comes after it: within its side of a group, then at the end.
        digits = [f"{i}{end}".encode() for n, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for i in range(n) for end in ends]
        self.digits = np.array(digits).view(np.uint8).reshape(len(digits), -1)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Token ids of a blank and the text under both; none if the pieces do not give back its bytes.

        A byte-level tokenizer always does.  Very long texts are encoded in parts that are cut at a
        blank between two words.
        """
        a, b, start = [], [], 0
        while start < len(text):
            blank = BETWEEN_WORDS.search(text, start + TEXT_AT_ONCE)
            end = blank.start() if blank else len(text)
            a += self.a.encode_ordinary(" " + text[start:end])
            b += self.b.encode(text[start:end])
            # Both put the blank before the next part anew.
            start = end + 1 if blank else end
        same = not text or b"".join(map(self.bytes_b.__getitem__, b)) == (" " + text).encode()
        return (a, b) if same else ([], [])


@cache
def tokenizers(ranks: str, model: bytes) -> Tokenizers:
    """The same tokenizers again within a worker."""
    return Tokenizers(ranks, model)


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For each number of ``short`` how many of ``long`` are smaller; both lists rise."""
    ranks, low, n = [], 0, len(long)
    for end in short:
        if low < n and long[low] < end:
            low += 1
            if low < n and long[low] < end:
                step = 1
                while low + step < n and long[low + step] < end:
                    low, step = low + step, 2 * step
                low = bisect_left(long, end, low + 1, min(low + step, n))
        ranks.append(low)
    return ranks


class Alignment:
    """Groups and links of two lists of tokens over the same bytes."""

    def __init__(self, lengths_a: np.ndarray, lengths_b: np.ndarray):
        ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
        self.swapped = len(ends_b) < len(ends_a)
        short, long = (ends_b, ends_a) if self.swapped else (ends_a, ends_b)
        rank = np.array(gallop(short.tolist(), long.tolist()), np.int64)
        common = long[rank] == short
        # A token of the short list overlaps the long list's tokens from the one that holds its
        # first byte to the one that holds its last.
        first = np.r_[0, (rank + common)[:-1]][: len(rank)]
        n = rank - first + 1
        ends = np.cumsum(n)
        self.links_short = np.repeat(np.arange(len(short)), n)
        self.links_long = np.arange(len(self.links_short)) - np.repeat(ends - n - first, n)
        self.ends_short = np.flatnonzero(common) + 1
        self.ends_long = rank[common] + 1

    @property
    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens of each list come before the end of each group."""
        return (self.ends_long, self.ends_short) if self.swapped else (self.ends_short, self.ends_long)

    @property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the tokens of each link in both lists."""
        return (self.links_long, self.links_short) if self.swapped else (self.links_short, self.links_long)


def aligned(text: str | None, both: Tokenizers) -> tuple[np.ndarray, np.ndarray, Alignment]:
    a, b = both.encode(text or "")
    a, b = np.array(a, np.int64), np.array(b, np.int64)
    return a, b, Alignment(both.lengths_a[a], both.lengths_b[b])


def groups_text(a: np.ndarray, b: np.ndarray, found: Alignment, both: Tokenizers) -> bytes:
    """``a1,a2|b1;a3|b2,b3``: the ids of every group."""
    ends_a, ends_b = found.ends
    group_a, group_b = np.searchsorted(ends_a, np.arange(len(a)), "right"), np.searchsorted(ends_b, np.arange(len(b)), "right")
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[ends_a - 1] = last_b[ends_b - 1] = 1
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.r_[0, ends_b][group_a]] = 2 * a + last_a
    order[np.arange(len(b)) + ends_a[group_b]] = 2 * (b + len(both.bytes_a)) + last_b
    letters = both.digits[order]
    return letters[letters != 0].tobytes()[:-1]


def aligned_groups(docs: DataFrame, ranks: str, model: bytes) -> DataFrame:
    """(doc_id, groups): the smallest runs of tokens of both tokenizers that cover the same bytes.

    ``ranks`` is the text of a tiktoken rank file and ``model`` the content of a sentencepiece
    model.  A null or empty text, and one that a tokenizer does not give back byte for byte, has no
    groups.  Repeated rows are returned as often as they come.  Other columns are ignored.
    """

    def group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(ranks, model)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                a, b, found = aligned(text.as_py(), both)
                parts = zip(np.split(a, found.ends[0])[:-1], np.split(b, found.ends[1])[:-1])
                rows.append([{"a": p.tolist(), "b": q.tolist()} for p, q in parts])
            kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(group, GROUPS)


def link_profiles(docs: DataFrame, ranks: str, model: bytes) -> DataFrame:
    """Each row's numbers of tokens, groups and links, a digest of its groups, and its distinct links.

    Link i joins the ids ``a[i]`` and ``b[i]`` and occurs ``times[i]`` times.
    """
    names = [c.split()[0] for c in PROFILE.split(", ")]

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(ranks, model)
        for batch in batches:
            facts, links = [], []
            for text in batch.column("text"):
                a, b, found = aligned(text.as_py(), both)
                at_a, at_b = found.links
                digest = hashlib.sha256(groups_text(a, b, found, both)).hexdigest() if len(a) else ""
                facts.append((len(a), len(b), len(found.ends[0]), len(at_a), digest))
                links.append(np.unique(a[at_a] << 32 | b[at_b], return_counts=True))
            offsets = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in links)]), pa.int32())
            pairs, times = (np.concatenate(c) for c in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
            lists = [pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int32))) for c in (pairs >> 32, pairs & 0xFFFFFFFF, times)]
            numbers = [pa.array(c, pa.int64() if i < 4 else pa.string()) for i, c in enumerate(zip(*facts))] if facts else []
            if facts:
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *numbers, *lists], names)

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(profile, PROFILE)


def link_strengths(docs: DataFrame, ranks: str, model: bytes, known_links: int = KNOWN_LINKS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row.

    A link's count is the number of rows that hold the same two ids linked.  ``count_sum`` adds it
    up over the row's links, and ``n_best`` counts the links that no other of their a-id beats.
    Parameters, and rows without tokens, are as in ``aligned_groups``; such rows have zeros and an empty digest.
    """
    rows = stored(link_profiles(docs, ranks, model), "token_links")
    pair = F.explode(F.arrays_zip("a", "b")).alias("pair")
    counts = stored(rows.select(pair).groupBy("pair.a", "pair.b").agg(F.count("*").alias("n")), "token_link_counts")
    # One number per a-id, so never more than the vocabulary has.
    tops = counts.groupBy("a").agg(F.max("n").alias("top")).toArrow()
    best = np.zeros(max(tops["a"].to_pylist(), default=0) + 1, np.int64)
    best[tops["a"].to_numpy()] = tops["top"].to_numpy()
    # Common links are those of at least 2 ** level documents, for the lowest level at which they are few enough.
    levels = counts.groupBy(F.length(F.bin("n")).alias("level")).agg(F.count("*").alias("links")).collect()
    level, total = 64, 0
    for found in sorted(levels, reverse=True):
        total += found.links
        if total > known_links:
            break
        level = found.level
    common = F.length(F.bin("n")) >= level
    table = counts.filter(common).select(F.expr("shiftleft(cast(a as long), 32) | b").alias("pair"), "n").toArrow().sort_by("pair")
    known = docs.sparkSession.sparkContext.broadcast((table["pair"].to_numpy(), table["n"].to_numpy(), best))

    def looked_up(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """(row within the batch, a, b, times, count) of every link, with count 0 for those not known."""
        pairs, n, _ = known.value
        size = batch.column("a").value_lengths().to_numpy()
        a, b, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("a", "b", "times"))
        at = np.minimum(np.searchsorted(pairs, a << 32 | b), max(len(pairs) - 1, 0))
        found = np.where(pairs[at] == (a << 32 | b), n[at], 0) if len(pairs) else np.zeros(len(a), np.int64)
        return np.repeat(np.arange(len(size)), size), a, b, times, found

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, a, _, times, n = looked_up(batch)
            is_best = times * ((n > 0) & (n == known.value[2][a]))
            sums = []
            for values in (is_best, times * n):
                before = np.r_[0, np.cumsum(values)]
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
                sums.append(pa.array(np.diff(before[ends])))
            kept = [batch.column(c) for c in KEPT]
            yield pa.RecordBatch.from_arrays([*kept, *sums], [*KEPT, "n_best", "count_sum"])

    def rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, a, b, times, n = looked_up(batch)
            left = n == 0
            columns = [batch.column("row").to_numpy()[row[left]], a[left], b[left], times[left], known.value[2][a[left]]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "a", "b", "times", "top"])

    summed = rows.mapInArrow(add_up, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    if total > known_links:
        links = rows.select("row", "a", "b", "times").mapInArrow(rare, "row long, a long, b long, times long, top long")
        more = links.join(counts.filter(~common), ["a", "b"]).groupBy("row").agg(
            F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")
        )
        summed = summed.join(more, "row", "left").withColumns(
            {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))}
        )
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


KEPT = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer of the tokenizer folder cut each document."""
    home = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(home, "byte_bpe_50k.tiktoken"), encoding="ascii") as ranks, open(os.path.join(home, "piece_bpe_32k.model"), "rb") as model:
        return link_strengths(documents(spark, folder), ranks.read(), model.read())
