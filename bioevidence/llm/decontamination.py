"""Find benchmark passages in documents, also lightly edited ones.

Texts are reduced to letters and digits in one Unicode form, without case.  A document holds an item if any window of
the item, wherever it starts, occurs there with at most k edits.  Such a place shares at least
``length - q + 1 - k * q`` runs of q letters with the window, and all of them lie within k
diagonals.  So shared runs are counted in overlapping diagonal bands, windows under the bound are
dropped, and a banded alignment settles the others.  Items that only share a stock phrase with a
text pass this first count, so a second one over shorter runs comes before the alignment.

Items under ``MIN_LETTERS`` letters are too short for edits.  They are found as whole words only.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Collection, Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioevidence.llm.tables import documents, stored, unused

Q = 12
SHORT_Q = 4
# About 13 words, long enough that unrelated texts don't share them by chance.
WINDOW = 64
EDITS_PER_LETTER = 0.05
MIN_LETTERS = 40
TEXT_AT_ONCE = 1 << 20
WINDOWS_AT_ONCE = 1 << 12
HITS_AT_ONCE = 1 << 21
BLOCK_BYTES = 4 << 20
FILTER_BITS = 22
FACTOR = 0x9E3779B97F4A7C15
FIELDS = ("item_id", "edits", "start", "letters")
FOUND = "array<struct<item_id: long, edits: int, start: long, letters: long>>"


@cache
def is_letter() -> np.ndarray:
    """For every character code, whether it is a letter or digit of any script."""
    return np.array([chr(c).isalnum() for c in range(sys.maxunicode + 1)])


def letters_and_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the text's letters and digits, and for each whether a word begins there.

    Letters of any script count, without case and in one Unicode form.
    """
    plain = unicodedata.normalize("NFKC", text or "").casefold()
    codes = np.frombuffer(plain.encode("utf-32-le", "replace"), "<u4")
    kept = is_letter()[codes]
    return codes[kept], ~np.r_[False, kept[:-1]][: len(kept)][kept]


def letters(text: str | None) -> np.ndarray:
    """Codes of the text's letters and digits."""
    return letters_and_words(text)[0]


def equal_keys(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair (place in ``wanted``, place in the sorted ``keys``) of equal values."""
    low, high = (np.searchsorted(keys, wanted, side) for side in ("left", "right"))
    n = high - low
    return np.repeat(np.arange(len(wanted)), n), np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


def runs(data: np.ndarray, lengths: Collection[int] = (Q,)) -> list[np.ndarray]:
    """For each length, a 64-bit hash of every run of so many letters."""
    # Differences of running sums are the runs' polynomials, each times a power that is divided out.
    power, inverse = (np.cumprod(np.full(len(data), f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.r_[np.uint64(0), np.cumsum(data * power)]
    return [(sums[n:] - sums[:-n]) * inverse[: max(0, len(data) - n + 1)] for n in lengths]


def closest_window(item: np.ndarray, text: np.ndarray, width: int, length: int) -> tuple[int, int]:
    """(fewest edits, start in the text) over all windows of ``length`` letters of the item.

    A window that starts at letter i is aligned within the band of ``width`` diagonals that starts
    at letter i of the text.  The start is exact without edits, else off by at most their number.
    """
    differs = sliding_window_view(text, len(item))[:width] != item
    wrong = np.pad(np.cumsum(differs, axis=1, dtype=np.int32), ((0, 0), (1, 0)))
    exact = np.argwhere(wrong[:, length:] == wrong[:, :-length])
    if len(exact):
        return 0, int(exact.sum(1).min())
    windows = len(item) - length + 1
    steps, cost = np.arange(width, dtype=np.int32)[:, None], np.zeros((width, windows), np.int32)
    beyond = np.full((1, windows), length, np.int32)
    for i in range(length):
        cost = np.minimum(cost + differs[:, i : i + windows], np.concatenate([cost[1:], beyond]) + 1)
        cost = np.minimum.accumulate(cost - steps) + steps
    diagonal, window = np.unravel_index(cost.argmin(), cost.shape)
    return int(cost[diagonal, window]), int(diagonal + window)


def fewest_edits(piece: bytes, region: bytes, width: int) -> int:
    """Edits that turn the piece into some part of the region starting at one of its first ``width`` bytes.

    Only alignments within the band of ``width`` diagonals count.
    """
    text = np.frombuffer(region.ljust(len(piece) + width, b"\n"), np.uint8)
    return closest_window(np.frombuffer(piece, np.uint8), text, width, len(piece))[0]


class PassageIndex:
    """Runs of some benchmark items, and the search for windows of the items in texts."""

    def __init__(self, items: list[tuple[int, str | None]]):
        every = [(i, letters(text)) for i, text in items]
        cut = [(i, t) for i, t in every if len(t) >= MIN_LETTERS]
        self.ids, self.texts = [i for i, _ in cut], [t for _, t in cut]
        self.size = np.array([len(t) for t in self.texts], np.int64)
        self.length = np.minimum(self.size, WINDOW)
        self.budget = (self.length * EDITS_PER_LETTER).astype(np.int64)
        self.least = self.length - Q + 1 - self.budget * Q
        self.step = int(self.budget.max(initial=0)) + 1
        self.letters = np.concatenate([*self.texts, np.zeros(2 * WINDOW, np.uint32)])
        self.begins = np.cumsum(self.size) - self.size
        each = [runs(t)[0] for t in self.texts]
        keys = np.concatenate(each) if each else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(each)), [len(r) for r in each]).astype(np.int32)[order]
        self.offset = np.concatenate([np.arange(len(r)) for r in each] or [np.zeros(0, np.int64)]).astype(np.int32)[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[keys >> np.uint64(64 - FILTER_BITS)] = True
        # By length, the hashes of the items too short for edits, and their ids in the same order.
        self.short = {}
        for n in sorted({len(t) for _, t in every} & set(range(1, MIN_LETTERS))):
            same = sorted((int(runs(t, [n])[0][0]), i) for i, t in every if len(t) == n)
            self.short[n] = np.array([h for h, _ in same], np.uint64), np.array([i for _, i in same], np.int64)

    def candidates(self, data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(item, first window, last window, first diagonal of a band, text) wherever enough runs are shared.

        ``begins`` has the place where each text begins.
        """
        found = runs(data)[0]
        at = np.flatnonzero(self.seen[found >> np.uint64(64 - FILTER_BITS)])
        # Runs that many items share are worked through in parts.  Each goes on for the length of a passage.
        shared = np.searchsorted(self.keys, found[at], "right") - np.searchsorted(self.keys, found[at])
        at, shared = at[shared > 0], shared[shared > 0]
        cuts = np.flatnonzero(np.diff(np.cumsum(shared) // HITS_AT_ONCE)) + 1
        for first, stop in zip(np.r_[0, cuts], np.r_[cuts, len(at)] if len(at) else ()):
            part = at[first : np.searchsorted(at, at[stop - 1] + 2 * WINDOW, "right")]
            yield from self.candidates_at(part, found, data, begins)

    def candidates_at(self, at: np.ndarray, found: np.ndarray, data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """The candidates among the runs at some places of the texts."""
        where, entry = equal_keys(self.keys, found[at])
        if not len(entry):
            return
        at, item, offset = at[where], self.item[entry].astype(np.int64), self.offset[entry].astype(np.int64)
        # Bands are two steps wide and one apart, so every stretch of one step lies within a band.
        longest = int(self.size.max()) + self.step
        band, bands = (at - offset + longest) // self.step, (len(data) + longest) // self.step + 1
        key, hit = np.concatenate([item * bands + band, item * bands + band - 1]), np.tile(np.arange(len(at)), 2)
        order = np.lexsort((offset[hit], key))
        key, hit = key[order], hit[order]
        item, offset, text = item[hit], offset[hit], np.searchsorted(begins, at[hit], "right") - 1
        last = np.arange(len(key)) + self.least[item] - 1
        first = np.flatnonzero(last < len(key))
        last = last[first]
        length = self.length[item[first]]
        near = (key[first] == key[last]) & (text[first] == text[last]) & (offset[last] - offset[first] <= length - Q)
        first, last, length = first[near], last[near], length[near]
        if not len(first):
            return
        key, item, text = key[first], item[first], text[first]
        start, stop = np.maximum(offset[last] - length + Q, 0), np.minimum(offset[first], self.size[item] - length)
        new = np.flatnonzero((key[1:] != key[:-1]) | (text[1:] != text[:-1]) | (start[1:] > stop[:-1] + 1)) + 1
        heads, tails = np.r_[0, new], np.r_[new, len(key)] - 1
        diagonal = key[heads] % bands * self.step - longest
        places = np.stack([item[heads], start[heads], stop[tails], diagonal, text[heads]])
        yield from zip(*places[:, self.worth_aligning(data, *places[:4])].tolist())

    def worth_aligning(self, data: np.ndarray, item: np.ndarray, first: np.ndarray, last: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Which candidates have a window that also shares enough runs of ``SHORT_Q`` letters within its band.

        An alignment within the edit budget always does, so none is lost.  All candidates are
        counted together, in pieces of ``WINDOW`` windows.
        """
        pieces = (last - first) // WINDOW + 1
        owner = np.repeat(np.arange(len(item)), pieces)
        start = first[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        width, window, worth = 4 * self.step, np.arange(WINDOW), np.zeros(len(item), bool)
        for some in np.split(np.arange(len(owner)), range(WINDOWS_AT_ONCE, len(owner), WINDOWS_AT_ONCE)):
            of, begin = item[owner[some]], start[some]
            length, budget = self.length[of, None], self.budget[of, None]
            passage = self.letters.take((self.begins[of] + begin)[:, None] + np.arange(2 * WINDOW), mode="clip")
            text = data.take((begin + diagonal[owner[some]])[:, None] - budget + np.arange(2 * WINDOW + width), mode="clip")
            shared = np.zeros((len(some), 2 * WINDOW - SHORT_Q + 1), bool)
            for d in range(width):
                same = text[:, d : d + 2 * WINDOW] == passage
                same = same[:, :-1] & same[:, 1:]
                shared |= same[:, :-2] & same[:, 2:]
            before = np.pad(np.cumsum(shared, axis=1, dtype=np.int32), ((0, 0), (1, 0)))
            inside = np.take_along_axis(before, window + length - SHORT_Q + 1, 1) - before[:, :WINDOW]
            enough = (inside >= length - SHORT_Q + 1 - budget * SHORT_Q) & (begin[:, None] + window <= last[owner[some], None])
            worth[owner[some[enough.any(1)]]] = True
        return worth

    def whole_words(self, data: np.ndarray, word: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(id, letters, place, text) of the first copy in each text of each item too short for edits.

        ``word`` tells where words begin, and a copy must begin and end with one.
        """
        for (n, (keys, ids)), found in zip(self.short.items(), runs(data, self.short) if self.short else []):
            at = np.flatnonzero(word[:-n] & word[n:])
            where, entry = equal_keys(keys, found[at])
            at, pair = at[where], np.stack([ids[entry], np.searchsorted(begins, at[where], "right") - 1])
            (item, text), first = np.unique(pair, axis=1, return_index=True)
            yield from zip(item.tolist(), [n] * len(first), at[first].tolist(), text.tolist())

    def search(self, texts: list[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, (item, fewest edits, letters before the passage, letters of the item) of each item found."""
        found: list[dict[int, tuple[int, int, int]]] = [{} for _ in texts]
        gap = np.full(2 * WINDOW, ord("\n"), np.uint32)
        no_word = np.zeros(len(gap), bool)
        waiting, words, spots, size = [gap], [no_word], [], len(gap)

        def add(item: int, edits: int, place: int, letters: int, spot: int) -> None:
            begin, text, before = spots[spot]
            hit = (edits, max(0, place - begin) + before, letters)
            found[text][item] = min(found[text].get(item, hit), hit)

        def flush() -> None:
            data, begins = np.concatenate(waiting), np.array([s for s, _, _ in spots])
            for item, n, place, spot in self.whole_words(data, np.concatenate(words), begins):
                add(item, 0, place, n, spot)
            for item, first, last, diagonal, spot in self.candidates(data, begins):
                length, budget = int(self.length[item]), int(self.budget[item])
                width = 2 * (self.step + budget) + 1
                for window in range(first, last + 1, WINDOWS_AT_ONCE):
                    passage = self.texts[item][window : min(last + 1, window + WINDOWS_AT_ONCE) + length - 1]
                    start = window + diagonal - budget
                    edits, place = closest_window(passage, data[start : start + len(passage) + width], width, length)
                    if edits <= budget:
                        add(self.ids[item], edits, start + place, int(self.size[item]), spot)

        for i, text in enumerate(texts):
            data, word = letters_and_words(text)
            for start in range(0, max(len(data), 1), TEXT_AT_ONCE):
                stop = start + TEXT_AT_ONCE + 2 * WINDOW
                part = data[start:stop]
                spots.append((size, i, start))
                waiting += [part, gap]
                # After the text's end, but not after a cut, what comes next counts as a new word.
                words += [word[start:stop], np.r_[stop >= len(data), no_word[1:]]]
                size += len(part) + len(gap)
                if size >= TEXT_AT_ONCE:
                    flush()
                    waiting, words, spots, size = [gap], [no_word], [], len(gap)
        if spots:
            flush()
        return [[(item, *hit) for item, hit in sorted(f.items())] for f in found]


def passage_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[DataFrame]:
    """The benchmark items (item_id, text) dealt into blocks of about ``block_bytes``."""
    items = benchmark.filter("text is not null and item_id is not null").select("item_id", "text")
    n = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    return [items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n)) == block) for block in range(n)]


def passage_finder(items: DataFrame):
    """Column function that returns the items found in a text.  Their index is sent to the tasks whole."""
    index = PassageIndex([tuple(r) for r in items.orderBy("item_id", "text").collect()])

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(FIELDS, h)) for h in hits] for hits in index.search(texts.tolist())])

    return found


def passage_finders(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator:
    """A column function for each block of the benchmark, made only when it is asked for.

    A benchmark of any size is searched in as many passes as it has blocks, and the driver needs
    room for two of them.  Null texts and items without letters match nothing.
    """
    return map(passage_finder, passage_blocks(benchmark, block_bytes))


def leaked_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, item_id, edits, start, letters) for each benchmark item found in each document.

    A document holds an item if it holds any 64 letters and digits in a row of it, or the whole of a
    shorter item, with at most one edit in twenty.  Items under ``MIN_LETTERS`` letters must be there
    as whole words without edits.  ``start`` counts the letters before the passage and ``letters``
    those of the item, so that very short items can be set apart as common phrases.  Null and empty
    texts hold nothing, repeated rows are reported each, and other columns are ignored.
    """
    # Each block's finds are stored before the next block is read.
    finders = passage_finders(benchmark, block_bytes)
    return reduce(DataFrame.unionByName, (stored(docs.select("doc_id", F.inline(find("text"))), "leaked_passages") for find in finders))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_letters: int = 1, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, with all their columns.

    Items with fewer than ``least_letters`` letters are let through.  By default none are, so a
    benchmark with items of a common word or two needs a higher number.
    """
    def leaks(find):
        return F.exists(find("text"), lambda hit: hit["letters"] >= least_letters)

    blocks = passage_blocks(benchmark, block_bytes)
    if len(blocks) == 1:
        return docs.filter(~leaks(passage_finder(blocks[0])))
    # Only the digests of leaking texts are stored block by block, not the documents.
    name, digest = unused(docs, "digest"), F.sha2("text", 256)
    found = (stored(docs.filter(leaks(find)).select(digest.alias(name)).distinct(), "leaking_texts") for find in map(passage_finder, blocks))
    return docs.join(reduce(DataFrame.unionByName, found), digest == F.col(name), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item."""
    return leaked_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
