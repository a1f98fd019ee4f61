"""Count tokens of a byte-pair vocabulary by merging many words at once.

Texts are cut at blanks, and each different word is counted once per worker.  Words not seen
before are held together as ragged numpy arrays of symbols.  In each round every word applies
its own lowest-ranked pair, wherever it occurs, until no pair is left to merge.

Words of thousands of letters, as in texts without blanks, would need thousands of such rounds over
all their symbols.  Their rounds visit only the places where the pair stands and the neighbours.
"""

from __future__ import annotations

import heapq
import json
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from bioevidence.llm.tables import documents
from bioevidence.llm.text import n_bytes

MAX_KNOWN_WORDS = 500_000
TEXT_AT_ONCE = 1 << 22
LONG_PIECE = 1_000
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if visible, else 256 and up."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b) if b in set(visible) else chr(next(rest)) for b in range(256)]


def every_second(take: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Of pairs that overlap the one before, as in "aaa", every second one."""
    at = np.arange(len(take))
    start = np.maximum.accumulate(np.where(np.r_[False, overlaps][: len(take)], 0, at))
    return take[(at - start) % 2 == 0]


class PairMerges:
    """Merge table of a byte-level BPE vocabulary with word ends, from a tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError("not a lower-case byte-pair tokenizer with word ends")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + end] for c in letters], np.int64)
        self.size = len(ids)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.pattern = steps[0]["pattern"]["Regex"]
        # What is a letter, and its small form, depends on the Unicode version that the library knows.
        self.normalizer = Tokenizer.from_str(content).normalizer
        self.cut = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.known: dict[bytes, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def symbols(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all pieces in a row, one for each byte, and the number of each one's piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbols, ends = self.inner[data], np.cumsum(lengths) - 1
        symbols[ends] = self.final[data[ends]]
        return symbols, np.repeat(np.arange(len(pieces)), lengths)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or ``NO_RANK``."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def surviving(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols of each piece are left when no pair can be merged."""
        long = np.fromiter((len(p) > LONG_PIECE for p in pieces), bool, len(pieces))
        left = np.zeros(len(pieces), np.int64)
        for kind, count in ((~long, self.surviving_short), (long, self.surviving_long)):
            if kind.any():
                left[kind] = count([pieces[i] for i in np.flatnonzero(kind)])
        return left

    def surviving_long(self, pieces: list[bytes]) -> np.ndarray:
        """The same as ``surviving_short``, in time that hardly depends on the number of rounds.

        Symbols keep their places and know their neighbours.  The places of each pair are listed
        by its rank.  Pieces don't touch, so one round can take the lowest rank of them all.
        """
        symbols, owner = self.symbols(pieces)
        end = len(symbols)
        after, before = np.arange(1, end + 1), np.arange(-1, end - 1)
        last = np.r_[owner[1:] != owner[:-1], True]
        rank = np.where(last, NO_RANK, self.rank(symbols, np.r_[symbols[1:], 0]))
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            at = at[rank[at] != NO_RANK]
            at = at[np.argsort(rank[at], kind="stable")]
            for group in np.split(at, np.flatnonzero(np.diff(rank[at])) + 1) if len(at) else ():
                lowest = int(rank[group[0]])
                if lowest not in places:
                    heapq.heappush(waiting, lowest)
                places[lowest].append(group)

        enter(np.arange(end))
        while waiting:
            lowest = heapq.heappop(waiting)
            take = np.unique(np.concatenate(places.pop(lowest)))
            take = take[rank[take] == lowest]
            take = every_second(take, after[take[:-1]] == take[1:])
            if not len(take):
                continue
            gone = after[take]
            symbols[take], last[take] = self.merged[lowest], last[gone]
            symbols[gone], rank[gone] = -1, NO_RANK
            after[take] = after[gone]
            inside = after[take] < end
            before[after[take][inside]] = take[inside]
            near = np.unique(np.r_[take, before[take]])
            near = near[near >= 0]
            rank[near] = np.where(last[near], NO_RANK, self.rank(symbols[near], symbols[np.minimum(after[near], end - 1)]))
            enter(near)
        return np.bincount(owner[symbols >= 0], minlength=len(pieces))

    def surviving_short(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols of each piece are left, from rounds over all symbols of all pieces."""
        symbols, owner = self.symbols(pieces)
        left = np.zeros(len(pieces), np.int64)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            rank = self.rank(symbols, np.r_[symbols[1:], 0])
            rank[np.r_[first[1:] - 1, len(rank) - 1]] = NO_RANK
            count = np.diff(np.r_[first, len(symbols)])
            lowest = np.minimum.reduceat(rank, first)
            ended = lowest == NO_RANK
            left[owner[first[ended]]] = count[ended]
            take = np.flatnonzero((rank == np.repeat(lowest, count)) & (rank != NO_RANK))
            take = every_second(take, np.diff(take) == 1)
            symbols[take] = self.merged[rank[take]]
            stay = np.repeat(~ended, count)
            stay[take + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        return left

    def learn(self, new: list[bytes]) -> None:
        """Count the tokens of words without blanks and remember them."""
        find, special = regex.compile(self.pattern).findall, regex.compile("|".join(map(regex.escape, self.special)))
        pieces, owner, counts = [], [], np.zeros(len(new), np.int64)
        for i, word in enumerate(new):
            text = word.decode()
            parts = [text]
            if "<|" in text:
                parts = special.split(text)
                counts[i] = len(parts) - 1
            for part in parts:
                if part.isascii():
                    part = part.lower()
                    found = [part] if part.isalpha() else find(part)
                else:
                    found = [piece for piece, _ in self.cut.pre_tokenize_str(self.normalizer.normalize_str(part))]
                pieces += [f.encode() for f in found]
                owner += [i] * len(found)
        if pieces:
            counts += np.bincount(owner, self.surviving(pieces), len(new)).astype(np.int64)
        if len(self.known) + len(new) > MAX_KNOWN_WORDS:
            self.known.clear()
        self.known.update(zip(new, counts.tolist()))

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text."""
        found, waiting, size = [], [], 0
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            waiting.append(data)
            size += len(data)
            if size >= TEXT_AT_ONCE:
                found += self._count(waiting)
                waiting, size = [], 0
        return found + self._count(waiting)

    def _count(self, texts: list[bytes]) -> list[int]:
        split = [t.split() for t in texts]
        words = set().union(*split)
        if new := [w for w in words if w not in self.known]:
            before = {w: self.known[w] for w in words if w in self.known} if len(self.known) + len(new) > MAX_KNOWN_WORDS else {}
            self.learn(new)
            self.known.update(before)
        return [sum(map(self.known.__getitem__, words)) for words in split]


def token_counter(tokenizer_file: str):
    """Column function: tokens of a text (long) under the tokenizer in a local file.

    Gives what the tokenizers library returns without begin and end tokens, truncation or
    padding.  A special token's text counts as that one token.  Null and empty texts have none.
    The table, about a megabyte, is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        merges = PairMerges(f.read())

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(merges.count(texts.tolist()), dtype="int64")

    return counted


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; other columns are ignored."""
    text: Column = F.col("text")
    counted = docs.select("doc_id", n_bytes(text).alias("n_bytes"), token_counter(tokenizer_file)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's bytes and tokens; the vocabulary is word_bpe_49k.json of the tokenizer folder."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return with_token_counts(documents(spark, folder), os.path.join(tokenizers, "word_bpe_49k.json"))
