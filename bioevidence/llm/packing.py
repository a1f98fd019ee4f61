"""Pack token ids of documents into rows of one length for training.

Documents longer than a row are split without loss.  The parts are packed by best fit, longest
first: a segment tree over free capacities gives the fullest row that still has room.  Each task
packs what it reads, some million tokens at a time, so nothing is shuffled.

A file is an uncompressed ``.npz`` with three arrays:

- ids: the matrix of token ids, filled up with the pad id,
- cu_seqlens: cumulative lengths of the segments of all rows, padding included, from 0,
- resets: where in the flattened matrix a document's part begins and positions restart at 0.
"""

from __future__ import annotations

import base64
import io
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioevidence.llm.tables import documents, stored
from bioevidence.session import run_dir

ROW_TOKENS = 2048
TOKENS_PER_FILE = 1 << 23
TEXT_AT_ONCE = 1 << 18
# How the rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank inside running text.  A token starts there, whatever surrounds it.
BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)")
MANIFEST = "doc_id long, part int, parts int, n_tokens int, file string, row int, start int"
_encoders: dict[int, tiktoken.Encoding] = {}


def encoder(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, built once per worker."""
    if hash(ranks) not in _encoders:
        table = {base64.b64decode(t): int(r) for t, r in map(str.split, ranks.splitlines())}
        _encoders[hash(ranks)] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _encoders[hash(ranks)]


def encoded(text: str | None, tokens: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a whole text.  Very long ones are encoded in parts, which changes no token."""
    text, found, start = text or "", [], 0
    while start < len(text):
        blank = BETWEEN_WORDS.search(text, start + TEXT_AT_ONCE)
        end = blank.start() if blank else len(text)
        found.append(np.array(tokens.encode_ordinary(text[start:end]), np.uint32))
        start = end
    return np.concatenate(found or [np.zeros(0, np.uint32)])


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers whose lengths, each 1 to ``capacity``, add up to at most ``capacity``."""
    leaves = 1 << capacity.bit_length()
    tree, with_room = [0] * (2 * leaves), [[] for _ in range(capacity + 1)]
    rows: list[list[int]] = []

    def count(room: int, change: int) -> None:
        at = leaves + room
        while at:
            tree[at] += change
            at //= 2

    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = leaves + lengths[item]
        # Up to the first subtree on the right that has rows, then down to its smallest capacity.
        while not tree[at] and at > 1:
            while at % 2 and at > 1:
                at //= 2
            if at <= 1:
                break
            at += 1
            if not tree[at]:
                continue
            while at < leaves:
                at = 2 * at if tree[2 * at] else 2 * at + 1
        if at > 1:
            room = at - leaves
            row = with_room[room].pop()
            count(room, -1)
        else:
            row, room = len(rows), capacity
            rows.append([])
        rows[row].append(item)
        left = room - lengths[item]
        if left:
            with_room[left].append(row)
            count(left, 1)
    return rows


def packed_file(parts: list[np.ndarray], row_tokens: int, pad: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The file's content, and (row, start) of every part."""
    rows = best_fit_decreasing([len(p) for p in parts], row_tokens)
    ids = np.full((len(rows), row_tokens), pad, np.uint16 if pad < 1 << 16 else np.uint32)
    places, resets, ends = [(0, 0)] * len(parts), [], [0]
    for r, row in enumerate(rows):
        at = 0
        for item in row:
            ids[r, at : at + len(parts[item])] = parts[item]
            places[item] = (r, at)
            resets.append(r * row_tokens + at)
            at += len(parts[item])
            ends.append(r * row_tokens + at)
        if at < row_tokens:
            ends.append((r + 1) * row_tokens)
    out = io.BytesIO()
    np.savez(out, ids=ids, cu_seqlens=np.array(ends, np.int32), resets=np.array(resets, np.int32))
    return out.getvalue(), places


def packed(docs: DataFrame, ranks: str, uri: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Write the packed tokens of (doc_id, text) under ``uri``; return where each part of each document is.

    ``ranks`` is the content of a tiktoken rank file.  The id after its last is the pad id.  The
    result has a row per part: doc_id, part, parts, n_tokens, file, row, start.  Texts without
    tokens have one row with n_tokens 0 and no file.  Repeated rows are packed each.  Other
    columns are ignored.  A retried task writes new files, and the result names only those of
    the task that succeeded.
    """
    names = [c.split()[0] for c in MANIFEST.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
    schema = pa.schema(list(zip(names, types)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(uri)
        tokens, held, facts, size = encoder(ranks), [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.npz"
            data, places = packed_file(held, row_tokens, tokens.n_vocab)
            store.create_dir(folder, recursive=True)
            with store.open_output_stream(f"{folder}/{name}", compression=None) as f:
                f.write(data)
            rows = [(*fact, f"{uri}/{name}", *place) for fact, place in zip(facts, places)]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

        for batch in batches:
            empty = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoded(text.as_py(), tokens)
                parts = -(-len(ids) // row_tokens)
                if not parts:
                    empty.append(doc_id)
                for part in range(parts):
                    held.append(ids[part * row_tokens : (part + 1) * row_tokens])
                    facts.append((doc_id, part, parts, len(held[-1])))
                    size += len(held[-1])
                    if size >= TOKENS_PER_FILE:
                        yield flush()
                        held, facts, size = [], [], 0
            if empty:
                n = len(empty)
                columns = [empty, [0] * n, [0] * n, [0] * n, [None] * n, [None] * n, [None] * n]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], schema=schema)
        if held:
            yield flush()

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, MANIFEST), "packed_tokens")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into rows of 2,048 tokens and return where each part of each one is."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        ranks = f.read()
    return packed(documents(spark, folder), ranks, run_dir(spark, "packed"))
