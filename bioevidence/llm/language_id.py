"""Language of a text by rank-order profiles of its n-grams.

A profile lists the most frequent n-grams of a language, or of one text, in order.  The distance
from a text to a language adds up how far each of the text's n-grams is out of place in the
language's profile.  One that the language's profile lacks counts as far out as any can be.

An n-gram is a run of one to three letters, where one blank stands for whatever is around a word.
It is packed into one number, 21 bits a character, so no two share one.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bioevidence.llm.tables import documents

UNDETERMINED = "und"
LONGEST = 3
# N-grams in a profile.
PROFILE = 400
LETTERS_AT_ONCE = 1 << 20
GRAMS_AT_ONCE = 1 << 20
BITS = 21
BLANK = ord(" ")


@cache
def lower_letters() -> np.ndarray:
    """For each character its lower case if it is a letter or a mark on one, else a blank."""
    table = np.full(sys.maxunicode + 1, BLANK, np.int64)
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code))[0] in "LM":
            low = chr(code).lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def merged(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order with the sums of their counts."""
    distinct, at = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams in order of their number, how often each occurs) of a whole text."""
    text, before = text or "", np.array([BLANK])
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(text), LETTERS_AT_ONCE):
        part = text[start : start + LETTERS_AT_ONCE] + (" " if start + LETTERS_AT_ONCE >= len(text) else "")
        codes = np.r_[before, lower_letters()[np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)]]
        codes = codes[np.r_[True, (codes[1:] != BLANK) | (codes[:-1] != BLANK)]]
        found = [codes[len(before) :]]
        found[0] = found[0][found[0] != BLANK]
        packed = codes
        for n in range(2, LONGEST + 1):
            packed = packed[:-1] << BITS | codes[n - 1 :]
            inner = np.ones(len(packed), bool)
            for at in range(1, n - 1):
                inner &= codes[at : at + len(packed)] != BLANK
            # The part in which an n-gram ends counts it.
            first = max(len(before) - n + 1, 0)
            found.append(packed[first:][inner[first:]])
        new, n_new = np.unique(np.concatenate(found), return_counts=True)
        grams, counts = merged(np.r_[grams, new], np.r_[counts, n_new]) if start else (new, n_new)
        before = codes[-(LONGEST - 1) :]
    return grams, counts


def language_profiles(docs: DataFrame, size: int = PROFILE) -> DataFrame:
    """(lang, gram, place): the ``size`` most frequent n-grams of each language, from place 0.

    Counts cover all texts of all rows (text, lang) with a language.  Each task adds up its own
    before they are shuffled.  Ties go to the smaller n-gram number.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, (grams, counts) in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            texts = defaultdict(list)
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                texts[lang].append(text or "")
            for lang, found in texts.items():
                grams, counts = gram_counts(" ".join(found))
                if lang in held:
                    grams, counts = merged(np.r_[held[lang][0], grams], np.r_[held[lang][1], counts])
                held[lang] = grams, counts
            if sum(len(grams) for grams, _ in held.values()) > GRAMS_AT_ONCE:
                yield from passed_on()
        yield from passed_on()

    rows = docs.select("text", "lang").filter("lang is not null").mapInArrow(count, "lang string, gram long, n long")
    summed = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return summed.withColumn("place", place).filter(F.col("place") < size).select("lang", "gram", "place")


def language_of(profiles: DataFrame, size: int = PROFILE):
    """Column function: (lang, score) of a text by its distance to each language's profile.

    The score is 0 if two languages are equally near and 1 if the text's n-grams are exactly in the
    place they have in one language.  Of equally near languages the first by code point is given.  A text that
    is null or has no letter is ``und`` with score 0, and so is every text if no language is known.
    The profiles, ``size`` rows a language, are sent to all tasks.
    """
    rows = profiles.toPandas()
    lang_at, langs = pd.factorize(rows["lang"], sort=True)
    gram_at, grams = pd.factorize(rows["gram"].astype("int64"), sort=True)
    grams, places = np.asarray(grams), np.full((len(langs), len(grams) + 1), size, np.int64)
    places[lang_at, gram_at] = rows["place"]
    known = profiles.sparkSession.sparkContext.broadcast((langs, grams, places))

    def nearest(text: str | None) -> tuple[str, float]:
        langs, grams, places = known.value
        found, counts = gram_counts(text)
        # Single characters have the smallest numbers.  A text of marks alone has no letter.
        if not len(langs) or not any(chr(g).isalpha() for g in found[found < 1 << BITS]):
            return UNDETERMINED, 0.0
        found = found[np.lexsort((found, -counts))[:size]]
        at = np.searchsorted(grams, found)
        at = np.where(grams[np.minimum(at, len(grams) - 1)] == found, at, len(grams))
        column = places[:, at]
        out_of_place = np.where(column == size, size, np.abs(column - np.arange(len(found)))).sum(1)
        first = int(out_of_place.argmin())
        next_best = min([size * len(found), *np.delete(out_of_place, first).tolist()])
        return langs[first], float(1 - out_of_place[first] / next_best) if next_best else 0.0

    @F.pandas_udf("lang string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return judged


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from two thirds of the documents."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_of(language_profiles(docs.filter(~held_out)))
    judged = docs.select("doc_id", held_out.alias("held_out"), found("text").alias("found"))
    return judged.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
