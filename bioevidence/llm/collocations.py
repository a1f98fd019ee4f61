"""Phrases whose words stand together far more often than chance would have it, per language.

Counts of all phrases come from suffix trees that are cut off at the longest phrase.  The suffixes
are partitioned vertically, by the words they begin with: a prefix that begins more suffixes than
one task should hold is made longer by a word until its parts fit, and prefixes are grouped up to
that memory budget.  Each group's subtree is built on its own from its sorted suffixes, and a
phrase occurs as often as the leaves below its node do.

Words are numbered by hashes.  A salt is chosen under which no frequent word shares its number.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bioevidence.llm.tables import documents, stored

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
# A-Z in lower case and every separator as a dot.
LETTERS = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b"." * len(SEPARATORS) + bytes(range(97, 123)))
BLANK = re.compile(rb"[ \t]")
UNKNOWN_LANGUAGE = "und"
# Bytes of text split at once, and distinct words held before their counts are passed on.
TEXT_AT_ONCE = 1 << 23
WORDS_AT_ONCE = 1 << 19
# Suffixes that a group should hold at most.  Larger corpora get larger groups, so that the number
# of groups and of split prefixes, which every task knows, stays bounded.
BUDGET = 1 << 20
MOST_GROUPS = 1 << 16
BUCKETS = 1 << 18
# The most frequent words travel as two bytes.  One more code says that a word's number follows in full.
SHORT_CODES = (1 << 16) - 1
# Bits of the filter that lets frequent words through.
FILTER_BITS = 1 << 26
# A frequent word is part of very many phrases, so joins find its count in this many places.
SALTS = 16


def runs_of_words(batch: pa.RecordBatch, overlap: int) -> Iterator[tuple[str, list[bytes], int]]:
    """(language, words, n): the texts' words in order, with a dot wherever a piece ends.

    Phrases of up to ``overlap`` + 1 words that begin in the first n words lie whole in the run.
    The words after these begin the next run.
    """
    texts = defaultdict(list)
    for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
        texts[UNKNOWN_LANGUAGE if language is None else language].append(text or b"")
    for language, found in texts.items():
        text, start, ahead = b".".join(found), 0, []
        while start < len(text):
            blank = BLANK.search(text, start + TEXT_AT_ONCE)
            end = blank.start() if blank else len(text)
            words = ahead + text[start:end].translate(LETTERS).replace(b".", b" . ").split()
            new = max(len(words) - overlap, 0) if blank else len(words)
            yield language, words, new
            start, ahead = end, words[new:]


def counted_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n): how often each word occurs in each language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for language, found in counts.items():
                found.pop(b".", None)
                words = pa.array(found.keys(), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()), words, pa.array(found.values(), pa.int64())], ["lang", "word", "n"]
                )
            counts.clear()

        for batch in batches:
            for language, words, _ in runs_of_words(batch, 0):
                counts[language].update(words)
                if sum(map(len, counts.values())) > WORDS_AT_ONCE:
                    yield from passed_on()
        yield from passed_on()

    found = docs.select("text", "lang").mapInArrow(count, "lang string, word string, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_id(salt: int) -> Column:
    """Number of the word ``word`` of the language ``lang``."""
    return F.xxhash64(F.concat(F.lit(f"{salt}\t"), "lang", F.lit("\t"), "word"))


class WordIds(dict):
    """The same numbers for words as bytes; 0 for a dot and for words that the filter stops."""

    def __init__(self, salt: int, language: str, frequent: np.ndarray):
        super().__init__({b".": 0})
        self.start, self.frequent = f"{salt}\t{language}\t".encode(), frequent

    def __missing__(self, word: bytes) -> int:
        number = xxhash.xxh64_intdigest(self.start + word, 42)
        bit = number % FILTER_BITS
        number = number - (1 << 64) if number >> 63 else number
        if not self.frequent[bit >> 6] >> np.uint64(bit & 63) & np.uint64(1):
            number = 0
        if len(self) < WORDS_AT_ONCE:
            self[word] = number
        return number


def filter_of(words: DataFrame) -> np.ndarray:
    """Filter of fixed size with the bit of every ``id`` set."""
    bit = F.expr(f"id & {FILTER_BITS - 1}L")
    cells = words.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(id & 63 as int)))").alias("bits"))
    found, bits = cells.toArrow(), np.zeros(FILTER_BITS >> 6, np.int64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def longer_prefix(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Number of a prefix with one more word."""
    mixed = (prefix.view(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(29))) + word.view(np.uint64)).view(np.int64)


def split_prefixes(suffixes: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(prefix, n_words): the shortest prefix of each suffix that is not in the sorted ``hot``."""
    prefix, n_words = suffixes[:, 0].copy(), np.ones(len(suffixes), np.int64)
    going = np.arange(len(suffixes))
    for at in range(1, suffixes.shape[1]):
        here = np.searchsorted(hot, prefix[going])
        going = going[(here < len(hot)) & (hot[np.minimum(here, len(hot) - 1)] == prefix[going])] if len(hot) else going[:0]
        prefix[going] = longer_prefix(prefix[going], suffixes[going, at])
        n_words[going] += 1
    return prefix, n_words


def suffixes_of(batches: Iterable[pa.RecordBatch], longest: int, salt: int, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """Suffixes of two frequent words or more as rows of word numbers, cut off at ``longest`` words, then 0."""
    ids: dict[str, WordIds] = {}
    for batch in batches:
        for language, words, new in runs_of_words(batch, longest - 1):
            known = ids.setdefault(language, WordIds(salt, language, frequent))
            row = np.zeros(len(words) + longest, np.int64)
            row[: len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            begins = np.flatnonzero((row[:new] != 0) & (row[1 : new + 1] != 0))
            found = row[begins[:, None] + np.arange(longest)]
            for at in range(2, longest):
                found[:, at] *= found[:, at - 1] != 0
            yield found


def summed(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order and the sums of their ``n``."""
    order = np.lexsort(rows.T[::-1])
    rows, n = rows[order], n[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(1)][: len(rows)])
    return rows[first], np.add.reduceat(n, first) if len(first) else n


def pack(rows: np.ndarray, n: np.ndarray, short: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted suffixes and how often each occurs: columns of two-byte codes, and the numbers of words without one."""
    words = rows.T.ravel()
    codes = np.minimum(np.searchsorted(short, words), len(short) - 1)
    coded = short[codes] == words
    codes[~coded] = SHORT_CODES
    return zstandard.compress(n.astype("<u4").tobytes() + codes.astype("<u2").tobytes(), 1), words[~coded].tobytes()


def unpack(packed: bytes, full: bytes, longest: int, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``pack`` was given."""
    data = zstandard.decompress(packed)
    size = len(data) // (4 + 2 * longest)
    codes = np.frombuffer(data, "<u2", offset=4 * size)
    words = short[np.minimum(codes, len(short) - 1)]
    words[codes == SHORT_CODES] = np.frombuffer(full, np.int64)
    return words.reshape(longest, size).T, np.frombuffer(data, "<u4", size).astype(np.int64)


def subtree_nodes(rows: np.ndarray, n: np.ndarray, least: int, hot: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(paths, occurrences) of the nodes of two words or more above the given leaves, level by level.

    A node with fewer than ``least`` occurrences is left out unless its prefix was split, in which
    case other groups hold more of it.
    """
    rows, n = summed(rows, n)
    _, n_words = split_prefixes(rows, hot)
    for depth in range(2, rows.shape[1] + 1):
        here = np.flatnonzero(rows[:, depth - 1])
        if not len(here):
            return
        path = rows[here, :depth]
        first = np.flatnonzero(np.r_[True, (path[1:] != path[:-1]).any(1)])
        found = np.add.reduceat(n[here], first)
        kept = (found >= least) | (n_words[here[first]] > depth)
        yield np.pad(path[first[kept]], ((0, 0), (0, rows.shape[1] - depth))), found[kept]


def frequent_phrases(docs: DataFrame, words: DataFrame, salt: int, least: int, longest: int, budget: int) -> DataFrame:
    """(path, n): word numbers and occurrences of all phrases of 2 to ``longest`` words that occur ``least`` times.

    ``words`` has the frequent words (id, n).
    """
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(filter_of(words))
    texts = docs.select("text", "lang")
    total = words.agg(F.sum("n")).first()[0] or 0
    budget = max(budget, total // MOST_GROUPS)

    # Vertical partitioning: prefixes over the budget grow by a word until none is over it.
    sizes = [words.select(F.col("id").alias("prefix"), "n")]
    hot = np.zeros(0, np.int64)
    for length in range(1, longest):
        found = sizes[-1].filter(F.col("n") > budget).select("prefix").toArrow()["prefix"].to_numpy()
        if not len(found):
            break
        hot = np.sort(np.r_[hot, found])
        split_at = spark.sparkContext.broadcast(hot)

        def extended(batches: Iterable[pa.RecordBatch], split_at=split_at, length=length) -> Iterator[pa.RecordBatch]:
            for rows in suffixes_of(batches, longest, salt, frequent.value):
                prefix, n_words = split_prefixes(rows, split_at.value)
                prefix, n = np.unique(prefix[n_words == length + 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(prefix), pa.array(n)], ["prefix", "n"])

        counts = texts.mapInArrow(extended, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
        sizes.append(stored(counts, "phrase_prefixes"))

    # Prefixes meet in buckets, and buckets are grouped up to the budget.
    bucket = F.expr(f"prefix & {BUCKETS - 1}L").alias("bucket")
    filled = np.zeros(BUCKETS, np.int64)
    for level in sizes:
        found = level.filter(F.col("n") <= budget).groupBy(bucket).agg(F.sum("n").alias("n")).toArrow()
        filled[found["bucket"].to_numpy()] += found["n"].to_numpy()
    group_of, group, room = np.zeros(BUCKETS, np.int32), 0, budget
    for at, size in enumerate(filled.tolist()):
        if size > room and room < budget:
            group, room = group + 1, budget
        group_of[at], room = group, room - size
    split_at, groups = spark.sparkContext.broadcast(hot), spark.sparkContext.broadcast(group_of)

    # 0, which stands for no word, has a code of its own.
    most = words.orderBy(F.desc("n"), "id").limit(SHORT_CODES - 1).select("id").toArrow()["id"].to_numpy()
    short = spark.sparkContext.broadcast(np.sort(np.r_[0, most]))

    def leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in suffixes_of(batches, longest, salt, frequent.value):
            rows, n = summed(rows, np.ones(len(rows), np.int64))
            group = groups.value[split_prefixes(rows, split_at.value)[0] & (BUCKETS - 1)]
            order = np.argsort(group, kind="stable")
            rows, n = rows[order], n[order]
            found, first = np.unique(group[order], return_index=True)
            packed = [pack(rows[i:j], n[i:j], short.value) for i, j in zip(first, [*first[1:], len(rows)])]
            yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1))], ["group", "packed", "full"])

    names = [f"w{i + 1}" for i in range(longest)]

    def nodes_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [(np.zeros((0, longest), np.int64), np.zeros(0, np.int64))], 0
        for batch in batches:
            for packed, full in zip(batch.column("packed").to_pylist(), batch.column("full").to_pylist()):
                held.append(unpack(packed, full, longest, short.value))
                size += len(held[-1][1])
                if size > 2 * budget:
                    # Suffixes that come from many tasks are joined early.
                    held = [summed(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][1])
        for paths, n in subtree_nodes(*map(np.concatenate, zip(*held)), least, split_at.value):
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in paths.T.copy()), pa.array(n)], [*names, "n"])

    grouped = texts.mapInArrow(leaves, "group int, packed binary, full binary").repartitionById(group + 1, "group")
    nodes = grouped.mapInArrow(nodes_of, ", ".join(f"{c} long" for c in [*names, "n"]))
    path = F.filter(F.array(*names), lambda w: w != 0).alias("path")
    return nodes.groupBy(*names).agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select(path, "n")


def strength(a: str, n: str, left: str, right: str) -> Column:
    """1000 * a * n / (left * right) of four columns, rounded down; exact where products pass 64 bits."""
    a, n, left, right = (f"cast({c} as decimal(19, 0))" for c in (a, n, left, right))
    return F.expr(f"(1000 * ({a} * {n})) div ({left} * {right})")


def collocations(docs: DataFrame, top: int | None, least: int = 100, longest: int = 5, budget: int = BUDGET) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases by score, or all of them.

    A phrase has 2 to ``longest`` words, occurs ``a`` >= ``least`` times in its language and never
    reaches over a separator.  Cut in two, its parts occur l and r times, and a language has n
    words.  The score is 1000 * a * n / (l * r), rounded down, at the cut where it is lowest.  A
    phrase that occurs only inside one longer phrase is left out.

    A-Z count as a-z.  A null, empty or blank text has no words, and repeated rows count as often
    as they come.  Documents without a language are a language of their own, ``und``.  Ties are
    broken by more occurrences, then by the phrase.  Columns other than text and lang are ignored.
    """
    every = stored(counted_words(docs), "phrase_words")
    languages = every.groupBy("lang").agg(F.sum("n").alias("all_words"))
    salt = 0
    while True:
        numbered = every.select("lang", "word", "n", word_id(salt).alias("id"))
        shared = numbered.groupBy("id").agg(F.count("*").alias("words"), F.max("n").alias("most"))
        if shared.filter((F.col("most") >= least) & ((F.col("words") > 1) | (F.col("id") == 0))).isEmpty():
            break
        salt += 1
    words = stored(numbered.filter(F.col("n") >= least), "phrase_frequent_words")
    phrases = stored(frequent_phrases(docs, words, salt, least, longest, budget), "phrase_counts")

    # A phrase always stands inside a longer one if it does so with one word more before or after.
    inside = phrases.filter(F.size("path") > 2).select(
        F.explode(F.expr("array(slice(path, 1, size(path) - 1), slice(path, 2, size(path) - 1))")).alias("path"), F.col("n").alias("longer")
    )
    longer = inside.groupBy("path").agg(F.max("longer").alias("longer"))
    free = phrases.join(longer, "path", "left").filter(F.coalesce("longer", F.lit(0)) < F.col("n")).select("path", F.col("n").alias("a"))

    parts = free.select(
        "path",
        "a",
        F.explode(
            F.expr("""flatten(transform(sequence(1, size(path) - 1), k -> array(
                struct(k as k, true as left, slice(path, 1, k) as part), struct(k as k, false as left, slice(path, k + 1, size(path)) as part))))""")
        ).alias("cut"),
    ).select("path", "a", "cut.*")
    parts = parts.withColumn("salt", F.when(F.size("part") == 1, F.pmod(F.xxhash64("path"), F.lit(SALTS))).otherwise(0))
    single = words.select(F.array("id").alias("part"), "n", "lang", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt"))
    counts = single.unionByName(phrases.select(F.col("path").alias("part"), "n", F.lit(None).cast("string").alias("lang"), F.lit(0).cast("long").alias("salt")))
    occurs = lambda k, left: F.max(F.when((F.col("k") == k) & (F.col("left") == left), F.col("n")))
    found = parts.join(counts, ["part", "salt"]).groupBy("path", "a").agg(
        F.max("lang").alias("lang"), *(occurs(k, True).alias(f"l{k}") for k in range(1, longest)), *(occurs(k, False).alias(f"r{k}") for k in range(1, longest))
    )
    cuts = F.array(
        *(
            F.struct(
                strength("a", "all_words", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")
            )
            for k in range(1, longest)
        )
    )
    scored = found.join(languages, "lang").withColumn("best", F.array_min(F.filter(cuts, lambda c: c["score"].isNotNull())))
    scored = scored.select("lang", "path", "a", "best.l", "best.r", F.col("all_words").alias("n"), "best.score")
    order = [F.desc("score"), F.desc("a")]
    if top is not None:
        # Only phrases that can be among the first get their words back.
        scored = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top).drop("rank")
    scored = stored(scored, "phrase_scores")
    spelled = scored.select("path", F.posexplode("path").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("path").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    ranked = scored.join(spelled, "path").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(documents(spark, folder), top=2000)
