"""Host-level quality rules: documents are judged by themselves and by the host they come from.

Every document is measured once, in the JVM.  Rule failures are added up per host, and each
host's failure rate is pulled towards the rate of all hosts by a beta prior fitted to them, so
a host with few documents is not condemned by one of them.  Documents of a rejected host go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bioevidence.llm.tables import documents, stored
from bioevidence.llm.text import BLANKS, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_SYMBOLS_PER_100_WORDS = 100
WINDOW = 5
MAX_HOST_FAILURE_RATE = 0.5


def _repeated_words(windows: str, first_of_copies: str) -> Column:
    """Words inside windows that occur twice or more; ``first_of_copies`` holds their start positions in order."""
    return F.expr(
        f"""aggregate(sequence(1, size({first_of_copies})), 0L, (total, k) -> total +
            if(k = size({first_of_copies}), {WINDOW}L,
               least({WINDOW}L, element_at({first_of_copies}, k + 1) - element_at({first_of_copies}, k))))"""
    )


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """(doc_id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of whole texts.

    - word_chars: characters inside words; n_symbols: characters of ``#*$%&|<>``.
    - n_dup_lines: lines that hold a word and equal an earlier line of the text.
    - n_repeat_words: words inside five-word windows that the text holds twice or more.

    A null text has no words and counts 0 everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    base = docs.select(
        "doc_id",
        F.col(host).alias("host"),
        words(F.col("text")).alias("w"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
    )
    counted = base.select(
        "doc_id",
        "host",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("w") > WINDOW,
            F.expr(
                f"transform(sequence(1, size(w) - {WINDOW - 1}), i -> xxhash64("
                + ", ".join(f"element_at(w, i + {k})" if k else "element_at(w, i)" for k in range(WINDOW))
                + "))"
            ),
        ).alias("windows"),
    )
    # Only texts with a repeated window pay for finding where its copies are.
    placed = counted.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i")))),
        ),
    ).drop("windows")
    starts = F.expr(
        """array_sort(transform(filter(sequence(1, size(placed)), k ->
               (k > 1 and element_at(placed, k).h = element_at(placed, greatest(k - 1, 1)).h)
               or (k < size(placed) and element_at(placed, k).h = element_at(placed, least(k + 1, size(placed))).h)),
             k -> element_at(placed, k).i))"""
    )
    found = placed.withColumn("starts", F.when(F.col("placed").isNotNull(), starts)).drop("placed")
    repeated = F.when(F.col("starts").isNotNull(), _repeated_words("windows", "starts")).otherwise(F.lit(0).cast("long"))
    return found.select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words")
    )


def base_failed() -> Column:
    """Too few words, or too many of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """(host, host_docs, host_rate, host_kept) from rows (host, failed), one per document.

    The prior Beta(a, b) has the mean of all documents' failures and the variance of the hosts'
    rates around it, weighted by their documents and less what chance alone explains.  A host's
    rate is (failures + a) / (documents + a + b).  Hosts that don't differ beyond chance all get
    the common rate.  A null host is not returned.
    """
    hosts = failures.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("failed").cast("long")).alias("fails")
    )
    rate = F.col("fails") / F.col("host_docs")
    n, m, k, docs_sq, rate_sq = hosts.agg(
        F.sum("host_docs"), F.sum("fails"), F.count("*"), F.sum(F.col("host_docs") * F.col("host_docs").cast("double")),
        F.sum(F.col("host_docs") * rate * rate),
    ).first()
    if not k:
        return hosts.select("host", "host_docs", F.lit(None).cast("double").alias("host_rate"), F.lit(True).alias("host_kept"))
    mean = m / n
    chance = (k - 1) * mean * (1 - mean)
    between = (rate_sq - n * mean * mean - chance) / max(n - docs_sq / n, 1e-9)
    between = min(max(between, 1e-9), mean * (1 - mean)) if 0 < mean < 1 else 1e-9
    strength = max(mean * (1 - mean) / between - 1, 1e-3)
    shrunk = (F.col("fails") + F.lit(strength * mean)) / (F.col("host_docs") + F.lit(strength))
    return hosts.select("host", "host_docs", shrunk.alias("host_rate"), (shrunk <= max_rate).alias("host_kept"))


def judged(docs: DataFrame, host: str = "source", max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """The measures of every document, base_failed, its host's shrunken failure rate, and kept.

    A document fails a rule when it is too short, repeats itself, or has more symbols than
    words.  ``kept`` is false for documents that fail the base rules, and for all documents of a
    host whose shrunken failure rate is above ``max_rate``.  Documents without a host are judged
    by the base rules alone.  Repeated rows count as often as they come.  Other columns are
    ignored, whatever their names.
    """
    found = stored(measured(docs, host), "quality_rules").withColumn("base_failed", base_failed())
    failed = F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOLS_PER_100_WORDS * F.col("n_words"))
    verdicts = host_verdicts(found.select("host", failed.alias("failed")), max_rate)
    kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    return found.join(verdicts, "host", "left").withColumn("kept", kept)


def host_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality measures and whether it stays; its source is its host."""
    return judged(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )
