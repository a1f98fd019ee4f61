"""Judge web addresses by path rules and by a list of addresses.

Rules are few and decide first.  The list may be long: its canonical addresses are folded into
a blocked Bloom filter, one 512-bit block per hash, small enough to send to every task.
Addresses that the filter lets through can't be listed.  The rest, all listed ones and a few
others, go to an exact join with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS_PER_BLOCK = 8
BITS_PER_ADDRESS = 16
MAX_BLOCKS = 1 << 16
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s).*?://", "")).otherwise("")


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty for a null or other text."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page; null where there is no host.

    Scheme, fragment, a leading ``www.`` or ``m.``, a closing ``/``, ``.html`` and tracking
    parameters are dropped; other parameters are sorted.
    """
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), r"(\.html?|/+)$", ""))
    return F.when(host(url) != "", F.concat(page, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def rule_for(at_host: Column, at_path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, both null if none does.

    A rule ``host/path`` fits its host and all subdomains if the path begins with the rule's.
    Of two equally long rules that fit, the one with the longer host wins.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        name, _, begin = rule.partition("/")
        fits = ((at_host == name) | at_host.endswith("." + name)) & at_path.startswith("/" + begin)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def _bits(address: Column) -> list[Column]:
    """One bit for each word of the address's block."""
    h = F.xxhash64(address, F.lit(1))
    place = lambda i: F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place(i)) for i in range(WORDS_PER_BLOCK)]


def _block(address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks))


def blocked_bloom(listed: DataFrame, address: str, blocks: int) -> DataFrame:
    """(block, w0 to w7): the filter of the listed addresses, at most ``blocks`` rows of 72 bytes."""
    a = F.col(address)
    bits = listed.select(_block(a, blocks).alias("block"), *(b.alias(f"w{i}") for i, b in enumerate(_bits(a))))
    return bits.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS_PER_BLOCK)))


def judged(web: DataFrame, listed: DataFrame, rules: list[tuple[str, str]], max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every row of ``web`` (page_id, url).

    ``listed`` has a column url; an address is listed if one there has the same canonical form.
    The verdict, allow or block, is the longest fitting rule's, else block for listed addresses
    and allow for others.  ``listed`` is told also where a rule decides.  Addresses without a host are allowed.  Nulls and repeats in the list
    don't matter, and an empty list blocks nothing.  The filter has 16 bits for each listed address, but never over
    ``max_blocks`` blocks of 64 bytes.  Beyond that it lets more rows go on to the exact join.
    """
    names = listed.select(canonical(F.col("url")).alias("name")).filter("name is not null").distinct()
    blocks = min(max_blocks, 1 + names.count() * BITS_PER_ADDRESS // (64 * WORDS_PER_BLOCK))
    bloom = F.broadcast(blocked_bloom(names, "name", blocks))
    url = F.col("url")
    facts = web.select("page_id", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("address"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    facts = facts.withColumns({"rule": rule, "said": verdict, "at": _block(F.col("address"), blocks)})
    passes = F.lit(True)
    for i, bit in enumerate(_bits(F.col("address"))):
        passes = passes & (F.col(f"w{i}").bitwiseAND(bit) != 0)
    maybe = F.coalesce(F.col("address").isNotNull() & passes, F.lit(False))
    sieved = facts.join(bloom, F.col("at") == F.col("block"), "left").withColumn("maybe", maybe)
    sieved = sieved.select("page_id", "host", "path", "rule", "said", "address", "maybe")
    hits = sieved.filter("maybe").join(names, F.col("address") == F.col("name"), "left")
    rest = sieved.filter("not maybe").withColumn("name", F.lit(None).cast("string"))
    by_list = F.when(F.col("name").isNotNull(), "block").otherwise("allow")
    return hits.unionByName(rest).select(
        "page_id", "host", "path", "rule", F.coalesce("said", by_list).alias("verdict"), F.col("name").isNotNull().alias("listed")
    )
