"""Evidence-score arrays, maps and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: splits a double into two halves whose products with small integers are exact.
_DEKKER_SPLIT = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_exact(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals from its exact binary value, exact halves to even.

    Spark's ``round`` and ``bround`` round the shortest decimal text of the double, so
    ``round(0.0625, 3)`` gives 0.063 and ``bround(0.0005, 3)`` gives 0.0, where the exact
    rule gives 0.062 and 0.001.  Here ``p = x * 10**places`` is formed in doubles and the
    exact error of that product is recovered with Dekker's split; only when ``p`` lands on a
    half does the error's sign decide the direction.  The result is the double nearest to
    the rounded decimal.
    """
    if places < 0 or places > 15:
        raise ValueError("places must be between 0 and 15")
    scale = float(10**places)
    x = _col(c).cast("double")
    p = x * F.lit(scale)
    split = x * F.lit(_DEKKER_SPLIT)
    hi = split - (split - x)
    err = (hi * F.lit(scale) - p) + (x - hi) * F.lit(scale)
    nearest = F.rint(p)
    on_half = F.abs(p - nearest) == F.lit(0.5)
    rounded = (
        F.when(on_half & (err > 0), p + F.lit(0.5))
        .when(on_half & (err < 0), p - F.lit(0.5))
        .otherwise(nearest)
    )
    return rounded / F.lit(scale)


def entries_last_wins(entries: Column | str) -> Column:
    """Keep, for each id of an ``array<struct<id, score>>``, only its last element.

    Elements with a null id are dropped.  A null array stays null.
    """
    arr = _col(entries)
    return F.filter(
        arr,
        lambda e, i: e["id"].isNotNull()
        & ~F.exists(F.slice(arr, i + 2, F.size(arr) + 1), lambda x: x["id"].eqNullSafe(e["id"])),
    )


def entries_to_map(entries: Column | str) -> Column:
    """Map each entry id to its score; a repeated id keeps its later score.

    ``map_from_entries`` rejects repeated keys under the default dedup policy, so repeats
    are removed first instead of changing the session's settings.  A null array gives an
    empty map.
    """
    kept = entries_last_wins(entries)
    as_map = F.map_from_entries(
        F.transform(kept, lambda e: F.struct(e["id"].alias("key"), e["score"].alias("value")))
    )
    return F.coalesce(as_map, F.create_map().cast("map<string,double>"))


def score_of(scores: Column | str, key: str) -> Column:
    """Score of ``key`` in an id-to-score map, 0.0 when absent or null."""
    return F.coalesce(F.try_element_at(_col(scores), F.lit(key)), F.lit(0.0))


def score_map_from_text(text: Column | str) -> Column:
    """Parse an id-to-score map written as text: JSON, or the single-quoted literal form.

    ``{"a": 0.5}`` and ``{'a': 0.5}`` both parse; text that is not such a map (for example a
    bare ``None`` among the values) gives null for the whole value.
    """
    return F.from_json(_col(text), "map<string,double>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
