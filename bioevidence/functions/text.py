"""Defaults for missing text and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import UNKNOWN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_if_null(c: Column | str, value: str) -> Column:
    """A null becomes ``value``; an empty string stays as it is."""
    return F.coalesce(_col(c), F.lit(value))


def default_if_blank(c: Column | str, value: str = UNKNOWN) -> Column:
    """A null or empty string becomes ``value``; other text is kept as is."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(value))


def first_label(labels: Column | str, value: str = UNKNOWN) -> Column:
    """First element of a label array, ``value`` for a null or empty array."""
    arr = _col(labels)
    return F.when(F.coalesce(F.size(arr), F.lit(-1)) > 0, F.get(arr, 0)).otherwise(F.lit(value))
