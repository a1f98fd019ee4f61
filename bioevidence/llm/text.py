"""Words of a text, as every operator of this package counts them.

A word is a longest run of characters other than the space and the control characters
U+0009 to U+000D.  ``bytes.split()`` in Python cuts at exactly these, too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words in order; an empty array for a null, empty or blank text."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def n_words(text: Column) -> Column:
    """How many words the text has (long); 0 for a null text."""
    return F.size(words(text)).cast("long")


def n_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (long); 0 for a null text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
