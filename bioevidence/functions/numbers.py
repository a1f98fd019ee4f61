"""Reading numbers that land as text.

Every function here is a native Spark expression, so it runs inside whole-stage codegen and
behaves the same whether the session runs with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the lenient reader keeps: ASCII digits and the decimal point.
_NOT_NUMERIC = r"[^0-9.]"
# A plain decimal: optional sign, digits with an optional fraction, or a fraction alone,
# and an optional exponent.
_STRICT_NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal without exponent (used for ligand-efficiency fields).
_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A year: optional sign and digits, optionally followed by a fraction that is dropped.
_YEAR = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
_EDGE_BLANKS = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def lenient_number(c: Column | str) -> Column:
    """Delete every character except digits and '.', then read a double.

    This is the silver layer's reading: '>197.7' gives 197.7, '7e+03' gives 703, '15,6'
    gives 156 and '-5' gives 5.  An empty result, a lone '.' or two dots give null.
    """
    return F.regexp_replace(_col(c).cast("string"), _NOT_NUMERIC, "").try_cast("double")


def strict_number(c: Column | str) -> Column:
    """Read a double only from text that is written as a plain number.

    The text is trimmed first.  An optional sign, digits with an optional fraction (or a
    fraction alone) and an optional exponent are accepted; anything else, including 'NaN',
    'Infinity', '>5' and '1,5', gives null.
    """
    t = trim_blanks(_col(c).cast("string"))
    return F.when(t.rlike(_STRICT_NUMBER), t.try_cast("double"))


def plain_decimal(c: Column | str) -> Column:
    """Read a trimmed plain decimal (sign, digits, optional fraction); else null."""
    t = trim_blanks(_col(c).cast("string"))
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def lenient_year(c: Column | str) -> Column:
    """Integer part of a trimmed year such as '2013', ' 2013 ' or '2013.0'.

    Text of another form, a value beyond 32 bits, or null gives 0.
    """
    t = trim_blanks(_col(c).cast("string"))
    whole = F.regexp_extract(t, _YEAR, 1)
    return F.coalesce(F.when(whole != "", whole.try_cast("int")), F.lit(0))
