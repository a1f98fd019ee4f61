"""Column functions: number reading, score maps, exact rounding and text defaults."""

from .numbers import lenient_number, lenient_year, plain_decimal, strict_number, trim_blanks
from .scores import entries_last_wins, entries_to_map, round_exact, score_map_from_text, score_of
from .text import default_if_blank, default_if_null, first_label

__all__ = [
    "default_if_blank",
    "default_if_null",
    "entries_last_wins",
    "entries_to_map",
    "first_label",
    "lenient_number",
    "lenient_year",
    "plain_decimal",
    "round_exact",
    "score_map_from_text",
    "score_of",
    "strict_number",
    "trim_blanks",
]
