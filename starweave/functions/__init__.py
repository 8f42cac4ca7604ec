"""Column expressions shared by the operators: text matching, dates and flags."""

from starweave.functions.dates import (
    calendar_columns,
    date_form,
    date_key,
    later_of,
    parse_day,
)
from starweave.functions.text import (
    encode_flag,
    decode_flag,
    fill_unknown,
    is_blank,
    match_key,
    trimmed_length,
)

__all__ = [
    "calendar_columns",
    "date_form",
    "date_key",
    "decode_flag",
    "encode_flag",
    "fill_unknown",
    "is_blank",
    "later_of",
    "match_key",
    "parse_day",
    "trimmed_length",
]
