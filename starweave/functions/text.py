"""Text expressions: the match rule, blanks, widths and Yes/No flags.

The warehouse compares texts the way a case-insensitive, trailing-blank-insensitive SQL
collation does: two values match when they are equal after removing trailing spaces and
lower-casing.  Leading spaces count.  Grouping and joining are done on :func:`match_key`,
and each group is shown by its smallest spelling in code point order (``min`` on the raw text,
as Spark compares strings by UTF-8 bytes, which orders like code points).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.schemas import SENTINEL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: str | Column, fold: bool = True) -> Column:
    """Comparison key of a text: lower case without trailing spaces; NULL stays NULL.

    With ``fold=False`` the text itself is the key (exact comparison).
    """
    c = _col(c)
    return F.lower(F.rtrim(c)) if fold else c


def is_blank(c: str | Column) -> Column:
    """True for NULL, '' and texts made only of spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def trimmed_length(c: str | Column) -> Column:
    """Length in characters after removing trailing spaces (NULL for NULL)."""
    return F.char_length(F.rtrim(_col(c)))


def fill_unknown(c: str | Column, sentinel: str = SENTINEL) -> Column:
    """Replace NULL, '' and blank-only text with the sentinel; keep every other value as is."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(sentinel)).otherwise(c)


def encode_flag(c: str | Column, fold: bool = True) -> Column:
    """True when the text matches 'Yes'; anything else, NULL included, is False."""
    return F.coalesce(match_key(c, fold) == match_key(F.lit("Yes"), fold), F.lit(False))


def decode_flag(b: str | Column) -> Column:
    """The text a flag stands for: False -> 'No', otherwise 'Yes'."""
    return F.when(~_col(b), F.lit("No")).otherwise(F.lit("Yes"))
