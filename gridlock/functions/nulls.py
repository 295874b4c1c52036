"""Missing-value handling for text exported by spreadsheet-like tools.

Exports mark a missing value with one of several tokens. The list below is
the set of tokens that a default pandas CSV reader treats as missing, plus the
empty string; an incident export is read so that each of them becomes SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that mean "no value" in the incident export (exact, case-sensitive).
NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "null",
    "NULL",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BLANK_PATTERN = r"^\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: str | Column) -> Column:
    """NULL when the text is one of the NA tokens, else the text unchanged."""
    c = col_of(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """True for text made only of white space (tabs and newlines included)."""
    return col_of(c).rlike(BLANK_PATTERN)


def is_missing(c: str | Column) -> Column:
    """True when the value is null, an NA token or blank text; never null."""
    c = col_of(c)
    return c.isNull() | c.isin(*NA_TOKENS) | c.rlike(BLANK_PATTERN)


def present(c: str | Column) -> Column:
    """Negation of :func:`is_missing`."""
    return ~is_missing(c)


def missing_to(c: str | Column, sentinel: str) -> Column:
    """Replace a missing value (null, NA token or blank) by a sentinel."""
    c = col_of(c)
    return F.when(is_missing(c), F.lit(sentinel)).otherwise(c)


def missing_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(c)
