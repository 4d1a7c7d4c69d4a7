"""Label normalisation: the folded form of a code label, for spotting and merging spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Surrounding white space removed (a character trim, cheaper than a regular expression)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def trimmed_upper(c: str | Column) -> Column:
    """Upper case with surrounding white space removed."""
    return F.upper(trimmed(c))


def folded(c: str | Column) -> Column:
    """Upper case, runs of white space made one space, ends trimmed."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def is_blank(c: str | Column) -> Column:
    """Empty or only white space."""
    return trimmed(c) == ""
