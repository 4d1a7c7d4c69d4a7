"""Column predicates used by the analyses. All are built-in Spark expressions, so they stay in generated code."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_text(c: str | Column, text: str) -> Column:
    """Case-sensitive substring test (``SPEED`` matches ``SPEEDING`` but not ``speeding``)."""
    return _col(c).contains(text)


def contains_any_case(c: str | Column, text: str) -> Column:
    """Substring test that ignores letter case."""
    return F.lower(_col(c)).contains(text.lower())


def any_contains(columns: Iterable[str], text: str) -> Column:
    """True when any of the columns contains ``text`` (case-sensitive); a row matching twice still counts once."""
    return reduce(lambda a, b: a | b, [contains_text(c, text) for c in columns])


def valid_label(c: str | Column, sentinels: Iterable[str]) -> Column:
    """Not null and not one of the sentinel labels."""
    return _col(c).isNotNull() & ~_col(c).isin(list(sentinels))


def above_label(columns: Iterable[str], level: str, sentinels: Iterable[str]) -> Column:
    """True when any column sorts above ``level`` in binary text order and is not a sentinel.

    Damage scales are compared as text: ``DAMAGED 5`` and ``UNKNOWN`` are above ``DAMAGED 4``, while
    ``DAMAGED 10`` is not.
    """
    sentinels = list(sentinels)
    return reduce(lambda a, b: a | b, [(F.col(c) > F.lit(level)) & ~F.col(c).isin(sentinels) for c in columns])


def damage_level(c: str | Column) -> Column:
    """The number of a damage label that starts, ignoring case, with ``DAMAGED `` and digits; else null.

    ``DAMAGED 10`` is 10, ``damaged 5`` is 5 and ``DAMAGED 7 HIGHEST`` is 7.
    """
    digits = F.regexp_extract(_col(c), r"(?i)^DAMAGED ([0-9]+)", 1)
    return F.when(digits != "", digits.cast("double"))


def any_level_above(columns: Iterable[str], level: int) -> Column:
    """True when the damage level read from any column is above ``level``."""
    return reduce(lambda a, b: a | b, [F.coalesce(damage_level(c) > level, F.lit(False)) for c in columns])
