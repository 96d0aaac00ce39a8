"""Column helpers for cleaning legacy values and collecting rule failures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: str | Column) -> Column:
    """Trimmed string, with the empty string read as NULL."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def is_true(c: str | Column) -> Column:
    """True only for a true flag; NULL and false both fail."""
    return F.coalesce(col_(c), F.lit(False))


def not_deleted(c: str | Column = "deleted") -> Column:
    """A NULL deleted flag counts as not deleted."""
    return ~F.coalesce(col_(c), F.lit(False))


def error_list(*checks: tuple[Column, str]) -> Column:
    """Ordered array of the names of the checks whose condition is true."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))
