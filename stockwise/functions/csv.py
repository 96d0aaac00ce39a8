"""Splitting legacy CSV lines into fields, JVM-side.

Fields are separated by commas outside double quotes. A quoted field may hold
commas and doubled quotes. Each field loses its surrounding quotes, a doubled
quote becomes one quote, and the value is trimmed; the empty string is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comma followed by an even number of quotes up to the end of the line,
# i.e. a comma that is not inside a quoted field.
_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# A number in plain dot-decimal form, with an optional sign.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def raw_fields(line: Column) -> Column:
    """Array of the raw (still quoted, untrimmed) fields of a line."""
    return F.split(line, _SEPARATOR, -1)


def clean_fields(line: Column) -> Column:
    """Array of cleaned field values (see module docstring)."""
    return F.transform(
        raw_fields(line),
        lambda f: F.nullif(
            F.trim(
                F.regexp_replace(
                    F.when(F.trim(f).rlike('^".*"$') & (F.length(F.trim(f)) >= 2),
                           F.regexp_extract(F.trim(f), '^"(.*)"$', 1))
                    .otherwise(F.trim(f)),
                    '""', '"',
                )
            ),
            F.lit(""),
        ),
    )


def field(fields: Column, index: int) -> Column:
    """The 0-based field, NULL when the line has fewer fields."""
    return F.get(fields, index)


def plain_cast(value: Column, type_: str) -> Column:
    """Cast a plain dot-decimal number; anything else gives NULL."""
    return F.when(value.rlike(PLAIN_NUMBER), value.try_cast(type_) if type_ != "bigint"
                  else value.try_cast("decimal(38,8)").cast("bigint"))


def plain_ok(value: Column) -> Column:
    return value.isNull() | value.rlike(PLAIN_NUMBER)
