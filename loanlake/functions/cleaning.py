"""Clean categorical and out-of-range values. Invalid values become null or a placeholder; no rows are dropped."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, translate, trim, when

UNKNOWN = "Unknown"

_ASCII_LOWERCASE = "abcdefghijklmnopqrstuvwxyz"


def null_if_out_of_range(
    value: Column, low: float, high: float | None = None
) -> Column:
    """Replace values below ``low`` or above ``high`` with null. Spark sorts NaN last, so only ``high`` removes it."""
    return when(value >= low if high is None else value.between(low, high), value)


def clean_text(text: Column) -> Column:
    """Replace every character except ASCII letters and whitespace with a space, then trim."""
    return trim(regexp_replace(text, r"[^A-Za-z\s]", " "))


def blank_to_unknown(text: Column) -> Column:
    """Replace empty strings, such as those left by cleaning, with ``UNKNOWN``. Nulls are preserved."""
    return when(text == "", UNKNOWN).otherwise(text)


def trim_or_unknown(text: Column) -> Column:
    """Trim leading and trailing spaces, and replace nulls with ``UNKNOWN``."""
    return coalesce(trim(text), lit(UNKNOWN))


def has_text(text: Column) -> Column:
    """Check that the value is neither null nor empty, the minimum requirement for a join key."""
    return text.isNotNull() & (text != "")


def ascii_upper(text: Column) -> Column:
    """Uppercase only ASCII letters, so distinct non-ASCII characters stay distinct."""
    return translate(text, _ASCII_LOWERCASE, _ASCII_LOWERCASE.upper())
