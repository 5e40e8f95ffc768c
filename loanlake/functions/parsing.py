"""Parse numbers and dates from raw strings. Malformed input returns null instead of failing the job.

Each parser validates the format before casting: a plain cast accepts values such as ``1d`` or ``0x1p3``,
and ``try_cast`` incurs the cost of a JVM exception for every malformed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, when

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _with_optional_whitespace(pattern: str) -> str:
    return rf"\s*(?:{pattern})\s*"


def to_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit int. Fractions are truncated, so ``'23.7'`` becomes 23."""
    integer_part = regexp_extract(text, rf"\A\s*({INTEGER})(?:\.[0-9]*)?\s*\z", 1)
    return nullif(integer_part, lit("")).try_cast("int")


def to_float(text: Column, allow_nan: bool = False) -> Column:
    """Parse a decimal with optional sign, fraction and exponent as a 32-bit float. Returns null on overflow."""
    value = text.try_cast("float")
    pattern = f"{DECIMAL}|NaN" if allow_nan else DECIMAL
    return when(
        matches_pattern(text, _with_optional_whitespace(pattern))
        & (F.abs(value) != float("inf")),
        value,
    )


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(
        matches_pattern(text, _with_optional_whitespace(ISO_DATE)),
        text.try_cast("date"),
    )


def extract_digits_and_dots(text: Column, keep_sign: bool = False) -> Column:
    """Strip currency formatting, keeping only digits and dots, plus minus signs if ``keep_sign`` is set."""
    return regexp_replace(text, "[^0-9.-]" if keep_sign else "[^0-9.]", "")


def extract_digits(text: Column, keep_sign: bool = False) -> Column:
    """Keep only digits, plus minus signs if ``keep_sign`` is set. By default, ``'-4.0'`` becomes ``'40'``."""
    return regexp_replace(text, "[^0-9-]" if keep_sign else "[^0-9]", "")
