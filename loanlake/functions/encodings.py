"""Encode categorical features as named 0/1 indicator columns that any model or SQL client can read."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, split, transform, when

# Loan types that get an indicator column.
LOAN_KINDS = (
    "Auto Loan",
    "Payday Loan",
    "Credit-Builder Loan",
    "Home Equity Loan",
    "Student Loan",
    "Mortgage Loan",
    "Unknown",
)

# Inclusive lower bound of each age band after the first.
AGE_EDGES = (25, 35, 50)


def split_loan_types(text: Column, trim: bool = False) -> Column:
    """Split a string such as ``'Auto Loan, Payday Loan and Student Loan'`` on commas and ``' and '``.

    Without ``trim``, an element after ``', '`` keeps its leading space and will not match any loan type.
    """
    loan_types = split(text, " and |,")
    return (
        transform(loan_types, lambda loan_type: F.trim(loan_type))
        if trim
        else loan_types
    )


def loan_type_column(kind: str) -> str:
    return "loan_type_" + re.sub(r"\W", "_", kind)


def loan_type_flags(
    loan_types: Column, categories: Sequence[str] = LOAN_KINDS
) -> dict[str, Column]:
    """Multi-hot encode ``loan_types`` by exact match against ``categories``. A null array gives all-null flags."""
    return {
        loan_type_column(category): array_contains(loan_types, category).cast("int")
        for category in categories
    }


@dataclass(frozen=True)
class AgeBands:
    """Age bands split at ``edges``. Null ages fall into the oldest band unless ``unknown_band`` is set."""

    edges: tuple[int, ...] = AGE_EDGES
    unknown_band: bool = False

    @property
    def names(self) -> list[str]:
        middle_bands = [
            f"{low}_{high - 1}" for low, high in zip(self.edges, self.edges[1:])
        ]
        known_bands = [f"lt_{self.edges[0]}", *middle_bands, f"{self.edges[-1]}_plus"]
        return [*known_bands, "unknown"] if self.unknown_band else known_bands

    @property
    def columns(self) -> list[str]:
        return [f"age_bin_{name}" for name in self.names]

    def band(self, age: Column) -> Column:
        """Return the name of the band containing ``age``."""
        band = when(age.isNull(), self.names[-1])
        for edge, name in zip(self.edges, self.names):
            band = band.when(age < edge, name)
        return band.otherwise(self.names[len(self.edges)])

    def flags(self, age: Column) -> dict[str, Column]:
        """One-hot encode the age band. Exactly one flag is set per row."""
        band = self.band(age)
        return {
            column: (band == name).cast("int")
            for column, name in zip(self.columns, self.names)
        }
