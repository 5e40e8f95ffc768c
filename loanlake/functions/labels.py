"""Label definitions for loan default."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


@dataclass(frozen=True)
class LabelDefinition:
    """A loan defaults if it is at least ``dpd`` days past due at exactly ``mob`` months on book."""

    dpd: int = 30
    mob: int = 6

    def __post_init__(self) -> None:
        for name, value in (("dpd", self.dpd), ("mob", self.mob)):
            if not isinstance(value, int) or value < 0:
                raise ValueError(
                    f"{name} must be a whole number of at least 0, got {value!r}"
                )

    @classmethod
    def parse(cls, name: str) -> LabelDefinition:
        """Parse a definition from a name such as ``30dpd_6mob``."""
        if not (match := re.fullmatch(r"([0-9]+)dpd_([0-9]+)mob", name)):
            raise ValueError(f"expected a name such as 30dpd_6mob, got {name!r}")
        return cls(*map(int, match.groups()))

    @property
    def name(self) -> str:
        """The definition name stored with each label, such as ``30dpd_6mob``."""
        return f"{self.dpd}dpd_{self.mob}mob"

    def observed(self) -> Column:
        """Return a predicate that selects the loan rows to label, those at exactly ``mob`` months on book."""
        return col("mob") == self.mob

    def label(self, dpd: Column) -> Column:
        """Return 1 if ``dpd`` is at or above the threshold, and 0 if it is below or null."""
        return when(dpd >= self.dpd, 1).otherwise(0)

    def columns(self) -> dict[str, Column]:
        """Return the ``label`` and ``label_def`` column expressions for silver loan rows."""
        return {"label": self.label(col("dpd")), "label_def": lit(self.name)}


DEFAULT_LABEL = LabelDefinition()
