"""Load the DuckDB SQL reference implementations of the queries.

Each package keeps these statements in its ``sql`` directory, and the tests compare Spark results against them.
They reference the raw tables by name, and a ``${name}`` placeholder expands to another statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _files()


def expand_sql_references(statement: str) -> str:
    """Recursively replace each ``${name}`` with the named statement to produce self-contained SQL."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"\n{load_sql(match[1])}", statement)


def load_sql(name: str) -> str:
    return expand_sql_references(_files()[name].read_text(encoding="utf-8"))
