"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanlake.llm.documents import MAX_DOC_ID
from tests.frames import frame

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = ("an", "ber", "cho", "dé", "el", "fu", "gar", "hi", "jo", "ks", "lü", "mo")

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "document",
    "rank",
    "line",
    "content",
    "counts",
    "copy",
    "row",
    "digest",
    "train",
    "odd.name",
)

EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", ""),
    (9003, " \t\n\x0b\x0c\r ", "en", "a"),
    (9004, "one", None, "a"),
    (9005, "İstanbul ΟΔΟΣ é no break \U0001f600 中文 \x00 next\x85line", "xx", "é"),
    (
        9006,
        "a row that is delivered twice, with all its columns\nand a second line to go with it",
        "en",
        "a",
    ),
    (
        9006,
        "a row that is delivered twice, with all its columns\nand a second line to go with it",
        "en",
        "a",
    ),
    (9007, "one id, a first text\nand a second line to go with it", "en", "b"),
    (9007, "one id, another text", "en", "b"),
    (
        None,
        "a row that is delivered twice, with all its columns\nbut this one has no id",
        "en",
        "b",
    ),
    (-4, "a negative id", "en", "b"),
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``SCHEMA``. Rows may omit the language and source."""
    return frame(spark, SCHEMA, [(*row, "en", "a")[:4] for row in rows])


def make_skewed_documents(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate documents across eight partitions and seven sources; two thirds have a null ID and identical text."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS doc_id",
        "IF(id % 3 = 0, sha2(string(id), 256), 'page not found') AS text",
        "string(id % 7) AS source",
    )


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def read_stored_texts(folder: str) -> list[tuple[int, str | None]]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def doc_id_sort_key(doc_id: int | None) -> int:
    return MAX_DOC_ID if doc_id is None else doc_id


def content(text: str | None) -> bytes:
    return (text or "").encode()
