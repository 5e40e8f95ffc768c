"""Shared helpers for the text operators: tokenization, document keys, and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_extract_all,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlake.functions.quoting import quote_identifier
from loanlake.operators.skew import SALT_COLUMN, HotKeys

# A word is a run of characters other than ASCII whitespace, consistent with Python's ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Substituted for null ids so that they sort last.
MAX_DOC_ID = 2**63 - 1

SLICE_BYTES = 2**21


def text() -> Column:
    return coalesce(col("text"), lit(""))


def words() -> Column:
    return regexp_extract_all(text(), lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a document key that sorts by id. The text hash distinguishes rows that share an id."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return struct(doc_id.alias("doc"), xxhash64(text()).alias("variant"))


def tie_breaker(docs: DataFrame) -> Column:
    """Hash the non-text columns to order rows with the same document key deterministically."""
    other_cols = (
        col(quote_identifier(name)) for name in docs.columns if name != "text"
    )
    return xxhash64(struct(*other_cols).cast("string"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. False for a null id."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def merge_intervals(runs: Column) -> Column:
    """Merge overlapping or adjacent ``(start, end)`` intervals in an array. Both starts and ends must be ascending."""
    default = lit(True)
    firsts = F.filter(
        runs, lambda run, i: coalesce(run["start"] > get(runs, i - 1)["end"], default)
    )
    lasts = F.filter(
        runs, lambda run, i: coalesce(get(runs, i + 1)["start"] > run["end"], default)
    )
    return zip_with(
        firsts,
        lasts,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join ``results``, which must have one row per ``key``, onto ``docs``.

    The join key is computed before the join, so the text is not shuffled unless the caller selects it.
    """
    key_col = unique_column_name("key", docs, results.drop("key"))
    keyed_df = docs.withColumn(key_col, document_key() if key is None else key).drop(
        *results.drop("key").columns
    )
    return keyed_df.join(
        results.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def join_results_salted(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Like ``join_results``, but salted to handle skew. The key is a ``document_key``, optionally with extra fields.

    Hot keys are detected by counting only the ids. Their rows are salted by partition id, which is stable on retry.
    """
    key = document_key() if key is None else key
    doc_cols = docs.drop(*results.drop("key").columns).columns
    aliases = [f"carried_{i}" for i in range(len(doc_cols))]
    df = docs.select(
        key.alias("key"),
        *(
            col(quote_identifier(name)).alias(alias)
            for name, alias in zip(doc_cols, aliases)
        ),
    )
    df, results = (side.withColumn("_doc", col("key.doc")) for side in (df, results))
    hot_keys = HotKeys(df, ["_doc"], spread_by=["_task"])
    df = hot_keys.spread(df.withColumn("_task", spark_partition_id()))
    result_cols = results.drop("key", "_doc").columns
    return (
        df.join(hot_keys.replicate(results), ["key", SALT_COLUMN], "left")
        .select(*aliases, *result_cols)
        .toDF(*doc_cols, *result_cols)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices with a total size of about ``limit``. Items are never split."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return [value or b"" for value in texts.cast(pa.large_binary()).to_pylist()]


def split_words_with_end_marker(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by an empty string as the end marker."""
    padded = pc.binary_join_element_wise(
        texts.fill_null(""), pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def slice_batch(
    batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into zero-copy slices with about ``limit`` bytes of ``column`` each, to bound task memory use."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
    return (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def add_columns_in_batches(
    docs: DataFrame,
    schema: str,
    compute: Callable[
        [Iterator[pa.RecordBatch]], Iterable[tuple[pa.RecordBatch, Sequence]]
    ],
) -> DataFrame:
    """Add the columns in ``schema`` using ``mapInArrow``. ``compute`` yields each batch of rows with its new columns."""
    added_schema = StructType.fromDDL(schema)
    # ``mapInArrow`` does not support column names that need quoting.
    sanitized_df = docs.toDF(
        *(
            name if name.isidentifier() else f"_{name.encode().hex()}"
            for name in docs.columns
        )
    )
    passthrough_schema = sanitized_df.drop(*added_schema.names).schema
    arrow_types = to_arrow_schema(added_schema).types
    names = [*passthrough_schema.names, *added_schema.names]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, columns in compute(batches):
            new_arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(columns, arrow_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_schema.names).columns, *new_arrays], names
            )

    result_df = sanitized_df.mapInArrow(
        append_columns, StructType([*passthrough_schema, *added_schema])
    )
    return result_df.toDF(*docs.drop(*added_schema.names).columns, *added_schema.names)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return only the columns of ``docs``, protecting passthrough columns from name collisions."""
    passthrough_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    aliases = {name: f"carried_{i}" for i, name in enumerate(passthrough_cols)}
    result_df = operator(docs.toDF(*(aliases.get(name, name) for name in docs.columns)))
    return result_df.select(
        *(col(aliases.get(name, name)).alias(name) for name in docs.columns)
    )
