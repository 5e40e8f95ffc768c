"""Deleting later copies of repeated runs of lines, by a suffix array over line ids. Built-in functions only.

1. Lines that occur more than once get ids. A unique line ends every repeat, so it just cuts its text into segments.
2. Prefix doubling ranks the segments' suffixes by their first 1, 2, 4, ... lines (Manber and Myers, 1993).
3. Suffixes of equal rank are one entry of the suffix array, and neighbouring entries give the LCP array.
4. The entries that share their first d lines form an LCP interval. All suffixes in it but the earliest start a copy.
5. Copies that overlap or touch are joined into maximal runs, and deleted.

Ranks come from range partitions, equal suffixes are counted first, and the joins that hand results back to them are
salted. So a very common line fills no task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from loanlake.llm.documents import (
    join_results_salted,
    document_key,
    merge_intervals,
    let,
    text,
)
from loanlake.operators.ranking import with_running_totals
from loanlake.operators.skew import salted_join
from loanlake.workspace import ScratchSpace, materialize, scratch_tables

# A run with one of these is content, however short it is.
LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
# A shorter run without any, such as a blank line or a closing brace, is layout and no copy by itself.
MIN_CHARS = 16
# The rank of what follows a segment, which sorts before every line.
END = -1


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """Delete from ``text`` every run of at least ``min_lines`` lines that also starts earlier, unless it is layout.

    Layout has no letter or digit and under ``min_chars`` characters. It goes only as part of a longer repeated run.
    Lines end at ``\\n``, which counts as a character, and are compared by 128 bits of their SHA-256. Earlier means in
    a document with a smaller id, null last, or higher up in the same one. So a line's first occurrence always stays.
    Adds ``removed_runs``, the deleted lines as ``(start, end)`` from 0 and without ``end``, and ``n_removed_lines``.

    No row is dropped, though its text may end up empty; a null text stays null. Rows that agree in id and text are
    one document, not copies of each other. Other columns are carried along unless they have one of the two names.
    """
    runs = coalesce("removed_runs", array().cast("array<struct<start: int, end: int>>"))
    rows = join_results_salted(
        docs, repeated_runs(docs, min_chars, min_lines)
    ).withColumn("removed_runs", runs)
    runs = col("removed_runs")

    def between_runs(lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    shortened = array_join(let(split("text", "\n"), between_runs), "\n")
    removed = aggregate(
        runs, lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"]
    )
    return rows.withColumns(
        {
            "text": when(size(runs) > 0, shortened).otherwise(col("text")),
            "n_removed_lines": removed,
        }
    )


def repeated_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = 1
) -> DataFrame:
    """The ``key`` and the ``removed_runs`` of every document that holds a later copy."""
    if min_chars < 1 or min_lines < 1:
        raise ValueError("min_chars and min_lines must be positive")
    with scratch_tables(docs.sparkSession, "line-suffixes") as scratch:
        suffixes = _build_repeated_line_suffixes(docs, scratch)
        # A run with as many lines as both minima always counts, so a longer repeat is a chain of such runs.
        longest = (
            suffixes.groupBy("key", "segment").count().agg(F.max("count")).first()[0]
            or 1
        )
        depth, stored = 1, [suffixes]
        while depth < min(max(min_chars, min_lines), longest):
            paired = scratch.store(
                suffixes.withColumn(
                    "next", lead("rank", depth, END).over(_segment_window())
                )
            )
            scratch.release(*stored)
            ranks = _assign_ranks(
                paired.select("rank", "next").distinct(), ["rank", "next"], scratch
            )
            suffixes = salted_join(
                paired, ranks, ["rank", "next"], spread_by=["key", "line"]
            )
            suffixes = suffixes.drop("rank", "next").withColumnRenamed(
                "new_rank", "rank"
            )
            depth, stored = 2 * depth, [paired, ranks]

        ahead = _segment_window().rowsBetween(Window.currentRow, depth - 1)
        # One line of content makes a run count as a copy; lines of layout have to add up.
        weight = when(col("is_content"), min_chars).otherwise(col("chars"))
        suffixes = suffixes.select(
            "rank",
            struct("key", "line").alias("place"),
            collect_list("line_id").over(ahead).alias("prefix"),
            collect_list(weight).over(ahead).alias("weights"),
        )
        suffixes = scratch.store(suffixes)
        scratch.release(*stored)
        entries = _find_longest_previous_match(
            _build_suffix_array_with_lcp(suffixes, scratch), depth, scratch
        )

        is_first = col("place") == col("first")
        copied = when(is_first, coalesce("shared", lit(0))).otherwise(size("prefix"))
        copies = salted_join(
            suffixes, entries, ["rank"], spread_by=["place"]
        ).withColumn("copied", copied)
        total = aggregate(
            F.slice("weights", 1, col("copied")),
            lit(0).cast("long"),
            lambda a, b: a + b,
        )
        run = struct(
            col("place.line").alias("start"),
            (col("place.line") + col("copied")).alias("end"),
        )
        copies = copies.filter((total >= min_chars) & (col("copied") >= min_lines))
        found = copies.groupBy("place.key").agg(collect_list(run).alias("runs"))
        runs = let(sort_array("runs"), merge_intervals)
        return materialize(found.select("key", runs.alias("removed_runs")), "line-runs")


def _segment_window() -> Window:
    return Window.partitionBy("key", "segment").orderBy("line")


def _assign_ranks(
    distinct: DataFrame, order: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Add a ``new_rank`` that grows with ``order``. It has gaps between partitions, and is stored to fix it."""
    in_order = distinct.repartitionByRange(*order).sortWithinPartitions(*order)
    return scratch.store(in_order.withColumn("new_rank", monotonically_increasing_id()))


def _build_repeated_line_suffixes(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """One suffix per occurrence of a repeated line, ranked by that line."""
    lines = docs.select(
        document_key().alias("key"),
        posexplode(split(text(), "\n")).alias("line", "content"),
    )
    digest = unhex(substring(sha2("content", 256), 1, 32))
    traits = {
        "digest": digest,
        "chars": length("content") + 1,
        "is_content": col("content").rlike(LETTER_OR_DIGIT),
    }
    lines = scratch.store(lines.withColumns(traits).drop("content"))
    ids = _assign_ranks(
        lines.groupBy("digest").count().filter("count > 1").select("digest"),
        ["digest"],
        scratch,
    )
    found = salted_join(lines, ids, ["digest"], spread_by=["key", "line"])
    found = found.select(
        "key", "line", "chars", "is_content", col("new_rank").alias("line_id")
    )
    segment = col("line") - row_number().over(Window.partitionBy("key").orderBy("line"))
    suffixes = scratch.store(
        found.distinct().withColumns({"segment": segment, "rank": col("line_id")})
    )
    scratch.release(lines, ids)
    return suffixes


def _build_suffix_array_with_lcp(
    suffixes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """The suffix array: per rank, its ``first`` place and the ``lcp``, in lines, with the entry before it."""
    entries = suffixes.groupBy("rank").agg(
        F.min("place").alias("first"), first("prefix").alias("prefix")
    )
    entries = with_running_totals(
        entries.withColumn("entries", lit(1)), [], "rank", ["entries"], scratch
    )
    before = entries.select(
        (col("entries_before") + 1).alias("entries_before"),
        col("prefix").alias("before"),
    )
    agree = zip_with("prefix", "before", lambda a, b: a.eqNullSafe(b))
    lcp = coalesce(array_position(agree, False) - 1, lit(0))
    neighbours = entries.join(before, "entries_before", "left")
    return neighbours.select(
        "rank", "first", size("prefix").alias("lines"), lcp.alias("lcp")
    )


def _find_longest_previous_match(
    entries: DataFrame, depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Per entry, the most lines that it has ``shared`` with an entry whose first place is earlier; null if none.

    An interval of depth d begins wherever the LCP falls below d, so a running count of these places numbers them.
    """
    begins = {f"begins_{d}": (col("lcp") < d).cast("int") for d in range(1, depth + 1)}
    entries = with_running_totals(
        entries.withColumns(begins), [], "rank", list(begins), scratch
    )
    numbers = F.slice(
        array(*(col(f"{name}_before") + col(name) for name in begins)), 1, col("lines")
    )
    members = entries.select(
        "rank", "first", posexplode(numbers).alias("level", "interval")
    )
    earliest = members.groupBy("level", "interval").agg(
        F.min("first").alias("earliest")
    )
    shared = F.max(when(col("earliest") < col("first"), col("level") + 1)).alias(
        "shared"
    )
    members = salted_join(members, earliest, ["level", "interval"], spread_by=["rank"])
    return members.groupBy("rank", "first").agg(shared)
