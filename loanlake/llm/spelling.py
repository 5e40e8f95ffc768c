"""Group spelling variants by composing the vocabulary's acceptor with a one-edit transducer and with itself.

The vocabulary is too large for one automaton, so the composition is partitioned by initial state. Two words at edit
distance 1 (neighbours) share the prefix before the edit and the suffix after it. A *partition* holds the words that
match outside one window of positions, and its initial state is the state reached on that shared text. Every word starts
with two windows, one per half. If a common prefix or suffix makes a partition too large, its window is bisected again.

Each task minimises the acceptor for a bucket of partitions and enumerates its pairs, each pair in exactly one
partition. Tasks emit only a neighbour count and the best neighbour per word, so the pairs are never shuffled.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    substring,
    translate,
    when,
    xxhash64,
    zip_with,
)

from loanlake.llm.acceptor import Acceptor, find_one_edit_pairs
from loanlake.llm.arrays import compute_num_buckets, run_start_mask
from loanlake.llm.documents import (
    join_results_salted,
    document_key,
    let,
    text,
    unique_column_name,
)
from loanlake.operators.columns import union_all
from loanlake.operators.skew import salted_join
from loanlake.workspace import ScratchSpace, materialize, scratch_tables

LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
FREQUENCY_RATIO = 10
# Approximate total word length per automaton. Controls task size and does not affect results.
BUCKET_LETTERS = 400_000

_PARTITION_COLUMNS = ["length", "low", "high", "outside"]


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lower-cased.

    Null or empty texts produce no rows, duplicate rows are counted separately, and other columns are ignored.
    """
    tokens = regexp_extract_all(text(), lit(f"{LETTER}{{{min_length},}}+"), 0)
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", _ascii_lower(col("word"))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    ratio: int = FREQUENCY_RATIO,
    bucket_letters: int = BUCKET_LETTERS,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` counts the other such words that differ by one inserted, deleted or substituted code point. The most
    frequent of them, with ties broken by code point order, is the word's ``form`` if its count ``form_n`` is at least
    ``ratio`` times ``n``; otherwise both are null. ``root`` is the canonical spelling at the end of the chain of
    forms, which may be the word itself.

    Null words, words containing NUL and all other columns are ignored. Empty input produces no rows.
    """
    if min_length < 1 or min_count < 1 or ratio < 2:
        raise ValueError(
            "min_length and min_count must be at least 1, and ratio at least 2"
        )
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    with scratch_tables(occurrences.sparkSession, "spelling") as scratch:
        words = scratch.store(word_counts.filter(col("n") >= min_count))
        words = words.filter(
            (length("word") >= min_length) & ~col("word").contains("\0")
        )
        members = _assign_partitions(words, min_length, bucket_letters, scratch)
        total_letters = members.agg(F.sum(length("word"))).first()[0] or 0
        num_buckets = compute_num_buckets(
            occurrences.sparkSession, total_letters, bucket_letters
        )

        suffix_length = col("length") - col("high")
        infixes = members.select(
            concat_ws(":", *_PARTITION_COLUMNS).alias("partition"),
            substring(
                "word", col("low") + 1, length("word") - col("low") - suffix_length
            ).alias("middle"),
            (length("word") == col("length")).alias("is_short"),
            (suffix_length == 0).alias("may_append"),
            "word",
            "n",
        )
        by_bucket = infixes.groupBy(
            pmod(xxhash64("partition"), lit(num_buckets)).alias("bucket")
        )
        matches = by_bucket.applyInArrow(
            _find_neighbours, "word string, n_near long, form string, form_n long"
        )
        best_neighbour = F.min(struct((-col("form_n")).alias("rank"), "form", "form_n"))
        neighbour_stats = matches.groupBy("word").agg(
            F.sum("n_near").alias("n_near"), best_neighbour.alias("best")
        )

        form = when(col("best.form_n") >= ratio * col("n"), col("best"))
        with_forms = words.join(neighbour_stats, "word", "left").withColumns(
            {"form": form["form"], "form_n": form["form_n"]}
        )
        with_roots = _propagate_roots(
            scratch.store(with_forms.drop("best").fillna({"n_near": 0})),
            min_count,
            ratio,
        )
        return materialize(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n"),
            "spelling-variants",
        )


def normalize_spelling(
    docs: DataFrame, variants: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Replace each word in ``text`` with its root from ``variants`` and count the replacements in ``n_respelled``.

    ``variants`` has one row per word, as returned by ``group_variants``. Replacements preserve all-caps and an initial
    capital (A-Z only). The rest of the text is unchanged, and null texts stay null.

    No rows are dropped, and duplicate rows get the same result. Other columns are preserved, except that an existing
    ``n_respelled`` is overwritten.
    """
    token_array = regexp_extract_all(text(), lit(f"{LETTER}++|[^{LETTER[1:]}++"), 0)
    tokens_df = docs.select(
        document_key().alias("key"), posexplode(token_array).alias("place", "run")
    )
    tokens_df = tokens_df.filter(length("run") >= min_length)
    tokens_df = tokens_df.withColumns(
        {"word": _ascii_lower(col("run")), "task": spark_partition_id()}
    )
    matches = salted_join(
        tokens_df,
        variants.filter("root != word").select("word", "root"),
        ["word"],
        spread_by=["task"],
    )

    edits_col = unique_column_name("edits", docs)
    edit = struct("place", _match_case(col("run"), col("root")).alias("root"))
    with_edits = join_results_salted(
        docs, matches.groupBy("key").agg(sort_array(collect_set(edit)).alias(edits_col))
    )
    edits = col(edits_col)

    def apply_edits(tokens: Column) -> Column:
        prev_positions = array_prepend(edits["place"], -1)
        next_positions = array_append(edits["place"], size(tokens))
        unchanged = zip_with(
            prev_positions,
            next_positions,
            lambda low, high: F.slice(tokens, low + 2, high - low - 1),
        )
        return array_join(
            zip_with(
                unchanged,
                edits["root"],
                lambda segment, root: concat_ws("", segment, root),
            ),
            "",
        )

    normalized_text = when(edits.isNull(), col("text")).otherwise(
        let(token_array, apply_edits)
    )
    edit_count = coalesce(array_size(edits), lit(0)).cast("long")
    return with_edits.withColumns(
        {"text": normalized_text, "n_respelled": edit_count}
    ).drop(edits_col)


def _ascii_lower(token: Column) -> Column:
    """Lower-case A-Z. Most words are already lower case, and checking that is much faster than ``translate``."""
    return when(lower(token) == token, token).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )


def _match_case(original: Column, word: Column) -> Column:
    uppercased = translate(word, ascii_lowercase, ascii_uppercase)
    capitalised = concat(F.left(uppercased, lit(1)), substr(word, lit(2)))
    is_all_caps = original.rlike("[A-Z]") & ~original.rlike("[a-z]")
    return (
        when(is_all_caps, uppercased)
        .when(original.rlike("^[A-Z]"), capitalised)
        .otherwise(word)
    )


def _assign_partitions(
    words: DataFrame, min_length: int, max_letters: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each word to its partitions, bisecting those that exceed ``max_letters``.

    The partition key is the ``length`` of a pair's shorter word, the window bounds and the text ``outside`` the window.
    """
    lengths = explode(array(length("word"), length("word") - 1)).alias("length")
    to_split = words.select("word", "n", lengths).filter(col("length") >= min_length)
    to_split = to_split.withColumns({"low": lit(0), "high": col("length")})
    assigned = []
    while True:
        members = _bisect_partitions(to_split)
        # Single-position windows are not split further; their word count is bounded by the alphabet size.
        sizes = (
            members.filter("high - low > 1")
            .groupBy("digest")
            .agg(F.sum(length("word")).alias("letters"))
        )
        oversized = scratch.store(sizes.filter(col("letters") > max_letters))
        if oversized.isEmpty():
            return union_all([*assigned, members])
        members = scratch.store(
            salted_join(members, oversized, ["digest"], "left", spread_by=["word"])
        )
        assigned.append(members.filter("letters IS NULL").drop("letters"))
        to_split = members.filter("letters IS NOT NULL")


def _bisect_partitions(members: DataFrame) -> DataFrame:
    def make_window(low: Column, high: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"))

    midpoint = expr("int((low + high) div 2)")
    halves = inline(
        array(make_window(col("low"), midpoint), make_window(midpoint, col("high")))
    )
    affixes = concat(
        F.left("word", col("low")), F.right("word", col("length") - col("high"))
    )
    members = (
        members.select("word", "n", "length", halves)
        .filter("low < high")
        .withColumn("outside", affixes)
    )
    return members.withColumn("digest", xxhash64(*_PARTITION_COLUMNS))


def _find_neighbours(bucket: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour per word and partition, omitting words with none."""
    bucket = bucket.sort_by(
        [("partition", "ascending"), ("middle", "ascending")]
    ).combine_chunks()
    partition_ids = bucket["partition"].chunk(0).dictionary_encode().indices.to_numpy()
    acceptor = Acceptor(bucket["middle"].to_numpy(), run_start_mask(partition_ids))

    frequency_order = pc.sort_indices(
        bucket, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = frequency_order.argsort()
    is_short = bucket["is_short"].to_numpy()
    neighbour_counts = np.zeros(len(bucket), np.int64)
    best_ranks = np.full(len(bucket), len(bucket))
    for left, right in find_one_edit_pairs(acceptor, bucket["may_append"].to_numpy()):
        # Skip pairs of two longer words; they are counted in the partitions for the next length.
        left, right = left[is_short[left]], right[is_short[left]]
        for word_indices, neighbour_indices in ((left, right), (right, left)):
            np.add.at(neighbour_counts, word_indices, 1)
            np.minimum.at(best_ranks, word_indices, ranks[neighbour_indices])

    matched = np.flatnonzero(neighbour_counts)
    forms = bucket.select(["word", "n"]).take(frequency_order[best_ranks[matched]])
    return pa.table(
        [bucket["word"].take(matched), neighbour_counts[matched], *forms.columns],
        ["word", "n_near", "form", "form_n"],
    )


def _propagate_roots(words: DataFrame, min_count: int, ratio: int) -> DataFrame:
    """Propagate roots from the most to the least frequent words, one frequency tier at a time.

    Each form is at least ``ratio`` times as frequent as its word. The join key is the form, which limits skew: only
    its neighbours can share a form, whereas any number of words can share a root.
    """
    max_count = words.filter("form IS NOT NULL").agg(F.max("n")).first()[0] or min_count
    with_roots = words.withColumn("root", coalesce("form", "word"))
    for tier in range(math.ceil(math.log(max_count / min_count, ratio)), 0, -1):
        parents = with_roots.filter(
            col("form").isNotNull() & (col("n") >= min_count * ratio**tier)
        )
        children = words.filter(col("n") >= min_count * ratio ** (tier - 1))
        joined = children.join(
            parents.select(col("word").alias("form"), "root"), "form", "left"
        )
        with_roots = joined.withColumn("root", coalesce("root", "form", "word"))
    return with_roots
