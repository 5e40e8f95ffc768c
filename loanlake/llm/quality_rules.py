"""Quality rules whose cutoffs are chosen with a guarantee on false rejections. Built-in functions only.

Each rule rejects a document whose statistic is above a cutoff from a fixed grid. Labelled documents, on which nothing
was fitted, test for each stratum which cutoffs reject few enough good documents (Angelopoulos et al., "Learn then
Test", 2021). The tests are exact binomial ones, with a Bonferroni correction over strata and rules. Along one rule's
grid they run in a fixed sequence, from lenient to strict, which needs no correction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    count_if,
    create_map,
    desc,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loanlake.llm.documents import (
    WORD_PATTERN,
    join_results,
    let,
    text,
    unique_column_name,
    words,
)
from loanlake.workspace import materialize

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """Rejects a document in which one of the ``COUNTS``, divided by another, is above a cutoff."""

    count: str
    per: str
    cutoffs: Sequence[float]

    def value(self) -> Column:
        return col(self.count) / greatest(self.per, lit(1))


_RATIO_CUTOFFS = (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)
RULES = {
    "symbols": Rule("n_symbols", "word_chars", _RATIO_CUTOFFS),
    "capitals": Rule("n_capitals", "word_chars", _RATIO_CUTOFFS),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", _RATIO_CUTOFFS),
    "repeated_words": Rule("n_repeat_words", "n_words", _RATIO_CUTOFFS),
    "word_length": Rule(
        "word_chars", "n_words", (30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0, 6.0)
    ),
}


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` of each whole text, and ``base_failed``: it has too few words or repeats too many.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines that have a word, and ``n_dup_lines`` those
    of them that equal an earlier line. ``n_repeat_words`` counts the words in five-word windows that occur more than
    once. A null text has nothing of anything. Other columns are carried along unless they have one of these names.
    """
    lines = F.filter(split(text(), "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count(tokens: Column, worded_lines: Column) -> Column:
        values = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text(), lit(SYMBOLS)),
            regexp_count(text(), lit(r"\p{Lu}")),
            size(worded_lines),
            size(worded_lines) - size(array_distinct(worded_lines)),
            _count_repeated_words(tokens),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    # A generator is evaluated once per row, however many later projections and filters use its fields.
    slot = unique_column_name("counts", docs)
    counts = let(
        words(),
        lambda tokens: let(lines, lambda worded_lines: count(tokens, worded_lines)),
    )
    counted = docs.select("*", explode(array(counts)).alias(slot))
    counted = counted.withColumns(
        {name: col(slot)[name] for name in COUNT_COLUMNS}
    ).drop(slot)
    repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counted.withColumn("base_failed", (col("n_words") < MIN_WORDS) | repetitive)


def _count_repeated_words(tokens: Column) -> Column:
    """Equal windows hash alike, so only a text with a repeated hash needs its windows sorted and compared."""
    starts = sequence(lit(0), size(tokens) - WINDOW_WORDS)

    def window(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(WINDOW_WORDS)]

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return (entry["words"] == get(ordered, at - 1)["words"]) | (
                entry["words"] == get(ordered, at + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        new_words = transform(
            found,
            lambda start, at: least(start - get(found, at - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new_words, lit(0), lambda total, more: total + more)

    distinct = size(
        array_distinct(transform(starts, lambda start: xxhash64(*window(start))))
    )
    entries = transform(
        starts,
        lambda at: struct(
            concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    return (
        when(size(tokens) <= WINDOW_WORDS, 0)
        .when(distinct == size(tokens) - WINDOW_WORDS + 1, 0)
        .otherwise(let(let(sort_array(entries), repeated_starts), covered))
    )


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.1,
    error_chance: float = 0.05,
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Each stratum's ``cutoff`` per ``rule``, with the labelled ``goods`` and the ``goods_rejected`` behind it.

    But for a chance of ``error_chance``, all these cutoffs together reject at most ``max_false_rejection`` of the
    good documents that pass the base rules, in every stratum at once. Each rule has an equal part of that risk. Of a
    rule's certified cutoffs, the one that misjudges the fewest labelled documents wins, and the more lenient on a tie.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Null labels and ids are ignored, and a document that is
    labelled both ways is good. Null is a stratum like any other. A rule gets no row where the labels are too few to
    certify a cutoff, or where no cutoff helps.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_chance < 1):
        raise ValueError(
            "max_false_rejection and error_chance must lie between 0 and 1"
        )
    verdicts = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    values = create_map(
        *(part for name, rule in rules.items() for part in (lit(name), rule.value()))
    )
    holdout = measured.filter(~col("base_failed"))
    holdout = holdout.select(
        "doc_id", col(stratum).cast("string").alias("stratum"), values.alias("values")
    )
    grid = array(
        *(
            struct(lit(name).alias("rule"), lit(float(cutoff)).alias("cutoff"))
            for name, rule in rules.items()
            for cutoff in rule.cutoffs
        )
    )
    trials = holdout.join(verdicts, "doc_id").select(
        "stratum", "quality", "values", inline(grid)
    )
    good = col("quality") == 1
    rejected = col("values")[col("rule")] > col("cutoff")
    tests = trials.groupBy("stratum", "rule", "cutoff").agg(
        count_if(good).alias("goods"),
        count_if(good & rejected).alias("goods_rejected"),
        count_if(~good & rejected).alias("bads_rejected"),
    )
    tests = materialize(tests, "rule-tests")

    # A stricter cutoff never rejects fewer, so the tests that pass are the sequence up to the first that fails.
    level = error_chance / max(tests.select("stratum", "rule").distinct().count(), 1)
    certified = (
        binomial_cdf(
            col("goods_rejected"), col("goods"), max_false_rejection / len(rules)
        )
        <= level
    )
    gain = col("bads_rejected") - col("goods_rejected")
    best_first = Window.partitionBy("stratum", "rule").orderBy(
        gain.desc(), desc("cutoff")
    )
    chosen = tests.filter(certified & (gain > 0)).withColumn(
        "place", row_number().over(best_first)
    )
    return materialize(chosen.filter("place = 1").drop("place"), "cutoffs")


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most ``successes``. Terms are kept as logarithms, so many trials do not underflow."""

    def add_term(state: Column, k: Column) -> Column:
        ratio = log((trials - k) / (k + 1) * (chance / (1 - chance)))
        return struct(
            (state["term"] + ratio).alias("term"),
            (state["total"] + exp(state["term"])).alias("total"),
        )

    start = struct(
        (trials * log1p(lit(-chance))).alias("term"), lit(0.0).alias("total")
    )
    return aggregate(sequence(lit(0).cast("long"), successes), start, add_term)["total"]


def apply_cutoffs(
    measured: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Add ``failed_rules``, the names of the calibrated rules that reject a document, and ``kept``.

    A document is kept if it passes these and the base rules. A value equal to its cutoff passes, and a stratum
    without cutoffs has the base rules only.
    """

    def as_key(value: Column) -> Column:
        return array(value.cast("string"))

    by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    limits = cutoffs.groupBy(as_key(col("stratum")).alias("key")).agg(
        by_rule.alias("failed_rules")
    )
    rows = join_results(measured, limits, as_key(col(stratum)))
    failures = (
        when(rule.value() > col("failed_rules")[name], name)
        for name, rule in rules.items()
    )
    rows = rows.withColumn("failed_rules", array_compact(array(*failures)))
    return rows.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
