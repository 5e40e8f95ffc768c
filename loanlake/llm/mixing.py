"""Mix sources to target weights using balanced sampling.

A source whose target is 1.4 times its size contributes every document once, and a second time with probability 0.4.
Independent draws would miss the target due to sampling variance. The cube method (Deville and Tillé, "Efficient
Balanced Sampling", 2004) instead moves the inclusion probabilities to 0 or 1 along directions that preserve the
expected word and document counts.

This *flight phase* runs on small blocks of a source and leaves at most two undecided documents per block. These are
pooled and the phase is repeated, with one held-out block joining the final round. That round decides the largest
documents first, while smaller ones can still compensate, so the *landing phase* only has to round the smallest few.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from loanlake.llm.documents import WORD_PATTERN, join_results_salted, document_key, text
from loanlake.operators.columns import union_all
from loanlake.operators.ranking import with_running_totals
from loanlake.operators.skew import salted_join
from loanlake.workspace import ScratchSpace, materialize, scratch_tables

BLOCK_SIZE = 1000
# A document is oversized if it exceeds this fraction of a block's words and is among the largest in its source.
OVERSIZED_THRESHOLD = 0.1
PROJECTIONS = 4
LANDING_SIZE = 12
# In the landing phase, missing the target by this fraction costs the same as being off by one document.
TOLERANCE = 0.001
# A probability this close to 0 or 1 is treated as decided.
EPSILON = 1e-9


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = docs.select(
        _stratum().alias("stratum"), "source", lit(1).alias("sources")
    ).distinct()
    weight = array(*(lit(float(value)) for value in cycle))[
        (col("sources_before") % len(cycle)).cast("int")
    ]
    with scratch_tables(docs.sparkSession, "sources") as scratch:
        ranked_sources = with_running_totals(
            sources, [], "stratum", ["sources"], scratch
        )
        return materialize(
            ranked_sources.select("source", weight.alias("weight")), "source-weights"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    The budget, ``share`` times the total word count, is split across sources by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. The
    sampled word count is typically within 0.1% of the target, document sizes permitting, and is deterministic given
    the rows and ``seed``. If the other documents cannot compensate for including or excluding a document, the outcome
    closer to the target is chosen.

    Null is treated as a regular source. Sources with no positive weight or no words are not sampled. Null text has
    size 0. Rows with the same id, text and source are all counted and get the same ``copies``. Other columns are
    preserved unless named like an output column.
    """
    if share < 0 or max_epochs < 1 or block_size < 8:
        raise ValueError(
            "share must not be negative, max_epochs at least 1 and block_size at least 8"
        )
    key = document_key().withField("stratum", _stratum())
    word_count = regexp_count(text(), lit(WORD_PATTERN)).cast("long")
    with scratch_tables(docs.sparkSession, "mix") as scratch:
        units = scratch.store(
            docs.groupBy(key.alias("key"), word_count.alias("size")).agg(
                count("*").alias("rows")
            )
        )
        units = units.withColumn("stratum", col("key.stratum"))
        targets = scratch.store(
            _targets(units, weights, share, max_epochs, block_size, scratch)
        )
        epochs = least(
            coalesce(try_divide("target", "source_size"), lit(0.0)),
            lit(float(max_epochs)),
        )
        candidates = salted_join(units, targets, ["stratum"], spread_by=["key"]).select(
            "key",
            "stratum",
            "size",
            "rows",
            "source_size",
            "target",
            floor(epochs).alias("whole"),
            (epochs - floor(epochs)).alias("chance"),
            xxhash64("key", lit(seed)).alias("draw"),
            "blocks",
        )
        candidates = scratch.store(candidates)

        # Oversized documents are too large to balance within a block, so use the whole source (at most block_size each).
        size_limit = col("source_size") * greatest(
            OVERSIZED_THRESHOLD / col("blocks"), lit(1 / block_size)
        )
        is_oversized = col("size") * col("rows") > size_limit
        oversized = candidates.filter(is_oversized).withColumn("rest", col("chance"))
        oversized = scratch.store(
            oversized.groupBy("stratum").applyInArrow(
                _sample_oversized, oversized.schema
            )
        )
        adjusted_probs = oversized.groupBy("stratum").agg(first("rest").alias("rest"))
        candidates = salted_join(
            candidates.filter(~is_oversized),
            adjusted_probs,
            ["stratum"],
            "left",
            spread_by=["draw"],
        )
        candidates = candidates.withColumn("chance", coalesce("rest", "chance")).drop(
            "rest"
        )

        decided_dfs, max_blocks = [oversized], targets.agg(F.max("blocks")).first()[
            0
        ] or 1
        while True:
            by_block = candidates.groupBy(
                "stratum", pmod("draw", "blocks").alias("block")
            )
            flight_results = scratch.store(
                by_block.applyInArrow(_run_block_flight_phase, candidates.schema)
            )
            is_undecided = col("chance").between(EPSILON, 1 - EPSILON)
            decided_dfs.append(flight_results.filter(~is_undecided))
            if max_blocks == 1:
                break
            max_blocks = math.ceil(2 * max_blocks / block_size)
            candidates = flight_results.filter(is_undecided).withColumn(
                "blocks", ceil(2 * col("blocks") / block_size)
            )
            candidates = candidates.withColumn("draw", xxhash64("draw"))

        copies = (col("whole") + F.round("chance")).cast("int").alias("copies")
        plan = materialize(
            union_all(decided_dfs).select(
                "key", "size", "source_size", "target", copies
            ),
            "mix",
        )
    return join_results_salted(docs, plan, key)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, repeated as many times as ``plan_mix`` specifies."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    planned = plan_mix(packed, weights, share, max_epochs, seed)
    return planned.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def _stratum() -> Column:
    """Return a non-null key for the source that sorts null sources last."""
    source = col("source").cast("string")
    return struct(
        source.isNull().alias("missing"), coalesce(source, lit("")).alias("name")
    )


def _targets(
    units: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each source's size, target and number of blocks.

    Targets are allocated by water-filling: weight times a common level, up to the source's cap. Sources saturate in
    order of cap / weight. Assuming that only a prefix of them is saturated never overestimates the level and is exact
    for one prefix, so the level is the maximum over all prefixes.
    """
    sizes = units.groupBy("stratum").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(count("*") / block_size).alias("blocks"),
    )
    source_weights = weights.groupBy(_stratum().alias("stratum")).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    sources = sizes.join(source_weights, "stratum", "left").withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    sources = sources.withColumn(
        "cap", when(col("weight") > 0, col("cap")).otherwise(0.0)
    )
    saturation_order = struct(try_divide("cap", "weight").alias("full_at"), "stratum")
    sources = sources.withColumn("turn", saturation_order)
    sources = with_running_totals(
        sources, [], "turn", ["source_size", "cap", "weight"], scratch
    )
    remaining_budget = share * col("source_size_total") - col("cap_before")
    level = sources.agg(
        F.max(try_divide(remaining_budget, col("weight_total") - col("weight_before")))
    ).first()[0]
    target = least("cap", col("weight") * (level or 0.0))
    return sources.select("stratum", "source_size", "blocks", target.alias("target"))


def _prepare_flight_phase(
    block: pa.Table,
) -> tuple[pa.Table, np.ndarray, np.random.Generator]:
    """Return the block and its word counts, sorted largest first, and an RNG seeded from the block's contents."""
    word_counts = block["size"].to_numpy() * block["rows"].to_numpy().astype(float)
    order = np.lexsort((block["draw"].to_numpy(), -word_counts))
    seed = [block["draw"][order[0]].as_py() % 2**64, block["blocks"][0].as_py()]
    return block.take(order), word_counts[order], np.random.default_rng(seed)


def _replace_column(block: pa.Table, name: str, values: Sequence[float]) -> pa.Table:
    return block.set_column(
        block.schema.get_field_index(name), name, pa.array(values, pa.float64())
    )


def _sample_oversized(block: pa.Table) -> pa.Table:
    """Sample oversized documents, adjusting the others' shared probability (``rest``) to balance word count only."""
    block, word_counts, rng = _prepare_flight_phase(block)
    prob = block["chance"][0].as_py()
    remaining_words = block["source_size"][0].as_py()
    selected = []
    for size in word_counts.tolist():
        remaining_words -= size
        target_words = prob * (size + remaining_words)
        excess = max(size - target_words, 0)
        shortfall = max(target_words - remaining_words, 0)
        selected.append(
            float(rng.random() < prob if excess == shortfall else excess < shortfall)
        )
        prob = min(
            max((target_words - selected[-1] * size) / max(remaining_words, 1), 0.0),
            1.0,
        )
    return _replace_column(
        _replace_column(block, "chance", selected), "rest", [prob] * len(selected)
    )


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block, word_counts, rng = _prepare_flight_phase(block)
    probs = block["chance"].to_numpy()
    row_counts = block["rows"].to_numpy() * 1.0
    num_blocks = block["blocks"][0].as_py()
    if num_blocks == 1:
        probs = run_ordered_cube_sampling(
            probs,
            word_counts,
            row_counts,
            max(TOLERANCE * block["target"][0].as_py(), 1),
            rng,
        )
    elif block["draw"][0].as_py() % num_blocks:
        probs = run_flight_phase(probs, word_counts, row_counts, rng)
    return _replace_column(block, "chance", probs)


def run_flight_phase(
    probs: np.ndarray,
    word_counts: np.ndarray,
    row_counts: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Move all but at most two ``probs`` to 0 or 1, preserving their expectations and the word and row totals.

    Any three undecided units have a direction orthogonal to both constraints. Taking the largest feasible step along
    it, forward or backward, decides at least one of them.
    """
    probs, word_counts, row_counts, undecided = (
        probs.tolist(),
        word_counts.tolist(),
        row_counts.tolist(),
        [],
    )
    for unit, draw in enumerate(rng.random(len(probs)).tolist()):
        if _is_undecided(probs[unit]):
            undecided.append(unit)
        if len(undecided) < 3:
            continue
        direction = _null_direction(
            [word_counts[i] for i in undecided], [row_counts[i] for i in undecided]
        )
        active = [
            (probs[i], component)
            for i, component in zip(undecided, direction)
            if component
        ]
        max_forward = min(
            (1 - prob if component > 0 else prob) / abs(component)
            for prob, component in active
        )
        max_backward = min(
            (prob if component > 0 else 1 - prob) / abs(component)
            for prob, component in active
        )
        step = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, component in zip(undecided, direction):
            probs[i] += step * component
        undecided = [i for i in undecided if _is_undecided(probs[i])]
    return np.array(probs)


def run_ordered_cube_sampling(
    probs: np.ndarray,
    word_counts: np.ndarray,
    row_counts: np.ndarray,
    words_per_row: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run a flight phase that decides units in input order, then a landing phase on the last few.

    Each direction is one unit's axis projected onto the null space of the constraints, which spreads the adjustment
    over all later units. Probabilities are clipped to [0, 1] and the residual is projected again. If both constraints
    cannot be met, the word count takes priority. The landing phase enumerates all roundings and picks the one closest
    to both totals, scaling word errors by ``words_per_row``.
    """
    probs, undecided = probs.copy(), np.flatnonzero(
        [_is_undecided(prob) for prob in probs]
    )
    constraints = np.stack([word_counts, row_counts])
    targets = constraints @ probs
    for position, unit in enumerate(undecided[:-LANDING_SIZE].tolist(), start=1):
        remaining = undecided[position:]
        draw = rng.random()
        outcomes = []
        for is_selected in (draw < probs[unit], draw >= probs[unit]):
            candidate = probs.copy()
            candidate[unit] = is_selected
            outcomes.append(
                (
                    _rebalance_probabilities(
                        candidate, remaining, constraints, targets
                    ),
                    len(outcomes),
                    candidate,
                )
            )
            if not any(outcomes[0][0]):
                break
        probs = min(outcomes)[2]

    landing_units = undecided[-LANDING_SIZE:]
    roundings = (
        rng.permutation(2 ** len(landing_units))[:, None]
        >> np.arange(len(landing_units))
        & 1
    )
    errors = (
        (roundings - probs[landing_units]) @ constraints[:, landing_units].T
        + constraints @ probs
        - targets
    )
    probs[landing_units] = roundings[
        np.hypot(errors[:, 0] / words_per_row, errors[:, 1]).argmin()
    ]
    return probs


def _rebalance_probabilities(
    probs: np.ndarray,
    remaining: np.ndarray,
    constraints: np.ndarray,
    targets: np.ndarray,
) -> tuple[int, int]:
    """Adjust ``probs[remaining]`` in place toward ``targets``; return the absolute word and row residuals as ints."""
    submatrix = constraints[:, remaining]
    residuals = targets - constraints @ probs
    for _ in range(PROJECTIONS):
        weighted = submatrix * (probs[remaining] * (1 - probs[remaining]) + EPSILON)
        probs[remaining] = np.clip(
            probs[remaining]
            + np.linalg.lstsq(weighted @ submatrix.T, residuals)[0] @ weighted,
            0,
            1,
        )
        if abs(residuals := targets - constraints @ probs).max() < 1e-6:
            return 0, 0
    slack = 1 - probs[remaining] if residuals[0] > 0 else -probs[remaining]
    if slack @ submatrix[0]:
        probs[remaining] += slack * min(residuals[0] / (slack @ submatrix[0]), 1)
    return tuple(map(int, abs(targets - constraints @ probs)))


def _null_direction(a: list[float], b: list[float]) -> tuple[float, float, float]:
    """Return the constraints' cross product or, if they are parallel, a two-unit direction preserving the row total."""
    cross = (
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    )
    return cross if any(cross) else (b[1], -b[0], 0.0)


def _is_undecided(prob: float) -> bool:
    return EPSILON <= prob <= 1 - EPSILON
