"""Score texts with a hierarchical Pitman-Yor bigram language model trained on the whole corpus (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow it,
and each distinct bigram is a dish. Every table sends one customer to a shared parent, the unigram restaurant, which has
a uniform base distribution. Gibbs sweeps resample the seating, and a token's probability is the mean of its predictive
probabilities over the retained samples.

Nothing is pruned. Bigrams are hash-partitioned into buckets, so frequent contexts and words do not cause skew. Each
sweep aggregates the bigram table counts by word, resamples the parent's seating, and draws each word's unnormalized
parent probability (``mass``) and each context's auxiliary new-table weight (``appetite``). The bigrams are
conditionally independent given these, so resampling them in parallel is an exact Gibbs step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from loanlake.llm import arrays, seating
from loanlake.llm.arrays import (
    group_by_bucket,
    flat,
    map_groups,
    map_rows,
    single_row_table,
    build_aligned_table,
)
from loanlake.llm.documents import (
    join_results_salted,
    document_key,
    split_words_with_end_marker,
    text,
)
from loanlake.operators.columns import union_all
from loanlake.workspace import ScratchSpace, materialize, scratch_tables

DISCOUNT = 0.85
PARENT_STRENGTH = 1.0
BURN_IN = 3
SAMPLES = 3
# Additive smoothing constant for the unigram baseline.
PSEUDO_COUNT = 0.1
BLOCK_BYTES = 2**23
TOKENS_PER_PAIR_BUCKET = 1_500_000
TOKENS_PER_WORD_BUCKET = 4_000_000
# Scoring shuffles all stored data, so blocks are scored in several passes, each of which frees its shuffle files.
SCORING_PASSES = 3

# Token ids and counts are small but rarely form runs, so they need an entropy coder to compress well.
_COMPRESSION = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Data exchanged between blocks and buckets uses array columns. The columns below stay within one block or bucket, so
# they are packed as binary, which saves Spark from processing every element on each write.
_BINARY_COLUMN_DTYPES = {
    **dict.fromkeys(
        ("tokens", "slots", "block_counts", "contexts", "followers", "dishes"), "<i4"
    ),
    **dict.fromkeys(("digests", "counts", "words", "customers", "kept"), "<i8"),
    "figures": "<f4",
}
_TEXTS_DDL = (
    "doc array<long>, variant array<long>, train array<boolean>, lengths array<long>"
)
_SCORES_DDL = "doc long, variant long, n_tokens long, n_known long, base_score double, score double"
_SEATS_DDL = "kept binary, id array<long>, after array<long>, of array<long>"


@dataclass(frozen=True)
class _Model:
    """Model state shared by all tasks. ``samples`` holds the parent's customer and table counts per retained sweep."""

    seating: Broadcast
    discount: float
    seed: int
    burn_in: int
    learns_strength: bool
    blocks: int
    word_buckets: int
    pair_buckets: int
    tokens: int
    vocabulary: int
    parent_tables: float
    strength: float
    parent_mass: float = 0.0
    samples: tuple[tuple[float, float], ...] = ()


def score_documents(
    docs: DataFrame,
    train: Column | None = None,
    discount: float = DISCOUNT,
    burn_in: int = BURN_IN,
    samples: int = SAMPLES,
    seed: int = 0,
    strength: float | None = None,
) -> DataFrame:
    """Train on the rows matching ``train``, and add each text's log10 probability (``score``) and ``perplexity``.

    Tokens are words with A-Z lowercased, identified by a 128-bit hash, plus one end marker. Also adds ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``, the log10 probability under an
    additively smoothed unigram model. If the contexts' ``strength`` is not given, it is sampled during the ``burn_in``
    sweeps. The result depends on the rows and ``seed``, not on partitioning.

    A null text contains only the end marker. Rows where ``train`` is null are excluded from training, and duplicate
    rows count once per occurrence. Without training rows, every token has probability 1. Other columns pass through
    unless an added column has the same name.
    """
    if (
        not 0 < discount < 1
        or burn_in < 0
        or samples < 1
        or (strength is not None and strength <= 0)
    ):
        raise ValueError(
            "discount must lie between 0 and 1, strength be positive, and at least one sample be kept"
        )
    is_training = lit(True) if train is None else coalesce(train, lit(False))
    texts = docs.select(
        document_key().alias("key"), is_training.alias("train"), text().alias("text")
    )
    session = arrays.create_job_session(docs.sparkSession)
    for setting in _COMPRESSION.items():
        session.conf.set(*setting)
    texts = arrays.bind_to_session(texts.select("key.*", "train", "text"), session)
    with scratch_tables(docs.sparkSession, "language-model") as scratch:
        blocks, words, layout = _assign_word_ids(texts, scratch)
        num_tokens, vocab_size = map(int, _sum_totals(words, 2))
        sampler = docs.sparkSession.sparkContext.broadcast(
            seating.SeatingSampler(discount)
        )
        settings = sampler, discount, seed, burn_in, strength is None
        model = _Model(
            *settings,
            *layout,
            num_tokens,
            vocab_size,
            parent_tables=vocab_size,
            strength=strength or 1.0,
        )

        bigrams = _count_bigrams(blocks, model, scratch)
        dishes = (
            bigrams.filter("block IS NULL")
            .drop("block", "dishes")
            .withColumnRenamed("bucket", "block")
        )
        seating_df = scratch.store(
            map_rows(dishes, partial(_initialize_seating, model=model), _SEATS_DDL)
        )
        parent_samples = []
        for sweep in range(burn_in + samples):
            parent, model = _resample_parent(words, seating_df, model, sweep, scratch)
            if sweep + 1 < burn_in + samples:
                previous_df, seating_df = seating_df, scratch.store(
                    _resample_contexts(dishes, seating_df, parent, model, sweep)
                )
                scratch.release(previous_df)
            if sweep < burn_in:
                scratch.release(parent)
            else:
                parent_samples.append(parent)

        blocks_per_pass, scores = math.ceil(model.blocks / SCORING_PASSES), []
        for first_block in range(0, max(model.blocks, 1), max(blocks_per_pass, 1)):
            in_pass = col("block").isNull() | col("block").between(
                first_block, first_block + blocks_per_pass - 1
            )
            lookups = _compute_bigram_weights(
                bigrams.filter(in_pass), seating_df, model
            ), _compute_word_totals(words.filter(in_pass), parent_samples, model)
            inputs, score_fn = [blocks.filter(in_pass), *lookups], partial(
                _score_block, model=model
            )
            scores.append(
                scratch.store(
                    map_groups(
                        inputs, "block", blocks_per_pass / 2, score_fn, _SCORES_DDL
                    )
                )
            )
        scores = materialize(
            _build_document_scores(union_all(scores), model), "language-scores"
        )
    return join_results_salted(docs, arrays.bind_to_session(scores, docs.sparkSession))


def _pack_columns(**columns: np.ndarray) -> dict[str, bytes]:
    return {
        name: values.astype(_BINARY_COLUMN_DTYPES[name], copy=False).tobytes()
        for name, values in columns.items()
    }


def _unpack_columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    """Decode each binary column into one NumPy array, concatenated across rows."""
    return [
        np.frombuffer(
            b"".join(rows[name].drop_null().to_numpy()), _BINARY_COLUMN_DTYPES[name]
        )
        for name in names
    ]


def _sum_totals(rows: DataFrame, count: int) -> list[float]:
    return list(
        rows.agg(
            *(expr(f"coalesce(sum(totals[{i}]), 0D)") for i in range(count))
        ).first()
    )


def _assign_word_ids(
    texts: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the blocks with an ``id`` per word, the training word counts, and the numbers of blocks and buckets.

    An id encodes a word's bucket and its index within it. The second DataFrame also holds each block's assigned ids.
    """
    schema = f"{_TEXTS_DDL}, tokens binary, slots binary, digests binary, block_counts binary, size long"
    tokenized_df = scratch.store(
        arrays.map_blocks(texts, "text", BLOCK_BYTES, _tokenize, schema)
    )
    indexed_df, num_blocks, num_tokens = arrays.assign_block_ids(tokenized_df, "size")
    bucket_counts = [
        max(arrays.MIN_TASKS, math.ceil(num_tokens / n))
        for n in (TOKENS_PER_WORD_BUCKET, TOKENS_PER_PAIR_BUCKET)
    ]
    num_buckets = bucket_counts[0]

    def emit_partial_counts(block: pa.Table) -> Iterator[pa.Table]:
        digests, count = _unpack_columns(block, "digests", "block_counts")
        high, low = digests.reshape(2, -1)
        bucket = arrays.hash_to_bucket(high.view(np.uint64), num_buckets)
        yield group_by_bucket(
            block["block"][0].as_py(), bucket, high=high, low=low, count=count
        )

    def assign_ids(rows: pa.Table) -> Iterator[pa.Table]:
        bucket = rows["bucket"][0].as_py()
        inverse = arrays.distinct_pairs(*flat(rows, "high", "low"))[2]
        count = np.bincount(inverse, *flat(rows, "count")).astype(np.int64)
        # Frequent words get small ids, which compress better.
        order = np.argsort(-count, kind="stable")
        totals = [count.sum(), np.count_nonzero(count)]
        yield single_row_table(
            bucket=bucket, totals=totals, **_pack_columns(counts=count[order])
        )
        yield build_aligned_table(
            rows, "high", id=(order.argsort() * num_buckets + bucket)[inverse]
        )

    schema = "high array<long>, low array<long>, count array<int>"
    partial_counts = map_rows(
        indexed_df.select("block", "digests", "block_counts"),
        emit_partial_counts,
        schema,
    )
    schema = "counts binary, totals array<double>, id array<long>"
    words = scratch.store(
        map_groups([partial_counts], "bucket", num_buckets, assign_ids, schema)
    )
    ordered_ids = flatten(sort_array(collect_list(struct("bucket", "id")))["id"]).alias(
        "id"
    )
    ids = (
        words.filter("block IS NOT NULL")
        .repartition("block")
        .groupBy("block")
        .agg(ordered_ids)
    )
    blocks = scratch.store(
        indexed_df.drop("digests", "block_counts", "size").join(
            ids.hint("merge"), "block"
        )
    )
    scratch.release(tokenized_df)
    return blocks, words, [num_blocks, *bucket_counts]


def _tokenize(texts: pa.Table) -> dict:
    """Dictionary-encode a block's words as ``tokens``. ``slots`` maps each code to its index in the sorted digests."""
    word_lists = split_words_with_end_marker(
        pc.ascii_lower(texts["text"].combine_chunks())
    )
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    hashes = b"".join(
        map(xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    high, low = np.frombuffer(hashes, "<i8").reshape(-1, 2).T
    block = {name: texts[name].to_numpy() for name in ("doc", "variant", "train")}
    tokens = encoded.indices.to_numpy()
    lengths = np.diff(word_lists.offsets)
    order = high.view(np.uint64).argsort()
    count = np.bincount(tokens[block["train"].repeat(lengths)], minlength=len(high))
    digests = np.append(high[order], low[order])
    packed = _pack_columns(
        tokens=tokens, slots=order.argsort(), digests=digests, block_counts=count[order]
    )
    return block | packed | {"lengths": lengths, "size": len(tokens)}


def _extract_block_bigrams(
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bigrams and inverse indices. A text's first token has the preceding end marker as context."""
    slots, tokens = _unpack_columns(block, "slots", "tokens")
    word_ids = flat(block, "id")[0][slots][tokens]
    return arrays.distinct_pairs(np.roll(word_ids, 1), word_ids)


def _count_bigrams(
    blocks: DataFrame, model: _Model, scratch: ScratchSpace
) -> DataFrame:
    """Return each bucket's repeated bigrams with counts, and per block and bucket the ``dishes`` indices into them.

    Indices start at 2. An unseen bigram is encoded as 0 and a singleton, which always has one customer and table, as 1.
    """

    def emit_partial_counts(block: pa.Table) -> Iterator[pa.Table]:
        context, word, inverse = _extract_block_bigrams(block)
        count = np.bincount(
            inverse[np.repeat(*flat(block, "train", "lengths"))], minlength=len(word)
        )
        bucket = arrays.hash_to_bucket(
            arrays.pair_hash(context, word), model.pair_buckets
        )
        yield group_by_bucket(
            block["block"][0].as_py(), bucket, context=context, word=word, count=count
        )

    def merge_counts(rows: pa.Table) -> Iterator[pa.Table]:
        context, word, inverse = arrays.distinct_pairs(*flat(rows, "context", "word"))
        count = np.bincount(inverse, *flat(rows, "count")).astype(np.int64)
        repeated = np.flatnonzero(count > 1)
        repeated = repeated[np.argsort(-count[repeated], kind="stable")]
        ids, id_indices = np.unique(
            np.append(context[repeated], word[repeated]), return_inverse=True
        )
        order = np.argsort(ids % model.word_buckets, kind="stable")
        context, word = np.split(order.argsort()[id_indices], 2)
        packed = _pack_columns(
            words=ids[order],
            contexts=context,
            followers=word,
            customers=count[repeated],
        )
        yield single_row_table(bucket=rows["bucket"][0].as_py(), **packed)
        count[repeated] = 2 + np.arange(len(repeated))
        by_block = np.split(
            count[inverse], pc.list_value_length(rows["word"]).to_numpy().cumsum()[:-1]
        )
        dishes = [_pack_columns(dishes=part)["dishes"] for part in by_block]
        yield rows.select(["block", "bucket"]).append_column("dishes", [dishes])

    partial_counts = map_rows(
        blocks.drop("doc", "variant"),
        emit_partial_counts,
        "context array<long>, word array<long>, count array<int>",
    )
    schema = "words binary, contexts binary, followers binary, customers binary, dishes binary"
    return scratch.store(
        map_groups([partial_counts], "bucket", model.pair_buckets, merge_counts, schema)
    )


def _initialize_seating(dishes: pa.Table, model: _Model) -> Iterator[pa.Table]:
    tables = (_unpack_columns(dishes, "customers")[0] ** model.discount).astype(
        np.int64
    )
    return _emit_seating_state(dishes, tables, tables * (model.burn_in == 0), model)


def _emit_seating_state(
    dishes: pa.Table, tables: np.ndarray, kept: np.ndarray, model: _Model
) -> Iterator[pa.Table]:
    """Yield the bigram table counts summed over the samples so far, and partial counts for each word bucket.

    The partial counts are the customers who joined an existing table, by context (``after``) and by predicted word
    (``of``). Subtracting them from the word's count gives the corresponding table counts.
    """
    block = dishes["block"][0].as_py()
    ids, context, word, count = _unpack_columns(
        dishes, "words", "contexts", "followers", "customers"
    )
    by_context, by_word = (
        np.bincount(indices, count - tables, len(ids)).astype(np.int64)
        for indices in (context, word)
    )
    yield single_row_table(block=block, **_pack_columns(kept=kept))
    yield group_by_bucket(
        block, ids % model.word_buckets, id=ids, after=by_context, of=by_word
    )


def _resample_parent(
    words: DataFrame,
    seating_df: DataFrame,
    model: _Model,
    sweep: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, _Model]:
    """Return each word's sampled ``appetite`` and ``mass``, aligned with ``seating_df``, and the updated model.

    Retained sweeps also store two ``figures`` per word: its table count as a context, and its discounted parent count.
    """
    rng = np.random.default_rng([model.seed, sweep, 0])
    # All out-of-vocabulary words share one extra vocabulary entry.
    new_table_weight = model.seating.value.draw_appetites(
        PARENT_STRENGTH, model.parent_tables, rng
    ) / (model.vocabulary + 1)

    def resample_bucket(rows: pa.Table) -> Iterator[pa.Table]:
        bucket = rows["bucket"][0].as_py()
        sampler = model.seating.value
        count, ids, *partial_counts = *_unpack_columns(rows, "counts"), *flat(
            rows, "id", "after", "of"
        )
        indices = ids // model.word_buckets
        rng = np.random.default_rng([model.seed, sweep, 1, bucket])
        tables, customers = (
            count - np.bincount(indices, values, len(count)).astype(np.int64)
            for values in partial_counts
        )
        parent_tables = sampler.draw_tables(
            customers, np.full(len(count), new_table_weight), rng
        )
        mass = sampler.draw_masses(
            customers[count > 0], parent_tables[count > 0], new_table_weight, rng
        )
        log_likelihoods = seating.strength_log_likelihoods(
            count, tables, model.discount
        )
        totals = np.array(
            [customers.sum(), parent_tables.sum(), mass.sum(), *log_likelihoods]
        )
        word_stats = np.stack(
            [tables, customers - model.discount * parent_tables], axis=1
        )
        yield single_row_table(
            bucket=bucket,
            totals=totals,
            **(_pack_columns(figures=word_stats) if sweep >= model.burn_in else {}),
        )
        context_weight = sampler.draw_appetites(model.strength, tables, rng)
        yield build_aligned_table(
            rows, "id", appetite=context_weight[indices], mass=mass[indices]
        )

    counts = words.filter("block IS NULL").select("bucket", "counts")
    seating_counts = seating_df.filter("bucket IS NOT NULL").select(
        "block", "bucket", "id", "after", "of"
    )
    schema = (
        "figures binary, totals array<double>, appetite array<float>, mass array<float>"
    )
    parent = scratch.store(
        map_groups(
            [counts, seating_counts],
            "bucket",
            model.word_buckets / 2,
            resample_bucket,
            schema,
        )
    )

    customers, tables, mass, *log_likelihoods = _sum_totals(
        parent, 3 + len(seating.STRENGTH_GRID)
    )
    (unknown_mass,) = model.seating.value.draw_masses(
        np.zeros(1), np.zeros(1), new_table_weight, rng
    )
    updates = {"parent_tables": tables, "parent_mass": mass + unknown_mass}
    if sweep >= model.burn_in:
        updates["samples"] = (*model.samples, (customers, tables))
    elif model.learns_strength:
        updates["strength"] = seating.sample_strength(np.array(log_likelihoods), rng)
    return parent, replace(model, **updates)


def _resample_contexts(
    dishes: DataFrame,
    seating_df: DataFrame,
    parent: DataFrame,
    model: _Model,
    sweep: int,
) -> DataFrame:
    def resample_bucket(rows: pa.Table) -> Iterator[pa.Table]:
        context, word, count, table_sums = _unpack_columns(
            rows, "contexts", "followers", "customers", "kept"
        )
        context_weight, mass = flat(rows, "appetite", "mass")
        rng = np.random.default_rng([model.seed, sweep, 2, rows["block"][0].as_py()])
        new_table_weight = (
            context_weight[context].astype(float) * mass[word] / model.parent_mass
        )
        tables = model.seating.value.draw_tables(count, new_table_weight, rng)
        return _emit_seating_state(
            rows, tables, table_sums + tables * (sweep + 1 >= model.burn_in), model
        )

    table_sums_df = seating_df.filter("bucket IS NULL").select("block", "kept")
    draws = parent.filter("block IS NOT NULL").select(
        "block", "bucket", "appetite", "mass"
    )
    return map_groups(
        [dishes, table_sums_df, draws],
        "block",
        model.pair_buckets / 4,
        resample_bucket,
        _SEATS_DDL,
    )


def _compute_bigram_weights(
    bigrams: DataFrame, seating_df: DataFrame, model: _Model
) -> DataFrame:
    """Return each block's discounted bigram counts: the count minus the discount times the mean table count."""

    def look_up_weights(rows: pa.Table) -> Iterator[pa.Table]:
        indices, count, table_sums = _unpack_columns(
            rows, "dishes", "customers", "kept"
        )
        weight = np.append(
            [0, 1 - model.discount],
            count - model.discount * table_sums / len(model.samples),
        )
        block_rows = rows.select(["block", "bucket", "dishes"]).drop_null()
        offsets = (
            np.append(0, pc.binary_length(block_rows["dishes"]).to_numpy().cumsum())
            // indices.itemsize
        )
        yield block_rows.append_column(
            "weight",
            pa.ListArray.from_arrays(offsets, weight.astype(np.float32)[indices]),
        )

    table_sums_df = seating_df.filter("bucket IS NULL").selectExpr(
        "block AS bucket", "kept"
    )
    inputs = [bigrams.drop("words", "contexts", "followers"), table_sums_df]
    return map_groups(
        inputs, "bucket", model.pair_buckets / 6, look_up_weights, "weight array<float>"
    )


def _compute_word_totals(
    words: DataFrame, kept: list[DataFrame], model: _Model
) -> DataFrame:
    """Return the training count and the two ``figures`` from every retained sample for each word in each block."""

    def look_up_stats(rows: pa.Table) -> Iterator[pa.Table]:
        ids, count, word_stats = *flat(rows, "id"), *_unpack_columns(
            rows, "counts", "figures"
        )
        indices = ids // model.word_buckets
        word_stats = word_stats.reshape(len(model.samples), -1, 2).swapaxes(0, 1)
        yield build_aligned_table(
            rows, "id", count=count[indices], sample=word_stats.copy()[indices]
        )

    indexed_samples = (
        df.filter("block IS NULL").withColumn("block", lit(i))
        for i, df in enumerate(kept)
    )
    inputs = [
        words.drop("totals"),
        *(df.select("block", "bucket", "figures") for df in indexed_samples),
    ]
    return map_groups(
        inputs,
        "bucket",
        model.word_buckets / 3,
        look_up_stats,
        "count array<long>, sample array<float>",
    )


def _score_block(rows: pa.Table, model: _Model) -> Iterator[pa.Table]:
    count, sample, weight, slots, tokens = *flat(
        rows, "count", "sample", "weight"
    ), *_unpack_columns(rows, "slots", "tokens")
    count = count[slots]
    tokens = tokens.astype(np.intp)
    probs = weight[_extract_block_bigrams(rows)[2]].astype(float)
    contexts = np.roll(tokens, 1)
    word_stats = (
        sample.reshape(len(slots), -1, 2)[slots].transpose(1, 2, 0).astype(float)
    )
    for (customers, parent_tables), (tables, parent_weight) in zip(
        model.samples, word_stats
    ):
        base_weight = (PARENT_STRENGTH + model.discount * parent_tables) / (
            model.vocabulary + 1
        )
        parent_probs = (
            (parent_weight + base_weight)
            / (PARENT_STRENGTH + customers)
            / len(model.samples)
        )
        probs += (model.strength + model.discount * tables)[contexts] * parent_probs[
            tokens
        ]
    probs /= (model.strength + count)[contexts]
    unigram_probs = (count + PSEUDO_COUNT) / (
        model.tokens + PSEUDO_COUNT * (model.vocabulary + 1)
    )

    doc, variant, lengths = flat(rows, "doc", "variant", "lengths")
    terms = {
        "n_known": np.sign(count)[tokens],
        "base_score": np.log10(unigram_probs)[tokens],
        "score": np.log10(probs),
    }
    sums = {
        name: np.add.reduceat(values, lengths.cumsum() - lengths)
        for name, values in terms.items()
    }
    yield pa.table({"doc": doc, "variant": variant, "n_tokens": lengths, **sums})


def _build_document_scores(scores: DataFrame, model: _Model) -> DataFrame:
    return scores.dropDuplicates(["doc", "variant"]).select(
        struct("doc", "variant").alias("key"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
