"""Deduplicate passages across documents using distributed prefix doubling over byte positions.

Each position's initial rank is a 64-bit fingerprint of its first 16 bytes. Each pass pairs that rank with the rank at
a growing offset, then shuffles, sorts and re-ranks the pairs: by 32 bytes, and so on up to the length threshold. A
position is pruned as soon as its rank is unique. Positions that still share a rank at the threshold start the same
passage, which is removed from all but the earliest document.

Sorting every position would shuffle about 50 times the corpus size, so two exact reductions are applied first:

- Identical passages have the same minimum hash over their shorter substrings (Schleimer et al., "Winnowing", 2003).
  A position whose minimum hash, or *seed*, occurs nowhere else is already unique and is excluded from the sort.
- The remaining text is split into segments. Identical segments have identical suffixes, so only one representative is
  ranked. Its positions are filtered again, using longer seeds, against the other representatives.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    sort_array,
    struct,
    substring,
    zip_with,
)

from loanlake.llm import arrays
from loanlake.llm.arrays import (
    group_by_bucket,
    run_start_mask,
    flat,
    map_groups,
    map_rows,
    single_row_table,
    build_aligned_table,
)
from loanlake.llm.documents import (
    MAX_DOC_ID,
    join_results_salted,
    document_key,
    merge_intervals,
    let,
    text,
)
from loanlake.operators.skew import salted_join
from loanlake.workspace import ScratchSpace, materialize, scratch_tables

MIN_BYTES = 50
WORD_BYTES = 8
FIRST_DEPTH = 16
SEED_BLOCK_BYTES = 2**22
SORT_BLOCK_BYTES = 2**19
RECORDS_PER_BUCKET = 1_000_000
# Positions hashed per batch, sized to fit in the CPU cache. Also the maximum number of positions per segment.
STRIDE = 2**14
UNIQUE = 0

_SPANS_DDL = "array<struct<start: long, end: long>>"
# A text or segment is identified by a two-part key and an offset. ``doc`` is the smallest document id containing it.
_LOCATION_COLUMNS = ("high", "low", "offset", "doc")
_LOCATIONS_DDL = ", ".join(
    f"{name} array<long>" for name in (*_LOCATION_COLUMNS, "lengths")
)
# A segment is keyed by the two halves of its 128-bit BLAKE2 digest.
_DIGEST_COLUMNS = ["name_high", "name_low"]
_RUNS_DDL = "start array<int>, size array<short>"
_PAIRS_DDL = "first array<long>, second array<long>"
_CLAIMS_DDL = f"claim array<int>, echo array<int>, echoed array<int>, {_RUNS_DDL}"

# Each block is a multi-megabyte row. By default Parquet and Arrow would accumulate dozens in one growing buffer.
_SMALL_BUFFER_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 2**23,
    "parquet.column.statistics.enabled": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**23 - 2**19,
}


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add ``removed_spans``, the maximal duplicate byte ranges ``(start, end)``, and the remaining ``kept_bytes``.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also occurs in a document
    with a smaller id (nulls last). Matches are evaluated on the original input and never cross text boundaries. A span
    may start or end inside a multi-byte character.

    Duplicates within a text, or between rows with the same id, are kept. Nothing is removed from null or short texts,
    and no rows are dropped. Other columns are preserved unless they share a name with the two output columns.
    """
    spans = col("removed_spans")
    with_spans = join_results_salted(docs, repeated_spans(docs, min_bytes))
    with_spans = with_spans.withColumn(
        "removed_spans", coalesce(spans, array().cast(_SPANS_DDL))
    )

    def slice_between_spans(content: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(content))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )

    return with_spans.withColumn(
        "kept_bytes",
        concat_ws("", let(text().cast("binary"), slice_between_spans)).cast("binary"),
    )


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return the ``key`` and ``removed_spans`` of each document that contains duplicate passages."""
    if min_bytes <= WORD_BYTES:
        raise ValueError(f"min_bytes must be above {WORD_BYTES}")
    texts = docs.select(
        document_key().alias("key"), text().cast("binary").alias("content")
    )
    texts = texts.selectExpr(
        "key.doc AS high", "key.variant AS low", "0L AS offset", "key.doc", "content"
    )
    session = arrays.create_job_session(docs.sparkSession)
    for setting in _SMALL_BUFFER_OPTIONS.items():
        session.conf.set(*setting)
    texts = arrays.bind_to_session(texts, session)
    with scratch_tables(docs.sparkSession, "byte-suffixes") as scratch:
        # A shorter seed length yields fewer seeds, but more of them repeat by chance or extend past a duplicate's end.
        short_seed, long_seed = (
            max(size, WORD_BYTES)
            for size in (2 * min_bytes // 3 - 1, 7 * min_bytes // 8)
        )
        segments = _find_candidate_segments(
            _pack_text_blocks(texts, SEED_BLOCK_BYTES, scratch),
            min_bytes,
            short_seed,
            scratch,
            named=True,
        )
        occurrences = scratch.store(segments.drop("content"))
        distinct = segments.groupBy(*_DIGEST_COLUMNS, "content").agg(
            F.min("doc").alias("doc")
        )
        distinct = distinct.selectExpr(
            "name_high AS high", "name_low AS low", "0L AS offset", "doc", "content"
        )
        representatives = _pack_text_blocks(distinct, SEED_BLOCK_BYTES, scratch)
        scratch.release(segments)

        candidates = _find_candidate_segments(
            representatives, min_bytes, long_seed, scratch, named=False
        )
        segment_spans = _find_spans_by_prefix_doubling(
            candidates, min_bytes, scratch
        ).groupBy("high", "low")
        segment_spans = scratch.store(
            segment_spans.agg(collect_list(struct("start", "end"))).toDF(
                *_DIGEST_COLUMNS, "spans"
            )
        )
        segment_results = (
            occurrences.groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("doc").alias("earliest"))
            .join(segment_spans, _DIGEST_COLUMNS, "left")
        )

        # Every passage of a segment occurs in its earliest document, so later documents drop the whole segment.
        spans = "IF(doc > earliest, array(named_struct('start', 0L, 'end', bigint(size))), spans)"
        spans = salted_join(
            occurrences, segment_results, _DIGEST_COLUMNS, spread_by=_LOCATION_COLUMNS
        ).selectExpr(*_LOCATION_COLUMNS, f"inline({spans})")
        span = expr("struct(offset + start AS start, offset + end AS end)")
        doc_spans = spans.groupBy(expr("struct(doc, low AS variant) AS key")).agg(
            collect_list(span).alias("spans")
        )
        doc_spans = doc_spans.select(
            "key", let(sort_array("spans"), merge_intervals).alias("removed_spans")
        )
        return arrays.bind_to_session(
            materialize(doc_spans, "byte-spans"), docs.sparkSession
        )


def _pack_text_blocks(
    texts: DataFrame, block_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Concatenate texts into blocks and store them in scratch space."""

    def pack_block(rows: pa.Table) -> dict:
        lengths = pc.binary_length(rows["content"]).to_numpy()
        locations = {name: rows[name].to_numpy() for name in _LOCATION_COLUMNS}
        return locations | {
            "lengths": lengths,
            "content": b"".join(rows["content"].to_numpy()),
            "bytes": lengths.sum(),
        }

    schema = f"{_LOCATIONS_DDL}, content binary, bytes long"
    return scratch.store(
        arrays.map_blocks(
            texts.select(*_LOCATION_COLUMNS, "content"),
            "content",
            block_bytes,
            pack_block,
            schema,
        )
    )


def _num_buckets(num_records: float) -> int:
    return max(arrays.MIN_TASKS, math.ceil(num_records / RECORDS_PER_BUCKET))


def _read_block_content(block: pa.Table) -> np.ndarray:
    return arrays.binary_to_numpy(block, "content", "u1")


def _find_candidate_segments(
    stored_blocks: DataFrame,
    length: int,
    seed_bytes: int,
    scratch: ScratchSpace,
    named: bool,
) -> DataFrame:
    """Return the segments in which every passage has a non-unique seed, and release ``stored_blocks``.

    If ``named`` is true, each segment has a digest and a ``size``, which identical segments share. Otherwise it has
    ``least``, the minimum hash of its passages, which heavily overlapping segments tend to share.
    """
    blocks, num_blocks, total_bytes = arrays.assign_block_ids(stored_blocks, "bytes")
    # The minimum of a sliding window of n hashes changes about twice every n + 1 steps.
    buckets = _num_buckets(total_bytes * 2 / (length - seed_bytes + 2))

    def emit_seeds(block: pa.Table) -> Iterator[pa.Table]:
        block_id, (starts, sizes, seeds) = block["block"][0].as_py(), _find_seed_runs(
            _read_block_content(block), length, seed_bytes
        )
        order, is_first = arrays.sort_hashes(seeds)
        # 32 more hash bits are enough within a bucket. Collisions only add extra positions to the sort.
        runs = {
            "seed": (seeds >> np.uint64(8)).astype(np.int32),
            "start": starts,
            "size": sizes,
        }
        first_indices = order[run_start_mask(seeds[order])]
        duplicate_indices = order[~(is_first & np.roll(is_first, -1))]
        yield group_by_bucket(
            block_id,
            arrays.hash_to_bucket(seeds[first_indices], buckets),
            **{k: v[first_indices] for k, v in runs.items()},
        )
        # Bucket within-block duplicates by block id so that a frequent seed does not cause skew.
        yield single_row_table(
            block=block_id,
            bucket=block_id % buckets,
            **{name: v[duplicate_indices] for name, v in runs.items()},
        )

    def select_duplicate_seeds(bucket: pa.Table) -> Iterator[pa.Table]:
        order, is_first = arrays.sort_hashes(
            flat(bucket, "seed")[0].astype(np.uint64) << np.uint64(32)
        )
        yield _take_by_block(
            bucket, np.sort(order[~(is_first & np.roll(is_first, -1))]), "start", "size"
        )

    seed_runs = map_rows(
        blocks.select("block", "content"), emit_seeds, f"seed array<int>, {_RUNS_DDL}"
    )
    duplicate_runs = scratch.store(
        map_groups(
            [seed_runs], "bucket", buckets / 2, select_duplicate_seeds, _RUNS_DDL
        )
    )
    long_columns = (
        [*_LOCATION_COLUMNS, *_DIGEST_COLUMNS, "size"]
        if named
        else [*_LOCATION_COLUMNS, "least"]
    )
    schema = ", ".join(f"{name} long" for name in long_columns) + ", content binary"
    split_block = partial(_split_segments, length=length, named=named)
    segments = scratch.store(
        map_groups(
            [blocks, duplicate_runs], "block", num_blocks / 5, split_block, schema
        ).drop("block", "bucket")
    )
    scratch.release(stored_blocks, duplicate_runs)
    return segments


def _take_by_block(rows: pa.Table, indices: np.ndarray, *names: str) -> pa.Table:
    """Take the sorted ``indices`` from the flattened array columns ``names`` and regroup the elements by block."""
    offsets = indices.searchsorted(
        np.append(
            0, pc.list_value_length(rows[names[0]]).fill_null(0).to_numpy().cumsum()
        )
    )
    columns = (
        pa.ListArray.from_arrays(offsets, values[indices])
        for values in flat(rows, *names)
    )
    return pa.table([rows["block"], *columns], ["block", *names]).filter(
        np.diff(offsets) > 0
    )


def _runs_to_mask(starts: np.ndarray, sizes: np.ndarray, total: int) -> np.ndarray:
    """Return a mask of length ``total`` marking positions covered by a run. Runs must be identical or disjoint."""
    is_start, is_end = np.zeros((2, total + 1), bool)
    is_start[starts] = is_end[starts + sizes] = True
    return np.logical_xor.accumulate(is_start != is_end)[:-1]


def _mask_to_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the maximal runs of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _words(content: np.ndarray) -> np.ndarray:
    """Return each 8-byte sliding window as a 64-bit integer."""
    return np.ndarray(len(content) - WORD_BYTES + 1, "<i8", content, strides=1).copy()


def _rolling_hashes(content: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of each sliding window of ``size`` bytes."""
    hashes = _words(content).view(np.uint64)
    for _, step in _prefix_doubling_steps(WORD_BYTES, size):
        hashes = arrays.pair_hash(hashes[:-step], hashes[step:])
    return hashes


def _find_seed_runs(
    content: np.ndarray, length: int, seed_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, passage count and seed of each run of consecutive passages that share a seed."""
    num_passages = len(content) - length + 1
    starts = [np.empty(0, np.int64)]
    seeds = [np.empty(0, np.uint64)]
    for offset in range(0, num_passages, STRIDE):
        min_hashes = _rolling_hashes(
            content[offset : offset + STRIDE + length - 1], seed_bytes
        )
        for _, step in _prefix_doubling_steps(1, length - seed_bytes + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        starts.append(offset + run_starts)
        seeds.append(min_hashes[run_starts])
    starts = np.concatenate(starts)
    seeds = np.concatenate(seeds)
    # Rehash the seeds because the minimum of several hashes is not uniformly distributed.
    return (
        starts.astype(np.int32),
        np.diff(starts, append=num_passages).astype(np.int16),
        arrays.pair_hash(seeds, seeds),
    )


def _prefix_doubling_steps(depth: int, target_depth: int) -> Iterator[tuple[int, int]]:
    """Yield the depth and offset of each doubling step up to ``target_depth``. The final two halves may overlap."""
    while depth < target_depth:
        step = min(depth, target_depth - depth)
        yield depth, step
        depth += step


def _valid_start_mask(lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a mask over concatenated texts marking positions with at least ``size`` bytes left in their text."""
    valid_counts = np.maximum(lengths - size + 1, 0)
    return np.tile([True, False], len(lengths)).repeat(
        np.stack([valid_counts, lengths - valid_counts], axis=1).ravel()
    )


def _locate_positions(block: pa.Table, positions: np.ndarray) -> dict[str, np.ndarray]:
    """Map positions in a block to their locations in the source texts."""
    (lengths,) = flat(block, "lengths")
    text_indices = lengths.cumsum().searchsorted(positions, side="right")
    locations = {
        name: values[text_indices]
        for name, values in zip(_LOCATION_COLUMNS, flat(block, *_LOCATION_COLUMNS))
    }
    return locations | {
        "offset": locations["offset"]
        + positions
        - (lengths.cumsum() - lengths)[text_indices]
    }


def _split_segments(block: pa.Table, length: int, named: bool) -> Iterator[pa.Table]:
    """Split a block's candidate passages into segments.

    Passages inside a long line get their own segment, so that it matches regardless of the surrounding text.
    """
    content, (lengths, starts, sizes) = _read_block_content(block), flat(
        block, "lengths", "start", "size"
    )
    is_candidate = _runs_to_mask(starts, sizes, len(content)) & _valid_start_mask(
        lengths, length
    )

    newlines = np.flatnonzero(content == ord("\n"))
    text_ends = lengths.cumsum()
    line_starts = np.sort(np.append(newlines + 1, text_ends - lengths))
    line_ends = np.sort(np.append(newlines, text_ends))
    is_long = line_ends - line_starts >= 2 * length
    is_boundary = run_start_mask(is_candidate)
    is_boundary[line_starts[is_long]] = is_boundary[line_ends[is_long] - length + 1] = (
        is_boundary[::STRIDE]
    ) = True

    bounds = np.append(np.flatnonzero(is_boundary), len(content))
    content_bytes = content.tobytes()
    first_positions = bounds[:-1][is_candidate[bounds[:-1]]]
    last_positions = bounds[1:][is_candidate[bounds[:-1]]] - 1
    segments = [
        content_bytes[first : last + length]
        for first, last in zip(first_positions.tolist(), last_positions.tolist())
    ]
    columns = _locate_positions(block, first_positions) | {"content": segments}
    if named:
        digests = np.frombuffer(
            b"".join(blake2b(segment, digest_size=16).digest() for segment in segments),
            "<i8",
        )
        columns |= dict(
            zip(_DIGEST_COLUMNS, digests.reshape(-1, 2).T),
            size=last_positions - first_positions + length,
        )
    elif segments:
        chunks = (
            content[offset : offset + STRIDE + length - 1]
            for offset in range(0, len(content) - length + 1, STRIDE)
        )
        hashes = np.concatenate([_rolling_hashes(chunk, length) for chunk in chunks])
        counts = last_positions - first_positions + 1
        columns["least"] = np.minimum.reduceat(
            hashes[is_candidate[: len(hashes)]], counts.cumsum() - counts
        ).view(np.int64)
    yield pa.table(columns)


def _find_spans_by_prefix_doubling(
    pieces: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Find duplicate spans in the candidate segments by prefix doubling.

    Overlapping segments are co-located so that a block shuffles their shared pairs only once.

    Each pass stores the new ranks of a block's distinct pairs, which is far smaller than one rank per position. The
    last pass returns only the positions that duplicate an earlier document, so the text is not read again afterwards.
    """
    sort_columns = ["least", *_LOCATION_COLUMNS]
    stored_blocks = _pack_text_blocks(
        pieces.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        SORT_BLOCK_BYTES,
        scratch,
    )
    scratch.release(pieces)
    blocks, num_blocks, total_bytes = arrays.assign_block_ids(stored_blocks, "bytes")
    passes = list(_prefix_doubling_steps(min(FIRST_DEPTH, length - 1), length))
    buckets = _num_buckets(total_bytes / 2)
    pass_inputs = [blocks]

    def run_map_stage(emit: Callable, ddl: str) -> DataFrame:
        mapper = partial(emit, passes=passes[: len(pass_inputs)], buckets=buckets)
        ddl = f"{_PAIRS_DDL}, {ddl}"
        return (
            map_groups(pass_inputs, "block", num_blocks / 8, mapper, ddl)
            if len(pass_inputs) > 1
            else map_rows(blocks, mapper, ddl)
        )

    for pass_index in range(len(passes) - 1):
        rank_pairs = run_map_stage(_emit_rank_pairs, "repeated array<boolean>")
        ranks = map_groups(
            [rank_pairs],
            "bucket",
            buckets,
            partial(_rank_duplicate_pairs, buckets=buckets),
            "rank array<long>",
        )
        pass_inputs.append(
            scratch.store(ranks.withColumnRenamed("rank", f"rank_{pass_index}"))
        )
    candidates = run_map_stage(
        _emit_passage_candidates, f"doc array<long>, {_CLAIMS_DDL}"
    )
    duplicates = map_groups(
        [candidates], "bucket", buckets / 2, _filter_duplicate_candidates, _CLAIMS_DDL
    )
    find_spans = partial(_find_duplicate_spans, length=length)
    schema = "high long, low long, start long, end long"
    return map_groups(
        [blocks.drop("content"), duplicates],
        "block",
        num_blocks / 32,
        find_spans,
        schema,
    )


def _pairs(
    block: pa.Table, passes: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions still tied in the last of ``passes``, their distinct rank pairs and the inverse indices."""
    *previous_passes, (depth, step) = passes
    is_tied = _valid_start_mask(*flat(block, "lengths"), depth + step)[:-step]
    if previous_passes:
        positions, _, _, pair_indices = _pairs(block, previous_passes)
        ranks = np.full(len(is_tied) + step, UNIQUE)
        ranks[positions] = flat(block, f"rank_{len(previous_passes) - 1}")[0][
            pair_indices
        ]
        is_tied &= (ranks[:-step] != UNIQUE) & (ranks[step:] != UNIQUE)
    else:
        ranks = _rolling_hashes(_read_block_content(block), depth).view(np.int64)
    positions = np.flatnonzero(is_tied)
    return positions, *arrays.distinct_pairs(ranks[positions], ranks[step:][positions])


def _partition_pairs(
    block: pa.Table,
    buckets: int,
    first: np.ndarray,
    second: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.Table:
    bucket_ids = arrays.hash_to_bucket(arrays.pair_hash(first, second), buckets)
    return group_by_bucket(
        block["block"][0].as_py(),
        bucket_ids,
        first=first,
        second=second,
        **extra_columns,
    )


def _emit_rank_pairs(
    block: pa.Table, passes: list[tuple[int, int]], buckets: int
) -> Iterator[pa.Table]:
    _, first, second, pair_indices = _pairs(block, passes)
    yield _partition_pairs(
        block, buckets, first, second, repeated=np.bincount(pair_indices) > 1
    )


def _rank_duplicate_pairs(pairs: pa.Table, buckets: int) -> Iterator[pa.Table]:
    """Rank the pairs that occur more than once. Ranks are interleaved across buckets, so no offsets are needed."""
    first, second, repeated = flat(pairs, "first", "second", "repeated")
    pair_indices = arrays.distinct_pairs(first, second)[2]
    is_tied = np.bincount(pair_indices, 1 + repeated) > 1
    ranks = np.where(
        is_tied, is_tied.cumsum() * buckets + pairs["bucket"][0].as_py(), UNIQUE
    )
    yield build_aligned_table(pairs, "first", rank=ranks[pair_indices])


def _emit_passage_candidates(
    block: pa.Table, passes: list[tuple[int, int]], buckets: int
) -> Iterator[pa.Table]:
    """Emit one candidate position (``claim``) per final rank pair, from the block's earliest ``doc`` containing it.

    An extra row holds what can be resolved locally: the runs of positions in later documents, and each repeat
    (``echo``) of a candidate within its own document, which is kept or removed along with that candidate. A frequent
    passage therefore still produces only one record per block.
    """
    positions, first, second, pair_indices = _pairs(block, passes)
    doc_ids = np.repeat(*flat(block, "doc", "lengths"))
    duplicate_mask = np.zeros(len(doc_ids), bool)
    doc_ids = doc_ids[positions]
    min_doc_ids = _min_doc_per_group(pair_indices, doc_ids)
    duplicate_mask[positions] = is_duplicate = doc_ids > min_doc_ids[pair_indices]
    positions = positions[~is_duplicate]
    pair_indices = pair_indices[~is_duplicate]
    candidates = _min_doc_per_group(pair_indices, positions)
    yield _partition_pairs(
        block, buckets, first, second, doc=min_doc_ids, claim=candidates
    )

    block_id, (starts, sizes), is_repeat = (
        block["block"][0].as_py(),
        _mask_to_runs(duplicate_mask),
        candidates[pair_indices] != positions,
    )
    repeats = {
        "echo": positions[is_repeat],
        "echoed": candidates[pair_indices[is_repeat]],
    }
    yield single_row_table(
        block=block_id, bucket=block_id % buckets, start=starts, size=sizes, **repeats
    )


def _filter_duplicate_candidates(claims: pa.Table) -> Iterator[pa.Table]:
    """Yield the candidates whose rank pair also occurs in an earlier document. Locally resolved rows pass through."""
    first, second, doc_ids = flat(claims, "first", "second", "doc")
    pair_indices = arrays.distinct_pairs(first, second)[2]
    yield _take_by_block(
        claims,
        np.flatnonzero(
            doc_ids > _min_doc_per_group(pair_indices, doc_ids)[pair_indices]
        ),
        "claim",
    )
    yield claims.select(["block", "start", "size", "echo", "echoed"]).drop_null()


def _min_doc_per_group(group_indices: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(group_indices.max(initial=-1) + 1, MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_indices, doc_ids)
    return min_doc_ids


def _find_duplicate_spans(block: pa.Table, length: int) -> Iterator[pa.Table]:
    """Emit one span per run of consecutive positions whose passages occur in an earlier document."""
    duplicate_positions, repeat_positions, candidate_positions = flat(
        block, "claim", "echo", "echoed"
    )
    duplicate_mask = _runs_to_mask(
        *flat(block, "start", "size"), pc.sum(block["bytes"]).as_py()
    )
    duplicate_mask[duplicate_positions] = True
    duplicate_mask[repeat_positions] = duplicate_mask[candidate_positions]
    starts, sizes = _mask_to_runs(duplicate_mask)
    locations = _locate_positions(block, starts)
    yield pa.table(
        locations
        | {
            "start": locations["offset"],
            "end": locations["offset"] + sizes + length - 1,
        }
    )
