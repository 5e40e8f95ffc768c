"""Score document quality with a k-nearest-neighbours classifier in a latent semantic space.

The features are hashed words, byte 4-gram shapes and word repetition counts. They are weighted by inverse document
frequency over the whole corpus and projected onto the leading singular vectors of the labelled examples (Deerwester
et al., 1990). The example vectors are broadcast, and each document is compared with all of them by exact cosine
similarity, one block of documents at a time.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from loanlake.llm.documents import slice_batch, to_utf8_bytes, add_columns_in_batches

# Limits the data collected to the driver (4 KB per example) and broadcast (4 bytes per example per dimension).
MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 15
# Votes are weighted by cosine similarity to this power, so that a few close examples outweigh many distant ones.
SHARPNESS = 4
BLOCK_ROWS = 256

SHAPE_BITS = 9
SHAPES = slice(0, 2**SHAPE_BITS)
WORDS = slice(2**SHAPE_BITS, 1020)
REPEATS = slice(1020, 1024)
NUM_TERMS = REPEATS.stop

_LETTERS = string.ascii_lowercase.encode() + bytes(range(128, 256))
_TO_SHAPE = bytes.maketrans(
    _LETTERS + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10,
)
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class NeighbourModel:
    """The latent space projection and the L2-normalized embeddings of the labelled ``examples``."""

    idf: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> NeighbourModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality`` 1 or 0), using only the text of ``docs`` for features.

    Document frequencies are computed over all of ``docs``. The training set is the ``max_examples`` labelled documents
    with the smallest id hashes. Null ids, null labels and texts without words are ignored. Conflicting labels resolve
    to 1, and if an id has several texts, the lexicographically smallest is used.
    """
    partial_counts = docs.select("text").mapInArrow(
        _document_frequencies, "term long, documents long"
    )
    frequencies = np.zeros(NUM_TERMS + 1)
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        frequencies[term] = doc_count
    idf = (
        np.log((1 + frequencies[NUM_TERMS]) / (1 + frequencies[:NUM_TERMS])) + 1
    ).astype(np.float32)

    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "quality")
    )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for block, counts in _iter_term_count_blocks(batches):
            yield block, [
                [
                    vector.tobytes() if vector.any() else None
                    for vector in _apply_tf_idf(counts, idf)
                ]
            ]

    sample = add_columns_in_batches(
        texts.agg(F.min("text").alias("text")), "terms binary", vectorize_batches
    ).drop("text")
    sample = sample.toArrow().drop_null().sort_by("doc_id")
    vectors = np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float32).reshape(
        -1, NUM_TERMS
    )

    mean = vectors.sum(axis=0) / max(len(vectors), 1)
    vectors = vectors - mean
    components = (
        np.linalg.eigh(vectors.T @ vectors).eigenvectors[:, ::-1][:, :dimensions].copy()
    )
    return NeighbourModel(
        idf,
        mean,
        components,
        _l2_normalize(vectors @ components),
        sample["quality"].to_numpy().astype(np.float32),
    )


def score(
    docs: DataFrame, model: NeighbourModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add ``score``, the weighted fraction of positive votes, and ``predicted``, 1 if the score is at least 0.5.

    Examples tied with the farthest of the ``neighbours`` also vote. A text with no words or no similar examples falls
    back to the training set's positive rate, or 0.5 if that set is empty. Each score depends only on the row's text.
    Other columns are preserved unless named like an output column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(asdict(model))

    def score_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        local_model = NeighbourModel(**broadcast_model.value)
        for block, counts in _iter_term_count_blocks(batches):
            yield block, [
                _predict_knn_scores(
                    _apply_tf_idf(counts, local_model.idf), local_model, neighbours
                )
            ]

    return add_columns_in_batches(docs, "score double", score_batches).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def count_terms(content: bytes) -> np.ndarray:
    counts = np.zeros(NUM_TERMS, np.float32)
    words = content.split()
    if not words:
        return counts
    shapes = b"  " + content.translate(_TO_SHAPE) + b" "
    shape_ngrams = np.ndarray(len(shapes) - 3, "<u4", shapes, strides=1)
    counts[SHAPES] = np.bincount(
        shape_ngrams * np.uint32(_HASH_MULTIPLIER) >> 32 - SHAPE_BITS,
        minlength=SHAPES.stop,
    )
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    counts[WORDS] = np.bincount(
        hashes % (WORDS.stop - WORDS.start), minlength=WORDS.stop - WORDS.start
    )
    trigrams = np.sort(
        (hashes[:-2] * _HASH_MULTIPLIER + hashes[1:-1]) * _HASH_MULTIPLIER + hashes[2:]
    )
    adjacent_repeats, trigram_repeats = (
        np.count_nonzero(values[1:] == values[:-1]) for values in (hashes, trigrams)
    )
    counts[REPEATS] = (
        adjacent_repeats,
        len(words) - adjacent_repeats,
        trigram_repeats,
        len(words) - trigram_repeats,
    )
    return counts


def _iter_term_count_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch, "text")):
        for start in range(0, len(chunk), BLOCK_ROWS):
            block = chunk.slice(start, BLOCK_ROWS)
            yield block, np.stack(
                [count_terms(content) for content in to_utf8_bytes(block["text"])]
            )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, with the total document count as an extra term at ``NUM_TERMS``."""
    doc_counts = np.zeros(NUM_TERMS + 1, np.int64)
    for block, counts in _iter_term_count_blocks(batches):
        doc_counts += np.append(np.count_nonzero(counts, axis=0), len(block))
    yield pa.record_batch({"term": np.arange(NUM_TERMS + 1), "documents": doc_counts})


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalizing each feature group to weight them equally."""
    weights = np.sqrt(counts) * idf
    return np.hstack(
        [_l2_normalize(weights[:, group]) for group in (SHAPES, WORDS, REPEATS)]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )


def _predict_knn_scores(
    features: np.ndarray, model: NeighbourModel, neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(features), 0.5)
    similarities = (
        _l2_normalize((features - model.centre) @ model.axes) @ model.examples.T
    )
    kth_idx = max(len(model.labels) - neighbours, 0)
    kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, kth_idx, None]
    row_idx, neighbour_idx = np.nonzero(
        similarities >= np.maximum(kth_similarity - np.float32(1e-6), np.float32(1e-6))
    )
    weights = (
        similarities[row_idx, neighbour_idx].astype(float) ** SHARPNESS
        * features.any(axis=1)[row_idx]
    )
    positive_weight, total_weight = (
        np.bincount(row_idx, votes, len(features))
        for votes in (weights * model.labels[neighbour_idx], weights)
    )
    return np.divide(
        positive_weight,
        total_weight,
        out=np.full(len(features), float(model.labels.mean())),
        where=total_weight > 0,
    )
