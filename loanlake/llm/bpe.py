"""Byte-pair encoding (BPE) with a pretrained vocabulary, using an inverted index of symbol pairs.

Each task stores its distinct words as array-backed linked lists of symbols and indexes the positions of every
mergeable pair. It processes the ranks present in ascending order, merges all occurrences of a rank at once, and
indexes the resulting pairs by rank. Runtime scales with the number of merges applied rather than the vocabulary size.

The vocabulary is a byte-level ``tokenizer.json``. The tokenizers library is used only for normalization and
pre-tokenization, and a fast path bypasses it for plain Latin-1 words.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loanlake.llm.documents import (
    split_words_with_end_marker,
    slice_batch,
    slice_by_size,
    to_utf8_bytes,
    add_columns_in_batches,
)

ID = np.dtype("<u4")
# Bytes of text per encoding pass, and number of symbols per pair index.
BATCH_BYTES = 2**24
INDEX_SYMBOLS = 2**21
# Each task caches token IDs for the first short chunks it sees, which in practice include the frequent ones.
CACHED_CHUNKS = 2**18
CACHED_CHUNK_BYTES = 32
CHUNKS_AT_ONCE = 2**18
NONE = -1
# Byte-level words only use code points below this value. The rest represent special tokens.
FIRST_SPECIAL_ID = 0x200


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the tokenizer's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the tokenizer's folder, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def encode(docs: DataFrame, tokenizer_path: str, round_trip: bool = False) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    ``tokenizer_path`` is a local path on the driver. Special tokens in the text are recognized but never inserted,
    and there is no truncation or padding. ``round_trip`` also adds the ``decoded`` column in the same pass.
    Rows are encoded independently, regardless of ID. Null or empty text produces no tokens. Other columns are passed
    through unless an output column with the same name overwrites them.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def encode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        codec = Codec(vocabulary.value)
        for batch_slice in (
            rows
            for batch in batches
            for rows in slice_batch(batch, "text", BATCH_BYTES)
        ):
            encoded = iter(codec.encode(batch_slice["text"]))
            for rows in slice_batch(batch_slice, "text"):
                ids = list(islice(encoded, len(rows)))
                columns = [ids, [len(packed) // ID.itemsize for packed in ids]]
                yield rows, [*columns, codec.decode(ids)] if round_trip else columns

    return add_columns_in_batches(
        docs,
        "token_ids binary, n_tokens long" + ", decoded string" * round_trip,
        encode_partition,
    )


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Null decodes to an empty string.

    If the tokenizer has no decoder, tokens are joined with spaces. Out-of-vocabulary IDs are skipped.
    """
    vocabulary = rows.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def decode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        codec = Codec(vocabulary.value)
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in slice_batch(batch, "token_ids")
        ):
            yield batch_slice, [codec.decode(to_utf8_bytes(batch_slice["token_ids"]))]

    return add_columns_in_batches(rows, "decoded string", decode_partition)


def load_vocabulary(path: str) -> dict:
    """Load the lookup tables for ``Codec`` (a few megabytes). Raises ``ValueError`` for unsupported settings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    decoder = (config["decoder"] or {}).get("type")
    options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"]) and decoder in (
        None,
        "ByteLevel",
    )
    if model["type"] != "BPE" or not is_byte_level or any(options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    ids = model["vocab"]
    specials = {token["content"]: token["id"] for token in config["added_tokens"]}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int64
    ).reshape(-1, 3)
    rank_by_token = np.full(len(ids), NONE)
    ranks = np.arange(len(merges))
    rank_by_token[merges[:, 2]] = ranks
    if (rank_by_token[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError(f"{path} has a merge that uses the result of a later one")

    def build_alphabet(suffix: str) -> np.ndarray:
        return np.array(
            [ids.get(chr(code) + suffix, NONE) for code in range(FIRST_SPECIAL_ID)]
            + [*specials.values()]
        )

    char_to_byte, encoding = (
        (_build_char_to_byte_map(), "latin-1") if decoder else ({}, "utf-8")
    )
    tokens = {
        token_id: token.translate(char_to_byte).encode(encoding)
        for token, token_id in ids.items()
    }
    tokens |= {token_id: token.encode() for token, token_id in specials.items()}
    return {
        "splitter": json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {**model, "vocab": {}, "merges": []},
            }
        ),
        "specials": list(specials),
        "word_pattern": _word_pattern(config),
        "inner": build_alphabet(""),
        "final": build_alphabet(model.get("end_of_word_suffix") or ""),
        "merges": merges,
        "tokens": [tokens.get(token_id) for token_id in range(max(tokens) + 1)],
        "separator": b"" if decoder else b" ",
    }


def _word_pattern(config: dict) -> str | None:
    """Return the word regex if whitespace-free Latin-1 text only needs lowercasing and matching, otherwise None."""
    noop_steps = (
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    )
    normalizers = [
        step
        for step in (config["normalizer"] or {}).get("normalizers", [])
        if step not in noop_steps
    ]
    match normalizers, config["pre_tokenizer"].get("pretokenizers"):
        case [{"type": "Lowercase"}], [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def _build_char_to_byte_map() -> dict[int, int]:
    """Map code points from 256 up to the space and non-printable bytes they encode. Other bytes encode themselves."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=256))


class Codec:
    """BPE encoder and decoder, created once per task."""

    def __init__(self, vocabulary: dict):
        splitter = Tokenizer.from_str(vocabulary["splitter"])
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._specials = {
            token: chr(FIRST_SPECIAL_ID + idx)
            for idx, token in enumerate(vocabulary["specials"])
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._inner = vocabulary["inner"]
        self._final = vocabulary["final"]
        self._merges = vocabulary["merges"]
        pairs = self._merges[:, 0] << 32 | self._merges[:, 1]
        self._ranks = pairs.argsort()
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)
        self._tokens = pa.array(vocabulary["tokens"], pa.large_binary())
        self._is_token = np.append(
            self._tokens.is_valid().to_numpy(zero_copy_only=False), False
        )
        self._separator = pa.scalar(vocabulary["separator"], pa.large_binary())
        pattern = vocabulary["word_pattern"]
        special_prefixes = {token[0] for token in self._specials}
        plain_chars = [
            char
            for char in map(chr, range(33, 256))
            if char.isprintable() and char not in special_prefixes
        ]
        self._is_plain = re.compile(
            f"[{re.escape(''.join(plain_chars))}]+" if pattern else "(?!)"
        ).fullmatch
        self._find_words = regex.compile(pattern or "").findall
        self._character_of_byte = {
            byte: code for code, byte in _build_char_to_byte_map().items()
        }
        self._cache: dict[bytes, bytes] = {}
        self._drops_space = self._words(b"a b\t\n\v\f\rc ") == self._words(
            b"a"
        ) + self._words(b"b") + self._words(b"c")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return packed token IDs per text. Texts are split into independent chunks, deduplicated before encoding."""
        (chunks, chunk_indices), cache = self._numbered_chunks(texts), self._cache
        new_ids = self.encode_chunks(chunk for chunk in chunks if chunk not in cache)
        ids = pa.array(
            [new_ids[chunk] if chunk in new_ids else cache[chunk] for chunk in chunks],
            pa.large_binary(),
        )
        cacheable = (
            entry for entry in new_ids.items() if len(entry[0]) <= CACHED_CHUNK_BYTES
        )
        cache.update(islice(cacheable, CACHED_CHUNKS - len(cache)))

        encoded, separator = [], pa.scalar(b"", ids.type)
        for batch_slice in slice_by_size(
            np.diff(chunk_indices.offsets), CHUNKS_AT_ONCE
        ):
            offsets = chunk_indices[batch_slice].offsets.to_numpy()
            id_lists = pa.ListArray.from_arrays(
                offsets - offsets[0], ids.take(chunk_indices[batch_slice].flatten())
            )
            encoded += pc.binary_join(id_lists, separator).to_pylist()
        return encoded

    def _numbered_chunks(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Split and dictionary-encode texts, returning the distinct chunks and a list of chunk indices per text."""
        if self._drops_space:
            chunk_lists = split_words_with_end_marker(texts)
        else:
            chunk_lists = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1), texts.fill_null("")
            )
        dict_encoded = chunk_lists.flatten().dictionary_encode()
        chunks = dict_encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return chunks, pa.ListArray.from_arrays(
            chunk_lists.offsets, dict_encoded.indices
        )

    def encode_chunks(self, chunks: Iterable[bytes]) -> dict[bytes, bytes]:
        chunks, encoded = list(chunks), {}
        for batch_slice in slice_by_size(
            np.fromiter(map(len, chunks), np.int64) + 1, INDEX_SYMBOLS
        ):
            word_lists = [self._words(chunk) for chunk in chunks[batch_slice]]
            unique_words = list(set().union(*word_lists))
            get_ids = dict(
                zip(unique_words, self._encode_words(unique_words))
            ).__getitem__
            encoded.update(
                zip(
                    chunks[batch_slice],
                    (b"".join(map(get_ids, words)) for words in word_lists),
                )
            )
        return encoded

    def decode(self, packed: list[bytes]) -> list[str]:
        ids = np.minimum(np.frombuffer(b"".join(packed), ID), len(self._tokens))
        valid = self._is_token[ids]
        offsets = np.append(0, valid.cumsum())[
            np.cumsum([0, *map(len, packed)]) // ID.itemsize
        ]
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self._tokens.take(ids[valid])),
            self._separator,
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _words(self, chunk: bytes) -> tuple[str, ...]:
        text, words = chunk.decode(errors="replace"), []
        if self._is_plain(text):
            words = self._find_words(text.lower())
            if not chunk.isascii():
                words = [
                    word.encode().decode("latin-1").translate(self._character_of_byte)
                    for word in words
                ]
            return tuple(words)
        for segment in self._around_specials(text):
            if segment in self._specials:
                words.append(self._specials[segment])
            elif segment:
                words += [word for word, _ in self._split(self._normalize(segment))]
        return tuple(words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), ID)
        word_ends = np.fromiter(map(len, words), np.int64).cumsum() - 1
        symbols = self._inner[code_points].astype(np.int32)
        symbols[word_ends] = self._final[code_points[word_ends]]
        self._merge(symbols, word_ends)
        is_token = symbols != NONE
        packed = symbols[is_token].astype(ID).tobytes()
        byte_ends = is_token.cumsum()[word_ends] * ID.itemsize
        return [packed[start:end] for start, end in pairwise([0, *byte_ends.tolist()])]

    def _merge(self, symbols: np.ndarray, word_ends: np.ndarray) -> None:
        """Apply all merges in place. The merged token replaces the left symbol, and the right is set to ``NONE``."""
        all_positions = np.arange(len(symbols), dtype=np.int32)
        next_pos = all_positions + 1
        prev_pos = all_positions - 1
        next_pos[word_ends], prev_pos[word_ends[:-1] + 1] = NONE, NONE
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(left_positions: np.ndarray) -> None:
            left_positions = left_positions[next_pos[left_positions] != NONE]
            pairs = (
                symbols[left_positions].astype(np.int64) << 32
                | symbols[next_pos[left_positions]]
            )
            order = pairs.argsort()
            pairs = pairs[order]
            left_positions = left_positions[order]
            starts = np.flatnonzero(np.diff(pairs, prepend=-2))
            pair_idx = self._pairs.searchsorted(pairs[starts])
            mergeable = self._pairs[pair_idx] == pairs[starts]
            ends = np.append(starts[1:], len(pairs))[: len(starts)]
            runs = zip(
                self._ranks[pair_idx[mergeable]].tolist(),
                starts[mergeable].tolist(),
                ends[mergeable].tolist(),
            )
            for rank, start, end in runs:
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(left_positions[start:end])

        index_pairs(all_positions)
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._merges[rank].tolist()
            # Drop stale entries where an earlier merge consumed either symbol.
            pos = np.concatenate(positions_by_rank.pop(rank))
            pos = pos[
                (symbols[pos] == left)
                & (next_pos[pos] != NONE)
                & (symbols[next_pos[pos]] == right)
            ]
            if not len(pos):
                continue
            if left == right:
                pos = _select_non_overlapping_pairs(np.unique(pos), next_pos)
            right_positions = next_pos[pos]
            symbols[pos], symbols[right_positions], next_pos[pos] = (
                merged,
                NONE,
                next_pos[right_positions],
            )
            non_final = pos[next_pos[pos] != NONE]
            prev_pos[next_pos[non_final]] = non_final
            predecessors = prev_pos[pos]
            index_pairs(np.concatenate([pos, predecessors[predecessors != NONE]]))


def _select_non_overlapping_pairs(
    positions: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Select every other pair in a run of identical symbols, starting with the first, as left-to-right merging does."""
    indices = np.arange(len(positions))
    overlaps = np.append(False, positions[1:] == after[positions[:-1]])
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
    ]
