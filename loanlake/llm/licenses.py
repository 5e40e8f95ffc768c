"""Detect license notices using templates with markup similar to the SPDX License List's.

A template consists of required text and two kinds of regions:

- ``<<beginOptional>>...<<endOptional>>`` may be omitted as a whole, and may contain nested regions.
- ``<<var;name="holder";match=".{1,15}">>`` matches any 1 to 15 words, and ``match="a|b c"`` matches either phrase.

All templates are compiled into one automaton with a state per word. Required words must match exactly, ignoring case
and separators. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, exists, size, sort_array, when

from loanlake.llm.arrays import run_start_mask, ranges
from loanlake.llm.documents import slice_batch, to_utf8_bytes, add_columns_in_batches
from loanlake.llm.license_texts import LICENSE_NAMES, TEMPLATES

# Score for a text that mentions a license by name but contains no notice.
NAME_MATCH_SCORE = 0.5
# Special symbols: an out-of-vocabulary word, the end of a text, and the wildcard used by replaceable regions.
OTHER, END, ANY = -1, -2, -3

_MATCHES_DDL = (
    "array<struct<label: string, is_notice: boolean, start: long, end: long>>"
)
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
) -> DataFrame:
    """Add ``n_words``, ``license_matches``, ``licenses`` (the sorted distinct labels) and ``license_score``.

    ``templates`` and ``names`` are (label, text) pairs. Each match has a label, ``is_notice`` (false for a name-only
    match), and zero-based word offsets ``start`` and ``end`` (exclusive). Matches contained in a longer match of the
    same template are dropped. The score is 1 for a notice, 0.5 for only a name, and 0 otherwise.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each row is scanned in full
    and independently, regardless of its id. A null or empty text has no words or matches. Other columns pass through
    unless an added column has the same name. Invalid markup raises ``ValueError``.
    """
    patterns = [*templates, *names]
    automaton = TemplateAutomaton([pattern for _, pattern in patterns])
    labels = pa.array([label for label, _ in patterns], pa.string())
    num_notices = len(templates)

    def scan_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for rows in (rows for batch in batches for rows in slice_batch(batch, "text")):
            symbols = automaton.read(to_utf8_bytes(rows["text"]))
            doc_offsets = np.append(0, np.flatnonzero(symbols == END) + 1)
            template_id, start, end = automaton.search(symbols)
            doc_start = doc_offsets[doc_offsets.searchsorted(start, side="right") - 1]
            fields = [
                labels.take(template_id),
                template_id < num_notices,
                start - doc_start,
                end - doc_start,
            ]
            matches = pa.StructArray.from_arrays(
                fields, ["label", "is_notice", "start", "end"]
            )
            yield rows, [
                np.diff(doc_offsets) - 1,
                pa.ListArray.from_arrays(start.searchsorted(doc_offsets), matches),
            ]

    matches_col = col("license_matches")
    score = when(exists(matches_col, lambda match: match["is_notice"]), 1.0).when(
        size(matches_col) > 0, NAME_MATCH_SCORE
    )
    scanned_df = add_columns_in_batches(
        docs, f"n_words long, license_matches {_MATCHES_DDL}", scan_batches
    )
    return scanned_df.withColumns(
        {
            "licenses": distinct_labels(matches_col),
            "license_score": score.otherwise(0.0),
        }
    )


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))


def _words(content: bytes) -> list[bytes]:
    return content.translate(_WORD_BYTES).split()


class TemplateAutomaton:
    """A position (Glushkov) automaton: each state consumes one symbol and lists its successors. The start state is 0."""

    def __init__(self, templates: Sequence[str]):
        self._vocabulary: dict[bytes, int] = {b"": END}
        self._reads, self._follows, accepting_states = [END], [[]], {}
        for template_id, template in enumerate(templates):
            accepting_states |= dict.fromkeys(self._compile(template), template_id)
        self._symbols = np.array(self._reads)
        self._accepts = np.array(
            [accepting_states.get(state, -1) for state in range(len(self._reads))]
        )
        self._offsets = np.cumsum([0, *map(len, self._follows)])
        self._targets = np.fromiter(chain.from_iterable(self._follows), np.int64)

    def _compile(self, template: str) -> set[int]:
        """Add a template's states and return its accepting states."""
        end_states, optional_stack = {0}, []
        for i, part in enumerate(re.split(r"<<(.*?)>>", template, flags=re.DOTALL)):
            if i % 2 == 0:
                end_states = self._add_wording(part, end_states)
            elif part == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif region := re.fullmatch(r'var;.*match="(.*)"', part, re.DOTALL):
                end_states = self._add_replaceable(region[1], end_states)
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if (
            optional_stack
            or 0 in end_states
            or any(self._reads[state] == ANY for state in self._follows[0])
        ):
            raise ValueError(
                "a template must close its regions, have mandatory words, and not begin with free ones"
            )
        return end_states

    def _add_replaceable(self, pattern: str, end_states: set[int]) -> set[int]:
        if wildcard := re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern):
            states_by_length = [end_states]
            for _ in range(int(wildcard[2])):
                states_by_length.append(self._add_state(ANY, states_by_length[-1]))
            return set().union(*states_by_length[int(wildcard[1]) :])
        if re.search(r"[*+?(\[{\\]", pattern):
            raise ValueError(
                f"a region matches a number of words or a choice of wordings, not {pattern!r}"
            )
        return set().union(
            *(
                self._add_wording(alternative, end_states)
                for alternative in pattern.split("|")
            )
        )

    def _add_wording(self, text: str, end_states: set[int]) -> set[int]:
        for word in _words(text.encode()):
            end_states = self._add_state(
                self._vocabulary.setdefault(word, len(self._vocabulary)), end_states
            )
        return end_states

    def _add_state(self, symbol: int, sources: set[int]) -> set[int]:
        for source in sources:
            self._follows[source].append(len(self._reads))
        self._reads.append(symbol)
        self._follows.append([])
        return {len(self._reads) - 1}

    def read(self, texts: Sequence[bytes]) -> np.ndarray:
        """Encode the words of all texts as one array of symbols, with ``END`` after each text."""
        words = chain.from_iterable([*_words(content), b""] for content in texts)
        return np.fromiter(map(self._vocabulary.get, words, repeat(OTHER)), np.int64)

    def search(self, symbols: np.ndarray) -> np.ndarray:
        """Return the template id, start and end of each maximal match, sorted by start. Vectorized over start positions."""
        starts = np.flatnonzero(np.isin(symbols, self._symbols[self._follows[0]]))
        states = np.zeros_like(starts)
        candidates = [np.empty((3, 0), np.int64)]
        length = 0
        while len(starts):
            run, transition = ranges(self._offsets[states], self._offsets[states + 1])
            symbol = symbols[starts + length][run]
            expected = self._symbols[self._targets[transition]]
            is_match = (expected == symbol) | (expected == ANY) & (symbol != END)
            reached = np.unique(
                starts[run[is_match]] * len(self._reads)
                + self._targets[transition[is_match]]
            )
            (starts, states), length = np.divmod(reached, len(self._reads)), length + 1
            candidates.append(
                np.stack([self._accepts[states], starts, starts + length])[
                    :, self._accepts[states] >= 0
                ]
            )

        template_id, start, end = matches = np.hstack(candidates)
        template_id, start, end = matches = matches[
            :, np.lexsort((-end, start, template_id))
        ]
        maximal_matches = matches[
            :, run_start_mask(np.maximum.accumulate(template_id * len(symbols) + end))
        ]
        return maximal_matches[:, maximal_matches[1].argsort(kind="stable")]
