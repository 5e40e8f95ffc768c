"""A minimal finite-state acceptor for sets of strings, and its composition with a single-edit transducer."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from loanlake.llm.arrays import run_start_mask, ranges

# The end-of-string label and the final state it leads to.
END, FINAL = 0, 0
_CODE_POINTS = 0x110000


class Acceptor:
    """A minimal deterministic acceptor for multiple string sets, with one initial state per set.

    Strings must be grouped by set and sorted by code point within each set; ``is_set_start`` marks the boundaries.
    ``skips`` holds the number of strings each arc skips, so its sum along a path is the string's index in the input
    (Lucchesi and Kowaltowski, 1993).
    """

    def __init__(self, strings: Sequence[str], is_set_start: np.ndarray):
        self.first_strings = np.flatnonzero(is_set_start)
        trie = _build_trie(strings, is_set_start)
        trie = trie[:, trie[0].argsort(kind="stable")]

        # Minimize bottom-up by merging nodes with identical outgoing arcs into one state (Revuz, 1992).
        state_ids = np.full(trie.shape[1] + len(self.first_strings), FINAL)
        unique_arcs = []
        num_states = 1
        for arcs in np.split(trie, np.flatnonzero(run_start_mask(trie[0]))[1:], axis=1):
            _, node, label, child, *_ = arcs
            node_starts = np.flatnonzero(run_start_mask(node))
            class_ids = _assign_run_ids(
                state_ids[child] * _CODE_POINTS + label, node_starts
            )
            is_new = run_start_mask(np.maximum.accumulate(class_ids))
            state_ids[node[node_starts]] = num_states + class_ids
            num_states += is_new.sum()
            unique_arcs.append(
                arcs[:, is_new.repeat(np.diff(node_starts, append=len(node)))]
            )

        _, node, self.labels, child, self.skips, string_counts = np.hstack(unique_arcs)
        self.initial = state_ids[: len(self.first_strings)]
        self.targets = state_ids[child]
        self.accepted = (
            np.bincount(state_ids[node], string_counts).astype(np.int64).clip(min=1)
        )
        self._keys = state_ids[node] * _CODE_POINTS + self.labels
        self.offsets = self._keys.searchsorted(np.arange(num_states + 1) * _CODE_POINTS)

    def arcs(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs of ``states`` as parallel arrays of indices into ``states`` and arc indices."""
        return ranges(self.offsets[states], self.offsets[states + 1])

    def find(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the arc for each (state, label) pair, returning a match mask and the arc indices."""
        keys = states * _CODE_POINTS + labels
        arcs = self._keys.searchsorted(keys).clip(max=len(self._keys) - 1)
        return self._keys[arcs] == keys, arcs

    def follow(self, indices: np.ndarray, arcs: np.ndarray) -> list[np.ndarray]:
        return [self.targets[arcs], indices + self.skips[arcs]]


def find_one_edit_pairs(
    acceptor: Acceptor, allow_append: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of string pairs at edit distance 1 within each set.

    Lazily expands the composition of the acceptor, a single-edit transducer and the acceptor again. The transducer
    copies a prefix, substitutes or inserts one label, then copies the suffix. Each pair is emitted once, shorter
    string first: the edit is at the first mismatch, substitutions must increase the label, and deletions are
    represented as inverse insertions. Insertion at the end of a string is only allowed where ``allow_append`` is set.
    """
    states = acceptor.initial
    indices = acceptor.first_strings
    # One column per edited path: input state, input string index, output state, output string index.
    edited = np.empty((4, 0), np.int64)
    while len(states) or edited.size:
        path, arcs = acceptor.arcs(states)
        has_next = acceptor.labels[arcs] != END
        states = states[path[has_next]]
        indices = indices[path[has_next]]
        arcs = arcs[has_next]
        next_states, next_indices = acceptor.follow(indices, arcs)

        path, higher_arcs = ranges(arcs + 1, acceptor.offsets[states + 1])
        substituted = np.stack(
            [
                next_states[path],
                next_indices[path],
                *acceptor.follow(indices[path], higher_arcs),
            ]
        )

        path, label, inserted = _extend_paths(
            acceptor, np.stack([states, indices, next_states, next_indices])
        )
        inserted = inserted[
            :,
            (label != acceptor.labels[arcs[path]])
            & ((label != END) | allow_append[inserted[1]]),
        ]

        # In a minimal acceptor, paths that converge on a state accept the same suffixes.
        edited = np.hstack([_extend_paths(acceptor, edited)[2], substituted, inserted])
        converged = edited[:, edited[0] == edited[2]]
        edited = edited[:, edited[0] != edited[2]]
        path, left = ranges(
            converged[1], converged[1] + acceptor.accepted[converged[0]]
        )
        yield left, left + (converged[3] - converged[1])[path]
        states, indices = next_states, next_indices


def _extend_paths(
    acceptor: Acceptor, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each path by every label both sides accept. Return the source path indices, labels and new paths."""
    path, right = acceptor.arcs(paths[2])
    is_shared, left = acceptor.find(paths[0][path], acceptor.labels[right])
    path = path[is_shared]
    left = left[is_shared]
    right = right[is_shared]
    extended = [
        *acceptor.follow(paths[1][path], left),
        *acceptor.follow(paths[3][path], right),
    ]
    return path, acceptor.labels[right], np.stack(extended)


def _build_trie(strings: Sequence[str], is_set_start: np.ndarray) -> np.ndarray:
    """Build a trie as an array with one column per arc.

    The rows are the source node's height, source node, label, child node, number of strings the arc skips and
    number of strings that traverse it.
    """
    labels = np.frombuffer(
        (chr(END).join(strings) + chr(END)).encode("utf-32-le"), "<u4"
    )
    ends = np.flatnonzero(labels == END)
    string_idx = np.arange(len(ends))
    cursor = np.append(0, ends[:-1] + 1)
    node = is_set_start.cumsum() - 1
    num_nodes = is_set_start.sum()
    levels = []
    while len(string_idx):
        label = labels[cursor]
        is_node_start = run_start_mask(node)
        is_arc_start = is_node_start | run_start_mask(label)
        node_starts = np.flatnonzero(is_node_start)
        arcs = np.flatnonzero(is_arc_start)
        parent = is_node_start.cumsum()[arcs] - 1
        child = num_nodes + is_arc_start.cumsum() - 1
        height = np.maximum.reduceat(ends[string_idx] - cursor, node_starts)[parent]
        counts = np.diff(arcs, append=len(string_idx))
        levels.append(
            np.stack(
                [
                    height,
                    node[arcs],
                    label[arcs],
                    child[arcs],
                    arcs - node_starts[parent],
                    counts,
                ]
            )
        )
        num_nodes += len(arcs)
        string_idx = string_idx[label != END]
        cursor = cursor[label != END] + 1
        node = child[label != END]
    return np.hstack(levels)


def _assign_run_ids(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Split ``values`` at ``starts`` and give identical runs the same ID, in order of first appearance."""
    offsets = np.append(starts, len(values)) * values.itemsize
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
    return runs.dictionary_encode().indices.to_numpy()
