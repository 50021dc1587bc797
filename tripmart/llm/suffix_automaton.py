"""A word-level suffix automaton: a compact state machine that recognizes every substring of a set of passages.

It is built in one pass (Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985) and stored
in flat arrays, which are cheap to serialize and allow vectorized matching of many texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.words import Words, lookup_sorted, concat_ranges

# A symbol adds at most two states and three edges of 12 bytes each, and one offset in the vocabulary.
MAX_BYTES_PER_SYMBOL = 68

_LANE_WORDS = 128


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Return each state's edges, suffix link, longest substring length and first end position."""
    edges = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [0]

    def add_state(
        out_edges: dict[int, int], link: int, length: int, first_end: int
    ) -> int:
        edges.append(out_edges)
        links.append(link)
        lengths.append(length)
        first_ends.append(first_end)
        return len(edges) - 1

    last = 0
    for position, symbol in enumerate(symbols):
        state = last
        last = add_state({}, 0, position + 1, position)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                edges[target].copy(),
                links[target],
                lengths[state] + 1,
                first_ends[target],
            )
            links[last] = links[target] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = links[state]
    return edges, links, lengths, first_ends


@dataclass(frozen=True)
class SuffixAutomaton:
    """An array-backed suffix automaton with initial state 0.

    ``edges`` holds the sorted transition keys ``state << 32 | symbol``, and ``targets`` their destination states.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_labels: np.ndarray

    @classmethod
    def build(cls, passages: Words, labels: np.ndarray) -> SuffixAutomaton:
        """Build the automaton of ``passages``, given one integer label per word. Matches never span two passages."""
        boundaries = passages.bounds
        symbols = np.insert(passages.codes, boundaries, len(passages.vocabulary))
        edges, links, lengths, first_ends = _build_states(symbols.tolist())
        sources = np.repeat(np.arange(len(edges)), list(map(len, edges)))
        keys = sources << 32 | np.fromiter(
            chain.from_iterable(edges), np.int64, len(sources)
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, edges)), np.int32, len(sources)
        )
        order = np.argsort(keys)
        return cls(
            passages.vocabulary,
            keys[order],
            targets[order],
            np.maximum(np.array(links, np.int32), 0),
            np.array(lengths, np.int32),
            np.insert(labels, boundaries, 0).astype(np.int32)[first_ends],
        )

    def matching_statistics(
        self, texts: Words, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match of up to ``max_length`` words that ends at each word of each text.

        Returns the length of each match and the label of the last word of its first occurrence in the passages. The
        texts are split into lanes that start ``max_length - 1`` words early, and all lanes advance in lockstep.
        """
        unknown_symbol = len(self.vocabulary) + 1
        symbols = (
            pc.index_in(texts.vocabulary, self.vocabulary)
            .fill_null(unknown_symbol)
            .to_numpy()[texts.codes]
        )
        lane_counts = -(-texts.counts // _LANE_WORDS)
        text_start, text_stop = (
            np.repeat(bounds, lane_counts)
            for bounds in (texts.bounds[:-1], texts.bounds[1:])
        )
        lane_start = text_start + _LANE_WORDS * concat_ranges(
            np.zeros_like(lane_counts), lane_counts
        )
        cursor, lane_stop = np.maximum(
            lane_start - max_length + 1, text_start
        ), np.minimum(lane_start + _LANE_WORDS, text_stop)
        state, length = np.zeros((2, len(lane_start)), np.int64)
        lengths, labels = np.zeros((2, len(symbols)), np.int32)
        while len(cursor):
            target = lookup_sorted(
                self.edges,
                self.targets,
                state.astype(np.int64) << 32 | symbols[cursor],
                0,
            )
            advances = (target > 0) | (state == 0)
            state = np.where(advances, target, self.links[state])
            length = np.where(
                target > 0, np.minimum(length + 1, max_length), self.lengths[state]
            )
            # Truncating a match to max_length drops its first word, which may move it to the suffix link's state.
            state = np.where(
                self.lengths[self.links[state]] >= length, self.links[state], state
            )
            emit_mask = advances & (cursor >= lane_start)
            lengths[cursor[emit_mask]], labels[cursor[emit_mask]] = (
                length[emit_mask],
                self.first_labels[state[emit_mask]],
            )
            cursor = cursor + advances
            if not (active := cursor < lane_stop).all():
                cursor, lane_start, lane_stop, state, length = (
                    arr[active]
                    for arr in (cursor, lane_start, lane_stop, state, length)
                )
        return lengths, labels
