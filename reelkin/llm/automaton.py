"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Arcs are labelled with tokens. Construction starts from one state that accepts any sequence of
single symbols, then applies one gadget per merge in rank order (Berglund, Martens and van der
Merwe, CIAA 2024). Every word and word prefix corresponds to exactly one accepting path, so encoding
only traverses arcs and does not need merge ranks.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise

import numpy as np

from reelkin.llm.batches import concat_ranges

Merge = tuple[int, int, int]

# With fewer active words than this, a vectorized NumPy step is slower than a scalar loop.
_SMALL_BATCH_WORDS = 8


class TokenAutomaton:
    """DFA transition tables. All arcs with a given token lead to the state with that token's ID."""

    def __init__(self, symbol_tokens: Sequence[int], merges: Sequence[Merge]):
        """Compile ``(left, right, merged)`` token IDs over an alphabet of single-symbol tokens."""
        n_tokens = 1 + max([*symbol_tokens, *(merged for _, _, merged in merges)])
        columns, gaps, token_symbols = _apply_merge_gadgets(
            symbol_tokens, merges, n_tokens
        )

        # Few arcs are missing per state, so store only the boundaries of the missing ranges (gaps).
        self._row_width = n_tokens + 1
        self._cell_type = np.min_scalar_type(self._row_width**2)
        self._columns = np.array(columns, self._cell_type)
        self._gap_edges = np.concatenate(
            [
                np.array(gaps[state], self._cell_type) + state * self._row_width
                for state in sorted(gaps)
            ]
        )
        self._lengths = np.array(
            [len(token_symbols.get(token, ())) for token in range(n_tokens)]
        )
        self._labels = _LabelTrie(token_symbols, len(symbol_tokens))

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        cells = states.astype(self._cell_type) * self._row_width + self._columns[tokens]
        return _searchsorted_in_key_order(self._gap_edges, cells, "right") % 2 == 0

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in ``symbols``, split at ``offsets``, into tokens and per-word offsets.

        Processing is vectorized across words, one symbol position at a time. From the state at each
        position, arcs whose labels match the next symbols determine the states at later positions.
        The few longest words are finished in a scalar loop.
        """
        lengths = np.diff(offsets)
        starts, tokens = self._labels.matches(symbols, np.repeat(offsets[1:], lengths))
        depths = concat_ranges(lengths).astype(
            np.min_scalar_type(lengths.max(initial=0))
        )[starts]
        order = np.argsort(depths, kind="stable")
        starts, tokens = starts[order], tokens[order]

        state_after = np.empty(len(symbols), np.int32)
        vectorized_depth = np.partition(
            np.append(lengths, [1] * _SMALL_BATCH_WORDS), -_SMALL_BATCH_WORDS
        )[-_SMALL_BATCH_WORDS]
        depth_offsets = [0, *np.cumsum(np.bincount(depths)[:vectorized_depth])]
        for depth, (begin, end) in enumerate(pairwise(depth_offsets)):
            positions = starts[begin:end]
            labels = tokens[begin:end]
            if depth:
                is_valid = self.has_arc(state_after[positions - 1], labels)
                positions = positions[is_valid]
                labels = labels[is_valid]
            state_after[positions + self._lengths[labels] - 1] = labels
        self._follow_singly(
            starts[depth_offsets[-1] :], tokens[depth_offsets[-1] :], state_after
        )

        is_token_end = self._accepted_paths(state_after, offsets)
        return state_after[is_token_end], np.append(0, np.cumsum(is_token_end))[offsets]

    def _follow_singly(
        self, starts: np.ndarray, tokens: np.ndarray, state_after: np.ndarray
    ) -> None:
        tables = self._gap_edges, self._columns, self._lengths, state_after
        gap_edges, columns, lengths, states = map(memoryview, tables)
        for start, token in zip(memoryview(starts), memoryview(tokens)):
            if (
                bisect_right(
                    gap_edges, states[start - 1] * self._row_width + columns[token]
                )
                % 2
                == 0
            ):
                states[start + lengths[token] - 1] = token

    def _accepted_paths(
        self, state_after: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token end positions by backtracking from the end of each word."""
        is_token_end = np.zeros(len(state_after), bool)
        lengths = self._lengths[state_after]
        word_starts = offsets[:-1]
        cursors = offsets[1:] - 1
        while (
            np.count_nonzero(is_active := cursors >= word_starts) >= _SMALL_BATCH_WORDS
        ):
            word_starts = word_starts[is_active]
            cursors = cursors[is_active]
            is_token_end[cursors] = True
            cursors = cursors - lengths[cursors]
        for word_start, cursor in zip(word_starts[is_active], cursors[is_active]):
            while cursor >= word_start:
                is_token_end[cursor] = True
                cursor -= lengths[cursor]
        return is_token_end


def _apply_merge_gadgets(
    symbol_tokens: Sequence[int], merges: Sequence[Merge], n_tokens: int
) -> tuple[list[int], dict[int, array], dict[int, tuple[int, ...]]]:
    """Return each token's table column, plus the state gaps and symbols of each reachable token.

    A merge gadget has two steps. It adds a ``merged`` arc parallel to each ``left, right`` path,
    then redirects the ``left`` arcs to a copy of their target state that has no ``right`` arc.

    The first step is logically a column copy but needs no work here: each token's column lies in a
    range reserved for its descendants (tokens that extend it through later merges), so a gap over
    that range already covers them.
    """
    subtree_sizes = [1] * n_tokens
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]

    columns = [0] * n_tokens
    range_ends = {}
    next_column = 0
    for token in symbol_tokens:
        columns[token], next_column = next_column, next_column + subtree_sizes[token]
        range_ends[token] = next_column
    gaps = {token: array("I") for token in symbol_tokens}
    token_symbols = {token: (symbol,) for symbol, token in enumerate(symbol_tokens)}

    for left, right, merged in merges:
        if merged in range_ends or left not in range_ends or right not in range_ends:
            raise ValueError(
                "every token must be made by one merge, before any merge uses it"
            )
        gap_start = columns[right]
        gap_stop = range_ends[right]
        range_ends[merged] = range_ends[left]
        columns[merged] = range_ends[left] = range_ends[left] - subtree_sizes[merged]
        if (
            left in gaps
            and right in gaps
            and bisect_right(gaps[left], gap_start) % 2 == 0
        ):
            gaps[merged], token_symbols[merged] = (
                gaps[right],
                token_symbols[left] + token_symbols[right],
            )
            gaps[left] = _insert_gap(gaps[left], gap_start, gap_stop)
    return columns, gaps, token_symbols


def _insert_gap(boundaries: array, start: int, stop: int) -> array:
    lo = bisect_left(boundaries, start)
    hi = bisect_right(boundaries, stop)
    new_boundaries = [
        boundary for boundary, index in ((start, lo), (stop, hi)) if index % 2 == 0
    ]
    return boundaries[:lo] + array("I", new_boundaries) + boundaries[hi:]


def _searchsorted_in_key_order(
    table: np.ndarray, keys: np.ndarray, side: str = "left"
) -> np.ndarray:
    """Run ``np.searchsorted``, looking up the keys in sorted order for better cache locality."""
    order = np.argsort(keys)
    positions = np.empty(len(keys), np.int64)
    positions[order] = np.searchsorted(table, keys[order], side)
    return positions


class _LabelTrie:
    """A symbol trie, stored as a transition table, that finds arc labels starting at a position."""

    def __init__(self, token_symbols: Mapping[int, tuple[int, ...]], n_symbols: int):
        transitions, node_tokens = {}, {}
        for token, symbols in token_symbols.items():
            node = 0
            for symbol in symbols:
                node = transitions.setdefault(
                    node * n_symbols + symbol, len(transitions) + 1
                )
            node_tokens[node] = token
        self._n_symbols = n_symbols
        cells = np.array(sorted(transitions))
        self._targets = np.array([transitions[cell] for cell in cells.tolist()])
        self._tokens = np.array(
            [node_tokens.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )

        # Bitmap of occupied cells. The number of set bits before a cell is its target's index.
        self._filled = np.zeros((len(transitions) + 1) * n_symbols // 64 + 1, np.uint64)
        np.bitwise_or.at(
            self._filled, cells >> 6, np.uint64(1) << (cells & 63).astype(np.uint64)
        )
        self._filled_so_far = np.cumsum(np.bitwise_count(self._filled), dtype=np.int32)

    def matches(
        self, symbols: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and tokens of all matches ending before ``limits[start]``."""
        starts, tokens = zip(*self._matches_by_length(symbols, limits))
        return np.concatenate(starts), np.concatenate(tokens)

    def _matches_by_length(
        self, symbols: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple]:
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for depth in count():
            cells = nodes * self._n_symbols + symbols.take(starts + depth, mode="clip")
            shifted_bits = self._filled[cells >> 6] >> (cells & 63).view(np.uint64)
            active = np.flatnonzero(
                (shifted_bits & np.uint64(1) == 1) & (starts + depth < limits[starts])
            )
            target_indices = self._filled_so_far[cells[active] >> 6] - np.bitwise_count(
                shifted_bits[active]
            )
            starts = starts[active]
            nodes = self._targets[target_indices]
            matched = np.flatnonzero(self._tokens[nodes] >= 0)
            yield starts[matched], self._tokens[nodes[matched]]
            if not len(starts):
                return
