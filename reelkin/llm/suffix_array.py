"""Task-local suffix array construction by two-stage sorting (Itoh and Tanaka, SPIRE 1999)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reelkin.llm.batches import concat_ranges, find_run_starts

_ROW_BATCH_SIZE = 16_384


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty byte array, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly, and they are
    placed at the end of their first byte's bucket. A single scan over the buckets then induces the
    order of the L-type suffixes, whose successors are smaller and therefore already placed.
    """
    run_starts = find_run_starts(text)
    run_lengths = np.diff(run_starts, append=len(text))
    run_is_s_type = np.append(text[run_starts[:-1]] < text[run_starts[1:]], False)
    s_suffixes = np.flatnonzero(np.repeat(run_is_s_type, run_lengths))
    s_suffixes = s_suffixes[
        np.argsort(_sliding_windows(text, depth)[s_suffixes].view(f"S{depth}").ravel())
    ]

    bucket_sizes = np.bincount(text, minlength=256)
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    cumulative_l_counts = np.cumsum(
        bucket_sizes - np.bincount(text[s_suffixes], minlength=256)
    )
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[text[s_suffixes]]] = (
        s_suffixes
    )
    next_free = bucket_starts.copy()

    def induce(suffixes: np.ndarray) -> None:
        suffixes = suffixes[np.argsort(text[suffixes], kind="stable")]
        counts = np.bincount(text[suffixes], minlength=256)
        suffix_array[np.repeat(next_free, counts) + concat_ranges(counts)] = suffixes
        next_free[:] += counts

    offset_in_run = concat_ranges(run_lengths)
    induce(np.array([len(text) - 1]))
    for byte in np.flatnonzero(bucket_sizes):
        # A run of this byte would be induced one suffix at a time, so insert it in a single batch.
        run_ends = suffix_array[bucket_starts[byte] : next_free[byte]]
        steps = concat_ranges(offset_in_run[run_ends]) + 1
        if len(steps):
            run_suffixes = np.repeat(run_ends, offset_in_run[run_ends]) - steps
            induce(run_suffixes[np.argsort(steps, kind="stable")])
        predecessors = (
            suffix_array[bucket_starts[byte] : bucket_starts[byte] + bucket_sizes[byte]]
            - 1
        )
        induce(predecessors[(predecessors >= 0) & (text[predecessors] > byte)])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, capped at ``depth``."""
    windows = _sliding_windows(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _ROW_BATCH_SIZE):
        prefixes = windows[suffix_array[start - 1 : start + _ROW_BATCH_SIZE]]
        mismatches = prefixes[1:] != prefixes[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _ROW_BATCH_SIZE] = mismatches.argmax(axis=1)
    return np.minimum(
        lcp, len(text) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    )


def _sliding_windows(text: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.append(text, np.zeros(width, np.uint8)), width)
