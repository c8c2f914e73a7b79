"""Find candidate duplicate passages in a corpus and assign a grouping key shared by their copies.

Each sliding window of text has an anchor, a content-defined substring (minimizer), so identical
windows have identical anchors. Adjacent windows usually share an anchor, giving about one anchor
per 16 windows of 50 bytes. A window with a unique anchor cannot be a duplicate. The remaining
windows are keyed by their anchor's ``owner``, the minimum fragment ID containing that anchor. The
anchors of a duplicated passage share an owner, so the passage is not split across groups.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelkin.llm.batches import unflatten_bytes, flatten_bytes, find_run_starts
from reelkin.llm.frames import materialize_step
from reelkin.operators.frames import lookup_join
from reelkin.storage.folders import release_materialized

MAX_WINDOW_BYTES = 32_768

_WINDOW_BATCH_SIZE = 32_768
_TEXT_BYTES_PER_BUCKET = 4 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A run is ``count`` consecutive windows in a fragment that share an anchor.
_LOCATION_FIELDS = [("fragment", "<i8"), ("start", "<i2"), ("count", "<i2")]
_RUN_DTYPE = np.dtype([("anchor", "<i8"), *_LOCATION_FIELDS])
_FIRST_RUN_DTYPE = np.dtype(
    [("anchor", "<u4"), *_LOCATION_FIELDS, ("has_repeats", "?")]
)
_CANDIDATE_RANGE_SCHEMA = "fragment long, start short, count short, owner int"


def find_candidate_ranges(
    fragments_df: DataFrame, window_size: int, n_bytes: int
) -> DataFrame:
    """Return candidate duplicate ranges, each ``count`` windows from ``start`` in a ``fragment``.

    ``fragments_df`` must have ``fragment`` and ``bytes`` columns and fewer than 32,768 windows per
    row; ``n_bytes`` is its approximate total size. Identical windows fall in ranges with the same
    ``owner``.
    """
    n_buckets = max(1, ceil(n_bytes / _TEXT_BYTES_PER_BUCKET))
    runs_df = materialize_step(
        fragments_df.select("fragment", "bytes")
        # A task's shuffle output depends on its batches, so they must be deterministic on retry.
        .sortWithinPartitions("fragment")
        .mapInArrow(
            lambda batches: _bucket_anchor_runs(batches, window_size, n_buckets),
            "bucket long, runs binary",
        )
        .groupBy("bucket")
        .applyInArrow(_find_anchor_owners, f"{_CANDIDATE_RANGE_SCHEMA}, anchor long")
    )
    resolved_df = runs_df.filter("owner IS NOT NULL")
    owners_df = resolved_df.filter("anchor IS NOT NULL").select("anchor", "owner")
    duplicates_df = lookup_join(
        runs_df.filter("owner IS NULL").drop("owner"), owners_df, "anchor"
    )
    ranges_df = materialize_step(
        resolved_df.unionByName(duplicates_df)
        .drop("anchor")
        .hint("rebalance", "fragment")
        .sortWithinPartitions("fragment", "start")
        .mapInArrow(
            lambda batches: map(_merge_adjacent_runs, batches), _CANDIDATE_RANGE_SCHEMA
        )
        .distinct()
    )
    release_materialized(runs_df)
    return ranges_df


def _bucket_anchor_runs(
    batches: Iterator[pa.RecordBatch], window_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize the first run of each anchor in a batch into that anchor's hash bucket.

    The remaining runs of a frequent anchor would skew its bucket. They go to a negative bucket ID
    unique to the batch instead, and get their owner from a join whose partitions Spark can split.
    """
    for batch_index, batch in enumerate(batches):
        runs = np.concatenate(list(_iter_anchor_runs(batch, window_size)))
        runs["anchor"] %= n_buckets << 32
        runs = runs.take(np.argsort(runs["anchor"]))
        group_starts = find_run_starts(runs["anchor"])
        group_sizes = np.diff(group_starts, append=len(runs))
        min_fragments = np.repeat(
            np.minimum.reduceat(runs["fragment"], group_starts), group_sizes
        )
        first_indices = np.flatnonzero(runs["fragment"] == min_fragments)
        first_indices = first_indices[find_run_starts(runs["anchor"][first_indices])]

        first_runs = np.empty(len(first_indices), _FIRST_RUN_DTYPE)
        for field in _RUN_DTYPE.names:
            first_runs[field] = runs[field][first_indices]
        first_runs["has_repeats"] = group_sizes > 1
        buckets = runs["anchor"][first_indices] >> 32
        bucket_starts = find_run_starts(buckets)
        packed = unflatten_bytes(
            first_runs.view(np.uint8),
            np.append(bucket_starts, len(first_runs)) * first_runs.itemsize,
        )
        yield pa.record_batch(
            {"bucket": buckets[bucket_starts], "runs": packed.cast(pa.binary())}
        )

        overflow_bucket = -1 - (TaskContext.get().partitionId() << 32 | batch_index)
        yield pa.record_batch(
            {
                "bucket": [overflow_bucket],
                "runs": [np.delete(runs, first_indices).tobytes()],
            }
        )


def _iter_anchor_runs(batch: pa.RecordBatch, window_size: int) -> Iterator[np.ndarray]:
    data, offsets = flatten_bytes(batch["bytes"])
    fragment_ids = batch["fragment"].to_numpy()
    padded = np.append(data, np.zeros(window_size + 8, np.uint8))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    last_window_starts = offsets[1:] - window_size
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[last_window_starts + 1] = True

    for begin in range(0, len(data), _WINDOW_BATCH_SIZE):
        end = min(begin + _WINDOW_BATCH_SIZE, len(data))
        positions, width = _find_anchor_positions(
            words[begin:], end - begin, window_size
        )
        window_starts = np.flatnonzero(
            is_boundary[begin:end] | np.append(True, positions[1:] != positions[:-1])
        )
        anchors = _hash_anchors(
            words, positions[window_starts].astype(np.int64) + begin, width
        )
        window_starts = window_starts + begin
        rows = np.searchsorted(offsets, window_starts, "right") - 1
        in_bounds = window_starts <= last_window_starts[rows]

        run_starts = find_run_starts(anchors, rows, in_bounds)
        runs = np.empty(len(run_starts), _RUN_DTYPE)
        runs["anchor"], runs["fragment"] = (
            anchors[run_starts],
            fragment_ids[rows[run_starts]],
        )
        runs["start"] = window_starts[run_starts] - offsets[rows[run_starts]]
        runs["count"] = np.diff(window_starts[run_starts], append=end)
        yield runs.compress(in_bounds[run_starts])


def _find_anchor_positions(
    words: np.ndarray, n_windows: int, window_size: int
) -> tuple[np.ndarray, int]:
    """Return the start position of each window's anchor and the common anchor width.

    An anchor is slightly over half a window wide. It starts with the window's minimum-hash 5-byte
    n-gram, or ends with it if it would otherwise overrun the window (Groot Koerkamp and Pibiri,
    WABI 2024).
    """
    gram_size = min(5, window_size)
    width = (window_size + gram_size + 1) // 2
    n_grams = window_size - gram_size + 1
    hashes = words[: n_windows + n_grams - 1] * np.uint64(
        (_HASH_MULTIPLIER << 64 - 8 * gram_size) % 2**64
    )
    positions = np.arange(len(hashes), dtype=np.int32)
    min_keys = hashes.view("<i4")[1::2] & ~0xFFFF | positions
    span = 1
    while span < n_grams:
        step = min(span, n_grams - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    min_positions = min_keys & 0xFFFF
    overruns_window = min_positions - positions[:n_windows] > window_size - width
    return min_positions - overruns_window * np.int32(width - gram_size), width


def _hash_anchors(words: np.ndarray, positions: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(0, width, 8):
        byte_mask = np.uint64((1 << 8 * min(8, width - offset)) - 1)
        hashes = (hashes ^ words[positions + offset] & byte_mask) * np.uint64(
            _HASH_MULTIPLIER
        )
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)


def _find_anchor_owners(packs: pa.Table) -> pa.Table:
    """Deserialize one bucket, drop runs with a unique anchor and assign owners.

    Runs in negative buckets get a null owner, which a later join resolves. ``anchor`` is the join
    key, so it is set only on those runs and on one lookup row for each of their anchors.
    """
    bucket = packs["bucket"][0].as_py()
    packed = b"".join(packs["runs"].to_pylist())
    if bucket < 0:
        runs = np.frombuffer(packed, _RUN_DTYPE)
        owner = pa.nulls(len(runs), pa.int32())
        anchor = pa.array(runs["anchor"].copy())
    else:
        runs = np.frombuffer(packed, _FIRST_RUN_DTYPE)
        runs = runs.take(np.argsort(runs["anchor"]))
        group_sizes = np.diff(find_run_starts(runs["anchor"]), append=len(runs))
        runs = runs.compress(
            np.repeat(group_sizes > 1, group_sizes) | runs["has_repeats"]
        )
        group_starts = find_run_starts(runs["anchor"])
        min_fragments = np.minimum.reduceat(runs["fragment"], group_starts)
        owner = np.repeat(
            min_fragments.astype(np.int32), np.diff(group_starts, append=len(runs))
        )
        needs_join_key = np.zeros(len(runs), bool)
        needs_join_key[group_starts] = np.logical_or.reduceat(
            runs["has_repeats"], group_starts
        )
        anchor = pa.array(
            runs["anchor"].astype(np.int64) + (bucket << 32), mask=~needs_join_key
        )
    location_columns = {field: runs[field].copy() for field, _ in _LOCATION_FIELDS}
    return pa.table(location_columns | {"owner": owner, "anchor": anchor})


def _merge_adjacent_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent runs that have the same owner. The input must be sorted."""
    fragment, start, count, owner = (column.to_numpy() for column in runs.columns)
    stop = start + count
    cumulative_gaps = np.cumsum(start > np.roll(stop, 1))
    group_starts = find_run_starts(fragment, owner, cumulative_gaps)
    count = np.maximum.reduceat(stop, group_starts) - start[group_starts]
    return pa.record_batch(
        [fragment[group_starts], start[group_starts], count, owner[group_starts]],
        runs.schema.names,
    )
