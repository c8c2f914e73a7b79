"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Document pieces are assigned to groups by a seeded hash, and each group is packed independently.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelkin.llm.batches import (
    concat_ranges,
    unflatten_bytes,
    flatten_bytes,
    configure_arrow_batch_size,
)
from reelkin.llm.bpe import BytePairCodec
from reelkin.llm.frames import split_skewed_ids
from reelkin.session import shuffle_partitions

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, tokens binary"
_PLACED_PIECE_SCHEMA = f"{_PIECE_SCHEMA}, sequence_id long, offset long"


class FirstFitBins:
    """An unbounded list of bins, with a tournament tree over free capacity for first-fit search."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._most_room = [0, capacity]

    def put(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits; return the bin index and the item's offset."""
        if size > self._capacity:
            raise ValueError(f"an item of {size} fits no bin of {self._capacity}")
        if self._most_room[1] < size:
            self._double()
        max_free, node = self._most_room, 1
        n_bins = len(max_free) // 2
        while node < n_bins:
            node = 2 * node + (max_free[2 * node] < size)
        placement = node - n_bins, self._capacity - max_free[node]
        max_free[node] -= size
        while node := node // 2:
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
        return placement

    def _double(self) -> None:
        n_bins = len(self._most_room) // 2
        max_free = (
            [0] * 2 * n_bins + self._most_room[n_bins:] + [self._capacity] * n_bins
        )
        for node in range(2 * n_bins - 1, 0, -1):
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
        self._most_room = max_free


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int,
    eos_id: int,
    docs_per_group: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document is tokenized and terminated with ``eos_id``, for a total of ``doc_tokens`` tokens.
    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. A
    piece covers ``length`` tokens from position ``start``, stored in ``tokens`` as little-endian
    uint32 values.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates and
    rows with a null id, and heavily duplicated rows are spread across all groups. Ties on length
    are broken by id, position and content, so the result does not depend on partitioning. Other
    columns are ignored, and empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    rows, n_rows = _with_copy_numbers(docs, docs_per_group)
    n_groups = lit(max(1, ceil(n_rows / docs_per_group)))
    pieces = rows.mapInArrow(
        lambda batches: _tokenize_into_pieces(batches, codec, capacity, eos_id),
        f"{_PIECE_SCHEMA}, copy long",
    )
    hash_bucket = pmod(xxhash64(lit(seed), "doc_id", "start", "tokens"), n_groups)
    return (
        pieces.withColumn("group", (hash_bucket + col("copy")) % n_groups)
        .drop("copy")
        .repartition("group")
        .sortWithinPartitions(
            "group", desc("length"), "doc_id", "start", "doc_tokens", "tokens"
        )
        .mapInArrow(
            lambda batches: _pack_first_fit(batches, capacity), _PLACED_PIECE_SCHEMA
        )
    )


def build_training_sequences(
    pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Build each sequence's ``input_ids``, padded to ``capacity``, and ordered ``piece_lengths``."""

    @arrow_udf("array<int>")
    def pad_udf(token_bytes: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(token_bytes)
        ids = np.full((len(token_bytes), capacity), pad_id, np.int32)
        ids[np.arange(capacity) < np.diff(offsets)[:, None] // 4] = data.view("<u4")
        return pa.ListArray.from_arrays(
            np.arange(len(token_bytes) + 1) * capacity, ids.ravel()
        )

    sorted_pieces = sort_array(collect_list(struct("offset", "length", "tokens")))
    token_bytes = aggregate(
        "pieces.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        pad_udf(token_bytes).alias("input_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _with_copy_numbers(docs: DataFrame, skew_threshold: int) -> tuple[DataFrame, int]:
    """Return ``doc_id``, ``text`` and ``copy`` for every row, and the total row count.

    Duplicate rows hash identically, so the rows of skewed ids are regenerated across many tasks
    with a sequential ``copy`` number that acts as a salt. All other rows have ``copy`` 0.
    """
    rows, skewed_counts, n_rows = split_skewed_ids(docs, skew_threshold)
    rows = rows.selectExpr("*", "0L AS copy")
    if skewed_counts is None:
        return rows, n_rows
    copy_expr = (
        f"explode(sequence(first, least(first + {skew_threshold}, count) - 1)) AS copy"
    )
    copies = (
        skewed_counts.selectExpr(
            "*", f"explode(sequence(0, count - 1, {skew_threshold})) AS first"
        )
        .repartition(shuffle_partitions(docs), "text", "first")
        .selectExpr("doc_id", "text", copy_expr)
    )
    return rows.unionByName(copies), n_rows


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec, capacity: int, eos_id: int
) -> Iterator[pa.RecordBatch]:
    encode = codec.encoder()
    for batch in batches:
        encoded = encode(batch["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        tokens = np.insert(encoded.values.to_numpy().astype("<u4"), offsets[1:], eos_id)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = (doc_tokens + capacity - 1) // capacity
        row_index = np.repeat(np.arange(len(batch)), n_pieces)
        start = concat_ranges(n_pieces) * capacity
        length = np.minimum(doc_tokens[row_index] - start, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_index),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[row_index],
                "tokens": unflatten_bytes(
                    tokens, 4 * np.append(0, np.cumsum(length))
                ).cast(pa.binary()),
                "copy": batch["copy"].take(row_index),
            }
        )


def _pack_first_fit(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack pieces presorted by group and descending length, keeping only the bins in memory."""
    current_group, bins = None, None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        pieces = zip(batch["group"].to_pylist(), batch["length"].to_pylist())
        for row_index, (group, length) in enumerate(pieces):
            if group != current_group:
                current_group = group
                bins = FirstFitBins(capacity)
            bin_index, offset = bins.put(length)
            placements[:, row_index] = group << 32 | bin_index, offset
        packed_batch = batch.drop_columns("group").append_column(
            "sequence_id", pa.array(placements[0])
        )
        yield packed_batch.append_column("offset", pa.array(placements[1]))
