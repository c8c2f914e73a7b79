"""Exact substring deduplication: remove passages that also occur in an earlier document.

A suffix array of the whole corpus would not fit on one machine. Candidate passages are therefore
sharded so that equal windows are co-located (see ``anchors``), and a suffix array is built per
shard. Adjacent suffixes with a long enough common prefix are duplicates of the same window.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from reelkin.llm.anchors import MAX_WINDOW_BYTES, find_candidate_ranges
from reelkin.llm.batches import (
    to_binary_array,
    concat_ranges,
    configure_arrow_batch_size,
)
from reelkin.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    document_key_columns,
    materialize_step,
)
from reelkin.llm.suffix_array import build_lcp_array, build_suffix_array
from reelkin.operators.frames import lookup_join
from reelkin.storage.folders import release_materialized

_WINDOWS_PER_FRAGMENT = 8192
_MIN_SHARD_BYTES = 128 << 10

_MATCH_SCHEMA = pa.schema(
    dict.fromkeys([*DOCUMENT_KEY, "start", "stop"], pa.int64())
    | {"undecided": pa.binary()}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_CUT_RESULT_TYPE = pa.struct({"kept": pa.binary(), "spans": pa.list_(_SPAN_TYPE)})


class _Passage(NamedTuple):
    owner: int
    part: int | None
    text_hash: int
    doc_id: int
    start: int
    text: bytes


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Matching uses the full original UTF-8 texts, before any removal. Two columns are added or
    overwritten: ``kept``, the remaining bytes, and ``removed_spans``, the merged removed ranges as
    ``start`` and ``stop`` byte offsets. ``shard_bytes`` limits the size of each suffix array and
    does not affect the result.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other. Rows with a null id are excluded from matching. Empty input
    returns no rows.
    """
    with_result, result_col = _with_span_removal(
        docs, window, shard_bytes, whole_characters=False
    )
    result = col(result_col)
    return with_result.withColumns(
        {"kept": result["kept"], "removed_spans": result["spans"]}
    ).drop(result_col)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_bytes``, without adding any columns.

    Partially matched characters are removed entirely to keep the UTF-8 valid. Null text stays null.
    """
    with_result, result_col = _with_span_removal(
        docs, window, shard_bytes, whole_characters=True
    )
    text = when(isnotnull("text"), col(result_col)["kept"].cast("string"))
    return with_result.withColumn("text", text).drop(result_col)


def _with_span_removal(
    docs: DataFrame, window: int, shard_bytes: int, whole_characters: bool
) -> tuple[DataFrame, str]:
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"window must be from 1 to {MAX_WINDOW_BYTES}")
    configure_arrow_batch_size(docs.sparkSession)

    @arrow_udf(from_arrow_type(_CUT_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(to_binary_array(texts).to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _remove_spans(text, doc_spans or [], whole_characters)
                for text, doc_spans in rows
            ],
            _CUT_RESULT_TYPE,
        )

    with_spans, result_col = join_document_results(
        docs, _find_repeated_spans(docs, window, shard_bytes), "spans", "left"
    )
    return (
        with_spans.withColumn(result_col, remove_spans_udf("text", result_col)),
        result_col,
    )


def _find_repeated_spans(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return the sorted, possibly overlapping ``spans`` to remove from each affected document."""
    eligible_docs = docs.where(isnotnull("doc_id") & (octet_length("text") >= window))
    n_bytes = eligible_docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    fragments = _split_into_fragments(eligible_docs, window)
    candidate_ranges = find_candidate_ranges(fragments, window, n_bytes)
    matches = materialize_step(
        _extract_passages(candidate_ranges, fragments, window, shard_bytes)
        .distinct()
        .repartition("owner", "part")
        .sortWithinPartitions("owner", "part")
        .mapInArrow(
            lambda batches: (
                _find_shard_duplicates(shard, window)
                for shard in _group_into_shards(batches, shard_bytes)
            ),
            from_arrow_schema(_MATCH_SCHEMA),
        )
    )
    duplicates = matches.where("undecided IS NULL").drop("undecided")
    duplicates = duplicates.unionByName(
        _find_cross_part_duplicates(matches.where("undecided IS NOT NULL"), window)
    )
    spans = sort_array(collect_set(struct("start", "stop"))).alias("spans")
    spans_by_doc = materialize_step(duplicates.groupBy(DOCUMENT_KEY).agg(spans))
    release_materialized(candidate_ranges, matches)
    return spans_by_doc


def _slice_bytes(col_name: str, start: Column, length: Column | int) -> Column:
    return substring(col_name, start.cast("int") + 1, lit(length).cast("int"))


def _split_into_fragments(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded fragments that overlap so each window falls in exactly one."""
    offsets_expr = f"sequence(0, length(bytes) - {window}, {_WINDOWS_PER_FRAGMENT})"
    return (
        docs.select(*document_key_columns(), col("text").cast("binary").alias("bytes"))
        .selectExpr("*", f"explode({offsets_expr}) AS offset")
        .withColumn("fragment", xxhash64(*DOCUMENT_KEY, "offset"))
        .withColumn(
            "bytes",
            _slice_bytes("bytes", col("offset"), _WINDOWS_PER_FRAGMENT + window - 1),
        )
    )


def _extract_passages(
    candidate_ranges: DataFrame, fragments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Build ``_Passage`` rows. ``part`` salts owners larger than one shard and is otherwise null."""
    length = col("count") + (window - 1)
    part_counts = candidate_ranges.groupBy("owner").agg(
        ceil(F.sum(length) / shard_bytes).alias("n_parts")
    )
    candidate_ranges = lookup_join(
        candidate_ranges, part_counts.where("n_parts > 1"), "owner", "left"
    )
    return lookup_join(fragments, candidate_ranges, "fragment").select(
        "owner",
        pmod(xxhash64("fragment", "start"), "n_parts").alias("part"),
        *DOCUMENT_KEY,
        expr("offset + start AS start"),
        _slice_bytes("bytes", col("start"), length).alias("text"),
    )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[_Passage]]:
    """Batch sorted passages into shards without splitting any ``(owner, part)`` group."""
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    shard, size = [], 0
    for _, group in groupby(rows, key=lambda row: row[:2]):
        for passage in map(_Passage._make, group):
            shard.append(passage)
            size += len(passage.text)
        if size >= min(_MIN_SHARD_BYTES, shard_bytes):
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _find_shard_duplicates(shard: list[_Passage], window: int) -> pa.RecordBatch:
    """Find the spans that also occur in a document with a smaller id in the same shard.

    Unmatched spans of a salted owner may still have duplicates in another part, so they are also
    returned, with their bytes in ``undecided``.
    """
    text = np.frombuffer(b"".join(passage.text + b"\0" for passage in shard), np.uint8)
    sizes = np.array([len(passage.text) + 1 for passage in shard])
    passage_idx = np.repeat(np.arange(len(shard)), sizes)
    offset = concat_ranges(sizes)
    in_bounds = offset + window < sizes[passage_idx]
    doc_ids = np.repeat([passage.doc_id for passage in shard], sizes)

    suffix_array = build_suffix_array(text, window)
    group_starts = np.flatnonzero(build_lcp_array(text, suffix_array, window) < window)
    suffix_doc_ids = np.where(in_bounds, doc_ids, np.iinfo(np.int64).max)[suffix_array]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffix_array] = suffix_doc_ids > min_doc_ids

    def iter_span_rows(window_mask: np.ndarray, undecided: bool) -> Iterator[tuple]:
        boundaries = np.flatnonzero(np.diff(window_mask, prepend=False))
        run_starts = boundaries[::2]
        run_ends = boundaries[1::2] - 1
        spans = np.stack(
            [passage_idx[run_starts], offset[run_starts], offset[run_ends] + window],
            axis=1,
        )
        for idx, start, stop in spans.tolist():
            passage = shard[idx]
            content = passage.text[start:stop] if undecided else None
            yield passage.text_hash, passage.doc_id, passage.start + start, passage.start + stop, content

    is_salted = np.repeat([passage.part is not None for passage in shard], sizes)
    rows = [
        *iter_span_rows(in_bounds & is_duplicate, False),
        *iter_span_rows(in_bounds & ~is_duplicate & is_salted, True),
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_MATCH_SCHEMA)))


def _find_cross_part_duplicates(undecided: DataFrame, window: int) -> DataFrame:
    """Find windows that are the earliest in their part but have a smaller ``doc_id`` in another."""
    windows = undecided.selectExpr(
        "*", f"explode(sequence(start, stop - {window})) AS place"
    )
    windows = windows.select(
        *DOCUMENT_KEY,
        "place",
        _slice_bytes("undecided", expr("place - start"), window).alias("content"),
    )
    doc_id_bounds = windows.groupBy("content").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_windows = lookup_join(
        windows, doc_id_bounds.where("earliest < latest"), "content"
    )
    duplicates = shared_windows.where("doc_id > earliest")
    return duplicates.selectExpr(
        *DOCUMENT_KEY, "place AS start", f"place + {window} AS stop"
    )


def _remove_spans(
    text: bytes, spans: Iterable[dict], whole_characters: bool
) -> tuple[bytes, list[tuple]]:
    """Remove sorted spans from ``text`` and return the remaining bytes and the merged spans."""
    boundaries = []
    for span in spans:
        start, stop = span["start"], span["stop"]
        while whole_characters and start > 0 and _is_utf8_continuation(text[start]):
            start -= 1
        while (
            whole_characters and stop < len(text) and _is_utf8_continuation(text[stop])
        ):
            stop += 1
        if boundaries and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], stop)
        else:
            boundaries += [start, stop]
    kept_ranges = zip([0, *boundaries[1::2]], [*boundaries[::2], len(text)])
    return b"".join(text[start:stop] for start, stop in kept_ranges), list(
        zip(boundaries[::2], boundaries[1::2])
    )


def _is_utf8_continuation(byte: int) -> bool:
    return byte & 0xC0 == 0x80
