"""Near-duplicate detection by tiled pairwise comparison of SimHash fingerprints.

A tile is a bounded array of distinct fingerprints with the same popcount. Tiles are compared
exactly, using NumPy XOR and bit counts. Pairs of tiles whose popcounts differ by more than the
maximum Hamming distance are skipped, since they cannot contain a match.

To keep the cost linear, a large corpus is first split into overlapping pools by pigeonhole blocking
keys, and tiles are only compared within a pool. Matching fingerprints always share a pool.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from reelkin.llm.batches import to_binary_array, configure_arrow_batch_size
from reelkin.llm.frames import (
    DOCUMENT_KEY,
    join_document_results,
    document_key_columns,
    materialize_step_with_metric,
    materialize_step,
)
from reelkin.llm.pigeonhole import block_keys, build_block_masks
from reelkin.operators.components import find_component_roots
from reelkin.operators.frames import lookup_join
from reelkin.operators.ranking import top_k

_SEED = 42
_SHINGLE_BATCH_SIZE = 32_768
_COMPARISON_BATCH_SIZE = 65_536
_LINK_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash matching settings. ``tile_size`` and ``pool_size`` only affect performance."""

    shingle_words: int = 4
    max_distance: int = 4
    tile_size: int = 4096
    pool_size: int = 65_536


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component. Rows with a null id still
    link other rows, and ``component_id`` is null only if every id in the component is null.

    Null or blank text has fingerprint 0 and is matched as usual, and long texts are never
    truncated. Duplicate rows each get a result. Other columns are ignored, and empty input returns
    no rows.
    """
    members = _assign_components(docs, config)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(members, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, and arbitrarily
    among rows with the same id and text.
    """
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "text_hash", "count")).alias(
        "first"
    )
    copy_counts = (
        _assign_components(docs, config).groupBy("root", *DOCUMENT_KEY).count()
    )
    representatives = (
        copy_counts.groupBy("root").agg(first_doc).select("root", "first.*")
    )
    representatives, max_copies = materialize_step_with_metric(
        representatives, "max(count)"
    )
    deduplicated, root_col = join_document_results(
        docs, representatives, "root", "inner"
    )
    if max_copies > 1:
        deduplicated = top_k(deduplicated, [root_col], ["doc_id"], 1, name=root_col)
    return deduplicated.drop(root_col)


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``root``, its component's minimum fingerprint."""
    configure_arrow_batch_size(docs.sparkSession)
    fingerprint = _simhash_column(col("text"), config.shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize_step(docs.select(*document_key_columns(), fingerprint))
    edges = _build_tile_pairs(
        _build_tiles(fingerprints, config), config.max_distance
    ).mapInArrow(
        lambda batches: _compare_tiles(batches, config.max_distance),
        "high long, low long",
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "fingerprint")
    members = lookup_join(fingerprints, roots, "fingerprint", "left")
    return members.withColumn("root", coalesce("root", "fingerprint"))


def _simhash_column(text: Column, shingle_words: int) -> Column:
    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        values = [
            _compute_simhash(text, shingle_words)
            for text in to_binary_array(texts).to_pylist()
        ]
        return pa.array(values, pa.int64())

    return simhash_udf(text)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit fingerprint of the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _build_tiles(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Group distinct fingerprints into tiles keyed by ``pool``, ``ones`` (popcount) and ``tile_no``."""
    distinct, n_distinct = materialize_step_with_metric(
        fingerprints.select("fingerprint").distinct()
    )
    masks = build_block_masks(n_distinct, config.max_distance, config.pool_size)
    n_pools = max(1, ceil(n_distinct * len(masks) / config.pool_size))
    pools = [pmod(key, lit(n_pools)) for key in block_keys(col("fingerprint"), masks)]
    pooled = distinct.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(array_distinct(array(pools))).alias("pool"),
    )
    n_tiles = F.ceil(count("*") / config.tile_size).alias("n_tiles")
    pooled = lookup_join(
        pooled, pooled.groupBy("pool", "ones").agg(n_tiles), ["pool", "ones"]
    )
    tile_no = pmod(xxhash64("fingerprint"), "n_tiles").alias("tile_no")
    tiles = pooled.groupBy("pool", "ones", "n_tiles", tile_no)
    return materialize_step(tiles.agg(collect_list("fingerprint").alias("tile")))


def _build_tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return each unordered pair of tiles in a pool with popcounts within ``max_distance``."""
    candidates = tiles.selectExpr(
        "pool",
        "tile AS visitor",
        "ones AS own_ones",
        "tile_no AS own_no",
        f"explode(sequence(ones, ones + {max_distance})) AS ones",
    )
    tile_counts = tiles.select("pool", "ones", "n_tiles").distinct()
    probes = lookup_join(candidates, tile_counts, ["pool", "ones"]).selectExpr(
        "pool",
        "ones",
        "visitor",
        "explode(sequence(if(ones = own_ones, own_no, 0), n_tiles - 1)) AS tile_no",
    )
    # A broadcast join would run all comparisons in the few tasks that read the tiles.
    return probes.join(tiles.hint("merge"), ["pool", "ones", "tile_no"]).select(
        "visitor", "tile"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that connect all matches within the tile pairs, without emitting every pair."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for left, right in zip(*batch.columns):
            for pairs in _find_close_pairs(
                left.values.to_numpy(), right.values.to_numpy(), max_distance
            ):
                buffer.append(pairs)
                n_buffered += pairs.shape[1]
                if n_buffered > _LINK_BATCH_SIZE:
                    yield _build_star_links(np.hstack(buffer))
                    buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_links(np.hstack(buffer))


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    chunk_size = max(1, _COMPARISON_BATCH_SIZE // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        if distances.min() <= max_distance:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= max_distance), len(right)
            )
            yield np.stack([chunk[rows], right[columns]])


def _build_star_links(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce pairs to one edge from each fingerprint to the minimum of its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[root[is_non_root]]}
    )
