"""Bounding-box index that groups vectors into cells with tight upper bounds on dot products.

Vectors are bucketed by norm into shells that double in size, so the few high-norm vectors get the
finest cells. Each shell is recursively bisected along its first principal component. Each cell has
a bounding box aligned with its own principal axes, and no vector in the cell can score higher than
the box's highest-scoring corner.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log2,
)

# ``axes`` holds the concatenated half-extent vectors, from a box's centre to its faces.
BOUND_COLUMNS = ["longest", "center", "axes"]

_FIRST_SHELL_SIZE = 1024
_BANDS_PER_DOUBLING = 16
# Larger shells are hash-partitioned, and each partition is split into cells by a single task.
_VECTORS_PER_PART = 250_000
_CELLS_PER_PART = 128
_MIN_CELL_SIZE = 64
# Bounds are padded by this fraction of the maximum possible score to absorb rounding errors.
_BOUND_TOLERANCE = 1e-9
_BATCHES_PER_CHUNK = 8
_CELL_SCHEMA = (
    "cell int, item_ids array<bigint>, items array<double>, "
    "longest double, center array<double>, axes array<double>"
)

# The UDFs are closures, which are serialized by value, so executors need only NumPy and
# PyArrow and not this package.


def build_box_index(items: DataFrame) -> DataFrame:
    """Return each ``cell`` with its sorted ``item_ids``, ``items`` vectors and ``BOUND_COLUMNS``.

    The input must have ``id``, ``vector`` and ``length`` columns, and is scanned twice.
    """

    def split_into_cells(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("id")
        ids = partition["id"].to_numpy().astype(np.int64)
        vectors = (
            partition["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
        )
        max_cell_size = max(_MIN_CELL_SIZE, -(-len(ids) // _CELLS_PER_PART))
        pending, cells = [np.arange(len(ids))], []
        while pending:
            indices = pending.pop()
            points = vectors[indices]
            centered = points - points.mean(axis=0)
            _, axes = np.linalg.eigh(centered.T @ centered)
            if len(indices) > max_cell_size:
                sorted_indices = indices[
                    np.argsort(centered @ axes[:, -1], kind="stable")
                ]
                pending += map(np.sort, np.array_split(sorted_indices, 2))
                continue
            projected = points @ axes
            low = projected.min(axis=0)
            high = projected.max(axis=0)
            cells.append(
                {
                    "cell": np.int32(
                        partition["part"][0].as_py() * _CELLS_PER_PART + len(cells)
                    ),
                    "item_ids": ids[indices],
                    "items": points.ravel(),
                    "longest": np.linalg.norm(points, axis=1).max(),
                    "center": axes @ (low + high) / 2,
                    "axes": (axes * (high - low) / 2).T.ravel(),
                }
            )
        return pa.Table.from_pylist(cells)

    band = floor(_BANDS_PER_DOUBLING * log2(greatest("length", lit(1e-300))))
    banded = items.withColumn("band", band)
    joined = banded.join(broadcast(_assign_bands_to_parts(banded)), "band")
    salted = joined.selectExpr(
        "id", "vector", "first_part + pmod(xxhash64(id), n_parts) AS part"
    )
    return salted.groupBy("part").applyInArrow(split_into_cells, _CELL_SCHEMA)


def _assign_bands_to_parts(items: DataFrame) -> DataFrame:
    """Map each band to its shell's partitions. The range of doubles caps bands in the thousands."""
    cumulative_count = F.sum("count").over(Window.orderBy(desc("band")))
    shell = floor(log2(cumulative_count / _FIRST_SHELL_SIZE + 1))
    bands = items.groupBy("band").count().withColumn("shell", shell)
    n_parts = ceil(F.sum("count") / _VECTORS_PER_PART).alias("n_parts")
    shells = bands.groupBy("shell").agg(collect_list("band").alias("bands"), n_parts)
    first_part = F.sum("n_parts").over(Window.orderBy("shell")) - col("n_parts")
    with_offsets = shells.withColumn("first_part", first_part)
    return with_offsets.select("first_part", "n_parts", explode("bands").alias("band"))


def make_box_router(bounds: pa.Table, block_size: int):
    """Return a function that routes queries to the cells whose upper bound reaches their ``floor``.

    Each output row holds at most ``block_size`` queries.
    """
    cells = list(zip(*(bounds[name].to_numpy() for name in ("cell", *BOUND_COLUMNS))))

    def iter_query_blocks(queries: pa.Table) -> Iterator[dict]:
        vectors = (
            queries["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(queries), -1)
        )
        ids, depths, min_scores = (
            queries[name].to_numpy() for name in ("id", "depth", "floor")
        )
        norms = np.maximum(
            np.hypot.reduce(vectors, axis=1, initial=0), np.finfo(float).tiny
        )
        # Sort by normalised threshold, so the queries within a cell's norm bound form a prefix.
        order = np.argsort(min_scores / norms)
        thresholds = (min_scores / norms)[order]
        unit_vectors = (vectors / norms[:, None])[order]
        for cell, max_norm, center, axes in cells:
            tolerance = _BOUND_TOLERANCE * max_norm
            axes = axes.reshape(len(center), -1)
            eligible = unit_vectors[
                : np.searchsorted(thresholds, max_norm + tolerance, "right")
            ]
            upper_bounds = eligible @ center + np.abs(axes @ eligible.T).sum(axis=0)
            candidates = order[
                np.flatnonzero(upper_bounds + tolerance >= thresholds[: len(eligible)])
            ]
            for start in range(0, len(candidates), block_size):
                indices = candidates[start : start + block_size]
                yield {
                    "cell": cell,
                    "ids": ids[indices],
                    "vectors": vectors[indices].ravel(),
                    "depths": depths[indices],
                    "floors": min_scores[indices],
                }

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            blocks = iter_query_blocks(pa.Table.from_batches(chunk))
            while rows := list(islice(blocks, _CELLS_PER_PART)):
                yield pa.RecordBatch.from_pylist(rows)

    return route
