"""Sharding by consistent hashing with bounded loads (Mirrokni et al., SODA 2018).

Rows and the shards' virtual nodes are hashed onto a ring of cells. A row is assigned to the first
node clockwise whose shard has spare capacity. Overflow is computed from per-cell row counts, so the
rows themselves are shuffled only once. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from reelkin.llm.frames import materialize_step
from reelkin.operators.frames import union_all

# Capped because tables with one row per cell are broadcast.
_MAX_CELLS = 1 << 22
_COHORT_KEY = ["cell", "part"]


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring where each shard holds up to ``1 + slack`` times the average load.

    With zero slack, shard sizes differ by at most one row. To minimize row movement, keep
    ``virtual_nodes`` and ``cells`` fixed when changing the number of shards.
    """

    shards: int
    virtual_nodes: int = 256
    cells: int = 1 << 16
    slack: float = 0.0

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack of at least 0"
            )
        if not self.shards * self.virtual_nodes <= self.cells <= _MAX_CELLS:
            raise ValueError(
                f"cells must be from shards * virtual_nodes to {_MAX_CELLS}"
            )

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum row count of each shard."""
        base_capacity, remainder = divmod(
            n_rows + ceil(n_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def next_nodes(self, spark: SparkSession, shard_ids: list[int]) -> DataFrame:
        """Map each ``cell`` to the next of ``shard_ids`` clockwise and the ``distance`` to its node."""
        nodes = (
            spark.range(self.virtual_nodes, numPartitions=1)
            .withColumn("shard", explode(lit(shard_ids)))
            .groupBy(expr(f"pmod(xxhash64(shard, id), {self.cells}) AS node"))
            .agg(F.min("shard").alias("shard"))
        )
        prev_node_expr = f"coalesce(lag(node) OVER (ORDER BY node), max(node) OVER () - {self.cells})"
        return (
            nodes.selectExpr("*", f"node - {prev_node_expr} AS arc")
            .selectExpr("*", "explode(sequence(0, arc - 1)) AS distance")
            .selectExpr(
                f"pmod(node - distance, {self.cells}) AS cell", "shard", "distance"
            )
        )


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    keys: Sequence[str] = ("doc_id",),
    part_rows: int = 100_000,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index within the shard.

    A full shard keeps the rows closest to its nodes, and the rest overflow to the next shard. Null
    is a valid key. Rows with equal keys, including duplicate rows, get distinct slots in arbitrary
    order and may overflow into several shards. Cells with more than ``part_rows`` rows are salted
    and numbered in parts. Only ``keys`` affect the assignment. Input columns are preserved, except
    that ``shard`` and ``slot`` are overwritten. Empty input returns no rows.
    """
    keyed = df.select(
        struct("*").alias("row"),
        xxhash64(*keys).alias("key_hash"),
        monotonically_increasing_id().alias("row_no"),
    )
    # Materialize so that counting and assignment see exactly the same rows.
    materialized = materialize_step(keyed)
    with_cells = materialized.withColumn("cell", pmod("key_hash", lit(ring.cells)))
    part_counts = with_cells.groupBy("cell").agg(
        F.ceil(count("*") / part_rows).alias("n_parts")
    )
    salted = with_cells.join(
        broadcast(materialize_step(part_counts.filter("n_parts > 1"))), "cell", "left"
    )
    salted = salted.withColumn(
        "part", expr("pmod(xxhash64(row_no), coalesce(n_parts, 1))")
    )

    allocations = _allocate_cohorts(
        salted.groupBy(_COHORT_KEY).count(), ring, materialized.count()
    )
    rank = row_number().over(
        Window.partitionBy(_COHORT_KEY).orderBy("key_hash", "row_no")
    )
    assigned = (
        salted.withColumn("rank", rank)
        .join(allocations, _COHORT_KEY)
        .filter("rank - placed BETWEEN 1 AND taken")
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return assigned.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        expr("first_slot + rank - placed - 1 AS slot"),
    )


def _allocate_cohorts(
    cohort_counts: DataFrame, ring: HashRing, n_rows: int
) -> DataFrame:
    """Allocate shard slots to each ``(cell, part)`` cohort based on its row count.

    Each output row skips the cohort's first ``placed`` rows and assigns the next ``taken`` to
    ``shard``, starting at ``first_slot``. Every iteration but the last fills at least one shard.
    """
    capacities = ring.capacities(max(n_rows, 1))
    loads = [0] * ring.shards
    pending = cohort_counts.selectExpr(
        *_COHORT_KEY, "count AS n_waiting", "0L AS placed"
    )
    shard_window = Window.partitionBy("shard").orderBy("distance", *_COHORT_KEY)
    allocations = []
    while not allocations or sum(loads) < n_rows:
        available_shards = [
            shard for shard in range(ring.shards) if loads[shard] < capacities[shard]
        ]
        load, capacity = (
            expr(f"array({', '.join(f'{value}L' for value in values)})[shard]")
            for values in (loads, capacities)
        )
        remaining_capacity = greatest(capacity - col("first_slot"), lit(0))
        candidates = materialize_step(
            pending.join(
                broadcast(
                    ring.next_nodes(cohort_counts.sparkSession, available_shards)
                ),
                "cell",
            )
            .withColumn(
                "first_slot",
                load + F.sum("n_waiting").over(shard_window) - col("n_waiting"),
            )
            .withColumn("taken", least("n_waiting", remaining_capacity))
        )
        for shard, n_assigned in candidates.groupBy("shard").sum("taken").collect():
            loads[shard] += n_assigned
        allocations.append(candidates.filter("taken > 0"))
        pending = candidates.filter("taken < n_waiting").selectExpr(
            *_COHORT_KEY, "n_waiting - taken AS n_waiting", "placed + taken AS placed"
        )
    return union_all(allocations)
