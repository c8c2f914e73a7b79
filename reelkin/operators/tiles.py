"""Skew-resistant many-to-many joins that spread hot keys across tasks.

Adaptive query execution (AQE) splits partitions by input size. It cannot detect that a key with a
few thousand rows on each side produces millions of output rows, so these joins are partitioned by
output row count.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelkin.operators.frames import lookup_join
from reelkin.session import with_shuffle_partitions
from reelkin.storage.folders import materialize, materialize_measured

TILE_SIZE = 1024

_MAX_ROWS_PER_TASK = 4_000_000
_MIN_ROWS_PER_TASK = 100_000
_ROWS_PER_SHARE = 20_000


def estimate_num_partitions(spark: SparkSession, output_rows: float) -> int:
    """Estimate the partition count for a join that produces ``output_rows`` rows."""
    cores = spark.sparkContext.defaultParallelism
    core_aligned_partitions = cores * ceil(output_rows / _MAX_ROWS_PER_TASK / cores)
    return max(2, min(core_aligned_partitions, ceil(output_rows / _MIN_ROWS_PER_TASK)))


def make_salted_lookup(
    df: DataFrame, key: str, salt_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs ``lookup_join(df, lookup_df, key)`` with hot keys salted.

    Narrow rows compress so well that AQE leaves millions of rows with the same key in a single
    task. Key frequencies are computed once, and hot keys are salted with a hash of ``salt_col``.
    """
    salt_counts = df.groupBy(key).agg(
        F.ceil(count("*") / _ROWS_PER_SHARE).alias("n_shares")
    )
    hot_keys, n_hot_keys = materialize_measured(salt_counts.filter("n_shares > 1"))
    n_salts = expr("nvl(n_shares, 1)")

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(broadcast(hot_keys), key, "left")
        return with_salt_counts.select(*side.columns, salt.alias("share"))

    def salted_lookup(lookup_df: DataFrame) -> DataFrame:
        if not n_hot_keys:
            return lookup_join(df, lookup_df, key)
        salted = add_salt(df, pmod(xxhash64(salt_col), n_salts))
        replicated = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
        return lookup_join(salted, replicated, [key, "share"]).drop("share")

    return salted_lookup


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    *,
    tile_side: int = TILE_SIZE,
    partitions: int | None = None,
) -> DataFrame:
    """Inner join on ``keys``, returning each side's other columns as the structs ``a`` and ``b``.

    When a key has more than ``tile_side`` rows on one side, those rows are split into blocks by a
    hash of ``salt_cols``, which must exist on both sides. Each combination of a left and a right
    block is joined as a separate tile, so every match is emitted exactly once. Both inputs are
    counted first, so they are read more than once.
    """
    keys = list(keys)
    key_counts = (
        left.selectExpr(*keys, "1 AS in_a", "0 AS in_b")
        .union(right.selectExpr(*keys, "0", "1"))
        .groupBy(keys)
        .agg(F.sum("in_a").alias("rows_a"), F.sum("in_b").alias("rows_b"))
        .withColumn("longer_side", greatest("rows_a", "rows_b"))
    )
    output_rows, max_key_rows = key_counts.selectExpr(
        "sum(double(rows_a) * rows_b)", "max(longer_side)"
    ).first()
    partitions = partitions or estimate_num_partitions(
        left.sparkSession, output_rows or 0
    )
    if (max_key_rows or 0) <= tile_side:
        return partitioned_join(left, right, keys, partitions)

    hot_keys = materialize(key_counts.filter(col("longer_side") > tile_side))

    def assign_tiles(side: DataFrame, side_alias: str, other_alias: str) -> DataFrame:
        n_blocks, n_other_blocks = (
            expr(f"greatest(ceil(rows_{alias} / {tile_side}), 1)")
            for alias in (side_alias, other_alias)
        )
        return side.join(hot_keys, keys, "left").select(
            *side.columns,
            pmod(xxhash64(*salt_cols), n_blocks).alias(f"block_{side_alias}"),
            explode(sequence(lit(0), n_other_blocks - 1)).alias(f"block_{other_alias}"),
        )

    block_cols = ["block_a", "block_b"]
    joined = partitioned_join(
        assign_tiles(left, "a", "b"),
        assign_tiles(right, "b", "a"),
        keys + block_cols,
        partitions,
    )
    return joined.drop(*block_cols)


def partitioned_join(
    left: DataFrame, right: DataFrame, keys: list[str], partitions: int | None = None
) -> DataFrame:
    """Inner join on ``keys``, returning each side's other columns as the structs ``a`` and ``b``.

    If ``partitions`` is omitted, both inputs must already be partitioned by the join keys. A
    sort-merge join is forced because a broadcast join would concentrate the whole fan-out in the
    tasks that scan one side. A downstream shuffle uses at least as many partitions as the join.
    """
    if partitions:
        left, right = (side.repartition(partitions, *keys) for side in (left, right))

    def build_struct_sql(side: DataFrame, alias: str) -> str:
        fields = ", ".join(
            f"{alias}.{column}" for column in side.columns if column not in keys
        )
        return f"struct({fields}) AS {alias}"

    joined = left.alias("a").join(right.alias("b").hint("merge"), keys)
    joined = joined.selectExpr(
        *keys, build_struct_sql(left, "a"), build_struct_sql(right, "b")
    )
    return with_shuffle_partitions(joined, partitions)
