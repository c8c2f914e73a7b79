"""Extract conversations from reply trees by selecting each tree's best root-to-leaf paths.

Ancestors are found by pointer jumping with self-joins, so a tree of depth ``d`` takes about
``log2 d`` iterations, and no tree has to be collected into a single task.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    isnotnull,
    left,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reelkin.llm.frames import materialize_step_with_metric, materialize_step
from reelkin.operators.frames import lookup_join
from reelkin.operators.ranking import top_k
from reelkin.storage.folders import release_materialized

# Limit the sort key size, because Spark samples keys to choose range partition boundaries.
_TIEBREAK_PREFIX_CHARS = 32


def select_best_branches(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return each tree's best paths as ``conv_id``, ``branch``, ``turn``, ``role`` and ``text``.

    Messages need ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by highest mean ``score``, then highest ``n_turns``
    (both are also returned), then smallest leaf id. ``branch`` is 1-based and ``turn`` is 0-based.

    A message with a null or missing parent is a root. A null or NaN score counts as 0, and a null
    ``conv_id`` is treated as a regular tree. Duplicate ids are resolved by highest score, with ties
    broken by parent, role and text. Messages with a null id, or whose parent chain leads into a
    cycle, are excluded. Empty input returns no rows.
    """
    nodes = messages.filter("message_id IS NOT NULL").select(
        _node_key("message_id").alias("node"),
        when(isnotnull("parent_id"), _node_key("parent_id")).alias("up"),
        expr("coalesce(nanvl(double(score), 0D), 0D) AS total"),
        lit(1).cast("long").alias("length"),
        "role",
        "text",
    )
    deduplicated = top_k(
        nodes, ["node"], [desc("total"), "up", "role", "text"], 1
    ).drop("rank")
    nodes, n_replies = materialize_step_with_metric(deduplicated, "count(up)")
    *jump_tables, paths = _build_ancestor_tables(nodes.drop("role", "text"), n_replies)

    parents = nodes.filter("up IS NOT NULL").selectExpr("up AS node").distinct()
    leaves = paths.filter("up IS NULL").join(parents, "node", "anti")
    leaves = leaves.selectExpr(
        "node.conv_id", "node", "length AS n_turns", "total / length AS score"
    )
    order_by = [desc("score"), desc("n_turns"), "node"]
    path_cols = ["conv_id", "branch", "score", "n_turns"]
    turns = top_k(leaves, ["conv_id"], order_by, n_branches, "branch")
    turns = turns.selectExpr(*path_cols, "node", "n_turns - 1 AS turn")
    for level in reversed(range(len(jump_tables))):
        ancestors = jump_tables[level].filter("up IS NOT NULL").select("node", "up")
        stack_expr = f"stack(2, node, turn, up, turn - {2**level}) AS (node, turn)"
        turns = (
            lookup_join(turns, ancestors, "node", "left")
            .selectExpr(*path_cols, stack_expr)
            .filter("turn >= 0")
        )
    turns_with_text = lookup_join(
        materialize_step(turns), nodes.select("node", "role", "text"), "node"
    )
    release_materialized(*jump_tables, paths)
    return turns_with_text.select(
        "conv_id", "branch", "turn", "role", "text", "score", "n_turns"
    )


def to_reply_chains(turns: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Convert linear conversations into parent-linked messages for ``select_best_branches``.

    Each message replies to the previous one in ``turn`` order, nulls last. Ties are broken by role,
    text prefix, then a hash of the full text. Duplicate rows become separate messages.
    Conversations with more than ``range_rows`` rows are numbered in range partitions of about that
    size, which does not affect the result.
    """
    sort_cols = [
        F.col("turn"),
        F.col("role"),
        left("text", lit(_TIEBREAK_PREFIX_CHARS)),
    ]
    sort_key = struct(
        *(key for col in sort_cols for key in (col.isNull(), col)), xxhash64("text")
    )
    keyed = turns.select(
        struct("conv_id").alias("conv"), sort_key.alias("place"), "role", "text"
    )
    conv_sizes = keyed.groupBy("conv").count()
    large_convs, n_rows = materialize_step_with_metric(
        conv_sizes.filter(F.col("count") > range_rows), "sum(count)"
    )

    with_offsets = keyed.withColumn("before", lit(0).cast("long"))
    if n_rows:
        partitioned = _range_partition_turns(
            lookup_join(keyed, large_convs, "conv", "semi"), ceil(n_rows / range_rows)
        )
        with_offsets = lookup_join(
            with_offsets, large_convs, "conv", "anti"
        ).unionByName(partitioned)
    position = row_number().over(Window.partitionBy("conv", "before").orderBy("place"))
    message_id = (F.col("before") + position).alias("message_id")
    numbered = with_offsets.select("conv.conv_id", message_id, "role", "text")
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def _range_partition_turns(turns: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition turns and add ``before``, the conversation's row count in earlier partitions."""
    # Materialize so that duplicate rows keep the same row ids if a task is retried.
    turns = materialize_step(turns.withColumn("row_no", monotonically_increasing_id()))
    partitioned = turns.repartitionByRange(n_partitions, "conv", "place", "row_no")
    partitioned = materialize_step(
        partitioned.withColumn("range_no", spark_partition_id()).drop("row_no")
    )
    release_materialized(turns)
    running_total = F.sum("count").over(Window.partitionBy("conv").orderBy("range_no"))
    sizes = partitioned.groupBy("conv", "range_no").count()
    offsets = sizes.select(
        "conv", "range_no", (running_total - F.col("count")).alias("before")
    )
    return lookup_join(partitioned, offsets, ["conv", "range_no"]).drop("range_no")


def _node_key(id_col: str) -> Column:
    return struct("conv_id", F.col(id_col).alias("message_id"))


def _build_ancestor_tables(nodes: DataFrame, n_unresolved: int) -> list[DataFrame]:
    """Build jump tables, where table ``k`` maps each node to its ancestor ``2^k`` levels ``up``.

    ``up`` is null if the root is closer than that. ``length`` and ``total`` are the message count
    and score sum along the jump.
    """
    tables, prev_unresolved = [nodes], None
    # If an iteration resolves no path to its root, only cycles remain.
    while n_unresolved not in (0, prev_unresolved):
        table, prev_unresolved = tables[-1], n_unresolved
        ancestors = table.selectExpr("node AS up", "struct(up, length, total) AS above")
        extended = lookup_join(
            table.filter("up IS NOT NULL"), ancestors, "up", "left"
        ).selectExpr(
            "node",
            "above.up",
            "total + coalesce(above.total, 0) AS total",
            "length + coalesce(above.length, 0) AS length",
        )
        resolved = table.filter("up IS NULL")
        table, n_unresolved = materialize_step_with_metric(
            extended.unionByName(resolved), "count(up)"
        )
        tables.append(table)
    return tables
