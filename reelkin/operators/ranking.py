"""Top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

# The largest window limit that Spark pushes below the shuffle. This is the default value of
# spark.sql.optimizer.windowGroupLimitThreshold.
MAX_PUSHDOWN_LIMIT = 1000


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order``, with a 1-based rank in column ``name``.

    Because the limit is a literal, Spark applies it in every map task before the shuffle, so a
    skewed group never lands whole in one task. Above ``MAX_PUSHDOWN_LIMIT`` Spark skips this
    optimization, so rows are first ranked within each input partition.
    """
    if k > MAX_PUSHDOWN_LIMIT:
        with_partition_id = rows.withColumn("map_task", spark_partition_id())
        rows = _top_k_by_window(
            with_partition_id, [*keys, "map_task"], order, k, "place_in_task"
        ).select(rows.columns)
    return _top_k_by_window(rows, keys, order, k, name)


def _top_k_by_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= k)
