"""Helpers for joining, filtering and creating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BROADCAST_KEYS = 3_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small. Otherwise adaptive query execution splits the
    skewed partition across tasks, but only if no aggregation before or after the join reuses its
    partitioning. Joining on a derived copy of the key prevents that reuse.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = [f"lookup_{key}" for key in join_keys]
    key_exprs = [
        f"greatest({key}, {key}) AS {alias}"
        for key, alias in zip(join_keys, key_aliases)
    ]
    value_cols = [column for column in lookup_df.columns if column not in join_keys]
    joined = df.selectExpr("*", *key_exprs).join(
        lookup_df.selectExpr(*key_exprs, *value_cols), key_aliases, how
    )
    return joined.drop(*key_aliases)


def broadcast_if_small(keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint to a narrow table of ids and numbers, unless ``n_keys`` is too large.

    Use this when the other side of the join is so much larger that Spark's auto-broadcast threshold
    is too conservative.
    """
    return broadcast(keys_df) if n_keys <= _MAX_BROADCAST_KEYS else keys_df


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df`` on all columns of ``keys_df``."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "semi")


def isin_with_pushdown(column: str, values: list[int]) -> Column:
    """Build an OR tree of short IN lists, as Parquet prunes a long list only by its min and max."""
    if len(values) <= 8:
        return col(column).isin(values)
    return isin_with_pushdown(column, values[::2]) | isin_with_pushdown(
        column, values[1::2]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession,
    schema: StructType | str,
    rows: Sequence[Mapping[str, object]] = (),
) -> DataFrame:
    """Create a small or empty DataFrame that can be read without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
