"""Shared utilities for the corpus operators: document keys, materialization and column helpers.

A document is keyed by its ``doc_id`` and a hash of its ``text``. This distinguishes rows with a
shared or null id, while exact duplicate rows count as one document.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from reelkin.operators.frames import lookup_join
from reelkin.session import run_jvm_gc_if_needed
from reelkin.storage.folders import materialize_measured

DOCUMENT_KEY = ["text_hash", "doc_id"]


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, computed from ``doc_id`` and ``text``."""
    return [
        xxhash64("text").alias("text_hash"),
        col("doc_id").cast("long").alias("doc_id"),
    ]


def join_document_results(
    docs: DataFrame, results: DataFrame, column: str, how: str
) -> tuple[DataFrame, str]:
    """Join a per-document result column to ``docs``; return the join and the column's new name."""
    hash_col, id_col, result_col = (
        unique_column_name(docs, name) for name in [*DOCUMENT_KEY, column]
    )
    results = results.select(*DOCUMENT_KEY, column).toDF(hash_col, id_col, result_col)
    left_hash, left_id = document_key_columns()
    join_condition = (left_hash == col(hash_col)) & left_id.eqNullSafe(col(id_col))
    return docs.join(results, join_condition, how).drop(hash_col, id_col), result_col


def split_skewed_ids(
    docs: DataFrame, skew_threshold: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return ``doc_id`` and ``text`` of the non-skewed and skewed rows, and the total row count.

    An id is skewed if it has more than ``skew_threshold`` rows. Skewed rows are reduced to one row
    per id and text, with a ``count`` that is partially aggregated before the shuffle. If no id is
    skewed, the second DataFrame is None and no text is shuffled.
    """
    rows = docs.select(col("doc_id").cast("long"), "text")
    keyed = rows.withColumn("key", struct("doc_id"))
    id_counts = keyed.groupBy("key").count()
    n_rows, max_count = id_counts.selectExpr(
        "nvl(sum(count), 0)", "nvl(max(count), 0)"
    ).first()
    if max_count <= skew_threshold:
        return rows, None, n_rows
    skewed_keys = materialize_step(id_counts.filter(col("count") > skew_threshold))
    skewed_counts = (
        lookup_join(keyed, skewed_keys, "key", "semi").groupBy("doc_id", "text").count()
    )
    return (
        lookup_join(keyed, skewed_keys, "key", "anti").drop("key"),
        skewed_counts,
        n_rows,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside an array lambda for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and release its upstream shuffle files."""
    return materialize_step_with_metric(df)[0]


def materialize_step_with_metric(
    df: DataFrame, metric_expr: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Like ``materialize_step``, but also return a SQL aggregate of the rows, or 0 if null."""
    materialized, metric = materialize_measured(df, metric_expr)
    run_jvm_gc_if_needed(df.sparkSession)
    return materialized, metric or 0
