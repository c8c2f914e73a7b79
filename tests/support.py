"""Helpers for building small tables, comparing results and simulating write failures."""

from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from math import isclose, sqrt
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelkin.sources.tables import SCHEMAS
from reelkin.storage.table import StoredTable

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_ratings_df(spark, rows):
    return make_df(spark, "user_id bigint, movie_id bigint, rating double", rows)


def write_tables(data_dir: Path, **tables) -> str:
    """Append one Parquet part file to each named input table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows),
            table_dir / f"part-{part_index:03d}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str, **dataframes) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir`` and over the named DataFrames."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for name, df in dataframes.items():
            conn.register(name, df.toArrow())
        return conn.sql(sql).to_arrow_table()


def fetch_sql_row(sql: str, data_dir: str, **dataframes) -> tuple:
    (row,) = collect_sorted_rows(run_sql(sql, data_dir, **dataframes))
    return tuple(int(value) if isinstance(value, Decimal) else value for value in row)


def collect_sorted_rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table, sorting by float columns last to tolerate rounding."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )

    def sort_key(value):
        return (value is not None, repr(value) if isinstance(value, list) else value)

    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in sort_columns])


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), expected_row


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0, "two empty results would prove nothing"
    assert_same_rows(actual, expected)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
    return a == b


def count_operator_output_rows(df, operator: str) -> int:
    """Run ``df`` and sum ``numOutputRows`` over plan nodes whose name contains ``operator``."""

    def sum_output_rows(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return sum_output_rows(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return sum_output_rows(node.plan())
        n_rows = (
            node.metrics().apply("numOutputRows").value() if operator in name else 0
        )
        return n_rows + sum(
            sum_output_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_output_rows(df._jdf.queryExecution().executedPlan())


def read_stored_table(spark, base_dir, name: str, **options):
    return StoredTable(spark, f"{base_dir}/{name}", **options).read()


def count_commits(base_dir, name: str) -> int:
    """Count the successful commits of a stored table."""
    return len(list((Path(base_dir) / name).glob("*/_SUCCESS")))


@contextmanager
def stopped_while_writing(table_name: str, after: int = 0):
    """Fail a write to ``table_name`` after ``after`` commits, and expect the job to raise.

    The failed write leaves its data files behind without a ``_SUCCESS`` marker.
    """
    original_commit = StoredTable._commit
    allowed_commits = iter(range(after))

    def failing_commit(table, *args):
        commit = original_commit(table, *args)
        if (
            table.path.endswith(f"/{table_name}")
            and next(allowed_commits, None) is None
        ):
            (Path(commit.path) / "_SUCCESS").unlink()
            raise RuntimeError("stopped for the test")
        return commit

    with mock.patch.object(StoredTable, "_commit", failing_commit):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def compute_exact_scores(rows) -> dict[tuple[int, int], dict]:
    """Compute each pair's reference strength and scores by brute force, using exact fractions."""
    ratings_by_user = defaultdict(list)
    co_ratings = defaultdict(list)
    for user, movie, rating in rows:
        ratings_by_user[user].append((movie, Fraction(str(rating))))
    for user_ratings in ratings_by_user.values():
        mean = sum(rating for _, rating in user_ratings) / len(user_ratings)
        for movie_a, a in user_ratings:
            for movie_b, b in user_ratings:
                if movie_a < movie_b:
                    co_ratings[movie_a, movie_b].append((a, b, mean))

    def cosine(points) -> float:
        norms = sum(a * a for a, _ in points) * sum(b * b for _, b in points)
        return sum(a * b for a, b in points) / sqrt(norms) if norms else 0.0

    def score_pair(points) -> dict:
        mean_a, mean_b = (
            sum(point[side] for point in points) / len(points) for side in (0, 1)
        )
        return {
            "strength": len(points),
            "cosine": cosine([(a, b) for a, b, _ in points]),
            "pearson": cosine([(a - mean_a, b - mean_b) for a, b, _ in points]),
            "half_centered": cosine([(a, b - mean) for a, b, mean in points]),
            "centered": cosine([(a - mean, b - mean) for a, b, mean in points]),
        }

    return {pair: score_pair(points) for pair, points in co_ratings.items()}
