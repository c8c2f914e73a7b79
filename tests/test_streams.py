"""Tests that streaming results match batch results regardless of micro-batching or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import trunc
from reelkin.plans.loading_sql import COLLAPSED_CATALOG_SQL
from reelkin.sources.tables import read_table
from reelkin.storage.quarantine import quarantined
from reelkin.streaming import loading, results_sql, similarity, totals
from reelkin.streaming.batches import Pace
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    stopped_while_writing,
    read_stored_table,
    collect_sorted_rows,
    write_tables,
    count_commits,
)

_RATING_LINE_TABLES = ["spaced_rating_lines", "colon_rating_lines"]

# Each case is (job, reference SQL, streaming source tables, table whose write is interrupted).
STREAM_CASES = [
    (
        loading.stream_load_rating_lines,
        results_sql.FILE_TOTALS_SQL,
        _RATING_LINE_TABLES,
        "ratings",
    ),
    (loading.stream_catalog_upsert, COLLAPSED_CATALOG_SQL, ["movies"], "catalog"),
    (totals.stream_user_means, results_sql.USER_TOTALS_SQL, ["ratings"], "user_means"),
    (
        totals.stream_trending_movies,
        results_sql.TRENDING_MOVIES_SQL,
        ["ratings"],
        "trending",
    ),
    (
        totals.stream_rating_changes,
        results_sql.MOVIE_TOTALS_SQL,
        ["rating_changes"],
        "movie_totals",
    ),
    (
        similarity.stream_similarity_table,
        results_sql.STRONG_COSINES_SQL,
        ["ratings"],
        "cells",
    ),
    (
        similarity.stream_target_neighbors,
        results_sql.TARGET_TOP_TEN_SQL,
        ["ratings"],
        "top_movies",
    ),
    (
        similarity.stream_same_sitting_pairs,
        results_sql.SAME_SESSION_PAIRS_SQL,
        ["ratings"],
        "history",
    ),
    (
        similarity.stream_serve_requests,
        results_sql.ANSWER_LISTS_SQL,
        ["similar_requests"],
        "answers",
    ),
]

parametrize_streams = pytest.mark.parametrize(
    ("job", "sql", "streamed", "stopped_in"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)


@parametrize_streams
def test_stream_matches_sql_on_sample_tables(
    spark, sample_dir, job, sql, streamed, stopped_in
):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


@parametrize_streams
def test_stream_matches_sql_with_out_of_order_rows_and_restart(
    spark, tmp_path, job, sql, streamed, stopped_in
):
    tables = make_edge_case_tables()
    streamed_tables = {name: tables.pop(name) for name in streamed}
    for rows in streamed_tables.values():
        random.Random(5).shuffle(rows)
    data_dir = write_tables(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"

    def write_input_batch(batch_index: int) -> None:
        write_tables(
            data_dir,
            **{name: rows[batch_index::3] for name, rows in streamed_tables.items()},
        )

    def run_job():
        return job(spark, data_dir, str(output_dir), pace=Pace(files_per_batch=1))

    write_input_batch(0)
    write_input_batch(1)
    with stopped_while_writing(stopped_in, after=1):
        run_job()
    write_input_batch(2)
    assert_matches_sql(run_job(), sql, data_dir)

    # Simulate a crash between the sink write and the checkpoint commit, so Spark replays the batch.
    for commit_file in (output_dir / "progress" / "commits").glob("*2*"):
        commit_file.unlink()
    n_commits = count_commits(output_dir, stopped_in)
    assert_matches_sql(run_job(), sql, data_dir)
    assert count_commits(output_dir, stopped_in) == n_commits


def test_late_upsert_does_not_undo_delete(spark, tmp_path):
    micros_per_day = 86_400_000_000
    data_dir = write_tables(
        tmp_path / "in",
        ratings=[(1, 10, 2.0), (2, 10, 4.0), (1, 20, 3.0)],
        rating_changes=[
            (1, "delete", 1, 10, None, 2 * micros_per_day),
            (2, "delete", 1, 20, None, 2 * micros_per_day),
        ],
    )
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        totals.stream_rating_changes(spark, data_dir, output_dir)
    ) == [(10, 1, 4.0)]

    late_changes = [
        (3, "upsert", 1, 10, 5.0, micros_per_day),
        (4, "drop", 2, 10, 1.0, micros_per_day),
    ]
    write_tables(data_dir, rating_changes=late_changes)
    assert collect_sorted_rows(
        totals.stream_rating_changes(spark, data_dir, output_dir)
    ) == [(10, 1, 4.0)]
    change_log = read_stored_table(spark, output_dir, "changes")
    assert collect_sorted_rows(
        quarantined(change_log).select("change_id", "reason")
    ) == [(4, "unknown_op")]


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ratings=[(1, 10, 2.0)])
    write_tables(tmp_path / "staged", ratings=[(1, 20, 5.0)])
    (staged_file,) = (tmp_path / "staged").glob("*/*")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.stream_user_means, spark, data_dir, pace=Pace(poll_seconds=1)
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "in" / "ratings.parquet" / "later.parquet").hardlink_to(
                staged_file
            )
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(future.result()) == [(1, 2, 3.5, None)]


def test_stream_reads_source_partitioned_by_load_date(spark, awkward_dir, tmp_path):
    ratings = read_table(spark, awkward_dir, "ratings")
    ratings_by_year = ratings.withColumn("load_date", trunc("load_date", "year"))
    ratings_by_year.write.parquet(
        str(tmp_path / "ratings.parquet"), partitionBy="load_date"
    )
    user_means = totals.stream_user_means(spark, str(tmp_path))
    assert_matches_sql(user_means, results_sql.USER_TOTALS_SQL, awkward_dir)
