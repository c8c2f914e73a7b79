"""Tests for batch jobs that are interrupted, rerun or given new input."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from reelkin.operators import similarity
from reelkin.operators.similarity import similarities
from reelkin.plans.presets import COSINE_FLAGS
from reelkin.plans.similar_movies import publish_neighbors
from reelkin.plans.similar_movies_sql import FLAG_RERANKED_NEIGHBORS_SQL
from reelkin.sources.tables import read_ratings, read_table, get_table_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    stopped_while_writing,
    read_stored_table,
    collect_sorted_rows,
    count_commits,
)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


def test_publish_reuses_completed_stages_and_commits_atomically(
    spark, awkward_dir, output_dir
):
    input_tables = ("spaced_rating_lines", "flag_catalog_lines")
    paths = [get_table_path(awkward_dir, name) for name in input_tables]
    stages = ("ratings", "catalog_lines", "similarities", "neighbors")
    publish_neighbors(spark, *paths, output_dir, COSINE_FLAGS)

    top_one_settings = COSINE_FLAGS.with_rule(k=1)
    with stopped_while_writing("neighbors"):
        publish_neighbors(spark, *paths, output_dir, top_one_settings)
    published = read_stored_table(spark, output_dir, "neighbors")
    assert_matches_sql(published, FLAG_RERANKED_NEIGHBORS_SQL, awkward_dir)

    republished = publish_neighbors(spark, *paths, output_dir, top_one_settings)
    assert collect_sorted_rows(republished.select("rank").distinct()) == [(1,)]
    assert [count_commits(output_dir, stage) for stage in stages] == [1, 1, 1, 2]


def test_centered_scores_before_and_after_use_separate_means(spark, awkward_dir):
    ratings = read_ratings(spark, awkward_dir)
    is_old = col("load_date") < date(2024, 1, 1)
    before_df, after_df = similarity.compute_similarities_before_and_after(
        ratings, is_old, "centered", 2
    )
    assert_same_rows(before_df, similarities(ratings.filter(is_old), "centered", 2))
    assert_same_rows(after_df, similarities(ratings, "centered", 2))
