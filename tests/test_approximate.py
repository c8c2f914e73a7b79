"""Test the accuracy of approximate jobs against exact results."""

import os
from pathlib import Path

import pytest

from reelkin.operators.approximate import (
    estimate_similarities,
    build_sampled_sums,
    find_shared_audience_pairs,
)
from reelkin.operators.pairs import join_co_rated_cells
from reelkin.operators.similarity import similarities, build_metric_sums
from reelkin.plans import approximate, approximate_sql
from reelkin.sources.tables import read_ratings
from tests.support import (
    make_ratings_df,
    count_operator_output_rows,
    run_sql,
    fetch_sql_row,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_dir():
    """Return a dataset where several movies have enough ratings to trigger default sampling."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir", "large_dir"], indirect=True
)
def test_approx_neighbors_are_within_tolerance(spark, data_dir):
    n_exact, n_found, n_matched, n_close = fetch_sql_row(
        f"""SELECT count(e.score), count(f.score), count(e.score + f.score),
               count_if(abs(e.score - f.score) <= 0.01 AND abs(f.strength / e.strength - 1) <= 0.1)
        FROM ({approximate_sql.COSINE_NEIGHBORS_SQL}) e
        FULL JOIN found f USING (movie_id, neighbor_id)""",
        data_dir,
        found=approximate.approx_neighbors_all_movies(spark, data_dir),
    )
    assert n_matched >= 0.9 * max(n_exact, n_found) > 0
    assert n_close >= 0.95 * n_found


def test_sampling_only_affects_pairs_of_popular_movies(spark, sample_dir):
    ratings = read_ratings(spark, sample_dir)
    popular_movies = {
        movie
        for movie, n in collect_sorted_rows(ratings.groupBy("movie_id").count())
        if n > 600
    }
    exact = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(similarities(ratings, "cosine", 50))
    }
    sampled = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimate_similarities(ratings, "cosine", 0, 1000)
        )
    }
    inexact_pairs = [pair for pair in exact if sampled[pair] != exact[pair]]
    assert inexact_pairs
    for pair in inexact_pairs:
        assert popular_movies.issuperset(pair)
        assert sampled[pair][0] == pytest.approx(exact[pair][0], abs=0.01)
        assert sampled[pair][1] == pytest.approx(exact[pair][1], rel=0.1)


def test_popular_movie_pairs_are_sampled_before_join(spark):
    ratings = spark.range(5000).selectExpr(
        "id AS user_id",
        "explode(sequence(1L, 6L)) AS movie_id",
        "4D AS rating",
        "5000 AS n_rows",
    )
    joined = join_co_rated_cells(
        ratings, build_sampled_sums(build_metric_sums(["cosine"]), raters_per_movie=500)
    )
    assert count_operator_output_rows(joined, "Join") == pytest.approx(
        500 * 15, rel=0.2
    )


def test_duplicate_ratings_do_not_trigger_sampling_of_unpopular_movies(spark):
    rows = [
        (user, movie, 1.0 + (user + movie) % 5)
        for user in range(80)
        for movie in (1, 2)
    ]
    ratings = make_ratings_df(spark, rows + [(0, 3, 4.0)] * 20_000)
    exact = similarities(ratings, "cosine", 50)
    assert collect_sorted_rows(
        estimate_similarities(ratings, "cosine", 50)
    ) == collect_sorted_rows(exact)


def test_whole_vector_cosine_precision_and_recall(spark, data_dir):
    n_high_score, n_high_score_found, n_found, n_correct = fetch_sql_row(
        f"""SELECT count_if(e.score >= 0.6), count(f.score) FILTER (e.score >= 0.6),
               count(f.score), count_if(abs(e.score - f.score) < 1e-9 AND f.score >= 0.5)
        FROM ({approximate_sql.WHOLE_VECTOR_COSINE_SQL}) e
        FULL JOIN found f USING (movie_a, movie_b)""",
        data_dir,
        found=approximate.approx_whole_vector_cosine(spark, data_dir),
    )
    assert n_high_score_found >= 0.95 * n_high_score > 0
    assert n_correct == n_found


def test_shared_audience_precision_and_recall(spark, data_dir):
    exact = set(
        collect_sorted_rows(run_sql(approximate_sql.SHARED_AUDIENCE_SQL, data_dir))
    )
    actual = collect_sorted_rows(
        approximate.approx_shared_audience_pairs(spark, data_dir)
    )
    assert exact.issuperset(actual)
    assert len(actual) >= 0.95 * len(exact) > 0


def test_shared_audience_recall_at_jaccard_threshold(spark):
    rows = [
        (100 * pair + user, 2 * pair + side, 3.0)
        for pair in range(200)
        for side in (0, 1)
        for user in range(6 * side, 6 * side + 18)
    ]
    actual = collect_sorted_rows(
        find_shared_audience_pairs(make_ratings_df(spark, rows), 10, 0.5)
    )
    assert {row[2:] for row in actual} == {(12, 0.5)}
    assert len(actual) >= 198


def test_score_quantiles_have_bounded_rank_error(spark, data_dir):
    exact = run_sql(approximate_sql.STRONG_PAIR_SCORES_SQL, data_dir)
    quantiles = collect_sorted_rows(approximate.approx_score_quantiles(spark, data_dir))
    assert len(quantiles) == 28
    for metric, pct, score, n_pairs in quantiles:
        sorted_scores = sorted(exact[metric].to_pylist())
        ranks = [
            rank for rank, value in enumerate(sorted_scores, start=1) if value == score
        ]
        assert n_pairs == len(sorted_scores)
        assert (
            min(abs(rank - n_pairs * pct / 100) for rank in ranks) <= n_pairs / 200 + 1
        )


def test_audience_counts_are_exact_and_partner_counts_within_tolerance(spark, data_dir):
    counts_match, close_fraction = fetch_sql_row(
        f"""SELECT
               bool_and((e.n_ratings, e.n_raters) IS NOT DISTINCT FROM (f.n_ratings, f.n_raters)),
               avg((abs(e.n_partners - f.n_partners) <= greatest(2, 0.05 * e.n_partners))::INT)
        FROM ({approximate_sql.AUDIENCE_AND_PARTNERS_SQL}) e FULL JOIN found f USING (movie_id)""",
        data_dir,
        found=approximate.approx_audience_and_partners(spark, data_dir),
    )
    assert counts_match
    assert close_fraction >= 0.95
