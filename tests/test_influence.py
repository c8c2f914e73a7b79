"""Test that a pair's raters are matched in one movie's task, even when that movie is sliced."""

import re
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from reelkin.operators import influence
from reelkin.operators.neighbors import PEARSON_RULE
from reelkin.operators.pairs import PAIR_KEY, join_co_rated_cells
from reelkin.operators.similarity import build_metric_sums
from reelkin.session import setting
from tests.support import assert_same_rows, make_ratings_df


@pytest.fixture(scope="module")
def ratings(spark):
    samples = np.random.default_rng(8).random((400, 3)).tolist()
    rows = [(int(60 * u), int(12 * m**2), int(9 * r) / 2) for u, m, r in samples]
    return make_ratings_df(spark, rows)


def test_raters_are_matched_without_shuffle_by_user_and_movie(spark, ratings):
    plans = []
    original_materialize = influence.materialize

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        mock.patch.object(influence, "materialize", record_plan),
    ):
        influence.compute_neighbor_influence(
            ratings, replace(PEARSON_RULE, score_gt=0.0, strength_gt=2)
        )
    assert not re.search(r"hashpartitioning\([^)]*user_id", plans[-1])


@pytest.mark.parametrize("metric", ["pearson", "centered"])
def test_slicing_popular_movies_preserves_user_contributions(ratings, metric):
    sums = build_metric_sums([metric], 2)
    term_exprs = [f"{sql} AS {name}" for name, sql in sums.terms.items()]
    key_exprs = "a.movie_id AS movie_a", "b.movie_id AS movie_b"
    expected = join_co_rated_cells(ratings, sums).selectExpr(
        *key_exprs, "user_id", *term_exprs
    )
    totals = expected.selectExpr(*PAIR_KEY, "0 AS sums").distinct()
    with mock.patch.object(influence, "_ROWS_PER_SLICE", 25):
        contributions = influence._compute_user_contributions(ratings, totals, sums)
    assert_same_rows(contributions.select(*PAIR_KEY, "user_id", "own.*"), expected)
