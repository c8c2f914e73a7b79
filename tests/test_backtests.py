"""Test ranking metrics, preset backtests and recommender hyperparameter tuning."""

from datetime import datetime, timedelta, timezone
from math import log2

import pytest
from reelkin.operators.ratings import RATING_KEY
from reelkin.plans.tuning import NeighborListSettings, tune_recommender
from reelkin.sources.tables import read_ratings
from tests.support import read_stored_table, collect_sorted_rows

TIMED_RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp"
)


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset)


@pytest.mark.parametrize(
    ("strength_gt", "factor_grid", "winner"),
    [(10, (), "neighbors")],
)
def test_tuning_publishes_best_trial(
    spark, awkward_dir, tmp_path, strength_gt, factor_grid, winner
):
    trials = tune_recommender(
        spark,
        awkward_dir,
        str(tmp_path),
        list_grid=[
            NeighborListSettings("cosine", 1.0, 10),
            NeighborListSettings("pearson", 0.5, strength_gt),
        ],
        factor_grid=factor_grid,
    ).collect()
    (best_trial,) = [trial for trial in trials if trial.chosen]
    assert len(trials) == 2 * 2 * 2 + len(factor_grid)
    assert best_trial.family == winner
    assert best_trial.ndcg == max(trial.ndcg for trial in trials) > 0

    recommendations = read_stored_table(spark, tmp_path, "recommendations")
    assert recommendations.select("user_id").distinct().count() > 150
    assert recommendations.join(read_ratings(spark, awkward_dir), RATING_KEY).isEmpty()
