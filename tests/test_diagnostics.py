"""Test per-user influence and result shortfalls on inputs small enough to verify in Python."""

from itertools import product
from random import Random

import pytest

from reelkin.operators.influence import compute_neighbor_influence
from reelkin.operators.neighbors import NeighborRule
from reelkin.operators.shortfalls import explain_shortfalls
from reelkin.operators.similarity import METRICS
from reelkin.sources.tables import SCHEMAS
from tests.support import (
    compute_exact_scores,
    make_df,
    make_ratings_df,
    count_operator_output_rows,
    collect_sorted_rows,
)


@pytest.mark.parametrize("metric", METRICS)
def test_influence_matches_leave_one_user_out_scores(spark, metric):
    rng = Random(5)
    rows = [
        (rng.randrange(8), rng.randrange(3), rng.randrange(10, 50) / 10)
        for _ in range(40)
    ]
    outlier_rows = [(8, 0, 3e9), (8, 1, 2e9)]
    single_rater_rows = [(9, 10, 1.0), (9, 10, 2.0), (9, 11, 4.5)]
    rows += outlier_rows + single_rater_rows
    rule = NeighborRule(metric, score_gt=-2.0, strength_gt=1)

    actual = collect_sorted_rows(
        compute_neighbor_influence(make_ratings_df(spark, rows), rule)
    )
    assert len(actual) == 8
    for movie, neighbor, _, _, *influence in actual:
        pair = min(movie, neighbor), max(movie, neighbor)
        trials = []
        for user in set.intersection(
            *({row[0] for row in rows if row[1] == m} for m in pair)
        ):
            scores_without_user = compute_exact_scores(
                [row for row in rows if row[0] != user]
            ).get(pair, {})
            trials.append(
                (
                    round(scores_without_user.get(metric, 0.0), 9),
                    user,
                    scores_without_user.get("strength", 0),
                )
            )
        n_critical = sum(strength <= 1 for _, _, strength in trials)
        expected = [
            len(trials),
            min(trials)[0],
            max(trials)[0],
            min(trials)[1],
            n_critical,
        ]
        assert influence == pytest.approx(expected, abs=2e-9)


def shortfalls(spark, partners: list[tuple], request_params: list[tuple]):
    """Explain shortfalls for ``(score_gt, strength_gt, top_k)`` requests on a single movie."""
    scores = [
        (1, neighbor_id, *partner) for neighbor_id, partner in enumerate(partners)
    ]
    requests = [
        (request_id, 1, "cosine", *params)
        for request_id, params in enumerate(request_params)
    ]
    return explain_shortfalls(
        make_df(spark, SCHEMAS["similar_requests"], requests),
        make_df(
            spark,
            "movie_id bigint, neighbor_id bigint, strength bigint, cosine double",
            scores,
        ),
    )


def test_shortfalls_report_cause_and_thresholds_needed_for_top_k(spark):
    partners = [(30, 0.9), (30, 0.4), (30, 0.4), (5, 0.8), (5, 0.7), (1, 0.1)]
    requests = [(0.5, 10, 1), (0.5, 10, 3), (0.2, 10, 4), (0.5, 10, 2**31 - 1)]
    assert collect_sorted_rows(shortfalls(spark, partners, requests)) == [
        (1, 6, 3, 1, "score", 0.4, 5),
        (2, 6, 3, 3, "strength", None, 5),
        (3, 6, 3, 1, "partners", None, None),
    ]
    assert collect_sorted_rows(shortfalls(spark, [], requests[:1])) == [
        (0, 0, 0, 0, "partners", None, None)
    ]
    assert shortfalls(spark, partners, []).isEmpty()


def test_requests_for_popular_movie_avoid_join_explosion(spark):
    partners = [(1 + i % 4, i / 50_000) for i in range(50_000)]
    requests = list(product([1 - step / 50_000 for step in range(50)], range(4), [10]))
    shortfalls_df = shortfalls(spark, partners, requests)
    assert (
        count_operator_output_rows(shortfalls_df, "Join")
        < len(partners) * len(requests) / 100
    )
    assert collect_sorted_rows(shortfalls_df.select("n_partners").distinct()) == [
        (50_000,)
    ]
