"""Test that pair sums are exact under every partitioning strategy."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id
from reelkin.operators.pairs import (
    CO_RATINGS,
    Pairing,
    join_co_rated_cells,
    count_shared_users,
    find_supported_movies,
)
from reelkin.operators.ratings import center_ratings, get_distinct_links
from reelkin.operators.similarity import (
    compute_pair_scores,
    similarities,
    compute_target_scores,
)
from reelkin.operators.tiles import tiled_join
from reelkin.storage.folders import materialize
from tests.support import (
    compute_exact_scores,
    make_df,
    make_ratings_df,
    collect_sorted_rows,
)


def assert_scores_match(scores, expected: dict) -> None:
    actual = {
        (row.pop("movie_a"), row.pop("movie_b")): row
        for row in scores.toArrow().to_pylist()
    }
    assert actual.keys() == expected.keys()
    for pair, values in expected.items():
        assert actual[pair] == pytest.approx(values, abs=6e-10), pair


def make_skewed_rows() -> list[tuple]:
    """Generate ratings for many light users, a few heavy users and one with many duplicates."""
    rng = random.Random(3)
    movies_by_user = {
        user: rng.choices(range(30), range(30, 0, -1), k=6) for user in range(150)
    }
    movies_by_user |= {
        user: rng.sample(range(40), rng.randint(15, 38)) for user in range(150, 162)
    }
    movies_by_user[162] = rng.choices(range(12), k=25)
    return [
        (user, movie, rng.randint(2, 10) / 2)
        for user, movies in movies_by_user.items()
        for movie in movies
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 4),
            st.sampled_from([-(2**63), 1, 2, 3, 2**63 - 1]),
            st.sampled_from([-1.0, 0.0, 0.1, 0.2, 0.3, 3.3, 5.0]),
        ),
        min_size=8,
        max_size=30,
    )
)
def test_pair_and_target_scores_match_exact_arithmetic(spark, rows):
    ratings = make_ratings_df(spark, rows)
    expected = compute_exact_scores(rows)
    assert_scores_match(compute_pair_scores(ratings), expected)
    assert_scores_match(
        compute_target_scores(ratings, 2),
        {pair: s for pair, s in expected.items() if 2 in pair},
    )


@pytest.mark.parametrize(
    ("strength_gt", "pairing"),
    [
        (0, Pairing(partitions=1)),
        (0, Pairing(partitions=7, heavy_rows=10)),
        (10, Pairing(heavy_rows=10)),
        (10, Pairing(heavy_rows=10, deferred_share=1.0)),
        (10, Pairing(heavy_rows=4, deferred_share=1.0)),
        (22, Pairing()),
        (22, Pairing(prune=True)),
        (22, Pairing(heavy_rows=10, deferred_share=1.0)),
    ],
)
def test_tiling_pruning_and_deferral_preserve_scores(spark, strength_gt, pairing):
    rows = make_skewed_rows()
    expected = {
        pair: s
        for pair, s in compute_exact_scores(rows).items()
        if s["strength"] > strength_gt
    }
    assert expected
    scores = compute_pair_scores(
        make_ratings_df(spark, rows), strength_gt=strength_gt, pairing=pairing
    )
    assert_scores_match(scores, expected)


@pytest.mark.parametrize("resent", [0, 50])
def test_user_who_rates_every_movie_is_counted_without_self_join(spark, resent):
    """Self-joining this user's 200,000 ratings would produce 20 billion rows."""
    rows = make_skewed_rows() + [(-1, 3, 4.0)] * resent
    bot_ratings = spark.range(200_000).selectExpr("-1L", "id", "double(id % 5 + 1)")
    scores = materialize(
        compute_pair_scores(
            make_ratings_df(spark, rows).union(bot_ratings), strength_gt=10
        )
    )
    bot_only_counts = (
        scores.filter("movie_b >= 40").groupBy("movie_a", "strength", "cosine").count()
    )
    assert collect_sorted_rows(bot_only_counts) == (
        [(3, 51, 1.0, 199_960)] if resent else []
    )

    scores = scores.filter("movie_b < 40")
    expected = compute_exact_scores(
        rows + [(-1, movie, movie % 5 + 1) for movie in range(40)]
    )
    if resent:
        # Duplicates shift the mean of the 40 reference ratings more than that of all 200,000.
        scores = scores.drop("centered", "half_centered")
        for values in expected.values():
            del values["centered"], values["half_centered"]
    assert_scores_match(
        scores, {pair: s for pair, s in expected.items() if s["strength"] > 10}
    )


def test_duplicates_multiply_strength_without_join_explosion(spark):
    duplicates = spark.range(400_000).selectExpr(
        "1L AS user_id", "id % 2 AS movie_id", "4D AS rating"
    )
    assert collect_sorted_rows(similarities(duplicates, "cosine")) == [
        (0, 1, 1.0, 200_000**2)
    ]


def test_tiling_supports_cells_grouped_by_rating(spark):
    rows = make_skewed_rows()
    joined = join_co_rated_cells(
        make_ratings_df(spark, rows), CO_RATINGS, ["rating"], Pairing(heavy_rows=10)
    )
    total_strength = sum(
        scores["strength"] for scores in compute_exact_scores(rows).values()
    )
    assert joined.selectExpr("sum(a.n * b.n)").first()[0] == total_strength


def test_constant_fractional_ratings_score_zero(spark):
    rows = [(user, movie, 0.1) for user in range(7) for movie in (1, 1, 1, 2, 3)]
    ratings = make_ratings_df(spark, rows)
    assert {row[3:] for row in collect_sorted_rows(compute_pair_scores(ratings))} == {
        (1.0, 0.0, 0.0, 0.0)
    }
    assert collect_sorted_rows(
        center_ratings(ratings).select("centered").distinct()
    ) == [(0.0,)]


def test_overflowing_ratings_score_zero(spark):
    ratings = make_ratings_df(
        spark, [(1, 1, 1e200), (1, 2, -1e200), (2, 1, 1.0), (2, 2, 2.0)]
    )
    assert collect_sorted_rows(compute_pair_scores(ratings)) == [
        (1, 2, 2, 0.0, 0.0, 0.0, 0.0)
    ]


def test_only_half_centered_score_depends_on_movie_id_order(spark):
    ratings = make_ratings_df(spark, make_skewed_rows())
    reversed_scores = compute_pair_scores(
        ratings.withColumn("movie_id", -col("movie_id"))
    ).withColumns({"movie_a": -col("movie_b"), "movie_b": -col("movie_a")})
    scores = compute_pair_scores(ratings)
    assert collect_sorted_rows(
        reversed_scores.drop("half_centered")
    ) == collect_sorted_rows(scores.drop("half_centered"))
    assert collect_sorted_rows(reversed_scores) != collect_sorted_rows(scores)


def test_rarely_rated_movie_is_not_pruned_when_rater_has_duplicates(spark):
    ratings = make_ratings_df(spark, [(1, 1, 4.0)] * 30 + [(1, 2, 4.0), (2, 3, 4.0)])
    assert collect_sorted_rows(
        find_supported_movies(ratings, 25).select("movie_id")
    ) == [(1,), (2,)]


def test_counts_shared_users_for_given_pairs(spark):
    ratings = make_ratings_df(
        spark, [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3)]
    )
    pairs = make_df(spark, "movie_a bigint, movie_b bigint", [(1, 2), (1, 3), (1, 9)])
    assert collect_sorted_rows(
        count_shared_users(pairs, get_distinct_links(ratings))
    ) == [(1, 2, 2)]


def test_tiled_join_spreads_hot_key_and_matches_inner_join(spark):
    left = spark.range(450).selectExpr("if(id < 400, 0, id % 7) AS key", "id")
    right = spark.range(330).selectExpr("if(id < 300, 0, id % 9) AS key", "id")
    joined = tiled_join(left, right, ["key"], ["id"], tile_side=40, partitions=8)
    rows = collect_sorted_rows(
        joined.select("key", "a.id", "b.id", spark_partition_id())
    )
    assert [row[:3] for row in rows] == collect_sorted_rows(left.join(right, "key"))
    max_partition_size = max(
        sum(row[3] == partition_id for row in rows) for partition_id in range(8)
    )
    assert max_partition_size < len(rows) / 4


def test_unknown_metric_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown metric 'adjusted'"):
        similarities(make_ratings_df(spark, [(1, 1, 1.0)]), "adjusted")
