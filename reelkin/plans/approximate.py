"""Approximate jobs that trade a little accuracy for a much lower compute cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.approximate import (
    RATERS_PER_MOVIE,
    estimate_audience_stats,
    estimate_similarities,
    estimate_score_quantiles,
    find_shared_audience_pairs,
    find_strongest_pairs,
    estimate_full_vector_cosines,
)
from reelkin.operators.neighbors import COSINE_RULE, NeighborRule, select_top_neighbors
from reelkin.operators.similarity import compute_pair_scores
from reelkin.sources.tables import read_ratings


def approx_neighbors_all_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: NeighborRule = COSINE_RULE,
    raters_per_movie: int = RATERS_PER_MOVIE,
) -> DataFrame:
    """Approximate top-ten lists by pruning low-support movies and sampling raters of popular pairs.

    A pair's score is estimated if both movies have more than ``raters_per_movie`` ratings.
    """
    ratings = read_ratings(spark, data_dir)
    estimates = estimate_similarities(
        ratings, rule.metric, rule.strength_gt, raters_per_movie
    )
    return select_top_neighbors(estimates, rule)


def approx_whole_vector_cosine(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.5
) -> DataFrame:
    """Find similar movies by cosine over full rating vectors, so small overlaps are not favoured."""
    return estimate_full_vector_cosines(read_ratings(spark, data_dir), min_score)


def approx_shared_audience_pairs(
    spark: SparkSession, data_dir: str, *, shared_gt: int = 10, min_jaccard: float = 0.5
) -> DataFrame:
    """Find movie pairs with nearly the same audience, such as sequels or duplicate listings."""
    return find_shared_audience_pairs(
        read_ratings(spark, data_dir), shared_gt, min_jaccard
    )


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    strength_gt: int = 10,
    percents: Sequence[int] = (5, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate each metric's score quantiles, to help choose comparable thresholds."""
    scores = compute_pair_scores(read_ratings(spark, data_dir), strength_gt=strength_gt)
    return estimate_score_quantiles(scores, percents)


def approx_audience_and_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rater and co-rated movie counts per movie, to size a similarity table in advance."""
    return estimate_audience_stats(read_ratings(spark, data_dir))


def approx_strongest_pairs(
    spark: SparkSession, data_dir: str, *, support_divisor: int = 10_000
) -> DataFrame:
    """Find the most frequently co-rated movie pairs without keeping a count for every pair."""
    return find_strongest_pairs(read_ratings(spark, data_dir), support_divisor)
