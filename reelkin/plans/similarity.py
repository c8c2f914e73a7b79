"""Jobs that normalise ratings and score movie pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.operators.neighbors import get_target_partners
from reelkin.operators.pairs import (
    CO_RATINGS,
    PAIR_KEY,
    Pairing,
    join_co_rated_cells,
    compute_pair_sums,
)
from reelkin.operators.ratings import center_ratings, get_recent_history, user_means
from reelkin.operators.similarity import (
    build_named_sums,
    similarities,
    compute_target_scores,
)
from reelkin.plans.presets import DEFAULT_TARGET
from reelkin.sources.tables import read_ratings
from reelkin.storage.folders import materialize, resolve_output_dir
from reelkin.storage.table import overwrite_table


def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count and mean, the baseline for normalising ratings."""
    return user_means(read_ratings(spark, data_dir))


def centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its user's mean and its mean-centred value."""
    return center_ratings(
        read_ratings(spark, data_dir).select("user_id", "movie_id", "rating")
    )


def co_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each combination of two rating values per movie pair."""
    co_rated_df = join_co_rated_cells(
        read_ratings(spark, data_dir), CO_RATINGS, apart=["rating"]
    )
    rating_pairs_df = co_rated_df.selectExpr(
        "a.movie_id AS movie_a",
        "b.movie_id AS movie_b",
        "a.rating AS rating_a",
        "b.rating AS rating_b",
        "a.n * b.n AS n",
    )
    grouped = rating_pairs_df.groupBy(*PAIR_KEY, "rating_a", "rating_b")
    return grouped.agg(F.sum("n").alias("n_co_ratings"))


def pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additive sufficient statistics for cosine and Pearson scores per co-rated pair."""
    sums = build_named_sums(["sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"])
    return compute_pair_sums(read_ratings(spark, data_dir), sums)


def store_similarities(
    ratings: DataFrame,
    metric: str,
    output_dir: str | None,
    partitions: int | None = None,
) -> DataFrame:
    """Overwrite ``<output_dir>/similarities`` with every pair's score, without applying thresholds.

    ``select_top_neighbors`` builds all movies' neighbour lists from that table for any thresholds.
    For single-movie lookups, write the result of ``build_serving_table``.
    """
    output_path = resolve_output_dir(
        ratings.sparkSession, output_dir, f"{metric}_similarity"
    )
    similarities_df = similarities(ratings, metric, pairing=Pairing(partitions))
    return overwrite_table(similarities_df, f"{output_path}/similarities")


def cosine_similarity_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Write the cosine score and strength of every co-rated movie pair."""
    return store_similarities(
        read_ratings(spark, data_dir), "cosine", output_dir, partitions
    )


def pearson_similarity_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Write the Pearson score and strength of every co-rated movie pair."""
    return store_similarities(
        read_ratings(spark, data_dir), "pearson", output_dir, partitions
    )


def half_centered_similarity_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Write every pair's cosine with only the higher movie id's rating centred on the user's mean."""
    ratings = read_ratings(spark, data_dir)
    return store_similarities(ratings, "half_centered", output_dir, partitions)


def centered_similarity_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Write every pair's cosine with both ratings centred on the user's mean."""
    return store_similarities(
        read_ratings(spark, data_dir), "centered", output_dir, partitions
    )


def target_scores_all_metrics(
    spark: SparkSession, data_dir: str, *, target: int = DEFAULT_TARGET
) -> DataFrame:
    """Score one movie against every co-rated movie, with a column for each of the four metrics."""
    neighbors_df = get_target_partners(
        compute_target_scores(read_ratings(spark, data_dir), target), target
    )
    return neighbors_df.drop("movie_id").withColumnRenamed("neighbor_id", "movie_id")


def capped_history_similarity(
    spark: SparkSession, data_dir: str, *, history: int = 50, strength_gt: int = 10
) -> DataFrame:
    """Compute cosine scores from each user's most recent movies to limit heavy raters' influence."""
    recent_ratings_df = get_recent_history(read_ratings(spark, data_dir), history).drop(
        "rated_at"
    )
    return similarities(materialize(recent_ratings_df), "cosine", strength_gt)
