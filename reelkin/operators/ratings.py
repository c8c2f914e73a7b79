"""Cleaning, normalising and splitting rows of ``user_id``, ``movie_id`` and ``rating``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc_nulls_last, expr, struct, when

from reelkin.functions.text import is_finite
from reelkin.operators.frames import lookup_join
from reelkin.operators.ranking import top_k

RATING_KEY = ["user_id", "movie_id"]

# Ratings at or above this value count as likes.
MIN_LIKED_RATING = 4.0


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite rating, including duplicates and out-of-range values."""
    return ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL").filter(
        is_finite("rating")
    )


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Add a ``reason`` column: ``missing_id``, ``bad_rating``, or null for a valid row."""
    reason = when(expr("user_id IS NULL OR movie_id IS NULL"), "missing_id").when(
        col("rating").isNull() | ~is_finite("rating"), "bad_rating"
    )
    return ratings.withColumn("reason", reason)


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per user."""
    # Identical ratings must centre to exactly 0, but in floating point avg(0.1, 0.1, 0.1) != 0.1.
    mean = expr(
        "if(min(rating) = max(rating), min(rating), avg(rating)) AS mean_rating"
    )
    return ratings.groupBy("user_id").agg(count("*").alias("n_ratings"), mean)


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Add the user's ``mean_rating`` and ``centered``, the rating minus that mean.

    Uses a join instead of a window so that Spark can split partitions skewed by very active users.
    """
    with_means = lookup_join(ratings, user_means(ratings).drop("n_ratings"), "user_id")
    return with_means.withColumn("centered", expr("rating - mean_rating"))


def count_ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Count the rows per movie as ``n_ratings``."""
    return ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))


def get_distinct_links(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs."""
    return ratings.select(RATING_KEY).distinct()


def average_per_user_movie(ratings: DataFrame, output_col: str) -> DataFrame:
    """Compute the mean rating per user and movie as ``output_col``."""
    return ratings.groupBy(RATING_KEY).agg(avg("rating").alias(output_col))


def get_distinct_likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs rated at least ``MIN_LIKED_RATING``."""
    return get_distinct_links(ratings.filter(col("rating") >= MIN_LIKED_RATING))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user and movie.

    Null timestamps count as oldest, and ties are broken by the highest rating.
    """
    latest = F.max(struct("rated_at", "rating")).alias("latest")
    deduplicated = ratings.groupBy(RATING_KEY).agg(latest)
    return deduplicated.select(*RATING_KEY, "latest.rating", "latest.rated_at")


def get_recent_history(ratings: DataFrame, max_movies: int) -> DataFrame:
    """Return the latest rating for each user's ``max_movies`` most recently rated movies."""
    order = [desc_nulls_last("rated_at"), "movie_id"]
    return top_k(get_latest_ratings(ratings), ["user_id"], order, max_movies).drop(
        "rank"
    )


def split_by_time(ratings: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split ratings into those before ``cutoff`` and the rest, dropping null timestamps."""
    rated_at = col("rated_at")
    return ratings.filter(rated_at < cutoff), ratings.filter(rated_at >= cutoff)
