"""Genre profiles of users and movie audiences, as vectors with one value per genre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from reelkin.functions.genres import GENRE_COUNT
from reelkin.operators.frames import lookup_join


def build_user_genre_profiles(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each user's ``n_ratings`` and ``vector``, the fraction of their ratings per genre."""
    genre_shares = _per_genre_array("avg(getbit(bits, {genre}))")
    by_user = _with_genre_bits(ratings, genres).groupBy("user_id")
    return by_user.agg(count("*").alias("n_ratings"), genre_shares.alias("vector"))


def build_audience_features(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each movie's ``features``: its raters' mean genre shares over their other movies.

    Excluding the movie itself (leave-one-out) prevents label leakage, so labelled and unlabelled
    movies get comparable features.
    """
    links_with_genres = _with_genre_bits(links, genres)
    user_counts = links_with_genres.groupBy("user_id").agg(
        expr("count_if(bits != 0) AS n_known"),
        _per_genre_array("sum(getbit(bits, {genre}))").alias("counts"),
    )
    # The denominator is the number of other labelled movies plus one, so it is never 0.
    share_sql = "(counts[{genre}] - getbit(bits, {genre})) / (n_known + int(bits = 0))"
    by_movie = lookup_join(links_with_genres, user_counts, "user_id").groupBy(
        "movie_id"
    )
    return by_movie.agg(_per_genre_array(f"avg({share_sql})").alias("features"))


def _with_genre_bits(df: DataFrame, genres: DataFrame) -> DataFrame:
    bitmask_sql = (
        "aggregate(genres, 0, (bits, genre) -> bits + shiftleft(1, genre)) AS bits"
    )
    return lookup_join(
        df, genres.selectExpr("movie_id", bitmask_sql), "movie_id", "left"
    ).fillna({"bits": 0})


def _per_genre_array(template: str) -> Column:
    values = ", ".join(template.format(genre=genre) for genre in range(GENRE_COUNT))
    return expr(f"array({values})")
