"""Content-based jobs: genre overlap, cold-start neighbours, genre similarity and user profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr

from reelkin.functions.genres import flag_overlap
from reelkin.functions.scores import round_to_nine_decimals
from reelkin.operators.catalog import get_movie_flags, get_movie_genres, get_movie_tags
from reelkin.operators.cold_start import find_tag_neighbors
from reelkin.operators.frames import lookup_join
from reelkin.operators.pairs import join_to_both_movies
from reelkin.operators.ratings import RATING_KEY, count_ratings_per_movie, user_means
from reelkin.operators.similarity import similarities
from reelkin.operators.tiles import make_salted_lookup
from reelkin.plans.presets import DEFAULT_TARGET
from reelkin.sources.tables import read_ratings, read_table

_FLAG_RANGES = {
    "flags_0_17": range(0, 18),
    "flags_1_17": range(1, 18),
    "flags_0_18": range(0, 19),
}


def target_content_overlap(
    spark: SparkSession, data_dir: str, *, target: int = DEFAULT_TARGET
) -> DataFrame:
    """Score every movie's overlap with ``target`` on three genre flag ranges and on tags."""
    entries = read_table(spark, data_dir, "movies")
    target_entries = entries.filter(col("movie_id") == target)
    flags = get_movie_flags(entries).withColumn(
        "own", get_movie_flags(target_entries).select("flags").scalar()
    )
    flag_overlap_cols = [
        flag_overlap(col("flags"), col("own"), positions).alias(name)
        for name, positions in _FLAG_RANGES.items()
    ]
    shared_tags = get_movie_tags(entries).join(
        get_movie_tags(target_entries).selectExpr("tag", "copies AS own"), "tag"
    )
    tag_overlaps = shared_tags.groupBy("movie_id").agg(
        expr("sum(copies * own) AS tag_overlap")
    )
    scored = flags.select("movie_id", *flag_overlap_cols).join(
        tag_overlaps, "movie_id", "left"
    )
    return scored.fillna({"tag_overlap": 0})


def cold_start_neighbors(
    spark: SparkSession, data_dir: str, *, max_ratings: int = 10, k: int = 10
) -> DataFrame:
    """Find neighbours by genre tags for movies with too few ratings for a reliable score."""
    rating_counts = count_ratings_per_movie(read_ratings(spark, data_dir))
    tags = get_movie_tags(read_table(spark, data_dir, "movies")).join(
        rating_counts, "movie_id", "left"
    )
    tags = tags.fillna({"n_ratings": 0})
    return find_tag_neighbors(
        tags.withColumn("wanted", col("n_ratings") <= max_ratings), k
    )


def genre_pair_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "pearson",
    strength_gt: int = 10,
) -> DataFrame:
    """Average movie similarity per genre pair, to show how well genre flags reflect preferences."""
    pairs = similarities(read_ratings(spark, data_dir), metric, strength_gt)
    genres = get_movie_genres(read_table(spark, data_dir, "movies"))
    genre_pairs_sql = (
        "flatten(transform(genres_a, a -> transform(genres_b, b -> "
        "struct(least(a, b) AS genre_a, greatest(a, b) AS genre_b))))"
    )
    genre_pair_scores = join_to_both_movies(pairs, genres, "genres").selectExpr(
        f"inline(array_distinct({genre_pairs_sql}))", "score"
    )
    return genre_pair_scores.groupBy("genre_a", "genre_b").agg(
        count("*").alias("n_pairs"), avg("score").alias("mean_score")
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's affinity for each genre tag, relative to their overall mean rating."""
    ratings = read_ratings(spark, data_dir)
    tags = get_movie_tags(read_table(spark, data_dir, "movies")).filter("tag != ''")
    tagged_ratings = make_salted_lookup(
        ratings.select(*RATING_KEY, "rating"), "movie_id", "user_id"
    )(tags)
    user_tag_stats = tagged_ratings.groupBy("user_id", "tag").agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )
    overall_means = user_means(ratings).selectExpr("user_id", "mean_rating AS overall")
    affinity = round_to_nine_decimals(expr("mean_rating - overall"))
    return (
        lookup_join(user_tag_stats, overall_means, "user_id")
        .withColumn("affinity", affinity)
        .drop("overall")
    )
