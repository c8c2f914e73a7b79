"""Jobs that audit rating data quality and estimate data volume before a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
)

from reelkin.functions.dates import utc_date
from reelkin.operators.approximate import count_user_activity
from reelkin.operators.pairs import (
    CO_RATINGS,
    PAIR_KEY,
    PairSums,
    find_co_raters,
    aggregate_to_cells,
    compute_pair_sums,
)
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import RATING_KEY, validate_ratings
from reelkin.sources.tables import read_ratings, read_table
from reelkin.storage.folders import materialize, resolve_output_dir
from reelkin.storage.quarantine import accepted, write_validated_table

_LOWEST_RATING, _HIGHEST_RATING = 1, 5
_LATE_ARRIVAL_MIN_DAYS = 2


def rating_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid ratings, quarantine invalid ones, and return quality metrics per load date."""
    job_dir = resolve_output_dir(spark, output_dir, "rating_audit")
    validated = validate_ratings(read_table(spark, data_dir, "ratings"))
    stored_ratings = write_validated_table(validated, f"{job_dir}/ratings")
    is_valid = col("reason").isNull()
    is_out_of_range = ~col("rating").between(_LOWEST_RATING, _HIGHEST_RATING)
    is_late = datediff("load_date", utc_date("rated_at")) >= _LATE_ARRIVAL_MIN_DAYS
    daily_metrics = stored_ratings.groupBy("load_date").agg(
        count("*").alias("n_rows"),
        expr("count_if(reason = 'missing_id') AS n_missing_id"),
        expr("count_if(reason = 'bad_rating') AS n_bad_rating"),
        count_if(is_valid).alias("n_usable"),
        count_if(is_valid & is_out_of_range).alias("n_off_scale"),
        count_if(is_valid & is_late).alias("n_late"),
    )
    first_loads = (
        accepted(stored_ratings)
        .groupBy(RATING_KEY)
        .agg(F.min("load_date").alias("load_date"))
    )
    new_key_counts = first_loads.groupBy("load_date").agg(count("*").alias("n_first"))
    return daily_metrics.join(new_key_counts, "load_date", "left").selectExpr(
        "* EXCEPT (n_first, n_late)",
        "n_usable - coalesce(n_first, 0) AS n_repeats",
        "n_late",
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-movie rating statistics, flagging unrated movies and those not in the catalog."""
    entry_counts = read_table(spark, data_dir, "movies").groupBy("movie_id").count()
    by_movie = read_ratings(spark, data_dir).groupBy("movie_id")
    rating_stats = by_movie.agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_raters"),
        avg("rating").alias("mean_rating"),
    )
    coverage = entry_counts.withColumnRenamed("count", "n_entries").join(
        rating_stats, "movie_id", "full"
    )
    status = expr(
        "CASE WHEN n_entries = 0 THEN 'unlisted' WHEN n_ratings = 0 THEN 'unrated' ELSE 'ok' END"
    )
    return coverage.fillna(0, ["n_entries", "n_ratings", "n_raters"]).withColumn(
        "status", status
    )


def repeat_inflated_pairs(
    spark: SparkSession, data_dir: str, *, strength_gt: int = 10
) -> DataFrame:
    """Return the pairs that exceed the strength threshold only because of duplicate ratings.

    Each pair includes the user who contributes the most co-ratings.
    """
    ratings = read_ratings(spark, data_dir)
    agg_spec = PairSums(CO_RATINGS.cell, {**CO_RATINGS.terms, "n_users": "1L"})
    strong_pairs = compute_pair_sums(ratings, agg_spec, strength_gt)
    inflated_pairs = materialize(strong_pairs.filter(col("n_users") <= strength_gt))
    contributions = find_co_raters(
        inflated_pairs, materialize(aggregate_to_cells(ratings, agg_spec))
    ).selectExpr(
        "a.movie_id AS movie_a",
        "b.movie_id AS movie_b",
        "user_id AS top_user",
        "a.n * b.n AS top_strength",
    )
    top_contributors = top_k(
        contributions, PAIR_KEY, [desc("top_strength"), "top_user"], 1
    )
    return inflated_pairs.join(top_contributors.drop("rank"), PAIR_KEY)


def co_rating_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile co-rating volume, grouping users into power-of-two buckets by rating count."""
    size_bucket = expr("shiftleft(1L, length(bin(n_ratings)) - 1) AS size_band")
    user_activity = count_user_activity(read_ratings(spark, data_dir))
    bucket_totals = user_activity.groupBy(size_bucket).agg(
        count("*").alias("n_users"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("n_co_ratings").alias("n_co_ratings"),
    )
    # An unpartitioned window is safe here because there are at most 63 buckets.
    share = expr("coalesce(try_divide(n_co_ratings, sum(n_co_ratings) OVER ()), 0)")
    return bucket_totals.withColumn("co_rating_share", share)
