"""Streaming jobs that maintain rating aggregates per user, movie and week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc

from reelkin.functions.dates import utc_week_start
from reelkin.operators.changes import CurrentRatings, screen_changes
from reelkin.operators.ranking import top_k
from reelkin.sources.tables import read_ratings, stream_ratings, stream_table
from reelkin.storage.folders import resolve_output_dir
from reelkin.storage.table import DELETED_COLUMN, StoredTable
from reelkin.streaming.batches import Pace, run_batches, run_stateful_batches


def stream_user_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each user's rating count, mean rating and latest rating timestamp."""
    job_dir = resolve_output_dir(spark, output_dir, "user_mean_stream")
    ratings_stream = stream_ratings(spark, data_dir, pace.files_per_batch)
    user_stats_df = ratings_stream.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        F.max("rated_at").alias("last_rated_at"),
    )
    key_cols = ["user_id"]
    table = StoredTable(
        spark,
        f"{job_dir}/user_means",
        keys=key_cols,
        bucket_by=key_cols,
        schema=user_stats_df.schema,
    )
    run_stateful_batches(user_stats_df, job_dir, pace, table.upsert)
    return table.read()


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the ``k`` most rated movies per UTC week, updating past weeks as late data arrives.

    Counts only increase, so a week's top k can be derived from its previous top k and the updates.
    """
    job_dir = resolve_output_dir(spark, output_dir, "trending_stream")
    trending_table = StoredTable(
        spark,
        f"{job_dir}/trending",
        keys=["week_start", "rank"],
        schema="week_start date, movie_id bigint, n_ratings bigint, mean_rating double, rank int",
    )
    ratings_stream = stream_ratings(spark, data_dir, pace.files_per_batch).filter(
        "rated_at IS NOT NULL"
    )
    weekly_counts_df = ratings_stream.groupBy(
        utc_week_start("rated_at").alias("week_start"), "movie_id"
    ).agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))

    def rerank_weeks(updates_df: DataFrame, label: str) -> None:
        current_top_df = trending_table.read(
            matching=updates_df.select("week_start")
        ).drop("rank")
        candidates_df = current_top_df.join(
            updates_df, ["week_start", "movie_id"], "anti"
        ).unionByName(updates_df)
        trending_table.upsert(
            top_k(candidates_df, ["week_start"], [desc("n_ratings"), "movie_id"], k),
            label,
        )

    run_stateful_batches(weekly_counts_df, job_dir, pace, rerank_weeks)
    return trending_table.read()


def stream_rating_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply a CDC stream of upserts and deletes to the current ratings and update movie totals."""
    job_dir = resolve_output_dir(spark, output_dir, "rating_change_stream")
    current_ratings = CurrentRatings(spark, f"{job_dir}/current_ratings")
    totals_table = StoredTable(
        spark,
        f"{job_dir}/movie_totals",
        keys=["movie_id"],
        bucket_by=["movie_id"],
        schema="movie_id bigint, n_raters bigint, rating_sum double",
    )

    def update_totals(applied_changes_df: DataFrame, label: str) -> None:
        deltas_df = applied_changes_df.selectExpr(
            "movie_id",
            "int(rating IS NOT NULL) - int(previous_rating IS NOT NULL) AS n_raters",
            "coalesce(rating, 0) - coalesce(previous_rating, 0) AS rating_sum",
        )
        combined_df = deltas_df.unionByName(
            totals_table.read(matching=applied_changes_df.select("movie_id"))
        )
        totals_df = combined_df.groupBy("movie_id").agg(
            F.sum("n_raters").alias("n_raters"), F.sum("rating_sum").alias("rating_sum")
        )
        totals_table.upsert(
            totals_df.withColumn(DELETED_COLUMN, col("n_raters") == 0), label
        )

    def apply_changes(changes_df: DataFrame, label: str) -> None:
        valid_df = screen_changes(changes_df, f"{job_dir}/changes", label)
        update_totals(current_ratings.merge(valid_df, label), label)

    update_totals(current_ratings.start(read_ratings(spark, data_dir)), "start")
    changes_stream = stream_table(
        spark, data_dir, "rating_changes", pace.files_per_batch
    )
    run_batches(changes_stream, job_dir, pace, apply_changes)
    return totals_table.read().selectExpr(
        "movie_id", "n_raters", "rating_sum / n_raters AS mean_rating"
    )
