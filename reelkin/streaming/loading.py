"""Streaming ingestion of typed ratings and the movie catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, max_by, min_by, struct

from reelkin.functions.genres import clean_tags
from reelkin.functions.text import strip_non_ascii
from reelkin.sources.formats import (
    COLON_RATINGS,
    SPACED_RATINGS,
    LineFormat,
    parse_lines,
)
from reelkin.sources.tables import stream_table
from reelkin.storage.folders import resolve_output_dir
from reelkin.storage.quarantine import get_validated_table, with_validation_status
from reelkin.storage.table import StoredTable, overwrite_table
from reelkin.streaming.batches import Pace, run_batches

_CATALOG_SCHEMA = (
    "movie_id bigint, title string, flags array<int>, first_entry bigint, last_entry bigint, "
    "entry_tags array<struct<entry_id: bigint, tags: array<string>>>, n_entries bigint"
)


def stream_load_rating_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Parse incoming rating lines of both formats into one table, quarantining invalid rows.

    After processing all available data, write and return the totals per source and file.
    """
    job_dir = resolve_output_dir(spark, output_dir, "rating_line_stream")

    def read_parsed_stream(line_format: LineFormat) -> DataFrame:
        lines_df = stream_table(
            spark, data_dir, line_format.table, pace.files_per_batch
        )
        return parse_lines(
            lines_df.withColumn("source", lit(line_format.name)), line_format
        )

    parsed_df = read_parsed_stream(SPACED_RATINGS).union(
        read_parsed_stream(COLON_RATINGS)
    )
    ratings_table = get_validated_table(spark, f"{job_dir}/ratings", parsed_df.schema)
    run_batches(with_validation_status(parsed_df), job_dir, pace, ratings_table.append)

    valid_filter = "FILTER (WHERE reason IS NULL)"
    grouped_by_file = ratings_table.read().groupBy("source", "file_name")
    totals_df = grouped_by_file.agg(
        expr(f"count(*) {valid_filter} AS n_loaded"),
        count("reason").alias("n_quarantined"),
        expr(f"count(DISTINCT user_id) {valid_filter} AS n_users"),
        expr(f"count(DISTINCT movie_id) {valid_filter} AS n_movies"),
        expr(f"coalesce(sum(rating) {valid_filter}, 0) AS rating_sum"),
    )
    return overwrite_table(totals_df, f"{job_dir}/file_totals")


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert incoming catalogue entries into one row per movie: last title, first flags, all tags.

    Each row stores the entry ids its values came from, so entries may arrive out of order.
    """
    job_dir = resolve_output_dir(spark, output_dir, "catalog_stream")
    path = f"{job_dir}/catalog"
    key_cols = ["movie_id"]
    catalog_table = StoredTable(
        spark, path, keys=key_cols, bucket_by=key_cols, schema=_CATALOG_SCHEMA
    )
    entries_stream = stream_table(
        spark, data_dir, "movies", pace.files_per_batch
    ).select(
        "movie_id",
        strip_non_ascii("title").alias("title"),
        "flags",
        col("entry_id").alias("first_entry"),
        col("entry_id").alias("last_entry"),
        array(struct("entry_id", clean_tags(col("tags")).alias("tags"))).alias(
            "entry_tags"
        ),
        lit(1).alias("n_entries"),
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        combined_df = batch_df.unionByName(
            catalog_table.read(matching=batch_df.select("movie_id"))
        )
        movies_df = combined_df.groupBy("movie_id").agg(
            max_by("title", "last_entry").alias("title"),
            min_by("flags", "first_entry").alias("flags"),
            F.min("first_entry").alias("first_entry"),
            F.max("last_entry").alias("last_entry"),
            expr("sort_array(flatten(collect_list(entry_tags))) AS entry_tags"),
            F.sum("n_entries").alias("n_entries"),
        )
        catalog_table.upsert(movies_df, label)

    run_batches(entries_stream, job_dir, pace, upsert_batch)
    return catalog_table.read().selectExpr(
        "movie_id", "title", "flags", "flatten(entry_tags.tags) AS tags", "n_entries"
    )
