"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.ratings import filter_valid_ratings
from reelkin.sources.lines import compute_input_fingerprint
from reelkin.storage.folders import is_file

_RATING_LINES_SCHEMA = "line_no bigint, file_name string, line string"
_CATALOG_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp, load_date date",
    "movies": (
        "entry_id bigint, movie_id bigint, title string, release_date date, "
        "flags array<int>, tags array<string>"
    ),
    "rating_changes": (
        "change_id bigint, op string, user_id bigint, movie_id bigint, rating double, "
        "changed_at timestamp"
    ),
    "similar_requests": (
        "request_id bigint, movie_id bigint, metric string, score_gt double, strength_gt int, "
        "top_k int, requested_at timestamp"
    ),
    "spaced_rating_lines": _RATING_LINES_SCHEMA,
    "colon_rating_lines": _RATING_LINES_SCHEMA,
    "flag_catalog_lines": _CATALOG_LINES_SCHEMA,
    "tag_catalog_lines": _CATALOG_LINES_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``ratings`` that have both ids and a finite rating, without deduplicating."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if is_file(spark, get_table_path(data_dir, table_name)):
        # The file source requires a directory or a glob; braces turn a single file into a glob.
        table_name = "{" + table_name + "}"
    return reader.parquet(get_table_path(data_dir, table_name))


def stream_ratings(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream valid ratings, applying the same filter as ``read_ratings``."""
    return filter_valid_ratings(
        stream_table(spark, data_dir, "ratings", files_per_batch)
    )


def compute_table_fingerprint(
    spark: SparkSession, data_dir: str, table_name: str
) -> str:
    """Return a fingerprint that changes when the table's files change."""
    return compute_input_fingerprint(spark, get_table_path(data_dir, table_name))
