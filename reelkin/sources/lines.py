"""Read numbered lines from text files on any Hadoop file system or from a Parquet table of lines.

A path ending in ``.parquet`` is read as a table with ``line_no``, ``line`` and optionally
``file_name``. Any other path is a text file, a directory of text files or a glob pattern.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    decode,
    expr,
    monotonically_increasing_id,
    try_validate_utf8,
    xxhash64,
)

from reelkin.operators.frames import create_literal_df
from reelkin.session import get_session_with_config
from reelkin.storage.folders import escape_glob_path, materialize, materialize_measured
from reelkin.storage.table import compute_stage_label

LINES_SCHEMA = "file_name string, line_no bigint, line string"

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_MAX_BROADCAST_SPLITS = 1_000_000


class ChangedInputError(ValueError):
    """Raised when a previously loaded file has changed."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line``. Line numbers start at 1 in each text file."""
    if _is_parquet_path(path):
        return spark.read.schema(LINES_SCHEMA).parquet(path).fillna({"file_name": path})
    return _read_numbered_lines(spark, [path]).drop("lines_before", "file_size")


def read_new_lines(spark: SparkSession, path: str, loaded_df: DataFrame) -> DataFrame:
    """Incrementally read the lines that are not yet in ``loaded_df``.

    ``loaded_df`` must have ``file_name``, ``line_no`` and ``file_size``. In the result,
    ``lines_before`` is the offset that makes ``line_no`` unique across all files and loads.
    Previously loaded text files are not opened; if one has changed in size, its last line may have
    been truncated when it was loaded, so ``ChangedInputError`` is raised.
    """
    if _is_parquet_path(path):
        lines_df = read_lines(spark, path).join(
            loaded_df, ["file_name", "line_no"], "anti"
        )
        return lines_df.selectExpr(
            "*", "0L AS lines_before", "bigint(NULL) AS file_size"
        )

    loaded_files_df = loaded_df.groupBy("file_name", "file_size").agg(
        F.max("line_no").alias("last_line")
    )
    loaded_files_df, max_line_no = materialize_measured(
        loaded_files_df, "max(last_line)"
    )
    files_df = materialize(
        _list_files(spark, path).join(loaded_files_df, "file_name", "left")
    )
    if changed_file := files_df.filter("length != file_size").first():
        raise ChangedInputError(
            f"{changed_file.file_name} had {changed_file.file_size} bytes when it was loaded and now has "
            f"{changed_file.length}; deliver new lines in a new file"
        )
    # Safe to collect: these names are a subset of the file listing already held on the driver.
    new_files = files_df.filter("file_size IS NULL").select("file_name").collect()
    if not new_files:
        return create_literal_df(
            spark, f"{LINES_SCHEMA}, lines_before bigint, file_size bigint"
        )
    lines_df = _read_numbered_lines(
        spark, [escape_glob_path(row.file_name) for row in new_files]
    )
    return lines_df.withColumn("lines_before", col("lines_before") + (max_line_no or 0))


def compute_input_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or rewritten."""
    checksum = bit_xor(xxhash64("file_name", "length", "modificationTime"))
    return compute_stage_label(_list_files(spark, path).agg(checksum).first()[0])


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select(col("path").alias("file_name"), "length", "modificationTime")


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files in parallel splits and number each file's lines from 1.

    A first pass counts the lines in each split. The running total then converts a line's position
    in its split to its position in the file, so the lines are neither sorted nor copied. By default
    Spark sizes splits from the cores available at each read, so the minimum partition count is
    pinned to give both passes the same splits.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITION_NUM_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    reader = get_session_with_config(spark, _MIN_PARTITION_NUM_KEY, min_partitions).read
    latin1_fallback = decode(col("value").cast("binary"), "ISO-8859-1")
    text_df = reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        coalesce(try_validate_utf8("value"), latin1_fallback).alias("line"),
    )
    splits_df = text_df.groupBy("uri", "split").agg(
        count("*").alias("n_lines"), F.min("place").alias("first_place")
    )
    file_running_total = F.sum("n_lines").over(
        Window.partitionBy("uri").orderBy("split")
    )
    global_running_total = F.sum("n_lines").over(Window.orderBy("uri", "split"))
    offsets_df = splits_df.withColumns(
        {
            "shift": file_running_total - col("n_lines") - col("first_place") + 1,
            "lines_before": global_running_total - file_running_total,
            # A plus sign is literal in a URI; escape it so url_decode doesn't turn it into a space.
            "file_name": expr("url_decode(replace(uri, '+', '%2B'))"),
        }
    )
    offsets_df, n_splits = materialize_measured(offsets_df)
    if n_splits <= _MAX_BROADCAST_SPLITS:
        offsets_df = broadcast(offsets_df)
    return text_df.join(offsets_df, ["uri", "split"]).selectExpr(
        "file_name", "place + shift AS line_no", "line", "lines_before", "file_size"
    )
