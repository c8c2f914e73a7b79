"""Shared file system helpers and materialization of intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from reelkin.session import eager_shuffle_cleanup

# Directories created by ``materialize`` in this process. Only these are ever deleted.
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelkin-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reelkin/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path for the job."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, job_name)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path points to a single file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def list_committed_subdirs(
    spark: SparkSession, parent_dir: str, pattern: str = "*"
) -> list[str]:
    """Return the sorted names of matching subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, glob = _resolve_hadoop_path(
        spark, f"{escape_glob_path(parent_dir)}/{pattern}/_SUCCESS"
    )
    markers = file_system.globStatus(glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def list_subdirs(spark: SparkSession, parent_dir: str, pattern: str) -> set[str]:
    """Return the names in ``parent_dir`` that match a glob pattern."""
    file_system, glob = _resolve_hadoop_path(
        spark, f"{escape_glob_path(parent_dir)}/{pattern}"
    )
    return {status.getPath().getName() for status in file_system.globStatus(glob) or []}


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read them back.

    This truncates the lineage and lets Spark choose downstream join strategies from the actual
    size. The files are deleted by ``release_materialized`` or when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(scratch_dir)
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(path)
    materialized_df = spark.read.schema(rows.schema).parquet(
        escape_glob_path(scratch_dir)
    )
    _materialized_dirs[materialized_df] = scratch_dir
    _materialized_in_scope.get([]).append(materialized_df)
    return materialized_df


def materialize_measured(
    rows: DataFrame, measure: str = "count(*)"
) -> tuple[DataFrame, float]:
    """Materialize ``rows`` and compute the SQL aggregate ``measure`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(measure).alias("value"))
    )
    return materialized_df, observation.get["value"]


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Others are ignored."""
    for df in dfs:
        scratch_dir = _materialized_dirs.pop(df, None)
        if scratch_dir:
            file_system, path = _resolve_hadoop_path(df.sparkSession, scratch_dir)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every DataFrame that this thread materialized within the context."""
    materialized_dfs = []
    token = _materialized_in_scope.set(materialized_dfs)
    try:
        yield
    finally:
        _materialized_in_scope.reset(token)
        release_materialized(*materialized_dfs)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
