"""Parquet tables with atomic commits.

Every write goes to a new subdirectory and is committed only once Spark writes ``_SUCCESS`` to it.
Nothing is renamed, overwritten or deleted, so commits are also atomic on object stores, and an
interrupted job leaves the previous version readable. A table supports only one writer at a time.
"""

import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelkin.operators.frames import (
    isin_with_pushdown,
    create_literal_df,
    semi_join,
    union_all,
)
from reelkin.operators.ranking import top_k
from reelkin.session import eager_shuffle_cleanup, shuffle_partitions
from reelkin.storage.folders import (
    list_committed_subdirs,
    escape_glob_path,
    list_subdirs,
)

DELETED_COLUMN = "deleted"

# Unless the session sets a codec, tables use Zstandard, which compresses scores better than Snappy.
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"
# A full write replaces the whole table; a compaction replaces only the buckets it contains.
_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
_COMPACTION = "compaction"
_COMMIT_DIR_PATTERN = re.compile(r"(\d+)-([a-z]+)(\d*)(s?)-[0-9a-f]+-(.+)")


class _Commit(NamedTuple):
    number: int
    kind: str
    n_buckets: int
    in_place: bool
    label: str
    path: str


def compute_stage_label(*settings: object) -> str:
    """Return a short fingerprint of a stage's inputs and settings, for use as a commit label."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]


class StoredTable:
    """A table stored as numbered commits, each labelled with e.g. a batch id or input fingerprint.

    Appends and upserts are idempotent per label, so restarted jobs and replayed micro-batches are
    safe. ``keys`` is required for upserts, and ``schema`` is required to read a table that may
    still be empty.

    With ``bucket_by``, each commit is hash-partitioned on those columns. The bucket count is the
    number of shuffle partitions at the first write. A small batch then reads and compacts only the
    buckets it affects. For large tables, an ``in_place`` write avoids that shuffle: each task sorts
    its rows by bucket, and reads use Parquet statistics to skip the pages of other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        file_format: str = "parquet",
        compact_after: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._bucket_by = list(bucket_by)
        self._known_commits: list[_Commit] = []
        self._buckets_in: dict[_Commit, set[str]] = {}
        self._file_format = file_format
        self._compact_after = compact_after

    def labels(self) -> list[str]:
        """Return the labels of all completed commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def replace(
        self, df: DataFrame, label: str = "run", in_place: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        return self._load([self._commit(df, _FULL, label, in_place).path])

    def ensure(self, label: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, first overwriting it with ``build()`` unless ``label`` is the latest."""
        if self.labels()[-1:] == [label]:
            return self.read()
        return self.replace(build(), label)

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless ``label`` has already been committed."""
        if label not in self.labels():
            commit = self._commit(df, _APPEND, label)
            if commit.n_buckets:
                self._compact(commit)

    def upsert(self, df: DataFrame, label: str, in_place: bool = False) -> None:
        """Insert or update one row per key, or delete it where a ``deleted`` column is true.

        Only the rows in ``df`` are written; they are merged with older rows on read. A bucket is
        compacted once it has accumulated ``compact_after`` such writes.
        """
        commits = self._commits()
        if any(commit.label == label for commit in commits):
            return
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        if not commits:
            self._commit(_drop_tombstones(df), _FULL, label, in_place)
            return
        self._compact(self._commit(df, _UPSERT, label, in_place))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot of the table.

        ``matching`` holds a subset of the key columns and is applied as a semi join before upserts
        are merged. If it includes all ``bucket_by`` columns, the other buckets are pruned.
        """
        commits, buckets = self._commits(), None
        if not commits and self._schema is None:
            raise FileNotFoundError(f"no finished table in {self.path}")
        if matching is not None and commits and commits[-1].n_buckets:
            if self._bucket_by and set(self._bucket_by) <= set(matching.columns):
                bucket_ids_df = matching.select(
                    self._bucket(commits[-1].n_buckets)
                ).distinct()
                buckets = {f"bucket={row[0]}" for row in bucket_ids_df.collect()}
        return self._overlay(self._in_force(buckets), matching)

    def written(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``, including tombstones."""
        commit = next(commit for commit in self._commits() if commit.label == label)
        return self._load([commit.path], commit.kind == _UPSERT).drop("bucket")

    def superseded(self) -> list[str]:
        """Return the commit directories whose data files a retention policy can remove.

        Their ``_SUCCESS`` markers must be kept, as they record which labels have been applied.
        """
        active_commits = self._in_force(None)
        return [
            commit.path for commit in self._commits() if commit not in active_commits
        ]

    def _commits(self) -> list[_Commit]:
        """List completed commits. Numbers are consecutive, so cached ones are not listed again."""
        commits = self._known_commits
        while new_commits := self._finished(
            f"{commits[-1].number + 1:09d}-*" if commits else "*"
        ):
            commits = commits + new_commits
        self._known_commits = commits
        return commits

    def _finished(self, pattern: str) -> list[_Commit]:
        matches = map(
            _COMMIT_DIR_PATTERN.fullmatch,
            list_committed_subdirs(self.spark, self.path, pattern),
        )
        commits = []
        for match in filter(None, matches):
            number, kind, n_buckets, in_place_flag, label = match.groups()
            path = f"{self.path}/{match[0]}"
            commits.append(
                _Commit(
                    int(number),
                    kind,
                    int(n_buckets or 0),
                    bool(in_place_flag),
                    label,
                    path,
                )
            )
        return commits

    def _buckets(self, commit: _Commit) -> set[str]:
        """Return the buckets a commit may contain. If unbucketed, its directory is the only one."""
        if commit.in_place:
            return {f"bucket={bucket_id}" for bucket_id in range(commit.n_buckets)}
        if commit.n_buckets and commit not in self._buckets_in:
            self._buckets_in[commit] = list_subdirs(self.spark, commit.path, "bucket=*")
        return self._buckets_in.get(commit, {""})

    def _bucket(self, n_buckets: int) -> Column:
        """Compute the bucket id, hashing values as strings so their integer type has no effect."""
        bucket_cols = [col(name).cast("string") for name in self._bucket_by]
        return pmod(xxhash64(*bucket_cols), lit(n_buckets))

    def _in_force(self, requested_buckets: set[str] | None) -> dict[_Commit, set[str]]:
        """Map commits to the requested buckets (all if ``None``) that no later commit replaces."""
        active_commits, replaced_buckets = {}, set()
        for commit in reversed(self._commits()):
            buckets = self._buckets(commit) - replaced_buckets
            if buckets := (
                buckets if requested_buckets is None else buckets & requested_buckets
            ):
                active_commits[commit] = buckets
            if commit.kind == _COMPACTION:
                replaced_buckets |= buckets
            if commit.kind == _FULL or replaced_buckets == requested_buckets:
                break
        return active_commits

    def _overlay(
        self, active_commits: dict[_Commit, set[str]], matching: DataFrame | None
    ) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if matching is None else semi_join(df, matching)

        base_dfs, base_paths, upsert_dfs = [], [], []
        for commit, buckets in active_commits.items():
            paths = [f"{commit.path}/{bucket}" for bucket in sorted(buckets)]
            if commit.kind == _UPSERT:
                df = (
                    self._pick(commit, buckets)
                    if commit.in_place
                    else self._load(paths, True)
                )
                upsert_dfs.append(df.withColumn("commit_no", lit(commit.number)))
            elif commit.in_place:
                base_dfs.append(self._pick(commit, buckets))
            else:
                base_paths += paths
        if base_paths:
            base_dfs.append(self._load(base_paths))
        base_df = filter_by_keys(union_all(base_dfs)) if base_dfs else self._load([])
        if not upsert_dfs:
            return base_df
        if not self.keys:
            raise ValueError(f"{self.path} holds upserts, so reading it needs its keys")
        changes_df = filter_by_keys(union_all(upsert_dfs))
        unchanged_df = base_df.join(changes_df, self.keys, "anti")
        if len(upsert_dfs) > 1:
            changes_df = top_k(changes_df, self.keys, [desc("commit_no")], 1, "age")
        return unchanged_df.select(base_df.columns).union(
            _drop_tombstones(changes_df).select(base_df.columns)
        )

    def _pick(self, commit: _Commit, buckets: set[str]) -> DataFrame:
        """Read the given buckets from a commit written with ``in_place``."""
        df = self._load([commit.path], commit.kind == _UPSERT, with_buckets=True)
        if len(buckets) < commit.n_buckets:
            bucket_ids = sorted(
                int(bucket.removeprefix("bucket=")) for bucket in buckets
            )
            df = df.filter(isin_with_pushdown("bucket", bucket_ids))
        return df.drop("bucket")

    def _compact(self, latest_commit: _Commit) -> None:
        commits_per_bucket = Counter(
            chain(*self._in_force(self._buckets(latest_commit)).values())
        )
        if buckets_to_compact := {
            bucket
            for bucket, count in commits_per_bucket.items()
            if count > self._compact_after
        }:
            df = self._overlay(self._in_force(buckets_to_compact), None)
            self._commit(
                df,
                (
                    _COMPACTION
                    if len(buckets_to_compact) < latest_commit.n_buckets
                    else _FULL
                ),
                latest_commit.label,
            )

    def _commit(
        self, df: DataFrame, kind: str, label: str, in_place: bool = False
    ) -> _Commit:
        self._schema = StructType(
            [field for field in df.schema if field.name != DELETED_COLUMN]
        )
        number = 1
        n_buckets = shuffle_partitions(df) if self._bucket_by else 0
        for last_commit in self._commits()[-1:]:
            number = last_commit.number + 1
            n_buckets = last_commit.n_buckets
        partition_by = self._partition_by
        in_place = in_place and n_buckets > 0
        if n_buckets:
            if not self._bucket_by:
                raise ValueError(
                    f"{self.path} has buckets, so writing to it needs bucket_by"
                )
            df = df.withColumn("bucket", self._bucket(n_buckets))
            if in_place:
                df, partition_by = df.sortWithinPartitions("bucket"), []
            else:
                df, partition_by = df.hint("rebalance", "bucket"), ["bucket"]
        layout = f"{kind}{n_buckets or ''}{'s' if in_place else ''}"
        path = f"{self.path}/{number:09d}-{layout}-{uuid.uuid4().hex[:8]}-{label}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self._file_format == "parquet":
            writer = writer.option(
                "compression", df.sparkSession.conf.get(_PARQUET_CODEC_KEY, "zstd")
            )
        with eager_shuffle_cleanup(df.sparkSession):
            writer.save(
                path, format=self._file_format, partitionBy=partition_by or None
            )
        return _Commit(number, kind, n_buckets, in_place, label, path)

    def _load(
        self,
        paths: list[str],
        with_tombstones: bool = False,
        with_buckets: bool = False,
    ) -> DataFrame:
        reader = self.spark.read.format(self._file_format)
        if self._schema is not None:
            schema = StructType(list(self._schema))
            if not paths:
                return create_literal_df(self.spark, schema)
            if with_buckets:
                schema.add("bucket", "long")
            reader = reader.schema(
                schema.add(DELETED_COLUMN, "boolean") if with_tombstones else schema
            )
        # Each commit has its own root, so partition directories do not share a base path.
        reader = reader.option("ignoreInvalidPartitionPaths", "true")
        return reader.load([escape_glob_path(path) for path in paths])


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the stored data."""
    return StoredTable(df.sparkSession, path).replace(df)


def sort_for_lookups(ranked_df: DataFrame, key: str) -> DataFrame:
    """Sort short ranked lists, so that Parquet statistics let a lookup by ``key`` skip pages."""
    return ranked_df.repartition(key).sortWithinPartitions(key, "rank")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
