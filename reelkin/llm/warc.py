"""WARC web archives as a Spark data source.

The reader bin-packs whole files into partitions of similar size. Predicates on header columns are
pushed down to the reader, which parses a record's headers first and skips the content blocks of
non-matching records. Paths can be local or URIs of any file system that PyArrow supports.
"""

import heapq
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from io import BufferedReader
from itertools import chain
from math import ceil
from os.path import abspath

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.llm.batches import configure_arrow_batch_size
from reelkin.llm.warc_records import (
    CorruptArchiveError,
    RecordReader,
    encode_gzip_record,
)

# Standard WARC headers exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}

_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_PARTITION_BYTES = 32 << 20
_FILE_BYTES = 128 << 20
_GZIP_LEVEL = 1
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 18


def read_warc(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    *,
    extra_headers: Sequence[str] = (),
    payloads: bool = True,
    partition_bytes: int = _PARTITION_BYTES,
) -> DataFrame:
    """Read records from one archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    The columns are ``HEADER_COLUMNS``, each of ``extra_headers`` (``X-Name`` as ``x_name``),
    ``content_length``, a map of all ``headers`` and the source ``file``. Missing headers are null.
    If ``payloads`` is set, the content block is added as ``http_headers`` (HTTP messages only) and
    ``payload``.

    Header predicates in ``condition`` are evaluated before a block is decoded. A directory without
    archives returns no rows, and a corrupt archive fails the job with its path in the error.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    records = spark.read.format(WarcSource.name()).load(
        path,
        extra_headers=",".join(extra_headers),
        payloads=payloads,
        partition_bytes=partition_bytes,
    )
    # Spark 4.1 shares pushed filters across all queries on a load, so one query's filter would
    # drop rows from the next. The nondeterministic filter blocks pushdown of any later filters.
    return records.where(condition).where("spark_partition_id() >= 0")


def write_warc(
    records: DataFrame,
    path: str,
    *,
    file_bytes: int = _FILE_BYTES,
    level: int = _GZIP_LEVEL,
) -> None:
    """Append rows to a directory as gzipped WARC records, in files of about ``file_bytes``.

    Uses the ``read_warc`` schema. Other columns are ignored, and any column may be null or missing.
    Records without an ID get a random UUID. Files become visible only after all tasks succeed.
    """
    configure_arrow_batch_size(records.sparkSession)
    records.sparkSession.dataSource.register(WarcSource)
    writer = records.write.format(WarcSource.name())
    writer.save(path, mode="append", file_bytes=file_bytes, level=level)


class WarcSource(datasource.DataSource):
    """The ``warc`` data source, registered and configured by ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [f"`{name}` string" for name in self._header_columns()]
        columns += ["content_length long", "headers map<string, string>", "file string"]
        if self.options.get("payloads", "true").lower() == "true":
            columns += ["http_headers string", "payload binary"]
        return ", ".join(columns)

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", _PARTITION_BYTES))
        return WarcReader(
            self.options["path"], schema, self._header_columns(), partition_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to a new folder instead"
            )
        file_bytes = int(self.options.get("file_bytes", _FILE_BYTES))
        level = int(self.options.get("level", _GZIP_LEVEL))
        return WarcWriter(self.options["path"], file_bytes, level)

    def _header_columns(self) -> dict[str, str]:
        extra_headers = filter(None, self.options.get("extra_headers", "").split(","))
        return HEADER_COLUMNS | {
            name.lower().replace("-", "_"): name for name in extra_headers
        }


class WarcReader(datasource.DataSourceReader):
    """Plans and reads the input partitions of a WARC scan."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        columns: dict[str, str],
        partition_bytes: int,
    ):
        self._path = path
        self._partition_bytes = partition_bytes
        self._schema = to_arrow_schema(schema)
        self._columns = {column: header.lower() for column, header in columns.items()}
        self._tests: list[Callable[[dict], bool]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down supported header filters and return the rest for Spark to evaluate."""
        predicates = [
            _compile_header_filter(f, {*self._columns, "content_length"})
            for f in filters
        ]
        self._tests = [predicate for predicate in predicates if predicate]
        return [f for f, predicate in zip(filters, predicates) if not predicate]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack files greedily, largest first, adding each to the smallest partition."""
        files = sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        )
        n_partitions = ceil(sum(file.size for file in files) / self._partition_bytes)
        bins = [
            (0, index, []) for index in range(max(1, min(n_partitions, len(files))))
        ]
        for file in files:
            size, index, paths = bins[0]
            paths.append(file.path)
            heapq.heapreplace(bins, (size + file.size, index, paths))
        return [datasource.InputPartition(paths) for _, _, paths in bins]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._wanted_records, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + 8 * sum(
                map(len, row["headers"].values())
            )
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _wanted_records(self, path: str) -> Iterator[dict]:
        has_payloads = "payload" in self._schema.names
        with BufferedReader(
            _resolve_filesystem(self._path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            reader = RecordReader(file)
            try:
                for headers in reader:
                    row = {
                        column: headers.get(name)
                        for column, name in self._columns.items()
                    }
                    row["content_length"] = int(headers["content-length"])
                    row.update(headers=headers, file=path)
                    if all(predicate(row) for predicate in self._tests):
                        yield row | (
                            _parse_content_block(reader.block(), row)
                            if has_payloads
                            else {}
                        )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes hidden staging files and, on commit, renames those from successful task attempts."""

    def __init__(self, path: str, file_bytes: int, level: int):
        self._path = path
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, output_dir = _resolve_filesystem(self._path)
        file_system.create_dir(output_dir)
        members = (self._member(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_member in members:
            file_names.append(f"{uuid.uuid4().hex}.warc.gz")
            staging_path = _staging_path(output_dir, file_names[-1])
            with file_system.open_output_stream(
                staging_path, None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_filesystem(self._path)
        file_system.create_dir(output_dir)
        names = [name for message in messages for name in message.names]
        with ThreadPoolExecutor() as pool:
            sources = [_staging_path(output_dir, name) for name in names]
            list(
                pool.map(
                    file_system.move,
                    sources,
                    [f"{output_dir}/{name}" for name in names],
                )
            )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        file_system, output_dir = _resolve_filesystem(self._path)
        for message in filter(None, messages):
            for name in message.names:
                file_system.delete_file(_staging_path(output_dir, name))

    def _member(self, row: dict) -> bytes:
        row["record_id"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        standard = {
            name: row[column]
            for column, name in HEADER_COLUMNS.items()
            if row.get(column)
        }
        reserved = {"content-length", *map(str.lower, standard)}
        extra = {
            name: value for name, value in row.get("headers") or () if value is not None
        }
        headers = standard | {
            name: value for name, value in extra.items() if name.lower() not in reserved
        }
        http_headers = (
            f"{row['http_headers']}\r\n\r\n" if row.get("http_headers") else ""
        )
        block = http_headers.encode("latin-1") + (row.get("payload") or b"")
        return encode_gzip_record(headers, block, self._level)


def _staging_path(output_dir: str, file_name: str) -> str:
    return f"{output_dir}/_{file_name}.open"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), abspath(re.sub("^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path.rstrip("/")))


def _list_archives(path: str) -> list[fs.FileInfo]:
    file_system, location = _resolve_filesystem(path)
    if (file_info := file_system.get_file_info(location)).is_file:
        return [file_info]
    entries = file_system.get_file_info(fs.FileSelector(location, recursive=True))
    return [
        file
        for file in entries
        if file.is_file and file.path.endswith((".warc", ".warc.gz"))
    ]


def _parse_content_block(block: bytes, row: dict) -> dict:
    if not (row["content_type"] or "").lower().startswith("application/http"):
        return {"payload": block}
    http_headers, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return {"http_headers": http_headers.decode("latin-1"), "payload": b"".join(body)}


def _compile_header_filter(
    predicate: datasource.Filter, columns: set[str]
) -> Callable[[dict], bool] | None:
    """Compile a filter to a row predicate with SQL null semantics; return None if unsupported."""
    negated = isinstance(predicate, datasource.Not)
    predicate = predicate.child if negated else predicate
    column = ".".join(getattr(predicate, "attribute", ()))
    if column not in columns:
        return None
    if isinstance(predicate, datasource.IsNull | datasource.IsNotNull):
        matches_null = isinstance(predicate, datasource.IsNull) != negated
        return lambda row: (row[column] is None) == matches_null
    compare = _FILTER_OPERATORS.get(type(predicate))
    value = predicate.value
    if compare is None or None in (value if isinstance(value, tuple) else [value]):
        return None
    return (
        lambda row: row[column] is not None and compare(row[column], value) != negated
    )
