"""Text formats and parsers for ratings and catalogue files.

Files have no header and no quoting. Field indices are zero-based, and trailing fields that a
format does not define are ignored.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    forall,
    get,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from reelkin.functions.genres import GENRE_COUNT, clean_tags
from reelkin.functions.text import parse_integer, parse_number, strip
from reelkin.sources.lines import LINES_SCHEMA

_FIRST_FLAG_FIELD = 5


class MalformedInputError(ValueError):
    """Raised in strict mode when a line does not match its format."""


@dataclass(frozen=True)
class Field:
    """A typed column parsed from the array of a line's fields.

    If ``fault`` is set and the value is null, the line is malformed with ``fault`` as its reason.
    """

    name: str
    data_type: str
    read: Callable[[Column], Column]
    fault: str | None = None


@dataclass(frozen=True)
class LineFormat:
    """Defines how to split a line into at least ``min_fields`` fields and parse them into columns.

    ``table`` is the input table that holds lines of this format.
    """

    name: str
    table: str
    split: Callable[[Column], Column]
    min_fields: int
    fields: tuple[Field, ...]

    def parsed_schema(self) -> StructType:
        """Return the output schema of ``parse_lines`` for numbered lines."""
        fields_ddl = ", ".join(
            f"{field.name} {field.data_type}" for field in self.fields
        )
        return StructType.fromDDL(f"{LINES_SCHEMA}, {fields_ddl}, reason string")


def _split_on_whitespace(line: Column) -> Column:
    return regexp_extract_all(line, lit(r"\S+"), 0)


def _split_on_colons(line: Column) -> Column:
    return F.split(line, "::")


def _split_on_pipes(line: Column) -> Column:
    return F.split(line, r"\|")


def _parse_flags(fields: Column) -> Column:
    raw_flags = F.slice(fields, _FIRST_FLAG_FIELD + 1, GENRE_COUNT)
    flags = transform(raw_flags, lambda raw_flag: parse_integer(raw_flag, "int"))
    return when(forall(flags, lambda flag: flag.isNotNull()), flags)


_RATING_FIELDS = (
    Field("user_id", "bigint", lambda fields: parse_integer(get(fields, 0)), "bad_id"),
    Field("movie_id", "bigint", lambda fields: parse_integer(get(fields, 1)), "bad_id"),
    Field(
        "rating", "double", lambda fields: parse_number(get(fields, 2)), "bad_rating"
    ),
)
_MOVIE_FIELDS = (
    Field("movie_id", "bigint", lambda fields: parse_integer(get(fields, 0)), "bad_id"),
    Field("title", "string", lambda fields: get(fields, 1)),
)
_FLAGS_FIELD = Field("flags", "array<int>", _parse_flags, "bad_flag")
_TAGS_FIELD = Field(
    "tags", "array<string>", lambda fields: clean_tags(_split_on_pipes(get(fields, 2)))
)

# user movie rating
SPACED_RATINGS = LineFormat(
    "spaced", "spaced_rating_lines", _split_on_whitespace, 3, _RATING_FIELDS
)
# user::movie::rating
COLON_RATINGS = LineFormat(
    "colon", "colon_rating_lines", _split_on_colons, 3, _RATING_FIELDS
)
# movie|title|(three unused fields)|(19 flags)
FLAG_CATALOG = LineFormat(
    "flags", "flag_catalog_lines", _split_on_pipes, 24, (*_MOVIE_FIELDS, _FLAGS_FIELD)
)
# movie|title, for jobs that need only the titles of a flag catalogue
TITLE_CATALOG = LineFormat(
    "titles", "flag_catalog_lines", _split_on_pipes, 2, _MOVIE_FIELDS
)
# movie::title::tag|tag|...
TAG_CATALOG = LineFormat(
    "tags", "tag_catalog_lines", _split_on_colons, 3, (*_MOVIE_FIELDS, _TAGS_FIELD)
)


def parse_lines(
    lines_df: DataFrame, line_format: LineFormat, *, strict: bool = False
) -> DataFrame:
    """Add the format's typed columns and ``reason``, which is null for a well-formed line.

    For a malformed line, the reason is the first match among ``blank``, ``too_few_fields`` and each
    field's ``fault`` code. Only malformed lines retain their raw text. In ``strict`` mode, any
    malformed line raises ``MalformedInputError``.
    """
    line, fields = col("line"), col("fields")
    reason = when(
        size(fields) < line_format.min_fields,
        when(strip(line) == "", "blank").otherwise("too_few_fields"),
    )
    for field in line_format.fields:
        if field.fault:
            reason = reason.when(col(field.name).isNull(), field.fault)
    parsed_df = (
        lines_df.withColumn("fields", line_format.split(line))
        .withColumns({field.name: field.read(fields) for field in line_format.fields})
        .withColumn("reason", reason)
        .withColumn("line", when(col("reason").isNotNull(), line))
        .drop("fields")
    )
    if strict:
        require_well_formed(parsed_df)
    return parsed_df


def filter_parsed_lines(parsed_df: DataFrame, condition: str) -> DataFrame:
    """Filter parsed lines that have not been materialized by a SQL condition.

    Spark would push a plain filter below the parsing and re-split the line for each field that the
    condition references. A generator over all columns blocks predicate pushdown, both for this
    filter and for any downstream.
    """
    return parsed_df.select(
        inline(when(expr(condition), array(struct(*parsed_df.columns))))
    )


def require_well_formed(parsed_df: DataFrame) -> None:
    """Raise ``MalformedInputError`` with one example if any parsed line is malformed."""
    bad_row = parsed_df.filter("reason IS NOT NULL").first()
    if bad_row:
        raise MalformedInputError(
            f"{bad_row.file_name}:{bad_row.line_no}: {bad_row.reason}: {bad_row.line!r}"
        )


def to_catalog_entries(parsed_df: DataFrame) -> DataFrame:
    """Convert well-formed catalogue lines to entries whose ``entry_id`` sorts by file, then line."""
    entries_df = parsed_df.withColumn("entry_id", struct("file_name", "line_no"))
    return entries_df.drop("file_name", "line_no", "line")
