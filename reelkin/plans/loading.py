"""Jobs that ingest text exports into typed tables, validate them and match the catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from reelkin.operators.catalog import merge_catalog_entries, match_by_title
from reelkin.operators.frames import union_all
from reelkin.sources.formats import (
    COLON_RATINGS,
    FLAG_CATALOG,
    SPACED_RATINGS,
    TAG_CATALOG,
    LineFormat,
    to_catalog_entries,
    parse_lines,
    require_well_formed,
)
from reelkin.sources.lines import compute_input_fingerprint, read_lines, read_new_lines
from reelkin.sources.tables import read_table, get_table_path
from reelkin.storage.folders import materialize, resolve_output_dir
from reelkin.storage.quarantine import (
    accepted,
    get_validated_table,
    with_validation_status,
)
from reelkin.storage.table import compute_stage_label, overwrite_table


def ingest(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    table_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the lines at ``path`` into the table at ``table_dir`` and return the valid rows.

    Malformed lines are quarantined, or fail the run if ``strict`` is set. An existing table is
    reused if it was built from the same input files and settings.
    """

    def parse() -> DataFrame:
        return with_validation_status(
            parse_lines(read_lines(spark, path), line_format, strict=strict)
        )

    table = get_validated_table(spark, table_dir, line_format.parsed_schema())
    label = compute_stage_label(
        compute_input_fingerprint(spark, path), line_format.name, strict
    )
    return accepted(table.ensure(label, parse))


def read_well_formed_lines(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Parse a format's input table and return the valid rows, materialized for reuse in one job."""
    lines = read_lines(spark, get_table_path(data_dir, line_format.table))
    return (
        materialize(parse_lines(lines, line_format))
        .filter("reason IS NULL")
        .drop("reason")
    )


def load_ratings(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    output_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load new rating lines from ``path`` into ``<output_dir>/ratings``.

    Valid and quarantined lines are committed in a single write, so retrying an interrupted run is
    idempotent. ``line_no`` is sequential across all files and loads; the table also stores the
    per-file line number as ``line_in_file``. Returns all valid ratings loaded so far.
    """
    schema = (
        line_format.parsed_schema().add("line_in_file", "long").add("file_size", "long")
    )
    table = get_validated_table(spark, f"{output_dir}/ratings", schema)
    n_loads = len(table.labels())
    new_lines = read_new_lines(spark, path, table.read())
    if not n_loads or not new_lines.isEmpty():
        parsed = parse_lines(new_lines, line_format, strict=strict).withColumns(
            {"line_no": expr("line_no + lines_before"), "line_in_file": col("line_no")}
        )
        table.append(
            with_validation_status(parsed.drop("lines_before")), f"load_{n_loads + 1}"
        )
    return accepted(table.read()).select("line_no", "user_id", "movie_id", "rating")


def load_catalog(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    output_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite ``<output_dir>/catalog`` with one row per movie from the files at ``path``."""
    lines = ingest(
        spark, path, line_format, f"{output_dir}/catalog_lines", strict=strict
    )
    movies = merge_catalog_entries(to_catalog_entries(lines)).withColumnRenamed(
        "n_entries", "n_lines"
    )
    return overwrite_table(movies, f"{output_dir}/catalog")


def load_spaced_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load whitespace-delimited ratings into a typed table, quarantining malformed lines."""
    job_dir = resolve_output_dir(spark, output_dir, "spaced_ratings")
    path = get_table_path(data_dir, SPACED_RATINGS.table)
    return load_ratings(spark, path, SPACED_RATINGS, job_dir, strict=strict)


def load_colon_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load '::'-delimited ratings into a typed table, quarantining malformed lines."""
    job_dir = resolve_output_dir(spark, output_dir, "colon_ratings")
    path = get_table_path(data_dir, COLON_RATINGS.table)
    return load_ratings(spark, path, COLON_RATINGS, job_dir, strict=strict)


def load_flag_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the pipe-delimited catalog as one row per movie, with its title and 19 genre flags."""
    job_dir = resolve_output_dir(spark, output_dir, "flag_catalog")
    path = get_table_path(data_dir, FLAG_CATALOG.table)
    return load_catalog(spark, path, FLAG_CATALOG, job_dir, strict=strict)


def load_tag_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the '::'-delimited catalog as one row per movie, with its title and genre tags."""
    job_dir = resolve_output_dir(spark, output_dir, "tag_catalog")
    path = get_table_path(data_dir, TAG_CATALOG.table)
    return load_catalog(spark, path, TAG_CATALOG, job_dir, strict=strict)


def collapsed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed catalog by movie, keeping the last title, first flags and all tags."""
    return merge_catalog_entries(read_table(spark, data_dir, "movies"))


def validate_inputs(
    spark: SparkSession,
    paths: dict[LineFormat, str],
    output_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the malformed lines of the given inputs, each with its rejection reason.

    Writes the ``malformed`` table and the per-input ``line_counts`` table. In ``strict`` mode, any
    malformed line fails the run only after both are written, so they can still be inspected.
    """

    def validate_source(line_format: LineFormat) -> DataFrame:
        parsed = parse_lines(read_lines(spark, paths[line_format]), line_format)
        # Keep only the source name for valid lines to minimize the materialized size.
        error_expr = "if(reason IS NULL, NULL, struct(file_name, line_no, line, reason)) AS fault"
        return parsed.selectExpr(f"'{line_format.table}' AS source", error_expr)

    validated = materialize(union_all(map(validate_source, paths)))
    errors = validated.filter("fault IS NOT NULL").select("source", "fault.*")
    malformed = overwrite_table(errors, f"{output_dir}/malformed")
    counts = validated.groupBy("source").agg(
        expr("count_if(fault IS NULL) AS n_good"), count("fault").alias("n_bad")
    )
    source_names = explode(lit([line_format.table for line_format in paths]))
    sources = spark.range(1).select(source_names.alias("source"))
    overwrite_table(
        sources.join(counts, "source", "left").fillna(0), f"{output_dir}/line_counts"
    )
    if strict:
        require_well_formed(malformed)
    return malformed


def validate_input_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate all four text inputs and return every line that would fail a strict run."""
    formats = (SPACED_RATINGS, COLON_RATINGS, FLAG_CATALOG, TAG_CATALOG)
    paths = {
        line_format: get_table_path(data_dir, line_format.table)
        for line_format in formats
    }
    job_dir = resolve_output_dir(spark, output_dir, "validation")
    return validate_inputs(spark, paths, job_dir, strict=strict).drop("file_name")


def match_catalogs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the two text catalogs by title, since they use different IDs for the same movies."""
    flag_entries, tag_entries = (
        to_catalog_entries(read_well_formed_lines(spark, data_dir, line_format))
        for line_format in (FLAG_CATALOG, TAG_CATALOG)
    )
    job_dir = resolve_output_dir(spark, output_dir, "catalog_match")
    return overwrite_table(
        match_by_title(flag_entries, tag_entries), f"{job_dir}/id_mapping"
    )
