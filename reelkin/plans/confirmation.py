"""Job that validates neighbours from the small rating export against the large export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkin.operators.catalog import match_by_title, with_titles
from reelkin.operators.confirmation import second_opinions
from reelkin.operators.frames import union_all
from reelkin.operators.neighbors import COSINE_RULE, NeighborRule, compute_all_neighbors
from reelkin.operators.pairs import Pairing
from reelkin.operators.report import STATUSES, report_lines, write_report
from reelkin.session import run_concurrently, get_session_with_config
from reelkin.sources.formats import (
    COLON_RATINGS,
    FLAG_CATALOG,
    SPACED_RATINGS,
    TAG_CATALOG,
    LineFormat,
    to_catalog_entries,
    filter_parsed_lines,
    parse_lines,
)
from reelkin.sources.lines import read_lines
from reelkin.sources.tables import get_table_path
from reelkin.storage.folders import materialize, resolve_output_dir
from reelkin.storage.table import sort_for_lookups, overwrite_table

INPUT_FORMATS = (SPACED_RATINGS, FLAG_CATALOG, COLON_RATINGS, TAG_CATALOG)

# Thresholds a pair must exceed in the large export, and the default shuffle partition count.
OTHER_SCORE_GT = 0.96
OTHER_STRENGTH_GT = 1000
DEFAULT_PARTITIONS = 100


def confirm_neighbors(
    spark: SparkSession,
    paths: Mapping[LineFormat, str],
    output_dir: str,
    *,
    rule: NeighborRule = COSINE_RULE,
    other_score_gt: float = OTHER_SCORE_GT,
    other_strength_gt: int = OTHER_STRENGTH_GT,
    partitions: int = DEFAULT_PARTITIONS,
    strict: bool = False,
) -> DataFrame:
    """Compute neighbours from the space-delimited export and check them in the colon-delimited one.

    ``paths`` maps each of ``INPUT_FORMATS`` to a URI, and the two catalogues are matched by title.
    Writes the ``neighbors`` table, a text ``report`` and a ``quarantine`` table of malformed lines
    to ``output_dir``. With ``strict``, the job fails on the first malformed line instead. Ratings
    are parsed from text on each pass and never loaded into a table. The shuffles by user and by
    movie pair both use ``partitions`` partitions.
    """
    spark = get_session_with_config(spark, "spark.sql.shuffle.partitions", partitions)
    parsed_lines = {
        fmt: parse_lines(read_lines(spark, paths[fmt]), fmt, strict=strict)
        for fmt in INPUT_FORMATS
    }
    valid_lines = {
        fmt: filter_parsed_lines(lines, "reason IS NULL")
        for fmt, lines in parsed_lines.items()
    }

    def load_titles(catalog_format: LineFormat) -> DataFrame:
        entries = to_catalog_entries(valid_lines[catalog_format])
        return materialize(entries.select("entry_id", "movie_id", "title"))

    def select_ratings(ratings_format: LineFormat) -> DataFrame:
        return valid_lines[ratings_format].select("user_id", "movie_id", "rating")

    neighbors, flag_titles, tag_titles, _ = run_concurrently(
        spark,
        lambda: compute_all_neighbors(
            select_ratings(SPACED_RATINGS), rule, Pairing(partitions)
        ),
        lambda: load_titles(FLAG_CATALOG),
        lambda: load_titles(TAG_CATALOG),
        lambda: overwrite_table(
            _union_malformed_lines(parsed_lines), f"{output_dir}/quarantine"
        ),
    )
    title_matches = match_by_title(flag_titles, tag_titles).filter("source = 'flag'")
    other_rule = NeighborRule(rule.metric, other_score_gt, other_strength_gt)
    checked_neighbors = second_opinions(
        neighbors, title_matches, select_ratings(COLON_RATINGS), other_rule
    )
    checked_neighbors = overwrite_table(
        sort_for_lookups(checked_neighbors, "movie_id"), f"{output_dir}/neighbors"
    )

    titled_neighbors = with_titles(checked_neighbors, flag_titles)
    lines = report_lines(
        titled_neighbors.filter("rank = 1"), titled_neighbors, [STATUSES], rule.k
    )
    write_report(lines, f"{output_dir}/report")
    return checked_neighbors


def confirm_neighbors_across_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether the large rating export confirms the neighbours found in the small one."""
    paths = {fmt: get_table_path(data_dir, fmt.table) for fmt in INPUT_FORMATS}
    return confirm_neighbors(
        spark, paths, resolve_output_dir(spark, output_dir, "confirmed_neighbors")
    )


def _union_malformed_lines(parsed_lines: Mapping[LineFormat, DataFrame]) -> DataFrame:
    return union_all(
        filter_parsed_lines(lines, "reason IS NOT NULL").select(
            lit(fmt.table).alias("source"), "file_name", "line_no", "line", "reason"
        )
        for fmt, lines in parsed_lines.items()
    )
