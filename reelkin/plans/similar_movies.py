"""Jobs that compute similar movies from raw text inputs, for one target movie or all movies."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelkin.operators.catalog import (
    get_movie_titles,
    prune_catalog_to_neighbors,
    with_titles,
)
from reelkin.operators.frames import union_all
from reelkin.operators.neighbors import compute_target_neighbors, select_top_neighbors
from reelkin.operators.pairs import Pairing
from reelkin.operators.report import report_lines, write_report
from reelkin.operators.similarity import (
    similarities,
    compute_target_scores,
    select_metric,
)
from reelkin.plans import presets
from reelkin.plans.loading import ingest
from reelkin.plans.presets import Preset
from reelkin.session import run_concurrently, with_shuffle_partitions
from reelkin.sources.formats import to_catalog_entries
from reelkin.sources.tables import read_ratings, read_table, get_table_path
from reelkin.storage.folders import materialize, resolve_output_dir
from reelkin.storage.table import (
    StoredTable,
    sort_for_lookups,
    compute_stage_label,
    overwrite_table,
)


def similar_movies(ratings: DataFrame, entries: DataFrame, preset: Preset) -> DataFrame:
    """Return the re-ranked neighbors of the preset's target movie, with titles."""
    neighbors = compute_target_neighbors(ratings, preset.target, preset.rule)
    neighbors = with_shuffle_partitions(neighbors, preset.partitions)
    neighbors, entries = prune_catalog_to_neighbors(neighbors, entries, preset.rule.k)
    return with_titles(preset.rerank(neighbors, entries), entries)


def report_similar_movies(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output_dir: str,
    preset: Preset,
    *,
    strict: bool = False,
) -> DataFrame:
    """Find the movies most similar to the preset's target and write them as a table and a report.

    Writes the parsed ``ratings`` and ``catalog_lines`` tables (each with its quarantine), the
    ``similar_movies`` table and the text ``report`` under ``output_dir``. Paths can be URIs on any
    Hadoop-compatible file system.
    """
    ratings, entries = _ingest_ratings_and_catalog(
        spark, ratings_path, catalog_path, output_dir, preset, strict
    )
    neighbors = overwrite_table(
        similar_movies(ratings, entries, preset), f"{output_dir}/similar_movies"
    )
    lines = report_lines(
        _get_target_movie(entries, preset.target),
        neighbors,
        preset.listings,
        preset.rule.k,
    )
    write_report(lines, f"{output_dir}/report")
    return neighbors.selectExpr(
        "neighbor_id AS movie_id",
        "neighbor_title AS title",
        "title AS target_title",
        "* EXCEPT (movie_id, neighbor_id, title, neighbor_title)",
    )


def publish_neighbors(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output_dir: str,
    preset: Preset,
    *,
    strict: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Atomically publish every movie's re-ranked neighbors to ``<output_dir>/neighbors``.

    The parsed inputs and ``similarities`` are stored as intermediate tables. Each stage is labeled
    with a fingerprint of its inputs, so a restart, or a run with a different score threshold or
    catalog, recomputes only the missing or stale stages.
    """
    rule = preset.rule
    ratings, entries = _ingest_ratings_and_catalog(
        spark, ratings_path, catalog_path, output_dir, preset, strict
    )
    ratings_label, catalog_label = (
        StoredTable(spark, f"{output_dir}/{name}").labels()[-1]
        for name in ("ratings", "catalog_lines")
    )
    pairs = StoredTable(spark, f"{output_dir}/similarities").ensure(
        compute_stage_label(ratings_label, rule.metric, rule.strength_gt),
        lambda: similarities(
            ratings, rule.metric, rule.strength_gt, Pairing(partitions)
        ),
    )

    def rank_neighbors() -> DataFrame:
        return sort_for_lookups(
            preset.rerank(select_top_neighbors(pairs, rule), entries), "movie_id"
        )

    label = compute_stage_label(ratings_label, catalog_label, rule, preset.overlap)
    return StoredTable(spark, f"{output_dir}/neighbors").ensure(label, rank_neighbors)


def similar_movies_cosine_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report movie 50's top 10 neighbors by cosine similarity, re-ranked by shared genre flags."""
    return _run_on_tables(
        report_similar_movies, spark, data_dir, output_dir, presets.COSINE_FLAGS
    )


def similar_movies_usernorm_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report movie 50's top 10 neighbors by half-centered cosine, re-ranked by genre flags."""
    return _run_on_tables(
        report_similar_movies, spark, data_dir, output_dir, presets.USERNORM_FLAGS
    )


def similar_movies_centered_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report movie 50's top 10 neighbors by centered cosine, re-ranked by all genre flags."""
    return _run_on_tables(
        report_similar_movies, spark, data_dir, output_dir, presets.CENTERED_FLAGS
    )


def similar_movies_pearson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report movie 50's top 10 neighbors by Pearson correlation."""
    return _run_on_tables(
        report_similar_movies, spark, data_dir, output_dir, presets.PEARSON
    )


def similar_movies_cosine_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report movie 260's top 10 neighbors by cosine similarity, re-ranked by shared genre tags."""
    return _run_on_tables(
        report_similar_movies, spark, data_dir, output_dir, presets.COSINE_TAGS
    )


def similar_movies_from_tables(
    spark: SparkSession, data_dir: str, *, target: int = presets.DEFAULT_TARGET
) -> DataFrame:
    """Compute a movie's top 10 cosine neighbors from the typed tables, re-ranked by genre flags."""
    preset = replace(presets.COSINE_FLAGS, target=target)
    entries = read_table(spark, data_dir, "movies")
    return similar_movies(read_ratings(spark, data_dir), entries, preset)


def preset_reports(
    spark: SparkSession, data_dir: str, *, target: int = presets.DEFAULT_TARGET
) -> DataFrame:
    """Return every preset's report lines for one movie, using one pass over the typed ratings."""
    entries = read_table(spark, data_dir, "movies")
    scores = materialize(compute_target_scores(read_ratings(spark, data_dir), target))

    def build_report(name: str, preset: Preset) -> DataFrame:
        neighbors = select_top_neighbors(
            select_metric(scores, preset.rule.metric), preset.rule, target
        )
        titled_neighbors = with_titles(preset.rerank(neighbors, entries), entries)
        lines = report_lines(
            _get_target_movie(entries, target),
            titled_neighbors,
            preset.listings,
            preset.rule.k,
        )
        return lines.select(lit(name).alias("preset"), "line_no", "line")

    return union_all(
        build_report(name, preset) for name, preset in presets.PRESETS.items()
    )


def publish_flag_reranked_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every movie's top 10 cosine neighbors, re-ranked by shared genre flags."""
    return _run_on_tables(
        publish_neighbors, spark, data_dir, output_dir, presets.COSINE_FLAGS
    )


def publish_tag_reranked_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every movie's top 10 cosine neighbors, re-ranked by shared genre tags."""
    return _run_on_tables(
        publish_neighbors, spark, data_dir, output_dir, presets.COSINE_TAGS_WIDE
    )


def _get_target_movie(entries: DataFrame, target: int) -> DataFrame:
    """Return one row for the target movie, with a null title if it is not in the catalog."""
    titles = get_movie_titles(entries.filter(col("movie_id") == target))
    return titles.selectExpr(f"{target:d}L AS movie_id", "max(title) AS title")


def _run_on_tables(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    preset: Preset,
) -> DataFrame:
    ratings_path = get_table_path(data_dir, preset.rating_format.table)
    catalog_path = get_table_path(data_dir, preset.catalog_format.table)
    job_dir = resolve_output_dir(spark, output_dir, job.__name__)
    return job(spark, ratings_path, catalog_path, job_dir, preset)


def _ingest_ratings_and_catalog(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output_dir: str,
    preset: Preset,
    strict: bool,
) -> tuple[DataFrame, DataFrame]:
    load = partial(ingest, spark, strict=strict)
    ratings, catalog_lines = run_concurrently(
        spark,
        lambda: load(ratings_path, preset.rating_format, f"{output_dir}/ratings"),
        lambda: load(
            catalog_path, preset.catalog_format, f"{output_dir}/catalog_lines"
        ),
    )
    return ratings.select("user_id", "movie_id", "rating"), to_catalog_entries(
        catalog_lines
    )
