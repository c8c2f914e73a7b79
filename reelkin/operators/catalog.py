"""Consolidate catalog entries, which may have duplicate ids and conflicting values, per movie.

Entries are ordered by ``entry_id``. Each movie gets the title of its last entry, the flags of its
first entry and the tags of all its entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    lit,
    lower,
    max_by,
    min_by,
    nullif,
    sort_array,
    struct,
)

from reelkin.functions.genres import clean_tags, flagged_genre_indices
from reelkin.functions.text import strip_non_ascii, strip
from reelkin.operators.frames import create_literal_df, lookup_join
from reelkin.storage.folders import materialize


def merge_catalog_entries(entries: DataFrame) -> DataFrame:
    """Return one row per movie with ``title``, ``n_entries`` and, if present, ``flags`` and ``tags``.

    All of a movie's tags are collected into one row. Jobs that only compare tags use
    ``get_movie_tags`` instead.
    """
    agg_exprs = [_last_title()]
    if "flags" in entries.columns:
        agg_exprs.append(_first_flags())
    if "tags" in entries.columns:
        entry_tags = struct("entry_id", clean_tags(col("tags")).alias("tags"))
        agg_exprs.append(
            flatten(sort_array(collect_list(entry_tags))["tags"]).alias("tags")
        )
    return entries.groupBy("movie_id").agg(*agg_exprs, count("*").alias("n_entries"))


def get_movie_titles(entries: DataFrame) -> DataFrame:
    """Return the ASCII ``title`` of each movie in the catalog."""
    return entries.groupBy("movie_id").agg(_last_title())


def get_movie_flags(entries: DataFrame) -> DataFrame:
    """Return the genre ``flags`` of each movie in the catalog."""
    return entries.groupBy("movie_id").agg(_first_flags())


def get_movie_genres(entries: DataFrame) -> DataFrame:
    """Return ``genres``, the indices of the positive flags, for each movie that has any."""
    genres = flagged_genre_indices(col("flags")).alias("genres")
    return (
        get_movie_flags(entries).select("movie_id", genres).filter("size(genres) > 0")
    )


def get_movie_tags(entries: DataFrame) -> DataFrame:
    """Return one row per movie and distinct ``tag``, with its occurrence count as ``copies``."""
    tags = entries.select("movie_id", explode(clean_tags(col("tags"))).alias("tag"))
    return tags.groupBy("movie_id", "tag").agg(count("*").alias("copies"))


def with_titles(neighbors: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``title`` and ``neighbor_title``, which are null for movies missing from the catalog."""
    return join_movie_and_neighbor(neighbors, get_movie_titles(entries), "title")


def prune_catalog_to_neighbors(
    neighbors: DataFrame, entries: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return up to ``k`` neighbor rows of one movie, and only the catalog entries they reference.

    The id filter is pushed down into a single catalog scan, before any aggregation.
    """
    rows = [row.asDict() for row in neighbors.take(k)]
    movie_ids = sorted(
        {row[id_col] for row in rows for id_col in ("movie_id", "neighbor_id")}
    )
    pruned_entries = materialize(entries.filter(col("movie_id").isin(movie_ids)))
    collected_neighbors = create_literal_df(
        neighbors.sparkSession, neighbors.schema, rows
    )
    return collected_neighbors.coalesce(1), pruned_entries.coalesce(1)


def join_movie_and_neighbor(
    neighbors: DataFrame, movie_attrs: DataFrame, column: str
) -> DataFrame:
    """Left join ``column`` for the movie and, as ``neighbor_<column>``, for its neighbor."""
    neighbor_attrs = movie_attrs.selectExpr(
        "movie_id AS neighbor_id", f"{column} AS neighbor_{column}"
    )
    joined = lookup_join(
        lookup_join(neighbors, movie_attrs, "movie_id", "left"),
        neighbor_attrs,
        "neighbor_id",
        "left",
    )
    return joined.select(*neighbors.columns, column, f"neighbor_{column}")


def match_by_title(flag_entries: DataFrame, tag_entries: DataFrame) -> DataFrame:
    """Match two catalogs by title, ignoring case, surrounding whitespace and non-ASCII characters.

    Returns one row per ``source`` and ``movie_id``. ``status`` is ``matched``, with the other
    catalog's id as ``match_id``, if exactly one id on each side has the normalized title;
    ``unmatched`` if the title is empty or missing from the other side; and ``ambiguous`` otherwise.
    """

    def normalize_titles(entries: DataFrame, source: str) -> DataFrame:
        normalized_title = nullif(lower(strip(col("title"))), lit("")).alias("name")
        return get_movie_titles(entries).select(
            lit(source).alias("source"), "movie_id", normalized_title
        )

    movies = normalize_titles(flag_entries, "flag").union(
        normalize_titles(tag_entries, "tag")
    )
    title_stats = movies.groupBy("name").agg(
        expr("count_if(source = 'flag') AS n_flag"),
        expr("count_if(source = 'tag') AS n_tag"),
        expr("min(movie_id) FILTER (WHERE source = 'flag') AS flag_id"),
        expr("min(movie_id) FILTER (WHERE source = 'tag') AS tag_id"),
    )
    is_unique = "n_flag = 1 AND n_tag = 1"
    return lookup_join(movies, title_stats, "name", "left").selectExpr(
        "source",
        "movie_id",
        f"CASE WHEN {is_unique} THEN 'matched' WHEN n_flag > 0 AND n_tag > 0 THEN 'ambiguous' "
        "ELSE 'unmatched' END AS status",
        f"CASE WHEN {is_unique} THEN if(source = 'flag', tag_id, flag_id) END AS match_id",
    )


def _last_title() -> Column:
    return strip_non_ascii(max_by("title", "entry_id")).alias("title")


def _first_flags() -> Column:
    return min_by("flags", "entry_id").alias("flags")
