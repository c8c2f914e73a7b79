"""Exact nearest neighbors by genre tags, without an all-pairs join within each genre.

Let S be the set of tags that a movie shares with one of its top matches. Any more popular movie
with the same tag counts on S would rank at least as high as that match. The match is therefore
among the most popular movies with those counts, so an inverted index of the top movies per tag
subset contains every result.

A *query* is a distinct multiset of tags (``bag``), identified by the ``asker`` column.

*Wide* movies have too many tags to enumerate their subsets. The top wide movies of each tag are
joined on tag, and the rest are only scored against queries whose top results they could still enter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from reelkin.operators.frames import lookup_join
from reelkin.operators.ranking import top_k
from reelkin.operators.tiles import tiled_join
from reelkin.storage.folders import materialize, materialize_measured

_MATCH_COLUMNS = ["asker", "neighbor_id", "n_ratings"]


def find_tag_neighbors(tags: DataFrame, k: int, max_indexed_tags: int = 6) -> DataFrame:
    """Return the ``k`` other movies with the highest tag overlap for each ``wanted`` movie.

    ``tags`` has one row per movie and tag, with ``copies`` and the movie's ``n_ratings`` and
    ``wanted`` flag. Ties are broken by more ratings, then by lower id.
    """
    tag_counts = tags.groupBy("movie_id").agg(count("*").alias("n_tags"))
    tags = materialize(lookup_join(tags, tag_counts, "movie_id"))
    is_narrow = col("n_tags") <= max_indexed_tags
    tag_bag = sort_array(collect_list(struct("tag", "copies"))).alias("bag")
    tag_bags = (
        tags.filter(is_narrow).groupBy("movie_id", "n_ratings", "wanted").agg(tag_bag)
    )
    # Movies with identical tags share one query. Keep k + 1 results to allow for the self-match.
    tag_bags = tag_bags.withColumn("asker", to_json("bag"))
    popularity_order = [desc("n_ratings"), "movie_id"]
    wide_tags = materialize(
        _with_tag_set_hash(tags.filter(~is_narrow), popularity_order, k + 1)
    )
    subset_index = materialize(
        top_k(_explode_subsets(tag_bags), ["subset"], popularity_order, k + 1).drop(
            "asker"
        )
    )
    queries = tag_bags.filter("wanted").select("asker", "bag").distinct()
    query_tags = queries.selectExpr("asker", "inline(bag)", "false AS is_wide").union(
        wide_tags.filter("wanted")
        .selectExpr("asker", "tag", "copies", "true")
        .distinct()
    )
    query_tags = materialize(query_tags)

    wide_candidates = wide_tags.filter("offered").select(
        "movie_id", "n_ratings", "tag", "copies"
    )
    top_wide_ids = top_k(
        wide_candidates, ["tag"], [desc("copies"), *popularity_order], k + 1
    ).select("movie_id")
    tag_matches = _match_by_tag(
        query_tags, subset_index, wide_candidates.join(top_wide_ids, "movie_id", "semi")
    )
    match_order = [desc("content_score"), desc("n_ratings"), "neighbor_id"]

    def select_top_matches(matches: DataFrame) -> DataFrame:
        return top_k(matches, ["asker"], match_order, k + 1, "place")

    top_matches = select_top_matches(
        _match_by_subset(queries, subset_index).union(tag_matches)
    )
    remaining_tags, n_remaining = materialize_measured(
        wide_candidates.join(top_wide_ids, "movie_id", "anti")
    )
    if n_remaining:
        top_matches = materialize(top_matches)
        candidate_pairs = _find_remaining_candidates(
            query_tags, top_matches.filter(col("place") == k + 1), remaining_tags
        )
        top_matches = select_top_matches(
            top_matches.drop("place").union(
                _score_tag_overlap(candidate_pairs, query_tags, remaining_tags)
            )
        )

    mapping_cols = ["movie_id", "asker"]
    movie_queries = (
        tag_bags.filter("wanted")
        .select(mapping_cols)
        .union(wide_tags.filter("wanted").select(mapping_cols))
    )
    neighbors = lookup_join(movie_queries.distinct(), top_matches, "asker").filter(
        "movie_id != neighbor_id"
    )
    ranked = top_k(neighbors, ["movie_id"], ["place"], k)
    return ranked.select(
        "movie_id", "neighbor_id", "content_score", "n_ratings", "rank"
    )


def _with_tag_set_hash(
    tags: DataFrame, order_by: list[Column | str], k: int
) -> DataFrame:
    """Add ``asker``, a hash of all of a movie's tags, and ``offered``, which flags candidates.

    Among movies with identical tags, only the first ``k`` by ``order_by`` can appear in any result.
    """
    hash_parts = [
        bit_xor(xxhash64(lit(seed), "tag", "copies")).cast("string") for seed in (1, 2)
    ]
    movies = tags.groupBy("movie_id", "n_ratings").agg(
        concat_ws(" ", *hash_parts).alias("asker")
    )
    top_movies = top_k(movies, ["asker"], order_by, k).select("movie_id", "rank")
    movies = movies.join(top_movies, "movie_id", "left")
    movie_hashes = movies.selectExpr("movie_id", "asker", "rank IS NOT NULL AS offered")
    return lookup_join(tags, movie_hashes, "movie_id")


def _explode_subsets(tag_bags: DataFrame) -> DataFrame:
    """Return one row for each non-empty ``subset`` of each ``bag``."""
    masks = tag_bags.withColumn(
        "mask", expr("explode(sequence(1, shiftleft(1, size(bag)) - 1))")
    )
    return masks.withColumn(
        "subset", expr("filter(bag, (tag, i) -> getbit(mask, i) = 1)")
    )


def _match_by_subset(queries: DataFrame, subset_index: DataFrame) -> DataFrame:
    """Score queries against the index, taking the max since smaller subsets give partial scores."""
    query_subsets = _explode_subsets(queries).selectExpr(
        "asker", "subset.tag AS tags", "subset.copies AS own"
    )
    candidate_subsets = subset_index.selectExpr(
        "movie_id AS neighbor_id",
        "n_ratings",
        "subset.tag AS tags",
        "subset.copies AS theirs",
    )
    overlap_sql = "aggregate(zip_with(own, theirs, (a, b) -> a * b), 0L, (total, term) -> total + term)"
    return (
        query_subsets.join(candidate_subsets, "tags")
        .groupBy(_MATCH_COLUMNS)
        .agg(expr(f"max({overlap_sql}) content_score"))
    )


def _match_by_tag(
    query_tags: DataFrame, subset_index: DataFrame, top_wide_tags: DataFrame
) -> DataFrame:
    """Score all queries against the top wide movies, and wide queries against indexed movies."""
    query_tags = query_tags.selectExpr(
        "asker AS id", "tag", "copies", "true AS to_wide"
    ).union(query_tags.filter("is_wide").selectExpr("asker", "tag", "copies", "false"))
    indexed_movies = subset_index.select("movie_id", "n_ratings", "bag").distinct()
    candidate_tags = indexed_movies.selectExpr(
        "movie_id AS id", "n_ratings", "inline(bag)", "false AS to_wide"
    )
    candidate_tags = candidate_tags.union(top_wide_tags.selectExpr("*", "true"))
    products = tiled_join(
        query_tags, candidate_tags, ["tag", "to_wide"], ["id"]
    ).selectExpr(
        "a.id AS asker",
        "b.id AS neighbor_id",
        "b.n_ratings",
        "a.copies * b.copies AS product",
    )
    return products.groupBy(_MATCH_COLUMNS).agg(F.sum("product").alias("content_score"))


def _find_remaining_candidates(
    query_tags: DataFrame, cutoff_matches: DataFrame, remaining_tags: DataFrame
) -> DataFrame:
    """Pair each query with every remaining movie that could displace its lowest-ranked match.

    A query's upper-bound score assumes the maximum count for each of its tags. To reach a given
    fraction of that bound, a movie needs at least that fraction of the maximum count for some tag.
    """
    tag_maxima = remaining_tags.groupBy("tag").agg(
        expr("max(struct(copies, n_ratings)) AS top")
    )
    query_tag_maxima = lookup_join(query_tags, tag_maxima, "tag")
    upper_bounds = query_tag_maxima.groupBy("asker").agg(
        expr("sum(copies * top.copies) AS ideal"),
        expr("min(top.n_ratings) AS ideal_ratings"),
    )
    improvable_queries = upper_bounds.join(cutoff_matches, "asker", "left").fillna(
        {"content_score": 0}
    )
    improvable_queries = improvable_queries.filter(
        "ideal > content_score OR ideal = content_score AND ideal_ratings >= n_ratings"
    )
    count_thresholds = lookup_join(
        query_tag_maxima, improvable_queries, "asker"
    ).selectExpr(
        "asker AS id", "tag", "top.copies * content_score / ideal AS least_copies"
    )
    distinct_tag_counts = remaining_tags.select("tag", "copies").distinct()
    probes = materialize(
        lookup_join(count_thresholds, distinct_tag_counts, "tag").filter(
            "copies >= least_copies"
        )
    )
    joined = tiled_join(
        probes,
        remaining_tags.withColumnRenamed("movie_id", "id"),
        ["tag", "copies"],
        ["id"],
    )
    return joined.selectExpr("a.id AS asker", "b.id AS movie_id").distinct()


def _score_tag_overlap(
    pairs: DataFrame, query_tags: DataFrame, movies: DataFrame
) -> DataFrame:
    pair_query_tags = pairs.join(
        query_tags.selectExpr("asker", "tag", "copies AS own"), "asker"
    )
    shared_tags = pair_query_tags.join(movies, ["movie_id", "tag"]).withColumnRenamed(
        "movie_id", "neighbor_id"
    )
    return shared_tags.groupBy(_MATCH_COLUMNS).agg(
        expr("sum(own * copies) AS content_score")
    )
