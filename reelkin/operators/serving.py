"""Serve similar-movie requests from the stored output of ``build_serving_table``.

A request has a ``request_id``, a ``movie_id``, a ``metric``, the thresholds ``score_gt`` and
``strength_gt``, and a result limit ``top_k``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelkin.operators.frames import broadcast_if_small, isin_with_pushdown, lookup_join
from reelkin.operators.neighbors import neighbor_sort_order, symmetrize_pairs
from reelkin.operators.ranking import MAX_PUSHDOWN_LIMIT, top_k
from reelkin.operators.similarity import METRICS
from reelkin.operators.tiles import tiled_join
from reelkin.storage.folders import materialize, materialize_measured

# Requests with the same values in these columns share one ranked list. The score threshold is
# excluded because it only truncates that list.
_QUERY_KEY = ["movie_id", "metric", "strength_gt", "depth"]

# Push up to this many movie ids down as a scan filter. With more, most pages are read anyway.
_MAX_PUSHDOWN_MOVIES = 256


def build_serving_table(scores: DataFrame, across_files: bool = True) -> DataFrame:
    """Symmetrize and sort the pairs so that lookups can skip data using Parquet statistics.

    With ``across_files`` the sort is global, which requires a full shuffle. Otherwise each file is
    sorted independently, and a lookup reads about one page per file.
    """
    symmetric_pairs = symmetrize_pairs(scores)
    sort_cols = ["movie_id", "neighbor_id"]
    return (
        symmetric_pairs.orderBy(sort_cols)
        if across_files
        else symmetric_pairs.sortWithinPartitions(sort_cols)
    )


def lookup_partners(
    scores: DataFrame, movies: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return the serving table rows whose ``movie_id`` appears in ``movies``.

    ``agg_exprs`` are aggregated per movie over ``movies`` and added as columns.
    """
    requested = movies.groupBy("movie_id").agg(count("*").alias("n_rows"), *agg_exprs)
    requested, n_requested = materialize_measured(requested.drop("n_rows"))
    if n_requested <= _MAX_PUSHDOWN_MOVIES:
        scores = scores.filter(
            isin_with_pushdown(
                "movie_id", [row.movie_id for row in requested.collect()]
            )
        )
    return lookup_join(scores, broadcast_if_small(requested, n_requested), "movie_id")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``reason``: ``missing_parameter``, ``unknown_metric``, ``bad_length``, or null."""
    required_cols = ("movie_id", "metric", "score_gt", "strength_gt", "top_k")
    reason = (
        when(
            expr(" OR ".join(f"{name} IS NULL" for name in required_cols)),
            "missing_parameter",
        )
        .when(~col("metric").isin(*METRICS), "unknown_metric")
        .when(expr("top_k < 1"), "bad_length")
    )
    return requests.withColumn("reason", reason)


def serve_requests(valid_requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ``request_id``, ``neighbor_id``, ``score``, ``strength`` and ``rank`` per neighbor.

    Requests must be distinct. A popular movie's neighbors are ranked once per distinct query
    rather than once per request. Limits are rounded up to a power of ten, so that one very large
    request does not slow down the small ones.
    """
    requests = valid_requests.withColumn(
        "depth", expr("bigint(pow(10, greatest(ceil(log10(top_k)), 1)))")
    )
    queries = requests.groupBy(_QUERY_KEY).agg(
        F.min("score_gt").alias("lowest_score_gt")
    )
    queries = materialize(queries)
    can_push_down = col("depth") <= MAX_PUSHDOWN_LIMIT
    max_pushdown_depth, max_depth = queries.select(
        F.max(when(can_push_down, col("depth"))), F.max("depth")
    ).first()
    ranked = _rank_partners_per_query(
        queries.filter(can_push_down), scores, max_pushdown_depth or 1
    )
    if max_depth != max_pushdown_depth:
        ranked = ranked.union(
            _rank_partners_per_query(queries.filter(~can_push_down), scores, max_depth)
        )
    results = lookup_join(requests, ranked, _QUERY_KEY).filter(
        "rank <= top_k AND score > score_gt"
    )
    return results.select("request_id", "neighbor_id", "score", "strength", "rank")


def build_response_lists(validated_requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ``status`` (``ok``, ``empty`` or ``invalid``) and ``neighbor_ids`` per request."""
    results = serve_requests(validated_requests.filter("reason IS NULL"), scores)
    ranked_ids = sort_array(collect_list(struct("rank", "neighbor_id")))["neighbor_id"]
    neighbor_lists = results.groupBy("request_id").agg(ranked_ids.alias("neighbor_ids"))
    return validated_requests.join(neighbor_lists, "request_id", "left").selectExpr(
        "request_id",
        "CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN neighbor_ids IS NULL THEN 'empty' "
        "ELSE 'ok' END AS status",
        "coalesce(neighbor_ids, array()) AS neighbor_ids",
    )


def _rank_partners_per_query(
    queries: DataFrame, scores: DataFrame, max_depth: int
) -> DataFrame:
    """Rank the neighbors that pass each query's thresholds.

    Popular movies have many neighbors and many queries, so a tiled join is used to handle the skew.
    """
    global_min_strength = queries.agg(F.min("strength_gt")).first()[0] or 0
    movie_min_strength = F.min("strength_gt").alias("weakest")
    candidates = lookup_partners(
        scores.filter(col("strength") > global_min_strength),
        queries,
        movie_min_strength,
    )
    candidates = candidates.filter("strength > weakest").drop("weakest")
    joined = tiled_join(
        queries.withColumn("spread", xxhash64(*_QUERY_KEY)),
        materialize(candidates).withColumn("spread", col("neighbor_id")),
        ["movie_id"],
        ["spread"],
    )
    when_clauses = " ".join(f"WHEN '{metric}' THEN b.{metric}" for metric in METRICS)
    scored = joined.withColumn("score", expr(f"CASE a.metric {when_clauses} END"))
    neighbors = scored.filter(
        "b.strength > a.strength_gt AND score > a.lowest_score_gt"
    ).select(
        "movie_id",
        "a.metric",
        "a.strength_gt",
        "a.depth",
        "b.neighbor_id",
        "score",
        "b.strength",
    )
    return top_k(neighbors, _QUERY_KEY, neighbor_sort_order(), max_depth).filter(
        "rank <= depth"
    )
