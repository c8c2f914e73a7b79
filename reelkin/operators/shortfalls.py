"""Diagnose requests that return fewer than ``top_k`` movies and suggest relaxed thresholds."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, when, xxhash64

from reelkin.operators.frames import lookup_join, union_all
from reelkin.operators.ranking import top_k
from reelkin.operators.serving import lookup_partners
from reelkin.operators.similarity import METRICS, unpivot_metrics
from reelkin.operators.tiles import tiled_join
from reelkin.storage.folders import (
    release_materialized,
    materialize,
    materialize_measured,
)

_LIST_KEY = ["movie_id", "metric"]
# Requests with the same values in these columns share one explanation.
_QUERY_KEY = [*_LIST_KEY, "score_gt", "strength_gt", "top_k"]
# Rank lists up to this length separately, so that one large request does not inflate their shuffle.
_SHORT_LIST_LENGTH = 10


def explain_shortfalls(valid_requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per distinct request with fewer than ``top_k`` qualifying neighbors.

    ``scores`` must contain each pair in both directions. Of the movie's ``n_partners`` neighbors,
    ``n_strong`` exceed the strength threshold and ``n_passing`` exceed both thresholds. ``cause``
    identifies the first count below ``top_k``: ``partners``, ``strength`` or ``score``. Lowering
    one threshold to just under ``fill_score`` or ``fill_strength`` would fill the list; each is
    null if lowering that threshold alone is not enough.
    """
    queries, max_top_k = materialize_measured(
        valid_requests.select(_QUERY_KEY).distinct(), "max(top_k)"
    )
    max_top_k = max_top_k or 1
    joined = tiled_join(
        queries.withColumn("spread", xxhash64(*_QUERY_KEY)),
        _select_candidate_partners(queries, scores, max_top_k).withColumnRenamed(
            "neighbor_id", "spread"
        ),
        _LIST_KEY,
        ["spread"],
    ).select(
        *_LIST_KEY,
        "a.score_gt",
        "a.strength_gt",
        "a.top_k",
        "b.score",
        "b.strength",
        "b.tally",
    )

    passes_strength = expr("strength > strength_gt")
    passes_score = expr("score > score_gt")
    counts = joined.groupBy(_QUERY_KEY).agg(
        F.sum("tally").alias("n_partners"),
        F.sum(when(passes_strength, col("tally"))).alias("n_strong"),
        count_if(passes_strength & passes_score).alias("n_passing"),
    )
    query_counts = queries.join(counts, _QUERY_KEY, "left")
    shortfalls = query_counts.fillna(0, ["n_partners", "n_strong", "n_passing"]).filter(
        "n_passing < top_k"
    )
    for column, is_eligible in (("score", passes_strength), ("strength", passes_score)):
        ranked = top_k(
            joined.filter(is_eligible), _QUERY_KEY, [desc(column)], max_top_k
        )
        kth_values = ranked.filter("rank = top_k").selectExpr(
            *_QUERY_KEY, f"{column} AS fill_{column}"
        )
        shortfalls = shortfalls.join(kth_values, _QUERY_KEY, "left")
    return lookup_join(valid_requests, shortfalls, _QUERY_KEY).selectExpr(
        "request_id",
        "n_partners",
        "n_strong",
        "n_passing",
        "CASE WHEN n_partners < top_k THEN 'partners' WHEN n_strong < top_k THEN 'strength' "
        "ELSE 'score' END AS cause",
        "fill_score",
        "fill_strength",
    )


def _select_candidate_partners(
    queries: DataFrame, scores: DataFrame, longest: int
) -> DataFrame:
    """Select the neighbors that can affect any query, regardless of its thresholds.

    For each strength value, keep the highest-scoring neighbors, up to the largest ``top_k``
    requested for that movie and metric. Popular movies have far fewer distinct strengths than
    neighbors, which keeps their many queries cheap. The top row for each strength stores that
    group's full neighbor count in ``tally``.
    """
    depth_exprs = [
        expr(f"max(if(metric = '{name}', top_k, 0)) AS {name}_depth")
        for name in METRICS
    ]
    neighbors = materialize(lookup_partners(scores, queries, *depth_exprs))
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}_depth" for name in METRICS)
    unpivoted = unpivot_metrics(neighbors).selectExpr(
        *_LIST_KEY,
        "neighbor_id",
        "score",
        "strength",
        f"CASE metric {when_clauses} END AS depth",
    )
    depth_bounds = sorted({0, min(_SHORT_LIST_LENGTH, longest), longest})
    rank_key = [*_LIST_KEY, "strength"]
    top_neighbors = union_all(
        top_k(
            unpivoted.filter(unpivoted.depth.between(low + 1, high)),
            rank_key,
            [desc("score")],
            high,
        )
        for low, high in pairwise(depth_bounds)
    ).filter("rank <= depth")
    strength_key = ["movie_id", "strength"]
    with_counts = lookup_join(
        top_neighbors, neighbors.groupBy(strength_key).count(), strength_key
    ).selectExpr(
        *_LIST_KEY,
        "neighbor_id",
        "score",
        "strength",
        "if(rank = 1, count, 0) AS tally",
    )
    candidates = materialize(with_counts)
    release_materialized(neighbors)
    return candidates
