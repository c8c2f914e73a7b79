"""Validate the neighbors computed from one ratings source against a second source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from reelkin.operators.catalog import join_movie_and_neighbor
from reelkin.operators.frames import lookup_join
from reelkin.operators.neighbors import NeighborRule
from reelkin.operators.pairs import (
    PAIR_KEY,
    find_co_raters,
    sum_by_pair,
    build_cells_for_movies,
)
from reelkin.operators.similarity import compute_rating_offset, score, build_metric_sums
from reelkin.storage.folders import materialize


def second_opinions(
    neighbors: DataFrame,
    matches: DataFrame,
    other_ratings: DataFrame,
    other_rule: NeighborRule,
) -> DataFrame:
    """Add ``other_score``, ``other_strength`` and ``status`` from the second source to each row.

    ``matches`` maps each ``movie_id`` to its ``match_id`` in that source. The status is the first
    that applies of ``unmatched`` (either movie has no match, and both values are null), ``thin``
    (strength fails its threshold), ``confirmed`` (score exceeds its threshold) and ``refuted``. A
    matched pair without co-ratings has a null score and strength 0. Only pairs in ``neighbors`` are
    scored.
    """
    mapped_neighbors = join_movie_and_neighbor(
        neighbors, matches.select("movie_id", "match_id"), "match_id"
    )
    match_id_cols = ("match_id", "neighbor_match_id")
    is_matched = isnotnull(match_id_cols[0]) & isnotnull(match_id_cols[1])
    key_exprs = [when(is_matched, func(*match_id_cols)) for func in (least, greatest)]
    keyed_neighbors = materialize(
        mapped_neighbors.withColumns(dict(zip(PAIR_KEY, key_exprs)))
    )
    pairs = keyed_neighbors.select(PAIR_KEY).dropna().distinct()

    sums = build_metric_sums(
        [other_rule.metric], compute_rating_offset(other_ratings, [other_rule.metric])
    )
    movies = pairs.select(explode(array(*PAIR_KEY)).alias("movie_id"))
    pair_totals = sum_by_pair(
        find_co_raters(pairs, build_cells_for_movies(other_ratings, sums, movies)),
        sums.terms,
    )
    other_scores = pair_totals.select(
        *PAIR_KEY,
        score(other_rule.metric).alias("other_score"),
        col("strength").alias("found")
    )
    strength = when(is_matched, coalesce("found", lit(0)))
    status = (
        when(~is_matched, "unmatched")
        .when(strength <= other_rule.strength_gt, "thin")
        .when(col("other_score") > other_rule.score_gt, "confirmed")
        .otherwise("refuted")
    )
    return lookup_join(keyed_neighbors, other_scores, PAIR_KEY, "left").select(
        *neighbors.columns,
        "other_score",
        strength.alias("other_strength"),
        status.alias("status")
    )
