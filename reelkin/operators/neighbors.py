"""Build each movie's nearest-neighbor list from scored pairs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr, greatest, least, when

from reelkin.operators.pairs import PAIR_KEY, Pairing
from reelkin.operators.ranking import top_k
from reelkin.operators.similarity import (
    similarities,
    compute_target_scores,
    select_metric,
)


@dataclass(frozen=True)
class NeighborRule:
    """Neighbor selection criteria: a movie's top ``k`` pairs that strictly exceed both thresholds."""

    metric: str
    score_gt: float
    strength_gt: int
    k: int = 10


PEARSON_RULE = NeighborRule("pearson", score_gt=0.5, strength_gt=10)
COSINE_RULE = NeighborRule("cosine", score_gt=0.97, strength_gt=50)


def neighbor_sort_order() -> list[Column]:
    """Return the neighbor sort order: score descending, strength descending, then id ascending."""
    return [desc("score"), desc("strength"), asc("neighbor_id")]


def filter_by_thresholds(pairs: DataFrame, rule: NeighborRule) -> DataFrame:
    """Return the pairs that exceed both of the rule's thresholds."""
    return pairs.filter(
        (col("score") > rule.score_gt) & (col("strength") > rule.strength_gt)
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``movie_id`` and ``neighbor_id``, in a single pass."""
    stack_expr = (
        "stack(2, movie_a, movie_b, movie_b, movie_a) AS (movie_id, neighbor_id)"
    )
    return pairs.selectExpr(stack_expr, *_non_key_columns(pairs))


def with_pair_key(neighbors: DataFrame) -> DataFrame:
    """Add the canonical pair key, ``movie_a`` and ``movie_b``, which is independent of direction."""
    id_cols = ("movie_id", "neighbor_id")
    return neighbors.withColumns(
        {"movie_a": least(*id_cols), "movie_b": greatest(*id_cols)}
    )


def get_target_partners(pairs: DataFrame, target_id: int) -> DataFrame:
    """Return the target's pairs, with it as ``movie_id`` and the other movie as ``neighbor_id``."""
    movie_a, movie_b = map(col, PAIR_KEY)
    is_target_first = movie_a == target_id
    return pairs.filter(is_target_first | (movie_b == target_id)).select(
        when(is_target_first, movie_a).otherwise(movie_b).alias("movie_id"),
        when(is_target_first, movie_b).otherwise(movie_a).alias("neighbor_id"),
        *_non_key_columns(pairs),
    )


def select_top_neighbors(
    pairs: DataFrame, rule: NeighborRule, target_id: int | None = None
) -> DataFrame:
    """Select the top neighbors, with ``rank``, from scored pairs for all movies or one target."""
    passing_pairs = filter_by_thresholds(pairs, rule)
    if target_id is None:
        candidates = symmetrize_pairs(passing_pairs)
    else:
        candidates = (
            get_target_partners(passing_pairs, target_id)
            .orderBy(neighbor_sort_order())
            .limit(rule.k)
        )
    return top_k(candidates, ["movie_id"], neighbor_sort_order(), rule.k)


def compute_passing_pairs(
    ratings: DataFrame, rule: NeighborRule, pairing_config: Pairing = Pairing()
) -> DataFrame:
    """Compute similarities from ratings and return the pairs that pass the rule's thresholds."""
    return filter_by_thresholds(
        similarities(ratings, rule.metric, rule.strength_gt, pairing_config), rule
    )


def compute_all_neighbors(
    ratings: DataFrame, rule: NeighborRule, pairing_config: Pairing = Pairing()
) -> DataFrame:
    """Return ``movie_id``, ``neighbor_id``, ``score``, ``strength`` and ``rank`` for every movie."""
    return select_top_neighbors(
        similarities(ratings, rule.metric, rule.strength_gt, pairing_config), rule
    )


def compute_target_neighbors(
    ratings: DataFrame, target_id: int, rule: NeighborRule
) -> DataFrame:
    """Return the ``compute_all_neighbors`` rows for one movie, without scoring any other pairs."""
    scores = compute_target_scores(ratings, target_id, [rule.metric])
    return select_top_neighbors(select_metric(scores, rule.metric), rule, target_id)


def diff_rankings(old_neighbors: DataFrame, new_neighbors: DataFrame) -> DataFrame:
    """Return the neighbors that were added, removed or moved between two rankings."""
    join_keys = ["movie_id", "neighbor_id"]
    ranks = old_neighbors.selectExpr(*join_keys, "rank AS old_rank").join(
        new_neighbors.selectExpr(*join_keys, "rank AS new_rank"), join_keys, "full"
    )
    action = expr(
        "CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed' "
        "ELSE 'moved' END"
    )
    return ranks.filter("old_rank IS DISTINCT FROM new_rank").withColumn(
        "action", action
    )


def _non_key_columns(pairs: DataFrame) -> list[str]:
    return [column for column in pairs.columns if column not in PAIR_KEY]
