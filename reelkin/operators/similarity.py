"""Item-item similarity metrics, computed from the ratings of users who rated both movies.

With ``a`` the rating of the lower movie id and ``b`` that of the higher, the metrics are:

``cosine``
    ``sum(a*b) / sqrt(sum(a*a) * sum(b*b))``. The norms cover only the co-ratings, not all of a
    movie's ratings.
``pearson``
    The correlation of ``a`` and ``b``.
``centered``
    The cosine after subtracting the user's overall mean from both ratings.
``half_centered``
    The cosine after subtracting that mean from ``b`` only. It depends on movie id order, so
    prefer ``centered`` for new work.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from reelkin.functions.scores import stable_difference_sql, cosine, pearson
from reelkin.operators.frames import lookup_join
from reelkin.operators.pairs import (
    PAIR_KEY,
    Pairing,
    PairSums,
    aggregate_to_cells,
    compute_pair_sums,
)
from reelkin.operators.ratings import RATING_KEY, user_means
from reelkin.storage.folders import materialize, materialize_measured

_MOST_BROADCAST_RATERS = 250_000

# Maps each pair sum to the columns of cells a and b whose product is summed across users.
_SUM_FACTORS = {
    "strength": ("n", "n"),
    "sum_a": ("total", "n"),
    "sum_b": ("n", "total"),
    "sum_aa": ("squares", "n"),
    "sum_bb": ("n", "squares"),
    "sum_ab": ("total", "total"),
    "shifted_a": ("shifted", "n"),
    "shifted_b": ("n", "shifted"),
    "shifted_aa": ("shifted_squares", "n"),
    "shifted_bb": ("n", "shifted_squares"),
    "shifted_ab": ("shifted", "shifted"),
    "dev_aa": ("dev_squares", "n"),
    "dev_bb": ("n", "dev_squares"),
    "dev_ab": ("dev", "dev"),
    "raw_a_dev_b": ("total", "dev"),
}


@dataclass(frozen=True)
class _Metric:
    formula: Callable[..., Column]
    sums: tuple[str, ...]


_METRICS = {
    "cosine": _Metric(cosine, ("sum_ab", "sum_aa", "sum_bb")),
    "pearson": _Metric(
        pearson,
        (
            "strength",
            "shifted_a",
            "shifted_b",
            "shifted_aa",
            "shifted_bb",
            "shifted_ab",
        ),
    ),
    "half_centered": _Metric(cosine, ("raw_a_dev_b", "sum_aa", "dev_bb")),
    "centered": _Metric(cosine, ("dev_ab", "dev_aa", "dev_bb")),
}
METRICS = tuple(_METRICS)


def compute_rating_offset(ratings: DataFrame, metrics: Sequence[str]) -> int:
    """Return an integer offset close to a typical rating, or 0 if no metric needs one.

    Pearson correlation is shift-invariant, and subtracting an offset keeps the sums small enough
    to preserve floating-point precision. Any typical rating works, so only a small sample is read.
    """
    sample = (
        ratings.filter("abs(rating) < 1e15").take(99) if "pearson" in metrics else []
    )
    return int(median_low(row.rating for row in sample)) if sample else 0


def build_metric_sums(
    metrics: Sequence[str], offset: int = 0, only: str | None = None, prefix: str = ""
) -> PairSums:
    """Define the additive sums needed to compute ``metrics``.

    ``only`` is an optional SQL predicate that limits which rows contribute. All column names start
    with ``prefix``.
    """
    sum_names = {name for metric in metrics for name in _get_metric(metric).sums}
    return build_named_sums(sum_names, offset, only, prefix)


def build_named_sums(
    sum_names: Collection[str],
    offset: int = 0,
    only: str | None = None,
    prefix: str = "",
) -> PairSums:
    """Define ``strength`` and the sums in ``sum_names``; see ``build_metric_sums``."""
    factors = {
        name: pair
        for name, pair in _SUM_FACTORS.items()
        if name in {"strength", *sum_names}
    }
    required_cols = {column for pair in factors.values() for column in pair}
    moments = _build_moment_exprs(offset if "shifted" in required_cols else None)
    if only:
        moments = {name: f"if({only}, {sql}, 0)" for name, sql in moments.items()}
    cell = {prefix + name: f"sum({sql})" for name, sql in moments.items()}
    terms = {
        prefix + name: f"a.{prefix}{x} * b.{prefix}{y}"
        for name, (x, y) in factors.items()
    }
    n, total, squares, mean = (
        prefix + name for name in ("n", "total", "squares", "mean_rating")
    )
    # Most cells represent a single row, so their total equals the rating.
    implied = {squares: f"{total} * {total}"} | ({} if only else {n: "1L"})
    if "shifted" in required_cols:
        shifted = f"({total} - double({n if only else 1}) * {offset:d})"
        implied |= {
            f"{prefix}shifted": shifted,
            f"{prefix}shifted_squares": f"{shifted}*{shifted}",
        }
    if "dev" not in required_cols:
        return PairSums(cell, terms, implied=implied)

    deviation = stable_difference_sql(total, f"{n} * {mean}")
    within_cell_ss = stable_difference_sql(squares, f"{total} * {total} / {n}")
    relative = {
        f"{prefix}dev": f"if({n} > 0, {deviation}, 0)",
        f"{prefix}dev_squares": f"if({n} > 0, {within_cell_ss} + pow({deviation}, 2) / {n}, 0)",
    }
    return PairSums(cell, terms, relative, {mean: (total, n)}, implied=implied)


def score(metric: str, prefix: str = "") -> Column:
    """Build a metric's score expression from the columns defined by ``build_metric_sums``."""
    definition = _get_metric(metric)
    return definition.formula(*(col(prefix + name) for name in definition.sums))


def compute_pair_scores(
    ratings: DataFrame,
    metrics: Sequence[str] = METRICS,
    strength_gt: int = 0,
    pairing: Pairing = Pairing(),
) -> DataFrame:
    """Compute ``strength`` and one column per metric for each pair above ``strength_gt``."""
    sums = build_metric_sums(metrics, compute_rating_offset(ratings, metrics))
    return _compute_scores_from_sums(
        compute_pair_sums(ratings, sums, strength_gt, pairing), metrics
    )


def similarities(
    ratings: DataFrame, metric: str, strength_gt: int = 0, pairing: Pairing = Pairing()
) -> DataFrame:
    """Return the pair key, ``score`` and ``strength`` for each pair above ``strength_gt``."""
    return select_metric(
        compute_pair_scores(ratings, [metric], strength_gt, pairing), metric
    )


def compute_similarities_before_and_after(
    ratings: DataFrame, is_existing: Column, metric: str, strength_gt: int
) -> tuple[DataFrame, DataFrame]:
    """Compute ``similarities`` for rows matching ``is_existing`` and for all rows, in one pass."""
    offset = compute_rating_offset(ratings, [metric])
    sums = build_metric_sums([metric], offset) | build_metric_sums(
        [metric], offset, "was_there", "old_"
    )
    totals = materialize(
        compute_pair_sums(
            ratings.withColumn("was_there", is_existing), sums, strength_gt
        )
    )

    def select_scores(prefix: str) -> DataFrame:
        strength = col(f"{prefix}strength")
        return totals.filter(strength > max(strength_gt, 0)).select(
            *PAIR_KEY, score(metric, prefix).alias("score"), strength.alias("strength")
        )

    return select_scores("old_"), select_scores("")


def compute_target_scores(
    ratings: DataFrame, target: int, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Like ``compute_pair_scores``, but score only the pairs that contain ``target``."""
    return _compute_scores_from_sums(
        compute_target_sums(
            ratings, target, metrics, compute_rating_offset(ratings, metrics)
        ),
        metrics,
    )


def compute_target_sums(
    ratings: DataFrame, target: int, metrics: Sequence[str], offset: int
) -> DataFrame:
    """Compute the sums for pairs containing ``target``, in time linear in the number of ratings.

    Each user has at most one cell for the target, so joining it to their other rows causes no
    fan-out. Those cells are counted first. Unless the target is very popular, they are broadcast
    and all other users' ratings are filtered out before any shuffle.
    """
    sums = build_metric_sums(metrics, offset)
    is_target = col("movie_id") == target
    raters = aggregate_to_cells(ratings.filter(is_target), sums).drop("movie_id")
    raters, n_raters = materialize_measured(raters)
    can_broadcast = n_raters <= _MOST_BROADCAST_RATERS
    if can_broadcast:
        ratings = ratings.join(broadcast(raters), "user_id", "semi")
    if sums.relative:
        raters = raters.join(user_means(ratings), "user_id")

    deviation_exprs = [f"{sql} AS {name}" for name, sql in sums.relative.items()]
    target_cell = expr(f"struct({', '.join([*sums.cell, *deviation_exprs])})")
    raters = raters.withColumn("own", target_cell).drop(*sums.cell)
    moment_exprs = [
        f"{sql} AS {name}" for name, sql in _build_moment_exprs(offset).items()
    ]
    other_ratings = ratings.filter(~is_target).selectExpr(*RATING_KEY, *moment_exprs)
    joined = lookup_join(
        other_ratings, broadcast(raters) if can_broadcast else raters, "user_id"
    )
    joined = joined.selectExpr("*", *deviation_exprs)
    sum_exprs = [
        expr(f"sum(if(movie_id > {target:d}, own.{x} * {y}, {x} * own.{y})) AS {name}")
        for name, (x, y) in _SUM_FACTORS.items()
        if name in sums.terms
    ]
    pair_key_exprs = [
        f"least(movie_id, {target:d}) AS movie_a",
        f"greatest(movie_id, {target:d}) AS movie_b",
    ]
    return (
        joined.groupBy("movie_id")
        .agg(*sum_exprs)
        .selectExpr(*pair_key_exprs, *sums.terms)
    )


def select_metric(scores: DataFrame, metric: str) -> DataFrame:
    """Select one metric from the output of ``compute_pair_scores`` as the ``score`` column."""
    return scores.select(*PAIR_KEY, col(metric).alias("score"), "strength")


def unpivot_metrics(scores: DataFrame) -> DataFrame:
    """Unpivot the metric columns into rows of ``metric`` and ``score``."""
    metric_cols = [column for column in scores.columns if column in METRICS]
    id_cols = [column for column in scores.columns if column not in METRICS]
    return scores.unpivot(id_cols, metric_cols, "metric", "score")


def _build_moment_exprs(offset: int | None) -> dict[str, str]:
    """Return SQL expressions for one row's contribution to its cell."""
    raw_moments = {"n": "1L", "total": "rating", "squares": "rating * rating"}
    if offset is None:
        return raw_moments
    shifted = f"(rating - {offset:d})"
    return raw_moments | {
        "shifted": shifted,
        "shifted_squares": f"{shifted} * {shifted}",
    }


def _get_metric(name: str) -> _Metric:
    if name not in _METRICS:
        raise ValueError(f"unknown metric {name!r}; choose from {', '.join(METRICS)}")
    return _METRICS[name]


def _compute_scores_from_sums(totals: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return totals.select(
        *PAIR_KEY, "strength", *(score(name).alias(name) for name in metrics)
    )
