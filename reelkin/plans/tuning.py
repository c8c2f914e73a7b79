"""Select a recommender by time-based cross-validation and publish it."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, count, expr, lit, row_number, struct

from reelkin.models.factors import FactorSettings, learn_audiences, recommend_unseen
from reelkin.operators.content import FlagOverlap
from reelkin.operators.evaluation import (
    Fold,
    make_fold,
    ranking_quality,
    recommend_from_lists,
    rolling_periods,
)
from reelkin.operators.frames import create_literal_df, union_all
from reelkin.operators.neighbors import neighbor_sort_order, symmetrize_pairs
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import get_distinct_links
from reelkin.operators.similarity import compute_pair_scores
from reelkin.plans.evaluation import HOLDOUT_FROM
from reelkin.session import run_concurrently
from reelkin.sources.tables import read_ratings, read_table
from reelkin.storage.folders import (
    release_materialized,
    materialize,
    resolve_output_dir,
)
from reelkin.storage.table import sort_for_lookups, overwrite_table


@dataclass(frozen=True)
class NeighborListSettings:
    """Hyperparameters of a neighbour-list model.

    Each list holds up to ``list_length`` neighbours, ordered by score plus ``genre_weight`` per
    shared genre.
    """

    metric: str
    score_gt: float
    strength_gt: int
    list_length: int = 10
    genre_weight: float = 0.0


ModelSettings = NeighborListSettings | FactorSettings

LIST_GRID = (
    NeighborListSettings("cosine", 0.9, 10),
    NeighborListSettings("cosine", 0.9, 50),
    NeighborListSettings("cosine", 0.97, 50),
    NeighborListSettings("pearson", 0.0, 50),
    NeighborListSettings("pearson", 0.5, 10),
    NeighborListSettings("centered", 0.0, 50),
    NeighborListSettings("centered", 0.5, 10),
    NeighborListSettings("half_centered", 0.0, 50),
)
FACTOR_GRID = (
    FactorSettings(rank=4, confidence=20.0),
    FactorSettings(rank=10, confidence=40.0),
)

_TRIAL_SCHEMA = (
    "trial int, family string, metric string, score_gt double, strength_gt int, list_length int, "
    "genre_weight double, rank int, confidence double, n_tested bigint, hit_rate double, "
    "ndcg double, chosen boolean"
)


def tune_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    list_grid: Sequence[NeighborListSettings] = LIST_GRID,
    list_lengths: Sequence[int] = (10, 20),
    genre_weights: Sequence[float] = (0.0, 0.1),
    factor_grid: Sequence[FactorSettings] = FACTOR_GRID,
    train_shares: Sequence[float] = (0.7, 0.85),
    k: int = 10,
) -> DataFrame:
    """Grid-search neighbour and factor models on rolling time splits and publish the best.

    Every entry of ``list_grid`` is evaluated with every list length and genre weight. The trial
    with the highest NDCG at ``k`` across all folds is retrained on all ratings. Writes ``model``,
    per-user ``recommendations`` and ``trials`` under ``output_dir``, and returns the trials.
    """
    output_path = resolve_output_dir(spark, output_dir, "tuning")
    ratings = read_ratings(spark, data_dir)
    entries = read_table(spark, data_dir, "movies")
    periods = rolling_periods(ratings, train_shares) or [(HOLDOUT_FROM, None)]
    folds = run_concurrently(
        spark, *(partial(make_fold, ratings, *period) for period in periods)
    )

    search_results = run_concurrently(
        spark,
        partial(
            _search_neighbor_grid,
            folds,
            entries,
            list_grid,
            list_lengths,
            genre_weights,
            k,
        ),
        *(
            partial(_evaluate_factor_model, folds, settings, k)
            for settings in factor_grid
        ),
    )
    results = {
        settings: result
        for search in search_results
        for settings, result in search.items()
    }
    best_settings = _select_best_settings(results)
    _publish_best_model(best_settings, ratings, entries, k, output_path)
    trials = [
        {
            **asdict(settings),
            **result,
            "trial": trial_number,
            "family": (
                "neighbors" if isinstance(settings, NeighborListSettings) else "factors"
            ),
            "chosen": settings == best_settings,
        }
        for trial_number, (settings, result) in enumerate(results.items(), start=1)
    ]
    return overwrite_table(
        create_literal_df(spark, _TRIAL_SCHEMA, trials).coalesce(1),
        f"{output_path}/trials",
    )


def _search_neighbor_grid(
    folds: list[Fold],
    entries: DataFrame,
    grid: Sequence[NeighborListSettings],
    list_lengths: Sequence[int],
    genre_weights: Sequence[float],
    k: int,
) -> dict[ModelSettings, dict]:
    """Evaluate all neighbour-list trials, using a single pass over each fold's co-ratings."""
    spark = entries.sparkSession
    score_dfs = run_concurrently(
        spark, *(partial(_compute_trial_scores, fold.train, grid) for fold in folds)
    )
    trials = [
        replace(settings, list_length=length, genre_weight=weight)
        for settings, length, weight in product(grid, list_lengths, genre_weights)
    ]
    neighbor_dfs = [
        materialize(_build_neighbor_lists(scores_df, entries, trials))
        for scores_df in score_dfs
    ]
    recommendation_dfs = [
        recommend_from_lists(fold.seen, df, k) for fold, df in zip(folds, neighbor_dfs)
    ]
    return _evaluate_trials(folds, recommendation_dfs, trials, k)


def _evaluate_factor_model(
    folds: list[Fold], settings: FactorSettings, k: int
) -> dict[ModelSettings, dict]:
    def train_and_recommend(fold: Fold) -> DataFrame:
        model = materialize(learn_audiences(fold.train, settings))
        return recommend_unseen(model, fold.seen, k).withColumn("variant", lit(0))

    spark = folds[0].train.sparkSession
    recommendation_dfs = run_concurrently(
        spark, *(partial(train_and_recommend, fold) for fold in folds)
    )
    return _evaluate_trials(folds, recommendation_dfs, [settings], k)


def _evaluate_trials(
    folds: list[Fold],
    recommendation_dfs: list[DataFrame],
    trials: Sequence[ModelSettings],
    k: int,
) -> dict[ModelSettings, dict]:
    """Compute each trial's ranking metrics over the test users of all folds."""
    variants = range(len(trials))
    # Evaluate folds sequentially so that only one fold's shuffle files are on disk at a time.
    user_metric_dfs = [
        materialize(
            ranking_quality(df, fold.wanted, variants, k).select(
                "variant", "hit", "ndcg"
            )
        )
        for fold, df in zip(folds, recommendation_dfs)
    ]
    metric_aggs = struct(
        count("*").alias("n_tested"),
        avg("hit").alias("hit_rate"),
        avg("ndcg").alias("ndcg"),
    )
    results = {
        settings: {"n_tested": 0, "hit_rate": 0.0, "ndcg": 0.0} for settings in trials
    }
    for variant, result in (
        union_all(user_metric_dfs).groupBy("variant").agg(metric_aggs).take(len(trials))
    ):
        results[trials[variant]] = result.asDict()
    release_materialized(*user_metric_dfs)
    return results


def _select_best_settings(results: dict[ModelSettings, dict]) -> ModelSettings:
    return max(results, key=lambda settings: results[settings]["ndcg"])


def _compute_trial_scores(
    ratings: DataFrame, trials: Sequence[NeighborListSettings]
) -> DataFrame:
    metrics = sorted({trial.metric for trial in trials})
    return materialize(
        compute_pair_scores(
            ratings, metrics, min(trial.strength_gt for trial in trials)
        )
    )


def _build_neighbor_lists(
    scores_df: DataFrame, entries: DataFrame, trials: Sequence[NeighborListSettings]
) -> DataFrame:
    """Build the neighbour lists of all trials, with the trial index in the ``variant`` column."""
    variants_sql = ", ".join(
        f"struct({index} AS variant, {trial.metric} AS score, "
        f"{trial.metric} > {trial.score_gt}D AND strength > {trial.strength_gt} AS passes, "
        f"{trial.list_length} AS list_length, {trial.genre_weight}D AS genre_weight)"
        for index, trial in enumerate(trials)
    )
    candidates_df = scores_df.selectExpr(
        "movie_a", "movie_b", "strength", f"inline(array({variants_sql}))"
    )
    max_list_length = max(trial.list_length for trial in trials)
    ranked_df = top_k(
        symmetrize_pairs(candidates_df.filter("passes")),
        ["variant", "movie_id"],
        neighbor_sort_order(),
        max_list_length,
    )
    content_scored_df = FlagOverlap().score(
        ranked_df.filter("rank <= list_length"), entries
    )
    blended_score = expr("score + genre_weight * content_score")
    window = Window.partitionBy("variant", "movie_id").orderBy(
        blended_score.desc(), "rank"
    )
    position = row_number().over(window).alias("position")
    return content_scored_df.select("variant", "movie_id", "neighbor_id", position)


def _publish_best_model(
    settings: ModelSettings,
    ratings: DataFrame,
    entries: DataFrame,
    k: int,
    output_dir: str,
) -> None:
    if isinstance(settings, NeighborListSettings):
        neighbors_df = overwrite_table(
            _build_neighbor_lists(
                _compute_trial_scores(ratings, [settings]), entries, [settings]
            ),
            f"{output_dir}/model",
        )
        recommendations_df = recommend_from_lists(
            get_distinct_links(ratings), neighbors_df, k
        ).withColumnRenamed("weight", "score")
    else:
        model = overwrite_table(
            learn_audiences(ratings, settings), f"{output_dir}/model"
        )
        recommendations_df = recommend_unseen(model, get_distinct_links(ratings), k)
    recommendations_df = recommendations_df.select(
        "user_id", "rank", "movie_id", "score"
    )
    overwrite_table(
        sort_for_lookups(recommendations_df, "user_id"), f"{output_dir}/recommendations"
    )
