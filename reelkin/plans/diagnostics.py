"""Diagnostic jobs that show how metrics, thresholds and individual users affect neighbour lists."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from reelkin.operators.influence import compute_neighbor_influence
from reelkin.operators.neighbors import (
    PEARSON_RULE,
    NeighborRule,
    compute_all_neighbors,
    neighbor_sort_order,
    symmetrize_pairs,
)
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import count_ratings_per_movie
from reelkin.operators.serving import validate_requests
from reelkin.operators.shortfalls import explain_shortfalls
from reelkin.operators.similarity import METRICS, unpivot_metrics, compute_pair_scores
from reelkin.sources.tables import read_ratings, read_table


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    scores_gt: Sequence[float] = (0.5, 0.7, 0.96, 0.97),
    strengths_gt: Sequence[int] = (10, 50, 1000),
    k: int = 10,
) -> DataFrame:
    """Count qualifying pairs, movies and full top-k lists per metric and threshold combination."""
    grid_cols = ["metric", "score_gt", "strength_gt"]

    def with_thresholds(df: DataFrame) -> DataFrame:
        df = df.withColumn("score_gt", explode(lit(list(scores_gt))))
        return df.withColumn("strength_gt", explode(lit(list(strengths_gt))))

    scores = compute_pair_scores(
        read_ratings(spark, data_dir), strength_gt=min(strengths_gt)
    )
    passing_pairs = with_thresholds(unpivot_metrics(scores)).filter(
        "score > score_gt AND strength > strength_gt"
    )
    neighbor_counts = (
        symmetrize_pairs(passing_pairs)
        .groupBy(*grid_cols, "movie_id")
        .agg(count("*").alias("n"))
    )
    grid = with_thresholds(
        spark.range(1).select(explode(lit(list(METRICS))).alias("metric"))
    )
    return (
        neighbor_counts.select(*grid_cols, "n")
        .union(grid.withColumn("n", lit(0)))
        .groupBy(grid_cols)
        .agg(
            expr("sum(n) DIV 2 AS n_pairs"),
            expr("count_if(n > 0) AS n_movies"),
            count_if(col("n") >= k).alias("n_full_lists"),
        )
    )


def metric_agreement(
    spark: SparkSession, data_dir: str, *, strength_gt: int = 10, k: int = 10
) -> DataFrame:
    """Measure the overlap between each movie's top-k lists for every pair of metrics."""
    scores = compute_pair_scores(read_ratings(spark, data_dir), strength_gt=strength_gt)
    ranked = top_k(
        unpivot_metrics(symmetrize_pairs(scores)),
        ["movie_id", "metric"],
        neighbor_sort_order(),
        k,
    )
    neighbor_lists = ranked.groupBy("movie_id").agg(
        *(
            expr(
                f"sort_array(collect_list(struct(rank, neighbor_id)) "
                f"FILTER (WHERE metric = '{metric}')).neighbor_id AS {metric}"
            )
            for metric in METRICS
        )
    )
    comparisons_sql = ", ".join(
        f"struct('{a}' AS metric_a, '{b}' AS metric_b, size({a}) AS n_listed, "
        f"size(array_intersect({a}, {b})) AS n_shared, {a}[0] = {b}[0] AS same_first)"
        for a, b in combinations(sorted(METRICS), 2)
    )
    return neighbor_lists.selectExpr("movie_id", f"inline(array({comparisons_sql}))")


def neighbor_exposure(
    spark: SparkSession, data_dir: str, *, rule: NeighborRule = PEARSON_RULE
) -> DataFrame:
    """Count each movie's outgoing, incoming and mutual edges, to find hubs and unexposed movies."""
    ratings = read_ratings(spark, data_dir)
    edge_endpoints = compute_all_neighbors(ratings, rule).selectExpr(
        "stack(2, movie_id, neighbor_id, true, neighbor_id, movie_id, false) "
        "AS (movie_id, other_id, outgoing)"
    )
    edge_directions = edge_endpoints.groupBy("movie_id", "other_id").agg(
        expr("any(outgoing) AS lists"), expr("any(NOT outgoing) AS shown")
    )
    exposure = edge_directions.groupBy("movie_id").agg(
        count_if("lists").alias("n_neighbors"),
        count_if("shown").alias("n_shown"),
        expr("count_if(lists AND shown) AS n_mutual"),
    )
    return count_ratings_per_movie(ratings).join(exposure, "movie_id", "left").fillna(0)


def diagnose_short_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why requests return fewer than ``top_k`` movies and the thresholds needed to fill them.

    Requests are deduplicated, and invalid ones are skipped.
    """
    requests = validate_requests(
        read_table(spark, data_dir, "similar_requests").distinct()
    )
    scores = symmetrize_pairs(compute_pair_scores(read_ratings(spark, data_dir)))
    return explain_shortfalls(requests.filter("reason IS NULL"), scores)


def single_user_influence(
    spark: SparkSession, data_dir: str, *, rule: NeighborRule = PEARSON_RULE
) -> DataFrame:
    """Measure how leaving out one user affects each neighbour's score and whether it qualifies."""
    return compute_neighbor_influence(read_ratings(spark, data_dir), rule)
