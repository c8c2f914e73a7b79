"""Algorithms on the graph whose nodes are movies and whose edges are strong similarities."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, mode

from reelkin.operators.components import find_component_roots
from reelkin.operators.frames import create_literal_df
from reelkin.operators.iteration import iterate_n_times, iterate_until_converged
from reelkin.operators.neighbors import symmetrize_pairs
from reelkin.operators.pairs import PAIR_KEY
from reelkin.storage.folders import materialize, materialize_measured


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``component_id``, the lowest reachable id, for each movie except the component roots."""
    edges = pairs.selectExpr("movie_b AS high", "movie_a AS low")
    return find_component_roots(edges).toDF("movie_id", "component_id")


def centrality(neighbors: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over the neighbor lists, weighting each edge by its score."""
    total_score = expr("sum(score) OVER (PARTITION BY movie_id)")
    weighted_neighbors = neighbors.withColumn("share", col("score") / total_score)
    # A zero-weight self-loop keeps movies with no incoming edges in the result.
    edges = weighted_neighbors.selectExpr(
        "movie_id",
        "stack(2, neighbor_id, share, if(rank = 1, movie_id, NULL), 0D) AS (to_id, share)",
    ).filter("to_id IS NOT NULL")
    edges, n_movies = materialize_measured(edges, "count_if(movie_id = to_id)")
    uniform_rank = 1 / max(n_movies, 1)
    updated_rank = expr(
        f"{(1 - damping) * uniform_rank}D + {damping}D * sum(centrality * share)"
    )

    def update_ranks(ranks: DataFrame) -> DataFrame:
        return (
            edges.join(ranks, "movie_id")
            .groupBy("to_id")
            .agg(updated_rank)
            .toDF(*ranks.columns)
        )

    initial_ranks = edges.filter("movie_id = to_id").select(
        "movie_id", lit(uniform_rank).alias("centrality")
    )
    return iterate_n_times(initial_ranks, update_ranks, iterations)


def compute_hop_distances(neighbors: DataFrame, source_id: int) -> DataFrame:
    """Return each reachable movie's minimum ``hops`` from ``source_id`` along the neighbor lists.

    ``via_id`` is the movie's predecessor on a shortest path, with ties broken by lowest id.
    """
    edges = materialize(neighbors.select("movie_id", "neighbor_id"))
    seeds = create_literal_df(
        edges.sparkSession, "movie_id long, via_id long", [{"movie_id": source_id}]
    )

    def select_min_predecessor(messages: DataFrame) -> DataFrame:
        return messages.groupBy("neighbor_id").agg(F.min("movie_id"))

    visited = _breadth_first_search(seeds, edges, select_min_predecessor)
    return visited.selectExpr("movie_id", "step_no AS hops", "via_id")


def propagate_genres(pairs: DataFrame, genres: DataFrame) -> DataFrame:
    """Infer a ``genre`` for unlabeled movies by label propagation, recording the ``step_no``.

    A movie gets the most frequent genre among its labeled neighbors, with ties broken by lowest
    genre, and propagates it from the next step on.
    """
    edges = materialize(symmetrize_pairs(pairs.select(PAIR_KEY)))

    def select_most_frequent_genre(messages: DataFrame) -> DataFrame:
        return messages.groupBy("neighbor_id").agg(mode("genre", deterministic=True))

    seeds = genres.select("movie_id", explode("genres").alias("genre"))
    return _breadth_first_search(
        materialize(seeds), edges, select_most_frequent_genre
    ).filter("step_no > 0")


def _breadth_first_search(
    seeds: DataFrame,
    edges: DataFrame,
    aggregate_messages: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a breadth-first search from ``seeds``, adding each row's depth as ``step_no``.

    ``aggregate_messages`` receives the frontier joined to its edges and returns one row per
    ``neighbor_id``, with columns in the order of ``seeds``. Visited movies are never updated.
    """

    def expand_frontier(visited: DataFrame, step_no: int) -> DataFrame:
        messages = visited.filter("active").join(edges, "movie_id")
        next_frontier = (
            aggregate_messages(messages)
            .toDF(*seeds.columns)
            .join(visited, "movie_id", "anti")
        )
        inactive = visited.withColumn("active", lit(False))
        return inactive.union(next_frontier.selectExpr("*", str(step_no), "true")).hint(
            "rebalance"
        )

    return iterate_until_converged(
        seeds.selectExpr("*", "0 AS step_no", "true AS active"), expand_frontier
    )
