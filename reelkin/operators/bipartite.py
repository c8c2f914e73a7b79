"""Algorithms on the bipartite graph of users and the movies they rated.

Each iteration joins the edges to a table with one row per user or movie, then sums. Sums are
partially aggregated before the shuffle, and popular movies' edges are salted across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from reelkin.operators.frames import broadcast_if_small, create_literal_df, lookup_join
from reelkin.operators.iteration import iterate_n_times
from reelkin.operators.ratings import RATING_KEY
from reelkin.operators.tiles import make_salted_lookup
from reelkin.storage.folders import (
    release_materialized,
    materialize,
    materialize_measured,
)


def random_walk_with_restart(
    edges: DataFrame, seed_movie_id: int, iterations: int, damping: float
) -> DataFrame:
    """Return each movie's ``probability`` in a movie-user-movie walk restarting at the seed."""
    edges = unweighted_edges = materialize(edges)
    for kind, other_kind in (("movie", "user"), ("user", "movie")):
        degrees = _count_degrees(unweighted_edges, kind).withColumnRenamed(
            "degree", f"{kind}_degree"
        )
        edges = make_salted_lookup(edges, f"{kind}_id", f"{other_kind}_id")(degrees)
    edges = materialize(_partition_by_user(edges))
    join_movies = make_salted_lookup(edges, "movie_id", "user_id")
    user_probability = expr("sum(probability / movie_degree) AS probability")
    movie_probability = expr(
        f"{damping}D * sum(probability / user_degree) "
        f"+ if(movie_id = {seed_movie_id:d}, {1 - damping}D, 0) AS probability"
    )

    def propagate(movies: DataFrame) -> DataFrame:
        users = join_movies(movies).groupBy("user_id").agg(user_probability)
        return (
            lookup_join(edges, users, "user_id")
            .groupBy("movie_id")
            .agg(movie_probability)
        )

    seed_rows = [{"movie_id": seed_movie_id, "probability": 1.0}]
    initial = create_literal_df(
        edges.sparkSession, "movie_id bigint, probability double", seed_rows
    )
    return iterate_n_times(initial, propagate, iterations).filter("probability > 0")


def fit_biases(
    ratings: DataFrame, iterations: int, shrinkage: float
) -> tuple[DataFrame, float]:
    """Return ``kind``, ``id``, ``n_ratings`` and ``bias`` per user and movie, and the mean rating.

    Movie and user biases are fitted alternately to the residuals from the mean and the other side.
    ``shrinkage`` is added to each count, which regularises biases with few ratings towards 0.
    """
    cells = ratings.groupBy(RATING_KEY).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    cells, mean = materialize_measured(
        _partition_by_user(cells), "coalesce(sum(total) / sum(n), 0D)"
    )
    join_movie_biases = make_salted_lookup(cells, "movie_id", "user_id")
    residual = col("total") - col("n") * (col("bias") + mean)
    bias_aggs = (
        F.sum("n").alias("n_ratings"),
        (F.sum(residual) / (F.sum("n") + shrinkage)).alias("bias"),
    )

    def fit_users(movies: DataFrame) -> DataFrame:
        return join_movie_biases(movies).groupBy("user_id").agg(*bias_aggs)

    def refit_movies(movies: DataFrame) -> DataFrame:
        return (
            lookup_join(cells, fit_users(movies), "user_id")
            .groupBy("movie_id")
            .agg(*bias_aggs)
        )

    initial = cells.withColumn("bias", lit(0.0)).groupBy("movie_id").agg(*bias_aggs)
    movies = iterate_n_times(initial, refit_movies, iterations - 1)
    return (
        _with_node_kind(fit_users(movies), "user").union(
            _with_node_kind(movies, "movie")
        ),
        mean,
    )


def dense_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the k-core: the largest edge set in which every node has at least ``min_degree``.

    Each iteration removes the nodes below the threshold and decrements their neighbours' degrees.
    Only the degrees are rewritten per iteration, never the edges.
    """

    def filter_by_nodes(
        df: DataFrame, nodes: DataFrame, n_nodes: int, kind: str
    ) -> DataFrame:
        ids = nodes.filter(col("kind") == kind).selectExpr(f"id AS {kind}_id")
        return lookup_join(df, broadcast_if_small(ids, n_nodes), f"{kind}_id", "semi")

    all_edges = materialize(_partition_by_user(edges.select(RATING_KEY).dropna()))
    active_users = _count_degrees(all_edges, "user").filter(col("degree") >= min_degree)
    edges = materialize(lookup_join(all_edges, active_users, "user_id", "semi"))
    is_low_degree = f"degree < {min_degree}"
    counts_sql = f"array(count_if({is_low_degree}), count(*))"
    nodes, (n_low_degree, n_nodes) = materialize_measured(
        compute_node_degrees(edges), counts_sql
    )
    while n_low_degree:
        updates = nodes.filter(f"NOT {is_low_degree}").withColumn("stays", lit(True))
        for kind, other_kind in (("user", "movie"), ("movie", "user")):
            removed_edges = filter_by_nodes(
                edges, nodes.filter(is_low_degree), n_low_degree, kind
            )
            updates = updates.union(
                removed_edges.selectExpr(
                    f"'{other_kind}'", f"{other_kind}_id", "-1L", "false"
                )
            )
        totals = updates.groupBy("kind", "id").agg(
            F.sum("degree").alias("degree"), F.max("stays").alias("stays")
        )
        previous_nodes = nodes
        nodes, (n_low_degree, n_nodes) = materialize_measured(
            totals.filter("stays").drop("stays"), counts_sql
        )
        release_materialized(previous_nodes)
    core = materialize(
        filter_by_nodes(
            filter_by_nodes(edges, nodes, n_nodes, "user"), nodes, n_nodes, "movie"
        )
    )
    release_materialized(all_edges, edges, nodes)
    return core


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``kind``, ``id`` and ``degree`` of every user and movie."""
    endpoints = edges.selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (kind, id)"
    )
    return endpoints.groupBy("kind", "id").agg(count("*").alias("degree"))


def _partition_by_user(edges: DataFrame) -> DataFrame:
    """Co-locate each user's edges, so partial aggregation by user shrinks later shuffles.

    Unlike ``repartition``, the hint lets Spark split the skewed partition of a very active user.
    """
    return edges.hint("rebalance", "user_id").sortWithinPartitions("user_id")


def _count_degrees(edges: DataFrame, kind: str) -> DataFrame:
    return edges.groupBy(f"{kind}_id").agg(count("*").alias("degree"))


def _with_node_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.withColumnRenamed(f"{kind}_id", "id").select(lit(kind).alias("kind"), "*")
