"""Jobs on the movie similarity graph and the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_distinct, expr, lit

from reelkin.operators.bipartite import (
    dense_core,
    fit_biases,
    compute_node_degrees,
    random_walk_with_restart,
)
from reelkin.operators.catalog import get_movie_genres
from reelkin.operators.communities import find_communities
from reelkin.operators.frames import lookup_join
from reelkin.operators.graph import (
    centrality,
    connected_components,
    compute_hop_distances,
    propagate_genres,
)
from reelkin.operators.itemsets import find_frequent_itemsets
from reelkin.operators.neighbors import (
    PEARSON_RULE,
    NeighborRule,
    compute_all_neighbors,
    compute_passing_pairs,
)
from reelkin.operators.ratings import RATING_KEY, get_distinct_likes, get_distinct_links
from reelkin.plans.presets import DEFAULT_TARGET
from reelkin.sources.tables import read_ratings, read_table
from reelkin.storage.folders import resolve_output_dir
from reelkin.storage.table import overwrite_table


def similarity_components(
    spark: SparkSession, data_dir: str, *, rule: NeighborRule = PEARSON_RULE
) -> DataFrame:
    """Assign each movie to its connected component in the similarity graph."""
    ratings = read_ratings(spark, data_dir)
    members = connected_components(compute_passing_pairs(ratings, rule))
    component_sizes = members.groupBy("component_id").agg(
        expr("count(*) + 1 AS component_size")
    )
    movies = ratings.select("movie_id").distinct().join(members, "movie_id", "left")
    movies = movies.withColumn("component_id", coalesce("component_id", "movie_id"))
    return lookup_join(movies, component_sizes, "component_id", "left").selectExpr(
        "movie_id", "component_id", "coalesce(component_size, 1) AS component_size"
    )


def similarity_communities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rule: NeighborRule = PEARSON_RULE,
) -> DataFrame:
    """Detect communities in the similarity graph and write the assignments and modularity."""
    communities, modularity = find_communities(
        compute_passing_pairs(read_ratings(spark, data_dir), rule)
    )
    output_path = resolve_output_dir(spark, output_dir, "communities")
    communities = overwrite_table(communities, f"{output_path}/communities")
    summary = communities.agg(
        lit(modularity).alias("modularity"),
        count_distinct("community_id").alias("n_communities"),
    )
    overwrite_table(summary, f"{output_path}/modularity")
    return communities


def movie_centrality(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: NeighborRule = PEARSON_RULE,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each movie's PageRank centrality in the neighbour graph."""
    return centrality(
        compute_all_neighbors(read_ratings(spark, data_dir), rule), iterations, damping
    )


def target_random_walk(
    spark: SparkSession,
    data_dir: str,
    *,
    target: int = DEFAULT_TARGET,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score movies by a random walk with restart from ``target`` over the user-movie graph."""
    return random_walk_with_restart(
        get_distinct_links(read_ratings(spark, data_dir)), target, iterations, damping
    )


def target_neighbor_hops(
    spark: SparkSession,
    data_dir: str,
    *,
    target: int = DEFAULT_TARGET,
    rule: NeighborRule = PEARSON_RULE,
) -> DataFrame:
    """Compute the hop distance from ``target`` to each reachable movie in the neighbour graph."""
    return compute_hop_distances(
        compute_all_neighbors(read_ratings(spark, data_dir), rule), target
    )


def propagate_missing_genres(
    spark: SparkSession, data_dir: str, *, rule: NeighborRule = PEARSON_RULE
) -> DataFrame:
    """Infer missing genres by label propagation from similar movies."""
    pairs = compute_passing_pairs(read_ratings(spark, data_dir), rule)
    inferred_genres = propagate_genres(
        pairs, get_movie_genres(read_table(spark, data_dir, "movies"))
    )
    return inferred_genres.withColumnRenamed("step_no", "round_no")


def user_movie_biases(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Fit regularized user and movie rating biases."""
    biases, _ = fit_biases(read_ratings(spark, data_dir), iterations, shrinkage)
    return biases


def dense_rating_core(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_degree: int = 10,
) -> DataFrame:
    """Prune the rating graph to its k-core, write the remaining ratings and return node degrees."""
    ratings = read_ratings(spark, data_dir)
    core_edges = dense_core(get_distinct_links(ratings), min_degree)
    output_path = resolve_output_dir(spark, output_dir, "dense_core")
    overwrite_table(
        ratings.join(core_edges, RATING_KEY, "semi"), f"{output_path}/core_ratings"
    )
    return compute_node_degrees(core_edges)


def frequent_movie_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    users_gt: int = 10,
    support_divisor: int = 200,
) -> DataFrame:
    """Find all frequent itemsets of movies liked by the same users."""
    itemsets = find_frequent_itemsets(
        get_distinct_likes(read_ratings(spark, data_dir)), users_gt, support_divisor
    )
    return itemsets.selectExpr(
        "array_join(CAST(movie_ids AS array<string>), ',') AS movie_ids",
        "size(movie_ids) AS n_movies",
        "n_users",
    )
