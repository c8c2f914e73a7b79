"""Community detection on the movie graph using a parallel Louvain method (Blondel et al. 2008)."""

from contextlib import nullcontext
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelkin.operators.frames import lookup_join
from reelkin.operators.neighbors import symmetrize_pairs
from reelkin.operators.pairs import PAIR_KEY
from reelkin.session import setting
from reelkin.storage.folders import materialize, materialize_measured

# Modularity gains below this are treated as floating-point error.
_GAIN_TOLERANCE = 1e-13
# Each sweep joins several per-node tables. Above this node count, broadcast joins are disabled so
# that those tables are not collected on the driver.
_MOST_BROADCAST_NODES = 10_000


def find_communities(pairs: DataFrame) -> tuple[DataFrame, float]:
    """Return ``movie_id``, ``community_id`` (lowest member id) and ``degree``, plus the modularity.

    Nodes move to the adjacent community with the largest modularity gain until no move improves it.
    Each community is then collapsed into one node, and the process repeats until no node moves.
    Nodes only move along edges, so a community never spans two connected components.
    """
    directed_edges = symmetrize_pairs(pairs.select(PAIR_KEY)).toDF("node", "other")
    edges, total_weight = materialize_measured(
        directed_edges.selectExpr("*", "1L AS weight")
    )
    movies = _init_singleton_communities(edges).selectExpr(
        "node AS movie_id", "community", "degree"
    )
    modularity = 0.0
    while total_weight:
        nodes, n_nodes = materialize_measured(_init_singleton_communities(edges))
        broadcast_disabled = setting(
            edges.sparkSession, "spark.sql.autoBroadcastJoinThreshold", -1
        )
        with broadcast_disabled if n_nodes > _MOST_BROADCAST_NODES else nullcontext():
            initial_modularity = _compute_modularity(edges, nodes, total_weight)
            assignments, modularity = _run_local_moves(
                edges, nodes, total_weight, initial_modularity
            )
        if modularity == initial_modularity:
            break
        edges = materialize(_build_community_graph(edges, assignments))
        movies = movies.withColumnRenamed("community", "node")
        movies = lookup_join(movies, assignments.drop("degree"), "node").drop("node")
    community_ids = movies.groupBy("community").agg(
        F.min("movie_id").alias("community_id")
    )
    labeled_movies = lookup_join(movies, community_ids, "community")
    return labeled_movies.select("movie_id", "community_id", "degree"), modularity


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    return degrees.withColumn("community", col("node"))


def _run_local_moves(
    edges: DataFrame, nodes: DataFrame, total_weight: int, modularity: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase to convergence and return the nodes and their modularity.

    Simultaneous moves by adjacent nodes can cancel each other's gain, so each sweep moves only a
    fresh sample of the nodes that would gain. A sweep that does not improve modularity is retried
    with a smaller sample. The node with the highest gain is always included, since moving it alone
    is guaranteed to improve modularity.
    """
    for sweep_no in count():
        best_moves, (n_candidates, max_gain_node) = materialize_measured(
            _find_best_moves(edges, nodes, total_weight),
            f"struct(count_if(gain > {_GAIN_TOLERANCE}), max(struct(gain, node)).node)",
        )
        if not n_candidates:
            return nodes, modularity
        sample_fraction, new_modularity = 0.75, modularity
        while new_modularity <= modularity + _GAIN_TOLERANCE:
            if sample_fraction * n_candidates < 1e-3:
                return nodes, modularity
            is_sampled = (
                f"abs(xxhash64(node, {sweep_no}) / pow(2, 63)) < {sample_fraction}"
            )
            should_move = (
                f"gain > {_GAIN_TOLERANCE} AND ({is_sampled} OR node = {max_gain_node})"
            )
            updated_nodes = best_moves.selectExpr(
                "node", "degree", f"if({should_move}, wish, home) AS community"
            )
            sample_fraction = sample_fraction / 3
            new_modularity = _compute_modularity(edges, updated_nodes, total_weight)
        nodes, modularity = updated_nodes, new_modularity


def _find_best_moves(
    edges: DataFrame, nodes: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's current community (``home``), best community (``wish``) and ``gain``.

    ``gain`` is the increase in modularity if only that node moves.
    """
    neighbor_communities = nodes.selectExpr("node AS other", "community")
    community_weights = (
        lookup_join(edges.filter("node != other"), neighbor_communities, "other")
        .select("node", "community", "weight")
        .union(nodes.selectExpr("node", "community", "0L"))
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    current_communities = nodes.selectExpr("node", "degree", "community AS home")
    candidate_moves = lookup_join(
        lookup_join(community_weights, current_communities, "node"),
        volumes,
        "community",
    )
    loss_sql = (
        f"degree / {total_weight} * (volume - if(community = home, degree, 0)) - weight"
    )
    best_moves = candidate_moves.groupBy("node", "degree", "home").agg(
        expr(f"min(struct({loss_sql} AS loss, community)) AS best"),
        expr(f"min({loss_sql}) FILTER (WHERE community = home) AS loss_at_home"),
    )
    gain_sql = f"2 * (loss_at_home - best.loss) / {total_weight} AS gain"
    return best_moves.selectExpr(
        "node", "degree", "home", "best.community AS wish", gain_sql
    )


def _with_edge_communities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        assignments = nodes.selectExpr(f"node AS {endpoint}", "community")
        edges = (
            lookup_join(edges, assignments, endpoint)
            .withColumn(endpoint, col("community"))
            .drop("community")
        )
    return edges


def _build_community_graph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collapse each community into one node. Intra-community edges become a self-loop."""
    grouped_edges = _with_edge_communities(edges, nodes).groupBy("node", "other")
    return grouped_edges.agg(F.sum("weight").alias("weight"))


def _compute_modularity(edges: DataFrame, nodes: DataFrame, total_weight: int) -> float:
    internal_fraction = f"sum(if(node = other, weight, 0)) / {total_weight}"
    expected_fraction = f"pow(sum(weight) / {total_weight}, 2)"
    communities = _with_edge_communities(edges, nodes).groupBy("node")
    terms = communities.agg(expr(f"{internal_fraction} - {expected_fraction} AS term"))
    return terms.agg(F.sum("term")).first()[0]
