"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.operators.frames import lookup_join
from reelkin.operators.iteration import iterate_until_converged
from reelkin.storage.folders import release_materialized, materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return the ``root``, the lowest reachable node, of each non-root ``node``.

    Each edge connects nodes ``high`` and ``low``, where ``high > low``. The algorithm alternates the
    large-star and small-star steps of Kiveris et al. (SoCC 2014), which converge in a
    polylogarithmic number of iterations even on a long chain and never increase the edge count.
    """

    def apply_star_steps(edges: DataFrame, _: int) -> DataFrame:
        # Large-star: connect each node's higher neighbors to its lowest neighbor.
        min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
        edges = lookup_join(edges, min_neighbors, "low", "left").selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS active"
        )
        # Small-star: connect each node's lower neighbors to its lowest neighbor.
        min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
        edges = lookup_join(edges, min_neighbors, "high").selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "active OR low != lowest AS active",
        )
        return edges.groupBy("high", "low").agg(F.max("active").alias("active"))

    edges = materialize(edge_list.select("high", "low"))
    roots = iterate_until_converged(edges, apply_star_steps).toDF("node", "root")
    release_materialized(edges)
    return roots
