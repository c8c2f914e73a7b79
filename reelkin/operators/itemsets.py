"""Frequent itemset mining on liked movies, using DataFrame-based pattern growth.

Spark's built-in ``FPGrowth`` keeps a recursive tree per task, which overflows the stack if a single
user likes a few thousand movies.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
)

from reelkin.operators.frames import lookup_join, union_all
from reelkin.operators.pairs import (
    SHARED_USERS,
    Pairing,
    find_co_raters,
    compute_pair_sums,
)
from reelkin.storage.folders import (
    release_materialized,
    materialize,
    materialize_measured,
)


def find_frequent_itemsets(
    likes: DataFrame, users_gt: int, one_user_in: int
) -> DataFrame:
    """Return the sorted ``movie_ids`` and ``n_users`` of each frequent itemset of two or more movies.

    An itemset is frequent if the users who like all its movies number more than ``users_gt`` and
    make up at least ``1 / one_user_in`` of all users.

    Frequent pairs come from ``compute_pair_sums``, which distributes or defers very large baskets.
    Itemsets then grow by one movie per iteration. A *branch* holds a frequent prefix, a suffix of
    higher movie ids that could extend it (``rest``), and the number of users with exactly that
    suffix. A suffix only contains movies that form a frequent pair with the prefix's first movie,
    never a whole basket.
    """
    likes = materialize(likes)
    min_support = max(
        users_gt + 1, ceil(likes.select("user_id").distinct().count() / one_user_in)
    )
    frequent_movies = (
        likes.groupBy("movie_id").count().filter(col("count") >= min_support)
    )
    likes = materialize(lookup_join(likes, frequent_movies, "movie_id", "semi"))
    pairs = materialize(
        compute_pair_sums(likes, SHARED_USERS, min_support - 1, Pairing(prune=False))
    )
    itemset_dfs = [
        pairs.selectExpr("array(movie_a, movie_b) AS movie_ids", "strength AS n_users")
    ]

    initial_branches = find_co_raters(pairs, likes).groupBy(
        "user_id", expr("array(a.movie_id) AS movie_ids")
    )
    initial_branches = initial_branches.agg(
        expr("sort_array(collect_list(b.movie_id)) AS rest")
    )
    branches, n_branches = materialize_measured(
        _grow(initial_branches.withColumn("n_users", lit(1)))
    )
    while n_branches:
        candidates = branches.selectExpr(
            "movie_ids", "explode(rest) AS next_id", "n_users"
        )
        support_counts = candidates.groupBy("movie_ids", "next_id").agg(
            F.sum("n_users").alias("n_users")
        )
        frequent_itemsets = materialize(
            support_counts.filter(col("n_users") >= min_support)
        )
        itemset_dfs.append(
            frequent_itemsets.selectExpr(
                "array_append(movie_ids, next_id) AS movie_ids", "n_users"
            )
        )

        frequent_extensions = frequent_itemsets.groupBy("movie_ids").agg(
            collect_list("next_id").alias("viable")
        )
        pruned_branches = lookup_join(
            branches, frequent_extensions, "movie_ids"
        ).withColumn("rest", sort_array(array_intersect("rest", "viable")))
        previous_branches = branches
        branches, n_branches = materialize_measured(_grow(pruned_branches))
        release_materialized(previous_branches)
    return union_all(itemset_dfs)


def _grow(branches: DataFrame) -> DataFrame:
    """Extend each branch's prefix with each movie in its suffix, and merge identical branches."""
    children = branches.selectExpr(
        "*", "posexplode(rest) AS (place, next_id)"
    ).selectExpr(
        "array_append(movie_ids, next_id) AS movie_ids",
        "slice(rest, place + 2, size(rest)) AS rest",
        "n_users",
    )
    grouped_children = children.filter("size(rest) > 0").groupBy("movie_ids", "rest")
    return grouped_children.agg(F.sum("n_users").alias("n_users"))
