"""Leave-one-out analysis of how much a single user can change a neighbor's score.

Scores are derived from additive sums, so excluding a user takes a subtraction rather than another
pass over the ratings. The cost is one row per neighbor pair and user who rated both movies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelkin.functions.scores import stable_difference_sql
from reelkin.operators.frames import broadcast_if_small, lookup_join
from reelkin.operators.neighbors import (
    NeighborRule,
    select_top_neighbors,
    with_pair_key,
)
from reelkin.operators.pairs import (
    PAIR_KEY,
    PairSums,
    build_all_cells,
    join_to_both_movies,
    aggregate_to_cells,
    compute_pair_sums,
    compact_cell_struct,
    with_implied_columns,
)
from reelkin.operators.ratings import count_ratings_per_movie
from reelkin.operators.similarity import compute_rating_offset, score, build_metric_sums
from reelkin.operators.tiles import estimate_num_partitions
from reelkin.session import copartitioned_joins, shuffle_partitions
from reelkin.storage.folders import (
    release_materialized,
    materialize,
    materialize_measured,
)

# To limit skew, a popular movie's ratings are salted by user into slices of about this many rows.
_ROWS_PER_SLICE = 20_000
_SLICE_KEY = ["movie_id", "slice"]
# A cell in a hash table uses as much memory as this many rows in a regular join.
_ROWS_PER_CELL = 6


def compute_neighbor_influence(ratings: DataFrame, rule: NeighborRule) -> DataFrame:
    """Return every movie's neighbors with leave-one-out statistics for each pair.

    Each of the ``n_users`` who rated both movies yields one trial that excludes all their rows.
    ``min_score`` and ``max_score`` give the range over the trials, ``lifting_user`` is the lowest
    user id whose trial gives ``min_score``, and ``n_critical`` counts the trials that fail the
    rule's thresholds.
    """
    sums = build_metric_sums(
        [rule.metric], compute_rating_offset(ratings, [rule.metric])
    )
    score_cols = [
        score(rule.metric).alias("score"),
        "strength",
        struct(*sums.terms).alias("sums"),
    ]
    scored_pairs = compute_pair_sums(ratings, sums, rule.strength_gt).select(
        *PAIR_KEY, *score_cols
    )
    neighbors = materialize(with_pair_key(select_top_neighbors(scored_pairs, rule)))
    pair_totals = neighbors.select(*PAIR_KEY, "sums").dropDuplicates(PAIR_KEY)

    trials = _leave_one_out_sums(
        _compute_user_contributions(ratings, pair_totals, sums), list(sums.terms)
    )
    passes_thresholds = (col("score") > rule.score_gt) & (
        col("strength") > rule.strength_gt
    )
    trials_by_pair = trials.withColumn("score", score(rule.metric)).groupBy(PAIR_KEY)
    influence = trials_by_pair.agg(
        count("*").alias("n_users"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.min(struct("score", "user_id"))["user_id"].alias("lifting_user"),
        count_if(~passes_thresholds).alias("n_critical"),
    )
    return neighbors.join(influence, PAIR_KEY).drop(*PAIR_KEY, "sums", "rank")


def _compute_user_contributions(
    ratings: DataFrame, pair_totals: DataFrame, sums: PairSums
) -> DataFrame:
    """Return each co-rater's contribution (``own``) to the ``sums`` of each pair.

    Cells are partitioned by movie once. The cells of each pair's less-rated movie are then shuffled
    to the other movie's partition together with the pair's sums, which add little overhead because
    a pair's rows stay contiguous.
    """
    spark = ratings.sparkSession
    rating_counts, n_rows = materialize_measured(
        count_ratings_per_movie(ratings), "nvl(sum(n_ratings), 0)"
    )
    skewed_movies = broadcast(rating_counts.filter(col("n_ratings") > _ROWS_PER_SLICE))
    n_partitions = max(
        estimate_num_partitions(spark, _ROWS_PER_CELL * n_rows),
        shuffle_partitions(ratings),
    )
    n_slices = expr(f"nvl(ceil(n_ratings / {_ROWS_PER_SLICE}), 1)")
    user_salt = pmod(xxhash64("user_id"), n_slices)

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(skewed_movies, "movie_id", "left").select(
            *df.columns, salt.alias("slice")
        )
        return salted.repartition(n_partitions, *_SLICE_KEY)

    if sums.relative:
        cells = repartition_with_salt(build_all_cells(ratings, sums), user_salt)
    else:
        cells = aggregate_to_cells(
            repartition_with_salt(ratings, user_salt), sums, ["slice"]
        )
    cell_struct = struct(*sums.cell, *sums.relative)
    probe_cells = cells.select(
        *_SLICE_KEY, "user_id", compact_cell_struct(sums).alias("sent")
    )
    build_cells = cells.select(*_SLICE_KEY, "user_id", cell_struct.alias("host"))
    pairs = join_to_both_movies(pair_totals, rating_counts, "n_ratings").selectExpr(
        *PAIR_KEY,
        "sums",
        "if(n_ratings_a <= n_ratings_b, movie_a, movie_b) AS movie_id",
    )
    pairs = repartition_with_salt(pairs, explode(sequence(lit(0), n_slices - 1)))
    other_movie = expr("if(movie_id = movie_a, movie_b, movie_a) AS movie_id")
    pair_raters = pairs.join(probe_cells.hint("merge"), _SLICE_KEY)
    probes = pair_raters.select(*PAIR_KEY, other_movie, "sums", "user_id", "sent.*")
    co_ratings = repartition_with_salt(probes, user_salt).join(
        build_cells.hint("shuffle_hash"), [*_SLICE_KEY, "user_id"]
    )
    co_ratings = with_implied_columns(co_ratings, sums).withColumn("guest", cell_struct)
    side_cols = {
        side: expr(f"if(movie_id = movie_{side}, host, guest)") for side in "ab"
    }
    user_terms = struct(
        *(expr(sql).alias(name) for name, sql in sums.terms.items())
    ).alias("own")
    with copartitioned_joins(spark):
        contributions = materialize(
            co_ratings.withColumns(side_cols).select(
                *PAIR_KEY, "user_id", user_terms, "sums"
            )
        )
    release_materialized(rating_counts)
    return contributions


def _leave_one_out_sums(
    contributions: DataFrame, term_names: Sequence[str]
) -> DataFrame:
    """Return each pair's sums with each ``user_id`` excluded in turn.

    Subtracting a user who accounts for nearly all of a sum of squares causes catastrophic
    cancellation. A pair has at most two such users, and for them the sums are recomputed from the
    other users' contributions.
    """
    squared_terms = [name for name in term_names if name.endswith(("_aa", "_bb"))]
    is_dominant = expr(
        " OR ".join(f"own.{name} > 0.999 * sums.{name}" for name in squared_terms)
    )
    difference_exprs = [
        f"{stable_difference_sql(f'sums.{name}', f'own.{name}')} AS {name}"
        for name in term_names
    ]
    subtracted_sums = contributions.filter(~is_dominant).selectExpr(
        *PAIR_KEY, "user_id", *difference_exprs
    )

    dominant_users = contributions.filter(is_dominant).selectExpr(
        *PAIR_KEY, "user_id AS left_out"
    )
    dominant_users = broadcast_if_small(*materialize_measured(dominant_users))
    sum_exprs = [
        expr(f"sum(if(user_id = left_out, 0, own.{name}))") for name in term_names
    ]
    recomputed_sums = (
        lookup_join(contributions, dominant_users, PAIR_KEY)
        .groupBy(*PAIR_KEY, "left_out")
        .agg(*sum_exprs)
    )
    return subtracted_sums.union(recomputed_sums)
