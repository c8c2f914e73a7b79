"""Exact aggregations over the co-ratings of movie pairs, used by every similarity score.

A *co-rating* is two rows from the same user for different movies, and a pair's *strength* is its
co-rating count. A naive self-join is quadratic in each user's row count, so four optimizations
are applied, none of which changes the result:

* Rows are pre-aggregated into one *cell* of sums per user and movie. Duplicate ratings still
  count, but through multiplication rather than extra join rows.
* With a strength threshold, movies that cannot exceed it in any pair are pruned.
* With a strength threshold, each movie's heaviest users are deferred from the self-join. They are
  too few to push a pair over the threshold alone, so they are looked up afterwards, only for pairs
  that are already close enough. Only their few highly duplicated cells are joined up front.
* The remaining heavy-user cells use a tiled join to spread the skew across the cluster.

In a large catalogue, the users in one task share few pairs, so map-side aggregation barely reduces
the shuffle. Large runs therefore shuffle *stripes* (for each movie, the rest of each user's history
as compact arrays) and evaluate the terms on the reduce side.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    posexplode,
    sort_array,
    struct,
)

from reelkin.operators.frames import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    union_all,
)
from reelkin.operators.ranking import MAX_PUSHDOWN_LIMIT, top_k
from reelkin.operators.ratings import RATING_KEY, count_ratings_per_movie
from reelkin.operators.tiles import (
    partitioned_join,
    estimate_num_partitions,
    tiled_join,
)
from reelkin.session import shuffle_partitions, with_shuffle_partitions
from reelkin.storage.folders import materialize, materialize_measured

PAIR_KEY = ["movie_a", "movie_b"]

# Below this strength threshold or co-rating count, pruning low-support movies costs more than
# it saves.
_PRUNE_MIN_STRENGTH = 20
_PRUNE_MIN_CO_RATINGS = 10_000_000
# If a heavy user has at most this many cells with duplicates, all of them are joined up front.
_FEW_REPEATED_CELLS_THRESHOLD = 64
# Below this co-rating count, finding the hot movies costs more than stripes save.
_STRIPES_MIN_CO_RATINGS = 10_000_000


@dataclass(frozen=True)
class PairSums:
    """SQL expressions that define a pairwise aggregation.

    ``cell`` aggregates the rows of one user and movie, and must include ``n``, the number of rows
    the cell represents. ``terms`` defines a user's contribution to a pair in terms of cells ``a``
    (the lower movie id) and ``b``, and must include ``strength``. ``relative`` adds cell columns
    derived from ``means``, each of which is the ratio of the per-user sums of two cell columns.
    If ``drawn`` names a cell column, only pairs where it is true for at least one cell are
    generated. ``implied`` defines columns that can usually be derived from a cell's other columns.
    Stripes omit them wherever the derived values match.
    """

    cell: Mapping[str, str]
    terms: Mapping[str, str]
    relative: Mapping[str, str] = field(default_factory=dict)
    means: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    drawn: str | None = None
    implied: Mapping[str, str] = field(default_factory=lambda: {"n": "1L"})

    def __or__(self, other: "PairSums") -> "PairSums":
        """Merge two definitions so that both are computed in a single pass."""
        attrs = ("cell", "terms", "relative", "means", "implied")
        return PairSums(
            **{attr: {**getattr(self, attr), **getattr(other, attr)} for attr in attrs}
        )


@dataclass(frozen=True)
class Pairing:
    """Partitioning and skew-handling options. None of them affects the result.

    ``partitions`` is the partition count for the self-join on users, and the minimum for the
    pair shuffle. By default it is estimated from the co-rating count.

    Users with more than ``heavy_rows`` rows are heavy. Up to ``deferred_share`` of the strength
    threshold is deferred to lookups: a higher share joins fewer heavy users but checks more
    candidates. ``prune`` enables pruning of low-support movies and ``stripes`` enables stripe
    aggregation; by default each is used when likely to help. Movies with more than ``hit_rows``
    rows are treated as hot keys and receive no stripes.
    """

    partitions: int | None = None
    heavy_rows: int = 2048
    deferred_share: float = 0.5
    prune: bool | None = None
    stripes: bool | None = None
    hit_rows: int = 16_384


# Strength as the number of distinct users who rated both movies.
SHARED_USERS = PairSums(cell={"n": "max(1L)"}, terms={"strength": "a.n * b.n"})
# Strength as the number of co-ratings.
CO_RATINGS = PairSums(cell={"n": "count(*)"}, terms={"strength": "a.n * b.n"})


def compute_pair_sums(
    ratings: DataFrame,
    sums: PairSums,
    strength_gt: int = 0,
    pairing: Pairing = Pairing(),
) -> DataFrame:
    """Sum the terms for each pair ``movie_a < movie_b`` with strength above ``strength_gt``.

    ``ratings`` is scanned more than once, first to estimate the join size.
    """
    light_cells, heavy_cells, n_light_co_ratings = _split_light_and_heavy_cells(
        ratings, sums, (), strength_gt, pairing
    )
    co_rated_dfs = [_self_join_copartitioned(light_cells, sums)]
    deferral_budget = min(
        int(strength_gt * pairing.deferred_share), strength_gt, MAX_PUSHDOWN_LIMIT
    )
    deferred = None
    if heavy_cells is not None:
        if deferral_budget > 0:
            heavy_cells, repeated_dfs = _split_repeated_cells(
                heavy_cells, deferral_budget, pairing
            )
            co_rated_dfs += [_filter_sampled(df, sums) for df in repeated_dfs]
            deferred = _find_deferrable_cells(heavy_cells, deferral_budget)
        non_deferred = (
            heavy_cells
            if deferred is None
            else heavy_cells.join(deferred, RATING_KEY, "anti")
        )
        co_rated_dfs.append(
            _self_join_tiled(non_deferred, ["movie_id"], pairing, sums.drawn)
        )

    term_dfs = [evaluate_pair_terms(df, sums.terms) for df in co_rated_dfs]
    partitions = max(map(shuffle_partitions, co_rated_dfs))
    auto_use_stripes = (
        pairing.stripes is None and n_light_co_ratings >= _STRIPES_MIN_CO_RATINGS
    )
    if (pairing.stripes or auto_use_stripes) and not sums.drawn:
        totals = _aggregate_stripes(
            light_cells,
            term_dfs[1:],
            _find_hot_movies(ratings, pairing),
            sums,
            partitions,
        )
    else:
        totals = aggregate_pair_terms(
            with_shuffle_partitions(union_all(term_dfs), partitions)
        )
    if deferred is not None:
        candidates = totals.filter(col("strength") > strength_gt - deferral_budget)
        totals = _add_deferred_sums(
            candidates, deferred, heavy_cells, sums, strength_gt
        )
    return totals.filter(col("strength") > strength_gt)


def join_co_rated_cells(
    ratings: DataFrame,
    sums: PairSums,
    apart: Sequence[str] = (),
    pairing: Pairing = Pairing(),
) -> DataFrame:
    """Return ``user_id`` and cells ``a`` and ``b`` for every pair of movies a user rated.

    ``apart`` lists extra grouping columns; rows that differ in them stay in separate cells.
    """
    light_cells, heavy_cells, _ = _split_light_and_heavy_cells(
        ratings, sums, apart, 0, pairing
    )
    joined = _self_join_copartitioned(light_cells, sums)
    if heavy_cells is None:
        return joined
    return joined.union(
        _self_join_tiled(heavy_cells, ["movie_id", *apart], pairing, sums.drawn)
    )


def find_co_raters(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ``user_id`` and cells ``a`` and ``b`` for the given pairs only.

    Each pair is joined on the movie with fewer raters first, so the less popular movie bounds
    the cost. ``cells`` is scanned several times.
    """
    rater_counts = cells.groupBy("movie_id").agg(count("*").alias("audience"))
    smaller_side = join_to_both_movies(
        pairs.select(PAIR_KEY), rater_counts, "audience"
    ).selectExpr(
        *PAIR_KEY, "if(audience_a <= audience_b, movie_a, movie_b) AS movie_id"
    )
    return _join_other_cell(
        smaller_side.join(_pack_cell_struct(cells), "movie_id"), cells
    )


def count_shared_users(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count the users linked to both movies as ``n_shared``, omitting pairs with none."""
    return sum_by_pair(find_co_raters(pairs, links), {"n_shared": "1L"})


def aggregate_to_cells(
    ratings: DataFrame, sums: PairSums, apart: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ratings into cells, grouping by user, movie and the ``apart`` columns."""
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in sums.cell.items()]
    return ratings.groupBy(*RATING_KEY, *apart).agg(*agg_exprs)


def build_all_cells(ratings: DataFrame, sums: PairSums) -> DataFrame:
    """Build all cells, including the columns derived from per-user means."""
    cells = aggregate_to_cells(ratings, sums)
    return _apply_user_means(cells, sums) if sums.relative else cells


def build_cells_for_movies(
    ratings: DataFrame, sums: PairSums, movies: DataFrame
) -> DataFrame:
    """Build the cells for ``movies``, computing any user means over all of a user's ratings."""
    if not sums.relative:
        return aggregate_to_cells(semi_join(ratings, movies), sums)
    return semi_join(build_all_cells(ratings, sums), movies)


def compact_cell_struct(sums: PairSums) -> Column:
    """Pack a cell into a struct for shuffling, omitting implied columns when derivable."""
    explicit_cols = [
        name for name in (*sums.cell, *sums.relative) if name not in sums.implied
    ]
    return struct(*explicit_cols, _implied_overrides(sums).alias("unusual"))


def with_implied_columns(cells: DataFrame, sums: PairSums) -> DataFrame:
    """Restore the implied columns from the fields of a compact cell."""
    implied_cols = {
        name: expr(f"if(unusual IS NULL, {sql}, unusual.{name})")
        for name, sql in sums.implied.items()
    }
    return cells.withColumns(implied_cols)


def sum_by_pair(co_rated: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    """Evaluate SQL terms over cells ``a`` and ``b`` and sum them per movie pair."""
    return aggregate_pair_terms(evaluate_pair_terms(co_rated, terms))


def evaluate_pair_terms(co_rated: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    """Select the pair key and each SQL term for every row of cells ``a`` and ``b``."""
    term_exprs = [f"{sql} AS {name}" for name, sql in terms.items()]
    return co_rated.selectExpr(
        "a.movie_id AS movie_a", "b.movie_id AS movie_b", *term_exprs
    )


def aggregate_pair_terms(terms: DataFrame) -> DataFrame:
    """Sum all non-key columns per movie pair."""
    sum_exprs = [
        expr(f"sum({name}) AS {name}") for name in terms.columns if name not in PAIR_KEY
    ]
    return terms.groupBy(PAIR_KEY).agg(*sum_exprs)


def find_supported_movies(ratings: DataFrame, strength_gt: int) -> DataFrame:
    """Return a superset of the movies that have a pair with strength above ``strength_gt``.

    A row's contribution to any pair is at most its user's maximum row count for a single movie.
    Summing this over a movie's ``n_rows`` rows gives ``reach``, an upper bound on pair strength.
    """
    repeated_cells = aggregate_to_cells(ratings, CO_RATINGS).filter("n > 1")
    max_repeats = materialize(
        repeated_cells.groupBy("user_id").agg(F.max("n").alias("most"))
    )
    by_movie = lookup_join(ratings, max_repeats, "user_id", "left").groupBy("movie_id")
    movies = by_movie.agg(
        expr("count(*) AS n_rows"), expr("sum(coalesce(most, 1)) AS reach")
    )
    return materialize(movies.filter(col("reach") > strength_gt))


def join_to_both_movies(
    pairs: DataFrame, per_movie: DataFrame, column: str
) -> DataFrame:
    """Left-join ``column`` for both movies, as ``<column>_a`` and ``<column>_b``."""
    for side in "ab":
        lookup = per_movie.selectExpr(
            f"movie_id AS movie_{side}", f"{column} AS {column}_{side}"
        )
        pairs = lookup_join(pairs, lookup, f"movie_{side}", "left")
    return pairs


def _split_light_and_heavy_cells(
    ratings: DataFrame,
    sums: PairSums,
    apart: Sequence[str],
    strength_gt: int,
    pairing: Pairing,
) -> tuple[DataFrame, DataFrame | None, float]:
    """Return light-user cells, heavy-user cells (or ``None``) and estimated light co-ratings.

    The light cells are partitioned by user and retain the user mean columns.
    """
    user_counts = ratings.groupBy("user_id").agg(count("*").alias("n_rows"))
    n_light_co_ratings, max_user_rows = user_counts.selectExpr(
        f"sum(n_rows / 2 * n_rows) FILTER (WHERE n_rows <= {pairing.heavy_rows})",
        "max(n_rows)",
    ).first()
    has_heavy_users = (max_user_rows or 0) > pairing.heavy_rows
    is_large = has_heavy_users or (n_light_co_ratings or 0) >= _PRUNE_MIN_CO_RATINGS
    auto_prune = is_large and strength_gt >= _PRUNE_MIN_STRENGTH
    if pairing.prune or (pairing.prune is None and auto_prune):
        ratings = _prune_weak_movies(
            ratings, strength_gt, keep_for_means=bool(sums.relative)
        )

    heavy_cells = None
    if has_heavy_users:
        heavy_users = materialize(
            user_counts.filter(col("n_rows") > pairing.heavy_rows)
        )
        heavy_cells = aggregate_to_cells(
            lookup_join(ratings, heavy_users, "user_id", "semi"), sums, apart
        )
        if sums.relative:
            heavy_cells = _apply_user_means(heavy_cells, sums)
        heavy_cells = materialize(heavy_cells.filter("movie_id IS NOT NULL"))
        ratings = lookup_join(ratings, heavy_users, "user_id", "anti")

    partitions = pairing.partitions or estimate_num_partitions(
        ratings.sparkSession, n_light_co_ratings or 0
    )
    light_cells = aggregate_to_cells(
        ratings.repartition(partitions, "user_id"), sums, apart
    )
    if sums.relative:
        mean_exprs = _user_mean_exprs(sums, over="OVER (PARTITION BY user_id)")
        light_cells = _with_mean_relative_columns(
            light_cells.selectExpr("*", *mean_exprs), sums
        )
    return (
        with_shuffle_partitions(light_cells, partitions),
        heavy_cells,
        n_light_co_ratings or 0,
    )


def _user_mean_exprs(sums: PairSums, over: str = "") -> list[str]:
    return [
        f"try_divide(sum({total}) {over}, sum({n}) {over}) AS {name}"
        for name, (total, n) in sums.means.items()
    ]


def _apply_user_means(cells: DataFrame, sums: PairSums) -> DataFrame:
    means = cells.groupBy("user_id").agg(*map(expr, _user_mean_exprs(sums)))
    return _with_mean_relative_columns(lookup_join(cells, means, "user_id"), sums).drop(
        *sums.means
    )


def _with_mean_relative_columns(cells: DataFrame, sums: PairSums) -> DataFrame:
    """Add the columns that depend on the user's means."""
    return cells.withColumns({name: expr(sql) for name, sql in sums.relative.items()})


def _prune_weak_movies(
    ratings: DataFrame, strength_gt: int, keep_for_means: bool
) -> DataFrame:
    """Drop ratings of movies that cannot exceed the strength threshold.

    With ``keep_for_means``, those rows get a null ``movie_id`` instead, so they still count
    towards user means but form no pairs.
    """
    supported = find_supported_movies(ratings, strength_gt).select("movie_id", "reach")
    if not keep_for_means:
        return lookup_join(ratings, supported, "movie_id", "semi")
    joined = lookup_join(ratings, supported, "movie_id", "left")
    return joined.withColumn(
        "movie_id", expr("if(reach IS NULL, NULL, movie_id)")
    ).drop("reach")


def _find_hot_movies(ratings: DataFrame, pairing: Pairing) -> DataFrame:
    """Return the movies with more than ``hit_rows`` ratings.

    There is at most one per ``hit_rows`` ratings, so the result is small enough to broadcast.
    """
    hot_movies = count_ratings_per_movie(ratings).filter(
        col("n_ratings") > pairing.hit_rows
    )
    return broadcast(materialize(hot_movies.selectExpr("movie_id", "true AS is_hit")))


def _aggregate_stripes(
    light_cells: DataFrame,
    heavy_terms: list[DataFrame],
    hot_movies: DataFrame,
    sums: PairSums,
    partitions: int,
) -> DataFrame:
    """Sum the terms per pair, partitioning by ``owner``, the hash of the lower non-hot movie id.

    Pairs of two hot movies are partitioned by both ids and benefit from map-side aggregation.
    Their terms and those of heavy users are precomputed and shuffled with the stripes as ``given``.
    """
    hot_pair_sums = sum_by_pair(
        _self_join_copartitioned(
            light_cells.join(hot_movies, "movie_id", "semi"), sums
        ),
        sums.terms,
    )
    precomputed = join_to_both_movies(
        union_all([hot_pair_sums, *heavy_terms]), hot_movies, "is_hit"
    ).selectExpr(
        "CASE WHEN is_hit_a IS NULL THEN hash(movie_a) WHEN is_hit_b IS NULL THEN hash(movie_b) "
        "ELSE hash(movie_a, movie_b) END AS owner",
        "array(movie_a, movie_b) AS all_movie_id",
        f"struct({', '.join(sums.terms)}) AS given",
    )
    combined = _build_stripes(light_cells, hot_movies, sums).unionByName(
        precomputed, allowMissingColumns=True
    )
    # Double the partition count because each task holds both partial and final aggregates.
    repartitioned = with_shuffle_partitions(combined, partitions).repartition(
        2 * partitions, "owner"
    )
    # Use flat columns: building two structs per co-rating costs more than evaluating its terms.
    flat_terms = {
        name: re.sub(r"\b([ab])\.", r"\1_", sql) for name, sql in sums.terms.items()
    }
    sum_exprs = [
        expr(f"sum(if(given IS NULL, {sql}, given.{name})) AS {name}")
        for name, sql in flat_terms.items()
    ]
    return (
        _explode_stripes(repartitioned, sums)
        .groupBy("owner", *PAIR_KEY)
        .agg(*sum_exprs)
        .drop("owner")
    )


def _stripe_fields(sums: PairSums) -> list[str]:
    """List the cell fields stored in a stripe. ``unusual`` is null if the implied values match."""
    return [
        "movie_id",
        *(name for name in sums.cell if name not in sums.implied),
        "unusual",
    ]


def _implied_overrides(sums: PairSums) -> Column:
    matches_implied = " AND ".join(
        f"{name} <=> ({sql})" for name, sql in sums.implied.items()
    )
    return expr(f"if({matches_implied}, NULL, struct({', '.join(sums.implied)}))")


def _build_stripes(
    light_cells: DataFrame, hot_movies: DataFrame, sums: PairSums
) -> DataFrame:
    """Build stripes as ``all_<field>`` arrays: the owner cell, then the cells it pairs with."""
    fields = _stripe_fields(sums)
    cells = light_cells.filter("movie_id IS NOT NULL").join(
        hot_movies, "movie_id", "left"
    )
    by_user = cells.withColumn("unusual", _implied_overrides(sums)).groupBy(
        "user_id", *sums.means
    )
    histories = by_user.agg(
        sort_array(collect_list(struct("is_hit", *fields))).alias("cells"),
        expr("int(count(*) - greatest(count(is_hit), 1)) AS n_owners"),
    )
    array_exprs = [f"cells.{name} AS all_{name}" for name in fields]
    # Referencing the arrays here makes Spark build them once per user instead of once per stripe.
    starts_expr = f"sequence(1, least(n_owners, {', '.join(f'size(all_{name})' for name in fields)}))"
    slice_exprs = [
        f"slice(all_{name}, start, size(all_{name})) AS all_{name}" for name in fields
    ]
    return (
        histories.filter("n_owners > 0")
        .selectExpr(*sums.means, "n_owners", *array_exprs)
        .withColumn("start", explode(expr(starts_expr)))
        .selectExpr("hash(all_movie_id[start - 1]) AS owner", *sums.means, *slice_exprs)
    )


def _explode_stripes(stripes: DataFrame, sums: PairSums) -> DataFrame:
    """Pair each stripe's first cell with the rest, as ``a_*`` and ``b_*`` in movie id order."""
    exploded = stripes.select("*", posexplode("all_movie_id").alias("place", "partner"))
    exploded = exploded.filter("place > 0")
    for side, indices in (("a", "0, place"), ("b", "place, 0")):
        index_expr = f"if(all_movie_id[0] < partner, {indices})"
        field_cols = {
            name: expr(f"all_{name}[{index_expr}]") for name in _stripe_fields(sums)
        }
        exploded = _with_mean_relative_columns(
            with_implied_columns(exploded.withColumns(field_cols), sums), sums
        )
        side_cols = {
            f"{side}_{name}": col(name)
            for name in ("movie_id", *sums.cell, *sums.relative)
        }
        exploded = exploded.withColumns(side_cols | {f"movie_{side}": col("movie_id")})
    return exploded


def _self_join_copartitioned(cells: DataFrame, sums: PairSums) -> DataFrame:
    """Self-join cells that are already partitioned by user. Both sides reuse the same shuffle."""
    cells = cells.drop(*sums.means)
    left_filter_col = sums.drawn
    left_cells = cells.filter(left_filter_col) if left_filter_col else cells
    return _canonicalize_pairs(
        partitioned_join(left_cells, cells, ["user_id"]), left_filter_col
    )


def _self_join_tiled(
    cells: DataFrame,
    spread_by: list[str],
    pairing: Pairing,
    left_filter_col: str | None,
) -> DataFrame:
    joined = tiled_join(
        cells.filter(left_filter_col) if left_filter_col else cells,
        cells,
        ["user_id"],
        spread_by,
        tile_side=max(1, pairing.heavy_rows // 2),
        partitions=pairing.partitions,
    )
    return _canonicalize_pairs(joined, left_filter_col)


def _canonicalize_pairs(joined: DataFrame, left_filter_col: str | None) -> DataFrame:
    """Deduplicate a self-join so that each pair of cells appears once, in movie id order.

    Side ``a`` of the input holds all cells, or only those where ``left_filter_col`` is true.
    """
    is_ordered = "a.movie_id < b.movie_id"
    if left_filter_col is None:
        return joined.filter(is_ordered)
    return joined.filter(
        f"{is_ordered} OR a.movie_id > b.movie_id AND NOT b.{left_filter_col}"
    ).selectExpr(
        "user_id", f"if({is_ordered}, a, b) AS a", f"if({is_ordered}, b, a) AS b"
    )


def _filter_sampled(co_rated: DataFrame, sums: PairSums) -> DataFrame:
    return (
        co_rated.filter(f"a.{sums.drawn} OR b.{sums.drawn}") if sums.drawn else co_rated
    )


def _split_repeated_cells(
    cells: DataFrame, deferral_budget: int, pairing: Pairing
) -> tuple[DataFrame, list[DataFrame]]:
    """Split off highly duplicated cells, returning the other cells and any split-off co-ratings.

    The bound on a cell's contribution grows with its user's maximum duplicate count, so one
    highly duplicated rating would prevent all of that user's cells from being deferred. Joining
    that one cell separately takes linear time.
    """
    repeat_counts = (
        cells.filter("n > 1").groupBy("user_id").agg(count("*").alias("n_repeated"))
    )
    repeat_users, n_repeat_users = materialize_measured(repeat_counts)
    if not n_repeat_users:
        return cells, []
    split_condition = f"n > 1 AND (n_repeated <= {_FEW_REPEATED_CELLS_THRESHOLD} OR n > sqrt({deferral_budget}))"
    flagged = lookup_join(cells, repeat_users, "user_id", "left").withColumn(
        "apart", expr(split_condition)
    )
    flagged = materialize(flagged.drop("n_repeated"))
    co_rated = _self_join_tiled(flagged, ["movie_id"], pairing, "apart")
    return flagged.filter("NOT apart").drop("apart"), [co_rated]


def _find_deferrable_cells(cells: DataFrame, deferral_budget: int) -> DataFrame | None:
    """Select each movie's heaviest-user cells, adding at most ``deferral_budget`` to any pair.

    All movies rank users in the same order. For any pair, the movie that defers further down that
    order therefore defers every shared user that the other does, so the pair's strength is
    undercounted by at most that movie's ``slack``. Returns ``None`` if no cell can be deferred.
    """
    user_stats = cells.groupBy("user_id").agg(
        count("*").alias("n_movies"), F.max("n").alias("most")
    )
    heaviest = top_k(
        lookup_join(cells, user_stats, "user_id"),
        ["movie_id"],
        [desc("n_movies"), "user_id"],
        deferral_budget,
    )
    slack = F.sum(expr("double(n) * most")).over(
        Window.partitionBy("movie_id").orderBy("rank")
    )
    within_budget = heaviest.select(*RATING_KEY, slack.alias("slack")).filter(
        col("slack") <= deferral_budget
    )
    deferred, n_deferred = materialize_measured(within_budget)
    return deferred if n_deferred else None


def _add_deferred_sums(
    partial_sums: DataFrame,
    deferred: DataFrame,
    cells: DataFrame,
    sums: PairSums,
    strength_gt: int,
) -> DataFrame:
    """Add the deferred users' terms to the pairs that could still exceed the threshold."""
    slack = deferred.groupBy("movie_id").agg(F.max("slack").alias("slack"))
    slack = broadcast_if_small(*materialize_measured(slack))
    eligible = join_to_both_movies(partial_sums, slack, "slack").filter(
        f"strength + greatest(slack_a, slack_b, 0) > {strength_gt}"
    )
    candidates = materialize(eligible.select(partial_sums.columns))
    pair_movies = candidates.select(
        *PAIR_KEY, explode(array(*PAIR_KEY)).alias("movie_id")
    )
    one_side = pair_movies.join(
        _pack_cell_struct(cells.join(deferred, RATING_KEY, "semi")), "movie_id"
    )
    # Deduplicate, since a user deferred for both movies matches on both sides of the pair.
    deferred_co_rated = _join_other_cell(one_side, cells).distinct()
    return aggregate_pair_terms(
        candidates.union(
            evaluate_pair_terms(_filter_sampled(deferred_co_rated, sums), sums.terms)
        )
    )


def _pack_cell_struct(cells: DataFrame, name: str = "cell") -> DataFrame:
    fields = [column for column in cells.columns if column != "user_id"]
    return cells.select(*RATING_KEY, struct(*fields).alias(name))


def _join_other_cell(one_side: DataFrame, cells: DataFrame) -> DataFrame:
    """Given a user's ``cell`` for one movie of a pair, join their cell for the other movie."""
    rekeyed = one_side.withColumn(
        "movie_id", expr("if(movie_id = movie_a, movie_b, movie_a)")
    )
    return rekeyed.join(_pack_cell_struct(cells, "other"), RATING_KEY).selectExpr(
        "user_id",
        "if(movie_id = movie_b, cell, other) AS a",
        "if(movie_id = movie_b, other, cell) AS b",
    )
