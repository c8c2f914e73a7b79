"""Approximate aggregations and similarity searches that avoid enumerating every co-rating.

All sampling hashes the user ID, so results are deterministic across runs and task retries.
"""

import random
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
)

from reelkin.functions.scores import jaccard, round_to_nine_decimals
from reelkin.operators.frames import lookup_join, semi_join
from reelkin.operators.pairs import (
    CO_RATINGS,
    PAIR_KEY,
    Pairing,
    PairSums,
    join_to_both_movies,
    find_co_raters,
    aggregate_to_cells,
    count_shared_users,
    compute_pair_sums,
    sum_by_pair,
    find_supported_movies,
)
from reelkin.operators.ratings import (
    RATING_KEY,
    get_distinct_links,
    average_per_user_movie,
)
from reelkin.operators.similarity import (
    METRICS,
    compute_rating_offset,
    score,
    build_metric_sums,
)
from reelkin.storage.folders import materialize

# Deterministic per-user value, uniformly distributed in [0, 1).
_UNIFORM_HASH_SQL = "shiftrightunsigned(xxhash64(user_id), 11) / pow(2, 53)"

RATERS_PER_MOVIE = 4000


def estimate_audience_stats(ratings: DataFrame, precision: int = 12) -> DataFrame:
    """Return each movie's ``n_ratings``, ``n_raters`` and estimated ``n_partners``.

    A movie's partners are its co-rated movies, the union of its raters' histories. Each history is
    a HyperLogLog sketch of at most ``2 ** precision`` registers, so cost is linear in the ratings.
    """
    cells = materialize(aggregate_to_cells(ratings, CO_RATINGS))
    sketches = cells.groupBy("user_id").agg(
        hll_sketch_agg("movie_id", precision).alias("seen")
    )
    by_movie = lookup_join(cells, sketches, "user_id").groupBy("movie_id")
    return by_movie.agg(
        F.sum("n").alias("n_ratings"),
        count("*").alias("n_raters"),
        expr("greatest(hll_sketch_estimate(hll_union_agg(seen)) - 1, 0) AS n_partners"),
    )


def build_sampled_sums(exact_sums: PairSums, raters_per_movie: int) -> PairSums:
    """Build unbiased estimators of ``exact_sums``. Ratings must include their movie's ``n_rows``.

    Cells are sampled before the join at a per-movie rate, and only sampled cells generate
    co-ratings. A co-rating therefore has the inclusion probability of its less-rated movie, and is
    weighted by the inverse. Duplicate rows raise a rater's probability in line with their weight.
    """
    probability = f"least({raters_per_movie} / max(n_rows) * count(*) * count(*), 1)"
    return replace(
        exact_sums,
        cell={
            **exact_sums.cell,
            "chance": probability,
            "drawn": f"max({_UNIFORM_HASH_SQL}) < {probability}",
        },
        terms={
            name: f"{sql} / greatest(a.chance, b.chance)"
            for name, sql in exact_sums.terms.items()
        },
        drawn="drawn",
    )


def estimate_similarities(
    ratings: DataFrame,
    metric: str,
    strength_gt: int,
    raters_per_movie: int = RATERS_PER_MOVIE,
) -> DataFrame:
    """Estimate ``similarities`` by pruning low-support movies and sampling each movie's raters.

    Results are exact for pairs where either movie has at most ``raters_per_movie`` raters. Pairs
    of popular movies aggregate at most roughly that many co-ratings.
    """
    sampled_sums = build_sampled_sums(
        build_metric_sums([metric], compute_rating_offset(ratings, [metric])),
        raters_per_movie,
    )
    supported = lookup_join(
        ratings, find_supported_movies(ratings, strength_gt), "movie_id"
    )
    totals = compute_pair_sums(
        supported, sampled_sums, strength_gt, Pairing(prune=False)
    )
    strength = expr("bigint(rint(strength)) AS strength")
    return totals.select(*PAIR_KEY, score(metric).alias("score"), strength)


def estimate_score_quantiles(
    scores: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return ``metric``, ``pct``, ``score`` and ``n_pairs``, with rank error ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantile_aggs = [
        percentile_approx(name, fractions, accuracy).alias(name) for name in METRICS
    ]
    summary = scores.agg(count("*").alias("n_pairs"), *quantile_aggs).filter(
        "n_pairs > 0"
    )
    quantiles = arrays_zip(lit(list(percentiles)).alias("pct"), "score")
    unpivoted = summary.unpivot("n_pairs", list(METRICS), "metric", "score")
    return unpivoted.select("metric", inline(quantiles), "n_pairs")


def find_shared_audience_pairs(
    ratings: DataFrame, shared_gt: int, min_jaccard: float, n_bands: int = 32
) -> DataFrame:
    """Find pairs whose audiences reach ``min_jaccard``, with exact ``n_shared`` and ``jaccard``.

    Candidates come from MinHash LSH with two hashes per band. A pair with Jaccard 0.5 collides in
    a quarter of the bands on average, and is missed about 1 time in 900 by colliding in fewer than
    two of 32. Identical audiences collide in every band.
    """
    # Multiplying a hash by an odd number mod 2**32 permutes the users, far cheaper than rehashing.
    rng = random.Random(0)
    minhashes = [
        f"min(hashed * {rng.getrandbits(31) | 1}L & 4294967295)"
        for _ in range(2 * n_bands)
    ]
    buckets = ", ".join(
        f"xxhash64({a}, {b})" for a, b in zip(minhashes[::2], minhashes[1::2])
    )
    hashed = ratings.selectExpr(
        "movie_id", "shiftrightunsigned(xxhash64(user_id), 32) AS hashed"
    )
    signatures = hashed.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), expr(f"array({buckets}) AS buckets")
    )
    # Treat each LSH bucket as a user, so a pair's strength is its number of matching bands.
    bucketed = materialize(signatures.filter(col("n_ratings") > shared_gt))
    bucketed = bucketed.selectExpr("explode(buckets) AS user_id", "movie_id")
    matches_gt = max(int(n_bands * min_jaccard**2 / 4) - 1, 0)
    candidates = materialize(
        compute_pair_sums(bucketed, CO_RATINGS, matches_gt, Pairing(deferred_share=1.0))
    )

    raters = materialize(
        get_distinct_links(_filter_to_pair_movies(ratings, candidates))
    )
    shared_counts = count_shared_users(candidates, raters).filter(
        col("n_shared") > shared_gt
    )
    return with_jaccard(shared_counts, raters).filter(col("jaccard") >= min_jaccard)


def with_jaccard(pairs: DataFrame, raters: DataFrame) -> DataFrame:
    """Add ``jaccard`` to pairs, from their ``n_shared`` and each movie's distinct ``raters``."""
    audience_sizes = raters.groupBy("movie_id").agg(count("*").alias("audience"))
    similarity = jaccard(col("n_shared"), col("audience_a"), col("audience_b"))
    with_sizes = join_to_both_movies(pairs, audience_sizes, "audience")
    return with_sizes.select(*pairs.columns, similarity.alias("jaccard"))


def find_strongest_pairs(ratings: DataFrame, share_denominator: int) -> DataFrame:
    """Find heavy-hitter pairs with at least ``1 / share_denominator`` of all co-ratings.

    The total, returned as ``total_strength``, is derived from per-user counts alone. Only the few
    movies with enough ratings to reach the threshold are paired, and their counts are exact.
    """
    total = count_user_activity(ratings).agg(F.sum("n_co_ratings")).first()[0] or 0
    strongest = compute_pair_sums(
        ratings, CO_RATINGS, max(total - 1, 0) // share_denominator, Pairing(prune=True)
    )
    return strongest.withColumn("total_strength", lit(total).cast("bigint"))


def count_user_activity(ratings: DataFrame) -> DataFrame:
    """Count each user's ``n_ratings`` and ``n_co_ratings`` without generating any pairs."""
    # Use decimals: with very many duplicates, the pair counts overflow 64 bits before subtraction.
    all_pairs = "CAST(sum(n) AS decimal(18)) * (sum(n) - 1)"
    same_movie_pairs = (
        "coalesce(sum(CAST(n AS decimal(18)) * (n - 1)) FILTER (WHERE n > 1), 0)"
    )
    by_user = aggregate_to_cells(ratings, CO_RATINGS).groupBy("user_id")
    return by_user.agg(
        F.sum("n").alias("n_ratings"),
        expr(f"({all_pairs} - {same_movie_pairs}) DIV 2 AS n_co_ratings"),
    )


def estimate_full_vector_cosines(
    ratings: DataFrame, min_score: float, raters_per_movie: int = 48
) -> DataFrame:
    """Find pairs whose full rating vectors have a cosine ``score`` of at least ``min_score``.

    Each unit vector is downsampled to about ``raters_per_movie`` entries, with probability
    proportional to their squares (threshold sampling; Daliri et al., VLDB 2024). This removes
    popular movies from nearly every user's history before pairs are generated. Candidate pairs are
    then rescored exactly.
    """
    means = materialize(average_per_user_movie(ratings, "value"))
    norms = materialize(
        means.groupBy("movie_id").agg(expr("sqrt(sum(value * value)) AS norm"))
    )
    normalized = lookup_join(means, norms.filter("norm > 0"), "movie_id")
    normalized = normalized.selectExpr(*RATING_KEY, "value / norm AS value")
    sample = normalized.filter(
        f"{_UNIFORM_HASH_SQL} < {raters_per_movie} * value * value"
    )
    probability = (
        f"least({raters_per_movie} * least(a.value * a.value, b.value * b.value), 1)"
    )
    cell_aggs = {"n": "count(*)", "value": "sum(value)"}
    estimator = PairSums(
        cell_aggs,
        {"strength": "a.n * b.n", "dot": f"a.value * b.value / {probability}"},
    )
    candidates = materialize(
        compute_pair_sums(sample, estimator).filter(col("dot") >= 0.65 * min_score)
    )
    co_ratings = find_co_raters(
        candidates, materialize(_filter_to_pair_movies(normalized, candidates))
    )
    dot_products = sum_by_pair(co_ratings, {"dot": "a.value * b.value"})
    scored = dot_products.select(
        *PAIR_KEY, round_to_nine_decimals(col("dot")).alias("score")
    )
    return scored.filter(col("score") >= min_score)


def _filter_to_pair_movies(df: DataFrame, pairs: DataFrame) -> DataFrame:
    movie_ids = pairs.select(explode(array(*PAIR_KEY)).alias("movie_id"))
    return semi_join(df, movie_ids)
