"""Test indexed tag neighbor search against a brute-force all-pairs comparison."""

import random
from collections import Counter
from unittest import mock

import pytest

from reelkin.operators import cold_start
from reelkin.operators.cold_start import find_tag_neighbors
from reelkin.operators.tiles import tiled_join
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("most_indexed_tags", [0, 2, 6])
def test_tag_neighbors_match_brute_force(spark, most_indexed_tags):
    rng = random.Random(2)
    tag_counts = {
        movie: Counter(rng.choices("AAAABBCDEFGH", k=rng.randint(1, 7)))
        for movie in range(400)
    }
    popularity = {movie: rng.randint(0, 20) for movie in tag_counts}

    def get_top_neighbors(movie: int) -> list[tuple]:
        overlaps = {
            other: sum(
                count * other_counts[tag] for tag, count in tag_counts[movie].items()
            )
            for other, other_counts in tag_counts.items()
            if other != movie
        }
        ranked = sorted(
            overlaps, key=lambda other: (-overlaps[other], -popularity[other], other)
        )
        return [
            (movie, other, overlaps[other], popularity[other], rank)
            for rank, other in enumerate(ranked[:3], start=1)
            if overlaps[other]
        ]

    rows = [
        (movie, *tag, popularity[movie])
        for movie, counts in tag_counts.items()
        for tag in counts.items()
    ]
    tags = make_df(
        spark, "movie_id bigint, tag string, copies bigint, n_ratings bigint", rows
    )
    actual = find_tag_neighbors(
        tags.selectExpr("*", "n_ratings <= 15 AS wanted"), 3, most_indexed_tags
    )
    expected = [
        row
        for movie in tag_counts
        if popularity[movie] <= 15
        for row in get_top_neighbors(movie)
    ]
    assert collect_sorted_rows(actual) == sorted(expected)


def test_shared_tags_do_not_cause_all_pairs_join(spark):
    """All movies share eight tags. Non-target movies have up to ten more, one per set ID bit."""
    movies = spark.range(2000).selectExpr("id", "id < 1000 OR id = 1999 AS wanted")
    set_bits_sql = "filter(sequence(0, 9), bit -> NOT wanted AND getbit(id, bit) = 1)"
    tags = movies.selectExpr(
        "id AS movie_id",
        f"explode(split('ABCDEFGH', '') || CAST({set_bits_sql} AS array<string>)) AS tag",
        "1L AS copies",
        "id AS n_ratings",
        "wanted",
    )
    joins = []

    def record_join(*args):
        joins.append(tiled_join(*args))
        return joins[-1]

    with mock.patch.object(cold_start, "tiled_join", record_join):
        actual = find_tag_neighbors(tags, 2)
    assert sum(join.count() for join in joins) < 200
    assert collect_sorted_rows(
        actual.filter("movie_id IN (0, 1999)")["movie_id", "rank", "neighbor_id"]
    ) == [
        (0, 1, 1999),
        (0, 2, 1998),
        (1999, 1, 1998),
        (1999, 2, 1997),
    ]
