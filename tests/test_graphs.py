"""Test graph algorithms on graphs with known results."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest

from reelkin.operators import itemsets
from reelkin.operators.bipartite import dense_core
from reelkin.operators.communities import find_communities
from reelkin.operators.graph import (
    connected_components,
    compute_hop_distances,
    propagate_genres,
)
from reelkin.operators.itemsets import find_frequent_itemsets
from reelkin.plans.graph import dense_rating_core, similarity_communities
from reelkin.plans.graph_sql import COMPONENTS_SQL, EDGES_CTE
from tests.support import (
    assert_same_rows,
    make_df,
    fetch_sql_row,
    read_stored_table,
    collect_sorted_rows,
)

PAIRS_SCHEMA = "movie_a bigint, movie_b bigint"
LINKS_SCHEMA = "user_id bigint, movie_id bigint"


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(500), 500)
    edges = [sorted(edge) for edge in zip(chain, chain[1:])] + [
        (leaf, 900) for leaf in (700, 800)
    ]
    expected = [(movie, 0) for movie in range(1, 500)] + [(800, 700), (900, 700)]
    assert (
        collect_sorted_rows(connected_components(make_df(spark, PAIRS_SCHEMA, edges)))
        == expected
    )


def test_hop_distances_are_directed_and_break_ties_by_lowest_id(spark):
    edges = [(1, 3), (1, 2), (3, 4), (2, 4), (4, 1), (5, 1)]
    neighbors = make_df(spark, "movie_id bigint, neighbor_id bigint", edges)
    assert collect_sorted_rows(compute_hop_distances(neighbors, 1)) == [
        (1, 0, None),
        (2, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
    ]
    assert collect_sorted_rows(compute_hop_distances(neighbors, 9)) == [(9, 0, None)]


def test_genres_propagate_along_chain_and_break_ties_by_lowest_id(spark):
    pairs = make_df(
        spark, PAIRS_SCHEMA, [(1, 3), (2, 3), (3, 4), (4, 5), (2, 6), (8, 9)]
    )
    genres = make_df(
        spark, "movie_id bigint, genres array<int>", [(1, [0, 7]), (2, [4, 7])]
    )
    assert collect_sorted_rows(propagate_genres(pairs, genres)) == [
        (3, 7, 1),
        (4, 7, 2),
        (5, 7, 3),
        (6, 4, 1),
    ]


def test_communities_find_cliques_joined_by_single_edges(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20, 30)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [(5, 10), (15, 20), (25, 30), (98, 99)]
    communities, modularity = find_communities(make_df(spark, PAIRS_SCHEMA, edges))
    expected = [(movie, clique[0]) for clique in cliques for movie in clique] + [
        (98, 98),
        (99, 98),
    ]
    assert collect_sorted_rows(communities.drop("degree")) == expected
    assert modularity == pytest.approx(
        61 / 64 - (2 * 31**2 + 2 * 32**2 + 2**2) / 128**2
    )


def test_communities_grow_until_no_merge_increases_modularity(spark):
    """On a ring of n nodes, merging arcs of sizes a and b increases modularity iff 2ab < n."""
    ring = [sorted((movie, (movie + 1) % 300)) for movie in range(300)]
    communities, _ = find_communities(make_df(spark, PAIRS_SCHEMA, ring))
    labels = dict(collect_sorted_rows(communities.drop("degree")))
    sizes = Counter(labels.values())
    assert all(
        2 * sizes[labels[a]] * sizes[labels[b]] >= 300
        for a, b in ring
        if labels[a] != labels[b]
    )


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.45), ("awkward_dir", 0.1)]
)
def test_communities_are_modular_and_connected(spark, request, tmp_path, tables, least):
    """``awkward_dir`` has a lower bound because every community links to all the popular movies."""
    data_dir = request.getfixturevalue(tables)
    communities = similarity_communities(spark, data_dir, str(tmp_path))
    modularity, total_degree = fetch_sql_row(
        f"""WITH {EDGES_CTE}, total AS (SELECT count(*) AS ends FROM edges)
        SELECT sum(inside / ends - pow(volume / ends, 2)), max(ends) FROM total, (
          SELECT count(*) AS volume, count_if(a.community_id = b.community_id) AS inside
          FROM edges JOIN shelves a USING (movie_id) JOIN shelves b ON b.movie_id = neighbor_id
          GROUP BY a.community_id)""",
        data_dir,
        shelves=communities,
    )
    assert modularity > least
    assert read_stored_table(
        spark, tmp_path, "modularity"
    ).first().modularity == pytest.approx(modularity)
    assert communities.groupBy().sum("degree").first()[0] == total_degree
    assert (
        fetch_sql_row(
            f"""SELECT bool_and(sound) FROM (
          SELECT count(DISTINCT component_id) = 1 AND min(movie_id) = community_id AS sound
          FROM shelves JOIN ({COMPONENTS_SQL}) USING (movie_id) GROUP BY community_id)""",
            data_dir,
            shelves=communities,
        )
        == (True,)
    )


def test_k_core_iteratively_removes_dangling_chain(spark):
    square = [(1, 1), (1, 2), (2, 1), (2, 2)]
    chain = [(user, movie) for user in range(3, 8) for movie in (user - 1, user)]
    assert (
        collect_sorted_rows(dense_core(make_df(spark, LINKS_SCHEMA, square + chain), 2))
        == square
    )
    assert (
        collect_sorted_rows(dense_core(make_df(spark, LINKS_SCHEMA, square), 3)) == []
    )


def test_dense_rating_core_is_idempotent(spark, awkward_dir, tmp_path):
    members = dense_rating_core(spark, awkward_dir, str(tmp_path))
    read_stored_table(spark, tmp_path, "core_ratings").write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    assert_same_rows(dense_rating_core(spark, str(tmp_path)), members)


def test_frequent_itemsets_with_user_who_likes_every_movie(spark):
    paired_likes = [
        (movie // 2 * 10 + user_offset, movie)
        for movie in range(2400)
        for user_offset in (1, 2)
    ]
    likes = make_df(
        spark, LINKS_SCHEMA, paired_likes + [(-1, movie) for movie in range(2400)]
    )
    with mock.patch.object(itemsets, "_grow", wraps=itemsets._grow) as grow_spy:
        actual = find_frequent_itemsets(likes, users_gt=2, one_user_in=10_000)
    assert grow_spy.call_args.args[0].selectExpr("max(size(rest))").first()[0] == 1
    assert sorted(collect_sorted_rows(actual)) == [
        ([movie, movie + 1], 3) for movie in range(0, 2400, 2)
    ]
