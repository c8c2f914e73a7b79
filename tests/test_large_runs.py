"""The plans for large inputs move less data, and give the rows of the plain ones."""

from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from reelkin.operators import (
    bipartite,
    communities,
    serving,
    shortfalls,
    tiles,
)
from reelkin.operators.pairs import SHARED_USERS, Pairing, compute_pair_sums
from reelkin.operators.ratings import get_distinct_links
from reelkin.operators.similarity import METRICS, build_metric_sums
from reelkin.plans import tuning
from reelkin.session import setting
from reelkin.storage.folders import materialize
from reelkin.storage.table import overwrite_table
from tests.support import (
    assert_same_rows,
    make_df,
    make_ratings_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def ratings(spark):
    """A few hits, a few heavy users and many repeats."""
    draws = np.random.default_rng(5).random((900, 3)).tolist()
    rows = [
        (int(90 * u**2), int(40 * m**3) * 7 % 40, int(10 * r) / 2) for u, m, r in draws
    ]
    return make_ratings_df(spark, rows)


def get_executed_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "sums",
    [
        SHARED_USERS,
        build_metric_sums(METRICS, 3)
        | build_metric_sums(METRICS, 3, "rating > 1", "old_"),
    ],
)
def test_stripes_give_the_sums_of_the_plain_join(ratings, sums):
    striped = compute_pair_sums(
        ratings, sums, 0, Pairing(heavy_rows=30, stripes=True, hit_rows=40)
    )
    assert "hashpartitioning(owner" in get_executed_plan(striped)
    assert_same_rows(striped, compute_pair_sums(ratings, sums))


def test_a_serving_copy_needs_no_shuffle(spark):
    pairs = spark.range(100).selectExpr("id % 7 AS movie_a", "id + 7 AS movie_b")
    copy = serving.build_serving_table(pairs, across_files=False)
    assert "Exchange" not in get_executed_plan(copy)
    assert_same_rows(copy, serving.build_serving_table(pairs))


def test_partners_are_picked_without_shuffling_the_scores(spark):
    scores = spark.range(5000).selectExpr("id % 1000 AS movie_id", "id AS neighbor_id")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        partners = serving.lookup_partners(scores, spark.range(300).toDF("movie_id"))
        assert "hashpartitioning" not in get_executed_plan(partners)
        assert partners.count() == 1500


def test_a_finished_write_leaves_no_shuffle_files(spark, tmp_path):
    blocks = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    folders = [Path(folder.toString()) for folder in blocks.localDirs()]

    def shuffle_files() -> set[Path]:
        return {path for folder in folders for path in folder.glob("*/shuffle_*")}

    before = shuffle_files()
    overwrite_table(
        materialize(spark.range(100).repartition(2)).repartition(3), str(tmp_path)
    )
    # The files go in the background, so a few more jobs may pass first.
    assert any(
        spark.range(1).collect() and shuffle_files() <= before for _ in range(50)
    )


def test_the_rows_of_a_hit_are_looked_up_in_many_tasks(spark):
    rows = spark.range(200_000).selectExpr(
        "id AS user_id", "if(id < 9, id, 9) AS movie_id"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        joined = tiles.make_salted_lookup(rows, "movie_id", "user_id")(
            spark.range(10).toDF("movie_id")
        )
        sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 200_000 and max(sizes) < 100_000


def test_the_nodes_of_a_large_graph_are_not_broadcast(spark):
    plans = []
    write = communities.materialize_measured

    def recording(rows, *measure):
        plans.append(get_executed_plan(rows))
        return write(rows, *measure)

    pairs = make_df(spark, "movie_a bigint, movie_b bigint", [(1, 2), (3, 4)])
    with mock.patch.multiple(
        communities, _MOST_BROADCAST_NODES=0, materialize_measured=recording
    ):
        found, _ = communities.find_communities(pairs)
    assert collect_sorted_rows(found) == [(1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 3, 1)]
    assert not any("Broadcast" in plan for plan in plans)


def test_peeling_a_chain_does_not_write_the_links_in_every_pass(spark):
    square = [(0, 0), (0, 1), (1, 0), (1, 1)]
    chain = [(2, 1), (2, 2), (3, 2), (3, 3)]
    rows = make_df(spark, "user_id bigint, movie_id bigint", square + chain)
    write = bipartite.materialize_measured
    with mock.patch.object(bipartite, "materialize_measured", wraps=write) as passes:
        assert collect_sorted_rows(bipartite.dense_core(rows, 2)) == square
    assert not any("movie_id" in call.args[0].columns for call in passes.call_args_list)


def test_splits_are_measured_one_at_a_time(spark):
    offers = make_df(
        spark, "variant int, user_id bigint, movie_id bigint, rank int", [(0, 1, 2, 1)]
    )
    folds = [mock.Mock(wanted=offers.select("user_id", "movie_id"))] * 2
    with mock.patch.object(tuning, "materialize", wraps=materialize) as writes:
        results = tuning._evaluate_trials(folds, [offers] * 2, ["only"], 10)
    assert results == {"only": {"n_tested": 2, "hit_rate": 1.0, "ndcg": 1.0}}
    assert writes.call_count == 2


def test_a_long_request_does_not_lengthen_the_short_lists(spark):
    metrics = [f"id / 100 AS {name}" for name in METRICS]
    scores = spark.range(60).selectExpr(
        "id % 2 movie_id", "id neighbor_id", "1 strength", *metrics
    )
    asked = [(0, "cosine", 3), (1, "pearson", 25)]
    questions = make_df(spark, "movie_id bigint, metric string, top_k int", asked)
    with mock.patch.object(shortfalls, "top_k", wraps=shortfalls.top_k) as rankings:
        contenders = shortfalls._select_candidate_partners(questions, scores, 25)
    assert [call.args[3] for call in rankings.call_args_list] == [10, 25]
    assert (
        collect_sorted_rows(contenders.groupBy("movie_id", "metric").count()) == asked
    )


def test_pairs_are_not_shuffled_to_meet_the_slack(spark, ratings):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with mock.patch(
            "reelkin.operators.pairs.materialize", wraps=materialize
        ) as writes:
            compute_pair_sums(ratings, SHARED_USERS, 10, Pairing(heavy_rows=30))
        assert "hashpartitioning(lookup_movie_a" not in get_executed_plan(
            writes.call_args.args[0]
        )


def test_dealing_out_a_hit_leaves_the_biases_alone(ratings):
    with mock.patch.object(tiles, "_ROWS_PER_SHARE", 10):
        dealt, _ = bipartite.fit_biases(ratings, 1, 5.0)
    assert "n_shares" in get_executed_plan(dealt)
    assert_same_rows(dealt, bipartite.fit_biases(ratings, 1, 5.0)[0])


def test_dealing_out_a_hit_leaves_the_walk_alone(ratings):
    with mock.patch.object(tiles, "_ROWS_PER_SHARE", 10):
        dealt = bipartite.random_walk_with_restart(
            get_distinct_links(ratings), 0, 2, 0.85
        )
    assert_same_rows(
        dealt,
        bipartite.random_walk_with_restart(get_distinct_links(ratings), 0, 2, 0.85),
    )
