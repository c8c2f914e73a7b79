"""Tests for the physical plan properties that determine whether a job scales."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from reelkin.operators import catalog, similarity
from reelkin.operators.neighbors import PEARSON_RULE, compute_all_neighbors
from reelkin.operators.pairs import Pairing, join_co_rated_cells
from reelkin.operators.ranking import top_k
from reelkin.operators.ratings import center_ratings
from reelkin.plans.presets import PRESETS
from reelkin.plans.similar_movies import similar_movies
from reelkin.session import shuffle_partitions, with_shuffle_partitions
from reelkin.sources.tables import read_ratings, read_table
from reelkin.storage.folders import materialize, materialize_measured
from tests.support import (
    assert_same_rows,
    count_operator_output_rows,
    collect_sorted_rows,
)


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast and lower the AQE skew thresholds to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("preset", PRESETS)
def test_lookup_uses_only_equi_joins_and_no_python_udfs(
    spark, sample_dir, explain, preset
):
    catalog_df = read_table(spark, sample_dir, "movies")
    plan = explain(
        similar_movies(read_ratings(spark, sample_dir), catalog_df, PRESETS[preset])
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert "rated_at" not in plan


def test_target_filter_is_pushed_down_to_scan(spark, sample_dir, explain):
    with mock.patch.object(
        similarity, "materialize_measured", wraps=materialize_measured
    ) as spy:
        similarity.compute_target_scores(read_ratings(spark, sample_dir), 50)
    plan = explain(spy.call_args.args[0])
    assert re.search(
        r"PushedFilters: .*[ \[]EqualTo\(movie_id,50\).*\nReadSchema: .*rating", plan
    )


def test_raters_above_broadcast_limit_are_not_broadcast(
    spark, awkward_dir, explain, as_if_large
):
    ratings = read_ratings(spark, awkward_dir)
    broadcast_df = similarity.compute_target_scores(ratings, 50)
    with mock.patch.object(similarity, "_MOST_BROADCAST_RATERS", 10):
        shuffled_df = similarity.compute_target_scores(ratings, 50)
    assert "Broadcast" in explain(broadcast_df)
    assert "Broadcast" not in explain(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)


def test_centering_uses_skew_join_for_skewed_user(spark, explain, as_if_large):
    ratings = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, -1, id) AS user_id",
        "id AS movie_id",
        "double(id % 5) AS rating",
    )
    cells = center_ratings(ratings).groupBy("user_id", "movie_id").sum("centered")
    assert cells.toArrow().num_rows == 90_000
    assert "SortMergeJoin(skew=true)" in explain(cells, "simple")


def test_all_neighbors_reuses_exchange_and_limits_before_ranking(
    spark, sample_dir, explain
):
    neighbors = compute_all_neighbors(read_ratings(spark, sample_dir), PEARSON_RULE)
    neighbors.collect()
    final_plan = explain(neighbors, "simple").split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1
    assert final_plan.count("- Exchange ") == 3
    assert re.search("WindowGroupLimit .*Partial", final_plan)


@pytest.mark.parametrize("metric", ["cosine", "centered"])
def test_self_join_partitions_are_not_coalesced(spark, sample_dir, metric):
    ratings = read_ratings(spark, sample_dir)
    co_rated_df = join_co_rated_cells(
        ratings, similarity.build_metric_sums([metric]), pairing=Pairing(partitions=8)
    )
    assert co_rated_df.select(spark_partition_id()).distinct().count() == 8


@pytest.mark.parametrize(("asked", "used"), [(100, 100), (2, 8), (None, 8)])
def test_shuffle_partitions_increase_per_query_without_changing_session(
    spark, asked, used
):
    df = with_shuffle_partitions(spark.range(3), asked)
    assert shuffle_partitions(df.distinct()) == used
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.getActiveSession().conf.get("spark.sql.shuffle.partitions") == "8"


def test_partition_count_applies_to_user_and_pair_shuffles(spark, awkward_dir, explain):
    pairs = similarity.similarities(
        read_ratings(spark, awkward_dir), "cosine", 0, Pairing(37)
    )
    exchanges = re.findall(
        r"hashpartitioning\((\w+)#.*, (\d+)\)", explain(pairs, "simple")
    )
    assert set(exchanges) == {("user_id", "37"), ("movie_a", "37")}


def test_lookup_scans_catalog_once_with_pushed_filter(spark, sample_dir, explain):
    catalog_df = read_table(spark, sample_dir, "movies")
    with mock.patch.object(catalog, "materialize", wraps=materialize) as spy:
        neighbors = similar_movies(
            read_ratings(spark, sample_dir), catalog_df, PRESETS["cosine_flags"]
        )
    (scan_plan,) = [explain(call.args[0]) for call in spy.call_args_list]
    assert (
        re.search(r"PushedFilters: \[In\(movie_id", scan_plan)
        and "Aggregate" not in scan_plan
    )
    assert "movies.parquet" not in explain(neighbors)


def test_top_k_with_large_k_limits_rows_before_final_shuffle(spark):
    partners = spark.range(90_000, numPartitions=3).selectExpr(
        "id div 90000 AS movie_id", "id"
    )
    top_df = top_k(partners, ["movie_id"], [desc("id")], 5000)
    assert count_operator_output_rows(top_df, "Filter") == 3 * 5000 + 5000
    assert collect_sorted_rows(top_df) == [
        (0, 90_000 - rank, rank) for rank in range(5000, 0, -1)
    ]
