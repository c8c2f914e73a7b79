"""Streaming jobs that maintain pair scores and neighbour lists and serve similarity requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelkin.operators.catalog import get_movie_titles, prune_catalog_to_neighbors
from reelkin.operators.incremental import SimilarityStore, TargetSimilarityStore
from reelkin.operators.neighbors import PEARSON_RULE, NeighborRule, select_top_neighbors
from reelkin.operators.pairs import PAIR_KEY
from reelkin.operators.serving import build_response_lists, validate_requests
from reelkin.operators.sittings import (
    find_co_ratings_in_window,
    count_ratings_by_timestamp,
)
from reelkin.plans.neighbors import stored_pair_scores
from reelkin.plans.presets import DEFAULT_TARGET
from reelkin.sources.tables import read_table, stream_ratings, stream_table
from reelkin.storage.folders import materialize, resolve_output_dir
from reelkin.storage.table import StoredTable
from reelkin.streaming.batches import Pace, run_batches


def stream_similarity_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metric: str = "cosine",
    strength_gt: int = 10,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally score all movie pairs and return those with strength above ``strength_gt``."""
    job_dir = resolve_output_dir(spark, output_dir, "similarity_stream")
    store = SimilarityStore(spark, job_dir, metric)
    ratings_stream = stream_ratings(spark, data_dir, pace.files_per_batch)
    run_batches(ratings_stream, job_dir, pace, store.add)
    return store.similarities(strength_gt)


def stream_target_neighbors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: int = DEFAULT_TARGET,
    rule: NeighborRule = PEARSON_RULE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain one movie's top neighbours with titles, overwriting the output after each batch."""
    job_dir = resolve_output_dir(spark, output_dir, "target_stream")
    store = TargetSimilarityStore(spark, job_dir, rule.metric, target)
    top_movies_table = StoredTable(
        spark,
        f"{job_dir}/top_movies",
        schema="movie_id bigint, title string, score double, strength bigint, rank int",
    )

    def build_top_movies() -> DataFrame:
        neighbors_df = select_top_neighbors(store.similarities(), rule, target)
        neighbors_df, catalog_df = prune_catalog_to_neighbors(
            neighbors_df, read_table(spark, data_dir, "movies"), rule.k
        )
        neighbors_df = neighbors_df.withColumn("movie_id", col("neighbor_id"))
        with_titles_df = neighbors_df.join(
            get_movie_titles(catalog_df), "movie_id", "left"
        )
        return with_titles_df.select("movie_id", "title", "score", "strength", "rank")

    def update_neighbors(ratings_df: DataFrame, label: str) -> None:
        store.add(ratings_df, label)
        top_movies_table.ensure(label, build_top_movies)

    ratings_stream = stream_ratings(spark, data_dir, pace.files_per_batch)
    run_batches(ratings_stream, job_dir, pace, update_neighbors)
    return top_movies_table.read()


def stream_same_sitting_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_seconds: int = 3600,
    strength_gt: int = 10,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally count movie pairs that a user rated at most ``within_seconds`` apart."""
    job_dir = resolve_output_dir(spark, output_dir, "sitting_stream")
    history_table = StoredTable(
        spark,
        f"{job_dir}/history",
        bucket_by=["user_id"],
        schema="user_id bigint, movie_id bigint, rated_at timestamp, n bigint, batch string",
    )
    pairs_table = StoredTable(
        spark,
        f"{job_dir}/pairs",
        keys=PAIR_KEY,
        bucket_by=PAIR_KEY,
        schema="movie_a bigint, movie_b bigint, strength bigint, last_rated_at timestamp",
    )

    def update_pair_counts(ratings_df: DataFrame, label: str) -> None:
        history_table.append(
            count_ratings_by_timestamp(ratings_df).withColumn("batch", lit(label)),
            label,
        )
        new_df = history_table.written(label).drop("batch")
        history_df = history_table.read(matching=new_df.select("user_id"))
        previous_df = history_df.filter(col("batch") != label).drop("batch")
        new_pairs_df = materialize(
            _aggregate_session_pairs(
                find_co_ratings_in_window(new_df, previous_df, within_seconds)
            )
        )
        existing_pairs_df = pairs_table.read(matching=new_pairs_df.select(PAIR_KEY))
        pairs_table.upsert(
            _aggregate_session_pairs(new_pairs_df.union(existing_pairs_df)), label
        )

    ratings_stream = stream_ratings(spark, data_dir, pace.files_per_batch)
    run_batches(ratings_stream, job_dir, pace, update_pair_counts)
    return pairs_table.read().filter(col("strength") > strength_gt)


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Serve a stream of similar-movie requests from stored scores, each request exactly once."""
    job_dir = resolve_output_dir(spark, output_dir, "request_stream")
    scores = stored_pair_scores(spark, data_dir, job_dir)
    responses_table = StoredTable(
        spark,
        f"{job_dir}/answers",
        bucket_by=["request_id"],
        schema="request_id bigint, status string, neighbor_ids array<bigint>",
    )

    def serve_batch(requests_df: DataFrame, label: str) -> None:
        # Deduplicate against the stored responses to avoid unbounded in-memory state.
        served_df = responses_table.read(matching=requests_df.select("request_id"))
        new_requests_df = materialize(
            requests_df.distinct().join(served_df, "request_id", "anti")
        )
        responses_table.append(
            build_response_lists(validate_requests(new_requests_df), scores), label
        )

    requests_stream = stream_table(
        spark, data_dir, "similar_requests", pace.files_per_batch
    )
    run_batches(requests_stream, job_dir, pace, serve_batch)
    return responses_table.read()


def _aggregate_session_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(PAIR_KEY).agg(
        F.sum("strength").alias("strength"),
        F.max("last_rated_at").alias("last_rated_at"),
    )
