"""Tests for data skipping and compression in the serving table."""

import pyarrow.parquet as pq

from reelkin.operators.pairs import PAIR_KEY
from reelkin.operators.serving import lookup_partners, build_serving_table
from reelkin.session import setting
from reelkin.storage.table import overwrite_table
from tests.support import make_df, count_operator_output_rows, collect_sorted_rows

LINKS_SCHEMA = "user_id bigint, movie_id bigint"


def test_batch_lookup_scans_small_fraction_of_scores(spark, tmp_path):
    pairs = (
        spark.range(1_000_000)
        .selectExpr("id % 5000", "5000 + id div 5000")
        .toDF(*PAIR_KEY)
    )
    scores = overwrite_table(build_serving_table(pairs), str(tmp_path))
    movies = make_df(
        spark, "movie_id bigint", [(movie_id,) for movie_id in (*range(20), 2500, 5199)]
    )
    partners = lookup_partners(scores, movies)
    assert count_operator_output_rows(partners, "Scan") < 0.05 * 2_000_000
    assert partners.count() == 21 * 200 + 5000


def test_stored_scores_use_zstd_unless_session_sets_codec(spark, tmp_path):
    def write_and_get_codec(name: str) -> str:
        overwrite_table(
            build_serving_table(make_df(spark, LINKS_SCHEMA, [(1, 2)]).toDF(*PAIR_KEY)),
            str(tmp_path / name),
        )
        footers = map(pq.read_metadata, (tmp_path / name).glob("*/*.parquet"))
        return (
            next(footer for footer in footers if footer.num_rows)
            .row_group(0)
            .column(0)
            .compression
        )

    with setting(spark, "spark.sql.parquet.compression.codec", "snappy"):
        assert write_and_get_codec("named") == "SNAPPY"
    assert write_and_get_codec("unnamed") == "ZSTD"
