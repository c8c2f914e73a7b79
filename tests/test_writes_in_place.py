"""Tests that large, shuffle-free writes to a bucketed table can be read like regular writes."""

from pathlib import Path
from reelkin.operators.similarity import similarities
from reelkin.storage.table import StoredTable
from tests.support import make_df, count_operator_output_rows, collect_sorted_rows

RATINGS = [
    (user_id, movie_id, 1.0 + user_id * movie_id % 5)
    for user_id in range(4)
    for movie_id in range(5)
]


def has_bucket_partitions(table_dir: Path) -> bool:
    assert any(table_dir.glob("*/_SUCCESS"))
    return any(table_dir.glob("*/bucket=*"))


def test_in_place_write_supports_single_bucket_read_and_compaction(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), keys=["key"], bucket_by=["key"], compact_after=1
    )
    table.replace(
        spark.range(0, 400_000, 1, 1).selectExpr("id key", "0 value"), in_place=True
    )
    update_df = make_df(spark, "key bigint, value int", [(200_000, 1)])
    assert (
        count_operator_output_rows(
            table.read(matching=update_df.select("key")), "FileSourceScan"
        )
        <= 100_000
    )
    table.upsert(update_df, "change")
    result_df = StoredTable(spark, str(tmp_path), keys=["key"]).read()
    assert any(tmp_path.glob("*-compaction*")) and result_df.columns == ["key", "value"]
    assert collect_sorted_rows(result_df.groupBy("value").count()) == [
        (0, 399_999),
        (1, 1),
    ]
