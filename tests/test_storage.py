"""Tests for atomic table writes and materialization in the shared checkpoint directory."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from reelkin.storage.folders import (
    release_materialized,
    materialize,
    materialize_measured,
    get_checkpoint_dir,
)
from reelkin.storage.table import StoredTable
from tests.support import make_df, collect_sorted_rows


def rows(spark, *values):
    return make_df(spark, "key int, value string, deleted int", values).selectExpr(
        "key", "value", "deleted IS NOT NULL AS deleted"
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [(0,), (1,)]
    assert (
        collect_sorted_rows(table.replace(spark.range(1)))
        == collect_sorted_rows(table.read())
        == [(0,)]
    )


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "odd [name]"))
    for label in ("a", "b", "a"):
        table.append(spark.range(1), label)
    assert table.labels() == ["a", "b"]
    assert table.read().count() == 2


def test_open_table_lists_only_newer_commits(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    other_writer = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1), "a")
    assert table.labels() == ["a"]
    for label in ("b", "c"):
        other_writer.append(spark.range(1), label)
    with mock.patch.object(table, "_finished", wraps=table._finished) as listing_spy:
        assert table.labels() == ["a", "b", "c"]
    assert [call.args[0] for call in listing_spy.mock_calls] == [
        f"{n:09d}-*" for n in (2, 3, 4)
    ]


def test_stage_is_rebuilt_only_when_label_changes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    build = mock.Mock(return_value=spark.range(1))
    for label in ("a", "a", "b", "a"):
        table.ensure(label, build)
    assert build.call_count == 3


@pytest.mark.parametrize("compact_after", [2, 8])
def test_upserts_and_deletes(spark, tmp_path, compact_after):
    table = StoredTable(spark, str(tmp_path), keys=["key"], compact_after=compact_after)
    table.upsert(
        rows(spark, (1, "a"), (2, "a"), (3, "a"), (9, "never there", 1)), "first"
    )
    table.upsert(rows(spark, (2, "b"), (3, None, 1), (4, "b")), "second")
    table.upsert(rows(spark, (3, "c"), (4, None, 1)), "third")
    table.upsert(rows(spark, (1, "sent again")), "second")

    for commit_dir in table.superseded():
        for expired_file in Path(commit_dir).glob("part-*"):
            expired_file.unlink()
    reopened = StoredTable(spark, str(tmp_path), keys=["key"])
    reopened.upsert(rows(spark, (1, "sent again")), "first")
    assert collect_sorted_rows(reopened.read()) == [(1, "a"), (2, "b"), (3, "c")]
    lookup_keys_df = make_df(spark, "key int", [(1,), (3,), (3,), (4,)])
    assert collect_sorted_rows(reopened.read(matching=lookup_keys_df)) == [
        (1, "a"),
        (3, "c"),
    ]
    assert len(reopened.superseded()) == (3 if compact_after == 2 else 0)


def test_small_batch_reads_and_compacts_only_its_bucket(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), keys=["key"], bucket_by=["key"], compact_after=2
    )
    table.upsert(rows(spark, *((key, "a") for key in range(200))), "first")
    table.upsert(rows(spark, *((key, None, 1) for key in range(100, 200))), "second")
    table.upsert(rows(spark, (7, "b")), "third")
    table.upsert(rows(spark, (7, "c")), "fourth")
    commit_dirs = sorted(tmp_path.iterdir())
    assert [len(list(commit_dir.glob("bucket=*"))) for commit_dir in commit_dirs] == [
        8,
        8,
        1,
        1,
        1,
    ]

    matched_df = table.read(matching=make_df(spark, "key bigint", [(7,)]))
    assert collect_sorted_rows(matched_df) == [(7, "c")]
    assert len(matched_df.inputFiles()) == 2
    assert collect_sorted_rows(table.written("third")) == [(7, "b", False)]
    reopened = StoredTable(spark, str(tmp_path), keys=["key"])
    assert collect_sorted_rows(reopened.read()) == [
        (key, "c" if key == 7 else "a") for key in range(100)
    ]


def test_reading_upserts_without_keys_raises(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=["key"])
    table.upsert(rows(spark, (1, "a")), "first")
    table.upsert(rows(spark, (1, "b")), "second")
    with pytest.raises(ValueError, match="keys"):
        StoredTable(spark, str(tmp_path)).read()


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), schema="id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_release_deletes_only_materialized_data(spark, tmp_path):
    stored_df = StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    materialized_df, total = materialize_measured(stored_df, "sum(id)")
    materialized_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    assert total == 3
    assert materialized_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    release_materialized(stored_df, materialized_df)
    assert not materialized_file.exists()
    assert materialize(stored_df).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
