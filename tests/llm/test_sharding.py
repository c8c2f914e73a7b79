from collections import Counter

import pytest

from reelkin.llm.sharding import HashRing, assign_shards
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents, uses_python_workers


def assert_shards_balanced_and_contiguous(rows, n_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    loads = [counts[shard] for shard in range(n_shards)]
    assert max(loads) - min(loads) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(n_shards) for slot in range(loads[shard])
    ]


def test_rows_skip_only_shards_at_capacity(spark):
    ring = HashRing(5, virtual_nodes=3, cells=512, slack=0.1)
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "pmod(xxhash64(id), 512) AS cell"
    )
    sharded_df = assign_shards(docs_df, ring)
    rows = sharded_df.collect()
    nodes = spark.range(3).selectExpr("id", "explode(sequence(0, 4)) AS shard")
    nodes = nodes.selectExpr("pmod(xxhash64(shard, id), 512)", "shard").collect()

    loads = Counter(row.shard for row in rows)
    assert max(loads.values()) == 440 and len(rows) == 2000
    n_overflow_rows = 0
    for row in rows:
        clockwise_shards = [
            shard
            for _, shard in sorted(((pos - row.cell) % 512, s) for pos, s in nodes)
        ]
        skipped_shards = clockwise_shards[: clockwise_shards.index(row.shard)]
        assert all(loads[shard] == 440 for shard in skipped_shards)
        n_overflow_rows += bool(skipped_shards)
    assert n_overflow_rows > 0 and not uses_python_workers(sharded_df)


def test_adding_a_shard_reassigns_few_rows(spark):
    docs_df = spark.range(5003).selectExpr("id AS doc_id")
    before, after = (
        sorted(assign_shards(docs_df, HashRing(n_shards)).collect())
        for n_shards in (8, 9)
    )
    assert_shards_balanced_and_contiguous(before, 8)
    assert_shards_balanced_and_contiguous(after, 9)
    assert sum(a.shard != b.shard for a, b in zip(before, after)) < 1.5 * 5003 / 9


def test_handles_edge_cases_and_skewed_key(spark):
    rows = [*EDGE_CASE_ROWS, *[(5, "the same row")] * 200, (6, "long " * 100_000)]
    docs_df = documents(spark, rows, "row", "cell", "a.b", "shard")
    sharded_rows = assign_shards(docs_df, HashRing(3), part_rows=30).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 3)
    assert bag(row[:5] for row in sharded_rows) == bag(
        (*row, "row", "cell", "a.b") for row in rows
    )


@pytest.mark.parametrize("n_rows", [0, 2])
def test_fewer_rows_than_shards(spark, n_rows):
    sharded_rows = assign_shards(
        documents(spark, EDGE_CASE_ROWS[:n_rows]), HashRing(8)
    ).collect()
    assert len(sharded_rows) == n_rows
    assert_shards_balanced_and_contiguous(sharded_rows, 8)
