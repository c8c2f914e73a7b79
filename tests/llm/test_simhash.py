import random

import pytest

from reelkin.llm.pigeonhole import build_block_masks
from reelkin.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    shingle_simhash,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            doc_id,
            apply_random_edits(generate_text(doc_id % 4, 200), doc_id, 1 + doc_id % 3),
        )
        for doc_id in range(90)
    ),
    *((doc_id, generate_text(doc_id, 30)) for doc_id in range(100, 130)),
    (200, generate_text(100, 30).replace("k", "K").replace(" ", "\t ")),
    (201, generate_text(100, 30).upper()),
    (202, generate_text(7, 40_000)),
]


def expected_groups(max_distance: int) -> list[tuple]:
    doc_hashes = [(doc_id, shingle_simhash(text)) for doc_id, text in ROWS]
    distinct_hashes = {value for _, value in doc_hashes}
    components = find_connected_components(
        distinct_hashes, lambda a, b: (a ^ b).bit_count() <= max_distance
    )

    def get_min_doc_id(value: int) -> int:
        return min(
            {doc_id for doc_id, other in doc_hashes if other in components[value]}
            - {None}
        )

    return [
        (doc_id, value - (value >> 63 << 64), get_min_doc_id(value))
        for doc_id, value in doc_hashes
    ]


@pytest.mark.parametrize(
    "simhash",
    [SimHashConfig(), SimHashConfig(max_distance=6, tile_size=2, pool_size=40)],
)
def test_groups_match_brute_force_pairwise_comparison(spark, simhash):
    expected = expected_groups(simhash.max_distance)
    assert len({group_id for *_, group_id in expected}) < len(
        {value for _, value, _ in expected}
    )
    docs_df = documents(spark, ROWS, "fingerprint", "root")
    assert bag(find_near_duplicate_groups(docs_df, simhash)) == bag(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    extra_columns = ["root", "text_hash", "a.b"]
    deduplicated_rows = drop_near_duplicates(
        documents(spark, ROWS, *extra_columns)
    ).collect()
    # doc_id 904 has two unrelated texts, so it is the ID of two separate groups.
    expected_ids = [*{group_id for *_, group_id in expected_groups(4)}, 904]
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(expected_ids)
    assert all(
        row[:2] in ROWS and list(row[2:]) == extra_columns for row in deduplicated_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("count, n_keys", [(10, 5), (10**9, 15), (10**12, 35)])
def test_near_duplicates_share_a_blocking_key_at_any_corpus_size(count, n_keys):
    masks = build_block_masks(count, 4, 65_536)
    rng = random.Random(1)
    assert len(masks) == n_keys
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)
