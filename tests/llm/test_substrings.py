import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelkin.llm import anchors
from reelkin.llm.substrings import remove_repeated_bytes, remove_repeated_passages
from reelkin.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    apply_random_edits,
    generate_text,
    find_duplicate_bytes,
)

PASSAGE = generate_text(0, 40)
LONG = generate_text(1, 6000)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, f"{generate_text(doc_id, 9)} {PASSAGE} {generate_text(doc_id % 5, 4)}")
        for doc_id in range(10, 50)
    ),
    *(
        (doc_id, apply_random_edits(generate_text(2, 100), doc_id % 7, 2))
        for doc_id in range(50, 70)
    ),
    (3, LONG),
    (2, apply_random_edits(LONG, 5, 30)[4000:]),
    (70, "a" * 40_000),
    (71, "b" + "a" * 50 + "b" + "a" * 49),
    (72, generate_text(9, 30) * 2),
]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=80),
    st.integers(1, 90),
)
def test_suffix_array_is_sorted_and_lcp_matches_brute_force(values, depth):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    assert sorted(suffix_array) == list(range(len(values)))
    prefixes = [bytes(values[offset : offset + depth]) for offset in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [
        max(size for size in range(min(len(a), len(b)) + 1) if a[:size] == b[:size])
        for a, b in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    "window, shard_bytes", [(50, 1 << 20), (50, 2000), (4, 1 << 20)]
)
def test_removes_exactly_the_bytes_in_previously_seen_windows(
    spark, window, shard_bytes
):
    expected = []
    for (doc_id, text), removed_offsets in zip(
        ROWS, find_duplicate_bytes(ROWS, window)
    ):
        retained_bytes = bytes(
            byte
            for offset, byte in enumerate((text or "").encode())
            if offset not in removed_offsets
        )
        starts = sorted(
            offset for offset in removed_offsets if offset - 1 not in removed_offsets
        )
        stops = sorted(
            offset + 1
            for offset in removed_offsets
            if offset + 1 not in removed_offsets
        )
        expected.append(
            (doc_id, text, "spans", "bytes", retained_bytes, list(zip(starts, stops)))
        )
    docs_df = documents(spark, ROWS, "spans", "bytes", "kept").repartition(3, "text")
    assert bag(remove_repeated_bytes(docs_df, window, shard_bytes)) == bag(expected)


def test_passage_removal_respects_utf8_character_boundaries(spark):
    # In UTF-8, the characters before the passage share their last byte,
    # and the accented letters after it share their first byte.
    rows = [(1, f"one ©{PASSAGE}é"), (2, f"two é{PASSAGE}è!"), (3, None), (4, "")]
    result_df = remove_repeated_passages(documents(spark, rows, "kept"))
    assert bag(result_df) == bag(
        (*row, "kept") for row in [rows[0], (2, "two !"), *rows[2:]]
    )


def test_deduplicates_across_buckets_with_skewed_input(spark, monkeypatch):
    monkeypatch.setattr(anchors, "_TEXT_BYTES_PER_BUCKET", 100_000)
    rows = [(1, PASSAGE)] * 20_000 + [(doc_id, PASSAGE) for doc_id in range(2, 6000)]
    result_df = remove_repeated_bytes(documents(spark, rows)).selectExpr(
        "doc_id = 1", "length(kept)"
    )
    assert bag(result_df) == {(True, len(PASSAGE.encode())): 20_000, (False, 0): 5998}


@pytest.mark.parametrize("rows", [[], [(1, PASSAGE)]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert bag(remove_repeated_passages(documents(spark, rows))) == bag(rows)
