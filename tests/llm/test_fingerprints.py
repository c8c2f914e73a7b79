import struct
from hashlib import shake_128

import pytest
from pyspark.sql.functions import col, lit

from reelkin.llm.fingerprints import (
    FINGERPRINT_DIMENSIONS,
    remove_paragraphs,
    fingerprint,
    aggregate_fingerprints,
    add_paragraphs,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents, generate_text
from tests.support import make_df


def fingerprint_paragraphs(paragraph_counts: dict[str, int]) -> list[int]:
    """Compute the expected fingerprint from a mapping of paragraph to occurrence count."""
    totals = [0] * FINGERPRINT_DIMENSIONS
    for paragraph, count in paragraph_counts.items():
        vector = struct.unpack(
            f"<{FINGERPRINT_DIMENSIONS}h",
            shake_128(paragraph.encode()).digest(2 * FINGERPRINT_DIMENSIONS),
        )
        totals = [total + count * value for total, value in zip(totals, vector)]
    return [(total + 2**31) % 2**32 - 2**31 for total in totals]


def fingerprint_text(text: str | None) -> list[int]:
    lines = (text or "").split("\n")
    return fingerprint_paragraphs(
        {line: lines.count(line) for line in set(lines) - {""}}
    )


def test_fingerprint_sums_paragraph_vectors_with_int32_wraparound(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a\nb\na"),
        (2, "b\na\n\na\n"),
        (3, "a\nb"),
        (4, "again\n" * 150_000),
    ]
    result_df = with_fingerprint(documents(spark, rows, "other", "fingerprint"))
    assert bag(result_df) == bag(
        (*row, "other", fingerprint_text(row[1])) for row in rows
    )
    assert (
        fingerprint_text("a\nb\na")
        == fingerprint_text("b\na\n\na\n")
        != fingerprint_text("a\nb")
    )
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_fingerprint_updates_incrementally_without_original_text(spark):
    stored_df = make_df(
        spark,
        "value array<int>",
        [(fingerprint_paragraphs({"old": 1, "common": 10**7}),)],
    )
    updated_col = remove_paragraphs(
        add_paragraphs(col("value"), lit("new\ncommon")), lit("old")
    )
    assert stored_df.select(updated_col).first()[0] == fingerprint_paragraphs(
        {"new": 1, "common": 10**7 + 1}
    )


def test_aggregate_fingerprint_covers_all_paragraphs_in_group(spark):
    rows = [(1, "a\nb"), (1, "c"), (1, None), (None, "c\na"), (None, "b")]
    aggregated_df = aggregate_fingerprints(documents(spark, rows), ["doc_id"])
    assert bag(aggregated_df) == bag(
        [(1, fingerprint_text("a\nb\nc")), (None, fingerprint_text("a\nb\nc"))]
    )


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    left, right = (generate_text(seed, 200, 5).split("\n") for seed in (1, 2))
    pairs = [
        ("\n".join(left), "\n".join(left[:n_shared] + right[n_shared:]))
        for n_shared in (0, 10, 30, 40)
    ]
    pairs += [("", None), ("", "a")]
    similarity_col = fingerprint_similarity(
        fingerprint(col("a")), fingerprint(col("b"))
    )
    actual = [
        row[0]
        for row in make_df(spark, "a string, b string", pairs)
        .select(similarity_col)
        .collect()
    ]
    assert actual[:3] == pytest.approx([0, 0.25, 0.75], abs=0.2)
    assert actual[3:] == [1, 1, 0]
