"""Test the jobs on the sample tables against Python and SQL reference implementations."""

import os
import struct
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelkin.llm import jobs, jobs_sql
from reelkin.llm.bpe import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    find_connected_components,
    documents,
    find_duplicate_bytes,
    shingle_simhash,
)
from tests.llm.test_bpe import round_trip_with_library
from tests.llm.test_quality import compute_text_stats
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.llm.test_warc import expected_index_row
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def test_near_duplicate_documents(spark, data_dir, texts):
    fingerprints = {doc_id: shingle_simhash(text) for doc_id, text in texts.items()}
    components = find_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(components[doc_id]))
        for doc_id in texts
    ]
    assert bag(jobs.near_duplicate_documents(spark, data_dir)) == bag(expected)


def test_deduplicated_lines(spark, data_dir, texts):
    rows = jobs.deduplicated_lines(spark, data_dir).collect()
    retained_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    distinct_lines = {line for text in texts.values() for line in text.split("\n")}
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert (
        0.9 * len(distinct_lines)
        < len(retained_lines)
        == len(distinct_lines.intersection(retained_lines))
    )


def test_deduplicated_passages(spark, data_dir, texts):
    expected = []
    for (doc_id, text), removed_offsets in zip(
        texts.items(), find_duplicate_bytes(texts.items(), 50)
    ):
        retained_bytes = bytes(
            byte
            for offset, byte in enumerate(text.encode())
            if offset not in removed_offsets
        )
        n_spans = sum(offset - 1 not in removed_offsets for offset in removed_offsets)
        expected.append(
            (
                doc_id,
                len(text.encode()),
                len(removed_offsets),
                n_spans,
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert bag(jobs.deduplicated_passages(spark, data_dir)) == bag(expected)


def test_document_quality(spark, data_dir, texts):
    rows = jobs.document_quality(spark, data_dir).collect()
    assert bag(row[:6] for row in rows) == bag(
        (doc_id, *compute_text_stats(texts[doc_id])) for doc_id in texts
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_tokenized_documents(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids, decoded = round_trip_with_library(tokenizer, text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert bag(jobs.tokenized_documents(spark, data_dir)) == bag(expected)


def test_packed_documents(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TRAINING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = [*round_trip_with_library(tokenizer, text)[0], 0]
        for start in range(0, len(ids), 1024):
            chunk_ids = ids[start : start + 1024]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk_ids)}I", *chunk_ids))
            expected.append((doc_id, start, len(chunk_ids), checksum, len(ids)))
    chunks = jobs.packed_documents(spark, data_dir).collect()
    assert bag(chunk[:5] for chunk in chunks) == bag(expected)
    n_sequences = len({chunk.sequence_id for chunk in chunks})
    assert sum(chunk.length for chunk in chunks) > 0.98 * 1024 * n_sequences


def test_sharded_documents(spark, data_dir, texts):
    rows = jobs.sharded_documents(spark, data_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in contents.items()
    ]
    assert bag(row[:4] for row in rows) == bag(expected)


def test_archived_pages(spark, data_dir, tmp_path):
    first_id_by_html, expected = {}, []
    for page in (
        pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        original_id = first_id_by_html.setdefault(page["html"], page["page_id"])
        record_fields = (
            ("response",)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        expected.append(
            expected_index_row(page["page_id"], page["html"], *record_fields)
        )
    assert bag(jobs.archived_pages(spark, data_dir, str(tmp_path))) == bag(expected)


@pytest.mark.parametrize(
    "job, sql, table, columns",
    [
        (
            jobs.document_quality,
            jobs_sql.DOCUMENT_QUALITY_SQL,
            "documents",
            ["doc_id", "text"],
        ),
        (
            jobs.archived_pages,
            jobs_sql.ARCHIVED_PAGES_SQL,
            "pages",
            ["page_id", "html"],
        ),
    ],
    ids=["quality", "archive"],
)
def test_job_matches_reference_sql(spark, data_dir, tmp_path, job, sql, table, columns):
    edge_cases_df = documents(
        spark, [*EDGE_CASE_ROWS, (-1, "- and so...\n• on …\r\n" * 3)]
    ).toDF(*columns)
    sample_df = jobs.read_corpus_table(spark, data_dir, table)
    sample_df.unionByName(edge_cases_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    assert_matches_sql(job(spark, str(tmp_path)), sql, str(tmp_path))
