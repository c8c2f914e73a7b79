import struct

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from reelkin.llm.bpe import resolve_tokenizer_path
from reelkin.llm.jobs import TRAINING_TOKENIZER
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

CONFLICTING_COLUMNS = ["kept", "removed_lines", "root", "spans", "text_hash", "length"]


def test_pipeline_removes_low_quality_and_duplicate_content(spark, tmp_path):
    body = generate_text(1, 300, 30)
    boilerplate = generate_text(2, 12)
    passage = generate_text(3, 60)
    rows = [
        (1, f"{body}\n{boilerplate}\n1{passage}1"),
        (2, "junk " * 100),
        (3, f"{boilerplate.upper()}\n{generate_text(4, 80)}"),
        (4, f"{body} {boilerplate} 1{passage}1".replace("\n", " ")),
        (5, f"{generate_text(5, 80)} 2{passage}2 {generate_text(6, 80)}"),
        (6, generate_text(7, 900, 40)),
    ]
    documents(spark, rows + EDGE_CASE_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).sort("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            struct.unpack(f"<{chunk.length}I", chunk.tokens)
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == {
        1: rows[0][1],
        3: generate_text(4, 80),
        5: f"{generate_text(5, 80)} 22 {generate_text(6, 80)}",
        6: rows[5][1],
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_handle_edge_cases_and_preserve_schema(spark, name, stage):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 90, 30)),
        (2, generate_text(1, 120, 30)),
    ]
    docs_df = documents(spark, rows, *CONFLICTING_COLUMNS).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    result_rows = result_df.collect()
    assert result_rows and all(
        list(row[2:-1]) == CONFLICTING_COLUMNS for row in result_rows
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in result_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
