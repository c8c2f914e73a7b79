"""Jobs that run the corpus operators on the ``documents`` and ``pages`` tables of a data directory.

Each job returns one row per input row, with digests in place of large outputs, so that runs can be
audited and compared. Call the operators directly to get the full texts, tokens and spans.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    crc32,
    length,
    lit,
    lower,
    lpad,
)

from reelkin.llm import bpe
from reelkin.llm.frames import null_to_empty
from reelkin.llm.lines import remove_repeated_lines
from reelkin.llm.packing import pack_documents
from reelkin.llm.page_archives import archive_pages, index_pages
from reelkin.llm.quality import BASE_RULES, assess_quality
from reelkin.llm.sharding import HashRing, assign_shards
from reelkin.llm.simhash import find_near_duplicate_groups
from reelkin.llm.substrings import remove_repeated_bytes
from reelkin.sources.tables import get_table_path
from reelkin.storage.folders import resolve_output_dir

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 0
TRAINING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and a result digest."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "bigint(coalesce(octet_length(text), 0) - length(kept)) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results for the base rules and all rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.measure for rule in BASE_RULES])
    )
    return assess_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", " ").alias("failed_rules"),
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec(bpe.resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return bpe.encode_and_decode(read_corpus_table(spark, data_dir), codec).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the training tokenizer and sequence length."""
    codec = bpe.BytePairCodec(
        bpe.resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    )
    return pack_documents(docs, codec, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(
        read_corpus_table(spark, data_dir), tokenizer_dir
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(tokens) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 8
) -> DataFrame:
    """Return a manifest that assigns documents to shards whose row counts differ by at most one.

    ``size`` includes a trailing newline. ``law`` records that shards are balanced by row count.
    ``grown_shard`` is null because a row's assignment after adding shards depends on other rows.
    """
    content = null_to_empty("text").cast("binary")
    entries = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(entries, HashRing(n_shards)).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, with revisit records for duplicates, and return their index."""
    archive_dir = resolve_output_dir(spark, output_dir, "archived_pages")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return index_pages(spark, archive_dir)
