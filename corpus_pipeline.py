"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See each operator's docstring for how it handles nulls,
ties, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelkin.llm.frames import unique_column_name, materialize_step
from reelkin.llm.jobs import pack_for_training, read_corpus_table
from reelkin.llm.lines import remove_repeated_lines
from reelkin.llm.quality import filter_quality_documents
from reelkin.llm.simhash import drop_near_duplicates
from reelkin.llm.substrings import remove_repeated_passages
from reelkin.storage.folders import release_materialized


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return filter_quality_documents(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones. Keeps every row, even if its text becomes empty."""
    report_col = unique_column_name(docs, "removed_lines")
    return _refresh_char_count(
        remove_repeated_lines(docs, report=report_col).drop(report_col)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. All blank documents form one cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document. Keeps every row."""
    return _refresh_char_count(remove_repeated_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each document and pack its chunks into training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the updated text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
