"""Document fingerprints computed as homomorphic multiset hashes of paragraphs.

Each paragraph (a non-empty line) is hashed with SHAKE-128 to a vector of 128 integers. The
fingerprint is the sum of these vectors modulo 2^32 (Bellare and Micciancio, EUROCRYPT 1997). It is
independent of paragraph order and can be updated incrementally without rereading the document.

The integers are signed 16-bit values summed in 32 bits. Sums therefore rarely overflow, and the
inner product of two fingerprints estimates how many paragraphs they share. Accidental collisions
are negligible, but the hash is not secure against deliberately constructed ones.
"""

from collections.abc import Sequence
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    pmod,
    transform,
    try_divide,
    when,
    zip_with,
)

from reelkin.llm.batches import to_binary_array, configure_arrow_batch_size

FINGERPRINT_DIMENSIONS = 128

_PARAGRAPH_BATCH_SIZE = 4096


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of ``text_col`` as an array of ``FINGERPRINT_DIMENSIONS`` integers.

    Null, empty and newline-only texts hash to the zero vector, and texts are never truncated. Rows
    are processed independently and keep their columns, except that an existing ``output_col`` is
    overwritten. Empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(output_col, fingerprint(col(text_col)))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text column."""

    @arrow_udf("array<int>")
    def multiset_hash_udf(texts: pa.Array) -> pa.Array:
        sums = np.array(
            [
                _sum_paragraph_vectors(text)
                for text in to_binary_array(texts).to_pylist()
            ],
            np.int32,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * FINGERPRINT_DIMENSIONS, sums.ravel()
        )

    return multiset_hash_udf(text)


def add_paragraphs(doc_fingerprint: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after adding ``paragraphs`` to the document."""
    return zip_with(
        doc_fingerprint,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") + b),
    )


def remove_paragraphs(doc_fingerprint: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after removing ``paragraphs`` from the document."""
    return zip_with(
        doc_fingerprint,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("long") - b),
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Estimate the fraction of paragraphs shared by two fingerprints, from 0 to 1.

    Equal fingerprints return 1. The standard error is at most 0.09.
    """

    def array_sum(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    dot_product = array_sum(zip_with(a, b, lambda x, y: x.cast("double") * y))
    sum_of_squares = array_sum(
        zip_with(a, b, lambda x, y: x.cast("double") * x + y.cast("double") * y)
    )
    estimate = least(
        greatest(try_divide(2 * dot_product, sum_of_squares), lit(0.0)), lit(1.0)
    )
    return when(a == b, 1.0).otherwise(estimate)


def aggregate_fingerprints(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one ``fingerprint`` over all paragraphs per group, for comparing copies of a corpus.

    Sums are partially aggregated before the shuffle, so groups can be any size. Null is a valid
    grouping key.
    """
    sums = [
        F.sum(col("fingerprint")[dim].cast("decimal(20)"))
        for dim in range(FINGERPRINT_DIMENSIONS)
    ]
    group_fingerprint = transform(array(sums), _wrap_to_int32).alias("fingerprint")
    return with_fingerprint(docs).groupBy(*keys).agg(group_fingerprint)


def _wrap_to_int32(number: Column) -> Column:
    return (pmod(number + 2**31, lit(2**32)) - 2**31).cast("int")


def _sum_paragraph_vectors(text: bytes) -> np.ndarray:
    paragraphs = [line for line in text.split(b"\n") if line]
    total = np.zeros(FINGERPRINT_DIMENSIONS, np.int32)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
        vectors = b"".join(
            [
                shake_128(paragraph).digest(2 * FINGERPRINT_DIMENSIONS)
                for paragraph in batch
            ]
        )
        total += (
            np.frombuffer(vectors, "<i2")
            .reshape(-1, FINGERPRINT_DIMENSIONS)
            .sum(axis=0, dtype=np.int32)
        )
    return total
