"""Similarity scores computed from additive sums. Undefined scores are 0, never null or NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    nanvl,
    signum,
    sqrt,
    try_divide,
    when,
)

# Relative tolerance within which a difference is treated as floating-point error.
_CANCELLATION_TOLERANCE = 1e-12


def stable_difference_sql(left: str, right: str) -> str:
    """Build SQL for ``left - right`` that returns exactly 0 when the terms cancel out.

    Three ratings of 0.1 do not average to exactly 0.1 in floating point, and cosine similarity
    would amplify the rounding error into a score of ±1.
    """
    difference = f"({left}) - ({right})"
    return f"if(abs({difference}) <= {_CANCELLATION_TOLERANCE} * abs({left}), 0, {difference})"


def round_to_nine_decimals(value: Column) -> Column:
    """Round half away from zero to nine decimals, so floating-point error cannot break ties.

    Plain arithmetic is several times faster than the built-in ``round``, which uses ``BigDecimal``.
    """
    return signum(value) * floor(F.abs(value) * 1e9 + 0.5) / 1e9 + 0.0


def cosine(sum_ab: Column, sum_aa: Column, sum_bb: Column) -> Column:
    """Return the cosine similarity Σab / √(Σa² · Σb²), rounded to nine decimals."""
    ratio = try_divide(sum_ab, sqrt(sum_aa * sum_bb))
    return coalesce(round_to_nine_decimals(nanvl(ratio, lit(0.0))), lit(0.0))


def pearson(
    n: Column,
    sum_a: Column,
    sum_b: Column,
    sum_aa: Column,
    sum_bb: Column,
    sum_ab: Column,
) -> Column:
    """Return the Pearson correlation to nine decimals, or 0 if either variable is constant."""

    def scaled_variance(sum_x: Column, sum_xx: Column) -> Column:
        value = n * sum_xx - sum_x * sum_x
        return when(value > n * sum_xx * _CANCELLATION_TOLERANCE, value)

    return cosine(
        n * sum_ab - sum_a * sum_b,
        scaled_variance(sum_a, sum_aa),
        scaled_variance(sum_b, sum_bb),
    )


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Return the Jaccard similarity of two sets: intersection size divided by union size."""
    return intersection_size / (size_a + size_b - intersection_size)
