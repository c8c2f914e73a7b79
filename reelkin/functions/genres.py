"""Column expressions for genre flags and genre tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    sequence,
    transform,
    zip_with,
)

from reelkin.functions.text import strip_trailing

GENRE_COUNT = 19


def flag_overlap(flags_a: Column, flags_b: Column, indices: range) -> Column:
    """Return the dot product of two flag arrays over ``indices``. Null or missing flags are 0."""
    start, length = indices.start + 1, len(indices)
    products = zip_with(
        F.slice(flags_a, start, length),
        F.slice(flags_b, start, length),
        lambda a, b: coalesce(a.cast("bigint") * b, lit(0)),
    )
    zero = lit(0).cast("bigint")
    return coalesce(aggregate(products, zero, lambda acc, x: acc + x), zero)


def flagged_genre_indices(flags: Column) -> Column:
    """Return the indices (0 to 18) of positive flags, or an empty array if ``flags`` is null."""
    indices = sequence(lit(0), lit(GENRE_COUNT - 1))
    return F.filter(indices, lambda index: get(flags, index) > 0)


def clean_tags(tags: Column) -> Column:
    """Drop null tags and trim trailing whitespace, preserving order, duplicates and empty tags."""
    non_null_tags = F.filter(coalesce(tags, array()), lambda tag: tag.isNotNull())
    return transform(non_null_tags, strip_trailing)
