"""Store accepted and quarantined rows in a single write.

Validated rows have a ``reason`` column that is null for valid rows. One write routes them to the
``status=accepted`` and ``status=quarantined`` partitions of the same table, so the input is read
once and an interrupted job cannot leave a row in both partitions or in neither.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from reelkin.storage.table import StoredTable


def get_validated_table(
    spark: SparkSession, path: str, validated_schema: StructType
) -> StoredTable:
    """Return the table at ``path``, partitioned by the column ``with_validation_status`` adds."""
    schema = StructType(list(validated_schema)).add("status", "string")
    return StoredTable(spark, path, schema=schema, partition_by=["status"])


def with_validation_status(validated_df: DataFrame) -> DataFrame:
    """Add a ``status`` column that marks each row as accepted or quarantined."""
    status = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    return validated_df.withColumn("status", status)


def write_validated_table(validated_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the validated rows and return its contents."""
    return get_validated_table(
        validated_df.sparkSession, path, validated_df.schema
    ).replace(with_validation_status(validated_df))


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return df.filter("status = 'accepted'").drop("status", "reason")


def quarantined(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, each with its ``reason``."""
    return df.filter("status = 'quarantined'").drop("status")
