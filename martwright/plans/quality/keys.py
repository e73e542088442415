"""Checks for key constraints that a database would enforce but Parquet does not."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when


def find_key_violations(
    rows: DataFrame, key_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return null and duplicate keys with their row counts and number of distinct ``value_columns`` combinations."""
    is_violation = isnull(key_column) | (col("row_count") > 1)
    # Keys are usually valid, so check the key column alone first to avoid shuffling full rows.
    if (
        rows.groupBy(key_column)
        .agg(count("*").alias("row_count"))
        .where(is_violation)
        .isEmpty()
    ):
        rows = rows.limit(0)
    return (
        rows.groupBy(*dict.fromkeys([key_column, *value_columns]))
        .count()
        .groupBy(key_column)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variants"))
        .where(is_violation)
        .select(
            lit(key_column).alias("key_column"),
            col(key_column).cast("string").alias("key_value"),
            when(isnull(key_column), "null").otherwise("repeated").alias("problem"),
            "row_count",
            "variants",
        )
    )


def find_unmatched_values(
    rows: DataFrame, column: str, reference: DataFrame, reference_column: str
) -> DataFrame:
    """Return the non-null values of ``column`` that are missing from the reference column, with their row counts."""
    counts = (
        rows.dropna(subset=column)
        .groupBy(col(column).alias("key_value"))
        .agg(count("*").alias("row_count"))
    )
    reference_keys = reference.select(
        col(reference_column).alias("key_value")
    ).distinct()
    return counts.join(reference_keys, "key_value", "left_anti").withColumn(
        "key_value", col("key_value").cast("bigint")
    )


def find_name_conflicts(
    rows: DataFrame, key_column: str, name_column: str
) -> DataFrame:
    """Return ids that have multiple names, each with its most frequent name. Ties go to the first by code point."""
    preferred = F.min(struct(-col("count"), name_column))
    return (
        rows.dropna(subset=[key_column, name_column])
        .groupBy(col(key_column).alias("key_value"), name_column)
        .count()
        .groupBy("key_value")
        .agg(
            count("*").alias("name_count"),
            F.sum("count").alias("row_count"),
            preferred[name_column].alias("preferred_name"),
            F.max("count").alias("preferred_rows"),
        )
        .where(col("name_count") > 1)
    )
