"""Joins and group aggregates that handle skew by salting hot keys.

Spark's adaptive skew join handling splits a partition only when both inputs come directly from a shuffle. It does
not apply when one side was just aggregated by the join key, which is how nearly every lookup table is built.

A row's salt is a hash of all its columns, so partitioning is deterministic across task retries. Pass only the
required columns, including one that distinguishes otherwise duplicate rows.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from martwright.runtime import materialize, parallelism

ROWS_PER_SALT = 2_000
SAMPLES_PER_SALT = 20
SALTS_PER_TASK = 4
MAX_HOT_KEYS = 10_000
SIZE_UNITS = "bkmgtpe"


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` that has any number of keys but few rows per key.

    Only lookup rows with hot keys are replicated. Salting is skipped if the lookup is within the session's
    broadcast threshold, because a broadcast join doesn't shuffle ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows."
        )
    if _within_broadcast_limit(lookup):
        return rows.join(lookup, list(keys), how)
    # Materialize so that both sides of the join see exactly the same hot keys.
    hot_keys = materialize(_find_hot_keys(_estimate_key_counts(rows, keys), keys))
    all_salts = explode(sequence(lit(0), _salt_count() - 1))
    salted_rows = _marked(rows, hot_keys, keys).select(
        *rows.columns, _row_salt(rows).alias("_salt")
    )
    replicated_lookup = _marked(lookup, hot_keys, keys).select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without sending a large group to one task.

    Hot keys get their values from a separate ``groupBy``, so their rows can be salted across window partitions.
    """
    hot_aggregates = (
        aggregate.alias(f"_hot_{name}") for name, aggregate in aggregates.items()
    )
    hot_keys = _find_hot_keys(
        rows.groupBy(*keys).agg(count("*").alias("_rows"), *hot_aggregates), keys
    )
    window = Window.partitionBy(*keys, _row_salt(rows))
    agg_cols = (
        coalesce(f"_hot_{name}", aggregate.over(window)).alias(name)
        for name, aggregate in aggregates.items()
    )
    return _marked(rows, hot_keys, keys).select(*rows.columns, *agg_cols)


def _within_broadcast_limit(rows: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast ``rows``, based on the root operator's size in ``EXPLAIN COST``."""
    spark = rows.sparkSession
    threshold = _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    if threshold < 0:
        return False
    # Dropping the query's temp view would uncache an identical plan, so add a no-op filter to make the plan differ.
    plan = (
        spark.sql("EXPLAIN COST SELECT * FROM {rows}", rows=rows.where(lit(True)))
        .collect()[0]
        .plan
    )
    size_match = re.search(r"Statistics\(sizeInBytes=([^,)]+)", plan)
    return (_parse_byte_size(size_match[1]) if size_match else math.inf) <= threshold


def _parse_byte_size(size: str) -> float:
    """Convert a Spark size string, such as ``10m``, ``1.5 KiB`` or ``2.00E+21 B``, to a number of bytes."""
    number, unit = re.match(
        rf"\s*(-?[\d.]+(?:e\+\d+)?)\s*([{SIZE_UNITS}]?)", size.lower()
    ).groups()
    return float(number) * 1024 ** SIZE_UNITS.index(unit)


def _estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each frequent key's row count (``_rows``) from a sample. This affects only salting, never results."""
    sample_interval = max(ROWS_PER_SALT // SAMPLES_PER_SALT, 1)
    sample = rows.where(xxhash64(*rows.columns) % sample_interval == 0)
    return sample.groupBy(*keys).agg((count("*") * sample_interval).alias("_rows"))


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with the most ``_rows``, each with its number of salt buckets in ``_salts``.

    The result is small enough to broadcast, and any omitted key accounts for a negligible fraction of the rows.
    """
    max_salts = lit(SALTS_PER_TASK * parallelism(counts.sparkSession))
    num_salts = least(ceil(col("_rows") / ROWS_PER_SALT), max_salts).cast("int")
    return (
        counts.where(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .withColumns({"_hot": struct(*keys), "_salts": num_salts})
        .drop(*keys, "_rows")
    )


def _marked(rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Struct comparison is null-safe, so a null key can also match as a hot key.
    return rows.join(broadcast(hot_keys), struct(*keys) == col("_hot"), "left")


def _salt_count() -> Column:
    return coalesce("_salts", lit(1))


def _row_salt(rows: DataFrame) -> Column:
    return pmod(xxhash64(*rows.columns), _salt_count()).cast("int")
