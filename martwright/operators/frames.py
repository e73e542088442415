"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

COPIES_PER_BLOCK = 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending ``label_col`` with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each row and a copy with ``left_col`` and ``right_col`` swapped, in a single pass."""
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    return pairs.select(
        inline(array(struct(left_col, right_col), swapped)), *other_cols
    )


def replicate_rows(rows: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row ``num_copies`` times, numbering the copies from 1 in ``index_col``.

    Copies are generated in blocks so that a heavily replicated row is spread across tasks.
    """
    block_starts = sequence(lit(1), num_copies, lit(COPIES_PER_BLOCK))
    blocks = (
        rows.where(num_copies > 0)
        .withColumn(index_col, explode(block_starts))
        .repartition(*rows.columns, index_col)
    )
    block_end = least(col(index_col) + COPIES_PER_BLOCK - 1, num_copies)
    return blocks.withColumn(index_col, explode(sequence(index_col, block_end)))
