"""Exact column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from martwright.operators.frames import union_by_name
from martwright.runtime import create_literal_df


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, top value frequency and maximum string length.

    All columns are counted in a single scan by unpivoting them into one value column per data type. Casting to
    string would be slow, and one value column per input column would make the rows wide.
    """
    sql_types = dict.fromkeys(["string", *(sql_type for _, sql_type in rows.dtypes)])
    value_columns = {
        sql_type: f"value_{index}" for index, sql_type in enumerate(sql_types)
    }

    def build_value_struct(position: int, name: str, column_type: str) -> Column:
        values = {sql_type: lit(None).cast(sql_type) for sql_type in value_columns} | {
            column_type: col(name)
        }
        return struct(
            lit(position).alias("position"),
            *(values[dtype].alias(alias) for dtype, alias in value_columns.items()),
        )

    unpivoted = rows.select(
        inline(
            array(
                *(
                    build_value_struct(position, *column)
                    for position, column in enumerate(rows.dtypes)
                )
            )
        )
    )
    # Add zero counts so that every column gets a profile row even when the table is empty.
    zero_counts = create_literal_df(
        rows.sparkSession,
        [(n, 0) for n in range(len(rows.columns))],
        "position int, count bigint",
    )
    is_not_null = greatest(lit(False), *map(isnotnull, value_columns.values()))
    non_null_count = when(is_not_null, col("count")).otherwise(0)
    return (
        union_by_name([unpivoted.groupBy(*unpivoted.columns).count(), zero_counts])
        .groupBy(get(lit(rows.columns), "position").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - non_null_count).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.max(non_null_count).alias("top_count"),
            F.max(length(value_columns["string"])).alias("max_length"),
        )
    )
