"""Audits that locate and quantify duplicates. Loads are append-only, so redelivered rows are double-counted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, to_date, when

from martwright.functions import money
from martwright.operators.joins import with_group_aggregates


def find_duplicate_loads(rows: DataFrame, content_columns: Sequence[str]) -> DataFrame:
    """Return the report dates where every row is staged more than once, which indicates a reloaded report."""
    return (
        rows.groupBy("report_date", *content_columns)
        .count()
        .groupBy("report_date")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.min("count").alias("times_loaded"),
        )
        .where(col("times_loaded") > 1)
    )


def compute_superseded_sales(orders: DataFrame) -> DataFrame:
    """Return the daily count and amount of lines in the sales fact superseded by a later line with the same UUID."""
    order_lines = orders.select(
        "id", "uniq_id", to_date("date_time").alias("fact_date"), "payment_amount"
    )
    is_superseded = isnotnull("uniq_id") & (col("id") < col("latest_id"))
    daily_totals = (
        with_group_aggregates(order_lines, ["uniq_id"], latest_id=F.max("id"))
        .dropna(subset="fact_date")
        .groupBy("fact_date")
        .agg(
            count("*").alias("order_rows"),
            count_if(is_superseded).alias("superseded_rows"),
            money.sum_or_zero("payment_amount").alias("amount"),
            money.sum_or_zero(when(is_superseded, col("payment_amount"))).alias(
                "superseded_amount"
            ),
        )
    )
    return daily_totals.withColumn(
        "superseded_share", money.safe_ratio(col("superseded_amount"), col("amount"))
    )
