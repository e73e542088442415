"""Checks for late-arriving data and its impact on published figures."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    row_number,
    struct,
    to_date,
    when,
)

from martwright.functions import money
from martwright.functions.dates import start_of_day


def compute_delays_by_report(rows: DataFrame, time_column: str) -> DataFrame:
    """Count undated, early and late rows per report date, and the number of past days affected by late rows."""
    delay, count = col("delay"), col("count")
    return (
        rows.groupBy(
            "report_date", datediff("report_date", to_date(time_column)).alias("delay")
        )
        .count()
        .groupBy("report_date")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(delay.isNull(), count).otherwise(0)).alias("undated_rows"),
            F.sum(when(delay < 0, count).otherwise(0)).alias("early_rows"),
            F.sum(when(delay > 0, count).otherwise(0)).alias("late_rows"),
            count_if(delay > 0).alias("days_reopened"),
            F.max(when(delay > 0, delay)).alias("max_delay_days"),
        )
    )


def find_restated_sales(orders: DataFrame, close_date: date) -> DataFrame:
    """Return sales rows dated before ``close_date`` that were inserted or updated by reports on or after that date.

    Old and new values are computed in a single aggregation to avoid building and joining two fact tables.
    """
    reported_before_close = col("report_date") < close_date
    totals = (
        orders.where(col("date_time") < start_of_day(close_date))
        .groupBy(to_date("date_time").alias("fact_date"), "item_id", "customer_id")
        .agg(
            when(bool_or(reported_before_close), "update")
            .otherwise("insert")
            .alias("change_type"),
            F.sum(when(reported_before_close, col("quantity"))).alias("old_quantity"),
            F.sum("quantity").alias("new_quantity"),
            money.total(when(reported_before_close, col("payment_amount"))).alias(
                "old_amount"
            ),
            money.total("payment_amount").alias("new_amount"),
        )
    )
    return totals.where(
        "change_type = 'insert' OR NOT (old_quantity <=> new_quantity AND old_amount <=> new_amount)"
    )


def compare_date_keys(orders: DataFrame, build_date: date) -> DataFrame:
    """Compare each order date's surrogate key as of ``build_date`` with its current key, and count stale sales rows."""
    dated_orders = orders.dropna(subset="date_time").withColumn(
        "fact_date", to_date("date_time")
    )
    old_sales_key = when(
        col("report_date") < build_date, struct("item_id", "customer_id")
    )
    daily_counts = dated_orders.groupBy("fact_date").agg(
        count_distinct(old_sales_key).alias("old_rows")
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("fact_date")
    in_old_calendar = col("old_rows") > 0
    date_keys = daily_counts.select(
        "fact_date",
        when(in_old_calendar, count_if(in_old_calendar).over(date_window))
        .cast("int")
        .alias("old_date_id"),
        row_number().over(date_window).alias("new_date_id"),
        "old_rows",
    )
    stale_row_count = when(
        col("old_date_id") != col("new_date_id"), col("old_rows")
    ).otherwise(0)
    return date_keys.withColumn("stale_sales_rows", stale_row_count).drop("old_rows")
