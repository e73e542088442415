"""Anomaly detection on each feed's daily row counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    sort_array,
    to_date,
    when,
)

from martwright.functions.dates import date_range

BASELINE_WEEKS = 5
LOW_VOLUME_THRESHOLD = 10


def detect_volume_anomalies(event_times: DataFrame, factor: int = 2) -> DataFrame:
    """Return the days whose row count differs by ``factor`` or more from that weekday's trailing five-week median.

    ``event_times`` holds the ``table_name`` and ``time`` of every row. Each feed is checked from its second week to
    the latest date in any feed, using the upper median of the available weeks as the baseline. Missing days count
    as zero rows to catch lost deliveries and stopped feeds. ``low_volume`` flags anomalies based on very few rows.
    """
    daily_counts = (
        event_times.dropna().groupBy("table_name", to_date("time").alias("day")).count()
    )
    # These windows process only one row per feed and day.
    feed_window = Window.partitionBy("table_name")
    fill_end = coalesce(
        lead("day").over(feed_window.orderBy("day")) - 1,
        F.max("day").over(Window.partitionBy()),
    )
    # The baseline is zero after BASELINE_WEEKS empty weeks. Stop filling there so a bad timestamp can't add years.
    fill_dates = date_range(col("day"), least("until", col("day") + 7 * BASELINE_WEEKS))
    date_spine = daily_counts.withColumn("until", fill_end).withColumn(
        "fact_date", explode(fill_dates)
    )
    count = col("row_count")
    baseline = col("usual_rows")
    lags = (
        lag(count, 7 * week).over(feed_window.orderBy("fact_date"))
        for week in range(1, BASELINE_WEEKS + 1)
    )
    history = sort_array(array_compact(array(*lags)))
    direction = when(count * factor <= baseline, "low").when(
        count >= baseline * factor, "high"
    )
    return (
        date_spine.withColumn(
            "row_count", when(col("fact_date") == col("day"), col("count")).otherwise(0)
        )
        .withColumn("history", history)
        .select(
            "table_name",
            "fact_date",
            count,
            expr("get(history, int(size(history) / 2)) AS usual_rows"),
        )
        .withColumns(
            {
                "direction": direction,
                "low_volume": greatest(count, baseline) < LOW_VOLUME_THRESHOLD,
            }
        )
        .where((count != baseline) & isnotnull("direction"))
    )
