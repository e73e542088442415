"""Sessionization of event logs without sorting all events of a key in a single task."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

from martwright.functions.dates import start_of_day


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timezone-naive timestamp."""
    return call_function("div", timestamp - start_of_day(date.min), lit(width))


def aggregate_bucket_spans(
    events: DataFrame, key: str, time_col: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate events into one span (``session_start`` to ``session_end``) per key and time bucket of width ``gap``.

    Events in the same bucket are less than ``gap`` apart, so they always belong to the same session. This is a plain
    aggregation that yields at most one row per key and bucket, regardless of the number of events.
    """
    bounds = F.min(time_col).alias("session_start"), F.max(time_col).alias(
        "session_end"
    )
    bucket = time_bucket(col(time_col), gap).alias("_slot")
    return events.groupBy(key, bucket).agg(*bounds, *aggregates).drop("_slot")


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart into sessions, and aggregate per session."""
    window = Window.partitionBy(key).orderBy("session_start")
    session_expiry = (
        F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    is_new_session = when(col("session_start") <= session_expiry, 0).otherwise(1)
    bounds = F.min("session_start").alias("session_start"), F.max("session_end").alias(
        "session_end"
    )
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("_session", F.sum("_opens").over(window))
        .groupBy(key, "_session")
        .agg(*bounds, *aggregates)
        .drop("_session")
    )
