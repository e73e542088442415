"""Streaming jobs that maintain tables from site activity events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    to_date,
    window,
)

from martwright.functions.dates import date_range
from martwright.operators.merging import DatePartitionedTable
from martwright.operators.sessions import merge_spans, aggregate_bucket_spans
from martwright.plans.reports.behaviour import SESSION_GAP
from martwright.plans.reports.customers import filter_attributable_rows
from martwright.sources.feeds import ACTIVITY
from martwright.sources.tables import Table
from martwright.streaming.runner import catch_up

WINDOW_SLIDE = timedelta(minutes=15)
SLIDES_PER_WINDOW = 4


def _event_count_aggs() -> list[Column]:
    return [
        count("*").alias("event_count"),
        coalesce(F.sum("quantity"), lit(0)).alias("click_count"),
    ]


def _count_sum_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("event_count", "click_count")]


def maintain_windows(activity_df: DataFrame, table: Table) -> None:
    """Maintain event and click counts per action in one-hour windows that slide every 15 minutes."""

    def sum_by_window(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy("window_start", "window_end", "action_id").agg(
            *_count_sum_aggs()
        )

    def merge_batch(batch_df: DataFrame, progress: dict) -> None:
        # Pre-aggregate into 15-minute buckets so that only the totals are exploded across overlapping windows.
        bucket = window("date_time", f"{WINDOW_SLIDE.total_seconds():.0f} seconds")
        window_starts = array(
            *(
                col("window.start") - offset * WINDOW_SLIDE
                for offset in range(SLIDES_PER_WINDOW)
            )
        )
        totals_df = (
            batch_df.groupBy(bucket, "action_id")
            .agg(*_event_count_aggs())
            .withColumn("window_start", explode(window_starts))
            .withColumn(
                "window_end", col("window_start") + SLIDES_PER_WINDOW * WINDOW_SLIDE
            )
        )
        DatePartitionedTable(table, col("window_start")).merge(
            sum_by_window(totals_df), sum_by_window, notes=progress
        )

    catch_up(
        activity_df.select("date_time", "action_id", "quantity").dropna(
            subset="date_time"
        ),
        table,
        merge_batch,
    )


def deduplicate_events(activity_df: DataFrame, table: Table) -> None:
    """Append each event once, however late its duplicates arrive. Events without a UUID are never deduplicated.

    Duplicates share a timestamp, so a batch is compared only with the stored partitions that its events fall in.
    """
    events_table = DatePartitionedTable(table, col("date_time"))
    columns = ACTIVITY.field_names
    has_uuid = isnotnull("uniq_id")

    def append_batch(batch_df: DataFrame, progress: dict) -> None:
        new_df = batch_df.where(has_uuid).distinct()
        if table.has_files():
            existing_df = table.read(events_table.periods_in(batch_df)).where(has_uuid)
            new_df = new_df.join(
                existing_df,
                [new_df[name].eqNullSafe(existing_df[name]) for name in columns],
                "left_anti",
            )
        events_table.append(new_df.unionByName(batch_df.where(~has_uuid)), progress)

    catch_up(activity_df.select(*columns), table, append_batch)


def maintain_sessions(activity_df: DataFrame, table: Table) -> None:
    """Maintain one row per session. A late event may extend an existing session or merge two of them.

    Sessions are partitioned by start time. The commit metadata records the latest period in which each partition's
    sessions end, so a batch reads only the partitions whose sessions could be within the session gap of its events.
    """
    sessions = DatePartitionedTable(table, col("session_start"))
    table_by_end = DatePartitionedTable(table, col("session_end"))
    table_by_day = DatePartitionedTable(table, col("day"))

    def merge_sessions(spans_df: DataFrame) -> DataFrame:
        return merge_spans(spans_df, "customer_id", SESSION_GAP, *_count_sum_aggs())

    def find_affected_periods(new_sessions_df: DataFrame) -> set[int]:
        nearby_days_df = (
            _explode_session_days(new_sessions_df, SESSION_GAP).select("day").distinct()
        )
        periods = table_by_day.periods_in(nearby_days_df)
        max_end_periods = table.notes()["lasts_until"]
        candidate_periods = [
            int(start)
            for start, end in max_end_periods.items()
            if any(int(start) <= period <= end for period in periods)
        ]
        session_days_df = _explode_session_days(
            table.read(candidate_periods), timedelta(0)
        )
        return sessions.periods_in(
            session_days_df.join(broadcast(nearby_days_df), "day", "left_semi")
        )

    def merge_batch(batch_df: DataFrame, progress: dict) -> None:
        def build_metadata(written_df: DataFrame) -> dict:
            max_end_periods = (
                written_df.groupBy(sessions.period.cast("string"))
                .agg(F.max(table_by_end.period))
                .collect()
            )
            return {
                **progress,
                "lasts_until": table.notes().get("lasts_until", {})
                | dict(max_end_periods),
            }

        spans_df = aggregate_bucket_spans(
            batch_df, "customer_id", "date_time", SESSION_GAP, *_event_count_aggs()
        )
        sessions.merge(
            merge_sessions(spans_df),
            merge_sessions,
            find_affected_periods,
            build_metadata,
        )

    catch_up(
        filter_attributable_rows(activity_df).select(
            "customer_id", "date_time", "quantity"
        ),
        table,
        merge_batch,
    )


def _explode_session_days(sessions: DataFrame, margin: timedelta) -> DataFrame:
    """Explode each session into one row per ``day`` it spans, after padding both ends by ``margin``."""
    start_date = to_date(col("session_start") - margin)
    end_date = to_date(col("session_end") + margin)
    return sessions.withColumn("day", explode(date_range(start_date, end_date)))
