"""Data quality queries over a directory of input tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.operators.frames import union_by_name, union_with_label
from martwright.plans.mart.calendars import build_order_calendar
from martwright.plans.mart.queries import create_scratch_layers
from martwright.plans.mart.refresh import rebuild_facts
from martwright.plans.quality import (
    keys,
    lateness,
    profiling,
    reconciliation,
    repeats,
    volumes,
)
from martwright.runtime import run_concurrently
from martwright.sources.feeds import ACTIVITY, ALL_FEEDS, DAILY_FEEDS, ORDERS, Feed
from martwright.sources.inputs import read_input, read_orders, read_prices

# Date on which the figures for the last closed accounting period were published.
BOOKS_CLOSED_ON = date(2022, 1, 1)


def key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List null and duplicate values of the stage key and the source UUID in the order and activity logs."""

    def check_key(feed: Feed, key_column: str) -> DataFrame:
        violations = keys.find_key_violations(
            read_input(spark, sf_dir, feed), key_column, feed.field_names
        )
        return violations.select(lit(feed.name).alias("table_name"), "*")

    checks = (
        partial(check_key, feed, key_column)
        for feed in (ORDERS, ACTIVITY)
        for key_column in ("id", "uniq_id")
    )
    return union_by_name(run_concurrently(spark, *checks))


def orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List foreign key values that have no match in the referenced feed."""
    orders, activity, research, prices = (
        read_input(spark, sf_dir, feed) for feed in ALL_FEEDS
    )
    checks = {
        "item_without_price": keys.find_unmatched_values(
            orders, "item_id", prices, "item_id"
        ),
        "price_without_order": keys.find_unmatched_values(
            prices, "item_id", orders, "item_id"
        ),
        "visitor_without_order": keys.find_unmatched_values(
            activity, "customer_id", orders, "customer_id"
        ),
        "unknown_city": keys.find_unmatched_values(
            research, "geo_id", orders, "city_id"
        ),
        "unknown_category": keys.find_unmatched_values(
            research, "category_id", prices, "category_id"
        ),
    }
    return union_with_label("check_name", checks)


def dimension_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List item, city and category ids with multiple names, which cause fact rows to fan out in joins."""
    orders = read_orders(spark, sf_dir)
    conflicts = {
        "item": keys.find_name_conflicts(orders, "item_id", "item_name"),
        "city": keys.find_name_conflicts(orders, "city_id", "city_name"),
        "category": keys.find_name_conflicts(
            read_prices(spark, sf_dir), "category_id", "category_name"
        ),
    }
    return union_with_label("dimension", conflicts)


def stage_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every column of the staged tables."""
    profiles = {
        feed.name: profiling.profile_columns(read_input(spark, sf_dir, feed))
        for feed in ALL_FEEDS
    }
    return union_with_label("table_name", profiles)


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure arrival delays for each daily feed and report date."""
    delays = {
        feed.name: lateness.compute_delays_by_report(
            read_input(spark, sf_dir, feed), feed.time_column
        )
        for feed in DAILY_FEEDS
    }
    return union_with_label("table_name", delays)


def sales_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List sales rows in the closed period that were inserted or updated by late-arriving data."""
    return lateness.find_restated_sales(read_orders(spark, sf_dir), BOOKS_CLOSED_ON)


def calendar_key_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map the calendar keys at period close to the keys assigned after late-arriving orders are loaded."""
    return lateness.compare_date_keys(read_orders(spark, sf_dir), BOOKS_CLOSED_ON)


def reconcile_stage_to_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the calendar and both fact tables, then reconcile them against the staged logs."""
    stage, mart = create_scratch_layers(spark, sf_dir, ORDERS, ACTIVITY)
    mart.table("d_calendar").replace(build_order_calendar(stage.read(ORDERS.name)))
    rebuild_facts(stage, mart)
    return reconciliation.reconcile_daily_totals(stage, mart)


def double_loaded_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the report dates of each daily feed that were loaded into stage more than once."""
    duplicate_loads = {
        feed.name: repeats.find_duplicate_loads(
            read_input(spark, sf_dir, feed), feed.field_names
        )
        for feed in DAILY_FEEDS
    }
    return union_with_label("table_name", duplicate_loads)


def sales_overstatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the daily overstatement of the sales fact caused by order lines that were later resent."""
    return repeats.compute_superseded_sales(read_orders(spark, sf_dir))


def volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag days on which a daily feed's row count is at most half or at least twice its baseline."""
    event_times = {
        feed.name: read_input(spark, sf_dir, feed).select(feed.time_column).toDF("time")
        for feed in DAILY_FEEDS
    }
    return volumes.detect_volume_anomalies(union_with_label("table_name", event_times))
