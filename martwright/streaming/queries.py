"""Run the streaming jobs over all available data in a folder of input tables, writing output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from martwright.runtime import scratch_folder
from martwright.sources.deliveries import read_archive
from martwright.sources.feeds import ACTIVITY, ORDERS
from martwright.sources.inputs import read_prices, stream_input
from martwright.sources.report_folders import write_report_folders
from martwright.sources.tables import Layer, Table
from martwright.streaming import activity, carts, orders, reports


def _new_table(spark: SparkSession, name: str) -> Table:
    return Layer.scratch(spark, "live").table(name)


def ingest_new_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpack the archived order files into watched report folders, and load each exactly once."""
    root = scratch_folder(spark, "reports")
    table = _new_table(spark, "orders")
    write_report_folders(read_archive(spark, sf_dir).ready(ORDERS.file_name), root)
    reports.ingest_landed_files(root, ORDERS, table, _new_table(spark, "order_rejects"))
    return table.read().select("report_id", *ORDERS.field_names)


def stream_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally aggregate daily sales per item from the order stream."""
    table = _new_table(spark, "item_sales")
    orders.maintain_item_sales(stream_input(spark, sf_dir, ORDERS), table)
    return table.read().select(
        "date_id", "item_id", "order_rows", "price", "quantity", "payment_amount"
    )


def stream_priced_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each incoming order line with the list price in effect when it was placed."""
    table = _new_table(spark, "priced_orders")
    orders.price_orders(
        stream_input(spark, sf_dir, ORDERS), read_prices(spark, sf_dir), table
    )
    return table.read()


def stream_activity_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate site activity per action in sliding one-hour windows."""
    table = _new_table(spark, "activity_windows")
    activity.maintain_windows(stream_input(spark, sf_dir, ACTIVITY), table)
    return table.read()


def stream_dedup_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the activity stream."""
    table = _new_table(spark, "events")
    activity.deduplicate_events(stream_input(spark, sf_dir, ACTIVITY), table)
    return table.read()


def stream_activity_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain visitor sessions, letting late events extend or merge them."""
    table = _new_table(spark, "sessions")
    activity.maintain_sessions(stream_input(spark, sf_dir, ACTIVITY), table)
    return table.read()


def stream_abandoned_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the add-to-cart events that were not followed by an order within a day."""
    table = _new_table(spark, "abandoned_carts")
    streams = stream_input(spark, sf_dir, ACTIVITY), stream_input(spark, sf_dir, ORDERS)
    carts.maintain_abandoned_carts(*streams, table, _new_table(spark, "order_days"))
    return table.read()
