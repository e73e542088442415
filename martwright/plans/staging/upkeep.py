"""Stage table maintenance: recreate, truncate, count rows and replicate to the production layer."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from martwright.operators.frames import union_with_label
from martwright.plans.staging.loading import (
    get_or_create_quarantine_table,
    get_or_create_stage_table,
)
from martwright.runtime import run_concurrently
from martwright.sources.feeds import ACTIVITY, DAILY_FEEDS, ORDERS, RESEARCH, Feed
from martwright.sources.inputs import feed_input_paths
from martwright.sources.tables import Layer

# Columns replicated to production from each stage table.
PRODUCTION_COLUMNS = {
    ORDERS: ["date_time", "customer_id", "quantity", "payment_amount"],
    ACTIVITY: ["date_time", "customer_id"],
    RESEARCH: ["date_id", "category_id", "geo_id", "sales_qty", "sales_amt"],
}


def register_history_tables(
    stage: Layer, input_dir: str, feeds: Sequence[Feed] = DAILY_FEEDS
) -> Layer:
    """Register the typed tables in ``input_dir`` with the stage layer without copying data. Idempotent."""
    for feed in feeds:
        get_or_create_stage_table(stage, feed).attach(
            feed_input_paths(stage.spark, input_dir, feed)
        )
    return stage


def recreate_tables(stage: Layer, feeds: Sequence[Feed] = DAILY_FEEDS) -> None:
    """Drop and recreate the stage tables and truncate their quarantine tables, so source files can be reloaded."""
    for feed in feeds:
        stage.table(feed.name).drop()
        get_or_create_stage_table(stage, feed)
        get_or_create_quarantine_table(stage, feed).truncate()


def truncate_logs(stage: Layer) -> None:
    """Truncate the order and activity log tables, preserving their schemas."""
    for feed in (ORDERS, ACTIVITY):
        stage.table(feed.name).truncate()


def append_rows(stage: Layer, rows: Mapping[Feed, DataFrame]) -> None:
    """Append typed rows to several stage tables concurrently, matching columns by name."""
    run_concurrently(
        stage.spark,
        *(
            partial(get_or_create_stage_table(stage, feed).append, df)
            for feed, df in rows.items()
        )
    )


def count_table_rows(layer: Layer, table_names: Sequence[str]) -> DataFrame:
    """Return the current row count of each table."""
    counts = {
        name: layer.read(name).agg(count("*").alias("row_count"))
        for name in table_names
    }
    return union_with_label("table_name", counts)


def replicate(stage: Layer, prod: Layer) -> None:
    """Overwrite the production tables with all stage rows, projected to ``PRODUCTION_COLUMNS``."""
    prod.replace_tables(
        **{
            feed.name: partial(stage.read(feed.name).select, columns)
            for feed, columns in PRODUCTION_COLUMNS.items()
        }
    )
