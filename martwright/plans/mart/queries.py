"""Entry points that run the mart jobs on a directory of input tables and write their output to scratch space."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, zeroifnull

from martwright.operators.frames import union_with_label
from martwright.plans.mart import (
    calendars,
    dimensions,
    facts,
    incremental,
    price_list,
    refresh,
)
from martwright.plans.staging.repair import compute_repair_totals
from martwright.plans.staging.upkeep import register_history_tables
from martwright.sources.feeds import (
    ACTIVITY,
    ALL_FEEDS,
    DAILY_FEEDS,
    ORDERS,
    RESEARCH,
    Feed,
)
from martwright.sources.inputs import (
    read_activity,
    read_orders,
    read_prices,
    read_research,
)
from martwright.sources.tables import Layer, Table

# Incremental tables take their initial load from reports before this date, then merge the remaining reports.
FIRST_MERGED_REPORT_DATE = date(2022, 1, 1)


def create_scratch_layers(
    spark: SparkSession, folder: str, *feeds: Feed
) -> tuple[Layer, Layer]:
    """Create a scratch staging layer with the given feeds' input tables, and an empty mart layer."""
    return register_history_tables(
        Layer.scratch(spark, "stage"), folder, feeds
    ), Layer.scratch(spark, "mart")


def _write_scratch_table(name: str, rows: DataFrame) -> DataFrame:
    return Layer.scratch(rows.sparkSession, "mart").table(name).replace(rows)


def report_to_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job to load pending reports into the mart, and return the sales fact with calendar dates."""
    stage, mart = create_scratch_layers(spark, sf_dir, *DAILY_FEEDS)
    refresh.run_daily_job(sf_dir, stage, mart)
    sales = mart.read("f_daily_sales").join(
        broadcast(mart.read("d_calendar")), "date_id"
    )
    return sales.select(
        "date_id",
        "fact_date",
        "item_id",
        "customer_id",
        "price",
        "quantity",
        "payment_amount",
    )


def undo_double_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate report loads from staging, rebuild the mart, and return totals per report date."""
    stage, mart = create_scratch_layers(spark, sf_dir, *DAILY_FEEDS)
    refresh.repair_duplicate_loads(stage, mart)
    quantity_columns = {ORDERS: "quantity", ACTIVITY: "quantity", RESEARCH: "sales_qty"}
    return union_with_label(
        "table_name",
        {
            feed.name: compute_repair_totals(stage, feed, column)
            for feed, column in quantity_columns.items()
        },
    )


def refresh_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild dimensions and facts, and return daily totals."""
    stage, mart = create_scratch_layers(spark, sf_dir, ORDERS, ACTIVITY)
    refresh.rebuild_mart(stage, mart)
    return refresh.compute_daily_totals(mart)


def refresh_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the calendar, customer and item dimensions, and return their control totals."""
    stage, mart = create_scratch_layers(spark, sf_dir, ORDERS)
    refresh.rebuild_dimensions(stage, mart)
    return refresh.compute_dimension_totals(mart)


def refresh_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the activity and sales facts against the continuous calendar, and return their union."""
    stage, mart = create_scratch_layers(spark, sf_dir, ORDERS, ACTIVITY)
    refresh.rebuild_gap_free_calendar(stage, mart)
    refresh.rebuild_facts(stage, mart)
    combined_facts = union_with_label(
        "table_name",
        {name: mart.read(name) for name in ("f_activity", "f_daily_sales")},
    )
    key_columns = ["table_name", "date_id", "activity_id", "item_id", "customer_id"]
    return combined_facts.select(
        *key_columns, "click_number", "price", "quantity", "payment_amount"
    )


def build_model_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build all five dimensions and three facts with stable date keys, and return their control totals."""
    stage, mart = create_scratch_layers(spark, sf_dir, *ALL_FEEDS)
    refresh.rebuild_full_model(stage, mart)
    return refresh.compute_full_model_totals(mart)


def d_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the calendar dimension built from order dates."""
    return _write_scratch_table(
        "d_calendar", calendars.build_order_calendar(read_orders(spark, sf_dir))
    )


def d_calendar_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the default continuous calendar (2020-01-01 to 2022-01-01), and return it with daily order line counts."""
    stage, mart = create_scratch_layers(spark, sf_dir, ORDERS)
    calendar = refresh.rebuild_gap_free_calendar(stage, mart)
    line_counts = (
        calendars.with_date_id(stage.read(ORDERS.name), calendar)
        .groupBy("date_id")
        .count()
    )
    return calendar.join(line_counts, "date_id", "left").select(
        *calendar.columns, zeroifnull("count").alias("order_rows")
    )


def d_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the customer dimension."""
    return _write_scratch_table(
        "d_customer", dimensions.customers(read_orders(spark, sf_dir))
    )


def d_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the item dimension."""
    return _write_scratch_table("d_item", dimensions.items(read_orders(spark, sf_dir)))


def d_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the city dimension to the staging and mart layers."""
    return refresh.rebuild_cities(*create_scratch_layers(spark, sf_dir, ORDERS))


def d_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the category dimension."""
    return _write_scratch_table(
        "d_category", dimensions.build_category_dimension(read_prices(spark, sf_dir))
    )


def d_item_with_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the item dimension with each item's current category."""
    return _write_scratch_table(
        "d_item",
        dimensions.build_categorised_item_dimension(
            read_orders(spark, sf_dir), read_prices(spark, sf_dir)
        ),
    )


def customer_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer dimension."""
    return _write_scratch_table(
        "d_customer_history", dimensions.build_customer_scd2(read_orders(spark, sf_dir))
    )


def f_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write site event counts per action and order date."""
    calendar = calendars.build_order_calendar(read_orders(spark, sf_dir))
    return _write_scratch_table(
        "f_activity",
        facts.build_activity_counts(read_activity(spark, sf_dir), calendar),
    )


def f_activity_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write click totals per action and order date."""
    calendar = calendars.build_order_calendar(read_orders(spark, sf_dir))
    return _write_scratch_table(
        "f_activity",
        facts.build_activity_clicks(read_activity(spark, sf_dir), calendar),
    )


def f_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sales fact with the mean price paid."""
    orders = read_orders(spark, sf_dir)
    return _write_scratch_table(
        "f_daily_sales",
        facts.build_daily_sales(orders, calendars.build_order_calendar(orders)),
    )


def f_daily_sales_list_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sales fact with stable date keys and list prices."""
    sales = facts.build_daily_sales_at_list_price(
        read_orders(spark, sf_dir), read_prices(spark, sf_dir)
    )
    return _write_scratch_table("f_daily_sales", sales)


def f_research(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the market research fact."""
    return _write_scratch_table(
        "f_research", facts.build_market_research(read_research(spark, sf_dir))
    )


def price_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the price log into a price list with contiguous, non-overlapping validity periods."""
    return price_list.build_validity_periods(read_prices(spark, sf_dir))


def _run_incremental_merge(
    spark: SparkSession,
    folder: str,
    name: str,
    merge: Callable[[Table, DataFrame], None],
) -> DataFrame:
    table = Layer.scratch(spark, "mart").table(name)
    orders = read_orders(spark, folder)
    merge(table, orders.where(col("report_date") < FIRST_MERGED_REPORT_DATE))
    merge(table, orders.where(col("report_date") >= FIRST_MERGED_REPORT_DATE))
    return table.read()


def upsert_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert into the current orders table, deduplicating re-sent and corrected lines."""
    return _run_incremental_merge(
        spark, sf_dir, "current_orders", incremental.merge_current_orders
    )


def upsert_current_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert into a customer dimension with exactly one current row per customer."""
    customers = _run_incremental_merge(
        spark, sf_dir, "current_customers", incremental.merge_current_customers
    )
    return customers.select(
        "customer_id",
        *incremental.CUSTOMER_COLUMNS,
        "first_order_time",
        "last_order_time"
    )


def merge_daily_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge new and late-arriving orders into the sales fact."""
    sales = _run_incremental_merge(
        spark, sf_dir, "f_daily_sales", incremental.merge_sales
    )
    return sales.select(
        *facts.SALES_KEY, "price", "quantity", "payment_amount", "last_report_date"
    )
