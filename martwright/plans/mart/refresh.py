"""Jobs that rebuild the mart from staging. Each is idempotent and safe to rerun after an interruption."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from martwright.functions import money
from martwright.operators.frames import union_with_label
from martwright.plans.mart import calendars, dimensions, facts
from martwright.plans.staging.loading import (
    load_report,
    load_reports,
    open_new_deliveries,
)
from martwright.plans.staging.repair import remove_surplus_rows
from martwright.runtime import run_concurrently
from martwright.sources.feeds import ACTIVITY, DAILY_FEEDS, ORDERS, PRICES, RESEARCH
from martwright.sources.tables import Layer

DIMENSION_IDS = {
    "d_calendar": "date_id",
    "d_customer": "customer_id",
    "d_item": "item_id",
}


def run_daily_job(
    reports_dir: str,
    stage: Layer,
    mart: Layer,
    strict: bool = False,
    report_id: str | None = None,
) -> None:
    """Append ready files that are not yet loaded, or one report's files, to staging, then rebuild the mart."""
    if report_id is None:
        load_reports(open_new_deliveries(reports_dir, stage), stage, strict=strict)
    else:
        load_report(reports_dir, report_id, stage, strict=strict)
    rebuild_mart(stage, mart)


def repair_duplicate_loads(stage: Layer, mart: Layer) -> None:
    """Quarantine the rows that duplicate loads added to the daily feed tables, then rebuild the mart."""
    run_concurrently(
        stage.spark,
        *(partial(remove_surplus_rows, stage, feed) for feed in DAILY_FEEDS)
    )
    rebuild_mart(stage, mart)


def rebuild_mart(stage: Layer, mart: Layer) -> None:
    """Rebuild the dimensions and, once all of them have succeeded, the facts."""
    rebuild_dimensions(stage, mart)
    rebuild_facts(stage, mart)


def rebuild_dimensions(stage: Layer, mart: Layer) -> None:
    """Rebuild the calendar, customer and item dimensions from the staged orders."""
    orders = stage.read(ORDERS.name)
    mart.replace_tables(
        d_calendar=lambda: calendars.build_order_calendar(orders),
        d_customer=lambda: dimensions.customers(orders),
        d_item=lambda: dimensions.items(orders),
    )


def rebuild_facts(stage: Layer, mart: Layer) -> None:
    """Rebuild the activity and sales facts using the date keys of the mart's current calendar."""
    calendar = mart.read("d_calendar")
    mart.replace_tables(
        f_activity=lambda: facts.build_activity_counts(
            stage.read(ACTIVITY.name), calendar
        ),
        # Sorting by date within partitions enables data skipping on Parquet statistics without an extra shuffle.
        f_daily_sales=lambda: facts.build_daily_sales(
            stage.read(ORDERS.name), calendar
        ).sortWithinPartitions("date_id"),
    )


def rebuild_cities(stage: Layer, mart: Layer) -> DataFrame:
    """Rebuild the city dimension in staging and the mart, and return the mart copy."""
    return _write_to_stage_and_mart(
        "d_city", dimensions.cities(stage.read(ORDERS.name)), stage, mart
    )


def rebuild_gap_free_calendar(
    stage: Layer,
    mart: Layer,
    start_date: date = calendars.FIRST_DAY,
    end_date: date = calendars.LAST_DAY,
) -> DataFrame:
    """Write a continuous calendar to staging and the mart. Facts rebuilt against it keep dates without orders."""
    return _write_to_stage_and_mart(
        "d_calendar",
        calendars.build_continuous_calendar(mart.spark, start_date, end_date),
        stage,
        mart,
    )


def _write_to_stage_and_mart(
    table_name: str, rows: DataFrame, stage: Layer, mart: Layer
) -> DataFrame:
    return mart.table(table_name).replace(stage.table(table_name).replace(rows))


def rebuild_full_model(stage: Layer, mart: Layer) -> None:
    """Rebuild all five dimensions and then all three facts of the full model, with stable date keys."""
    orders = stage.read(ORDERS.name)
    prices = stage.read(PRICES.name)
    date_dfs = [
        calendars.distinct_days(stage.read(feed.name), feed.time_column)
        for feed in DAILY_FEEDS
    ]
    mart.replace_tables(
        d_calendar=lambda: calendars.build_keyed_calendar(date_dfs),
        d_customer=lambda: dimensions.customers(orders),
        d_city=lambda: dimensions.cities(orders),
        d_item=lambda: dimensions.build_categorised_item_dimension(orders, prices),
        d_category=lambda: dimensions.build_category_dimension(prices),
    )
    mart.replace_tables(
        f_activity=lambda: facts.build_activity_clicks(
            stage.read(ACTIVITY.name), mart.read("d_calendar")
        ),
        f_daily_sales=lambda: facts.build_daily_sales_at_list_price(orders, prices),
        f_research=lambda: facts.build_market_research(
            stage.read(RESEARCH.name).dropna(subset="date_id")
        ),
    )


def compute_dimension_totals(mart: Layer) -> DataFrame:
    """Compute control totals for the stored dimensions: counts of rows and of distinct, duplicated and null ids."""
    row_count = col("count")
    has_id = isnotnull("id")
    totals = (
        coalesce(F.sum(row_count), lit(0)).alias("row_count"),
        count("id").alias("distinct_ids"),
        count_if(has_id & (row_count > 1)).alias("repeated_ids"),
        coalesce(F.sum(when(~has_id, row_count)), lit(0)).alias("null_id_rows"),
    )
    id_counts = {
        name: mart.read(name).groupBy(col(key).alias("id")).count()
        for name, key in DIMENSION_IDS.items()
    }
    return union_with_label(
        "table_name", {name: counts.agg(*totals) for name, counts in id_counts.items()}
    )


def compute_daily_totals(mart: Layer) -> DataFrame:
    """Compute sales and activity fact totals for each date in the stored calendar."""
    sales = (
        mart.read("f_daily_sales")
        .groupBy("date_id")
        .agg(
            count("*").alias("sales_rows"),
            F.sum("quantity").alias("quantity"),
            money.total("payment_amount").alias("payment_amount"),
        )
    )
    activity = (
        mart.read("f_activity")
        .groupBy("date_id")
        .agg(
            count("*").alias("activity_rows"),
            F.sum("click_number").alias("click_number"),
        )
    )
    return (
        mart.read("d_calendar")
        .select("date_id", "fact_date")
        .join(sales, "date_id", "left")
        .join(activity, "date_id", "left")
        .fillna(0, ["sales_rows", "activity_rows", "click_number"])
    )


def compute_full_model_totals(mart: Layer) -> DataFrame:
    """Compute control totals for the eight stored tables of the full model."""
    date_bounds = [
        F.min("date_id").alias("min_date_id"),
        F.max("date_id").alias("max_date_id"),
    ]
    total_quantity = F.sum("quantity").alias("quantity")
    measures = {
        "f_daily_sales": [
            *date_bounds,
            total_quantity,
            money.total("payment_amount").alias("amount"),
        ],
        "f_research": [
            *date_bounds,
            total_quantity,
            money.total("amount").alias("amount"),
        ],
        "f_activity": [*date_bounds, F.sum("click_number").alias("quantity")],
        "d_calendar": date_bounds,
        **dict.fromkeys(["d_customer", "d_city", "d_item", "d_category"], []),
    }
    totals = {
        name: mart.read(name).agg(count("*").alias("row_count"), *exprs)
        for name, exprs in measures.items()
    }
    return union_with_label("table_name", totals)
