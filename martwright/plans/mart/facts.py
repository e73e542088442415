"""The sales, activity and research facts. Null ids are grouped like other values, and input is not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from martwright.functions import money
from martwright.functions.dates import date_key
from martwright.plans.mart.calendars import with_date_id
from martwright.plans.mart.price_list import with_list_price
from martwright.runtime import materialize

SALES_KEY = ["date_id", "item_id", "customer_id"]


def with_stable_date_id(events: DataFrame) -> DataFrame:
    """Drop rows with a null timestamp and add a YYYYMMDD ``date_id``."""
    return events.dropna(subset="date_time").withColumn(
        "date_id", date_key("date_time")
    )


def additive_sales_aggregates() -> list[Column]:
    """Return additive aggregates over order lines, including the sum and count needed for the mean price."""
    amount = col("payment_amount")
    quantity = col("quantity")
    return [
        F.sum(money.unit_price(amount, quantity)).alias("price_sum"),
        count_if(amount.isNotNull() & (quantity != 0)).alias("priced_rows"),
        F.sum(quantity).alias("quantity"),
        money.total(amount).alias("payment_amount"),
    ]


def with_mean_price(sales_totals: DataFrame) -> DataFrame:
    """Add the mean unit ``price``, derived from the ``additive_sales_aggregates`` columns."""
    return sales_totals.withColumn(
        "price", money.mean_price(col("price_sum"), col("priced_rows"))
    )


def build_daily_sales(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute total quantity, total payment and mean unit price paid per calendar day, item and customer.

    A line with a zero or null quantity has no unit price, but is still included in both totals.
    """
    sales_totals = (
        with_date_id(orders, calendar)
        .groupBy(SALES_KEY)
        .agg(*additive_sales_aggregates())
    )
    return with_mean_price(sales_totals).select(
        *SALES_KEY, "price", "quantity", "payment_amount"
    )


def build_daily_sales_at_list_price(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the sales fact with stable date keys and the list price as of each group's last sale."""
    sales_totals = (
        with_stable_date_id(orders)
        .groupBy(SALES_KEY)
        .agg(
            F.max("date_time").alias("last_sale"),
            F.sum("quantity").alias("quantity"),
            money.total("payment_amount").alias("payment_amount"),
        )
    )
    price = col("list_price").cast(money.PRICE_TYPE).alias("price")
    priced_sales = with_list_price(materialize(sales_totals), prices, "last_sale")
    return priced_sales.select(*SALES_KEY, price, "quantity", "payment_amount")


def build_activity_counts(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count events per action and calendar day. Events on dates missing from the calendar are dropped."""
    return _aggregate_by_action_and_day(with_date_id(activity, calendar), count("*"))


def build_activity_clicks(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum clicks per action and calendar day."""
    return _aggregate_by_action_and_day(
        with_date_id(activity, calendar), F.sum("quantity")
    )


def _aggregate_by_action_and_day(events: DataFrame, measure: Column) -> DataFrame:
    return events.groupBy(col("action_id").alias("activity_id"), "date_id").agg(
        measure.alias("click_number")
    )


def build_market_research(research: DataFrame) -> DataFrame:
    """Sum market sales quantity and amount per YYYYMMDD date key, category and city."""
    return research.groupBy(
        date_key("date_id").alias("date_id"), "category_id", "geo_id"
    ).agg(
        F.sum("sales_qty").alias("quantity"), money.total("sales_amt").alias("amount")
    )
