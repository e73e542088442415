"""Pricing reports: price indices, discounts, price change effects, outliers and elasticity."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    log,
    posexplode,
    regr_sxx,
    regr_sxy,
    sequence,
    struct,
    try_divide,
    when,
)

from martwright.functions import money
from martwright.functions.dates import start_of_day, month_index, month_start
from martwright.operators.frames import union_by_name
from martwright.operators.joins import salted_join
from martwright.operators.quantiles import exact_quantiles
from martwright.operators.windows import RunningSum, SlicedWindow
from martwright.plans.mart.dimensions import item_categories
from martwright.plans.mart.price_list import (
    filter_valid_prices,
    build_validity_periods,
    with_list_price,
)
from martwright.runtime import materialize

NEGLIGIBLE_ELASTICITY = 1e-9


def compute_chained_price_index(
    prices: DataFrame, base_month: date, last_month: date
) -> DataFrame:
    """Compute a chained monthly list price index per category, equal to 100 at the start of ``base_month``.

    Each monthly ratio is the geometric mean of the price ratios of the items priced at the start of both months.
    """
    base = month_index(lit(base_month))
    # A price enters the index at the next month start, or immediately if it is set exactly on a month boundary.
    effective_month = greatest(
        month_index(col("datetime") - timedelta(microseconds=1)) + 1 - base, lit(0)
    )
    effective_prices = (
        filter_valid_prices(prices)
        .where(col("datetime") <= start_of_day(last_month))
        .groupBy("item_id", effective_month.alias("set_in"))
        .agg(F.max(struct("datetime", "price"))["price"].alias("price"))
    )
    item_window = Window.partitionBy("item_id").orderBy("set_in")
    valid_until = coalesce(
        lead("set_in").over(item_window) - 1, month_index(lit(last_month)) - base
    )
    price = col("price").cast("double")
    previous_price = when(col("month") == col("set_in"), col("replaced")).otherwise(
        price
    )
    monthly_ratios = (
        effective_prices.withColumns(
            {"replaced": lag(price).over(item_window), "until": valid_until}
        )
        .join(item_categories(prices), "item_id")
        .withColumn("month", explode(sequence("set_in", "until")))
        .where((price > 0) & (previous_price > 0))
        .groupBy("category_id", "month")
        .agg(
            count("*").alias("item_count"),
            avg(log(price / previous_price)).alias("log_ratio"),
        )
    )
    category_window = Window.partitionBy("category_id").orderBy("month")
    return monthly_ratios.select(
        "category_id",
        add_months(lit(base_month), "month").alias("month_start"),
        "item_count",
        exp("log_ratio").alias("monthly_ratio"),
        (100 * exp(F.sum("log_ratio").over(category_window))).alias("price_index"),
    )


def compute_discounts(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute discounts per item and month, relative to the list price in effect at each sale."""
    sales = (
        orders.select("id", "item_id", "date_time", "quantity", "payment_amount")
        .dropna()
        .where("quantity > 0")
    )
    list_amount = col("quantity") * col("list_price")
    sums = (
        with_list_price(sales, prices)
        .groupBy("item_id", month_start("date_time").alias("month_start"))
        .agg(
            count("*").alias("order_rows"),
            count_if(isnull("list_price")).alias("unpriced_rows"),
            count_if(col("payment_amount") < list_amount).alias("discounted_rows"),
            F.sum(list_amount).cast(money.WIDE_TOTAL_TYPE).alias("list_amount"),
            money.total(when(isnotnull("list_price"), col("payment_amount"))).alias(
                "paid_amount"
            ),
        )
    )
    return sums.withColumn(
        "discount_amount",
        (col("list_amount") - col("paid_amount")).cast(money.WIDE_TOTAL_TYPE),
    )


def compute_units_around_price_changes(
    orders: DataFrame, prices: DataFrame, period: timedelta = timedelta(days=14)
) -> DataFrame:
    """Compute the units sold in the ``period`` before and after each list price change.

    The item's running total of units is sampled at three timestamps per change. This avoids a range join, which
    could fan out each sale to many overlapping periods.
    """
    price_changes = materialize(
        build_validity_periods(prices)
        .dropna(subset="previous_price")
        .selectExpr(
            "item_id",
            "valid_from AS changed_at",
            "previous_price AS old_price",
            "price AS new_price",
        )
    )
    changed_at = col("changed_at")
    boundaries = price_changes.select(
        "*",
        posexplode(array(changed_at - period, changed_at, changed_at + period)).alias(
            "reading", "date_time"
        ),
        lit(0).alias("quantity"),
    )
    sales = (
        orders.select("id", "item_id", "date_time", "quantity")
        .dropna()
        .where("quantity > 0")
    )
    # Boundary rows have a null id, so they sort before sales with the same timestamp.
    timeline = union_by_name([sales, boundaries])
    totals = SlicedWindow(timeline, "item_id", ["date_time", "id"]).add(
        timeline, sold=RunningSum(col("quantity"))
    )
    at_start, at_change, at_end = (
        F.max(when(col("reading") == index, col("sold"))) for index in range(3)
    )
    return (
        totals.dropna(subset="reading")
        .groupBy(*price_changes.columns)
        .agg(
            (at_change - at_start).alias("units_before"),
            (at_end - at_change).alias("units_after"),
        )
    )


def find_unit_price_outliers(
    orders: DataFrame, factor: int = 5, min_rows: int = 5
) -> DataFrame:
    """Return the order lines whose unit price is more than ``factor`` times above or below their item's median."""
    order_lines = (
        orders.dropna(subset=["item_id", "payment_amount"])
        .where("quantity > 0")
        .select(
            "id",
            "item_id",
            try_divide("payment_amount", "quantity")
            .cast(money.PRICE_TYPE)
            .alias("unit_price"),
        )
    )
    medians = exact_quantiles(
        order_lines, "item_id", "unit_price", median_price=Fraction(1, 2)
    )
    price = col("unit_price")
    median = col("median_price")
    valid_medians = medians.where((col("value_count") >= min_rows) & (median > 0))
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        salted_join(order_lines, valid_medians, ["item_id"])
        .select("id", "item_id", price, median, direction.alias("direction"))
        .dropna(subset="direction")
    )


def estimate_price_elasticities(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate each category's elasticity by regressing log quantity on log list price with item fixed effects."""
    sales = (
        orders.select("id", "item_id", "date_time", "quantity")
        .dropna()
        .where("quantity > 0")
    )
    log_price = log("list_price")
    log_quantity = log("quantity")
    item_stats = (
        with_list_price(sales, prices)
        .where("list_price > 0")
        .groupBy("item_id")
        .agg(
            count("*").alias("order_rows"),
            regr_sxy(log_quantity, log_price).alias("sxy"),
            regr_sxx(log_quantity, log_price).alias("sxx"),
            (F.min("list_price") < F.max("list_price")).alias("repriced"),
        )
    )
    slope = when(bool_or("repriced"), try_divide(F.sum("sxy"), F.sum("sxx")))
    return (
        item_stats.join(item_categories(prices).dropna(), "item_id")
        .groupBy("category_id")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            count("*").alias("item_count"),
            when(F.abs(slope) < NEGLIGIBLE_ELASTICITY, 0.0)
            .otherwise(slope)
            .alias("elasticity"),
        )
    )
