"""Sales by month, city, category and item."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    getbit,
    lit,
    row_number,
    to_date,
    when,
    year,
)

from martwright.functions import money
from martwright.functions.dates import date_range, month_index, month_start
from martwright.operators.frames import union_by_name
from martwright.operators.joins import salted_join
from martwright.operators.windows import RunningSum, SlicedWindow, PartitionSum
from martwright.plans.mart.dimensions import item_categories, with_category
from martwright.runtime import materialize

# An item gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked items.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def _with_month_start(orders: DataFrame) -> DataFrame:
    return orders.dropna(subset="date_time").withColumn(
        "month_start", month_start("date_time")
    )


def build_sales_cube(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate sales and exact distinct buyer counts by month, city and category, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month = 4, city = 2, category = 1). It distinguishes
    a subtotal from a group with a null id.
    """
    dims = ["month_start", "city_id", "category_id"]
    order_lines = orders.select(
        "id",
        "date_time",
        "city_id",
        "item_id",
        "customer_id",
        "quantity",
        "payment_amount",
    )
    measures = F.sum("quantity").alias("quantity"), money.total("payment_amount").alias(
        "payment_amount"
    )
    # Spark's built-in cube would shuffle each row eight times to count distinct customers. Instead, pre-aggregate by
    # customer, month, city and category, repartition by customer, and roll up within each partition.
    masked_dims = {
        dim: when(getbit("rolled_up", lit(bit)) == 0, col(dim))
        for bit, dim in enumerate(dims[::-1])
    }
    return (
        with_category(_with_month_start(order_lines), prices)
        .groupBy("customer_id", *dims)
        .agg(count("*").alias("order_rows"), *measures)
        .repartition("customer_id")
        .withColumn("rolled_up", explode(lit(list(range(2 ** len(dims))))))
        .withColumns(masked_dims)
        .groupBy("rolled_up", *dims)
        .agg(
            F.sum("order_rows").alias("order_rows"),
            count_distinct("customer_id").alias("customers"),
            *measures,
        )
    )


def rank_best_sellers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` items by revenue per month and customer city.

    The city and name lookups have one row per id, so renamed customers and items don't inflate revenue through
    join fan-out.
    """
    customer_cities = (
        orders.groupBy("customer_id").agg(F.max("city_id").alias("city_id")).dropna()
    )
    sales = (
        _with_month_start(orders)
        .select("id", "month_start", "customer_id", "item_id", "payment_amount")
        .dropna()
    )
    # Spark applies the rank limit before the window's shuffle, so no task receives all of a city's rows.
    rank_window = Window.partitionBy("month_start", "city_id").orderBy(
        desc("revenue"), "item_id"
    )
    ranked = (
        salted_join(sales, customer_cities, ["customer_id"])
        .groupBy("month_start", "city_id", "item_id")
        .agg(money.total("payment_amount").alias("revenue"))
        .withColumn("item_rank", row_number().over(rank_window))
        .where(col("item_rank") <= top_n)
    )
    names = orders.groupBy("item_id").agg(F.min("item_name").alias("item_name"))
    return ranked.join(names, "item_id").select(
        "month_start", "city_id", "item_rank", "item_id", "item_name", "revenue"
    )


def compute_category_growth(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with the previous calendar month and the same month a year earlier."""
    # Pre-aggregate to one row per item and month to avoid join skew.
    by_item_month = _with_month_start(orders.dropna(subset="payment_amount")).groupBy(
        "item_id", "month_start"
    )
    revenue = (
        by_item_month.agg(F.sum("payment_amount").alias("revenue"))
        .join(item_categories(prices), "item_id", "left")
        .groupBy("category_id", "month_start")
        .agg(money.total("revenue").alias("revenue"))
    )
    category_window = Window.partitionBy("category_id").orderBy(
        month_index("month_start")
    )
    lag_months = {"month": 1, "year": 12}
    previous_revenue = {
        f"previous_{period}": F.max("revenue").over(
            category_window.rangeBetween(-lag, -lag)
        )
        for period, lag in lag_months.items()
    }
    ratios = {
        f"{period}_ratio": money.safe_ratio(col("revenue"), col(f"previous_{period}"))
        for period in lag_months
    }
    return revenue.withColumns(previous_revenue).withColumns(ratios)


def compute_rolling_revenue_by_city(
    orders: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each city's revenue for every day in the range, with trailing 7-day, 28-day and year-to-date totals."""
    order_date = to_date("date_time")
    # Orders outside the range get a null date, so they only serve to add their city to the date spine.
    city_sales = (
        orders.dropna(subset="city_id")
        .groupBy(
            "city_id",
            when(order_date.between(start, end), order_date).alias("fact_date"),
        )
        .agg(F.sum("payment_amount").alias("revenue"))
    )
    spine = (
        city_sales.select("city_id")
        .distinct()
        .withColumn("fact_date", explode(date_range(lit(start), lit(end))))
    )
    daily = (
        union_by_name([city_sales.dropna(subset="fact_date"), spine])
        .groupBy("city_id", "fact_date")
        .agg(money.sum_or_zero("revenue").alias("revenue"))
    )
    city_window = Window.partitionBy("city_id").orderBy("fact_date")
    windows = {
        "revenue_7d": city_window.rowsBetween(-6, 0),
        "revenue_28d": city_window.rowsBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("city_id", year("fact_date")).orderBy(
            "fact_date"
        ),
    }
    return daily.withColumns(
        {
            name: F.sum("revenue").over(window).cast(money.TOTAL_TYPE)
            for name, window in windows.items()
        }
    )


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Rank the items with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = col("revenue")
    item_totals = (
        orders.dropna(subset="item_id")
        .groupBy("item_id")
        .agg(money.total("payment_amount").alias("revenue"))
    )
    items = materialize(item_totals.where(revenue > 0)).withColumn("negated", -revenue)
    ranked = SlicedWindow(items, None, ["negated", "item_id"]).add(
        items,
        item_rank=RunningSum(lit(1)),
        cumulative=RunningSum(revenue),
        total=PartitionSum(revenue),
    )
    cumulative = col("cumulative").cast(money.TOTAL_TYPE)
    total = col("total").cast(money.TOTAL_TYPE)
    classes = (
        when((cumulative - revenue) * 100 < total * cutoff, name)
        for name, cutoff in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "item_id",
        "revenue",
        "item_rank",
        cumulative.alias("cumulative_revenue"),
        coalesce(*classes).alias("abc_class"),
    )


def compute_market_share(
    orders: DataFrame, prices: DataFrame, research: DataFrame
) -> DataFrame:
    """Compare the shop's sales with total market sales by month, category and city."""
    group_keys = ["month_start", "category_id", "city_id"]
    own_sales = (
        _with_month_start(orders)
        .groupBy("month_start", "city_id", "item_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("payment_amount").alias("payment_amount"),
        )
        .join(item_categories(prices), "item_id")
    )
    market_sales = research.withColumns(
        {"month_start": month_start("date_id"), "city_id": col("geo_id")}
    )
    totals = (
        union_by_name([own_sales, market_sales])
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("quantity").alias("own_quantity"),
            money.total("payment_amount").alias("own_amount"),
            F.sum("sales_qty").alias("market_quantity"),
            money.total("sales_amt").alias("market_amount"),
        )
    )
    own_amount = coalesce("own_amount", lit(0))
    return totals.withColumn(
        "amount_share", money.safe_ratio(own_amount, col("market_amount"))
    )
