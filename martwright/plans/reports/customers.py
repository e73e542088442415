"""Customer purchase reports. Rows are pre-aggregated by customer and day or month before any window function."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    first,
    isnotnull,
    lag,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
)

from martwright.functions import money
from martwright.functions.dates import month_index, month_start
from martwright.operators.frames import union_by_name
from martwright.operators.quantiles import exact_quantiles, histogram_quantile
from martwright.runtime import materialize

SCORE_LEVELS = 5


def filter_attributable_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null customer id and timestamp."""
    return df.where(isnotnull("customer_id") & isnotnull("date_time"))


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the shop's latest order), distinct order days and total spend."""
    order_date = to_date("date_time")
    totals = materialize(
        filter_attributable_rows(orders)
        .groupBy("customer_id")
        .agg(
            F.max(order_date).alias("last_day"),
            count_distinct(order_date).alias("order_days"),
            money.sum_or_zero("payment_amount").alias("spend"),
        )
    )
    as_of_date = totals.agg(F.max("last_day")).first()[0]
    recency = datediff(lit(as_of_date), "last_day").alias("recency_days")
    return totals.select("customer_id", recency, "order_days", "spend")


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5, adding a point per quintile of customers ranked strictly lower.

    A quintile ranks strictly below a value if and only if the value exceeds its cutoff, so twelve cutoffs
    are enough to score all customers without a global sort.
    """
    customers = compute_rfm_metrics(orders)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_days"),
        "money_score": col("spend"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    probabilities = {
        f"limit_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    quantiles = exact_quantiles(
        metric_values, "score", "value", **probabilities
    ).collect()
    cutoffs = {row.score: [row[name] for name in probabilities] for row in quantiles}
    return customers.withColumns(
        {
            score: sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(score, [])),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by cohort (month of first order) and month offset."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    month_offset = month_index("month_start") - month_index("cohort_month")
    cohort_activity = (
        filter_attributable_rows(orders)
        .groupBy("customer_id", month_start("date_time").alias("month_start"))
        .agg(F.sum("payment_amount").alias("spend"))
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            F.count("*").alias("active_customers"),
            money.sum_or_zero("spend").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = first("active_customers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
        F.sum("revenue")
        .over(cohort_window)
        .cast(money.TOTAL_TYPE)
        .alias("cumulative_revenue"),
    )


def compute_repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of days between repeat purchases of each item."""
    purchases = filter_attributable_rows(orders).where(
        "item_id IS NOT NULL AND quantity > 0"
    )
    purchase_days = purchases.select(
        "customer_id", "item_id", to_date("date_time").alias("day")
    ).distinct()
    purchase_window = Window.partitionBy("customer_id", "item_id").orderBy("day")
    intervals = purchase_days.select(
        "item_id",
        datediff("day", lag("day").over(purchase_window)).alias("days"),
        (row_number().over(purchase_window) == 2).alias("first_repeat"),
    )
    # Intervals are whole days, so the date range bounds the size of each item's histogram.
    histogram = (
        intervals.dropna()
        .groupBy("item_id", "days")
        .agg(F.count("*").alias("count"), count_if("first_repeat").alias("customers"))
    )
    window = Window.partitionBy("item_id")
    count = F.sum("count")
    cumulative = histogram.withColumns(
        {"so_far": count.over(window.orderBy("days")), "total": count.over(window)}
    )
    return cumulative.groupBy("item_id").agg(
        F.sum("customers").alias("repeat_customers"),
        count.alias("interval_count"),
        (F.sum(col("days") * col("count")) / count).alias("mean_days"),
        histogram_quantile("days", Fraction(1, 2), "so_far", "total").alias(
            "median_days"
        ),
        histogram_quantile("days", Fraction(9, 10), "so_far", "total").alias(
            "p90_days"
        ),
    )


def get_customer_active_days(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per customer and active day, with ``visited`` and ``bought`` flags."""
    fact_date = to_date("date_time").alias("fact_date")
    events = union_by_name(
        filter_attributable_rows(df).select(
            "customer_id", fact_date, lit(is_order).alias("is_order")
        )
        for df, is_order in ((activity, False), (orders, True))
    )
    flags = bool_or(~col("is_order")).alias("visited"), bool_or("is_order").alias(
        "bought"
    )
    return events.groupBy("customer_id", "fact_date").agg(*flags)


def compute_daily_conversion(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily visitor, buyer and first-time buyer counts, and the visitor conversion rate."""
    visited = col("visited")
    bought = col("bought")
    first_purchase_date = F.min(when(bought, col("fact_date"))).over(
        Window.partitionBy("customer_id")
    )
    return (
        get_customer_active_days(activity, orders)
        .withColumn("is_new", col("fact_date") == first_purchase_date)
        .groupBy("fact_date")
        .agg(
            count_if(visited).alias("visitors"),
            count_if(bought).alias("buyers"),
            count_if(visited & bought).alias("converted"),
            count_if("is_new").alias("new_buyers"),
        )
        .withColumn("conversion", try_divide("converted", "visitors"))
    )
