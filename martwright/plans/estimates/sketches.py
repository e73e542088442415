"""Sketch-based estimates of metrics whose exact computation would shuffle every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    when,
)

from martwright.functions import money
from martwright.functions.dates import month_start
from martwright.plans.mart.dimensions import with_category
from martwright.plans.reports.customers import filter_attributable_rows
from martwright.runtime import materialize

# A theta sketch keeps the 2 ** 14 smallest hashes: at most 128 KB, for a standard error of 0.8%.
SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000
MAX_ITEMS_TRACKED = 10_000


def daily_visitor_sketches(activity: DataFrame) -> DataFrame:
    """Compute the event count and a theta sketch of customer ids for each day."""
    return (
        filter_attributable_rows(activity)
        .groupBy(to_date("date_time").alias("fact_date"))
        .agg(
            count("*").alias("event_count"),
            theta_sketch_agg("customer_id", SKETCH_LG_K).alias("sketch"),
        )
    )


def estimate_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing windows ending on each date in ``sketches``, using only the sketches."""
    age = col("age")
    unions = {
        days: theta_union_agg(when(age < days, col("sketch")), SKETCH_LG_K)
        for days in window_days
    }
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("fact_date", age).alias("fact_date"))
        .agg(
            F.max(when(age == 0, col("event_count"))).alias("event_count"),
            *(
                theta_sketch_estimate(union).alias(f"active_{days}d")
                for days, union in unions.items()
            ),
        )
        .dropna(subset="event_count")
    )


def estimate_audience_overlaps(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """For each pair of categories, estimate how many customers bought from either and from both.

    The self-join runs on one sketch per category, never on customer-level rows.
    """
    sketches = materialize(
        with_category(orders.select("id", "customer_id", "item_id").dropna(), prices)
        .dropna(subset="category_id")
        .groupBy("category_id")
        .agg(theta_sketch_agg("customer_id", SKETCH_LG_K).alias("sketch"))
        .withColumn("place", row_number().over(Window.orderBy("category_id")))
    )
    left = sketches.selectExpr("category_id AS category_a", "sketch AS a", "place")
    right = sketches.where("place > 1").selectExpr(
        "category_id AS category_b",
        "sketch AS b",
        "explode(sequence(1, place - 1)) AS place",
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_LG_K))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return left.join(right, "place").select(
        "category_a",
        "category_b",
        union_size.alias("either_buyers"),
        intersection_size.alias("shared_buyers"),
    )


def estimate_checkout_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate checkout value quantiles per city and month. Results are observed values, never interpolated."""
    quantiles = approx_percentile(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    quantile_cols = (
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return (
        filter_attributable_rows(orders.dropna(subset="payment_amount"))
        .groupBy("customer_id", "date_time", "city_id")
        .agg(money.total("payment_amount").alias("value"))
        .groupBy("city_id", month_start("date_time").alias("month_start"))
        .agg(count("*").alias("checkouts"), *quantile_cols)
    )


def find_heavy_hitters(
    rows: DataFrame, column: str, min_share: float = 0.005
) -> DataFrame:
    """Return the values that account for at least ``min_share`` of a column's non-null rows, with estimated counts.

    The count error is below 0.05% of the row count. The threshold is lowered by that margin to avoid false negatives.
    """
    threshold = min_share - 5 / MAX_ITEMS_TRACKED
    if threshold <= 5 / MAX_ITEMS_TRACKED:
        raise ValueError("The sketch can't tell so small a share from its own error.")
    top_k = call_function(
        "approx_top_k", col(column), lit(int(2 / threshold)), lit(MAX_ITEMS_TRACKED)
    )
    return (
        rows.dropna(subset=column)
        .agg(top_k.alias("top"), count("*").alias("rows"))
        .select(inline("top"), "rows")
        .where(col("count") >= col("rows") * threshold)
        .select(
            lit(column).alias("key_column"),
            col("item").cast("bigint").alias("key_value"),
            col("count").alias("estimated_rows"),
        )
    )
