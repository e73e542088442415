"""Entry points that run the approximate queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.frames import union_by_name, union_with_label
from martwright.plans.estimates import sketches
from martwright.sources.feeds import ACTIVITY, ORDERS
from martwright.sources.inputs import read_activity, read_orders, read_prices
from martwright.sources.tables import Layer


def approx_active_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a sketch of each day's visitors, and estimate daily, weekly and monthly active customers."""
    table = Layer.scratch(spark, "mart").table("daily_visitor_sketches")
    return sketches.estimate_active_customers(
        table.replace(sketches.daily_visitor_sketches(read_activity(spark, sf_dir)))
    )


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of shared buyers for each pair of categories."""
    return sketches.estimate_audience_overlaps(
        read_orders(spark, sf_dir), read_prices(spark, sf_dir)
    )


def approx_payment_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of checkout value per city and month."""
    return sketches.estimate_checkout_quantiles(read_orders(spark, sf_dir))


def approx_heavy_hitters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent customers and items in the activity and order logs."""
    orders = read_orders(spark, sf_dir)
    heavy_hitters_by_table = {
        ACTIVITY.name: sketches.find_heavy_hitters(
            read_activity(spark, sf_dir), "customer_id"
        ),
        ORDERS.name: union_by_name(
            sketches.find_heavy_hitters(orders, column)
            for column in ("customer_id", "item_id")
        ),
    }
    return union_with_label("table_name", heavy_hitters_by_table)
