"""Model queries over a directory of input tables. Forecasts use a past cutoff so they can be backtested."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import start_of_day
from martwright.plans.mart.calendars import build_order_calendar
from martwright.plans.mart.facts import build_activity_counts
from martwright.plans.models import (
    categories,
    forecast,
    recommendations,
    repeat_purchase,
    scripted_traffic,
    segments,
)
from martwright.sources.inputs import read_activity, read_orders, read_prices
from martwright.sources.tables import Layer

TRAINING_CUTOFF = date(2021, 12, 1)
FORECAST_START = date(2022, 2, 1)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return segments.segment_customers(read_orders(spark, sf_dir))


def repeat_purchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict which customers will order again within 90 days."""
    return repeat_purchase.predict_repeat_purchases(
        read_orders(spark, sf_dir), read_activity(spark, sf_dir), TRAINING_CUTOFF
    )


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each city's daily units for four weeks."""
    return forecast.forecast_units(read_orders(spark, sf_dir), FORECAST_START)


def item_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten items to each customer that they haven't bought yet."""
    purchases = (
        read_orders(spark, sf_dir)
        .dropna(subset=["customer_id", "item_id"])
        .where("quantity > 0")
    )
    return recommendations.recommend_items(
        purchases.where(col("date_time") < start_of_day(TRAINING_CUTOFF))
    )


def item_category_from_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict categories from item names to impute those missing from the price log."""
    return categories.predict_categories(
        read_orders(spark, sf_dir), read_prices(spark, sf_dir)
    )


def suspicious_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a bot score for each visitor from their site activity."""
    return scripted_traffic.score_visitors(
        read_activity(spark, sf_dir), read_orders(spark, sf_dir)
    )


def f_activity_without_scripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the activity fact table, excluding events from suspected bots."""
    orders = read_orders(spark, sf_dir)
    human_activity = scripted_traffic.exclude_bot_traffic(
        read_activity(spark, sf_dir), orders
    )
    return (
        Layer.scratch(spark, "mart")
        .table("f_activity")
        .replace(build_activity_counts(human_activity, build_order_calendar(orders)))
    )
