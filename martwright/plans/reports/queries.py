"""Entry points that run each report on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.mart.calendars import FIRST_DAY, LAST_DAY
from martwright.plans.reports import behaviour, customers, pricing, sales
from martwright.sources.inputs import (
    read_activity,
    read_orders,
    read_prices,
    read_research,
)


def sales_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report sales and buyers by month, city and category, with every subtotal."""
    return sales.build_sales_cube(
        read_orders(spark, sf_dir), read_prices(spark, sf_dir)
    )


def top_items_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the ten best-selling items per month and customer city."""
    return sales.rank_best_sellers(read_orders(spark, sf_dir))


def category_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return sales.compute_category_growth(
        read_orders(spark, sf_dir), read_prices(spark, sf_dir)
    )


def rolling_city_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each city's daily revenue and rolling totals over the full date spine."""
    return sales.compute_rolling_revenue_by_city(
        read_orders(spark, sf_dir), FIRST_DAY, LAST_DAY
    )


def item_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify items as A, B or C by cumulative share of revenue."""
    return sales.assign_abc_classes(read_orders(spark, sf_dir))


def market_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shop's market share from market research data."""
    return sales.compute_market_share(
        read_orders(spark, sf_dir),
        read_prices(spark, sf_dir),
        read_research(spark, sf_dir),
    )


def category_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track monthly list price inflation per category over the full date spine."""
    return pricing.compute_chained_price_index(
        read_prices(spark, sf_dir), FIRST_DAY, LAST_DAY
    )


def discounts_against_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute discounts from list price per item and month."""
    return pricing.compute_discounts(
        read_orders(spark, sf_dir), read_prices(spark, sf_dir)
    )


def price_change_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the units sold in the two weeks before and after every price change."""
    return pricing.compute_units_around_price_changes(
        read_orders(spark, sf_dir), read_prices(spark, sf_dir)
    )


def unit_price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag order lines whose unit price is far from their item's median, such as mistyped amounts."""
    return pricing.find_unit_price_outliers(read_orders(spark, sf_dir))


def price_elasticity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the list price elasticity of order line quantity per category."""
    return pricing.estimate_price_elasticities(
        read_orders(spark, sf_dir), read_prices(spark, sf_dir)
    )


def customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every customer on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_orders(spark, sf_dir))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track retention for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(read_orders(spark, sf_dir))


def repurchase_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the time between repeat purchases of the same item."""
    return customers.compute_repurchase_intervals(read_orders(spark, sf_dir))


def daily_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each day's visitors, buyers and first-time buyers."""
    return customers.compute_daily_conversion(
        read_activity(spark, sf_dir), read_orders(spark, sf_dir)
    )


def activity_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the activity log and add each session's order totals."""
    return behaviour.with_session_orders(
        behaviour.build_sessions(read_activity(spark, sf_dir)),
        read_orders(spark, sf_dir),
    )


def activity_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the customers per day at each funnel step, from item view to order."""
    return behaviour.compute_daily_funnel(
        read_activity(spark, sf_dir), read_orders(spark, sf_dir)
    )


def action_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutive site actions."""
    return behaviour.compute_action_transitions(read_activity(spark, sf_dir))


def action_conversion_chance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the probability that a session converts to an order after each site action."""
    return behaviour.compute_conversion_probabilities(
        read_activity(spark, sf_dir), read_orders(spark, sf_dir)
    )


def last_touch_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each order line to the customer's last site action in the preceding 24 hours."""
    return behaviour.attribute_last_touch(
        read_orders(spark, sf_dir), read_activity(spark, sf_dir)
    )
