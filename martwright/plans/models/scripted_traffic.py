"""Bot detection for the activity log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    countDistinct,
    count_if,
    expr,
    greatest,
    hour,
    lag,
    lit,
    minute,
    to_date,
    when,
)

from martwright.operators.joins import salted_join
from martwright.plans.reports.customers import filter_attributable_rows

# Human visitors rarely generate this many separate events in a minute.
BURST_EVENTS_PER_MINUTE = 10
# Daily thresholds that humans rarely reach: evenly spaced events, active hours and repeats of the same action.
STEADY_EVENTS_PER_DAY = 40
ROUND_THE_CLOCK_HOURS = 20
REPETITIVE_EVENTS_PER_DAY = 60
REPETITIVE_SHARE = 0.95
PACE_TOLERANCE = 0.02
# Shared accounts are also very active but buy proportionally, so each checkout offsets this many events that day.
EVENTS_PER_CHECKOUT = 20
MIN_UNEXPLAINED_EVENTS = 20
BOT_SCORE_THRESHOLD = 0.2


def score_visitors(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Score each visitor from 0 to 1 by the share of their events that are bot-like and not explained by purchases.

    Each day uses its strongest signal: bursts, regular intervals, round-the-clock activity or a repeated action.
    Events and checkouts are deduplicated per second, so resent rows don't inflate event rates and even the busiest
    account's daily events fit in one task.
    """
    day = to_date("date_time").alias("day")
    checkouts = (
        filter_attributable_rows(orders)
        .groupBy("customer_id", day)
        .agg(countDistinct(_second_of_day()).alias("checkouts"))
    )
    daily_signals = (
        _compute_daily_bot_signals(activity)
        .join(checkouts, ["customer_id", "day"], "left")
        .fillna({"checkouts": 0})
    )
    signal_columns = [
        "burst_events",
        "steady_events",
        "sleepless_events",
        "monotonous_events",
    ]
    unexplained_events = F.sum(
        greatest(
            greatest(*signal_columns) - EVENTS_PER_CHECKOUT * col("checkouts"), lit(0)
        )
    )
    score = unexplained_events / F.sum("events")
    return daily_signals.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in ["events", *signal_columns, "checkouts"]),
        F.max("peak").alias("peak_events_per_minute"),
        score.alias("score"),
        (
            (score >= BOT_SCORE_THRESHOLD)
            & (unexplained_events >= MIN_UNEXPLAINED_EVENTS)
        ).alias("suspicious"),
    )


def _compute_daily_bot_signals(activity: DataFrame) -> DataFrame:
    """Count total events and events matching each bot signal, per visitor and day."""
    day = to_date("date_time").alias("day")
    second = col("second")
    deduplicated_events = (
        filter_attributable_rows(activity)
        .groupBy("customer_id", day, _second_of_day())
        .agg(F.min("action_id").alias("action"))
    )
    day_window = Window.partitionBy("customer_id", "day").orderBy(second)
    lag1_second, lag2_second = (
        lag(second, offset).over(day_window) for offset in (1, 2)
    )
    gap = second - lag1_second
    event_features = deduplicated_events.withColumns(
        {
            "same_pace": F.abs(gap - (lag1_second - lag2_second))
            <= greatest(PACE_TOLERANCE * gap, lit(1)),
            "same_action": col("action") == lag("action").over(day_window),
            "in_minute": count("*").over(day_window.rangeBetween(-30, 29)),
        }
    )
    event_count = count("*")
    steady_count = count_if("same_pace")
    active_hours = bit_count(bit_or(expr("shiftleft(1, int(second / 3600))")))
    is_repetitive = (event_count >= REPETITIVE_EVENTS_PER_DAY) & (
        count_if("same_action") >= REPETITIVE_SHARE * event_count
    )
    return event_features.groupBy("customer_id", "day").agg(
        event_count.alias("events"),
        F.max("in_minute").alias("peak"),
        count_if(col("in_minute") >= BURST_EVENTS_PER_MINUTE).alias("burst_events"),
        when(steady_count >= STEADY_EVENTS_PER_DAY, steady_count)
        .otherwise(0)
        .alias("steady_events"),
        when(active_hours >= ROUND_THE_CLOCK_HOURS, event_count)
        .otherwise(0)
        .alias("sleepless_events"),
        when(is_repetitive, event_count).otherwise(0).alias("monotonous_events"),
    )


def exclude_bot_traffic(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each event's id, customer, timestamp and action, excluding events from suspected bots."""
    bots = score_visitors(activity, orders).where("suspicious").select("customer_id")
    events = activity.select("id", "customer_id", "date_time", "action_id")
    return salted_join(events, bots, ["customer_id"], "left_anti")


def _second_of_day() -> Column:
    return (
        3600 * hour("date_time") + 60 * minute("date_time") + F.second("date_time")
    ).alias("second")
