"""Detect abandoned carts: add-to-cart events with no order from the same customer within 24 hours."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, lit, to_date

from martwright.operators.frames import union_by_name
from martwright.operators.joins import salted_join
from martwright.operators.merging import DatePartitionedTable
from martwright.plans.reports.customers import filter_attributable_rows
from martwright.runtime import cached
from martwright.sources.feeds import ADD_TO_CART
from martwright.sources.tables import Table
from martwright.streaming.runner import catch_up

ONE_DAY = timedelta(days=1)


def maintain_abandoned_carts(
    activity: DataFrame, orders: DataFrame, table: Table, order_days: Table
) -> None:
    """Maintain abandoned cart events in ``table``, removing any that a late-arriving order matches.

    ``order_days`` stores each customer's first and last order time per day. The 24-hour window after an event
    spans the rest of that day and the start of the next, so this state is enough to evaluate late events.
    """
    event_time = col("date_time")
    target = DatePartitionedTable(table, event_time)
    order_state = DatePartitionedTable(order_days, col("day"))

    def merge_batch(batch: DataFrame, progress: dict) -> None:
        with cached(batch):
            new_orders = batch.where("is_order").select(
                "customer_id",
                to_date(event_time).alias("day"),
                event_time.alias("first_order"),
                event_time.alias("last_order"),
            )
            # This merge is idempotent, so it needs no progress tracking.
            order_state.merge(
                _aggregate_daily_order_bounds(new_orders), _aggregate_daily_order_bounds
            )
            carts = batch.where("NOT is_order").drop("is_order")
            affected_periods = set()
            if table.has_files():
                lookback_bounds = batch.where("is_order").select(
                    explode(array(event_time - ONE_DAY, event_time)).alias("date_time")
                )
                affected_periods = target.periods_in(lookback_bounds)
                carts = carts.unionByName(table.read(affected_periods))
            order_periods = order_state.periods_in(
                carts.select(
                    explode(array(event_time, event_time + ONE_DAY)).alias("day")
                )
            )
            target.rewrite(
                _filter_abandoned_carts(carts, order_days.read(order_periods)),
                affected_periods,
                progress,
            )

    cart_events = activity.where(col("action_id") == ADD_TO_CART)
    combined_events = union_by_name(
        filter_attributable_rows(stream).select(
            "id", "customer_id", "date_time", lit(is_order).alias("is_order")
        )
        for stream, is_order in ((cart_events, False), (orders, True))
    )
    catch_up(combined_events, table, merge_batch)


def _aggregate_daily_order_bounds(days: DataFrame) -> DataFrame:
    return days.groupBy("customer_id", "day").agg(
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )


def _filter_abandoned_carts(carts: DataFrame, days: DataFrame) -> DataFrame:
    event_time = col("date_time")
    # Pair each day's last order with the next day's first order.
    next_day_orders = days.select(
        "customer_id", date_sub("day", 1).alias("day"), "first_order"
    )
    order_bounds = _aggregate_daily_order_bounds(
        union_by_name([days.drop("first_order"), next_day_orders])
    )
    is_converted = (col("last_order") >= event_time) | (
        col("first_order") <= event_time + ONE_DAY
    )
    joined = salted_join(
        carts.withColumn("day", to_date(event_time)),
        order_bounds,
        ["customer_id", "day"],
        "left",
    )
    return joined.where(~is_converted.eqNullSafe(True)).select(*carts.columns)
