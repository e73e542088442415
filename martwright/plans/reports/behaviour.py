"""Clickstream reports: sessionization, funnels, action transitions and order attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from martwright.functions import money
from martwright.operators.asof import as_of_join
from martwright.operators.frames import union_by_name
from martwright.operators.joins import salted_join
from martwright.operators.markov import absorption_probabilities
from martwright.operators.sessions import (
    merge_spans,
    time_bucket,
    aggregate_bucket_spans,
)
from martwright.operators.windows import PreviousNonNull, SlicedWindow
from martwright.plans.reports.customers import filter_attributable_rows
from martwright.runtime import materialize, run_concurrently
from martwright.sources.feeds import ADD_TO_CART, CHECK_OUT, VIEW_ITEM

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)
ATTRIBUTION_WINDOW = timedelta(hours=24)


def build_sessions(activity: DataFrame) -> DataFrame:
    """Return one row per session with its entry and exit actions, event count and click count."""
    sort_key = struct("date_time", "id")
    spans = aggregate_bucket_spans(
        filter_attributable_rows(activity),
        "customer_id",
        "date_time",
        SESSION_GAP,
        min_by("action_id", sort_key).alias("entry_action"),
        max_by("action_id", sort_key).alias("exit_action"),
        count("*").alias("event_count"),
        F.sum("quantity").alias("click_count"),
    )
    return merge_spans(
        spans,
        "customer_id",
        SESSION_GAP,
        min_by("entry_action", "session_start").alias("entry_action"),
        max_by("exit_action", "session_start").alias("exit_action"),
        F.sum("event_count").alias("event_count"),
        coalesce(F.sum("click_count"), lit(0)).alias("click_count"),
    )


def with_session_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order line count and revenue from each session's start until ``SESSION_GAP`` after its last event.

    The join keys are customer and 30-minute bucket. A customer has at most two sessions per bucket.
    """
    checkouts = (
        filter_attributable_rows(orders)
        .groupBy(col("customer_id").alias("buyer"), "date_time")
        .agg(count("*").alias("lines"), F.sum("payment_amount").alias("paid"))
    )
    start = col("session_start")
    end = col("session_end") + SESSION_GAP
    order_time = col("date_time")
    buckets = sequence(time_bucket(start, SESSION_GAP), time_bucket(end, SESSION_GAP))
    join_conditions = [
        col("customer_id") == col("buyer"),
        col("slot") == time_bucket(order_time, SESSION_GAP),
        order_time.between(start, end),
    ]
    return (
        sessions.withColumn("slot", explode(buckets))
        .join(checkouts, join_conditions, "left")
        .groupBy(*sessions.columns)
        .agg(
            coalesce(F.sum("lines"), lit(0)).alias("order_rows"),
            money.sum_or_zero("paid").alias("revenue"),
        )
    )


def compute_daily_funnel(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the customers per day who reach each funnel step in sequence: view, add to cart, checkout, order.

    A funnel is complete if the first add-to-cart after the first view is no later than the last checkout
    before the last order. Checking this needs two aggregations and no sort.
    """
    time = col("date_time")
    action = col("action_id")
    keys = ["customer_id", "fact_date"]
    events = filter_attributable_rows(activity).select(
        "customer_id", to_date(time).alias("fact_date"), time, action, "id"
    )
    views = events.where(action == VIEW_ITEM).select(*keys, time.alias("viewed_at"))
    purchases = filter_attributable_rows(orders).select(
        "customer_id", to_date(time).alias("fact_date"), time.alias("ordered_at")
    )
    funnel_bounds = materialize(
        union_by_name([views, purchases])
        .groupBy(*keys)
        .agg(
            F.min("viewed_at").alias("viewed_at"),
            F.max("ordered_at").alias("ordered_at"),
        )
        .dropna(subset="viewed_at")
    )
    carted_at = F.min(when((action == ADD_TO_CART) & (time >= col("viewed_at")), time))
    checked_out_at = when(action == CHECK_OUT, time)
    steps = (
        salted_join(
            events.where(action.isin(ADD_TO_CART, CHECK_OUT)), funnel_bounds, keys
        )
        .groupBy(*keys)
        .agg(
            carted_at.isNotNull().alias("carted"),
            (carted_at <= F.max(checked_out_at)).alias("checked_out"),
            (carted_at <= F.max(when(time <= col("ordered_at"), checked_out_at))).alias(
                "ordered"
            ),
        )
    )
    counts = (
        count_if(step).alias(step) for step in ("carted", "checked_out", "ordered")
    )
    return (
        union_by_name([funnel_bounds, steps])
        .groupBy("fact_date")
        .agg(count("viewed_at").alias("viewed"), *counts)
    )


def compute_action_transitions(activity: DataFrame) -> DataFrame:
    """Return each action transition's count, probability and mean duration. Null marks session start and end."""
    incoming = _count_incoming_transitions(activity)
    # An event with no successor ends its session, so exits equal incoming minus outgoing transitions.
    signed_counts = union_by_name(
        [
            incoming.select(col("to_action").alias("from_action"), "transitions"),
            incoming.select("from_action", (-col("transitions")).alias("transitions")),
        ]
    )
    exits = (
        signed_counts.groupBy("from_action")
        .agg(F.sum("transitions").alias("transitions"))
        .where("transitions > 0")
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_action"))
    return union_by_name([incoming, exits]).select(
        "from_action",
        "to_action",
        "transitions",
        (col("transitions") / outgoing_total).alias("probability"),
        "mean_seconds",
    )


def compute_conversion_probabilities(
    activity: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each action's probability of leading to an order, both directly and after any number of transitions."""
    converted = with_session_orders(
        build_sessions(activity.dropna(subset="action_id")), orders
    ).where("order_rows > 0")
    incoming, conversion_counts = run_concurrently(
        activity.sparkSession,
        lambda: _count_incoming_transitions(activity),
        lambda: materialize(
            converted.groupBy(col("exit_action").alias("state")).count()
        ),
    )
    event_count = F.sum("transitions")
    states = materialize(
        union_by_name(
            [incoming.withColumnRenamed("to_action", "state"), conversion_counts]
        )
        .groupBy("state")
        .agg(
            event_count.alias("event_count"),
            (coalesce(F.sum("count"), lit(0)) / event_count).alias("direct"),
        )
    )
    transitions = incoming.join(states, col("from_action") == col("state")).selectExpr(
        "state", "to_action AS next_state", "transitions / event_count AS probability"
    )
    return states.join(
        absorption_probabilities(states, transitions), "state"
    ).selectExpr(
        "state AS action_id",
        "event_count",
        "direct AS direct_chance",
        "chance AS order_chance",
    )


def _count_incoming_transitions(activity: DataFrame) -> DataFrame:
    """Count events by action and previous action in the session. ``from_action`` is null for the first event."""
    events = (
        filter_attributable_rows(activity)
        .dropna(subset="action_id")
        .select("customer_id", "date_time", "id", "action_id")
    )
    customer_window = SlicedWindow(events, "customer_id", ["date_time", "id"])
    gap = col("date_time") - col("before.date_time")
    is_same_session = gap <= SESSION_GAP
    from_action = when(is_same_session, col("before.action_id"))
    gap_seconds = when(is_same_session, gap.cast("decimal(10,6)").cast("double"))
    return materialize(
        customer_window.add(
            events, before=PreviousNonNull(struct("date_time", "action_id"))
        )
        .groupBy(from_action.alias("from_action"), col("action_id").alias("to_action"))
        .agg(count("*").alias("transitions"), avg(gap_seconds).alias("mean_seconds"))
    )


def attribute_last_touch(
    orders: DataFrame, activity: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each order line to the customer's latest site action within the ``lookback`` window, if any."""
    attributed = as_of_join(
        orders.select("id", "customer_id", "date_time", "payment_amount"),
        activity,
        key="customer_id",
        time="date_time",
        valid_from="date_time",
        precedence=col("id"),
        value=struct(
            col("id").alias("touch_id"),
            col("date_time").alias("touch_time"),
            "action_id",
        ),
        name="touch",
    )
    recent_touch = when(
        col("touch.touch_time") >= col("date_time") - lookback, col("touch")
    )
    return attributed.withColumn("touch", recent_touch).select(
        "id", "customer_id", "payment_amount", "touch.*"
    )
