"""Repeat purchase propensity model."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from martwright.operators.frames import union_by_name
from martwright.plans.reports.customers import get_customer_active_days
from martwright.runtime import materialize

YEAR = timedelta(days=365)
HALF_LIVES_IN_DAYS = (30, 180)


def predict_repeat_purchases(
    orders: DataFrame,
    activity: DataFrame,
    cutoff: date,
    horizon: timedelta = timedelta(days=90),
) -> DataFrame:
    """Return each customer's ``probability`` of ordering again within ``horizon``, with the actual outcome.

    Only customers who ordered before ``cutoff`` are scored. A logistic regression is trained on two earlier
    snapshots whose labels are known by ``cutoff``: the latest possible one, to capture the current level, and the
    one from a year before, to capture seasonality.
    """
    active_days = materialize(get_customer_active_days(activity, orders))
    history = active_days.where(col("fact_date") < cutoff)
    training_cutoffs = {cutoff - horizon, cutoff - max(horizon, YEAR)}
    training_data = materialize(
        union_by_name(
            _build_feature_snapshot(history, day, horizon)
            for day in sorted(training_cutoffs)
        )
    )
    customers = _with_feature_vector(
        _build_feature_snapshot(active_days, cutoff, horizon)
    )
    total_count, positive_count = training_data.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if 0 < positive_count < total_count:
        labelled = _with_feature_vector(training_data).withColumn(
            "label", col("ordered_again").cast("double")
        )
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labelled)
        scored = model.transform(customers).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = customers.withColumn(
            "probability", lit((positive_count + 1) / (total_count + 2))
        )
    return scored.select(
        "customer_id", F.round("probability", 6).alias("probability"), "ordered_again"
    )


def _build_feature_snapshot(
    active_days: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build each customer's features as of ``cutoff``, labelled by whether they ordered again within ``horizon``."""
    age = datediff(lit(cutoff), "fact_date")
    order_age, visit_age = (
        when((age > 0) & col(flag), age) for flag in ("bought", "visited")
    )
    features = [
        F.min(order_age),
        F.max(order_age),
        count(order_age),
        F.min(when(age > 0, age)),
    ]
    for event_age in (order_age, visit_age):
        features += [
            coalesce(F.sum(F.pow(0.5, event_age / half_life)), lit(0))
            for half_life in HALF_LIVES_IN_DAYS
        ]
    return (
        active_days.groupBy("customer_id")
        .agg(
            array(*map(log1p, features)).alias("measures"),
            bool_or(col("bought") & age.between(1 - horizon.days, 0)).alias(
                "ordered_again"
            ),
            count(order_age).alias("order_days"),
        )
        .where("order_days > 0")
    )


def _with_feature_vector(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn("features", array_to_vector("measures"))
