"""Daily demand forecast per city."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    explode,
    lit,
    to_date,
    try_divide,
)

from martwright.functions.dates import date_range
from martwright.runtime import materialize

# Exponential decay half-lives in days. The demand level changes quickly; city and weekday shares change slowly.
LEVEL_HALF_LIFE = 14
CITY_HALF_LIFE = 90
WEEKDAY_HALF_LIFE = 365


def forecast_units(
    orders: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily units per city for ``horizon_days`` days from ``start_date``.

    A single city's daily series is too noisy to model alone, so the forecast is the product of the overall demand
    level, the weekday seasonality and the city's share, all estimated from orders before ``start_date``. The result
    also includes actual units and a seasonal naive baseline that repeats the last week.
    """
    age, units = col("age"), col("units")
    daily_sales = materialize(
        orders.dropna(subset=["city_id", "date_time"])
        .where("quantity > 0")
        .groupBy("city_id", to_date("date_time").alias("fact_date"))
        .agg(F.sum("quantity").alias("units"))
    )
    weekday = F.weekday("fact_date")
    history = daily_sales.withColumns(
        {"age": datediff(lit(start_date), "fact_date"), "weekday": weekday}
    ).where(age > 0)
    last_week = history.where(age <= 7).select(
        "city_id", "weekday", units.alias("last_week")
    )
    forecast_dates = date_range(
        lit(start_date), lit(start_date + timedelta(days=horizon_days - 1))
    )
    forecast = coalesce(col("city_weight") * col("units_per_weight"), lit(0.0))
    return (
        history.groupBy("city_id")
        .agg(F.sum(units * _decay_weight(CITY_HALF_LIFE)).alias("city_weight"))
        .withColumn("fact_date", explode(forecast_dates))
        .withColumn("weekday", weekday)
        .join(broadcast(_estimate_weekday_rates(history)), "weekday", "left")
        .join(last_week, ["city_id", "weekday"], "left")
        .join(daily_sales, ["city_id", "fact_date"], "left")
        .select(
            "city_id",
            "fact_date",
            F.round(forecast, 6).alias("forecast_units"),
            coalesce("last_week", lit(0)).alias("naive_units"),
            coalesce(units, lit(0)).alias("actual_units"),
        )
    )


def _estimate_weekday_rates(history: DataFrame) -> DataFrame:
    """Estimate each weekday's demand per unit of city weight. Days with no sales are treated as closed and ignored."""
    units = col("units")
    weekday_stats = (
        history.groupBy("age", "weekday")
        .agg(F.sum(units).alias("units"))
        .groupBy("weekday")
        .agg(
            try_divide(
                F.sum(units * _decay_weight(WEEKDAY_HALF_LIFE)),
                F.sum(_decay_weight(WEEKDAY_HALF_LIFE)),
            ).alias("usual"),
            F.sum(units * _decay_weight(LEVEL_HALF_LIFE)).alias("recent_units"),
            F.sum(_decay_weight(LEVEL_HALF_LIFE)).alias("recent_days"),
            F.sum(units * _decay_weight(CITY_HALF_LIFE)).alias("city_weights"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per weekday.
    window = Window.partitionBy()
    level = try_divide(
        F.sum("recent_units").over(window),
        F.sum(col("usual") * col("recent_days")).over(window),
    )
    rate = try_divide(col("usual") * level, F.sum("city_weights").over(window))
    return weekday_stats.select("weekday", rate.alias("units_per_weight"))


def _decay_weight(half_life: int) -> Column:
    return F.pow(0.5, col("age") / half_life)
