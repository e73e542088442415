"""Three variants of the calendar dimension: order dates, a continuous date range, and dates with stable keys."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    dayofmonth,
    lit,
    month,
    row_number,
    to_date,
    year,
)

from martwright.functions.dates import date_key, padded_month_name, short_month_name
from martwright.operators.frames import union_by_name

# Default bounds of the continuous calendar, both inclusive.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2022, 1, 1)


def distinct_days(rows: DataFrame, time_column: str = "date_time") -> DataFrame:
    """Return the distinct dates in ``time_column`` as ``fact_date``. Null timestamps produce a null date."""
    return rows.select(to_date(time_column).alias("fact_date")).distinct()


def build_order_calendar(orders: DataFrame) -> DataFrame:
    """Build a calendar of order dates, numbered from 1. Null timestamps add a final row that never matches in joins.

    An order on a new, earlier date renumbers all later dates, so facts must be rebuilt with this calendar.
    """
    # The window is unpartitioned, but its input is only one row per day.
    date_id = row_number().over(Window.orderBy(asc_nulls_last("fact_date")))
    return _select_date_attributes(
        distinct_days(orders), date_id, padded_month_name("fact_date")
    )


def build_continuous_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build a calendar of every date in the inclusive range, numbered from 1. Reversed bounds produce no rows."""
    offset = col("id").cast("int")
    days = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    return _select_date_attributes(
        days.withColumn("fact_date", lit(start_date) + offset),
        offset + 1,
        short_month_name("fact_date"),
    )


def build_keyed_calendar(date_dfs: Iterable[DataFrame]) -> DataFrame:
    """Build a calendar of the distinct non-null dates in ``date_dfs``, with stable YYYYMMDD keys."""
    return _select_date_attributes(
        union_by_name(date_dfs).dropna().distinct(),
        date_key("fact_date"),
        padded_month_name("fact_date"),
    )


def with_date_id(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``date_id`` to events with an inner join on the calendar, which is small enough to broadcast."""
    date_keys = broadcast(calendar.select("date_id", "fact_date"))
    return events.join(date_keys, to_date("date_time") == col("fact_date"))


def _select_date_attributes(
    dates: DataFrame, date_id: Column, month_name: Column
) -> DataFrame:
    return dates.select(
        date_id.alias("date_id"),
        "fact_date",
        dayofmonth("fact_date").alias("day_num"),
        month("fact_date").alias("month_num"),
        month_name.alias("month_name"),
        year("fact_date").alias("year_num"),
    )
