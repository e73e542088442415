"""Daily reconciliation of the staging tables against the mart's fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, to_date, when

from martwright.functions import money
from martwright.operators.frames import union_with_label
from martwright.sources.feeds import ACTIVITY, ORDERS
from martwright.sources.tables import Layer


def reconcile_daily_totals(stage: Layer, mart: Layer) -> DataFrame:
    """Compare each log's daily totals with its fact table. ``status`` explains days dropped by the calendar join."""
    calendar = mart.read("d_calendar").select("date_id", "fact_date")

    def compare_totals(
        stage_table: str, stage_measure: Column, fact_table: str, fact_measure: str
    ) -> DataFrame:
        stage_totals = (
            stage.read(stage_table)
            .groupBy(to_date("date_time").alias("fact_date"))
            .agg(
                count("*").alias("stage_rows"),
                money.sum_or_zero(stage_measure).alias("stage_total"),
            )
        )
        mart_totals = (
            mart.read(fact_table)
            .groupBy("date_id")
            .agg(F.sum(fact_measure).alias("mart_total"))
        )
        status = when(isnull("fact_date"), "no_time").when(
            isnull("date_id"), "no_order_day"
        )
        return (
            stage_totals.join(calendar, "fact_date", "left")
            .join(mart_totals, "date_id", "left")
            .select(
                *stage_totals.columns,
                coalesce("mart_total", lit(0))
                .cast(money.TOTAL_TYPE)
                .alias("mart_total"),
                status.otherwise("matched").alias("status"),
            )
        )

    comparisons = {
        ORDERS.name: compare_totals(
            ORDERS.name, col("payment_amount"), "f_daily_sales", "payment_amount"
        ),
        ACTIVITY.name: compare_totals(
            ACTIVITY.name, lit(1), "f_activity", "click_number"
        ),
    }
    return union_with_label("table_name", comparisons)
