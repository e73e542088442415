"""Streaming jobs that maintain tables from orders."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions import money
from martwright.plans.mart.incremental import add_sales
from martwright.plans.mart.price_list import build_validity_periods, with_list_price
from martwright.runtime import materialize
from martwright.sources.tables import Table
from martwright.streaming.runner import catch_up


def maintain_item_sales(orders_df: DataFrame, table: Table) -> None:
    """Maintain daily sales per item. A late order updates the day on which it was placed."""

    def merge_batch(batch_df: DataFrame, progress: dict) -> None:
        add_sales(table, batch_df, ["date_id", "item_id"], progress)

    catch_up(
        orders_df.select(
            "date_time", "item_id", "quantity", "payment_amount", "report_date"
        ),
        table,
        merge_batch,
    )


def price_orders(orders_df: DataFrame, prices: DataFrame, table: Table) -> None:
    """Append each order line with the list price as of its order time and the payment shortfall against that price.

    The price log is reduced to price changes once, on the first batch. Each batch joins only the changes for its items.
    """

    @cache
    def get_price_changes() -> DataFrame:
        return materialize(
            build_validity_periods(prices).select(
                "item_id", col("valid_from").alias("datetime"), "price"
            )
        )

    def append_batch(batch_df: DataFrame, progress: dict) -> None:
        shortfall = (col("quantity") * col("list_price") - col("payment_amount")).cast(
            money.WIDE_TOTAL_TYPE
        )
        batch_prices_df = materialize(
            get_price_changes().join(
                batch_df.select("item_id").distinct(), "item_id", "left_semi"
            )
        )
        priced_df = with_list_price(batch_df, batch_prices_df).withColumn(
            "shortfall", shortfall
        )
        table.create(priced_df.schema)
        table.append(priced_df, progress)

    catch_up(
        orders_df.select("id", "item_id", "date_time", "quantity", "payment_amount"),
        table,
        append_batch,
    )
