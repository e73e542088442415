"""List price history, derived from the price log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.operators.asof import as_of_join
from martwright.operators.windows import NextValue, PreviousNonNull, SlicedWindow


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return the price log records with a non-null item id, timestamp and price."""
    return prices.select("item_id", "datetime", "price").dropna()


def with_list_price(
    rows: DataFrame, prices: DataFrame, time_column: str = "date_time"
) -> DataFrame:
    """Add each item's ``list_price`` as of ``time_column``, breaking timestamp ties by the highest price."""
    return as_of_join(
        rows,
        prices,
        key="item_id",
        time=time_column,
        valid_from="datetime",
        precedence=col("price") * 100,
        value=col("price"),
        name="list_price",
    )


def build_validity_periods(prices: DataFrame) -> DataFrame:
    """Return one row per period in which an item's price was unchanged. ``valid_to`` is exclusive."""
    valid_prices = filter_valid_prices(prices).withColumnRenamed(
        "datetime", "valid_from"
    )
    window = SlicedWindow(valid_prices, "item_id", ["valid_from"])
    price = col("price")
    deduplicated = valid_prices.groupBy("item_id", "valid_from").agg(
        F.max(price).alias("price")
    )
    changes = window.add(deduplicated, previous_price=PreviousNonNull(price)).where(
        ~price.eqNullSafe(col("previous_price"))
    )
    periods = window.add(changes, valid_to=NextValue(col("valid_from")))
    return periods.select(
        "item_id", "valid_from", "valid_to", "price", "previous_price"
    )
