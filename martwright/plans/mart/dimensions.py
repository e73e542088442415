"""The customer, item, city and category dimensions.

They keep every spelling of a name, so an id can have several rows. Deduplicate them by id before
joining them to facts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from martwright.operators.joins import salted_join
from martwright.operators.windows import (
    NextValue,
    PreviousNonNull,
    RunningSum,
    SlicedWindow,
)

CUSTOMER_NAME_COLUMNS = ["customer_id", "first_name", "last_name"]
VERSIONED_COLUMNS = ["first_name", "last_name", "city_id"]


def customers(orders: DataFrame) -> DataFrame:
    """Return one row per customer id and name, with the maximum city id across the customer's orders."""
    max_city_per_name = F.max(when(isnotnull("customer_id"), col("city_id")))
    names = orders.groupBy(CUSTOMER_NAME_COLUMNS).agg(
        max_city_per_name.alias("city_of_name")
    )
    # A customer has few names, but null ids may have many. Salt those to avoid skew; their city is always null.
    null_id_salt = when(isnull("customer_id"), xxhash64("first_name", "last_name"))
    max_city_per_customer = F.max("city_of_name").over(
        Window.partitionBy("customer_id", null_id_salt)
    )
    return names.select(*CUSTOMER_NAME_COLUMNS, max_city_per_customer.alias("city_id"))


def items(orders: DataFrame) -> DataFrame:
    """Return the distinct item id and name pairs in the orders, including nulls."""
    return orders.select("item_id", "item_name").distinct()


def cities(orders: DataFrame) -> DataFrame:
    """Return the distinct city id and name pairs where neither is null."""
    return orders.select("city_id", "city_name").dropna().distinct()


def build_category_dimension(prices: DataFrame) -> DataFrame:
    """Return the distinct category id and name pairs where neither is null."""
    return prices.select("category_id", "category_name").dropna().distinct()


def item_categories(prices: DataFrame) -> DataFrame:
    """Return each item's category from its latest price record, breaking ties by the highest category id."""
    latest = F.max(struct("datetime", "category_id"))
    return (
        prices.dropna(subset="item_id")
        .groupBy("item_id")
        .agg(latest["category_id"].alias("category_id"))
    )


def with_category(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the current ``category_id``, or null for unlisted items. The join is salted to handle ``item_id`` skew."""
    return salted_join(rows, item_categories(prices), ["item_id"], "left")


def build_categorised_item_dimension(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the item dimension with each item's current category."""
    return with_category(items(orders), prices)


def build_customer_scd2(orders: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with a version number and validity period per name or city change."""
    valid_orders = orders.dropna(subset=["customer_id", "date_time"])
    window = SlicedWindow(valid_orders, "customer_id", ["date_time"])
    states = valid_orders.groupBy("customer_id", "date_time").agg(
        max_by(struct(*VERSIONED_COLUMNS), "id").alias("state")
    )
    state = col("state")
    changes = window.add(states, before=PreviousNonNull(state)).where(
        ~state.eqNullSafe(col("before"))
    )
    versions = window.add(
        changes.drop("before"),
        version_no=RunningSum(lit(1)),
        valid_to=NextValue(col("date_time")),
    )
    return versions.select(
        "customer_id",
        col("version_no").cast("int"),
        "state.*",
        col("date_time").alias("valid_from"),
        "valid_to",
    )
