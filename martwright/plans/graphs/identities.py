"""Identity resolution: find customer ids that probably belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, nullif, trim

from martwright.operators.components import connected_components
from martwright.operators.joins import with_group_aggregates
from martwright.runtime import materialize

IDENTITY_COLUMNS = ["first_name", "last_name", "city_id"]


def resolve_identities(orders: DataFrame) -> DataFrame:
    """Group customer ids transitively by matching name and city. Names are trimmed and lowercased first.

    Each id is linked only to the minimum id with the same name and city, so a common name adds few edges.
    """
    normalized_names = (
        nullif(lower(trim(name)), lit("")).alias(name)
        for name in ("first_name", "last_name")
    )
    identities = materialize(
        orders.dropna(subset="customer_id")
        .select("customer_id", *normalized_names, "city_id")
        .distinct()
    )
    edges = with_group_aggregates(
        identities.dropna(), IDENTITY_COLUMNS, other=F.min("customer_id")
    )
    labels = connected_components(
        edges.select(col("customer_id").alias("node"), "other")
    )
    groups = with_group_aggregates(
        labels, ["label"], group_id=F.min("node"), group_size=count("*")
    )
    return (
        identities.select("customer_id")
        .distinct()
        .join(groups, col("customer_id") == col("node"), "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
