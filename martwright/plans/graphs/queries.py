"""Entry points that run the basket and identity analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.graphs import baskets, identities
from martwright.sources.inputs import read_orders


def basket_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the pairs of items that are bought together, with confidence and lift."""
    return baskets.pair_association_rules(
        baskets.basket_members(read_orders(spark, sf_dir))
    )


def frequent_item_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the bundles of two to five items that are often bought in one checkout."""
    return baskets.find_bundles(baskets.basket_members(read_orders(spark, sf_dir)))


def item_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score items with PageRank to find the most central ones in the co-purchase graph."""
    return baskets.compute_item_centrality(
        baskets.basket_members(read_orders(spark, sf_dir))
    )


def item_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities in the co-purchase graph, as an alternative to the listed categories."""
    return baskets.detect_communities(
        baskets.basket_members(read_orders(spark, sf_dir))
    )


def customer_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the customer ids that probably belong to the same person."""
    return identities.resolve_identities(read_orders(spark, sf_dir))
