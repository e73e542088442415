"""Basket analysis. A basket is the set of items that one customer ordered at the same timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, lit, size, xxhash64

from martwright.operators.communities import modularity_communities
from martwright.operators.itemsets import (
    build_basket_graph,
    find_frequent_itemsets,
    count_neighbours,
)
from martwright.operators.joins import salted_join, with_group_aggregates
from martwright.operators.pagerank import basket_pagerank
from martwright.runtime import materialize

CHECKOUT_KEYS = ["customer_id", "date_time"]


def basket_members(orders: DataFrame) -> DataFrame:
    """Materialize one row per basket and item, with the basket size. ``basket_id`` is the basket's minimum stage id."""
    group_keys = [*CHECKOUT_KEYS, "item_id"]
    basket_items = (
        orders.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.min("id").alias("id"))
    )
    members = with_group_aggregates(
        basket_items, CHECKOUT_KEYS, basket_id=F.min("id"), basket_size=count("*")
    )
    return materialize(members.select("basket_id", "basket_size", "item_id"))


def frequent_pairs(members: DataFrame) -> DataFrame:
    """Return item pairs that occur in at least two baskets, smaller id first, with their ``basket_count``."""
    pairs = find_frequent_itemsets(members, min_baskets=2, max_size=2)
    return pairs.selectExpr("items[0] AS item_a", "items[1] AS item_b", "basket_count")


def pair_association_rules(members: DataFrame) -> DataFrame:
    """Compute lift and the confidence in both directions for each frequent pair."""
    # A basket of size k has k rows, so baskets can be counted without shuffling their ids.
    rows_by_size = members.groupBy("basket_size").count()
    total_baskets = rows_by_size.agg(F.sum(col("count") / col("basket_size"))).scalar()
    support_counts = members.groupBy("item_id").count()
    pairs = frequent_pairs(members)
    for side in "ab":
        pairs = salted_join(
            pairs,
            support_counts.toDF(f"item_{side}", f"baskets_{side}"),
            [f"item_{side}"],
        )
    confidence_ab, confidence_ba = (
        col("basket_count") / col(f"baskets_{side}") for side in "ab"
    )
    return pairs.select(
        "item_a",
        "item_b",
        "basket_count",
        confidence_ab.alias("confidence_ab"),
        confidence_ba.alias("confidence_ba"),
        (confidence_ab * total_baskets / col("baskets_b")).alias("lift"),
    )


def find_bundles(
    members: DataFrame, min_baskets: int = 5, max_size: int = 5
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` items that occur in at least ``min_baskets`` baskets."""
    return find_frequent_itemsets(members, min_baskets, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("item_ids"),
        size("items").alias("set_size"),
        "basket_count",
    )


def compute_item_centrality(
    members: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each item's neighbour count and PageRank, with edges weighted by the number of shared baskets."""
    graph = build_basket_graph(members)
    scores = basket_pagerank(graph, iterations, damping)
    neighbour_count = coalesce("neighbours", lit(0)).alias("neighbours")
    return scores.join(count_neighbours(graph), "item_id", "left").select(
        "item_id", neighbour_count, "score"
    )


def detect_communities(members: DataFrame) -> DataFrame:
    """Return each item's community, identified by its minimum item id, and the community size.

    Edges are weighted by the number of shared baskets. A large basket is modelled as a separate node, with an edge of
    weight ``basket_size - 1`` to each of its items. An item that never shared a basket forms a singleton community.
    """
    graph = build_basket_graph(members)
    # Items get even node ids and large baskets get odd ones.
    item_node, other_node = (
        col(name).cast("long") * 2 for name in ("item_id", "other_id")
    )
    edges = graph.near_pairs.where(item_node < other_node).select(
        item_node, other_node, "basket_count"
    )
    if graph.large is not None:
        edges = edges.union(
            graph.large.select(
                item_node, xxhash64("basket_id").bitwiseOR(1), col("basket_size") - 1
            )
        )
    node_labels = modularity_communities(edges.toDF("node", "other", "weight"))
    items = members.select("item_id", item_node.alias("node")).distinct()
    item_labels = materialize(
        items.join(node_labels, "node", "left").selectExpr(
            "item_id", "coalesce(label, node) AS label"
        )
    )
    communities = with_group_aggregates(
        item_labels, ["label"], community_id=F.min("item_id"), community_size=count("*")
    )
    return communities.drop("label")
