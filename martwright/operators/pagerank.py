"""Weighted PageRank on the item co-occurrence graph.

Small baskets become direct edges. A large basket of k items would produce k * k edges, so it becomes a hub node:
each item contributes part of its score to the hub and receives the sum of all contributions, minus its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, isnotnull, lit, pmod

from martwright.operators.frames import union_by_name
from martwright.operators.itemsets import BasketGraph
from martwright.operators.joins import ROWS_PER_SALT, salted_join
from martwright.runtime import materialize

ITERATIONS_PER_WRITE = 5


def basket_pagerank(graph: BasketGraph, iterations: int, damping: float) -> DataFrame:
    """Compute each item's PageRank ``score``, starting from uniform scores.

    Dangling items (those without neighbours) distribute their score evenly across all items.
    """
    weight = F.sum(col("basket_size") - 1).alias("weight")
    edge_count = count_if(
        isnotnull("other_id") | (col("basket_size") > graph.small)
    ).alias("links")
    item_stats = (
        union_by_name([graph.members, graph.near_pairs])
        .groupBy("item_id")
        .agg(weight, edge_count)
    )
    items = materialize(
        item_stats.select("item_id", "weight", _salts("links").alias("salts"))
    )
    is_dangling = col("weight") == 0
    item_count, dangling_count = items.agg(count("*"), count_if(is_dangling)).first()
    direct_edges, hub_edges = _links(graph, items)

    # Every item gets the base score, even without neighbours. It depends only on its own previous value.
    base_score = uniform_score = 1 / max(item_count, 1)
    scores = items.where(~is_dangling).select(
        col("item_id").alias("node"), "salts", lit(uniform_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        base_score = uniform_score * (
            1 - damping + damping * dangling_count * base_score
        )
        contributions = _compute_contributions(scores, direct_edges)
        if hub_edges:
            in_edges, out_edges = hub_edges
            contributions = contributions.unionByName(
                _compute_contributions(
                    _sum_contributions(_compute_contributions(scores, in_edges)),
                    out_edges,
                )
            )
        scores = _sum_contributions(contributions).withColumn(
            "score", base_score + damping * col("score")
        )
        # With hub edges the scores are used twice, so the plan would double each iteration unless lineage is truncated.
        if hub_edges or iteration % ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)
    dangling_scores = items.where(is_dangling).withColumn("score", lit(base_score))
    return union_by_name(
        [scores.withColumnRenamed("node", "item_id"), dangling_scores]
    ).select("item_id", "score")


def _links(
    graph: BasketGraph, items: DataFrame
) -> tuple[DataFrame, tuple[DataFrame, DataFrame] | None]:
    """Build the item-to-item edges and, if there are large baskets, the edges into and out of their hub nodes."""
    pairs, hub_edges = graph.near_pairs, None
    if graph.large is not None:
        self_corrections = graph.large.groupBy("item_id").agg(
            (-count("*")).alias("basket_count")
        )
        pairs = pairs.unionByName(
            self_corrections.withColumn("other_id", col("item_id"))
        )
        large_members = salted_join(graph.large, items, ["item_id"]).withColumn(
            "basket_salts", _salts("basket_size")
        )
        item_cols = ("item_id", "salts")
        basket_cols = ("basket_id", "basket_salts")
        hub_edges = _materialize_salted_edges(
            large_members, item_cols, basket_cols, 1 / col("weight")
        ), _materialize_salted_edges(large_members, basket_cols, item_cols, lit(1))
    target_items = items.selectExpr("item_id AS other_id", "salts AS other_salts")
    pairs = salted_join(
        salted_join(pairs, items, ["item_id"]), target_items, ["other_id"]
    )
    edge_weight = col("basket_count") / col("weight")
    return (
        _materialize_salted_edges(
            pairs, ("item_id", "salts"), ("other_id", "other_salts"), edge_weight
        ),
        hub_edges,
    )


def _materialize_salted_edges(
    rows: DataFrame,
    source: tuple[str, str],
    target: tuple[str, str],
    edge_weight: Column,
) -> DataFrame:
    """Salt and materialize edges once for all iterations. Each endpoint is an (id, salt count) pair of column names."""
    (source_node, source_salts), (target_node, target_salts) = source, target
    salt = pmod(F.hash(target_node), col(source_salts))
    edges = rows.select(source_node, salt, target_node, target_salts, edge_weight)
    return materialize(edges.toDF("node", "salt", "target", "target_salts", "share"))


def _salts(edge_count_col: str) -> Column:
    return ceil(col(edge_count_col) / ROWS_PER_SALT).cast("int")


def _compute_contributions(scores: DataFrame, edges: DataFrame) -> DataFrame:
    replicated_scores = scores.selectExpr(
        "node", "score", "explode(sequence(0, salts - 1)) AS salt"
    )
    joined = replicated_scores.join(edges, ["node", "salt"])
    return joined.selectExpr(
        "target AS node", "target_salts AS salts", "score * share AS score"
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("node", "salts").agg(F.sum("score").alias("score"))
