"""Item recommendations based on popularity and co-purchase affinity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from martwright.operators.frames import symmetrize_pairs, replicate_rows, union_by_name
from martwright.operators.itemsets import (
    BasketGraph,
    build_basket_graph,
    find_frequent_itemsets,
)
from martwright.operators.joins import salted_join, with_group_aggregates
from martwright.operators.windows import RunningSum, SlicedWindow
from martwright.plans.graphs.baskets import basket_members
from martwright.runtime import materialize

# Smoothing terms, added to an item's basket count and subtracted from a pair's, to avoid overrating low-support pairs.
PRIOR_BASKETS = 10
PAIR_DISCOUNT = 0.95
# Sentinel source id for the best-seller candidates that every customer gets. It is outside the range of item ids.
BEST_SELLERS_SOURCE_ID = 1 << 40
# Initial number of candidates read per list, and the factor by which that depth grows on each iteration.
DEPTH_STEP = 4
CANDIDATES_PER_BLOCK = 64


def recommend_items(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each customer's ``top_k`` items among those that only other customers have purchased.

    An item's score is the share of customers who bought it plus its highest affinity to any of the customer's
    items. Every pair that co-occurs in a basket has an affinity. Each purchased item has a candidate list sorted by
    score, which is scanned to increasing depth while its next candidate outranks the customer's k-th result (Fagin's
    threshold algorithm). The result is therefore the exact top k over all items.
    """
    customer_items = materialize(purchases.select("customer_id", "item_id").distinct())
    candidate_limits = customer_items.groupBy("customer_id").agg(
        (count("*") + top_k).alias("needed")
    )
    candidates = _rank_candidates(
        purchases,
        materialize(salted_join(customer_items, candidate_limits, ["customer_id"])),
    )
    best_seller_sources = candidate_limits.select(
        "customer_id", lit(BEST_SELLERS_SOURCE_ID).alias("source")
    )
    sources = union_by_name(
        [customer_items.withColumnRenamed("item_id", "source"), best_seller_sources]
    )
    seen_items = customer_items.withColumn("is_owned", lit(True))
    completed_results = []
    scanned_depth, depth = 0, DEPTH_STEP
    while True:
        top_items = materialize(
            _rank_unpurchased_items(
                union_by_name(
                    [
                        _get_candidates_in_rank_range(
                            sources, candidates, scanned_depth + 1, depth
                        ),
                        seen_items,
                    ]
                ),
                top_k,
            )
        )
        sources = materialize(
            _filter_sources_to_expand(
                sources, candidates.where(col("place") == depth + 1), top_items, top_k
            )
        )
        if sources.isEmpty():
            return union_by_name([*completed_results, top_items])
        pending_customers = materialize(sources.select("customer_id").distinct())
        completed_results.append(
            top_items.join(pending_customers, "customer_id", "left_anti")
        )
        seen_items = union_by_name(
            [top_items.drop("item_rank"), seen_items.where("is_owned")]
        )
        seen_items = materialize(
            salted_join(seen_items, pending_customers, ["customer_id"], "left_semi")
        )
        scanned_depth, depth = depth, depth * DEPTH_STEP


def _get_candidates_in_rank_range(
    sources: DataFrame, candidates: DataFrame, first: int, last: int
) -> DataFrame:
    """Return the candidates ranked ``first`` through ``last`` for each customer's ``sources``, joined by rank block."""
    block_ids = sequence(
        lit((first - 1) // CANDIDATES_PER_BLOCK),
        lit((last - 1) // CANDIDATES_PER_BLOCK),
    )
    block_id = (
        floor((col("place") - 1) / CANDIDATES_PER_BLOCK).cast("int").alias("block")
    )
    candidates_in_range = candidates.where(col("place").between(first, last)).select(
        "source", block_id, "item_id", "score"
    )
    customer_candidates = salted_join(
        sources.withColumn("block", explode(block_ids)),
        candidates_in_range,
        ["source", "block"],
    )
    return customer_candidates.select("customer_id", "item_id", "score")


def _rank_unpurchased_items(items: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's ``top_k`` items by maximum ``score``, excluding items marked ``is_owned`` in any row."""
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "item_id")
    return (
        items.groupBy("customer_id", "item_id")
        .agg(F.max("score").alias("score"), count("is_owned").alias("owned"))
        .where("owned = 0")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("item_rank"),
            "item_id",
            "score",
        )
        .where(col("item_rank") <= top_k)
    )


def _filter_sources_to_expand(
    sources: DataFrame, next_candidates: DataFrame, top_items: DataFrame, top_k: int
) -> DataFrame:
    """Keep ``sources`` whose next candidate outranks the customer's k-th result or could fill an incomplete top k."""
    thresholds = top_items.where(col("item_rank") == top_k).selectExpr(
        "customer_id", "score AS bar", "item_id AS last_id"
    )
    joined = salted_join(
        sources, next_candidates.select("source", "item_id", "score"), ["source"]
    )
    joined = salted_join(joined, thresholds, ["customer_id"], "left")
    passes_threshold = expr(
        "bar IS NULL OR score > bar OR (score = bar AND item_id < last_id)"
    )
    return joined.where(passes_threshold).select("customer_id", "source")


def _rank_candidates(purchases: DataFrame, customer_items: DataFrame) -> DataFrame:
    """Return the candidate items for each ``source`` with their ``score`` and rank (``place``)."""
    customer_count = customer_items.select("customer_id").distinct().count()
    popularity = materialize(
        customer_items.groupBy("item_id").agg(
            (count("*") / customer_count).alias("share")
        )
    )
    best_sellers = popularity.withColumns(
        {"source": lit(BEST_SELLERS_SOURCE_ID), "affinity": lit(0.0)}
    )
    score = F.round(col("share") + col("affinity"), 12)
    candidates = union_by_name(
        [
            salted_join(
                _compute_affinities(purchases, customer_items), popularity, ["item_id"]
            ),
            best_sellers,
        ]
    )
    candidates = materialize(
        candidates.select("source", "item_id", (-score).alias("descending"))
    )
    ranked = SlicedWindow(candidates, "source", ["descending", "item_id"]).add(
        candidates, place=RunningSum(lit(1))
    )
    return materialize(
        ranked.select("source", "item_id", (-col("descending")).alias("score"), "place")
    )


def _compute_affinities(purchases: DataFrame, customer_items: DataFrame) -> DataFrame:
    """Compute pair affinity: the smoothed share of the ``source`` item's baskets that also contain the other item.

    Baskets of all sizes are counted in full. A pair is pruned only if it cannot affect any customer's result.
    """
    members = basket_members(purchases)
    graph = build_basket_graph(members)
    pairs = (
        graph.near_pairs
        if graph.large is None
        else _merge_large_basket_pairs(graph, customer_items)
    )
    pairs = salted_join(pairs, members.groupBy("item_id").count(), ["item_id"])
    affinity = (col("basket_count") - PAIR_DISCOUNT) / (col("count") + PRIOR_BASKETS)
    return pairs.select("item_id", "other_id", affinity).toDF(
        "source", "item_id", "affinity"
    )


def _merge_large_basket_pairs(
    graph: BasketGraph, customer_items: DataFrame
) -> DataFrame:
    """Merge small-basket pairs with candidate large-basket pairs, totalling ``basket_count`` across both.

    Items in the same set of large baskets form a group (``lot``), identified by its minimum item id. The number of
    large baskets that two items share depends only on their groups, so it is computed once per pair of groups.
    """
    item_baskets = graph.large.groupBy("item_id").agg(
        sort_array(collect_list("basket_id")).alias("baskets")
    )
    grouped_items = with_group_aggregates(
        item_baskets, ["baskets"], lot=F.min("item_id")
    )
    grouped_items = materialize(
        grouped_items.select("item_id", "lot", size("baskets").alias("shared"))
    )
    item_groups = grouped_items.select("item_id", "lot")
    representatives = grouped_items.where("item_id = lot")
    reduced_baskets = graph.large.select("basket_id", "item_id")
    reduced_baskets = materialize(
        salted_join(reduced_baskets, representatives, ["item_id"], "left_semi")
    )
    reduced_baskets = materialize(
        with_group_aggregates(reduced_baskets, ["basket_id"], basket_size=count("*"))
    )
    inter_group_pairs = find_frequent_itemsets(
        reduced_baskets, min_baskets=1, max_size=2
    )
    inter_group_pairs = inter_group_pairs.selectExpr(
        "items[0] AS lot", "items[1] AS other_lot", "basket_count AS shared"
    )
    intra_group_pairs = representatives.selectExpr("lot", "lot AS other_lot", "shared")
    overlaps = union_by_name(
        [symmetrize_pairs(inter_group_pairs, "lot", "other_lot"), intra_group_pairs]
    )

    small_basket_pairs = salted_join(
        graph.near_pairs.drop("basket_count"), item_groups, ["item_id"]
    )
    small_basket_pairs = materialize(
        salted_join(
            small_basket_pairs, item_groups.toDF("other_id", "other_lot"), ["other_id"]
        )
    )
    small_basket_pairs = salted_join(small_basket_pairs, overlaps, ["lot", "other_lot"])
    pair_counts = union_by_name(
        [
            graph.near_pairs,
            small_basket_pairs,
            _find_candidate_pairs(graph.members, customer_items, item_groups, overlaps),
        ]
    )
    total = coalesce(F.max("basket_count"), lit(0)) + coalesce(F.max("shared"), lit(0))
    return materialize(
        pair_counts.groupBy("item_id", "other_id").agg(total.alias("basket_count"))
    )


def _find_candidate_pairs(
    members: DataFrame,
    customer_items: DataFrame,
    item_groups: DataFrame,
    overlaps: DataFrame,
) -> DataFrame:
    """Return the pairs that could reach a customer's top k on their ``shared`` large-basket count alone.

    Among a customer's items in one group, the one in the fewest baskets has the highest large-basket affinity to any
    item. That affinity is the same for all items in a target group, so only the group's top ``needed`` best sellers
    are candidates for that customer.
    """
    purchased_items = materialize(
        salted_join(
            customer_items,
            item_groups.join(members.groupBy("item_id").count(), "item_id"),
            ["item_id"],
        )
    )
    rarest_item = F.min(struct("count", "item_id")).item_id.alias("item_id")
    sources = purchased_items.groupBy("customer_id", "needed", "lot").agg(rarest_item)
    sources = sources.groupBy("item_id", "lot").agg(F.max("needed").alias("needed"))
    popularity = materialize(
        purchased_items.groupBy("item_id", "lot").agg((-count("*")).alias("descending"))
    )
    ranked = SlicedWindow(popularity, "lot", ["descending", "item_id"]).add(
        popularity, place=RunningSum(lit(1))
    )
    ranked = materialize(
        ranked.selectExpr("item_id AS other_id", "lot AS other_lot", "place")
    )
    overlaps_with_size = salted_join(
        overlaps, ranked.groupBy("other_lot").count(), ["other_lot"]
    )
    target_groups = materialize(salted_join(sources, overlaps_with_size, ["lot"]))
    target_ranks = replicate_rows(target_groups, least("needed", "count"), "place")
    return salted_join(target_ranks, ranked, ["other_lot", "place"]).select(
        "item_id", "other_id", "shared"
    )
