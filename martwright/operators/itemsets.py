"""Frequent itemsets and item co-occurrence, without generating every item pair of a large basket.

``members`` always has one row per ``basket_id`` and ``item_id``, along with the ``basket_size``. Baskets of up to
``MAX_SMALL_BASKET_SIZE`` items are self-joined directly, which grows the row count by at most a constant factor.
Larger baskets are also counted exactly, but an item is only paired if it occurs in enough other large baskets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from martwright.operators.frames import symmetrize_pairs, union_by_name
from martwright.operators.joins import salted_join
from martwright.runtime import materialize

MAX_SMALL_BASKET_SIZE = 64


def find_frequent_itemsets(
    members: DataFrame,
    min_baskets: int,
    max_size: int,
    size_threshold: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    Returns the sorted ``items`` and the ``basket_count`` of each. Itemsets grow by one item per level: two frequent
    itemsets with the same prefix in the same basket form a candidate.
    """
    has_large_baskets = not members.where(col("basket_size") > size_threshold).isEmpty()
    candidates = members.withColumn("prefix", array().cast("array<int>"))
    levels = []
    for _ in range(max_size - 1):
        if levels:
            candidates = materialize(
                salted_join(candidates, levels[-1], ["prefix", "item_id"], "left_semi")
            )
        pairs = (
            _generate_prefix_filtered_pairs(candidates, min_baskets, size_threshold)
            if has_large_baskets
            else _generate_pairs(candidates, size_threshold)
        )
        candidates = pairs.select(
            array_append("prefix", col("item_id")).alias("prefix"),
            col("other_id").alias("item_id"),
            "basket_id",
            "basket_size",
        )
        support_counts = candidates.groupBy("prefix", "item_id").agg(
            count("*").alias("basket_count")
        )
        levels.append(
            materialize(support_counts.where(col("basket_count") >= min_baskets))
        )
    return union_by_name(levels).select(
        array_append("prefix", col("item_id")).alias("items"), "basket_count"
    )


@dataclass(frozen=True)
class BasketGraph:
    """Item co-occurrence graph, in a representation that grows linearly with the basket data.

    ``near_pairs`` holds every item pair that co-occurs in small baskets, in both directions, with its ``basket_count``.
    ``large`` holds the members of baskets with more than ``small`` items, or is None if there are none.
    """

    members: DataFrame
    near_pairs: DataFrame
    large: DataFrame | None
    small: int


def build_basket_graph(
    members: DataFrame, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> BasketGraph:
    """Build the co-occurrence graph, expanding small baskets into item pairs and keeping large ones as member rows."""
    is_large = col("basket_size") > size_threshold
    grouped_pairs = _generate_pairs(members.where(~is_large), size_threshold).groupBy(
        "item_id", "other_id"
    )
    small_pairs = symmetrize_pairs(
        materialize(grouped_pairs.agg(count("*").alias("basket_count"))),
        "item_id",
        "other_id",
    )
    large_members = members.where(is_large)
    return BasketGraph(
        members,
        small_pairs,
        None if large_members.isEmpty() else large_members,
        size_threshold,
    )


def count_neighbours(graph: BasketGraph) -> DataFrame:
    """Count the distinct items that each item shares a basket with. Items without neighbours are omitted.

    Items in the same set of large baskets have the same neighbours through those baskets, so that count is computed
    once per set, identified by a 128-bit hash signature. It is the cardinality of the block-wise union of the baskets'
    bitmaps, so the neighbours are never enumerated.
    """
    small_pairs = graph.near_pairs.select("item_id", "other_id")
    large_members = graph.large
    if large_members is None:
        return small_pairs.groupBy("item_id").agg(count("*").alias("neighbours"))

    large_members = large_members.select("basket_id", "item_id")
    hash_parts = (bit_xor(xxhash64(lit(seed), "basket_id")) for seed in (1, 2))
    signatures = materialize(
        large_members.groupBy("item_id").agg(array(*hash_parts).alias("combination"))
    )
    baskets = materialize(
        salted_join(large_members, signatures, ["item_id"])
        .select("combination", "basket_id")
        .distinct()
    )
    blocks = large_members.groupBy(
        "basket_id", bitmap_bucket_number("item_id").alias("block")
    )
    bitmaps = materialize(
        blocks.agg(bitmap_construct_agg(bitmap_bit_position("item_id")).alias("bitmap"))
    )
    large_neighbour_counts = (
        salted_join(baskets, bitmaps, ["basket_id"])
        .groupBy("combination", "block")
        .agg(bitmap_count(bitmap_or_agg("bitmap")).alias("items"))
        .groupBy("combination")
        .agg((F.sum("items") - 1).alias("count"))
    )
    other_members = large_members.withColumnRenamed("item_id", "other_id")
    overlapping_pairs = (
        salted_join(small_pairs, large_members, ["item_id"])
        .join(other_members, other_members.columns, "left_semi")
        .select(small_pairs.columns)
    )
    small_only_pairs = small_pairs.join(
        overlapping_pairs.distinct(), small_pairs.columns, "left_anti"
    )
    counts = union_by_name(
        [
            salted_join(signatures, large_neighbour_counts, ["combination"]),
            small_only_pairs.groupBy("item_id").count(),
        ]
    )
    return counts.groupBy("item_id").agg(F.sum("count").alias("neighbours"))


def _generate_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs with ``item_id < other_id`` using a blocked self-join on all other columns."""
    num_blocks = ceil(col("basket_size") / block_size)
    members = members.where(col("basket_size") > 1)
    left = members.withColumn("block", pmod(xxhash64("item_id"), num_blocks))
    right = members.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    join_keys = [name for name in left.columns if name != "item_id"]
    pairs = left.join(right.withColumnRenamed("item_id", "other_id"), join_keys)
    return pairs.where(col("item_id") < col("other_id")).drop("block")


def _generate_prefix_filtered_pairs(
    members: DataFrame, min_baskets: int, size_threshold: int
) -> DataFrame:
    """Like ``_generate_pairs``, but with prefix filtering: the output is complete only for potentially frequent pairs.

    A pair that shares n baskets must share one that is among neither item's n - 1 largest. Each item is therefore
    excluded from pair generation in those baskets, which are only probed for candidate pairs found elsewhere.
    """
    large_members = members.where(col("basket_size") > size_threshold)
    size_desc_window = Window.partitionBy("prefix", "item_id").orderBy(
        desc("basket_size"), "basket_id"
    )
    ranked = large_members.withColumn("rank", row_number().over(size_desc_window))
    excluded_members = materialize(ranked.where(col("rank") < min_baskets).drop("rank"))
    direct_pairs = materialize(
        _generate_pairs(
            members.join(
                excluded_members, ["prefix", "item_id", "basket_id"], "left_anti"
            ),
            size_threshold,
        )
    )
    candidates = symmetrize_pairs(
        direct_pairs.select("prefix", "item_id", "other_id").distinct(),
        "item_id",
        "other_id",
    )
    probed_pairs = (
        salted_join(candidates, excluded_members, ["prefix", "item_id"])
        .join(
            large_members.withColumnRenamed("item_id", "other_id"),
            ["prefix", "other_id", "basket_id"],
            "left_semi",
        )
        .withColumns(
            {
                "item_id": least("item_id", "other_id"),
                "other_id": greatest("item_id", "other_id"),
            }
        )
        .distinct()
    )
    return direct_pairs.unionByName(probed_pairs)
