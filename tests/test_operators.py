"""Compare skew-resistant operators with native Spark and brute-force implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    last,
    lead,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from martwright.operators import itemsets, joins, pagerank
from martwright.operators.communities import modularity_communities
from martwright.operators.components import connected_components
from martwright.operators.itemsets import (
    build_basket_graph,
    find_frequent_itemsets,
    count_neighbours,
)
from martwright.operators.markov import absorption_probabilities
from martwright.operators.quantiles import exact_quantiles
from martwright.operators.windows import (
    NextValue,
    PreviousNonNull,
    RunningSum,
    SlicedWindow,
    PartitionSum,
)
from martwright.runtime import cached, create_literal_df, materialize
from tests.support import assert_rows

BASKET_ITEMS_SCHEMA = "basket_id bigint, basket_size bigint, item_id int"


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows share a hot key, a third have a null key, and a third share a time."""
    return spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key",
        "CASE WHEN id < 10000 THEN 5 WHEN id > 10500 THEN pmod(hash(id), 4000) END AS time",
        "CASE WHEN id % 2500 < 3 THEN id END AS rare",
    )


def largest_task_share(rows) -> float:
    partition_sizes = Counter(
        row.task for row in rows.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("key", ["key", None])
def test_sliced_window_matches_native_window_and_limits_skew(
    skewed, without_shortcuts, key
):
    sliced_df = SlicedWindow(skewed, key, ["time", "id"]).add(
        skewed,
        before=PreviousNonNull(col("rare")),
        after=NextValue(col("id")),
        so_far=RunningSum(col("id")),
        total=PartitionSum(col("rare")),
    )
    partition_window = Window.partitionBy(*([key] if key else []))
    ordered_window = partition_window.orderBy("time", "id")
    expected_df = skewed.select(
        "*",
        last("rare", ignorenulls=True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lead("id").over(ordered_window),
        F.sum("id").over(ordered_window),
        F.sum("rare").over(partition_window),
    )
    assert_rows(sliced_df, expected_df.collect())
    assert largest_task_share(sliced_df) < 0.3


def test_sliced_window_is_correct_with_unrepresentative_sample(skewed):
    window = SlicedWindow(skewed.where("time > 3900"), "key", ["time", "id"])
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_rows(window.add(skewed, n=RunningSum(lit(1))), expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join_and_limits_skew(
    spark, skewed, without_shortcuts, how
):
    lookup_df = spark.range(1000).selectExpr(
        "nullif(id % 500, 0) AS key", "id AS value"
    )
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], how)
    assert_rows(joined_df, skewed.join(lookup_df, "key", how).collect())
    assert largest_task_share(joined_df) < 0.3


def test_salted_join_detects_hot_keys_from_one_percent_sample(
    spark, skewed, without_shortcuts, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    monkeypatch.setattr(joins, "SAMPLES_PER_SALT", 5)
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], "left")
    assert_rows(joined_df, skewed.join(lookup_df, "key", "left").collect())
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize(
    "keys, is_salted",
    [(10, False), (1_000_000, False), (2_000_000, True), (2**62, True)],
)
def test_only_lookups_above_broadcast_threshold_are_salted(
    spark, skewed, capsys, keys, is_salted
):
    joins.salted_join(skewed, spark.range(keys).toDF("key"), ["key"]).explain()
    assert ("_salt" in capsys.readouterr().out) == is_salted


def test_size_estimation_keeps_lookup_cached(spark, skewed):
    with cached(spark.range(10).toDF("key")) as lookup_df:
        joins.salted_join(skewed, lookup_df, ["key"])
        assert lookup_df.storageLevel.useMemory


def test_salted_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(skewed, skewed, ["key"], "full")


def test_group_aggregates_match_window_aggregates_and_limit_skew(
    skewed, without_shortcuts
):
    aggregates = {
        "size": F.count("*"),
        "latest": F.max("time"),
        "nothing": F.max(when(col("id") < 0, 1)),
    }
    result_df = joins.with_group_aggregates(skewed, ["key"], **aggregates)
    expected_df = skewed.withColumns(
        {
            name: expr.over(Window.partitionBy("key"))
            for name, expr in aggregates.items()
        }
    )
    assert_rows(result_df, expected_df.collect())
    assert largest_task_share(result_df) < 0.3


def test_exact_quantiles_match_percentile_disc(skewed):
    df = skewed.dropna(subset="time")
    expected_df = df.groupBy("key").agg(
        F.count("*"),
        *(
            F.expr(f"int(percentile_disc({quantile}) WITHIN GROUP (ORDER BY time))")
            for quantile in (0.5, 0.75)
        ),
    )
    assert_rows(
        exact_quantiles(df, "key", "time", half=Fraction(1, 2), most=Fraction(3, 4)),
        expected_df.collect(),
    )


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = random.Random(1)
    sizes = [1, 1, 2, 2, 2, 3, 3, 4] * 10 + [9, 12, 12, 15, 20, 24]
    return [sorted(rng.sample(range(size + 8), size)) for size in sizes] + [
        [90],
        [91],
        list(range(40, 50)),
    ]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, len(basket), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return create_literal_df(spark, rows, BASKET_ITEMS_SCHEMA)


@pytest.mark.parametrize(
    ("min_baskets", "max_size", "small"), [(2, 2, 4), (4, 4, 4), (3, 3, 64)]
)
def test_frequent_itemsets_match_brute_force(
    spark, baskets, min_baskets, max_size, small
):
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, max_size + 1)
        for itemset in combinations(basket, size)
    )
    itemsets_df = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), min_baskets, max_size, small
    )
    assert_rows(
        itemsets_df,
        [
            (list(itemset), count)
            for itemset, count in support_counts.items()
            if count >= min_baskets
        ],
    )


@pytest.mark.parametrize("small", [4, 64])
def test_neighbour_counts_match_brute_force(spark, baskets, small):
    pairs = {(a, b) for basket in baskets for a in basket for b in basket if a != b}
    graph = build_basket_graph(make_basket_items_df(spark, baskets), small)
    assert_rows(count_neighbours(graph), Counter(a for a, _ in pairs).items())


def test_overlapping_large_baskets_materialize_at_most_input_row_count(
    spark, monkeypatch
):
    rng, materialized_counts = random.Random(2), []
    baskets = [rng.sample(range(-70_000, 70_000, 350), 100) for _ in range(12)]
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda rows: materialized_counts.append(rows.count()) or materialize(rows),
    )
    pairs = {(a, b) for basket in baskets for a in basket for b in basket if a != b}
    assert_rows(
        count_neighbours(build_basket_graph(make_basket_items_df(spark, baskets))),
        Counter(a for a, _ in pairs).items(),
    )
    assert max(materialized_counts) <= 12 * 100


def test_large_basket_avoids_pairwise_expansion(spark):
    size = 100_000
    large_basket_df = spark.range(size).selectExpr(
        "-1L AS basket_id", f"{size}L AS basket_size", "int(id) AS item_id"
    )
    basket_items_df = large_basket_df.union(
        make_basket_items_df(spark, [[1, 2], [3, size]])
    )
    assert_rows(find_frequent_itemsets(basket_items_df, 2, 2), [([1, 2], 2)])
    graph = build_basket_graph(basket_items_df)
    assert pagerank.basket_pagerank(graph, 2, 0.85).agg(F.sum("score")).first()[
        0
    ] == pytest.approx(1)
    assert_rows(
        count_neighbours(graph).groupBy("neighbours").count(),
        [(1, 1), (size - 1, size - 1), (size, 1)],
    )


@pytest.mark.parametrize("small", [4, 64])
def test_pagerank_matches_power_iteration(spark, baskets, monkeypatch, small):
    monkeypatch.setattr(pagerank, "ROWS_PER_SALT", 5)
    items = sorted({item for basket in baskets for item in basket})
    incidence_matrix = np.array(
        [[item in basket for item in items] for basket in baskets], dtype=float
    )
    weights = incidence_matrix.T @ incidence_matrix * (1 - np.eye(len(items)))
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(items), 1 / len(items))
    for _ in range(5):
        scores = 0.15 / len(items) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    graph = build_basket_graph(make_basket_items_df(spark, baskets), small)
    assert_rows(pagerank.basket_pagerank(graph, 5, 0.85), zip(items, scores.tolist()))


def group_nodes_by_label(labels_df) -> list[list[int]]:
    return sorted(
        row[1]
        for row in labels_df.groupBy("label")
        .agg(sort_array(collect_list("node")))
        .collect()
    )


def test_connected_components_handle_long_chains(spark):
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(n, 1000) for n in range(1000, 1050)]
    labels_df = connected_components(
        create_literal_df(
            spark, chain_edges + star_edges + [(-1, -1)], "node bigint, other bigint"
        )
    )
    assert group_nodes_by_label(labels_df) == [
        list(range(301)),
        list(range(1000, 1050)),
    ]


def test_communities_separate_cliques_connected_by_low_weight_edges(spark):
    cliques = [list(range(start, start + 6)) for start in (0, 10, 20)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)] + [
        (0, 10, 1),
        (11, 21, 1),
    ]
    assert (
        group_nodes_by_label(
            modularity_communities(
                create_literal_df(spark, edges, "node int, other int, weight int")
            )
        )
        == cliques
    )


def test_absorption_probabilities_handle_cycles_and_slow_convergence(spark):
    states_df = create_literal_df(
        spark, [(1, 0.0), (2, 0.5), (3, 0.0), (4, 0.001)], "state bigint, direct double"
    )
    transitions = [(1, 2, 0.1), (2, 1, 0.01), (4, 4, 0.996)]
    probabilities_df = absorption_probabilities(
        states_df,
        create_literal_df(
            spark, transitions, "state long, next_state long, probability double"
        ),
    )
    assert_rows(
        probabilities_df, [(1, 0.05 / 0.999), (2, 0.5 / 0.999), (3, 0.0), (4, 0.25)]
    )
