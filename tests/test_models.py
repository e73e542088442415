"""Evaluate models on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.functions.dates import start_of_day
from martwright.plans.graphs.queries import item_communities
from martwright.plans.graphs.sql import BASKETS
from martwright.plans.mart.sql import ITEM_CATEGORIES
from martwright.plans.models import queries, recommendations
from martwright.plans.models.categories import predict_categories
from martwright.plans.models.forecast import forecast_units
from martwright.plans.models.repeat_purchase import predict_repeat_purchases
from martwright.plans.reports.sql import LOGS, RFM_METRICS
from martwright.sources.inputs import read_activity, read_orders
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb_query,
    write_inputs,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop(request, tables) -> str:
    return str(tables / request.param)


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_segments,
        queries.repeat_purchase_model,
        queries.demand_forecast,
        queries.item_recommendations,
        queries.item_category_from_name,
        queries.suspicious_visitors,
        queries.f_activity_without_scripts,
        item_communities,
    ],
)
def test_models_handle_empty_and_single_row_inputs(
    spark, tmp_path, empty_inputs, query
):
    assert query(spark, empty_inputs).isEmpty()
    row = dict(
        customer_id=1,
        date_time=datetime(2021, 1, 1),
        city_id=1,
        item_id=1,
        item_name="",
        quantity=1,
    )
    result = query(
        spark, write_inputs(tmp_path, user_order_log=[row], user_activity_log=[row])
    ).collect()
    assert result or query is queries.item_recommendations


def test_customer_segments_form_compact_non_empty_clusters(spark, shop):
    result_df = queries.customer_segments(spark, shop)
    assert_matches_sql(result_df.drop("segment"), shop, RFM_METRICS)
    rows = np.array(result_df.collect(), dtype=float)
    log_features = np.log1p(rows[:, 1:4].clip(0))
    segments = rows[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, shop):
    result_df = queries.repeat_purchase_model(spark, shop)
    labels_sql = f"""
        WITH {LOGS} SELECT customer_id, bool_or(day BETWEEN '2021-12-01' AND '2022-02-28') AS ordered_again
        FROM purchases GROUP BY ALL HAVING min(day) < '2021-12-01'
    """
    assert_matches_sql(result_df.drop("probability"), shop, labels_sql)
    _, probabilities, labels = np.array(result_df.collect(), dtype=float).T
    margins = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    assert (np.sign(margins).mean() + 1) / 2 >= 0.75
    assert abs(probabilities.mean() - labels.mean()) <= 0.1


def test_repeat_purchase_probabilities_ignore_future_and_undated_rows(
    spark, sample_inputs
):
    logs = read_orders(spark, sample_inputs), read_activity(spark, sample_inputs)
    training_logs = [
        log.where(col("date_time") < start_of_day(queries.TRAINING_CUTOFF))
        for log in logs
    ]
    actual_df, expected_df = (
        predict_repeat_purchases(*dfs, queries.TRAINING_CUTOFF).drop("ordered_again")
        for dfs in (logs, training_logs)
    )
    assert_rows(actual_df, expected_df.collect())


def test_forecast_beats_seasonal_naive_baseline(spark, shop):
    result_df = queries.demand_forecast(spark, shop)
    expected_sql = """
        WITH sold AS (
            SELECT city_id, date_time::DATE AS day, sum(quantity)::BIGINT AS units FROM user_order_log
            WHERE quantity > 0 AND city_id IS NOT NULL GROUP BY ALL
        ),
        grid AS (
            SELECT DISTINCT city_id, DATE '2022-02-01' + unnest(range(28))::INT AS fact_date
            FROM sold WHERE day < '2022-02-01'
        )
        SELECT grid.*, coalesce(naive.units, 0) AS naive_units, coalesce(actual.units, 0) AS actual_units FROM grid
        LEFT JOIN sold actual ON actual.city_id = grid.city_id AND actual.day = fact_date
        LEFT JOIN sold naive ON naive.city_id = grid.city_id AND naive.day BETWEEN '2022-01-25' AND '2022-01-31'
            AND weekday(naive.day) = weekday(fact_date)
    """
    assert_matches_sql(result_df.drop("forecast_units"), shop, expected_sql)
    rows = result_df.collect()
    dates_with_sales = {row.fact_date for row in rows if row.actual_units}
    forecast, naive, actual = np.array(
        [row[2:] for row in rows if row.fact_date in dates_with_sales]
    ).T
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() <= 0.9 * ((naive - actual) ** 2).sum()


def test_forecast_ignores_future_rows(spark, awkward_inputs):
    orders_df = read_orders(spark, awkward_inputs)
    training_df = orders_df.where(
        col("date_time") < start_of_day(queries.FORECAST_START)
    )
    actual_df, expected_df = (
        forecast_units(df, queries.FORECAST_START).drop("actual_units")
        for df in (orders_df, training_df)
    )
    assert_rows(actual_df, expected_df.collect())


def purchases_by_customer(input_dir: str, date_operator: str) -> dict[int, set[int]]:
    purchases_sql = f"""
        WITH {LOGS} SELECT customer_id, list(item_id) FROM purchases
        WHERE item_id IS NOT NULL AND quantity > 0 AND day {date_operator} '2021-12-01' GROUP BY ALL
    """
    return {
        customer: set(items)
        for customer, items in run_duckdb_query(input_dir, purchases_sql).fetchall()
    }


@pytest.mark.parametrize("kind", ["sample", "awkward"])
def test_recommendations_return_top_ten_unpurchased_items(spark, request, kind):
    input_dir = request.getfixturevalue(f"{kind}_inputs")
    purchases = purchases_by_customer(input_dir, "<")
    all_items = set().union(*purchases.values())
    rows_by_customer = defaultdict(list)
    for row in sorted(queries.item_recommendations(spark, input_dir).collect()):
        rows_by_customer[row.customer_id].append(row)
    assert rows_by_customer.keys() <= purchases.keys()
    for customer, items in purchases.items():
        rows = rows_by_customer[customer]
        assert [row.item_rank for row in rows] == list(
            range(1, min(10, len(all_items - items)) + 1)
        )
        assert len({row.item_id for row in rows} & (all_items - items)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_reach_popularity_baseline_hits_with_higher_coverage(
    spark, shop
):
    training_purchases = purchases_by_customer(shop, "<")
    holdout_purchases = purchases_by_customer(shop, ">=")
    buyer_counts = Counter(
        item for items in training_purchases.values() for item in items
    )
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    candidates = {
        customer: [item for item in popular_items if item not in items]
        for customer, items in training_purchases.items()
    }
    baseline = [
        (customer, item)
        for customer, items in candidates.items()
        for item in items[:10]
    ]
    recommended = (
        queries.item_recommendations(spark, shop)
        .select("customer_id", "item_id")
        .collect()
    )

    def count_hits(pairs) -> int:
        return sum(
            item in holdout_purchases.get(customer, ()) for customer, item in pairs
        )

    assert count_hits(recommended) >= count_hits(baseline)
    assert len({item for _, item in recommended}) >= 2 * len(
        {item for _, item in baseline}
    )


def test_category_classifier_meets_accuracy_threshold(spark, shop):
    result_df = queries.item_category_from_name(spark, shop)
    expected_sql = f"""
        WITH {ITEM_CATEGORIES}
        SELECT item_id, arg_max(item_name, id) AS item_name, category_id
        FROM user_order_log LEFT JOIN item_categories USING (item_id)
        WHERE item_id IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(result_df.drop("predicted_category_id"), shop, expected_sql)
    rows = result_df.collect()
    labelled = [row for row in rows if row.category_id is not None]
    assert {row.predicted_category_id for row in rows} <= {
        row.category_id for row in labelled
    }
    assert (
        np.mean([row.category_id == row.predicted_category_id for row in labelled])
        >= 0.6
    )


def test_category_prediction_is_case_insensitive_without_label_leakage(spark):
    names = [
        (item, item, f"Чай brand{item}" if item % 2 else f"mug brand{item}")
        for item in range(60)
    ]
    orders_df = spark.createDataFrame(
        [*names, (60, 60, "ЧАЙ unique")], "id bigint, item_id int, item_name string"
    )
    for target_label in (0, 7, None):
        labels = [(item, None, item % 2) for item in range(60)] + [
            (60, None, target_label)
        ]
        prices_df = spark.createDataFrame(
            labels, "item_id int, datetime timestamp_ntz, category_id int"
        )
        assert (
            predict_categories(orders_df, prices_df)
            .where("item_id = 60")
            .first()
            .predicted_category_id
            == 1
        )


def test_communities_have_higher_modularity_than_categories(spark, shop):
    result = item_communities(spark, shop).collect()
    edges = run_duckdb_query(shop, f"WITH {BASKETS} FROM pairs").fetchall()

    def compute_modularity(labels: dict) -> float:
        total_weight = sum(weight for *_, weight in edges)
        internal_weight = 0
        degrees = Counter()
        for src, dst, weight in edges:
            degrees[labels.get(src)] += weight
            internal_weight += weight * (labels.get(src) == labels.get(dst))
        return internal_weight / total_weight - sum(
            (degree / total_weight) ** 2 for degree in degrees.values()
        )

    items = run_duckdb_query(
        shop, f"WITH {BASKETS} SELECT item_id FROM items ORDER BY 1"
    ).fetchall()
    assert sorted(row[:1] for row in result) == items
    sizes = Counter(row.community_id for row in result)
    assert all(
        row.community_size == sizes[row.community_id]
        and row.community_id <= row.item_id
        for row in result
    )
    categories = dict(
        run_duckdb_query(
            shop, f"WITH {ITEM_CATEGORIES} FROM item_categories"
        ).fetchall()
    )
    assert compute_modularity(
        {row.item_id: row.community_id for row in result}
    ) > compute_modularity(categories)


def test_only_bursts_without_purchases_are_suspicious(spark, tmp_path):
    def make_events(customer: int, count: int, interval_seconds: int) -> list[dict]:
        timestamps = (
            datetime(2021, 5, 3, 9) + timedelta(seconds=interval_seconds * i)
            for i in range(count)
        )
        return [
            {"customer_id": customer, "date_time": timestamp, "action_id": 2}
            for timestamp in timestamps
        ]

    bot = make_events(1, 200, 2)
    human = make_events(2, 30, 50)
    duplicates = make_events(3, 1, 0) * 200
    shared_account = make_events(4, 200, 2)
    anonymous = [{"date_time": datetime(2021, 5, 3), "action_id": 2}]
    legitimate_events = human + duplicates + shared_account + anonymous
    orders = make_events(4, 40, 10) + make_events(1, 1, 0)
    input_dir = write_inputs(
        tmp_path, user_activity_log=bot + legitimate_events, user_order_log=orders
    )
    scores_df = queries.suspicious_visitors(spark, input_dir).select(
        "customer_id", "score", "suspicious"
    )
    assert_rows(
        scores_df, [(1, 0.9, True), (2, 0.0, False), (3, 0.0, False), (4, 0.0, False)]
    )
    assert_rows(
        queries.f_activity_without_scripts(spark, input_dir),
        [(2, 1, len(legitimate_events))],
    )


def test_slow_bots_score_higher_than_humans_and_shared_accounts(spark, tmp_path):
    rng = random.Random(0)

    def make_events(
        customer: int, gaps: list[int], num_action_types: int
    ) -> list[dict]:
        timestamps = (
            datetime(2021, 5, 3) + timedelta(seconds=offset)
            for offset in accumulate(gaps)
        )
        return [
            {
                "customer_id": customer,
                "date_time": timestamp,
                "action_id": rng.randint(1, num_action_types),
            }
            for timestamp in timestamps
        ]

    def sample_gaps(count: int, max_seconds: int) -> list[int]:
        return [rng.randint(20, max_seconds) for _ in range(count)]

    fixed_interval_bot = make_events(1, [7] * 900, 8)
    always_on_bot = make_events(2, sample_gaps(200, 1700), 8)
    single_action_bot = make_events(3, sample_gaps(90, 200), 1)
    human = make_events(4, sample_gaps(90, 200), 8)
    shared_account = make_events(5, sample_gaps(2000, 60), 8)
    events = (
        fixed_interval_bot + always_on_bot + single_action_bot + human + shared_account
    )
    input_dir = write_inputs(
        tmp_path, user_activity_log=events, user_order_log=shared_account[::5]
    )
    scores_df = queries.suspicious_visitors(spark, input_dir)
    rounded_df = scores_df.select("customer_id", F.round("score"), "suspicious")
    assert_rows(
        rounded_df,
        [
            (1, 1.0, True),
            (2, 1.0, True),
            (3, 1.0, True),
            (4, 0.0, False),
            (5, 0.0, False),
        ],
    )


def make_order_lines(*baskets) -> list[dict]:
    timestamp = datetime(2021, 1, 1)
    lines = (
        (customer, item) for customer, basket in enumerate(baskets) for item in basket
    )
    return [
        dict(customer_id=customer, item_id=item, date_time=timestamp, quantity=1)
        for customer, item in lines
    ]


def test_communities_are_detected_from_single_baskets_of_any_size(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        user_order_log=make_order_lines(
            [1, 2], [3, 4, 5], [6], range(100, 200), range(199, 300)
        ),
    )
    sizes = dict(
        item_communities(spark, input_dir)
        .select("community_id", "community_size")
        .distinct()
        .collect()
    )
    assert sizes in (
        {1: 2, 3: 3, 6: 1, 100: 100, 200: 100},
        {1: 2, 3: 3, 6: 1, 100: 99, 199: 101},
    )


def test_recommendations_use_low_affinity_items_when_top_candidates_are_purchased(
    spark, tmp_path
):
    high_affinity_items = [*range(1, 16)]
    unrelated_baskets = [[item] for item in range(20, 40)]
    input_dir = write_inputs(
        tmp_path,
        user_order_log=make_order_lines(
            high_affinity_items, high_affinity_items, [1, 99], *unrelated_baskets
        ),
    )
    recommended_df = (
        queries.item_recommendations(spark, input_dir)
        .where("customer_id = 0")
        .orderBy("item_rank")
    )
    assert [row.item_id for row in recommended_df.collect()] == [99, *range(20, 29)]


def test_recommendations_do_not_truncate_bulk_orders(spark, tmp_path):
    rng = random.Random(0)
    bulk_baskets = [
        range(640),
        range(640),
        range(500, 800),
        rng.sample(range(900), 200),
        rng.sample(range(900), 65),
    ]
    baskets = bulk_baskets + [
        rng.sample(range(0, 900, 7), rng.randint(1, 5)) for _ in range(95)
    ]
    buyer_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    def compute_score(basket, item) -> float:
        affinity = max(
            0,
            *(
                (pair_counts[purchased, item] - 0.95) / (buyer_counts[purchased] + 10)
                for purchased in basket
            ),
        )
        return round(buyer_counts[item] / len(baskets) + affinity, 12)

    expected = []
    for customer, basket in enumerate(baskets):
        top_items = sorted(
            (-compute_score(basket, item), item)
            for item in buyer_counts.keys() - basket
        )[:10]
        expected += [
            (customer, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(top_items, 1)
        ]
    input_dir = write_inputs(tmp_path, user_order_log=make_order_lines(*baskets))
    assert_rows(queries.item_recommendations(spark, input_dir), expected)


def test_recommendations_limit_join_fanout_for_large_purchase_histories(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    baskets = [rng.sample(range(400), 8) for _ in range(400)]
    lines = make_order_lines(*baskets)
    purchases = defaultdict(set)
    for line in lines:
        day, customer = divmod(line["customer_id"], 40)
        line.update(
            customer_id=customer, date_time=line["date_time"] + timedelta(days=day)
        )
        purchases[customer].add(line["item_id"])
    buyer_counts = Counter(item for items in purchases.values() for item in items)
    basket_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    def compute_score(items, item) -> float:
        affinity = max(
            0,
            *(
                (pair_counts[purchased, item] - 0.95) / (basket_counts[purchased] + 10)
                for purchased in items
            ),
        )
        return round(buyer_counts[item] / len(purchases) + affinity, 12)

    expected = []
    for customer, items in purchases.items():
        top_items = sorted(
            (-compute_score(items, item), item) for item in buyer_counts.keys() - items
        )[:10]
        expected += [
            (customer, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(top_items, 1)
        ]
    original_join = recommendations.salted_join
    joined_dfs = []

    def record_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(recommendations, "salted_join", record_join)
    assert_rows(
        queries.item_recommendations(
            spark, write_inputs(tmp_path, user_order_log=lines)
        ),
        expected,
    )
    assert sum(
        df.count() for df in joined_dfs if {"customer_id", "score"} <= set(df.columns)
    ) < 25 * len(lines)
