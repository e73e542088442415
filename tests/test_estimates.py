"""Compare estimates with exact results, on the sample tables and on data that exceeds the sketches' capacity."""

from datetime import date

import pytest
from pyspark.sql.functions import to_date

from martwright.plans.estimates import queries, sketches
from martwright.plans.mart.sql import ITEM_CATEGORIES
from martwright.plans.reports.sql import LOGS
from martwright.sources.feeds import ACTIVITY, ORDERS, PRICES
from martwright.sources.inputs import input_path, read_activity
from tests.support import assert_rows, run_duckdb_query


@pytest.fixture(scope="module")
def crowded_inputs(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("crowded"))
    log_df = spark.range(400_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id < 3100 THEN 2 WHEN id < 5300 THEN 3 ELSE pmod(xxhash64(id), 150000) END"
        " AS customer_id",
        "TIMESTAMP_NTZ '2021-01-20' + make_dt_interval(0, 0, 0, id * 9) AS date_time",
        "CAST(id % 2 AS INT) AS city_id",
        "CAST(log2(id + 1) AS INT) AS item_id",
        "CAST(pmod(hash(id), 1000000) / 100 - 50 AS DECIMAL(14, 2)) AS payment_amount",
    )
    prices_df = spark.range(20).selectExpr(
        "TIMESTAMP_NTZ '2021-01-01' AS datetime",
        "CAST(id AS INT) AS item_id",
        "CAST(id % 5 AS INT) AS category_id",
    )
    for feed, df in ((ORDERS, log_df), (ACTIVITY, log_df), (PRICES, prices_df)):
        df.write.parquet(input_path(input_dir, feed.name))
    return input_dir


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def inputs(request) -> str:
    return request.getfixturevalue(f"{request.param}_inputs")


def index_by_key(rows, key_length: int) -> dict:
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}


def test_active_customer_estimates_are_within_five_percent(spark, inputs):
    exact_sql = f"""
        WITH {LOGS}, days AS (SELECT day AS last_day, count(*) AS events FROM site_events GROUP BY day),
        seen AS (SELECT DISTINCT day, customer_id FROM site_events)
        SELECT last_day, events, count(DISTINCT customer_id) FILTER (day = last_day),
            count(DISTINCT customer_id) FILTER (day > last_day - 7), count(DISTINCT customer_id)
        FROM days JOIN seen ON day BETWEEN last_day - 29 AND last_day GROUP BY ALL
    """
    expected = index_by_key(run_duckdb_query(inputs, exact_sql).fetchall(), 2)
    estimates = index_by_key(
        queries.approx_active_customers(spark, inputs).collect(), 2
    )
    assert estimates.keys() == expected.keys()
    for key, counts in expected.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05, abs=2)


def test_duplicate_events_do_not_change_active_customer_estimates(
    spark, crowded_inputs
):
    def estimate(events_df):
        return sketches.estimate_active_customers(
            sketches.daily_visitor_sketches(events_df)
        ).drop("event_count")

    activity_df = read_activity(spark, crowded_inputs)
    duplicates_df = activity_df.where(to_date("date_time") < date(2021, 2, 1))
    assert_rows(
        estimate(activity_df.union(duplicates_df).repartition(5)),
        estimate(activity_df).collect(),
    )


def test_audience_overlap_estimates_are_within_tolerance(spark, inputs):
    exact_sql = f"""
        WITH {ITEM_CATEGORIES}
        SELECT category_id, list(DISTINCT customer_id) FROM user_order_log JOIN item_categories USING (item_id)
        WHERE category_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
    """
    buyers = {
        category: set(customers)
        for category, customers in run_duckdb_query(inputs, exact_sql).fetchall()
    }
    estimates = index_by_key(
        queries.approx_audience_overlap(spark, inputs).collect(), 2
    )
    assert estimates.keys() == {(a, b) for a in buyers for b in buyers if a < b}
    for (a, b), (approx_union, approx_intersection) in estimates.items():
        exact_union = len(buyers[a] | buyers[b])
        assert approx_union == pytest.approx(exact_union, rel=0.05, abs=2)
        assert approx_intersection == pytest.approx(
            len(buyers[a] & buyers[b]), abs=max(2, 0.05 * exact_union)
        )
        assert 0 <= approx_intersection <= approx_union


def test_checkout_quantiles_are_within_rank_error(spark, inputs):
    exact_sql = f"""
        WITH {LOGS}, checkouts AS (
            SELECT city_id, month_start, sum(payment_amount) AS value FROM purchases
            WHERE payment_amount IS NOT NULL GROUP BY customer_id, date_time, city_id, month_start
        )
        SELECT city_id, month_start, count(*), list(value ORDER BY value) FROM checkouts GROUP BY ALL
    """
    expected = index_by_key(run_duckdb_query(inputs, exact_sql).fetchall(), 3)
    estimates = index_by_key(
        queries.approx_payment_quantiles(spark, inputs).collect(), 3
    )
    assert estimates.keys() == expected.keys()
    for key, (values,) in expected.items():
        count = len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[key]):
            ranks = (
                rank for rank, value in enumerate(values, start=1) if value == estimate
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_heavy_hitters_include_frequent_and_exclude_infrequent_values(spark, inputs):
    heavy_hitters = index_by_key(
        queries.approx_heavy_hitters(spark, inputs).collect(), 3
    )
    for table, column in (
        (ACTIVITY.name, "customer_id"),
        (ORDERS.name, "customer_id"),
        (ORDERS.name, "item_id"),
    ):
        exact_sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
        exact_counts = dict(run_duckdb_query(inputs, exact_sql).fetchall())
        total = sum(exact_counts.values())
        estimates = {
            key[2]: count
            for key, (count,) in heavy_hitters.items()
            if key[:2] == (table, column)
        }
        assert estimates.keys() >= {
            value for value, count in exact_counts.items() if count >= 0.005 * total
        }
        for value, approx_count in estimates.items():
            assert exact_counts[value] >= 0.004 * total
            assert abs(approx_count - exact_counts[value]) <= 0.001 * total
