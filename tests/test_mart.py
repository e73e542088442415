"""Test mart tables against hand-computed results, and mart jobs under failures, replays and out-of-order batches."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, input_file_name

from martwright.plans.mart import (
    calendars,
    dimensions,
    facts,
    incremental,
    refresh,
    sql,
)
from martwright.sources.feeds import ACTIVITY, ORDERS
from martwright.sources.inputs import read_orders
from martwright.sources.tables import Table
from tests.awkward import REPORT_DATES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_report_file,
    run_duckdb_query,
    with_task_failure,
    make_feed_df,
    corrupt_source_files,
)

# All customers are fictional test data.
ORDER_LINES = [
    (
        datetime(2021, 5, 3, 9),
        1,
        "Alder",
        10,
        "Ada",
        "O'Neil",
        100,
        "Tea",
        1,
        Decimal(10),
    ),
    (
        datetime(2021, 5, 3, 12),
        2,
        "Birch",
        10,
        "Ada",
        "O'Neil",
        100,
        "Tea",
        0,
        Decimal(5),
    ),
    (
        datetime(2021, 5, 3, 23, 59, 59),
        2,
        "Birch",
        10,
        "Ada",
        "O'Neil",
        100,
        "Tea",
        4,
        Decimal(20),
    ),
    (
        datetime(2021, 9, 1),
        1,
        "Alder",
        10,
        "Ada",
        "Stone",
        100,
        "Green tea",
        8,
        Decimal(1),
    ),
    (
        datetime(2021, 9, 1, 8),
        None,
        "Cedar",
        11,
        "Юля",
        "Ли",
        101,
        "Mug",
        0,
        Decimal(7),
    ),
    (datetime(2021, 9, 1, 9), 3, None, None, "Kim", "Vale", 101, "Mug", 3, Decimal(10)),
    (None, 1, "Alder", 12, "Lee", "Wren", 102, "Pot", 2, Decimal(30)),
]
EVENTS = [
    (datetime(2021, 5, 3, 10), 1, 10, 5),
    (datetime(2021, 5, 3, 11), 1, 11, 7),
    (datetime(2021, 5, 4, 10), 1, 10, 9),
    (datetime(2021, 9, 1, 10), None, 10, 2),
]


@pytest.fixture
def filled_stage(spark, stage):
    for feed, rows in ((ORDERS, ORDER_LINES), (ACTIVITY, EVENTS)):
        stage.table(feed.name).replace(
            make_feed_df(
                spark, feed, [dict(zip(feed.field_names[1:], row)) for row in rows]
            )
        )
    return stage


def test_star_schema_matches_expected_rows(filled_stage, mart):
    for _ in range(2):
        refresh.rebuild_cities(filled_stage, mart)
        refresh.rebuild_mart(filled_stage, mart)
    assert_rows(
        mart.read("d_calendar"),
        [
            (1, date(2021, 5, 3), 3, 5, "May      ", 2021),
            (2, date(2021, 9, 1), 1, 9, "September", 2021),
            (3, None, None, None, None, None),
        ],
    )
    assert_rows(
        mart.read("d_customer"),
        [
            (10, "Ada", "O'Neil", 2),
            (10, "Ada", "Stone", 2),
            (11, "Юля", "Ли", None),
            (12, "Lee", "Wren", 1),
            (None, "Kim", "Vale", None),
        ],
    )
    assert_rows(
        mart.read("d_item"),
        [(100, "Tea"), (100, "Green tea"), (101, "Mug"), (102, "Pot")],
    )
    for layer in (filled_stage, mart):
        assert_rows(layer.read("d_city"), [(1, "Alder"), (2, "Birch")])
    assert_rows(mart.read("f_activity"), [(1, 1, 2), (None, 2, 1)])
    assert_rows(
        mart.read("f_daily_sales"),
        [
            (1, 100, 10, Decimal("7.50"), 5, 35),
            (2, 100, 10, Decimal("0.13"), 8, 1),
            (2, 101, 11, None, 0, 7),
            (2, 101, None, Decimal("3.33"), 3, 10),
        ],
    )


@pytest.mark.parametrize(
    ("lines", "price"),
    [
        ([("0.01", 3), ("0.01", 3), ("0.01", 3), ("0.01", 1)], "0.01"),
        ([("-0.01", 3), ("0.01", -3), ("-0.01", 3), ("-0.01", 1)], "-0.01"),
        ([("4999999.99", 1_000_000_000)], "0.00"),
        ([("999999999999.99", 1)] * 3, "999999999999.99"),
    ],
)
def test_mean_price_rounds_correctly_at_half_cent_boundary(spark, lines, price):
    rows = [
        {
            "date_time": datetime(2021, 1, 1),
            "payment_amount": Decimal(amount),
            "quantity": qty,
        }
        for amount, qty in lines
    ]
    sales_df = facts.build_daily_sales(
        make_feed_df(spark, ORDERS, rows), calendars.build_continuous_calendar(spark)
    )
    assert sales_df.first().price == Decimal(price)


def test_continuous_calendar_includes_start_and_end_dates(spark):
    days = calendars.build_continuous_calendar(spark).collect()
    assert len(days) == 732
    assert days[59] == (60, date(2020, 2, 29), 29, 2, "Feb", 2020) and days[
        -1
    ].fact_date == date(2022, 1, 1)
    assert (
        calendars.build_continuous_calendar(
            spark, date(2021, 1, 1), date(2021, 1, 1)
        ).count()
        == 1
    )
    assert calendars.build_continuous_calendar(
        spark, date(2021, 1, 9), date(2021, 1, 1)
    ).isEmpty()


def test_facts_are_not_rebuilt_when_dimension_build_fails(
    filled_stage, mart, monkeypatch
):
    refresh.rebuild_mart(filled_stage, mart)
    folders_before = {
        name: mart.table(name).folders()
        for name in ("d_item", "f_activity", "f_daily_sales")
    }
    monkeypatch.setattr(dimensions, "items", with_task_failure)
    with pytest.raises(Exception, match="executor lost"):
        refresh.rebuild_mart(filled_stage, mart)
    assert {
        name: mart.table(name).folders() for name in folders_before
    } == folders_before


def test_daily_job_recovers_and_reassigns_date_ids_for_late_data(
    spark, tmp_path, stage, mart, monkeypatch
):
    root = tmp_path / "reports"
    header = "date_time,item_id,quantity"
    write_report_file(root, "r1", ORDERS.file_name, header, "2021-05-03,100,2")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(dimensions, "items", with_task_failure)
        refresh.run_daily_job(str(root), stage, mart)
    write_report_file(root, "r2", ORDERS.file_name, header, "2021-01-01,101,1")
    refresh.run_daily_job(str(root), stage, mart)
    assert_rows(
        mart.read("f_daily_sales").select("date_id", "item_id", "quantity"),
        [(1, 101, 1), (2, 100, 2)],
    )


@pytest.mark.parametrize(
    ("merge", "statement"),
    [
        pytest.param(incremental.merge_current_orders, sql.CURRENT_ORDERS, id="orders"),
        pytest.param(
            incremental.merge_current_customers, sql.CURRENT_CUSTOMERS, id="customers"
        ),
        pytest.param(incremental.merge_sales, sql.MERGED_SALES, id="sales"),
    ],
)
def test_merges_handle_out_of_order_batches_replays_and_interruption(
    spark, awkward_inputs, mart, monkeypatch, merge, statement
):
    table = mart.table("merged")
    orders_df = read_orders(spark, awkward_inputs)
    day1_df, day2_df, day3_df, day4_df = (
        orders_df.where(col("report_date") == day) for day in REPORT_DATES
    )
    for batch_df in (day3_df.where("id < 700"), day1_df, day3_df, day1_df):
        merge(table, batch_df)
    rows_before = table.read().collect()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_point_to", raise_interrupted)
        merge(table, day2_df)
    assert_rows(table.read(), rows_before)
    merge(table, day4_df.union(day2_df).union(day3_df))
    assert_matches_sql(
        table.read().select(run_duckdb_query(awkward_inputs, statement).columns),
        awkward_inputs,
        statement,
    )


@pytest.mark.parametrize(
    ("grain", "rewritten"), [("month", {202105}), ("day", {20210504})]
)
def test_late_arriving_order_rewrites_only_its_partition(spark, mart, grain, rewritten):
    days = [
        datetime(2021, 5, 3),
        datetime(2021, 5, 4),
        datetime(2021, 9, 1),
        datetime(2021, 5, 4),
    ]
    table = mart.table("sales")
    orders_df = make_feed_df(
        spark, ORDERS, [{"date_time": day, "quantity": 1} for day in days]
    )
    spark.conf.set("spark.martwright.period", grain)
    incremental.merge_sales(table, orders_df.where("id < 4"))
    spark.conf.unset("spark.martwright.period")
    folders_before = set(table.folders())
    incremental.merge_sales(table, orders_df)
    assert {
        int(folder.rpartition("=")[2])
        for folder in folders_before ^ set(table.folders())
    } == rewritten
    assert_rows(
        table.read().select("date_id", "quantity"),
        [(20210503, 1), (20210504, 2), (20210901, 1)],
    )


def test_merge_sales_handles_out_of_order_ids_within_report_date(spark, mart):
    table = mart.table("sales")
    orders_df = make_feed_df(
        spark, ORDERS, [{"date_time": datetime(2021, 5, 3), "quantity": 1}] * 5
    )
    for ids in ([3, 5], [1, 2], [2, 3, 4], [5]):
        incremental.merge_sales(table, orders_df.where(col("id").isin(ids)))
    assert_rows(table.read().select("quantity"), [(5,)])


def test_order_upsert_reads_only_affected_partition(spark, mart):
    rows = [
        {"uniq_id": uniq_id, "report_date": date(2021, month, 1)}
        for month, uniq_id in enumerate("abb", start=1)
    ]
    table = mart.table("orders")
    orders_df = make_feed_df(spark, ORDERS, rows)
    incremental.merge_current_orders(table, orders_df.where("id < 3"))
    with corrupt_source_files(table.read([202101])):
        incremental.merge_current_orders(table, orders_df.where("id = 3"))
    assert_rows(
        table.read().select("id", "first_report_date"),
        [(1, date(2021, 1, 1)), (3, date(2021, 2, 1))],
    )


def test_customer_upsert_reads_only_affected_bucket(spark, mart):
    table = mart.table("customers")
    orders_df = make_feed_df(
        spark, ORDERS, [{"customer_id": i % 40, "city_id": i} for i in range(41)]
    )
    incremental.merge_current_customers(table, orders_df.where("id <= 40"))
    bucket_file = (
        table.read().where("customer_id = 0").select(input_file_name()).first()[0]
    )
    other_buckets = [
        folder
        for folder in table.folders()
        if f"/{folder.rpartition('/')[2]}/" not in bucket_file
    ]
    with corrupt_source_files(table.read_folders(other_buckets)):
        incremental.merge_current_customers(table, orders_df.where("id = 41"))
    assert_rows(
        table.read().select("customer_id", "city_id"),
        [(i % 40, i) for i in range(1, 41)],
    )
