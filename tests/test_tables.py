"""Test write semantics and failure handling for file-backed and database tables."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from martwright.runtime import scratch_folder
from martwright.sources.database import (
    Database,
    DatabaseTable,
    KeyConflictError,
    open_session_database,
)
from martwright.sources.feeds import ORDERS
from martwright.sources.tables import Layer
from tests.support import assert_rows, with_task_failure, make_feed_df


def test_failed_replace_preserves_existing_rows(spark, mart):
    table = mart.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(with_task_failure(spark.range(5)))
    assert_rows(Layer(spark, mart.path).read("numbers"), [(0,), (1,)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, mart):
    table = mart.table("numbers")
    snapshot_df = table.replace(spark.range(2))
    old_dirs = table.folders()
    assert_rows(
        table.replace(snapshot_df.selectExpr("id + 10 AS other")), [(10,), (11,)]
    )
    assert_rows(snapshot_df, [(0,), (1,)])
    assert mart.unused_folders() == old_dirs


def test_replace_tables_isolates_failures(spark, mart):
    with pytest.raises(Exception, match="executor lost"):
        mart.replace_tables(
            bad=lambda: with_task_failure(spark.range(1)), good=lambda: spark.range(1)
        )
    assert mart.table_names() == ["good"]


def test_append_resolves_columns_by_name(spark, stage):
    table = stage.table("lines")
    table.create("quantity bigint, amount decimal(14,2), note string")
    table.append(spark.sql("SELECT 9.5 AS Amount, 2 AS quantity"))
    with pytest.raises(ValueError, match="promo"):
        table.append(spark.sql("SELECT 1 AS quantity, 'x' AS promo"))
    with pytest.raises(Exception, match="executor lost"):
        table.append(
            with_task_failure(spark.range(3).toDF("quantity")), {"progress": 1}
        )
    assert_rows(table.read(), [(2, Decimal("9.50"), None)])
    assert table.notes() == {}


def test_create_truncate_and_drop_are_idempotent(spark, stage):
    table = stage.table("numbers")
    table.drop()
    table.replace(spark.range(3))
    table.create("other string")
    assert table.read().count() == 3
    table.truncate()
    table.truncate()
    assert table.read().isEmpty() and table.read().dtypes == [("id", "bigint")]
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_attach_is_idempotent_and_drop_preserves_external_data(spark, stage, tmp_path):
    history_path = str(tmp_path / "history")
    spark.range(2).write.parquet(history_path)
    table = stage.table("numbers")
    table.create("id bigint, origin string")
    table.attach([history_path])
    table.attach([history_path])
    assert_rows(table.read(), [(0, None), (1, None)])
    table.drop()
    assert spark.read.parquet(history_path).count() == 2 and not stage.unused_folders()


def test_replace_periods_preserves_files_in_other_partitions(spark, mart):
    table = mart.table("numbers")
    partition_expr = col("id") % 3
    table.replace_periods(spark.range(6), partition_expr, [])
    original_files = table.read([0]).inputFiles()
    table.replace_periods(spark.range(10, 11), partition_expr, [1, 2])
    assert_rows(table.read(), [(0,), (3,), (10,)])
    assert table.read([0]).inputFiles() == original_files
    assert [path.rpartition("/")[2] for path in table.unused_folders()] == [
        "period=1",
        "period=2",
    ]
    assert not set(table.unused_folders()) & set(table.folders())


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_folder(spark, "x") != scratch_folder(spark, "x")


@pytest.fixture
def orders(spark):
    lines = [
        {"item_name": "🍵" * 100, "date_time": datetime(2021, 3, 14, 2, 30, 0, 1)},
        {"item_name": " O'Neil "},
        {},
    ]
    return make_feed_df(spark, ORDERS, lines).select(ORDERS.column_names)


@pytest.mark.parametrize("batch_size", [1, 1000])
def test_database_append_resumes_after_partial_load(spark, orders, batch_size):
    with open_session_database(spark) as database:
        table = DatabaseTable(spark, database, "staged_orders", batch_size=batch_size)
        table.create(orders.select(sorted(orders.columns)).schema)
        table.append(orders.where("id = 2"))
        table.append(orders)
        assert_rows(table.read(orders.columns), orders.collect())


def test_write_retry_after_commit_creates_no_duplicates(spark, orders, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer):
        monkeypatch.undo()
        original_save(writer)
        original_save(writer)

    with open_session_database(spark) as database:
        table = DatabaseTable(spark, database, "staged_orders")
        table.create(orders.schema)
        monkeypatch.setattr(DataFrameWriter, "save", save_twice)
        table.append(orders)
        assert_rows(table.read(orders.columns), orders.collect())


def test_different_values_for_existing_key_raise_conflict(spark, orders):
    with open_session_database(spark) as database, DatabaseTable(
        spark, database, "lines"
    ).temporary(orders.schema) as table:
        table.append(orders.where("id = 3"))
        with pytest.raises(KeyConflictError, match="id 3"):
            table.append(orders.withColumn("quantity", lit(1)))
        assert table.read(["id"]).count() == 1


def test_keyless_append_preserves_duplicates_and_tolerates_write_retry(
    spark, orders, monkeypatch
):
    df = orders.union(orders).drop("id")
    original_save = DataFrameWriter.save
    save_calls = []

    def save_with_insert_retry(writer):
        save_calls.append(writer)
        for _ in range(2 if len(save_calls) == 2 else 1):
            original_save(writer)

    with open_session_database(spark) as database:
        table = DatabaseTable(
            spark, database, "lines", key=None, batch_size=2, split_by="item_id"
        )
        table.create(df.schema)
        monkeypatch.setattr(DataFrameWriter, "save", save_with_insert_retry)
        table.append(df)
        table.append(df)
        assert_rows(table.read(df.columns), df.collect() * 2)


def test_timestamps_round_trip_through_database_across_dst_transition(spark):
    timezone_class = spark.sparkContext._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    dst_orders_df = make_feed_df(
        spark,
        ORDERS,
        [{"date_time": datetime(2021, 11, 7, hour, 30)} for hour in range(8)],
    )
    timezone_class.setDefault(timezone_class.getTimeZone("America/New_York"))
    try:
        with open_session_database(spark) as database:
            table = DatabaseTable(spark, database, "staged_orders")
            table.create(dst_orders_df.schema)
            table.append(dst_orders_df)
            assert_rows(table.read(dst_orders_df.columns), dst_orders_df.collect())
    finally:
        timezone_class.setDefault(original_timezone)


def test_database_repr_hides_password():
    # These credentials are made up for the test.
    assert "secret" not in repr(
        Database("jdbc:postgresql://db.example/shop", "loader", "secret")
    )
