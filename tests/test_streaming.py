"""Streams that arrive out of order in several batches, with restarts, end like the same tables at rest."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright.sources.feeds import ACTIVITY, ORDERS
from martwright.sources.inputs import input_path, read_prices, stream_input
from martwright.streaming import activity, carts, orders, reports, sql
from martwright.streaming.runner import catch_up
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    write_report_file,
    run_duckdb_query,
    corrupt_source_files,
)


class IncrementalInputs:
    """Input tables that grow by one file at a time."""

    def __init__(self, spark, folder: Path):
        self.folders = {
            feed: Path(input_path(str(folder), feed.name))
            for feed in (ORDERS, ACTIVITY)
        }
        for table in self.folders.values():
            table.mkdir(parents=True)
        self.orders, self.activity = (
            stream_input(spark, str(folder), feed, 1) for feed in self.folders
        )

    def add(self, feed, rows) -> None:
        folder = self.folders[feed]
        pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.fixture
def arrivals(spark, tmp_path) -> IncrementalInputs:
    return IncrementalInputs(spark, tmp_path / "arrivals")


def stop_after_first_batch(monkeypatch, job) -> None:
    """Stop a job when a batch has changed its table but Spark hasn't yet recorded that batch as done."""

    def catch_up_and_stop(stream, table, apply):
        def apply_and_stop(batch, progress):
            apply(batch, progress)
            raise InterruptedError("stopped")

        catch_up(stream, table, apply_and_stop)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        for module in (activity, carts, orders, reports):
            patch.setattr(module, "catch_up", catch_up_and_stop)
        job()


@pytest.mark.parametrize(
    "name", ["sales", "priced", "windows", "events", "sessions", "carts"]
)
def test_batches_and_restarts_do_not_matter(
    spark, awkward_inputs, arrivals, mart, monkeypatch, name
):
    table = mart.table(name)
    prices = read_prices(spark, awkward_inputs)
    both = arrivals.activity, arrivals.orders
    job, statement = {
        "sales": (
            lambda: orders.maintain_item_sales(arrivals.orders, table),
            sql.ITEM_SALES,
        ),
        "priced": (
            lambda: orders.price_orders(arrivals.orders, prices, table),
            sql.PRICED_ORDERS,
        ),
        "windows": (
            lambda: activity.maintain_windows(arrivals.activity, table),
            sql.ACTIVITY_WINDOWS,
        ),
        "events": (
            lambda: activity.deduplicate_events(arrivals.activity, table),
            sql.DISTINCT_EVENTS,
        ),
        "sessions": (
            lambda: activity.maintain_sessions(arrivals.activity, table),
            sql.VISITOR_SESSIONS,
        ),
        "carts": (
            lambda: carts.maintain_abandoned_carts(*both, table, mart.table("days")),
            sql.ABANDONED_CARTS,
        ),
    }[name]
    for feed in (ORDERS, ACTIVITY):
        rows = pq.read_table(input_path(awkward_inputs, feed.name))
        for piece in (rows[:900], rows[900:903], rows[:0], rows[903:]):
            arrivals.add(feed, piece)
    for _ in range(2):
        stop_after_first_batch(monkeypatch, job)
    job()
    job()
    assert_matches_sql(
        table.read().select(run_duckdb_query(awkward_inputs, statement).columns),
        awkward_inputs,
        statement,
    )


def make_rows_at_times(feed, *times: datetime):
    return make_arrow_table(
        feed.name,
        [{"customer_id": 1, "date_time": time, "action_id": 3} for time in times],
    )


def test_a_late_event_joins_sessions_of_two_months(arrivals, mart):
    table = mart.table("sessions")
    new_year = datetime(2021, 1, 1)
    half_hour = timedelta(minutes=30)
    arrivals.add(
        ACTIVITY,
        make_rows_at_times(ACTIVITY, new_year - half_hour, new_year + half_hour),
    )
    activity.maintain_sessions(arrivals.activity, table)
    assert table.read().count() == 2
    arrivals.add(ACTIVITY, make_rows_at_times(ACTIVITY, new_year))
    activity.maintain_sessions(arrivals.activity, table)
    assert_rows(table.read(), [(1, new_year - half_hour, new_year + half_hour, 3, 0)])


def test_a_late_order_clears_a_cart_of_the_month_before(arrivals, mart):
    table = mart.table("carts")
    carted = datetime(2020, 12, 31, 12)

    def abandoned_after(feed, time) -> int:
        arrivals.add(feed, make_rows_at_times(feed, time))
        carts.maintain_abandoned_carts(
            arrivals.activity, arrivals.orders, table, mart.table("days")
        )
        return table.read().count()

    assert abandoned_after(ACTIVITY, carted) == 1
    assert abandoned_after(ORDERS, carted + timedelta(hours=24, microseconds=1)) == 1
    assert abandoned_after(ORDERS, carted + timedelta(hours=24)) == 0
    assert abandoned_after(ACTIVITY, carted) == 0


def test_each_landed_file_is_ingested_once(tmp_path, stage, monkeypatch):
    root = tmp_path / "reports"
    table = stage.table("orders")
    quarantine = stage.table("faults")

    def ingest() -> None:
        reports.ingest_landed_files(str(root), ORDERS, table, quarantine)

    write_report_file(root, "r1", ORDERS.file_name, "item_id,quantity", "1,10", "1,ten")
    write_report_file(root, "r1", f"{ORDERS.file_name}.tmp", "item_id", "9")
    stop_after_first_batch(monkeypatch, ingest)
    write_report_file(root, "r2", ORDERS.file_name, "Quantity,Item_id", "20,2")
    write_report_file(root, "r3", ORDERS.file_name, "promo_code")
    ingest()
    ingest()
    assert_rows(
        table.read().select("report_id", "item_id", "quantity"),
        [("r1", 1, 10), ("r2", 2, 20)],
    )
    assert_rows(
        quarantine.read().select("report_id", "reason"),
        [("r1", "integer"), ("r3", "header")],
    )


def test_ingestion_waits_for_unfinished_reports_and_refills_a_dropped_table(
    tmp_path, stage
):
    root = tmp_path / "reports"
    table = stage.table("orders")
    quarantine = stage.table("faults")

    def ingest() -> tuple[int, int]:
        reports.ingest_landed_files(str(root), ORDERS, table, quarantine)
        return table.read().count(), quarantine.read().count()

    write_report_file(root, "r1", ORDERS.file_name, "item_id", "1", finished=False)
    assert ingest() == (0, 0)
    write_report_file(root, "r1", ORDERS.file_name, "item_id", "1", "2", "three")
    assert ingest() == ingest() == (2, 1)
    table.drop()
    assert ingest() == (2, 1)


def test_a_batch_reads_only_the_sessions_within_its_reach(arrivals, mart):
    table = mart.table("sessions")
    step = timedelta(minutes=30)
    from_march_to_may = [
        datetime(2021, 3, 31) + step * number for number in range(48 * 33)
    ]
    arrivals.add(
        ACTIVITY, make_rows_at_times(ACTIVITY, datetime(2021, 1, 5), *from_march_to_may)
    )
    activity.maintain_sessions(arrivals.activity, table)
    arrivals.add(ACTIVITY, make_rows_at_times(ACTIVITY, from_march_to_may[-1] + step))
    with corrupt_source_files(table.read([202101])):
        activity.maintain_sessions(arrivals.activity, table)
    assert_rows(table.read().select("event_count"), [(1,), (48 * 33 + 1,)])
