"""Tables that are updated by incrementally merging deliveries instead of by a full rebuild.

Merges are idempotent, and results don't depend on how deliveries are batched or ordered.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, struct, when, xxhash64

from martwright.functions import money
from martwright.functions.dates import date_from_key
from martwright.operators.frames import union_by_name
from martwright.operators.merging import BucketedTable, DatePartitionedTable
from martwright.plans.mart.facts import (
    SALES_KEY,
    additive_sales_aggregates,
    with_mean_price,
    with_stable_date_id,
)
from martwright.runtime import materialize
from martwright.sources.feeds import ORDERS
from martwright.sources.tables import Table

ORDER_COLUMNS = [*ORDERS.column_names, "report_date"]
CUSTOMER_COLUMNS = ["first_name", "last_name", "city_id", "city_name"]
SALES_COLUMNS = ["date_time", "item_id", "customer_id", "quantity", "payment_amount"]


def merge_current_orders(table: Table, orders: DataFrame) -> None:
    """Upsert order lines on ``uniq_id``, keeping the highest ``id``. Lines with a null ``uniq_id`` are all kept.

    The table is partitioned by each line's first report date, so a delivery rewrites its own partition and those of
    the lines it corrects. A narrow, bucketed index of UUID hashes locates those partitions. The index is written
    first: an extra entry left by an interrupted merge only causes an unnecessary rewrite.
    """
    lines = orders.select(*ORDER_COLUMNS, col("report_date").alias("first_report_date"))
    updates = materialize(_deduplicate_order_lines(lines))
    target = DatePartitionedTable(table, col("first_report_date"))
    index = BucketedTable(table.companion("index"), col("hash"))
    if table.has_files() and not index.table.exists():
        index.append(_build_index_entries(table.read()))
    entries, matched_partitions = _build_index_entries(updates), set()
    if index.table.has_files():
        matched_partitions = target.periods_in(
            index.table.read(index.periods_in(entries)).join(
                entries, "hash", "left_semi"
            )
        )
    index.append(entries)
    target.merge(updates, _deduplicate_order_lines, lambda _: matched_partitions)


def _build_index_entries(lines: DataFrame) -> DataFrame:
    return lines.dropna(subset="uniq_id").select(
        xxhash64("uniq_id").alias("hash"), "first_report_date"
    )


def _deduplicate_order_lines(lines: DataFrame) -> DataFrame:
    # Lines with a null UUID are deduplicated by id instead, which also avoids skew on the null key.
    fallback_key = when(isnull("uniq_id"), col("id"))
    return (
        lines.groupBy("uniq_id", fallback_key)
        .agg(
            max_by(struct(*ORDER_COLUMNS), "id").alias("kept"),
            F.min("first_report_date").alias("first_report_date"),
        )
        .select("kept.*", "first_report_date")
    )


def merge_current_customers(table: Table, orders: DataFrame) -> None:
    """Upsert one row per customer, with the name and city of their latest order by event time, not arrival time.

    The table is bucketed by ``customer_id``, so a delivery reads and rewrites only the affected buckets.
    """
    updates = orders.dropna(subset="customer_id").select(
        "customer_id",
        *CUSTOMER_COLUMNS,
        col("id").alias("last_order_id"),
        col("date_time").alias("first_order_time"),
        col("date_time").alias("last_order_time"),
    )
    BucketedTable(table, col("customer_id")).merge(
        _deduplicate_customers(updates), _deduplicate_customers
    )


def _deduplicate_customers(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("last_order_time", "last_order_id", *CUSTOMER_COLUMNS)).alias(
        "latest"
    )
    merged = rows.groupBy("customer_id").agg(
        latest, F.min("first_order_time").alias("first_order_time")
    )
    return merged.select("customer_id", "first_order_time", "latest.*")


def add_sales(
    table: Table, orders: DataFrame, group_keys: Sequence[str], notes: Mapping
) -> None:
    """Add order lines to a sales table of any grain that includes the stable ``date_id``.

    The table stores the sum and count of unit prices alongside their mean, so merged means are exact. This is
    not idempotent: lines added twice are double-counted, so callers track what they have added in ``notes``.
    """

    def reaggregate(sales_totals: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("order_rows", "price_sum", "priced_rows", "quantity")
        )
        total_payment = money.total("payment_amount").alias("payment_amount")
        last_report_date = F.max("last_report_date").alias("last_report_date")
        return with_mean_price(
            sales_totals.groupBy(*group_keys).agg(
                *sum_exprs, total_payment, last_report_date
            )
        )

    updates = (
        with_stable_date_id(orders)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("order_rows"),
            *additive_sales_aggregates(),
            F.max("report_date").alias("last_report_date"),
        )
    )
    DatePartitionedTable(table, date_from_key(col("date_id"))).merge(
        with_mean_price(updates), reaggregate, notes=notes
    )


def merge_sales(table: Table, orders: DataFrame) -> None:
    """Merge staged orders that are not yet in the sales fact, rewriting only the affected partitions.

    Each merge stores the stage ids it adds and records their range in the table's notes on commit. A delivery is
    anti-joined only against earlier merges whose id range it overlaps. New rows never overlap those ranges.
    """
    merged_ranges = table.notes().get("merges", [])
    min_id, max_id = orders.agg(F.min("id"), F.max("id")).first()
    join_keys = ["id", "report_date"]
    indexed_ranges = enumerate(merged_ranges if min_id is not None else [])
    overlapping_merges = [
        merge_id
        for merge_id, (start, end) in indexed_ranges
        if start <= max_id and min_id <= end
    ]
    if overlapping_merges:
        merged_keys = union_by_name(
            table.companion(f"merge{merge_id}").read()
            for merge_id in overlapping_merges
        )
        orders = materialize(
            orders.select(*join_keys, *SALES_COLUMNS).join(
                merged_keys, join_keys, "left_anti"
            )
        )
        min_id, max_id = orders.agg(F.min("id"), F.max("id")).first()
    if min_id is not None:
        table.companion(f"merge{len(merged_ranges)}").replace(orders.select(join_keys))
        add_sales(
            table, orders, SALES_KEY, {"merges": [*merged_ranges, [min_id, max_id]]}
        )
    elif not table.exists():
        add_sales(table, orders, SALES_KEY, {})
