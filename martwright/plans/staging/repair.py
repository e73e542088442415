"""Remove duplicate rows caused by repeated loads from the stage tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from martwright.operators.frames import union_by_name
from martwright.operators.joins import with_group_aggregates
from martwright.operators.windows import RunningSum, SlicedWindow
from martwright.plans.quality.repeats import find_duplicate_loads
from martwright.plans.staging.ledger import Ledger
from martwright.plans.staging.loading import get_or_create_stage_table
from martwright.runtime import create_literal_df, materialize
from martwright.sources.deliveries import FILE_KEY
from martwright.sources.feeds import Feed
from martwright.sources.tables import Layer, Table

ROWS_PER_SAMPLE = 32


def get_or_create_surplus_table(stage: Layer, feed: Feed) -> Table:
    """Return the table that archives the full rows removed from the feed's stage table, creating it if needed."""
    table = stage.table(f"{feed.name}_surplus")
    table.create(get_or_create_stage_table(stage, feed).read().schema)
    return table


def remove_surplus_rows(stage: Layer, feed: Feed) -> None:
    """Undo duplicate loads of a report date, and archive the removed rows in the surplus table.

    If a date's least frequent row occurs k times, the date is treated as loaded k times. Of n identical rows, the
    ceil(n / k) with the lowest ids are kept. Removed rows are archived before the table is replaced; if a repair
    fails in between, the retry overwrites the same partition. Files stay marked as loaded even if all their rows
    are removed.
    """
    table = get_or_create_stage_table(stage, feed)
    surplus_table = get_or_create_surplus_table(stage, feed)
    rows = table.read()
    file_summary = _summarise_report_files(rows, feed)
    files = file_summary.collect()
    candidate_dates = (
        {file.day for file in files}
        - {file.day for file in files if file.has_lone_row}
        - {None}
    )
    if not candidate_dates:
        return
    sort_key = col("id") if feed.numbered else monotonically_increasing_id()
    candidates = materialize(
        rows.where(_report_date_in(candidate_dates)).withColumn("order", sort_key)
    )
    # Safe to collect: there is at most one row per report date.
    duplicate_loads = (
        find_duplicate_loads(candidates, feed.field_names)
        .select("report_date", "times_loaded")
        .collect()
    )
    if not duplicate_loads:
        return
    load_counts = broadcast(
        create_literal_df(
            stage.spark, duplicate_loads, "report_date date, times_loaded long"
        )
    )
    flagged = materialize(
        _with_keep_flag(candidates.join(load_counts, "report_date"), feed)
    )
    last_repair = surplus_table.notes()
    source_folder = table.folders()[0]
    repair_id = last_repair.get("repair", 0) + (
        last_repair.get("source") != source_folder
    )
    removed = flagged.where(~col("stays")).select(rows.columns)
    surplus_table.replace_periods(
        removed,
        lit(repair_id),
        [repair_id],
        {"repair": repair_id, "source": source_folder},
    )
    unaffected = rows.where(
        isnull("report_date") | ~_report_date_in(str(day) for day, _ in duplicate_loads)
    )
    retained = unaffected.unionByName(flagged.where("stays").select(rows.columns))
    ledger = Ledger.of(
        table, create_literal_df(stage.spark, files, file_summary.schema)
    )
    table.replace(retained, ledger.as_notes(folders=1))


def _summarise_report_files(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return, per report ``day`` and file, the maximum ``id`` and whether a sampled row is unique (``has_lone_row``).

    A single unique row proves that its day was loaded only once, so duplicates are counted for just a sample of rows.
    Sampling by row hash keeps identical rows together. A day with no unique sampled row must be compared in full.
    """
    row_hash = xxhash64(*feed.field_names)
    sampled_hash = when(row_hash % ROWS_PER_SAMPLE == 0, row_hash)
    occurrences = F.sum("row_count").over(Window.partitionBy("day", "witness"))
    return (
        rows.groupBy("report_date", *FILE_KEY, sampled_hash.alias("witness"))
        .agg(
            count("*").alias("row_count"),
            F.max("id" if feed.numbered else lit(0)).alias("id"),
        )
        .withColumn("day", col("report_date").cast("string"))
        .withColumn("is_lone", isnotnull("witness") & (occurrences == 1))
        .groupBy("day", *FILE_KEY)
        .agg(F.max("id").alias("id"), bool_or("is_lone").alias("has_lone_row"))
    )


def _report_date_in(days: Iterable[str]) -> Column:
    # Unlike a join, an IN predicate is pushed down to Parquet, which skips the files and row groups of other dates.
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"report_date IN ({date_literals})")


def _with_keep_flag(rows: DataFrame, feed: Feed) -> DataFrame:
    dedup_keys = ["report_date", *feed.field_names]
    grouped = materialize(
        with_group_aggregates(
            rows, dedup_keys, first_copy=F.min("order"), copies=count("*")
        )
    )
    ranked = SlicedWindow(grouped, "first_copy", ["order"]).add(
        grouped, copy=RunningSum(lit(1))
    )
    return ranked.withColumn(
        "stays", (col("copy") - 1) * col("times_loaded") < col("copies")
    )


def compute_repair_totals(stage: Layer, feed: Feed, quantity_column: str) -> DataFrame:
    """Return, per report date, the number of rows removed by repairs and control totals for the remaining rows."""
    removed = (
        get_or_create_surplus_table(stage, feed)
        .read()
        .select("report_date", lit(False).alias("stays"))
        .dropna()
    )
    return (
        union_by_name([removed, stage.read(feed.name).withColumn("stays", lit(True))])
        .groupBy("report_date")
        .agg(
            count_if(~col("stays")).alias("rows_removed"),
            count_if("stays").alias("rows_kept"),
            F.max("id" if feed.numbered else lit(None).cast("long")).alias("last_id"),
            F.sum(quantity_column).alias("quantity"),
        )
        .where(col("rows_kept") > 0)
        .fillna(0, ["quantity"])
    )
