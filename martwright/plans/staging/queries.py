"""Staging jobs that read a folder of input tables and write their output to scratch space."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from martwright.operators.frames import union_by_name, union_with_label
from martwright.plans.staging import inspection, landing, loading, upkeep
from martwright.runtime import materialize, scratch_folder
from martwright.sources.database import DatabaseTable, open_session_database
from martwright.sources.deliveries import read_archive
from martwright.sources.feeds import (
    ACTIVITY,
    DAILY_FEEDS,
    ORDERS,
    PRICES,
    RESEARCH,
    Feed,
    get_file_names,
)
from martwright.sources.inputs import read_activity, read_input, read_orders
from martwright.sources.report_folders import write_report_folders
from martwright.sources.tables import Layer

# Column order of the orders table in the database, which differs from the column order in the files.
DATABASE_ORDER_COLUMNS = [
    "id",
    "uniq_id",
    "date_time",
    "city_id",
    "city_name",
    "customer_id",
    "first_name",
    "item_id",
    "item_name",
    "last_name",
    "payment_amount",
    "quantity",
]
BUSINESS_DATE = date(2022, 5, 6)


def land_report_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the daily feeds' ready files into a landing area, and return control totals for each landed file."""
    file_names = get_file_names(DAILY_FEEDS)
    landing_dir = scratch_folder(spark, "landing")
    outcomes = landing.land_files(read_archive(spark, sf_dir), file_names, landing_dir)
    return landing.add_landing_totals(spark, outcomes, file_names, landing_dir)


def report_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpack the archived order files into report folders and read their fields as strings."""
    root = scratch_folder(spark, "reports")
    write_report_folders(read_archive(spark, sf_dir).ready(ORDERS.file_name), root)
    return inspection.scan_reports(spark, root, ORDERS)


def infer_feed_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the type of every column of every ready file."""
    return inspection.infer_schemas(read_archive(spark, sf_dir).ready())


def duplicate_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ready files that duplicate an earlier file and would be double-counted if loaded."""
    return inspection.find_duplicate_files(read_archive(spark, sf_dir).ready())


def redelivered_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows of each pending order file that are already staged."""
    return inspection.count_already_staged_rows(
        read_archive(spark, sf_dir), ORDERS, read_orders(spark, sf_dir)
    )


def delivery_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the dates and feeds for which a report has to be requested again."""
    return inspection.find_missing_deliveries(read_archive(spark, sf_dir))


def feed_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every validation error in the ready files of all four feeds."""
    quarantine = Layer.scratch(spark, "stage").table("rejects")
    errors = loading.validate_deliveries(read_archive(spark, sf_dir), quarantine)
    return errors.select(
        "report_id", "file_name", "line", "column_name", "bad_value", "reason"
    )


def load_reports_to_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the daily feeds of all ready reports, and return each file's outcome."""
    deliveries = read_archive(spark, sf_dir)
    stage = Layer.scratch(spark, "stage")
    loading.load_reports(deliveries, stage)
    return loading.summarise_file_outcomes(deliveries, stage)


def load_report_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each report of the business date by id into the populated stage tables, and return the appended rows."""
    archive = read_archive(spark, sf_dir)
    root = scratch_folder(spark, "reports")
    reports_to_load = (
        archive.files.where(col("report_date") == BUSINESS_DATE)
        .select("report_id")
        .distinct()
    )
    report_ids = sorted(report_id for (report_id,) in reports_to_load.collect())
    write_report_folders(archive.where(col("report_id").isin(report_ids)), root)
    stage = upkeep.register_history_tables(Layer.scratch(spark, "stage"), sf_dir)
    for report_id in report_ids:
        try:
            loading.load_report(root, report_id, stage)
        except (FileNotFoundError, loading.ReportNotReadyError) as error:
            logging.getLogger(__name__).warning("Nothing was loaded: %s", error)
    rows = union_with_label(
        "table_name", {feed.name: stage.read(feed.name) for feed in DAILY_FEEDS}
    )
    measures = ["action_id", "quantity", "payment_amount"]
    columns = (
        [name for name in ORDERS.column_names if name not in measures]
        + measures
        + RESEARCH.field_names
    )
    return rows.where(isnotnull("report_id")).select(
        "table_name", "report_id", *columns
    )


def _load_and_read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    stage = Layer.scratch(spark, "stage")
    loading.load_feed(read_archive(spark, folder), feed, stage)
    return stage.read(feed.name).select(
        *(["id"] if feed.numbered else []), "report_id", *feed.field_names
    )


def load_user_order_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the order feed, and return its stage table."""
    return _load_and_read_feed(spark, sf_dir, ORDERS)


def load_user_activity_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the site activity feed, and return its stage table."""
    return _load_and_read_feed(spark, sf_dir, ACTIVITY)


def load_customer_research(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the market research feed, and return its stage table."""
    return _load_and_read_feed(spark, sf_dir, RESEARCH)


def load_price_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the price feed, and return its stage table."""
    return _load_and_read_feed(spark, sf_dir, PRICES)


def _load_and_read_whole_files(
    spark: SparkSession, folder: str, feed: Feed, skip_index: bool
) -> DataFrame:
    stage = Layer.scratch(spark, "stage")
    loading.load_whole_files(
        read_archive(spark, folder), feed.file_name, feed, stage, skip_index
    )
    return stage.read(feed.name).select("report_id", *feed.field_names)


def load_file_by_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the fully valid research files, and return the stage table."""
    return _load_and_read_whole_files(spark, sf_dir, RESEARCH, skip_index=False)


def load_file_skip_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the fully valid activity files, skipping their first column, and return the stage table."""
    return _load_and_read_whole_files(spark, sf_dir, ACTIVITY, skip_index=True)


def reset_and_reload_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recreate and load the stage tables, truncate the log tables and load again, counting rows after each step."""
    stage = Layer.scratch(spark, "stage")
    inputs = {feed: read_input(spark, sf_dir, feed) for feed in DAILY_FEEDS}
    load_inputs = partial(upkeep.append_rows, rows=inputs)
    counts = []
    for step_number, step in enumerate(
        (upkeep.recreate_tables, load_inputs, upkeep.truncate_logs, load_inputs),
        start=1,
    ):
        step(stage)
        step_counts = upkeep.count_table_rows(
            stage, [feed.name for feed in DAILY_FEEDS]
        )
        counts.append(
            step_counts.select(
                "table_name", lit(step_number).alias("step"), "row_count"
            )
        )
    return union_by_name(counts)


def replicate_stage_to_prod(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replicate the stage layer to production, and return the union of the three production tables."""
    prod = Layer.scratch(spark, "prod")
    upkeep.replicate(
        upkeep.register_history_tables(Layer.scratch(spark, "stage"), sf_dir), prod
    )
    return union_with_label(
        "table_name", {feed.name: prod.read(feed.name) for feed in DAILY_FEEDS}
    )


def append_to_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the orders to a temporary table in the session's database, and read that table back."""
    orders = read_orders(spark, sf_dir).select(ORDERS.column_names)
    schema = orders.select(DATABASE_ORDER_COLUMNS).schema
    with open_session_database(spark) as database, DatabaseTable(
        spark, database, ORDERS.name
    ).temporary(schema) as table:
        table.append(orders)
        return materialize(table.read(ORDERS.column_names))


def load_research_to_database(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append staged and then pending market research to a database table with no key, and read it back."""
    staged = read_input(spark, sf_dir, RESEARCH)
    pending = _load_and_read_feed(spark, sf_dir, RESEARCH)
    with open_session_database(spark) as database:
        research_table = DatabaseTable(
            spark, database, RESEARCH.name, key=None, split_by="geo_id"
        )
        with research_table.temporary(
            staged.select(RESEARCH.field_names).schema
        ) as table:
            for rows in (staged, pending):
                table.append(rows.select(RESEARCH.field_names))
            return materialize(table.read(RESEARCH.field_names))
