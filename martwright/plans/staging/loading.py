"""Append each delivered file to its stage table at most once, and quarantine validation errors."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, when

from martwright.functions.csv_text import parse_header
from martwright.operators.frames import union_by_name
from martwright.plans.staging.ids import with_new_ids
from martwright.plans.staging.landing import land_files, open_deliveries
from martwright.plans.staging.ledger import Ledger
from martwright.plans.staging.validation import (
    VALIDATION_ERROR_SCHEMA,
    LINEAGE_SCHEMA,
    validate_feed,
    get_header_error,
)
from martwright.runtime import cached, run_concurrently
from martwright.sources.deliveries import (
    FILE_KEY,
    READY_STATUS,
    Deliveries,
    exclude_loaded_files,
)
from martwright.sources.feeds import ALL_FEEDS, DAILY_FEEDS, Feed, get_file_names
from martwright.sources.tables import Layer, Table


class DeliveryValidationError(Exception):
    """Raised when a delivery fails validation in strict mode."""


class ReportNotReadyError(Exception):
    """Raised when a report exists but none of its files is ready."""


def get_or_create_stage_table(stage: Layer, feed: Feed) -> Table:
    """Return the feed's stage table, creating it with the feed and lineage columns if needed."""
    table = stage.table(feed.name)
    table.create(f"{feed.ddl}, {LINEAGE_SCHEMA}")
    return table


def get_or_create_quarantine_table(stage: Layer, feed: Feed) -> Table:
    """Return the table of the feed's validation errors, creating it if needed."""
    table = stage.table(f"{feed.name}_rejects")
    table.create(VALIDATION_ERROR_SCHEMA)
    return table


def open_new_deliveries(
    location: str, stage: Layer, feeds: Sequence[Feed] = DAILY_FEEDS
) -> Deliveries:
    """Read the feeds' deliveries at ``location`` without opening files that earlier loads have processed."""
    processed = {
        key: version
        for feed in feeds
        for key, version in Ledger.noted(stage.table(feed.name)).files.items()
    }
    return open_deliveries(stage.spark, location, get_file_names(feeds), skip=processed)


def load_feed(
    deliveries: Deliveries, feed: Feed, stage: Layer, strict: bool = False
) -> None:
    """Append the valid records of the feed's ready files. With ``strict``, any validation error aborts the load."""
    _load(deliveries.ready(feed.file_name), feed, stage, strict=strict)


def load_reports(
    deliveries: Deliveries,
    stage: Layer,
    feeds: Sequence[Feed] = DAILY_FEEDS,
    strict: bool = False,
) -> None:
    """Load several feeds concurrently."""
    run_concurrently(
        stage.spark,
        *(partial(load_feed, deliveries, feed, stage, strict) for feed in feeds),
    )


def load_report(
    location: str,
    report_id: str,
    stage: Layer,
    feeds: Sequence[Feed] = DAILY_FEEDS,
    strict: bool = False,
) -> DataFrame:
    """Load one report's ready files without opening other reports, and return the outcome of each of its files.

    Raises ``FileNotFoundError`` if the report has no file of these feeds, and ``ReportNotReadyError`` if none is ready.
    """
    names = get_file_names(feeds)
    deliveries = open_deliveries(stage.spark, location, names, report_id=report_id)
    statuses = {
        status
        for (status,) in deliveries.files.where(col("file_name").isin(names))
        .select("status")
        .collect()
    }
    if not statuses:
        raise FileNotFoundError(
            f"There are no files of a report {report_id!r} at {location}."
        )
    if READY_STATUS not in statuses:
        raise ReportNotReadyError(
            f"Report {report_id!r} is {', '.join(sorted(statuses))}."
        )
    load_reports(deliveries, stage, feeds, strict)
    return summarise_file_outcomes(deliveries, stage, feeds)


def land_and_load(
    reports_dir: str, landing_dir: str, stage: Layer, strict: bool = False
) -> DataFrame:
    """Land the daily feeds' unprocessed ready files, load the landed copies, and return each file's outcome.

    Files that are not ready are deferred to a later run. Files that fail to land are deferred until corrected.
    """
    names = get_file_names(DAILY_FEEDS)
    pending = open_new_deliveries(reports_dir, stage)
    failed = land_files(pending, names, landing_dir).where(col("outcome") == "failed")
    landed = open_new_deliveries(landing_dir, stage)
    load_reports(landed, stage, strict=strict)
    not_ready_files = pending.files.where(
        (col("status") != READY_STATUS) & col("file_name").isin(names)
    )
    deferred = not_ready_files.select(
        "file_id", *FILE_KEY, lit("not_ready").alias("outcome")
    )
    return union_by_name(
        [summarise_file_outcomes(landed, stage), failed, deferred]
    ).fillna(0, ["rows_loaded", "rows_rejected"])


def load_whole_files(
    deliveries: Deliveries,
    file_name: str,
    target_feed: Feed,
    stage: Layer,
    skip_index: bool = False,
) -> DataFrame:
    """Append each ready file named ``file_name`` to the target feed's table, either in full or not at all.

    Set ``skip_index`` if the first column is a row index. Returns the rejected files with a reason for each.
    """
    _load(
        deliveries.ready(file_name),
        target_feed,
        stage,
        whole_files=True,
        skip_index=skip_index,
    )
    reason = coalesce(
        "detail",
        concat(
            lit("bad "), "reason", lit(" in "), "column_name", lit(": "), "bad_value"
        ),
        concat(lit("malformed record: "), "line"),
    )
    errors = (
        get_or_create_quarantine_table(stage, target_feed)
        .read()
        .where(col("file_name") == file_name)
    )
    rejected = errors.groupBy("file_id", *FILE_KEY).agg(
        count("*").alias("faults"), F.min(reason).alias("reason")
    )
    return exclude_loaded_files(rejected, stage.read(target_feed.name))


def _load(
    deliveries: Deliveries,
    feed: Feed,
    stage: Layer,
    *,
    whole_files: bool = False,
    skip_index: bool = False,
    strict: bool = False,
) -> None:
    # Errors are written first, in an idempotent step. The rows and the ledger are then committed atomically.
    table = get_or_create_stage_table(stage, feed)
    ledger = Ledger.of(table)
    # Only row-level loads track rejected files, since such a file may still load once its first column is skipped.
    deliveries = deliveries.without(ledger.loaded if whole_files else ledger.files)
    ledger = ledger if whole_files else ledger.having_tried(deliveries.versions)
    validated = validate_feed(deliveries, feed, skip_index)
    with cached(validated.records):
        errors = validated.faults()
        record_validation_errors(
            get_or_create_quarantine_table(stage, feed), errors, deliveries.files
        )
        if strict:
            _raise_on_errors(errors)
        valid_rows = validated.sound_rows()
        if whole_files:
            rejected_files = validated.rejected_records().select("file_id").distinct()
            valid_rows = valid_rows.join(
                deliveries.per_file(rejected_files), "file_id", "left_anti"
            )
        valid_rows = (
            with_new_ids(valid_rows, after=ledger.last_id)
            if feed.numbered
            else valid_rows
        )
        table.append(
            valid_rows,
            lambda written: ledger.including(written).as_notes(
                len(table.folders()) + 1
            ),
        )


def record_validation_errors(
    quarantine: Table, errors: DataFrame, files: DataFrame
) -> None:
    """Write ``errors`` to the quarantine table, replacing any errors previously recorded for ``files``."""
    if (
        quarantine.has_files()
        and not quarantine.read().join(files, FILE_KEY, "left_semi").isEmpty()
    ):
        existing = quarantine.read()
        updated = union_by_name([exclude_loaded_files(existing, files), errors]).select(
            existing.columns
        )
        quarantine.replace(updated, quarantine.notes())
    else:
        quarantine.append(errors)


def validate_deliveries(
    deliveries: Deliveries, quarantine: Table, strict: bool = False
) -> DataFrame:
    """Validate the ready files of all feeds without loading them, then store and return the errors."""
    tasks = (
        partial(validate_feed, deliveries.ready(feed.file_name), feed)
        for feed in ALL_FEEDS
    )
    errors = quarantine.replace(
        union_by_name(
            result.faults() for result in run_concurrently(quarantine.spark, *tasks)
        )
    )
    if strict:
        _raise_on_errors(errors)
    return errors


def _raise_on_errors(errors: DataFrame) -> None:
    if error := errors.first():
        detail = error.detail or error.column_name or error.line
        raise DeliveryValidationError(
            f"{error.report_id}/{error.file_name}: {error.reason} fault ({detail})"
        )


def summarise_file_outcomes(
    deliveries: Deliveries, stage: Layer, feeds: Sequence[Feed] = DAILY_FEEDS
) -> DataFrame:
    """Return the load outcome of each delivered file, with loaded row counts taken from the stage tables."""
    outcome = when(col("status") != READY_STATUS, "not_ready")
    for feed in feeds:
        header_ok = get_header_error(parse_header("header"), feed).isNull()
        outcome = outcome.when(
            col("file_name") == feed.file_name,
            when(header_ok, "loaded").otherwise("refused"),
        )
    staged_rows = union_by_name(
        stage.read(feed.name).select("file_id", *FILE_KEY) for feed in feeds
    )
    rows_loaded = coalesce("count", lit(0))
    return (
        deliveries.record_counts()
        .join(
            staged_rows.groupBy(*staged_rows.columns).count(),
            staged_rows.columns,
            "left",
        )
        .withColumn("outcome", outcome.otherwise("ignored"))
        .select(
            "file_id",
            *FILE_KEY,
            "outcome",
            "records",
            rows_loaded.alias("rows_loaded"),
            when(col("outcome") == "loaded", col("records") - rows_loaded)
            .otherwise(0)
            .alias("rows_rejected"),
        )
    )
