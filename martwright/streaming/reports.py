"""Ingest report files as they land."""

from pyspark.sql import DataFrame

from martwright.plans.staging.loading import record_validation_errors
from martwright.plans.staging.validation import (
    VALIDATION_ERROR_SCHEMA,
    LINEAGE_SCHEMA,
    validate_feed,
)
from martwright.runtime import cached
from martwright.sources.feeds import Feed
from martwright.sources.filesystem import escape_glob
from martwright.sources.inputs import UNLIMITED_MAX_AGE
from martwright.sources.report_folders import (
    file_pattern,
    read_report_files,
    split_by_readiness,
)
from martwright.sources.tables import Table
from martwright.streaming.runner import catch_up, is_batch_committed

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_landed_files(
    root: str, feed: Feed, table: Table, quarantine: Table, files_per_batch: int = 1000
) -> None:
    """Append the valid records from each of the feed's report files exactly once, and quarantine validation errors.

    A CSV stream would impose one header on all files, so the stream only discovers new files, and each
    micro-batch parses up to ``files_per_batch`` of them using their own headers. Files of incomplete reports
    are recorded as pending in the commit metadata and loaded by the first later call that finds them complete.
    """
    spark = table.spark
    newly_ready_paths, still_pending_paths = split_by_readiness(
        spark, root, table.notes().get("waiting", [])
    )
    table.create(f"{feed.fields_ddl}, {LINEAGE_SCHEMA}")
    quarantine.create(VALIDATION_ERROR_SCHEMA)
    if quarantine.has_files() and not table.has_files():
        quarantine.truncate()

    def load_files(paths: list[str], pending_paths: list[str], progress: dict) -> None:
        deliveries = read_report_files(spark, root, list(map(escape_glob, paths)))
        validation = validate_feed(deliveries, feed)
        with cached(validation.records):
            if not progress:
                record_validation_errors(
                    quarantine, validation.faults(), deliveries.files
                )
            elif not is_batch_committed(quarantine, progress):
                quarantine.append(validation.faults(), progress)
            table.append(
                validation.sound_rows(), {**progress, "waiting": pending_paths}
            )

    def load_batch(files_df: DataFrame, progress: dict) -> None:
        ready_paths, pending_paths = split_by_readiness(
            spark, root, [file.path for file in files_df.collect()]
        )
        load_files(
            ready_paths, table.notes().get("waiting", []) + pending_paths, progress
        )

    if newly_ready_paths:
        load_files(newly_ready_paths, still_pending_paths, {})
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_MAX_AGE,
    )
    catch_up(
        reader.load(file_pattern(root, [feed.file_name])).select("path"),
        table,
        load_batch,
    )
