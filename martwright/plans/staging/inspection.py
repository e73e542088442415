"""Pre-load inspection of pending files: raw scans, schema inference, duplicates and missing deliveries."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from martwright.functions import csv_text
from martwright.functions.dates import date_range
from martwright.operators.joins import salted_join, with_group_aggregates
from martwright.plans.staging.validation import map_fields_by_header, validate_feed
from martwright.runtime import materialize
from martwright.sources.deliveries import FILE_KEY, READY_STATUS, Deliveries
from martwright.sources.feeds import DAILY_FEEDS, Feed, get_file_names
from martwright.sources.report_folders import read_report_folders


def scan_reports(
    spark: SparkSession,
    root: str,
    feed: Feed,
    report_ids: Collection[str] | None = None,
) -> DataFrame:
    """Read a feed's well-formed records as strings, from all report folders or only those in ``report_ids``."""
    deliveries = read_report_folders(spark, root, [feed.file_name], report_ids)
    records = map_fields_by_header(deliveries, feed.column_names)
    row = struct(
        *(
            col("texts")[index].alias(name)
            for index, name in enumerate(feed.column_names)
        )
    )
    # A filter would be pushed down below the projection, causing every line to be split twice.
    return records.select("report_id", inline(when(col("well_formed"), array(row))))


def infer_schemas(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, to reveal schema drift."""
    text, is_numeric = col("text"), col("numeric")
    # Evaluate cheap conditions first so that most values are matched against only one regular expression.
    may_be_timestamp = when(is_numeric, length(text) >= len("yyyyMMdd")).otherwise(
        text.contains("-")
    )
    type_checks = {
        "integer": is_numeric
        & ~text.contains(".")
        & text.try_cast("bigint").isNotNull(),
        "number": is_numeric,
        "time": may_be_timestamp & csv_text.parse_timestamp(text).isNotNull(),
    }
    column_stats = (
        deliveries.records()
        .select(
            "file_id",
            posexplode(when(col("well_formed"), col("fields"))).alias(
                "position", "field"
            ),
        )
        .withColumn("text", csv_text.unquote(col("field")))
        .withColumn("numeric", csv_text.matches_pattern(text, csv_text.DECIMAL_PATTERN))
        .groupBy("file_id", "position")
        .agg(
            count(text).alias("value_count"),
            count_if(text.isNull()).alias("empty_count"),
            *(
                bool_and(text.isNull() | check).alias(type_name)
                for type_name, check in type_checks.items()
            ),
        )
    )
    inferred_type = when(col("value_count") == 0, "empty")
    for type_name in type_checks:
        inferred_type = inferred_type.when(col(type_name), type_name)
    return (
        deliveries.files.select(
            "file_id", posexplode(split("header", ",")).alias("position", "column_name")
        )
        .join(column_stats, ["file_id", "position"], "left")
        .fillna(0, ["value_count", "empty_count"])
        .select(
            "file_id",
            (col("position") + 1).alias("column_no"),
            "column_name",
            inferred_type.otherwise("text").alias("inferred_type"),
            "value_count",
            "empty_count",
        )
    )


def find_duplicate_files(deliveries: Deliveries) -> DataFrame:
    """Return files that have the same name, header and records (in any order) as an earlier file.

    A checksum (the sum of line hashes) rules out nearly all files without shuffling their lines. Files with
    matching checksums are then compared line by line, so a hash collision can't cause a false positive.
    """
    records = deliveries.lines.where(csv_text.is_non_blank("line"))
    checksums = records.groupBy("file_id").agg(
        count("*").alias("records"),
        F.sum(xxhash64("line").cast("decimal(28,0)")).alias("hash_sum"),
    )
    grouped = with_group_aggregates(
        deliveries.files.join(checksums, "file_id"),
        ["file_name", "header", "records", "hash_sum"],
        original_file_id=min_by("file_id", struct("report_date", "file_id")),
        alike=count("*"),
    )
    candidates = materialize(grouped.where(col("alike") > 1))
    line_counts = (
        records.join(
            deliveries.per_file(candidates.select("file_id", "original_file_id")),
            "file_id",
        )
        .groupBy("original_file_id", "line", "file_id")
        .agg(count("*").alias("times"))
    )
    originals = line_counts.where(col("file_id") == col("original_file_id")).drop(
        "file_id"
    )
    mismatched_files = (
        line_counts.join(originals, originals.columns, "left_anti")
        .select("file_id")
        .distinct()
    )
    return (
        candidates.where(col("file_id") != col("original_file_id"))
        .join(mismatched_files, "file_id", "left_anti")
        .select("file_id", *FILE_KEY, "original_file_id", "records")
    )


def count_already_staged_rows(
    deliveries: Deliveries, feed: Feed, staged: DataFrame
) -> DataFrame:
    """Count the valid rows of each pending file that are already staged, with identical or changed values.

    Loads are append-only, so these rows would be double-counted. Rows are matched on ``uniq_id`` and their
    values are compared by a 64-bit hash, so only two narrow columns of the stage table are shuffled.
    """
    # xxhash64 ignores nulls, so also hash a null indicator for each field.
    row_hash = xxhash64(*feed.field_names, *map(isnull, feed.field_names)).alias(
        "content"
    )
    records = validate_feed(deliveries.ready(feed.file_name), feed).records
    # Pre-aggregate duplicates so that a repeated row is joined only once per file.
    row_counts = records.groupBy("file_id", *FILE_KEY, "uniq_id", row_hash).agg(
        count_if(isnull("rejected_line")).alias("count")
    )
    staged_hashes = materialize(
        staged.dropna(subset="uniq_id").select("uniq_id", row_hash).distinct()
    )
    staged_ids = (
        staged_hashes.select("uniq_id").distinct().withColumn("known", lit(True))
    )
    flagged = salted_join(
        materialize(row_counts.where("count > 0")), staged_ids, ["uniq_id"], "left"
    ).join(staged_hashes.withColumn("same", lit(True)), staged_hashes.columns, "left")
    row_count = col("count")
    return flagged.groupBy("file_id", *FILE_KEY).agg(
        F.sum(row_count).alias("sound_rows"),
        F.sum(when(col("same"), row_count).otherwise(0)).alias("resent_rows"),
        F.sum(when(col("known") & isnull("same"), row_count).otherwise(0)).alias(
            "corrected_rows"
        ),
    )


def find_missing_deliveries(
    deliveries: Deliveries, feeds: Sequence[Feed] = DAILY_FEEDS
) -> DataFrame:
    """Return the dates between the first and last report on which a daily feed has no records to load.

    ``problem`` is 'missing' if there is no file, 'not_ready' if no file is ready, and 'empty' otherwise.
    """
    is_ready = col("status") == READY_STATUS
    delivered = (
        deliveries.record_counts()
        .groupBy("report_date", "file_name")
        .agg(
            bool_or(is_ready).alias("ready"),
            F.sum(when(is_ready, col("records"))).alias("records"),
        )
    )
    expected = (
        deliveries.files.agg(
            date_range(F.min("report_date"), F.max("report_date")).alias("days")
        )
        .select(explode("days").alias("report_date"))
        .withColumn("file_name", explode(lit(get_file_names(feeds))))
    )
    problem = (
        when(isnull("ready"), "missing")
        .when(~col("ready"), "not_ready")
        .when(col("records") == 0, "empty")
    )
    gaps = expected.join(delivered, expected.columns, "left").select(
        *expected.columns, problem.alias("problem")
    )
    return gaps.dropna(subset="problem")
