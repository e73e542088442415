"""Validate delivered files against a feed's schema and cast their records to typed rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from martwright.functions.csv_text import parse_header, unquote
from martwright.operators.frames import union_by_name
from martwright.sources.deliveries import Deliveries
from martwright.sources.feeds import Feed

# Identifies the source file of a row or validation error.
LINEAGE_SCHEMA = "report_id string, report_date date, file_name string, file_id bigint"
LINEAGE_COLUMNS = ["report_id", "report_date", "file_name", "file_id"]

VALIDATION_ERROR_SCHEMA = f"{LINEAGE_SCHEMA}, line string, column_name string, bad_value string, reason string, detail string"


@dataclass(frozen=True)
class FeedValidationResult:
    """The result of validating files against a feed's schema.

    In ``files``, ``header_fault`` is set if the header is invalid. ``records`` holds the typed records of the
    remaining files. Rejected records have ``rejected_line`` set, plus ``bad_values`` if they are well-formed.
    """

    feed: Feed
    files: DataFrame
    records: DataFrame

    def sound_rows(self) -> DataFrame:
        """Return the well-formed records whose values are all valid."""
        return self.records.where(isnull("rejected_line")).select(
            *self.feed.field_names, *LINEAGE_COLUMNS
        )

    def rejected_records(self) -> DataFrame:
        """Return the records that are malformed or contain an invalid value."""
        return self.records.where(isnotnull("rejected_line"))

    def faults(self) -> DataFrame:
        """Return one validation error per invalid header, malformed record and invalid value."""
        header_errors_df = self.files.where(isnotnull("header_fault")).select(
            *LINEAGE_COLUMNS,
            col("header").alias("line"),
            lit("header").alias("reason"),
            col("header_fault").alias("detail"),
        )
        is_malformed = isnull("bad_values")
        field_names = lit(self.feed.field_names)
        field_types = lit([field.kind.value for field in self.feed.fields])
        # Filtering before the explode would make the optimizer inline every cast into the predicate.
        exploded_errors = posexplode(
            coalesce("bad_values", array("rejected_line"))
        ).alias("position", "text")
        record_errors_df = (
            self.records.select("*", exploded_errors)
            .where(isnotnull("text"))
            .select(
                *LINEAGE_COLUMNS,
                col("rejected_line").alias("line"),
                when(~is_malformed, get(field_names, "position")).alias("column_name"),
                when(~is_malformed, col("text")).alias("bad_value"),
                when(is_malformed, "malformed")
                .otherwise(get(field_types, "position"))
                .alias("reason"),
            )
        )
        return union_by_name([record_errors_df, header_errors_df])


def get_header_error(header_names: Column, feed: Feed) -> Column:
    """Return the header's error message, or null if its names are distinct columns of the feed."""
    unknown_names = array_except(header_names, lit(feed.column_names))
    duplicate_names = F.filter(
        header_names, lambda name, index: array_position(header_names, name) <= index
    )
    return (
        when(array_contains(header_names, ""), "unnamed column")
        .when(
            size(unknown_names) > 0,
            concat(lit("unknown column: "), array_join(unknown_names, ", ")),
        )
        .when(
            size(duplicate_names) > 0,
            concat(lit("repeated column: "), array_join(duplicate_names, ", ")),
        )
    )


def map_fields_by_header(
    deliveries: Deliveries, columns: list[str], column_offset: int = 0
) -> DataFrame:
    """Return the records with a ``texts`` array of the values of ``columns``, null where the header lacks a column.

    Positions are resolved once per file, not per line. The first ``column_offset`` columns of a file are ignored.
    """

    def get_position(name: Column) -> Column:
        return (
            nullifzero(array_position(_header_names_after(column_offset), name)).cast(
                "int"
            )
            + column_offset
        )

    files_df = deliveries.files.withColumn(
        "positions", transform(lit(columns), get_position)
    )
    selected_fields = transform(
        "positions", lambda position: try_element_at("fields", position)
    )
    return (
        deliveries.with_files(files_df)
        .records()
        .withColumn("texts", transform(selected_fields, unquote))
    )


def validate_feed(
    deliveries: Deliveries, feed: Feed, skip_index: bool = False
) -> FeedValidationResult:
    """Validate all given files in one pass without a shuffle. ``skip_index`` drops their first column."""
    column_offset = int(skip_index)
    files_df = deliveries.files.withColumn(
        "header_fault", get_header_error(_header_names_after(column_offset), feed)
    )
    accepted_deliveries = deliveries.with_files(files_df.where(isnull("header_fault")))
    raw_values = {field: col("texts")[index] for index, field in enumerate(feed.fields)}
    typed_df = map_fields_by_header(
        accepted_deliveries, feed.field_names, column_offset
    ).withColumns(
        {
            field.name: field.convert(raw_value)
            for field, raw_value in raw_values.items()
        }
    )
    bad_values = [
        when(isnull(field.name), raw_value) for field, raw_value in raw_values.items()
    ]
    has_invalid_value = col("well_formed") & coalesce(*bad_values).isNotNull()
    records_df = typed_df.withColumn("invalid", has_invalid_value).select(
        *LINEAGE_COLUMNS,
        *feed.field_names,
        when(~col("well_formed") | col("invalid"), col("line")).alias("rejected_line"),
        when(col("invalid"), array(*bad_values)).alias("bad_values"),
    )
    return FeedValidationResult(feed, files_df, records_df)


def _header_names_after(column_offset: int) -> Column:
    header_names = parse_header("header")
    return F.slice(header_names, column_offset + 1, size(header_names))
