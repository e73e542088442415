"""Delivered CSV files as two DataFrames: a small one of file metadata and a large one of raw data lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, broadcast, col, count, size, split

from martwright.functions.csv_text import is_non_blank, split_fields
from martwright.runtime import create_literal_df, run_concurrently
from martwright.sources.inputs import input_path

FILES_TABLE = "report_files"
LINES_TABLE = "report_lines"
FILES_SCHEMA = "file_id bigint, report_id string, report_date date, status string, file_name string, header string"
LINES_SCHEMA = "line_id bigint, file_id bigint, line string"

READY_STATUS = "SUCCESS"
FILE_KEY = ["report_id", "file_name"]
MAX_BROADCAST_FILES = 100_000
MIN_LINES_PER_TASK = 50_000

FileKey = tuple[str, str]


@dataclass(frozen=True)
class Deliveries:
    """CSV files pending ingestion.

    ``few_files`` means ``files`` was counted and is small enough to broadcast, so lines are parsed without a
    shuffle. Otherwise a shuffle join is used, in which Spark splits partitions skewed by oversized files.
    ``versions`` distinguishes a file from a corrected one of the same name, if the source supports it.
    """

    files: DataFrame
    lines: DataFrame
    few_files: bool = False
    versions: Mapping[FileKey, str] = field(default_factory=dict)

    def with_files(self, files_df: DataFrame) -> "Deliveries":
        """Return a copy with ``files`` replaced by a filtered or enriched DataFrame."""
        return replace(self, files=files_df)

    def where(self, condition: Column) -> "Deliveries":
        """Filter the files by ``condition``."""
        return self.with_files(self.files.where(condition))

    def ready(self, *file_names: str) -> "Deliveries":
        """Filter to the files of successful reports, optionally restricted to ``file_names``."""
        ready_deliveries = self.where(col("status") == READY_STATUS)
        if not file_names:
            return ready_deliveries
        versions = {
            key: version
            for key, version in self.versions.items()
            if key[1] in file_names
        }
        return replace(
            ready_deliveries.where(col("file_name").isin(*file_names)),
            versions=versions,
        )

    def without(self, excluded_versions: Mapping[FileKey, str | None]) -> "Deliveries":
        """Exclude files whose current version matches their entry in ``excluded_versions``. None matches any."""
        keys = [
            key
            for key, version in excluded_versions.items()
            if version in (None, self.versions.get(key))
        ]
        if not keys:
            return self
        excluded_df = create_literal_df(
            self.files.sparkSession, keys, "report_id string, file_name string"
        )
        return self.with_files(self.files.join(excluded_df, FILE_KEY, "left_anti"))

    def per_file(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` for a join with lines if ``few_files`` is set. It must have no more rows than ``files``."""
        return broadcast(df) if self.few_files else df

    def record_counts(self) -> DataFrame:
        """Return the files with a ``records`` column counting their non-blank lines."""
        counts_df = (
            self.lines.where(is_non_blank("line"))
            .groupBy("file_id")
            .agg(count("*").alias("records"))
        )
        return self.files.join(counts_df, "file_id", "left").fillna({"records": 0})

    def records(self) -> DataFrame:
        """Return the non-blank lines with their file metadata, parsed ``fields`` and a ``well_formed`` flag."""
        files_df = self.files.withColumn("width", size(split("header", ",")))
        return (
            self.lines.where(is_non_blank("line"))
            .join(self.per_file(files_df), "file_id")
            .withColumn("fields", split_fields(col("line")))
            .withColumn("well_formed", array_size("fields").eqNullSafe(col("width")))
        )


def exclude_loaded_files(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop rows whose source file already appears in ``existing_df``."""
    return rows.join(existing_df.select(FILE_KEY).distinct(), FILE_KEY, "left_anti")


def read_archive(spark: SparkSession, input_dir: str) -> Deliveries:
    """Read deliveries archived as a file metadata table and a raw lines table."""
    files_df = spark.read.schema(FILES_SCHEMA).parquet(
        input_path(input_dir, FILES_TABLE)
    )
    lines_df = spark.read.schema(LINES_SCHEMA).parquet(
        input_path(input_dir, LINES_TABLE)
    )
    file_count, line_count = run_concurrently(spark, files_df.count, lines_df.count)
    # Raw lines compress so well that an archive can have too few input splits to use all cores for parsing.
    num_partitions = min(
        line_count // MIN_LINES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if num_partitions > 1 and num_partitions >= 2 * lines_df.rdd.getNumPartitions():
        lines_df = lines_df.repartition(num_partitions, "line_id")
    return Deliveries(files_df, lines_df, few_files=file_count <= MAX_BROADCAST_FILES)
