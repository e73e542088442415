"""Readers for an input directory: a stage layer, or Parquet files or directories named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.feeds import (
    ACTIVITY,
    DAILY_FEEDS,
    ORDERS,
    PRICES,
    RESEARCH,
    Feed,
)
from martwright.sources.tables import Layer

# By default a file stream skips files that are a week older than the newest one it has seen.
UNLIMITED_MAX_AGE = "36500d"


def input_path(input_dir: str, table_name: str) -> str:
    """Return the path of a plain Parquet table."""
    return f"{input_dir}/{table_name}.parquet"


def feed_input_paths(spark: SparkSession, input_dir: str, feed: Feed) -> list[str]:
    """Return the data paths of a feed's stage table if it exists, otherwise its plain Parquet path."""
    stage_table = Layer(spark, input_dir).table(feed.name)
    return (
        stage_table.folders()
        if stage_table.exists()
        else [input_path(input_dir, feed.name)]
    )


def input_schema(feed: Feed) -> str:
    """Return the feed's DDL schema, adding the source report's ``report_date`` for daily feeds."""
    return f"{feed.ddl}, report_date date" if feed in DAILY_FEEDS else feed.ddl


def read_input(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Read the previously loaded rows of a feed."""
    return spark.read.schema(input_schema(feed)).parquet(
        *feed_input_paths(spark, input_dir, feed)
    )


def stream_input(
    spark: SparkSession, input_dir: str, feed: Feed, files_per_batch: int = 1000
) -> DataFrame:
    """Read a plain Parquet table as a stream that also picks up files added later."""
    # The file stream source rejects a single file path, but accepts a glob that matches a file or a directory.
    pattern = input_path(input_dir, f"{{{feed.name}}}")
    reader = spark.readStream.schema(input_schema(feed)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", UNLIMITED_MAX_AGE).parquet(pattern)


def read_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the staged order lines."""
    return read_input(spark, input_dir, ORDERS)


def read_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the staged user activity events."""
    return read_input(spark, input_dir, ACTIVITY)


def read_research(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the staged market research data."""
    return read_input(spark, input_dir, RESEARCH)


def read_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the list price log."""
    return read_input(spark, input_dir, PRICES)
