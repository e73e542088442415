"""Test helpers for building input tables and comparing results."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand, spark_partition_id

from martwright.runtime import create_literal_df
from martwright.sources.deliveries import (
    FILES_SCHEMA,
    FILES_TABLE,
    LINES_SCHEMA,
    LINES_TABLE,
)
from martwright.sources.feeds import ALL_FEEDS, Feed
from martwright.sources.inputs import input_path, input_schema

SCHEMAS = {FILES_TABLE: FILES_SCHEMA, LINES_TABLE: LINES_SCHEMA} | {
    feed.name: input_schema(feed) for feed in ALL_FEEDS
}

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}
DUCKDB_TYPES = {"int": "integer", "string": "varchar", "timestamp_ntz": "timestamp"}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow input table. ``id`` and ``report_date`` get defaults; other missing values are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    records = [
        {"id": row_id, "report_date": date(2021, 1, 1), **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Tables with no rows provided are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            input_path(str(input_dir), name),
        )
    return str(input_dir)


def make_feed_df(spark: SparkSession, feed: Feed, rows: list[dict]) -> DataFrame:
    """Build a DataFrame for a feed, using the same defaults as ``make_arrow_table``."""
    records = make_arrow_table(feed.name, rows).to_pylist()
    return create_literal_df(
        spark, [tuple(row.values()) for row in records], input_schema(feed)
    )


def write_report_file(
    root: Path, report_id: str, file_name: str, *lines: str, finished: bool = True
) -> None:
    """Write a CSV file to the report's directory, adding a ``_SUCCESS`` marker if ``finished`` is true."""
    (root / report_id).mkdir(parents=True, exist_ok=True)
    (root / report_id / file_name).write_text("".join(f"{line}\n" for line in lines))
    if finished:
        (root / report_id / "_SUCCESS").touch()


def with_task_failure(rows: DataFrame) -> DataFrame:
    """Add a filter that makes Spark tasks fail when the DataFrame is evaluated."""
    return rows.where(
        assert_true(rand() > 2 + spark_partition_id(), "executor lost").isNull()
    )


@contextmanager
def corrupt_source_files(rows: DataFrame) -> Iterator[None]:
    """Temporarily corrupt the input files of ``rows`` so that any job that reads them fails."""
    originals = {
        path: path.read_bytes()
        for path in (Path(unquote(urlsplit(uri).path)) for uri in rows.inputFiles())
    }
    assert originals
    for path in originals:
        path.write_bytes(b"made up for the test")
    yield
    for path, content in originals.items():
        path.write_bytes(content)


@contextmanager
def capture_stage_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, and they have no metrics to report.
    stage_metrics.extend(
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def run_duckdb_query(input_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by their non-float values with nulls last."""

    def sort_key(row: tuple) -> list:
        return [
            (True, 0) if value is None or isinstance(value, float) else (False, value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(result_df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual = sort_rows(result_df.collect())
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = run_duckdb_query(input_dir, sql)
    actual_types = [
        (name, DUCKDB_TYPES.get(sql_type, sql_type))
        for name, sql_type in result_df.dtypes
    ]
    expected_types = [
        (name, str(sql_type).lower())
        for name, sql_type in zip(expected.columns, expected.types)
    ]
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    assert_rows(result_df, expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
