"""Spark runtime utilities: session setup, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results don't depend on these settings, so any other session also works."""
    builder = SparkSession.builder.appName("martwright").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path in this application's part of the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/martwright-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so the result survives executor loss.

    Unlike a checkpoint, Parquet is compact, supports column pruning, and gives the optimizer the actual size
    instead of an estimate that compounds from one iteration to the next.
    """
    scratch_dir = scratch_folder(rows.sparkSession, "rows")
    (
        rows.write.option("compression", compression) if compression else rows.write
    ).parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


def materialize_buckets(
    rows: DataFrame, key: str, num_buckets: int, compression: str
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so grouping the result by that key needs no further shuffle."""
    spark = rows.sparkSession
    table_name = f"martwright_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=scratch_folder(spark, "rows"),
        compression=compression,
    )
    bucketed_df = spark.table(table_name)
    # Bucketing metadata is only available through the catalog. The table is external, so dropping it keeps the files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literal rows whose size the optimizer knows and that needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently, so straggler tasks in one don't leave the cluster idle.

    Wait for every action to finish, then raise the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
