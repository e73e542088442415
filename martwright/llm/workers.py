"""Utilities for running NumPy and Arrow code in Spark tasks with bounded memory and disk usage."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from martwright.runtime import materialize, scratch_folder
from martwright.sources.filesystem import FileSystem

SLICE_BYTES = 1 << 20
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    context = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    context.addPyFile(fs.qualify(path))
    _contexts_with_package.add(context)


def materialize_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch space and let Spark delete the upstream shuffle files immediately.

    Otherwise the files remain until garbage collection, and a job needs disk space for all of its stages at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows, compression="zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of whole texts, each covering at most ``size`` bytes plus one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_to_texts(
    spark: SparkSession,
    model: Any,
    method: Callable[[Any, pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``method(model, texts)`` to the ``text`` column as a UDF. The model must be small enough to broadcast."""
    distribute_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(return_type)
    def apply_model(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                method(broadcast_model.value, texts[row_slice])
                for row_slice in iter_text_slices(texts)
            ]
        )

    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for a filter on its result.
    return apply_model.asNondeterministic()(text_or_empty())
