"""Parquet tables with atomic commits, so a failed or retried job can't corrupt them.

Overwriting a Parquet folder empties it first, so a job that fails midway leaves nothing to read. Instead, every
write goes to a new folder and is then committed by a small snapshot file listing the folders that make up the
table. Nothing is ever deleted; ``unused_folders`` lists what a retention job may remove. A table supports only
one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.runtime import create_literal_df, run_concurrently, scratch_folder
from martwright.sources.filesystem import FileSystem, escape_glob

# Metadata to commit with new rows, or a function that derives it from those rows once they are written.
CommitMetadata = Mapping | Callable[[DataFrame], Mapping] | None


@dataclass(frozen=True)
class _TableSnapshot:
    """One version of a table: its schema, data folders mapped to their partition periods, and commit metadata."""

    schema: dict | None = None
    folders: dict[str, int | None] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    version: int = 0
    generation: int = 0


def align_by_name(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``. Missing columns become null; unknown ones raise ``ValueError``."""
    schema_cols = {name.lower() for name in schema.names}
    input_cols = {name.lower() for name in rows.columns}
    if input_cols - schema_cols:
        raise ValueError(
            f"The table has no column named {', '.join(sorted(input_cols - schema_cols))}."
        )
    return rows.to(schema.toNullable())


class Table:
    """A Parquet table whose changes are committed atomically.

    Commit metadata (``notes``) is saved in the same commit as the rows it describes. Incremental jobs record
    their progress there, so that after a restart they know exactly what the table contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, str(path))
        self.path = self._files.qualify(str(path))

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        return self._pointer().schema is not None

    def folders(self) -> list[str]:
        """List the data folders of the current snapshot."""
        return list(self._pointer().folders)

    def has_files(self) -> bool:
        """Return whether anything has been written since the table was created or truncated."""
        return bool(self.folders())

    def notes(self) -> dict:
        """Return the commit metadata of the current snapshot."""
        return self._pointer().notes

    def generation(self) -> int:
        """Return the number of drops and truncations. External state tracking the rows must reset when it changes."""
        return self._pointer().generation

    def companion(self, name: str) -> "Table":
        """Return an auxiliary table scoped to the current generation, for state too large for commit metadata."""
        return Table(self.spark, f"{self.path}/companions/{self.generation()}/{name}")

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``periods``. Later commits don't affect the result."""
        snapshot = self._pointer()
        paths = [
            path
            for path, period in snapshot.folders.items()
            if periods is None or period in periods
        ]
        return self.read_folders(paths, self._schema(snapshot))

    def read_folders(
        self, paths: Collection[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows in the given data folders."""
        schema = schema or self._schema(self._pointer())
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        snapshot = self._pointer()
        if snapshot.schema is None:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._point_to(snapshot, schema, {}, {})

    def drop(self) -> None:
        """Drop the table if it exists, without deleting its files."""
        snapshot = self._pointer()
        if snapshot.schema is not None:
            self._point_to(
                replace(snapshot, generation=snapshot.generation + 1), None, {}, {}
            )

    def truncate(self) -> None:
        """Empty the table and keep its schema."""
        snapshot = self._pointer()
        self._point_to(
            replace(snapshot, generation=snapshot.generation + 1),
            self._schema(snapshot),
            {},
            {},
        )

    def replace(self, rows: DataFrame, metadata: Mapping | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        snapshot = self._pointer()
        folder = self._new_folder()
        rows.write.parquet(folder)
        self._point_to(snapshot, rows.schema, {folder: None}, dict(metadata or {}))
        return self.read()

    def append(self, rows: DataFrame, metadata: CommitMetadata = None) -> None:
        """Append rows, matching columns by name."""
        folder = self._new_folder()
        align_by_name(rows, self._schema(self._pointer())).write.parquet(folder)
        self.attach(
            [folder],
            metadata(self.read_folders([folder])) if callable(metadata) else metadata,
        )

    def attach(self, paths: Collection[str], metadata: Mapping | None = None) -> None:
        """Register existing Parquet data in place, without copying it. Attaching a path is idempotent."""
        snapshot = self._pointer()
        folders = snapshot.folders | {
            FileSystem(self.spark, path).qualify(path): None for path in paths
        }
        self._point_to(
            snapshot,
            self._schema(snapshot),
            folders,
            {**snapshot.notes, **(metadata or {})},
        )

    def replace_periods(
        self,
        rows: DataFrame,
        period_col: Column,
        replaced_periods: Collection[int],
        metadata: CommitMetadata = None,
    ) -> None:
        """Replace ``replaced_periods`` with ``rows``, partitioned by ``period_col``, keeping all other partitions."""
        snapshot = self._pointer()
        folder = self._new_folder()
        # Rebalancing writes few files per partition but still splits any partition too large for one task.
        rebalanced_df = rows.withColumn("period", period_col).hint(
            "rebalance", "period"
        )
        rebalanced_df.write.partitionBy("period").parquet(folder)
        retained_folders = {
            path: period
            for path, period in snapshot.folders.items()
            if period not in replaced_periods
        }
        new_folders = {
            f"{folder}/{name}": int(name.removeprefix("period="))
            for name in self._files.list_names(folder)
        }
        metadata = (
            metadata(self.read_folders(new_folders, rows.schema))
            if callable(metadata)
            else metadata
        )
        self._point_to(
            snapshot,
            rows.schema,
            retained_folders | new_folders,
            {**snapshot.notes, **(metadata or {})},
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded, failed or in-progress writes, including individual superseded partitions."""
        used, candidates = set(self.folders()), []
        partly_used = {path.rpartition("/")[0] for path in used}
        for folder in self._children(f"{self.path}/data"):
            candidates += self._children(folder) if folder in partly_used else [folder]
        used.add(f"{self.path}/companions/{self.generation()}")
        return [
            folder
            for folder in candidates + self._children(f"{self.path}/companions")
            if folder not in used
        ]

    def _children(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._files.list_names(folder)]

    def _new_folder(self) -> str:
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def _schema(self, snapshot: _TableSnapshot) -> StructType:
        if snapshot.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return StructType.fromJson(snapshot.schema)

    def _pointer(self) -> _TableSnapshot:
        latest_path = self._files.last_match(
            f"{escape_glob(self.path)}/current/[0-9]*.json"
        )
        return (
            _TableSnapshot(**json.loads(self._files.read_text(latest_path)))
            if latest_path
            else _TableSnapshot()
        )

    def _point_to(
        self,
        previous: _TableSnapshot,
        schema: StructType | None,
        folders: dict,
        metadata: dict,
    ) -> None:
        schema_json = None if schema is None else schema.toNullable().jsonValue()
        snapshot = _TableSnapshot(
            schema_json, folders, metadata, previous.version + 1, previous.generation
        )
        self._files.write_text(
            f"{self.path}/current/{snapshot.version:010d}.json",
            json.dumps(asdict(snapshot)),
        )


class Layer:
    """A folder of tables, such as stage, prod or mart. It is created implicitly with its first table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Layer":
        """Return a new layer in the cluster's shared scratch space."""
        return cls(spark, scratch_folder(spark, name))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        return Table(self.spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the named table."""
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """List the names of existing tables."""
        return [name for name in self._names() if self.table(name).exists()]

    def unused_folders(self) -> list[str]:
        """List the unused folders of all tables, including dropped tables."""
        return [
            folder
            for name in self._names()
            for folder in self.table(name).unused_folders()
        ]

    def replace_tables(self, **builders: Callable[[], DataFrame]) -> None:
        """Build and overwrite several tables concurrently. A table whose rebuild fails keeps its previous rows."""

        def rebuild(name: str) -> None:
            self.table(name).replace(builders[name]())

        run_concurrently(self.spark, *(partial(rebuild, name) for name in builders))

    def register_views(self, prefix: str = "") -> None:
        """Register the current snapshot of every table as a temporary SQL view."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(f"{prefix}{name}")

    def _names(self) -> list[str]:
        return FileSystem(self.spark, self.path).list_names(self.path)
