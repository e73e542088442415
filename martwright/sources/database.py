"""Read and write relational database tables over JDBC with a limited number of connections."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import StructField, StructType

from martwright.runtime import is_single_process, create_literal_df, materialize
from martwright.sources.tables import align_by_name

JDBC_CONFIG_PREFIX = "spark.martwright.jdbc"
MAX_APPEND_ATTEMPTS = 3
EMBEDDED_CONNECTIONS = 4
DEFAULT_BATCH_SIZE = 10_000
ROW_NUMBER_COLUMN = "load_row"

_timezone_lock = threading.RLock()


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, credentials and the maximum number of concurrent connections per job."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """The database that the settings ``spark.martwright.jdbc.url``, ``.user`` and ``.password`` name."""
        user, password = (
            spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{name}", None)
            for name in ("user", "password")
        )
        return cls(spark.conf.get(f"{JDBC_CONFIG_PREFIX}.url"), user, password)


class KeyConflictError(Exception):
    """Raised when an appended row's primary key already exists with different values."""


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with an optional integer primary key column, ``key``.

    A table without a primary key is read in parallel only if ``split_by`` names an integer partition column.
    """

    spark: SparkSession
    database: Database
    name: str
    key: str | None = "id"
    batch_size: int = DEFAULT_BATCH_SIZE
    split_by: str | None = None

    def create(self, schema: StructType) -> None:
        """Create an empty table, with its primary key if it has one. Fails if the table already exists."""
        columns = [
            StructField(column.name, column.dataType, column.name != self.key)
            for column in schema
        ]
        create_literal_df(self.spark, [], StructType(columns)).write.format(
            "jdbc"
        ).options(**self._options()).save()
        if self.key:
            _execute(
                self.spark,
                self.database,
                f'ALTER TABLE {self.name} ADD PRIMARY KEY ("{self.key}")',
            )

    @contextmanager
    def temporary(self, schema: StructType) -> Iterator["DatabaseTable"]:
        """Create a uniquely named table with this table's settings, and drop it on exit."""
        temp_table = replace(self, name=f"{self.name}_{uuid.uuid4().hex[:16]}")
        temp_table.create(schema)
        try:
            yield temp_table
        finally:
            _execute(self.spark, self.database, f"DROP TABLE {temp_table.name}")

    def append(self, rows: DataFrame) -> None:
        """Insert rows in batches, matching columns by name. Task retries don't create duplicates.

        With a primary key, existing rows are skipped, and an existing key with different values raises
        ``KeyConflictError``. Without one, every row is inserted: batches are written to a temporary table keyed
        by a generated row ID, then copied to the target in a single statement.
        """
        if self.key:
            self._append_missing(rows)
            return
        rows = align_by_name(rows, self._scan(None).schema)
        keyed_df = materialize(
            rows.withColumn(ROW_NUMBER_COLUMN, monotonically_increasing_id())
        )
        columns = ", ".join(f'"{name}"' for name in rows.columns)
        with replace(self, key=ROW_NUMBER_COLUMN).temporary(
            keyed_df.schema
        ) as temp_table:
            temp_table.append(keyed_df)
            insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {temp_table.name}"
            _execute(self.spark, self.database, insert_sql)

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Read the given columns, partitioned into one key range per connection."""
        return self._scan(self._key_range()).select(*columns)

    def _append_missing(self, rows: DataFrame) -> None:
        # Each connection commits its partition in one transaction. If an executor is lost just after committing,
        # the retried task fails with a primary key violation, and the next attempt inserts only the missing rows.
        for attempt in range(1, MAX_APPEND_ATTEMPTS + 1):
            partitioned_df = self._missing(rows).repartitionByRange(
                self.database.connections, self.key
            )
            try:
                partitioned_df.write.format("jdbc").options(**self._options()).mode(
                    "append"
                ).save()
                return
            except (Py4JJavaError, PySparkException):
                if attempt == MAX_APPEND_ATTEMPTS:
                    raise

    def _missing(self, rows: DataFrame) -> DataFrame:
        key_range = self._key_range()
        existing_df = self._scan(key_range)
        rows = align_by_name(rows, existing_df.schema)
        if not key_range:
            return rows
        existing_row = col("_held")
        joined_df = rows.join(
            existing_df.select(self.key, struct("*").alias("_held")), self.key, "left"
        )
        diff_df = materialize(
            joined_df.where(~existing_row.eqNullSafe(struct(*existing_df.columns)))
        )
        if conflict := diff_df.where(existing_row.isNotNull()).first():
            raise KeyConflictError(
                f"{self.name} holds other values under {self.key} {conflict[self.key]}."
            )
        return diff_df.select(existing_df.columns)

    def _key_range(self) -> tuple[int, int] | None:
        if not (column := self.key or self.split_by):
            return None
        bounds_query = f'(SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {self.name}) bounds'
        low, high = (
            self.spark.read.format("jdbc")
            .options(**self._options(dbtable=bounds_query))
            .load()
            .first()
        )
        return None if low is None else (low, high)

    def _scan(self, key_range: tuple[int, int] | None) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self._options())
        if key_range:
            low, high = key_range
            reader = reader.options(
                partitionColumn=self.key or self.split_by,
                lowerBound=low,
                upperBound=high,
            )
        return reader.load()

    def _options(self, **overrides: str) -> dict:
        options = {
            "url": self.database.url,
            "user": self.database.user,
            "password": self.database.password,
            "numPartitions": self.database.connections,
            "dbtable": self.name,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
            "preferTimestampNTZ": True,
            **overrides,
        }
        return {name: value for name, value in options.items() if value is not None}


def open_session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Return a context manager for the configured database, falling back to a temporary embedded Derby database.

    An embedded database is only visible to its own process, so the fallback requires local mode.
    """
    if spark.conf.get(f"{JDBC_CONFIG_PREFIX}.url", None):
        return nullcontext(Database.of_session(spark))
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {JDBC_CONFIG_PREFIX}.url to a database that every executor can reach."
        )
    return _open_embedded_database(spark)


@contextmanager
def _open_embedded_database(spark: SparkSession) -> Iterator[Database]:
    java = spark.sparkContext._jvm.java
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    # Prevent Derby from writing a log file to the working directory.
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    try:
        with _use_fixed_offset_timezone(java.util.TimeZone):
            yield Database(f"{url};create=true", connections=EMBEDDED_CONNECTIONS)
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


@contextmanager
def _use_fixed_offset_timezone(zones) -> Iterator[None]:
    """Temporarily switch the JVM's default time zone to UTC, unless it already has a fixed offset.

    Derby converts timestamps through that zone, which conflates the two occurrences of the hour repeated when
    DST ends. The override holds a lock, so only one database uses it at a time.
    """
    with _timezone_lock:
        original_zone = zones.getDefault()
        if not original_zone.toZoneId().getRules().isFixedOffset():
            zones.setDefault(zones.getTimeZone("UTC"))
            try:
                yield
            finally:
                zones.setDefault(original_zone)
            return
    yield


def _execute(spark: SparkSession, database: Database, statement: str) -> None:
    driver_manager = spark.sparkContext._jvm.java.sql.DriverManager
    connection = driver_manager.getConnection(
        database.url, database.user, database.password
    )
    try:
        connection.createStatement().executeUpdate(statement)
    finally:
        connection.close()
