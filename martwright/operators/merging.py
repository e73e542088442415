"""Incremental merges that rewrite only the affected date partitions or hash buckets of a table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from martwright.functions.dates import date_key, month_key
from martwright.runtime import materialize
from martwright.sources.tables import CommitMetadata, Table

UNDATED_PARTITION = 0
PERIOD_KEYS = {"day": date_key, "month": month_key}
DEFAULT_BUCKETS = 16


@dataclass(frozen=True, eq=False)
class DatePartitionedTable:
    """A table partitioned by the day or month of ``key``.

    ``spark.martwright.period`` sets the granularity on the first write. The default is monthly; use daily
    partitions for tables whose monthly partitions would be too large to rewrite.
    """

    table: Table
    key: Column

    @property
    def grain(self) -> str:
        return self.table.notes().get("period") or self.table.spark.conf.get(
            "spark.martwright.period", "month"
        )

    @property
    def period(self) -> Column:
        return coalesce(PERIOD_KEYS[self.grain](self.key), lit(UNDATED_PARTITION))

    def periods_in(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partition values of ``rows``. The date range bounds the size of the result."""
        return {
            partition for (partition,) in rows.select(self.period).distinct().collect()
        }

    def rewrite(
        self, rows: DataFrame, partitions: set[int], notes: CommitMetadata = None
    ) -> None:
        """Drop ``partitions`` and add ``rows`` in a single commit."""

        def build_metadata(written_rows: DataFrame) -> dict:
            return {"period": self.grain, **notes(written_rows)}

        metadata = (
            build_metadata
            if callable(notes)
            else {"period": self.grain, **(notes or {})}
        )
        self.table.replace_periods(rows, self.period, partitions, metadata)

    def append(self, rows: DataFrame, notes: CommitMetadata = None) -> None:
        """Append rows to their partitions."""
        self.rewrite(rows, set(), notes)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        get_affected_partitions: Callable[[DataFrame], set[int]] | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        """Merge ``changes`` into the table. They must already be deduplicated or aggregated within the batch.

        ``merge_fn`` receives the union of the changes and the existing rows of the affected partitions, and returns
        the rows to write. If a change can match existing rows outside its own partition, pass
        ``get_affected_partitions``, which takes the changes and returns those partitions.
        """
        if not self.table.has_files():
            self.append(changes, notes)
            return
        changes = materialize(changes)
        partitions = self.periods_in(changes)
        if get_affected_partitions:
            partitions |= get_affected_partitions(changes)
        self.rewrite(
            merge_fn(self.table.read(partitions).unionByName(changes)),
            partitions,
            notes,
        )


class BucketedTable(DatePartitionedTable):
    """A table partitioned by a hash of ``key``, so ``period`` is a bucket number.

    ``spark.martwright.buckets`` sets the number of buckets on the first write.
    """

    @property
    def grain(self) -> str:
        configured_buckets = self.table.spark.conf.get(
            "spark.martwright.buckets", str(DEFAULT_BUCKETS)
        )
        return self.table.notes().get("period") or configured_buckets

    @property
    def period(self) -> Column:
        return pmod(xxhash64(self.key), lit(int(self.grain)))
