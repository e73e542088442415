"""Partition a corpus into blocks of a few megabytes and compute corpus-wide counts for each block's keys.

Shuffling one row per word or shingle would write many times the corpus size. Instead, each block pre-aggregates its
keys and sends them to their shards as packed fingerprints. Each shard sums the weights and returns only the counts,
in the order of the keys it received. This limits skew: a shard sees even a hot key at most once per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from martwright.llm.arrays import binary_array, flatten_bytes, find_runs
from martwright.llm.workers import (
    SHUFFLE_CLEANUP_KEY,
    materialize_and_free_shuffle,
    distribute_package,
    text_or_empty,
)
from martwright.runtime import configured, materialize_buckets, parallelism

BLOCK_BYTES = 4 << 20
MIN_BLOCK_BYTES = 128 << 10
BYTES_PER_ROW = 16
BLOCKS_PER_SHARD = 4


@dataclass(frozen=True)
class Blocks:
    """A corpus as rows of ``block``, ``doc_id`` and ``text``. Larger corpora get more blocks, not larger ones."""

    rows: DataFrame
    count: int
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, *extra_columns: Column) -> "Blocks":
        """Hash-partition documents by id to spread duplicate texts across blocks. Rows with a null id are dropped."""
        distribute_package(docs.sparkSession)
        df = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            text_or_empty().alias("text"),
            *extra_columns
        )
        df = df.where(col("doc_id").isNotNull())
        total = (
            df.agg(F.sum(octet_length("text").cast("long") + BYTES_PER_ROW)).first()[0]
            or 0
        )
        count = max(
            math.ceil(total / BLOCK_BYTES),
            min(parallelism(docs.sparkSession), total // MIN_BLOCK_BYTES),
            1,
        )
        return cls(
            df.withColumn("block", pmod(xxhash64("doc_id"), lit(count))), count, total
        )

    @property
    def shards(self) -> int:
        """The number of shards, chosen so that each task processes a few blocks' worth of data."""
        return max(
            math.ceil(self.count / BLOCKS_PER_SHARD),
            min(self.count, parallelism(self.rows.sparkSession)),
        )

    def gathered(self) -> "Blocks":
        """Materialize the rows bucketed by block, so that later passes do not reshuffle the texts."""
        with configured(self.rows.sparkSession, {SHUFFLE_CLEANUP_KEY: "true"}):
            return replace(
                self,
                rows=materialize_buckets(
                    self.rows, "block", self.shards, compression="zstd"
                ),
            )

    def count_keys(
        self,
        key_func: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        key_bytes: int,
    ) -> DataFrame:
        """Sum key weights across all blocks. Use ``read_counts`` to unpack a block's result rows into an array.

        ``key_func`` returns a block's distinct 64-bit hashes in ascending order, and their weights. Within a shard,
        which holds a few million keys, keys with the same low ``key_bytes`` bytes collide and are counted together.
        The ``known`` column sums to the number of keys with a positive total, and ``weight`` to the overall total.
        """
        num_shards = self.shards
        count_bytes = self.total_bytes.bit_length() // 8 + 1

        def emit_partials(block: pa.Table) -> pa.Table:
            keys, weights = key_func(_sort_block(block))
            shard_ids = ((keys >> np.uint64(32)).astype(np.int64) * num_shards) >> 32
            starts, sizes = find_runs(shard_ids)
            columns = {
                "keys": _pack(keys, sizes, key_bytes),
                "weights": _pack(weights, sizes, count_bytes),
            }
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(starts)),
                    "shard": shard_ids[starts],
                    **columns,
                }
            )

        def merge_partials(shard: pa.Table) -> pa.Table:
            keys, sizes = _unpack(shard["keys"], key_bytes)
            key_indices = np.unique(keys, return_inverse=True)[1]
            sums = np.bincount(
                key_indices, _unpack(shard["weights"], count_bytes)[0]
            ).astype(np.int64)
            is_first = (np.arange(len(shard)) == 0).astype(np.int64)
            counts = {
                "counts": _pack(sums[key_indices], sizes, count_bytes),
                "width": np.full(len(is_first), count_bytes),
            }
            totals = {
                "known": is_first * np.count_nonzero(sums),
                "weight": is_first * sums.sum(),
            }
            return pa.table(
                {"block": shard["block"], "shard": shard["shard"], **counts, **totals}
            )

        partials = self.rows.groupBy("block").applyInArrow(
            emit_partials, "block long, shard long, keys binary, weights binary"
        )
        schema = (
            "block long, shard long, counts binary, width long, known long, weight long"
        )
        return materialize_and_free_shuffle(
            partials.repartition(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(merge_partials, schema)
        )

    def combine(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, sorted by ``doc_id`` and ``text``, and its cogrouped rows from ``other``."""

        def apply_to_block(block: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(_sort_block(block), other_rows)

        # Re-aliasing assigns new attribute ids, which avoids ambiguous columns when ``other`` derives from the blocks.
        blocks = self.rows.toDF(*self.rows.columns).groupBy("block")
        return blocks.cogroup(other.groupBy("block")).applyInArrow(
            apply_to_block, schema
        )


def read_counts(packed_counts: pa.Table) -> np.ndarray:
    """Return the corpus-wide count for each of a block's keys, in ascending key order."""
    if not len(packed_counts):
        return np.zeros(0, np.int64)
    return _unpack(
        packed_counts.sort_by("shard")["counts"], packed_counts["width"][0].as_py()
    )[0]


def get_texts(block: pa.Table) -> pa.Array:
    """Return a block's texts as one contiguous array."""
    return block["text"].combine_chunks()


def _sort_block(block: pa.Table) -> pa.Table:
    # Row order after a shuffle is nondeterministic, but every pass over a block must see the same bytes.
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def _pack(values: np.ndarray, sizes: np.ndarray, width: int) -> pa.Array:
    return binary_array(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width], sizes * width
    )


def _unpack(packed: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = flatten_bytes(packed)
    padded = np.zeros((len(data) // width, 8), np.uint8)
    padded[:, :width] = data.reshape(-1, width)
    return padded.view("<i8").reshape(-1), sizes // width
