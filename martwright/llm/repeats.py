"""Exact substring deduplication with suffix arrays (Lee et al., 2022), keeping the first occurrence.

A window is ``min_bytes`` consecutive bytes. Anchors are short, content-defined substrings (minimizers),
so identical windows have identical anchors:

1. Count anchors across the corpus. A window with an anchor that occurs only once can't be a duplicate.
2. Shard the remaining windows by their smallest anchor, merging consecutive windows into segments. To limit skew
   from heavily duplicated text, identical segments are deduplicated within each block and within large anchor groups,
   and the windows of a hot anchor are sharded individually by their own hash.
3. Sort the suffixes of each anchor's segments so that identical windows are adjacent, and keep the earliest.
4. Map the later occurrences back to their documents and remove them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from martwright.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from martwright.llm.blocks import Blocks, read_counts
from martwright.llm.suffix_array import build_suffix_arrays
from martwright.llm.words import HASH_MULTIPLIER, extend_hashes
from martwright.llm.workers import materialize_and_free_shuffle

MIN_WINDOW_BYTES = 20
HOT_ANCHOR = 10_000
SEGMENTS_PER_BATCH = 100_000
SEGMENT_COUNT_THRESHOLD = 32
SORT_BATCH_BYTES = 1 << 20
POSITION_MASK = np.uint64(0xFFFFFFFF)
SEGMENTS_SCHEMA = "shard long, anchor long, block long, doc_id long, start long, windows long, content binary"
REPEATS_SCHEMA = "block long, start long, windows long"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, maximal ``removed`` byte ranges and remaining bytes (``kept``).

    A byte of the UTF-8 text is removed if it lies in a window that also starts earlier, either in a document with a
    smaller id or in the same document. Windows may overlap, never span documents, and are matched against the original
    input. Removal can split a multi-byte character. Null text is treated as empty. Rows with a null id are dropped;
    rows that share an id are separate documents, ordered by text. Other columns are ignored.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"Repeats must be at least {MIN_WINDOW_BYTES} bytes long.")
    minimizer_params = _MinimizerParams(min_bytes)
    blocks = Blocks.of(docs)
    # Collisions between short fingerprints can only overcount, which sends a few more windows to the exact comparison.
    anchor_counts = blocks.count_keys(
        partial(_count_anchors, minimizer_params), key_bytes=4
    )
    segments = blocks.combine(
        anchor_counts,
        partial(_build_candidate_segments, minimizer_params, blocks.count, HOT_ANCHOR),
        SEGMENTS_SCHEMA,
    )
    by_shard = segments.groupBy("shard")
    repeats = by_shard.applyInArrow(
        lambda shard: _find_shard_repeats(min_bytes, shard), REPEATS_SCHEMA
    )
    return blocks.combine(
        materialize_and_free_shuffle(repeats),
        partial(_remove_block_repeats, min_bytes),
        RESULT_SCHEMA,
    )


def find_repeated_windows(
    data: np.ndarray, sizes: np.ndarray, group_sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted offsets of windows that duplicate an earlier one, in concatenated segments of ``sizes``.

    ``group_sizes`` gives the number of consecutive segments in each comparison group.
    """
    suffix_array = build_suffix_arrays(
        data, np.add.reduceat(sizes, sizes_to_offsets(group_sizes)[:-1])
    )
    starts = suffix_array[_window_start_mask(sizes, length)[suffix_array]]
    if not len(starts):
        return starts
    windows = np.ndarray(
        len(data) - length + 1, f"V{length}", np.ascontiguousarray(data), strides=1
    )[starts]
    run_starts, run_lengths = find_runs(windows.view(f"S{length}"))
    return np.sort(
        starts[
            starts != np.repeat(np.minimum.reduceat(starts, run_starts), run_lengths)
        ]
    )


@dataclass(frozen=True)
class _MinimizerParams:
    """Minimizer parameters. An anchor is the n-gram with the smallest hash among ``spacing`` consecutive n-grams."""

    window: int

    @property
    def gram(self) -> int:
        return self.window * 2 // 5

    @property
    def spacing(self) -> int:
        return self.window // 5

    @property
    def choices(self) -> int:
        """The number of anchor selections within one window."""
        return self.window - self.gram - self.spacing + 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _window_start_mask(sizes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the byte offsets where a window can start without crossing a text boundary."""
    window_counts = np.maximum(sizes - length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([window_counts, sizes - window_counts]).ravel(),
    )


def _choose_anchors(
    shape: _MinimizerParams, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded bytes, n-gram hashes and each position's anchor (hash in the high bits, offset in the low)."""
    data = np.pad(flatten_bytes(block["text"])[0], (0, 2 * shape.window))
    num_grams = len(data) - shape.gram + 1
    uint64_words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(num_grams, np.uint64)
    for offset in [*range(0, shape.gram - 8, 8), shape.gram - 8]:
        hashes += uint64_words[offset : offset + num_grams]
        hashes *= HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    packed_keys = np.bitwise_and(hashes, ~POSITION_MASK, out=uint64_words[:num_grams])
    packed_keys |= np.arange(num_grams, dtype=np.uint64)
    return data, hashes, _sliding_minimum(packed_keys, shape.spacing)


def _keys(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    # Anchors are selected for their small hashes, so rehash them to avoid skew towards the first shards.
    return hashes[anchors & POSITION_MASK] * HASH_MULTIPLIER


def _count_anchors(
    shape: _MinimizerParams, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    _, hashes, minimizers = _choose_anchors(shape, block)
    return np.unique(
        _keys(hashes, minimizers[find_runs(minimizers)[0]]), return_counts=True
    )


def _build_candidate_segments(
    shape: _MinimizerParams, shards: int, hot: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Return the block's candidate duplicate segments. Known duplicates within the block have null ``content``."""
    data, hashes, minimizers = _choose_anchors(shape, block)
    sizes = flatten_bytes(block["text"])[1]
    anchor_counts = read_counts(answers)
    run_starts, run_lengths = find_runs(minimizers)
    keys, key_indices = np.unique(
        _keys(hashes, minimizers[run_starts]), return_inverse=True
    )
    all_anchors_repeat = _sliding_minimum(
        np.repeat(anchor_counts[key_indices] > 1, run_lengths), shape.choices
    )
    candidates = np.flatnonzero(
        all_anchors_repeat[: sizes.sum()] & _window_start_mask(sizes, shape.window)
    )
    min_anchors = _sliding_minimum(minimizers, shape.choices)[candidates]
    run_starts, window_counts = find_runs(
        min_anchors, candidates - np.arange(len(candidates))
    )
    starts = candidates[run_starts]
    anchors = _keys(hashes, min_anchors[run_starts])

    is_first = _first_occurrence_mask(data, starts, window_counts + shape.window - 1)
    is_hot = anchor_counts[np.searchsorted(keys, anchors)] > hot
    hot_starts = concat_ranges(
        starts[is_first & is_hot], window_counts[is_first & is_hot]
    )
    is_first_hot_window = _first_occurrence_mask(
        data, hot_starts, np.full(len(hot_starts), shape.window)
    )
    duplicate_runs = _consecutive_runs(
        np.sort(
            np.append(
                concat_ranges(starts[~is_first], window_counts[~is_first]),
                hot_starts[~is_first_hot_window],
            )
        )
    )
    hot_starts = hot_starts[is_first_hot_window]
    is_unsplit = is_first & ~is_hot
    window_hashes = hashes[hot_starts + shape.window - shape.gram]
    for offset in range(0, shape.window - shape.gram, shape.gram):
        window_hashes = extend_hashes(window_hashes, hashes[hot_starts + offset])

    starts = np.concatenate([starts[is_unsplit], hot_starts, duplicate_runs[0]])
    window_counts = np.concatenate(
        [window_counts[is_unsplit], np.ones_like(hot_starts), duplicate_runs[1]]
    )
    anchors = np.concatenate([anchors[is_unsplit], window_hashes]).view(np.int64)
    contents = _iter_segment_contents(
        data, starts[: len(anchors)], window_counts[: len(anchors)] + shape.window - 1
    )
    anchors = np.append(
        anchors, np.full(len(duplicate_runs[0]), block["block"][0].as_py())
    )
    return pa.table(
        {
            "shard": anchors % shards,
            "anchor": anchors,
            "block": pa.repeat(block["block"][0], len(starts)),
            "doc_id": block["doc_id"].take(
                np.searchsorted(np.cumsum(sizes), starts, "right")
            ),
            "start": starts,
            "windows": window_counts,
            "content": pa.concat_arrays(
                [*contents, pa.nulls(len(duplicate_runs[0]), pa.binary())]
            ),
        }
    )


def _iter_segment_contents(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[pa.Array]:
    """Yield the segments' bytes in batches of at most ``SEGMENTS_PER_BATCH`` segments."""
    for batch_start in range(0, len(starts), SEGMENTS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + SEGMENTS_PER_BATCH)
        rows = sliding_window_view(data, sizes[batch_slice].max())[starts[batch_slice]]
        yield binary_array(
            rows[np.arange(rows.shape[1]) < sizes[batch_slice, None]],
            sizes[batch_slice],
        )


def _is_first_occurrence(contents: pa.Array) -> np.ndarray:
    dictionary_indices = pc.dictionary_encode(contents).indices.to_numpy()
    return np.diff(np.maximum.accumulate(dictionary_indices), prepend=-1) > 0


def _first_occurrence_mask(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [
            np.zeros(0, bool),
            *map(_is_first_occurrence, _iter_segment_contents(data, starts, sizes)),
        ]
    )


def _consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive values in the sorted ``positions``."""
    run_starts, run_lengths = find_runs(positions - np.arange(len(positions)))
    return positions[run_starts], run_lengths


def _anchor_group_sizes(segments: pa.Table) -> np.ndarray:
    """Return the size of each segment's anchor group. ``segments`` must be sorted by anchor."""
    sizes = find_runs(segments["anchor"].to_numpy())[1]
    return np.repeat(sizes, sizes)


def _find_shard_repeats(length: int, shard: pa.Table) -> pa.Table:
    """Return the ``block``, ``start`` offset and number of ``windows`` for each run of duplicates in the shard."""
    segments = shard.drop_null().sort_by(
        [(name, "ascending") for name in ("anchor", "doc_id", "start")]
    )
    needs_comparison = _is_first_occurrence(segments["content"].combine_chunks()) | (
        _anchor_group_sizes(segments) <= SEGMENT_COUNT_THRESHOLD
    )
    repeats = [
        shard.filter(shard["content"].is_null()),
        segments.filter(~needs_comparison),
    ]
    segments = segments.filter(needs_comparison)
    # Windows in one segment contain the anchor at different offsets, so they can only match windows of other segments.
    # Batch anchors with equal segment counts together, because the longest text sets a batch's number of sort steps.
    group_sizes = _anchor_group_sizes(segments)
    segments = segments.take(
        np.argsort(group_sizes, kind="stable")[np.count_nonzero(group_sizes == 1) :]
    )
    group_starts, group_sizes = find_runs(segments["anchor"].to_numpy())
    batch_ids = np.repeat(
        sizes_to_offsets(flatten_bytes(segments["content"])[1])[group_starts]
        // SORT_BATCH_BYTES,
        group_sizes,
    )
    for batch_start, batch_size in zip(*find_runs(batch_ids)):
        batch = segments.slice(batch_start, batch_size)
        data, sizes = flatten_bytes(batch["content"])
        starts, window_counts = _consecutive_runs(
            find_repeated_windows(
                data, sizes, find_runs(batch["anchor"].to_numpy())[1], length
            )
        )
        segment_indices = parent_indices(sizes)[starts]
        starts += (
            batch["start"].to_numpy()[segment_indices]
            - sizes_to_offsets(sizes)[segment_indices]
        )
        repeats.append(
            pa.table(
                {
                    "block": batch["block"].take(segment_indices),
                    "start": starts,
                    "windows": window_counts,
                }
            )
        )
    return pa.concat_tables(
        part.select(["block", "start", "windows"]) for part in repeats
    )


def _remove_block_repeats(length: int, block: pa.Table, repeats: pa.Table) -> pa.Table:
    data, sizes = flatten_bytes(block["text"])
    doc_offsets = sizes_to_offsets(sizes)
    repeats = repeats.sort_by("start")
    starts = repeats["start"].to_numpy()
    ends = starts + repeats["windows"].to_numpy() + length - 1
    doc_indices = np.searchsorted(doc_offsets[1:], starts, "right")
    run_starts, run_lengths = find_runs(
        doc_indices, np.cumsum(starts > np.roll(ends, 1))
    )
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    doc_indices = doc_indices[run_starts]
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_indices], ends - doc_offsets[doc_indices]],
        ["start", "end"],
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": sizes,
            "removed": list_array(
                spans, np.bincount(doc_indices, minlength=len(sizes))
            ),
            "kept": binary_array(
                data[keep_mask],
                sizes - np.bincount(doc_indices, ends - starts, len(sizes)).astype(int),
            ),
        }
    )
