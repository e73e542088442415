"""Non-recursive suffix array construction by grouping suffixes on their Lyndon prefixes (GSACA; Baier, 2016).

Suffixes are initially grouped by their first byte. Groups are closed in descending order: each member's prefix is
appended to that of its previous smaller suffix, which moves into a new group directly above its old one. Afterwards,
each group contains the suffixes with the same longest Lyndon prefix. Then, in ascending group order, the members of
each group are sorted by the ranks of the smaller suffixes that follow those prefixes.

The groups of one text must be processed sequentially, but texts are independent. The algorithm is therefore vectorized
across texts: each step processes one group per text with a few array operations.
"""

import numpy as np

from martwright.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)


def build_suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each text's suffix positions in lexicographic order, given concatenated texts of lengths ``sizes``."""
    groups = _SuffixGroups(data, sizes)
    groups.close_all()
    order = _order_within_groups(groups.group, groups.right, groups.bounds)
    return np.delete(order, groups.bounds[:-1]) - parent_indices(sizes)


class _SuffixGroups:
    """Groups are suffix array intervals, identified by their start index. Each text ends in an empty sentinel suffix.

    A text's suffixes in open groups form a circular doubly linked list, so when a group closes, ``left`` and ``right``
    point to a member's previous and next smaller suffix. A group's members are written to ``pool`` once; stale entries
    for members that have since moved to another group are skipped when it closes.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        self.bounds = sizes_to_offsets(sizes + 1)
        num_slots = self.bounds[-1]
        first_slots = self.bounds[:-1]
        last_slots = self.bounds[1:] - 1
        self.left = np.arange(num_slots) - 1
        self.right = np.arange(num_slots) + 1
        self.left[first_slots], self.right[last_slots] = last_slots, first_slots
        self.group, self.size, self.listed_from, self.listed = np.zeros(
            (4, num_slots), np.int64
        )
        self.ending_at = np.zeros(num_slots + 1, np.int64)
        self.pool = np.zeros(2 * num_slots, np.int64)
        self.pooled = 0
        symbols = parent_indices(sizes + 1) << 9 | np.insert(
            data.astype(np.int16) + 1, np.cumsum(sizes), 0
        )
        by_symbol = np.sort(symbols << 32 | np.arange(num_slots))
        self._open(by_symbol & 0xFFFFFFFF, *find_runs(by_symbol >> 32))

    def close_all(self) -> None:
        current = self.ending_at[self.bounds[1:]]
        lowest = self.bounds[:-1]
        while (unfinished := current > lowest).any():
            current = current[unfinished]
            lowest = lowest[unfinished]
            self._move_up(*self._close(current))
            current = self.ending_at[current]

    def _close(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unlink the groups' members and return their previous smaller suffixes, with the member count for each."""
        entry_counts = self.listed[groups]
        members = self.pool[concat_ranges(self.listed_from[groups], entry_counts)]
        members = members[self.group[members] == groups.repeat(entry_counts)]
        # Adjacent members in the linked list share the same previous smaller suffix.
        run_starts, run_lengths = find_runs(
            (self.group[self.left[members]] != self.group[members]).cumsum()
        )
        prev_smaller = self.left[members[run_starts]]
        next_smaller = self.right[members[run_starts + run_lengths - 1]]
        self.right[prev_smaller], self.left[next_smaller] = next_smaller, prev_smaller
        return prev_smaller, run_lengths

    def _move_up(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Split suffixes into new groups at the top of their old ones, ordered by ascending prefix repeat count."""
        sort_keys = self.group[suffixes] << 32 | repeats
        order = sort_keys.argsort(kind="stable")
        suffixes = suffixes[order]
        sort_keys = sort_keys[order]
        old_groups = sort_keys >> 32
        old_starts, moved_counts = find_runs(old_groups)
        source_groups = old_groups[old_starts]
        self.size[source_groups] -= moved_counts
        split_points = source_groups + self.size[source_groups]
        self.ending_at[split_points[split_points > source_groups]] = source_groups[
            split_points > source_groups
        ]
        new_starts, sizes = find_runs(sort_keys)
        self._open(
            suffixes, concat_ranges(split_points, moved_counts)[new_starts], sizes
        )

    def _open(self, members: np.ndarray, groups: np.ndarray, sizes: np.ndarray) -> None:
        offsets = self.pooled + sizes_to_offsets(sizes)
        self.pool[self.pooled : offsets[-1]], self.pooled = members, offsets[-1]
        self.listed_from[groups], self.listed[groups] = offsets[:-1], sizes
        self.group[members], self.size[groups], self.ending_at[groups + sizes] = (
            groups.repeat(sizes),
            sizes,
            groups,
        )


def _order_within_groups(
    group: np.ndarray, next_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sort each group's members by prefix repeat count, then by the rank of the suffix that follows the repeats."""
    successors = next_smaller.copy()
    positions = np.arange(len(group))
    repeating = np.flatnonzero((group[successors] == group) & (successors > positions))
    while len(repeating):
        successors[repeating] = successors[successors[repeating]]
        repeating = repeating[group[successors[repeating]] == group[repeating]]
    by_group = np.sort(group << 32 | positions)
    rank = group.copy()
    group_starts, sizes = find_runs(by_group >> 32)
    group_starts = group_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    groups_per_text = np.diff(group_starts.searchsorted(bounds))
    steps = concat_ranges(np.zeros_like(groups_per_text), groups_per_text)
    by_step = steps.argsort(kind="stable")
    for batch in np.split(by_step, find_runs(steps[by_step])[0][1:]):
        slots = concat_ranges(group_starts[batch], sizes[batch])
        members = by_group[slots] & 0xFFFFFFFF
        next_suffixes = successors[members]
        rank[
            members[
                np.lexsort(
                    (
                        rank[next_suffixes],
                        group[members] << 32 | next_suffixes - members,
                    )
                )
            ]
        ] = slots
    positions[rank] = np.arange(len(group))
    return positions
