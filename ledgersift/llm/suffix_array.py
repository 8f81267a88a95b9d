"""Build suffix arrays non-recursively by Lyndon grouping (Baier, "Linear-time Suffix Sorting", 2016).

Phase one sorts suffixes into groups with the same longest Lyndon prefix. It groups them by first
byte, then processes the groups in descending order. A group's prefix is complete by the time it is
processed, and is appended to the prefix of each member's previous smaller suffix, which moves into
a new, higher group. Phase two scans the array in ascending order. Each suffix in its final position
induces the positions of all suffixes whose Lyndon prefix ends just before it: each takes the next
free slot in its group.

Both phases are sequential within a text, so they are vectorized across many short texts (*lanes*).
"""

import numpy as np

from ledgersift.llm.arrays import mark_run_starts, concat_ranges, find_runs


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated per-lane suffix arrays as positions in ``data``. Suffixes end at lane boundaries."""
    num_lanes = len(offsets) - 1
    # Insert a sentinel smaller than any byte after each lane and before the first.
    symbols = np.insert(data.astype(np.int64) + 1, offsets, 0)
    bounds = offsets + np.arange(1, num_lanes + 2)
    lane_ids = np.repeat(np.arange(num_lanes + 1), np.diff(bounds, prepend=0))
    is_byte = symbols > 0
    group, previous_smaller = _group_by_lyndon_prefix(
        lane_ids * 257 + symbols, is_byte, bounds
    )
    order = _order_within_groups(group, previous_smaller, is_byte, bounds)
    order = order[is_byte[order]]
    return order - lane_ids[order]


def _group_by_lyndon_prefix(
    first_symbol: np.ndarray, is_byte: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each suffix, the first array slot of its group and its previous smaller suffix."""
    positions = np.arange(len(first_symbol))
    order = np.argsort(first_symbol, kind="stable")
    slot, group, size = (np.zeros_like(positions) for _ in range(3))
    run_starts, run_lengths = find_runs(mark_run_starts(first_symbol[order]))
    slot[order], group[order], size[run_starts] = (
        positions,
        np.repeat(run_starts, run_lengths),
        run_lengths,
    )
    # Unprocessed suffixes form a linked list, so a suffix's predecessor is its previous smaller suffix.
    prev_suffix = positions - 1
    next_suffix = positions + 1

    low, high = bounds[:-1], bounds[1:] - 1
    while (is_active := high > low).any():
        low, high = low[is_active], high[is_active]
        group_starts = group[order[high]]
        members = np.sort(order[concat_ranges(group_starts, high - group_starts + 1)])
        high = group_starts - 1

        # Consecutive members repeat the prefix and share the same previous smaller suffix.
        heads, repeats = find_runs(
            prev_suffix[members] != np.concatenate([[-1], members[:-1]])
        )
        parents = prev_suffix[members[heads]]
        successors = next_suffix[members[heads + repeats - 1]]
        prev_suffix[members] = np.repeat(parents, repeats)
        next_suffix[parents], prev_suffix[successors] = successors, parents

        non_sentinel = is_byte[parents]
        _split_groups(
            parents[non_sentinel], repeats[non_sentinel], order, slot, group, size
        )
    return group, prev_suffix


def _split_groups(
    suffixes: np.ndarray,
    repeats: np.ndarray,
    order: np.ndarray,
    slot: np.ndarray,
    group: np.ndarray,
    size: np.ndarray,
) -> None:
    """Move suffixes in place into new groups at the end of their current ones, ordered by ascending repeat count."""
    sort_keys = group[suffixes] * len(order) + repeats
    sort_indices = np.argsort(sort_keys, kind="stable")
    suffixes = suffixes[sort_indices]
    old_group = group[suffixes]
    run_starts, run_lengths = find_runs(mark_run_starts(old_group))
    source_groups = old_group[run_starts]
    size[source_groups] -= run_lengths
    new_slots = concat_ranges(source_groups + size[source_groups], run_lengths)

    run_starts, run_lengths = find_runs(mark_run_starts(sort_keys[sort_indices]))
    group[suffixes], size[new_slots[run_starts]] = (
        np.repeat(new_slots[run_starts], run_lengths),
        run_lengths,
    )

    displaced = order[new_slots]
    old_slots = slot[suffixes]
    displaced = displaced[group[displaced] == old_group]
    free_slots = old_slots[old_slots < old_group + size[old_group]]
    order[free_slots], slot[displaced] = displaced, free_slots
    order[new_slots], slot[suffixes] = suffixes, new_slots


def _order_within_groups(
    group: np.ndarray,
    previous_smaller: np.ndarray,
    is_byte: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Return the concatenated suffix arrays of all lanes, each starting with its sentinel."""
    order = np.zeros_like(group)
    next_slot = np.arange(len(group))
    unplaced = is_byte.copy()
    cursor, end = bounds[:-1], bounds[1:]
    order[cursor] = end - 1
    while len(cursor):
        suffixes = order[cursor] - 1
        while len(suffixes := suffixes[unplaced[suffixes]]):
            suffix_groups = group[suffixes]
            order[next_slot[suffix_groups]] = suffixes
            next_slot[suffix_groups] += 1
            unplaced[suffixes] = False
            suffixes = previous_smaller[suffixes]
        is_active = cursor + 1 < end
        cursor = cursor[is_active] + 1
        end = end[is_active]
    return order
