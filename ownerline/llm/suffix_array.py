"""Suffix array construction by Lyndon grouping, and repeated substring detection, within a single task.

The algorithm follows Baier, "Linear-time Suffix Sorting" (CPM 2016). The *Lyndon prefix* of a suffix extends up to
the next smaller suffix. Phase one puts suffixes with equal Lyndon prefixes into ordered groups, and phase two sorts
the suffixes within each group. Neither phase uses recursion or alphabet renaming.
"""

from collections import defaultdict

import numpy as np


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID (the group's start index in the suffix array) and previous smaller suffix.

    Suffixes are first grouped by leading symbol, and groups are processed in descending order. A group is final once
    reached, and extends the Lyndon prefixes of its members' previous smaller suffixes. Those move to new groups just
    above their old ones, ranked higher the more members point to them. The last symbol must be a unique minimum
    (sentinel), so that index -1 also means "no smaller suffix".
    """
    order = np.argsort(symbols, kind="stable")
    sorted_symbols = symbols[order]
    group = np.searchsorted(sorted_symbols, symbols).tolist()
    group_end = np.searchsorted(sorted_symbols, sorted_symbols, "right").tolist()
    members = [None] * len(group)
    prev_smaller = [-1] * len(group)
    order = order.tolist()
    for group_start in set(group):
        members[group_start] = order[group_start : group_end[group_start]]

    for current in range(len(group) - 1, 0, -1):
        if members[current] is None:
            continue
        pointer_counts = {}
        for suffix in members[current]:
            if group[suffix] == current:
                smaller = suffix - 1
                while group[smaller] >= current:
                    smaller = prev_smaller[smaller]
                prev_smaller[suffix] = smaller
                pointer_counts[smaller] = pointer_counts.get(smaller, 0) + 1
        moves_by_count = defaultdict(dict)
        for smaller, count in pointer_counts.items():
            moves_by_count[count].setdefault(group[smaller], []).append(smaller)
        for count in sorted(moves_by_count, reverse=True):
            for old_group, moved in moves_by_count[count].items():
                old_end = group_end[old_group]
                group_end[old_group] = new_group = old_end - len(moved)
                group_end[new_group], members[new_group] = old_end, moved
                for smaller in moved:
                    group[smaller] = new_group
    return group, prev_smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a sequence of non-negative integers, in lexicographic suffix order."""
    group, prev_smaller = _lyndon_groups(np.append(symbols.astype(np.int64), -1))
    order = [len(symbols)] * len(group)
    next_slot = list(range(len(group)))
    # Ties between equal Lyndon prefixes are broken by the suffixes that follow, which are smaller and already sorted.
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while group_id := group[suffix]:
            order[next_slot[group_id]] = suffix
            next_slot[group_id] += 1
            group[suffix], suffix = 0, prev_smaller[suffix]
    return np.array(order[1:], np.int64)


def _common_prefix_lengths(
    blocks: np.ndarray, symbols: np.ndarray, order: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) array for ``order`` in bytes, comparing until ``limit`` is reached."""
    lcp = np.zeros(len(order), np.int64)
    ranks = np.arange(1, len(order))
    width = blocks.shape[1]
    for step in range(-(-limit // width)):
        ranks = ranks[np.maximum(order[ranks - 1], order[ranks]) + step < len(order)]
        previous = order[ranks - 1] + step
        current = order[ranks] + step
        is_equal = symbols[previous] == symbols[current]
        lcp[ranks[~is_equal]] += (
            blocks[previous[~is_equal]] != blocks[current[~is_equal]]
        ).argmax(axis=1)
        ranks = ranks[is_equal]
        lcp[ranks] += width
    return lcp


def flag_repeated_starts(
    data: np.ndarray, is_start: np.ndarray, length: int, width: int
) -> np.ndarray:
    """Flag the start positions whose next ``length`` bytes repeat at another start a multiple of ``width`` away.

    Each block of ``width`` bytes is one symbol, so the sparse suffix array holds every ``width``-th suffix. A stable
    sort on the preceding byte orders the suffixes that start one byte earlier, and this repeats across the block.
    Equal substrings are adjacent in each ordering. ``data`` may hold wider unsigned integers instead of bytes.
    """
    symbols = np.unique(data.view(f"S{width * data.itemsize}"), return_inverse=True)[1]
    order = suffix_array(symbols)
    lcp = _common_prefix_lengths(data.reshape(-1, width), symbols, order, length)
    has_long_lcp = lcp > length - width
    is_candidate = has_long_lcp | np.append(has_long_lcp[1:], False)
    positions = order[is_candidate] * width
    lcp = lcp[is_candidate]

    is_repeated = np.zeros(len(data), bool)
    ranks = np.arange(len(positions))
    head_ids = np.zeros(len(positions), np.int64)
    for shift in range(width):
        tail_ids = np.cumsum(lcp < length - shift)[ranks]
        starts = positions[ranks] - shift
        valid_indices = np.flatnonzero((starts >= 0) & is_start[starts])
        is_equal = (np.diff(head_ids[valid_indices]) == 0) & (
            np.diff(tail_ids[valid_indices]) == 0
        )
        is_repeated[starts[valid_indices[:-1][is_equal]]] = is_repeated[
            starts[valid_indices[1:][is_equal]]
        ] = True

        prev_bytes = data[starts - 1]
        sort_indices = np.argsort(prev_bytes, kind="stable")
        ranks = ranks[sort_indices]
        head_ids = head_ids[sort_indices]
        prev_bytes = prev_bytes[sort_indices]
        head_ids[1:] = np.cumsum(
            (head_ids[1:] != head_ids[:-1]) | (prev_bytes[1:] != prev_bytes[:-1])
        )
        head_ids[:1] = 0
    return is_repeated
