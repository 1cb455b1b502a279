"""Non-recursive, linear-time suffix array construction that groups suffixes by Lyndon prefix.

The algorithm follows Baier, "Linear-time suffix sorting: a new approach for suffix array
construction" (2016). A group is a contiguous suffix array range, identified by its first slot.
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``symbols`` in lexicographic order."""
    by_symbol = np.argsort(symbols, kind="stable")
    first_slots = np.searchsorted(symbols[by_symbol], symbols)
    # Reserve slot 0 for the empty suffix, which sorts before every other group.
    order = [len(symbols), *by_symbol.tolist()]
    groups = [*(first_slots + 1).tolist(), 0]
    prev_smaller = _refine_groups(order, groups)
    return np.array(_emit_groups(groups, prev_smaller)[1:], np.int64)


def prefix_classes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position, shared by positions whose next ``length`` symbols match."""
    suffixes = suffix_array(symbols)
    lower, upper = suffixes[:-1], suffixes[1:]
    matching = np.flatnonzero(np.maximum(lower, upper) + length <= len(symbols))
    for depth in range(length):
        matching = matching[
            symbols[lower[matching] + depth] == symbols[upper[matching] + depth]
        ]
    is_class_start = np.ones(len(symbols), np.int64)
    is_class_start[matching + 1] = 0
    classes = np.empty(len(symbols), np.int64)
    classes[suffixes] = np.cumsum(is_class_start)
    return classes


def _refine_groups(order: list[int], groups: list[int]) -> list[int]:
    """Split groups of equal first symbol, in place, into groups of equal longest Lyndon prefix.

    Returns each position's previous-smaller pointer: the nearest position to its left in a lower
    group, or -1. Groups are processed in descending order. A group's shared prefix extends the
    prefixes of its parents (the positions its members point to), moving them to higher subgroups.
    """
    slots = np.argsort(order).tolist()
    sizes = np.bincount(groups, minlength=len(order)).tolist()
    prev_smaller = [-1] * len(order)

    def promote(parents: list[int]) -> None:
        for parent in parents:
            sizes[groups[parent]] -= 1
            new_slot = groups[parent] + sizes[groups[parent]]
            old_slot = slots[parent]
            displaced = order[new_slot]
            order[old_slot], slots[displaced] = displaced, old_slot
            order[new_slot], slots[parent] = parent, new_slot
        for parent in parents:
            groups[parent] += sizes[groups[parent]]
        for parent in parents:
            sizes[groups[parent]] += 1

    end = len(order)
    while end > 1:
        start = groups[order[end - 1]]
        child_counts = {}
        for position in sorted(order[start:end]):
            parent = position - 1
            while parent >= 0 and groups[parent] >= start:
                parent = prev_smaller[parent]
            prev_smaller[position] = parent
            if parent >= 0:
                child_counts[parent] = child_counts.get(parent, 0) + 1
        # More children in this group mean a longer prefix, so promote each parent once per child.
        pending, level = list(child_counts), 1
        while pending:
            promote(pending)
            pending = [parent for parent in pending if child_counts[parent] > level]
            level += 1
        end = start
    return prev_smaller


def _emit_groups(groups: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort the members of each group by the suffix that follows their common prefix."""
    suffixes = [len(groups) - 1] * len(groups)
    next_slot = list(range(len(groups)))
    placed = bytearray(len(groups))
    for suffix in suffixes:
        position = suffix - 1
        while position >= 0 and not placed[position]:
            suffixes[next_slot[groups[position]]] = position
            next_slot[groups[position]] += 1
            placed[position] = True
            position = prev_smaller[position]
    return suffixes
