"""Suffix array by linear grouping.

Suffixes are grouped by their Lyndon prefix, the longest prefix smaller than all of its own suffixes.
Groups are processed in descending order. A processed suffix points to the nearest earlier one of a
smaller group, whose Lyndon prefix it extends; suffixes extended alike form a new group above their old
one. A second pass over the result fills each group in order along the same pointers. Nothing is renamed
and sorted again, so the time is linear.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of a list of numbers from 0 on, in lexicographic order."""
    n, top = len(text), max(text, default=-1)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, symbol in enumerate(text):
        members[symbol].append(i)
    size = list(map(len, members))
    below, above = list(range(-1, top)), [*range(1, top + 1), -1]
    group, smaller, done, order = list(text), [-1] * n, bytearray(n), []
    current = top
    while current >= 0:
        order.append(current)
        times: dict[int, int] = {}  # how often each suffix is extended by this group
        for i in members[current]:
            if group[i] == current:
                j = i - 1
                while j >= 0 and done[j]:
                    j = smaller[j]
                smaller[i] = j
                done[i] = 1
                if j >= 0:
                    times[j] = times.get(j, 0) + 1
        for most in sorted(set(times.values()), reverse=True):
            split: dict[int, list[int]] = {}
            for j, often in times.items():
                if often == most:
                    split.setdefault(group[j], []).append(j)
            for old, moved in split.items():
                if len(moved) == size[old]:
                    continue  # the whole group is extended alike
                new = len(members)
                members.append(moved)
                size.append(len(moved))
                size[old] -= len(moved)
                for j in moved:
                    group[j] = new
                below.append(old)
                above.append(above[old])
                if above[old] >= 0:
                    below[above[old]] = new
                above[old] = new
        current = below[current]
    return _filled(order, size, group, smaller)


def _filled(order: list[int], size: list[int], group: list[int], smaller: list[int]) -> list[int]:
    """Order within groups: what a placed suffix follows comes next in its own group."""
    n = len(group)
    free, at = [0] * len(size), 0
    for g in reversed(order):
        free[g] = at
        at += size[g]
    result, placed = [n] * n, bytearray(n)
    for k in range(-1, n):
        j = (result[k] if k >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            result[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = smaller[j]
    return result
