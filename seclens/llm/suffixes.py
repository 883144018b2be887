"""Suffix arrays by linear grouping.

A suffix's Lyndon prefix reaches up to the next suffix that is smaller. Suffixes are first put into groups of
equal Lyndon prefixes, in order. Groups are processed from the highest down: each member points to the last earlier
suffix of a lower group, and what is pointed to moves into a new group just above its old one, since its
prefix grows by the prefix of the processed group. From the finished groups a single pass emits the order: each
suffix, once it has its place, fixes those of the suffixes whose Lyndon prefixes end where it begins. No
suffix is ever renamed or sorted again, so the work grows with the length of the text.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(codes: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Group of each suffix, the last earlier suffix in a lower group (-1: none), and the groups from low to high.

    The last code must be smaller than all others.
    """
    order = np.argsort(codes, kind="stable")
    begins = np.flatnonzero(np.r_[True, codes[order][1:] != codes[order][:-1]])
    members = [part.tolist() for part in np.split(order, begins[1:])]
    group = np.empty(len(codes), np.int64)
    group[order] = np.repeat(np.arange(len(members)), np.diff(np.r_[begins, len(codes)]))
    group = group.tolist()
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    below.append(len(members) - 1)  # the last entry stands for the end above all groups
    above.append(-1)
    members.append([])
    sizes = list(map(len, members))
    smaller = [-2] * len(codes)  # -2: not processed yet

    current = below[-1]
    top = len(members) - 1
    while current > 0:
        pointed: dict[int, int] = {}
        for i in members[current]:
            if group[i] == current:
                j = i - 1
                while smaller[j] != -2:
                    j = smaller[j]
                smaller[i] = j
                # A suffix that is alone in its group has its final rank already.
                if j >= 0 and sizes[group[j]] > 1:
                    pointed[j] = pointed.get(j, 0) + 1
        times = set(pointed.values())
        for most in sorted(times, reverse=True) if len(times) > 1 else times:
            grown: dict[int, int] = {}
            for j, n in pointed.items():
                if n == most:
                    old = group[j]
                    new = grown.get(old)
                    if new is None:
                        new = grown[old] = len(members)
                        members.append([])
                        sizes.append(0)
                        higher = above[old]
                        below.append(old)
                        above.append(higher)
                        below[higher] = above[old] = new
                    members[new].append(j)
                    group[j] = new
                    sizes[old] -= 1
                    sizes[new] += 1
        current = below[current]
    ordered, current = [], 0
    while current != top:
        ordered.append(current)
        current = above[current]
    return group, smaller, ordered


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``text`` (bytes) begin, in lexicographic order; a suffix comes before those it begins."""
    codes = np.r_[text.astype(np.int16) + 1, np.int16(0)]
    group, smaller, ordered = lyndon_groups(codes)
    sizes = np.bincount(group, minlength=max(ordered) + 1)
    free = np.zeros(len(sizes), np.int64)
    free[ordered] = np.cumsum(sizes[ordered]) - sizes[ordered]
    free = free.tolist()
    found = [-1] * len(codes)
    found[0] = len(text)
    smaller[-1] = -1
    waiting = [True] * len(codes)
    waiting[-1] = False  # also ends the way back before the first suffix
    for at in range(len(codes)):
        j = found[at] - 1
        while waiting[j]:
            waiting[j] = False
            own = group[j]
            found[free[own]] = j
            free[own] += 1
            j = smaller[j]
    return np.array(found[1:], np.int64)
