"""Suffix arrays of many texts at once, by linear grouping.

Suffixes start out grouped by their first symbol. Groups are processed in descending order; by then
the suffixes of a group share their longest prefix that is a Lyndon word. Each one points to the
nearest suffix on its left in a smaller group, and those that are pointed to move to a new group just
above their old one, higher the more often they are pointed to. Afterwards, walking up the ranks, each
suffix hands places to those left of it, along the same pointers, at the head of their groups. No
suffix is ever renamed or compared with another as a whole.

All texts go through these steps side by side, one group or rank of each at a time, as they have no
groups in common.
"""

from __future__ import annotations

import numpy as np


def _ranges(starts, sizes):
    """The numbers of all ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _runs(*columns):
    """Where a run of equal values starts, and the runs' sizes."""
    new = np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))
    starts = np.nonzero(new)[0]
    return starts, np.diff(np.append(starts, len(new)))


class _Groups:
    """The grouped suffixes of all texts; position 0 stands for the end of a text before the first one."""

    def __init__(self, symbols, lengths):
        owner = np.repeat(np.arange(len(lengths)), lengths)
        self.order = np.append(0, np.lexsort([symbols, owner]) + 1)
        self.text = np.append(0, symbols)
        count = len(self.text)
        self.place = np.empty(count, np.int64)
        self.place[self.order] = np.arange(count)
        starts, sizes = _runs(self.text[self.order], np.append(-1, owner)[self.order])
        self.group = np.empty(count, np.int64)  # a group is known by its first place
        self.group[self.order] = np.repeat(starts, sizes)
        self.stop = np.zeros(count, np.int64)  # and ends before this one
        self.stop[starts] = starts + sizes
        self.previous = np.zeros(count, np.int64)
        self._moving = np.zeros(count, bool)

    def process(self, members) -> None:
        """Point the highest unprocessed groups' members to the left, and move what they point to."""
        group, previous = self.group, self.previous
        previous[members] = members - 1
        left = members
        while len(left):
            at = previous[left]
            higher = group[at] >= group[left]
            left = left[higher]
            previous[left] = previous[at[higher]]
        pointed = previous[members]
        pointed = pointed[self.text[pointed] > 0]
        if len(pointed):
            self._move(*np.unique(pointed, return_counts=True))

    def _move(self, movers, times) -> None:
        """To the end of their group, in the order of `times`, and into new groups there."""
        order, place = self.order, self.place
        old = self.group[movers]
        by = np.lexsort([times, old])
        movers, times, old = movers[by], times[by], old[by]
        first, sizes = _runs(old)
        tail = self.stop[old[first]] - sizes
        to = _ranges(tail, sizes)
        self._moving[movers] = True
        stay = order[to]
        stay = stay[~self._moving[stay]]
        self._moving[movers] = False
        left = place[movers]
        left = left[left < np.repeat(tail, sizes)]
        order[left], place[stay] = stay, left
        order[to], place[movers] = movers, to
        self.stop[old[first]] = tail
        first, sizes = _runs(old, times)
        self.stop[to[first]] = to[first] + sizes
        self.group[movers] = np.repeat(to[first], sizes)


def suffix_orders(symbols, lengths):
    """The positions of all suffixes, each text's in ascending order, one text after the other.

    `symbols` holds the texts one after the other, whole numbers over 0; only the last symbol of a
    text is 0. `lengths` are theirs, from the longest to the shortest.
    """
    if not len(lengths):
        return np.zeros(0, np.int64)
    groups = _Groups(symbols, lengths)
    stops = np.cumsum(lengths) + 1
    starts = stops - lengths
    lowest, top = starts + 1, stops.copy()
    while True:
        live = top > lowest
        lowest, top = lowest[live], top[live]
        if not len(top):
            break
        first = groups.group[groups.order[top - 1]]
        groups.process(groups.order[_ranges(first, top - first)])
        top = first
    result, free = np.zeros(len(groups.text), np.int64), np.arange(len(groups.text))
    placed = groups.text == 0
    result[starts] = stops - 1
    longer = np.searchsorted(-lengths, -np.arange(lengths[0]))  # how many texts have a suffix of each rank
    for rank in range(lengths[0]):
        at = result[starts[: longer[rank]] + rank] - 1
        while len(at := at[~placed[at]]):
            heads = groups.group[at]
            result[free[heads]] = at
            free[heads] += 1
            placed[at] = True
            at = groups.previous[at]
    return result[1:] - 1
