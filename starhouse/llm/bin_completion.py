"""Bin completion: packing counted lengths into as few bins as can be found, by branch and bound.

Every bin is completed around the largest length left.  Of the ways to fill the
rest of it only undominated ones matter: those where no longer item left over
could take the place of some of the chosen ones.  They are tried from the least
waste on.  A branch ends when the room wasted so far shows that it needs no
fewer bins than the best packing known, which at the start is that of best-fit
decreasing.

Equal bins are filled together: the input is how often each length occurs, and
the result how often each filling is used, so the work depends on the number of
different lengths, not of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

Packing = list[tuple[tuple[int, ...], int]]  # lengths in a bin, in descending order, and the number of such bins


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Packing:
    """Each length, from the largest down, goes where it leaves the least room; equal bins move together."""
    by_room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in range(length, capacity + 1):
            waiting, by_room[room] = (by_room[room], []) if left and room < capacity else ([], by_room[room])
            for items, bins in waiting:
                left = _fill(by_room, items, bins, room, length, left)
        while left:
            left = _fill(by_room, (), -(-left // (capacity // length)), capacity, length, left)
    return [group for room in by_room for group in room]


def _fill(by_room: list, items: tuple[int, ...], bins: int, room: int, length: int, left: int) -> int:
    """Put up to ``left`` items into ``bins`` equal bins, one bin after another; what is left after it."""
    each = room // length
    full = min(bins, left // each)
    if full:
        by_room[room - each * length].append((items + (length,) * each, full))
    left -= full * each
    if full < bins and left:
        by_room[room - left * length].append((items + (length,) * left, 1))
        full, left = full + 1, 0
    if full < bins:
        by_room[room].append((items, bins - full))
    return left


class Search:
    """Depth-first search for a packing with fewer bins than the incumbent's."""

    def __init__(self, counts: dict[int, int], capacity: int, effort: int) -> None:
        self.capacity, self.effort = capacity, effort
        self.left = [0] * (capacity + 1)
        for length, n in counts.items():
            self.left[length] = n
        self.total = sum(length * n for length, n in counts.items())
        self.best = best_fit_decreasing(counts, capacity)
        self.bins = sum(n for _, n in self.best)
        large = sum(n for length, n in counts.items() if 2 * length > capacity)
        self.least = max(-(-self.total // capacity), large)

    def fillings(self, room: int, waste: int) -> Iterator[tuple[int, ...]]:
        """Undominated fillings of ``room`` from what is left, with at most ``waste`` unused, the fullest first."""
        lengths = [x for x in range(room, 0, -1) if self.left[x]]
        sums = 1  # bit s: some items of these lengths have the sum s
        for x in lengths:
            step = x
            while step <= room:
                sums |= sums << step
                step *= 2
        for unused in range(min(waste, room) + 1):
            if sums >> (room - unused) & 1:
                for items in self._exact(room - unused, lengths, 0, sums):
                    if not self._dominated(items, unused, lengths):
                        yield items

    def _exact(self, target: int, lengths: list[int], at: int, sums: int) -> Iterator[tuple[int, ...]]:
        if not target:
            yield ()
            return
        for i in range(at, len(lengths)):
            x = lengths[i]
            for times in range(min(self.left[x], target // x), 0, -1):
                if sums >> (target - times * x) & 1:
                    self.effort -= 1
                    if self.effort < 0:
                        return
                    for rest in self._exact(target - times * x, lengths, i + 1, sums):
                        yield (x,) * times + rest

    def _dominated(self, items: tuple[int, ...], unused: int, lengths: list[int]) -> bool:
        """Whether one item left over could replace some of ``items`` and fill as much room or more."""
        used = Counter(items)
        spare = sum(1 << x for x in lengths if self.left[x] > used[x])
        single, several = 0, 0
        for x in items:
            several |= (single | several) << x
            single |= 1 << x
        return bool(several & spare) or any((single | several) << more & spare for more in range(1, unused + 1))

    def run(self) -> Packing:
        """The best packing found before ``effort`` steps are used up, or one proven to be best."""
        path: list[tuple[tuple[int, ...], int]] = []
        branches = [self._branch(0, 0)]
        wasted = bins = 0
        while branches and self.effort > 0 and self.bins > self.least:
            choice = next(branches[-1], None)
            if choice is None:
                branches.pop()
                if path:
                    items, times = path.pop()
                    self._take(items, -times)
                    wasted, bins = wasted - times * (self.capacity - sum(items)), bins - times
                continue
            items, times = choice
            self._take(items, times)
            path.append(choice)
            wasted, bins = wasted + times * (self.capacity - sum(items)), bins + times
            if not any(self.left) and bins < self.bins:
                self.best, self.bins = list(path), bins
            branches.append(self._branch(wasted, bins))
        return self.best

    def _take(self, items: tuple[int, ...], times: int) -> None:
        for x in items:
            self.left[x] -= times

    def _branch(self, wasted: int, bins: int) -> Iterator[tuple[tuple[int, ...], int]]:
        """Completions of the next bin, each with how many equal bins can be filled so."""
        largest = next((x for x in range(self.capacity, 0, -1) if self.left[x]), 0)
        if not largest:
            return
        # A packing with one bin fewer than the best has this much room to waste in all.
        allowed = (self.bins - 1) * self.capacity - self.total - wasted
        if allowed < 0:
            return
        self.left[largest] -= 1
        found = self.fillings(self.capacity - largest, allowed)
        while True:
            rest = next(found, None)
            self.left[largest] += 1
            if rest is None:
                return
            items = (largest, *rest)
            times = min(self.left[x] // n for x, n in Counter(items).items())
            spare = self.capacity - sum(items)
            yield items, min(times, allowed // spare) if spare else times
            if (self.bins - 1) * self.capacity - self.total - wasted < 0:
                return
            self.left[largest] -= 1


def pack_lengths(counts: dict[int, int], capacity: int, effort: int = 50_000) -> Packing:
    """Fillings for all lengths of ``counts`` (1 to ``capacity``), and how many bins have each.

    ``effort`` bounds the steps of the search; the best packing found by then is the result.
    """
    return Search(counts, capacity, effort).run() if counts else []
