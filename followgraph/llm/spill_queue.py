"""A priority queue that keeps most of its entries on disk once it has grown large."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator

MOST_IN_MEMORY = 200_000
READ_AT_ONCE = 1000


class SpillQueue:
    """Smallest entry first. Entries are tuples that can be compared.

    A full heap is written as one sorted run to a file without a name, which the system removes
    with the task's process. Of each run only the next few entries are in memory.
    """

    def __init__(self, most_in_memory: int = MOST_IN_MEMORY):
        self._most = most_in_memory
        self._heap: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []  # next entry of each run

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._heap, entry)
        if len(self._heap) > self._most:
            self._add_run(_written(sorted(self._heap)))
            self._heap = []

    def _add_run(self, run: Iterator[tuple]) -> None:
        first = next(run, None)
        if first is not None:
            heapq.heappush(self._runs, (first, id(run), run))

    def pop_before(self, bound: tuple) -> Iterator[tuple]:
        """Remove and return, in order, all entries smaller than ``bound``."""
        while True:
            if self._runs and (not self._heap or self._runs[0][0] < self._heap[0]):
                if not self._runs[0][0] < bound:
                    return
                entry, _, run = heapq.heappop(self._runs)
                self._add_run(run)
                yield entry
            elif self._heap and self._heap[0] < bound:
                yield heapq.heappop(self._heap)
            else:
                return


def _written(entries: list[tuple]) -> Iterator[tuple]:
    """The same entries, read back from a file a part at a time."""
    file = tempfile.TemporaryFile()
    for first in range(0, len(entries), READ_AT_ONCE):
        pickle.dump(entries[first:first + READ_AT_ONCE], file)
    file.seek(0)
    return _read(file, -(-len(entries) // READ_AT_ONCE))


def _read(file, parts: int) -> Iterator[tuple]:
    with file:
        for _ in range(parts):
            yield from pickle.load(file)
