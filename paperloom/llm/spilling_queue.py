"""A task-local priority queue that spills to storage to keep memory usage bounded."""

import heapq
import itertools
import uuid
from collections.abc import Generator, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem

# Number of runs at one level that are merged into a single run at the next level.
FAN_IN = 16

_READ_BATCH_SIZE = 1_024


class _SortedRun(NamedTuple):
    """A sorted spill file, ordered by ``head`` (its smallest unread entry), then by ``path``."""

    head: tuple
    path: str
    level: int
    rest: Generator[tuple, None, None]


def _as_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    entries = iter(entries)
    while chunk := list(itertools.islice(entries, _READ_BATCH_SIZE)):
        yield pa.record_batch(
            {str(index): values for index, values in enumerate(zip(*chunk))}
        )


class SpillingQueue(AbstractContextManager):
    """A min-priority queue of tuples that spills a sorted run to ``folder`` at ``capacity``.

    Runs are merged level by level, so the number of open files and buffers is logarithmic in the
    number of entries. File names are unique, so a retried task cannot collide with files from a
    failed attempt. Each run is deleted once consumed, and any that remain on context exit.
    """

    def __init__(self, folder: str, capacity: int):
        self._folder, self._capacity = folder, capacity
        self._held: list[tuple] = []
        self._runs: list[_SortedRun] = []
        self._files: dict[str, FileSystem] = {}

    def __exit__(self, *exc_info) -> None:
        for run in self._runs:
            run.rest.close()
        for path in list(self._files):
            self._remove(path)

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._held, entry)
        if len(self._held) >= self._capacity:
            self._add_run(sorted(self._held), 0)
            self._held = []

    def pop_through(self, key: tuple) -> Iterator[tuple]:
        """Pop and yield, in ascending order, all entries whose prefix is at most ``key``."""
        while True:
            if self._runs and (not self._held or self._runs[0].head < self._held[0]):
                if self._runs[0].head[: len(key)] > key:
                    return
                run = heapq.heappop(self._runs)
                self._advance(run)
                yield run.head
            elif self._held and self._held[0][: len(key)] <= key:
                yield heapq.heappop(self._held)
            else:
                return

    def _advance(self, run: _SortedRun) -> None:
        if (head := next(run.rest, None)) is None:
            self._remove(run.path)
        else:
            heapq.heappush(self._runs, run._replace(head=head))

    def _add_run(self, entries: Iterable[tuple], level: int) -> None:
        path = self._write(entries)
        self._advance(_SortedRun((), path, level, self._read(path)))
        level_runs = [run for run in self._runs if run.level == level]
        if len(level_runs) >= FAN_IN:
            self._runs = sorted(run for run in self._runs if run.level != level)
            unread = (itertools.chain([run.head], run.rest) for run in level_runs)
            self._add_run(heapq.merge(*unread), level + 1)
            for run in level_runs:
                self._remove(run.path)

    def _write(self, entries: Iterable[tuple]) -> str:
        file_system, folder = FileSystem.from_uri(self._folder)
        path = f"{folder}/run-{uuid.uuid4().hex}"
        batches = _as_batches(entries)
        first_batch = next(batches)
        with file_system.open_output_stream(path) as file:
            self._files[path] = file_system
            with pa.ipc.new_stream(file, first_batch.schema) as writer:
                for batch in itertools.chain([first_batch], batches):
                    writer.write_batch(batch)
        return path

    def _read(self, path: str) -> Generator[tuple, None, None]:
        with self._files[path].open_input_stream(path) as file:
            for batch in pa.ipc.open_stream(file):
                yield from zip(*batch.to_pydict().values())

    def _remove(self, path: str) -> None:
        self._files.pop(path).delete_file(path)
