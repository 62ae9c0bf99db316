"""Derived tables that are refreshed incrementally from their source tables."""

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame

from paperloom.schemas import TableSpec
from paperloom.sources import files
from paperloom.sources.warehouse import Warehouse


class IncrementalTable:
    """A target ``table`` and a snapshot of its current sources.

    Each commit label points to a manifest of the source files processed as of that commit. The
    manifest is written first, so data and progress are committed atomically and an interrupted run
    neither loses nor duplicates rows. After a commit without such a label, progress is unknown.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, *sources: TableSpec):
        self.table = warehouse.table(spec)
        self._sources = {source.name: warehouse.table(source) for source in sources}
        self._rows = {name: table.read() for name, table in self._sources.items()}
        self._files = {
            name: self._sources[name].files(df) for name, df in self._rows.items()
        }
        self._names = sorted(
            f"{src}\t{name}"
            for src, src_files in self._files.items()
            for name in src_files
        )
        self._version = (
            f"of-{hashlib.sha256(repr(self._names).encode()).hexdigest()[:24]}"
        )
        self._reached = (self.table.last_label() or "").partition(".")[0]

    @property
    def is_current(self) -> bool:
        return self._reached == self._version

    def read(self, source: TableSpec) -> DataFrame:
        return self._rows[source.name]

    def news(self, source: TableSpec, merged_too: bool = True) -> DataFrame | None:
        """Return the rows landed, appended or merged since the last refresh, as they were written.

        Return None if the changes cannot be read incrementally: the source was rewritten, it had a
        merge and ``merged_too`` is false, or the target's latest commit has no manifest.
        """
        if self._reflected is None:
            return None
        source_files = self._files[source.name]
        processed_files = {name for src, name in self._reflected if src == source.name}
        if not processed_files <= source_files.keys():
            return None
        new_files = {
            name: path
            for name, path in source_files.items()
            if name not in processed_files
        }
        return self._sources[source.name].read_additions(new_files, merged_too)

    def label(self) -> str:
        """Write a manifest and return the label for the single commit that refreshes the table."""
        label = f"{self._version}.{uuid.uuid4().hex[:8]}"
        files.write_lines(self.table.spark, self._list_path(label), self._names)
        return label

    def _list_path(self, label: str) -> str:
        return f"{self.table.path}/sources/{label}.txt"

    @cached_property
    def _reflected(self) -> list[list[str]] | None:
        if not self._reached.startswith("of-"):
            return None
        lines = files.read_lines(
            self.table.spark, self._list_path(self.table.last_label())
        )
        return [line.split("\t", 1) for line in lines]
