"""Versioned Parquet tables with atomic overwrite, append and upsert.

Each write goes to a new numbered directory and is committed once Spark writes its ``_SUCCESS``
marker. Interrupted writes are therefore invisible, and a job can read a table while writing its
next version. This module never deletes data. Concurrent writers are not supported.

A landing table also has a directory where external producers keep adding files. Each snapshot
records the landing files it includes in a manifest, so reads skip those but pick up newer ones.
"""

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from paperloom.schemas import BIGINT, TableSpec
from paperloom.sources import files

# Merge-on-read requires a join, so compact the table after this many pending merges.
MAX_PENDING_MERGES = 32
# A lookup opens every append of a clustered table, so compact the table after this many.
MAX_PENDING_APPENDS = 256
# Rows per row group and pages per row group for clustered tables. Lookups of many keys read whole
# row groups, while lookups of a few keys read whole pages.
CLUSTERED_GROUP_ROWS, PAGES_PER_GROUP = 8_192, 32

_NUMBER_DIGITS = 10


class Commit(NamedTuple):
    """Metadata of a committed write, encoded in its directory name."""

    number: str
    kind: str
    attempt: str
    label: str = ""

    @property
    def folder(self) -> str:
        return "-".join(filter(None, self))

    @property
    def is_snapshot(self) -> bool:
        return self.kind not in ("add", "merge")


class Table:
    """A versioned Parquet table. ``seed`` is its optional landing file or directory."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, seed: str | None = None
    ):
        self.spark = spark
        self.spec = spec
        self.path = path
        self.seed = seed
        self._landed_at_last_read: DataFrame | None = None

    def exists(self) -> bool:
        return self.seed is not None or bool(self._writes())

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return next((commit.label for commit in reversed(self._writes())), None)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist yet."""
        snapshot, deltas = self._live_writes()
        rows = self._base(snapshot, self._snapshot_folders(snapshot))
        merges = [commit for commit in deltas if commit.kind == "merge"]
        if merges:
            rows = self._matching(rows, self._scan(self._paths(merges)), "left_anti")
        if deltas:
            rows = rows.unionByName(self._resolve(deltas, merges))
        return (
            rows.filter(F.col(self.spec.required).isNotNull())
            if self.spec.required
            else rows
        )

    def files(self, rows: DataFrame) -> dict[str, str]:
        """Return the input files of a ``read``, keyed by relative path so the table can move."""
        root_pattern = re.compile(
            rf".*/{re.escape(self.spec.name)}(?=/\d+-|\.parquet(/|$))"
        )
        return {
            path[root_pattern.match(path).end() :]: path
            for path in files.input_files(rows)
        }

    def read_additions(
        self, file_paths: Mapping[str, str], allow_merges: bool
    ) -> DataFrame | None:
        """Read a subset of ``files``, or return None if any of them belongs to a table rewrite."""
        commit_kinds = {
            name.split("-")[1] for name in file_paths if name.startswith("/")
        }
        allowed_kinds = {"add", "merge"} if allow_merges else {"add"}
        return (
            self._scan(list(file_paths.values()))
            if commit_kinds <= allowed_kinds
            else None
        )

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the landing and appended rows. Overwrites and upserts emit no events.

        ``files_per_batch`` applies to landing files, oldest first; an append is never split.
        """
        append_glob = f"{files.escape_glob(self.path)}/{'[0-9]' * _NUMBER_DIGITS}-add-*"
        appended_df = self.spark.readStream.schema(self.spec.schema).parquet(
            append_glob
        )
        if not self.seed:
            return appended_df
        reader = self.spark.readStream.schema(self.spec.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source requires a directory or glob. A brace glob also matches a single file.
        parent_dir, _, name = files.escape_glob(self.seed).rpartition("/")
        return reader.parquet(f"{parent_dir}/{{{name}}}").unionByName(appended_df)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows.

        The new snapshot supersedes the landing files seen by this instance's last ``read``.
        """
        return self._write(rows, "full", label)

    def create(self, rows: DataFrame, recreate: bool = False) -> bool:
        """Write the table if it is missing or ``recreate`` is set. Return True if written."""
        if self.exists() and not recreate:
            return False
        self.replace(rows)
        return True

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows`` and return the written rows.

        ``label`` is an optional idempotency key: if a commit with that label already exists,
        ``rows`` is ignored and the rows of that commit are returned.
        """
        written_df = self._write_once(rows, "add", label)
        if self.spec.cluster_by and len(self._live_writes()[1]) >= MAX_PENDING_APPENDS:
            self.compact()
        return written_df

    def insert_missing(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append the rows whose key is not in the table, leaving existing rows unchanged."""
        if self.exists():
            # Semi-join first so that a small batch can be broadcast against a large table.
            matched_df = self._matching(self._in_range_of(rows), rows, "left_semi")
            rows = self._matching(rows, matched_df, "left_anti")
        return self.append(rows, label)

    def merge(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Upsert ``rows``, replacing all rows with matching keys. See ``append`` for ``label``."""
        written_df = self._write_once(rows, "merge" if self.exists() else "full", label)
        _, deltas = self._live_writes()
        if sum(commit.kind == "merge" for commit in deltas) >= MAX_PENDING_MERGES:
            self.compact()
        return written_df

    def compact(self) -> None:
        """Rewrite the table as a single snapshot to speed up reads after many small writes."""
        self.replace(self.read(), self.last_label() or "")

    def superseded_paths(self) -> list[str]:
        """Return commit directories older than the latest snapshot, which operators may expire."""
        snapshot, _ = self._live_writes()
        return self._paths(
            [commit for commit in self._writes() if snapshot and commit < snapshot]
        )

    def _writes(self) -> list[Commit]:
        dir_names = files.list_committed_dirs(self.spark, self.path)
        return sorted(Commit(*name.split("-", 3)) for name in dir_names)

    def _live_writes(self) -> tuple[Commit | None, list[Commit]]:
        """Return the latest snapshot, if any, and the commits after it."""
        commits = self._writes()
        snapshot = max(
            (commit for commit in commits if commit.is_snapshot), default=None
        )
        return snapshot, [
            commit for commit in commits if snapshot is None or commit > snapshot
        ]

    def _by_name(self, landing_df: DataFrame) -> dict[str, str]:
        """Return the landing file paths, keyed by relative path so that ``seed`` can move."""
        seed_name = self.seed.rpartition("/")[2]
        return {
            path[path.rfind(f"/{seed_name}") :]: path
            for path in files.input_files(landing_df)
        }

    def _absorbed_path(self, snapshot: Commit) -> str:
        return f"{self.path}/absorbed/{snapshot.folder}.txt"

    def _snapshot_folders(self, snapshot: Commit | None) -> list[str]:
        return self._paths([snapshot] if snapshot else [])

    def _base(self, snapshot: Commit | None, snapshot_dirs: Sequence[str]) -> DataFrame:
        """Read ``snapshot_dirs`` plus any landing files not in the snapshot's manifest."""
        if not self.seed:
            return self._scan(snapshot_dirs)
        landing_df = self._landed_at_last_read = self._scan([self.seed])
        if snapshot is None:
            return landing_df
        manifest = set(files.read_lines(self.spark, self._absorbed_path(snapshot)))
        new_paths = [
            path
            for name, path in self._by_name(landing_df).items()
            if name not in manifest
        ]
        return self._scan(snapshot_dirs).unionByName(self._scan(new_paths))

    def _write_once(self, rows: DataFrame, kind: str, label: str) -> DataFrame:
        existing = next(
            (commit for commit in self._writes() if label and commit.label == label),
            None,
        )
        return (
            self._scan(self._paths([existing]))
            if existing
            else self._write(rows, kind, label)
        )

    def _write(self, rows: DataFrame, kind: str, label: str) -> DataFrame:
        if not re.fullmatch(r"[A-Za-z0-9_.-]*", label):
            raise ValueError(
                f"A label is part of a folder name; {label!r} cannot be one."
            )
        version = max((int(commit.number) for commit in self._writes()), default=0) + 1
        commit = Commit(
            str(version).zfill(_NUMBER_DIGITS), kind, uuid.uuid4().hex[:8], label
        )
        if commit.is_snapshot and self.seed:
            landing_df = self._landed_at_last_read or self._scan([self.seed])
            files.write_lines(
                self.spark, self._absorbed_path(commit), self._by_name(landing_df)
            )
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.spec.columns.items()
        )
        writer = self._writer(rows.selectExpr(*casts), kind)
        [commit_dir] = self._paths([commit])
        if kind == "add":
            # Streaming reads ignore _SUCCESS, so write to staging and rename once complete.
            staging_dir = f"{self.path}/staged/{commit.folder}"
            writer.parquet(staging_dir)
            files.rename(self.spark, staging_dir, commit_dir)
        else:
            writer.parquet(commit_dir)
        return self._scan([commit_dir])

    def _writer(self, rows: DataFrame, kind: str) -> DataFrameWriter:
        if cluster_cols := self.spec.cluster_by:
            # Rebalancing co-locates equal values but splits skewed partitions across files.
            clustered_df = rows.hint("rebalance", cluster_cols[0]).sortWithinPartitions(
                *cluster_cols
            )
            parquet_options = {
                "parquet.block.row.count.limit": CLUSTERED_GROUP_ROWS,
                "parquet.page.row.count.limit": CLUSTERED_GROUP_ROWS // PAGES_PER_GROUP,
            }
            return clustered_df.write.options(**parquet_options)
        return rows.write.partitionBy(
            *(self.spec.partition_by if kind == "full" else ())
        )

    def _paths(self, commits: Sequence[Commit]) -> list[str]:
        return [f"{self.path}/{commit.folder}" for commit in commits]

    def _scan(self, paths: Sequence[str], *extra_exprs: str) -> DataFrame:
        if not paths:
            nulls = (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self.spec.columns.items()
            )
            return self.spark.range(1).selectExpr(*nulls).limit(0)
        rows = self.spark.read.schema(self.spec.schema).parquet(
            *map(files.escape_glob, paths)
        )
        return rows.selectExpr(
            *(f"`{name}`" for name in self.spec.columns), *extra_exprs
        )

    def _in_range_of(self, rows: DataFrame) -> DataFrame:
        """Read the table, excluding rows whose BIGINT keys are outside the range in ``rows``.

        Poll and message ids increase monotonically, so predicate pushdown skips all older data.
        """
        existing_df = self.read()
        for key in (
            F.col(name) for name in self.spec.key if self.spec.columns[name] == BIGINT
        ):
            min_key, max_key = rows.agg(
                F.min(key.cast(BIGINT)), F.max(key.cast(BIGINT))
            ).first()
            existing_df = existing_df.filter(
                key.isNull() | key.between(min_key, max_key)
            )
        return existing_df

    def _matching(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        join_conditions = [
            F.expr(f"kept.`{name}` <=> other.`{name}`") for name in self.spec.key
        ]
        other_keys_df = other_df.select(*self.spec.key).alias("other")
        return rows.alias("kept").join(other_keys_df, join_conditions, how)

    def _resolve(
        self, commits: Sequence[Commit], merges: Sequence[Commit]
    ) -> DataFrame:
        """Read ``commits``, dropping rows superseded by a later commit in ``merges``."""
        merges = [merge for merge in merges if merge > commits[0]]
        if not merges:
            return self._scan(self._paths(commits))
        commit_dir_expr = "element_at(split(_metadata.file_path, '/'), -2) AS _folder"
        latest_merges_df = (
            self._scan(self._paths(merges), commit_dir_expr)
            .groupBy(*self.spec.key)
            .agg(F.max("_folder").alias("_folder"))
        )
        join_conditions = [
            F.expr(f"kept.`{name}` <=> newest.`{name}`") for name in self.spec.key
        ]
        join_conditions.append(F.expr("kept._folder < newest._folder"))
        rows = self._scan(self._paths(commits), commit_dir_expr).alias("kept")
        return rows.join(
            latest_merges_df.alias("newest"), join_conditions, "left_anti"
        ).drop("_folder")
