"""Tables partitioned by UTC day so that retention can drop whole partitions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from paperloom.functions.dates import utc_day
from paperloom.operators.retention import filter_unexpired
from paperloom.sources import files
from paperloom.sources.table import Table, Commit


def _parse_partition_date(path: str) -> str:
    """Return the ISO date from a partition path. The null partition sorts after all dates."""
    return path.rpartition("day=")[2]


class DailyTable(Table):
    """A table with an additional commit kind, ``days``, labelled with a cutoff date.

    A ``days`` commit supersedes all earlier data except the partitions dated after its cutoff.
    """

    def expire(self, cutoff: datetime) -> None:
        """Delete rows older than ``cutoff``.

        Only the cutoff date's partition and any rows not yet partitioned by day are rewritten.
        """
        if any(commit.kind == "merge" for commit in self._live_writes()[1]):
            self.compact()
        cutoff_date = cutoff.astimezone(UTC).date().isoformat()
        snapshot, appends = self._live_writes()
        paths = self._snapshot_folders(snapshot)
        if snapshot and snapshot.kind == "days":
            paths = [
                path for path in paths if _parse_partition_date(path) == cutoff_date
            ]
        df = self._base(snapshot, paths).unionByName(self._scan(self._paths(appends)))
        self._write(
            filter_unexpired(df, self.spec.expires_by, cutoff), "days", cutoff_date
        )

    def superseded_paths(self) -> list[str]:
        active_paths = set(self._snapshot_folders(self._live_writes()[0]))
        daily_commit_paths = self._paths(
            [commit for commit in self._writes() if commit.kind == "days"]
        )
        superseded = [
            path
            for path in super().superseded_paths()
            if path not in daily_commit_paths
        ]
        return superseded + [
            path for path in self._day_folders() if path not in active_paths
        ]

    def _day_folders(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in files.glob_paths(self.spark, self.path, "*/day=*")
        ]

    def _snapshot_folders(self, snapshot: Commit | None) -> list[str]:
        if not snapshot or snapshot.kind != "days":
            return super()._snapshot_folders(snapshot)
        paths, active_paths, max_cutoff = self._day_folders(), [], ""
        for commit in reversed(
            [commit for commit in self._writes() if commit <= snapshot]
        ):
            if commit.kind == "full":
                break
            if commit.kind == "days":
                commit_paths = (
                    p for p in paths if p.startswith(f"{self.path}/{commit.folder}/")
                )
                active_paths += [
                    p for p in commit_paths if _parse_partition_date(p) > max_cutoff
                ]
                max_cutoff = max(max_cutoff, commit.label)
        return active_paths

    def _writer(self, df: DataFrame, kind: str) -> DataFrameWriter:
        if kind != "days":
            return super()._writer(df, kind)
        with_day = df.withColumn("day", utc_day(F.col(self.spec.expires_by)))
        return with_day.hint("rebalance", "day").write.partitionBy("day")
