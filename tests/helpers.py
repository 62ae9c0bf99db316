"""Helpers for building small test tables and comparing rows."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paperloom.definitions import job_sql, shared_sql
from paperloom.schemas import LANDING_TABLES
from paperloom.sources.table import Table
from paperloom.sources.warehouse import Warehouse

NOW = datetime(2025, 7, 1, tzinfo=UTC)

_SPECS = {spec.name: spec for spec in LANDING_TABLES}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def hours_ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


class Tables:
    """A directory of Parquet landing tables that can be read without Spark."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    @classmethod
    def create(cls, folder: Path, **rows: list[dict]) -> "Tables":
        """Write all landing tables. Omitted tables are empty, and omitted columns are null."""
        tables = cls(folder)
        for name in _SPECS:
            tables.land(name, rows.get(name, []))
        return tables

    def land(self, name: str, rows: list[dict]) -> None:
        """Append rows to a landing table as a new Parquet part file."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            {c: _ARROW_TYPES[dtype] for c, dtype in _SPECS[name].columns.items()}
        )
        part_id = len(list(table_dir.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_id:04}.parquet"
        )

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect(config={"threads": 2}) as connection:
            connection.sql("SET TimeZone = 'UTC'")
            for name in _SPECS:
                path = self.folder / f"{name}.parquet"
                pattern = path / "*" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
            return pa.table(connection.sql(statement)).to_pylist()

    def shared(self, name: str) -> list[dict]:
        return self.sql(shared_sql(name))

    def expected(self, job) -> list[dict]:
        """Return the result of the job's reference SQL on these tables."""
        return self.sql(job_sql(job.__name__))

    def stored(self, spark, output_dir: str, spec) -> list[dict]:
        """Return a table's current rows, including any job writes to ``output_dir``."""
        return collect_rows(Warehouse(spark, self.path, output_dir).read(spec))


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def count_scanned_rows(df) -> int:
    """Run a query and count the rows its Parquet scans output after pruning and pushdown."""

    def count(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count(df._jdf.queryExecution().executedPlan())


def list_commit_dirs(output_dir: str, spec=None) -> list[Path]:
    """List the completed commit directories of one or all tables, oldest first per table."""
    markers = Path(output_dir, spec.name if spec else "").rglob("_SUCCESS")
    return sorted(marker.parent for marker in markers)


def read_latest_commit(output_dir: str, spec) -> list[dict]:
    return pq.read_table(list_commit_dirs(output_dir, spec)[-1]).to_pylist()


def only(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows: list[dict], *columns: str) -> dict:
    groups = {}
    for row in rows:
        key = tuple(row[name] for name in columns)
        groups.setdefault(key if len(key) > 1 else key[0], []).append(row)
    return groups


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other


def _order(row: dict) -> list:
    def normalize(value):
        if isinstance(value, datetime):
            return value.timestamp()
        if isinstance(value, list):
            return [element for element in value if not isinstance(element, float)]
        return round(value, 4) if isinstance(value, float) else value

    sorted_fields = sorted(
        row.items(), key=lambda item: (isinstance(item[1], float), item[0])
    )
    return [str(normalize(value)) for _, value in sorted_fields]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring order, with a tolerance of 1e-9 for floats."""
    for left, right in zip(sorted(actual, key=_order), sorted(expected, key=_order)):
        assert left.keys() == right.keys(), f"{list(left)} != {list(right)}"
        mismatches = {
            col: (left[col], right[col])
            for col in left
            if not _is_close(left[col], right[col])
        }
        assert not mismatches, f"{mismatches!r:.600} in {left!r:.400}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    job, spark, tables: Tables, output_dir: str | None = None, **options
) -> list[dict]:
    """Run a job, assert that its output matches its reference SQL, and return the rows."""
    rows = collect_rows(job(spark, tables.path, output_dir, **options))
    assert_same_rows(rows, tables.expected(job))
    assert rows or not tables.folder.name.startswith("awkward"), "no rows were compared"
    return rows


@contextmanager
def stopped_before_writing(spec):
    """Inject a failure just before the given table is written, and expect the block to raise it."""
    original_write = Table._write

    def failing_write(table, *args):
        if table.spec == spec:
            raise RuntimeError("stopped by the test")
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield
