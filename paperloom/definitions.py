"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

They are written for clarity rather than scale, and the tests compare each job with its query. A
job's query is ``sql/NAME.sql`` in the job's package. A line ``-- uses: a, b`` makes the shared
queries ``plans/sql/shared/a.sql`` and ``b.sql`` available to it as the CTEs ``a`` and ``b``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def shared_sql(name: str) -> str:
    """Load a shared query with its dependencies included as CTEs."""
    return _with_shared_ctes(
        (files("paperloom.plans") / f"sql/shared/{name}.sql").read_text("utf-8")
    )


def _with_shared_ctes(query: str) -> str:
    directive = re.search(r"^-- uses: (.+)$", query, re.MULTILINE)
    if not directive:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{shared_sql(name)}\n)" for name in directive[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"


def job_sql_files() -> dict[str, Traversable]:
    """Return the available reference SQL files, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): file
        for package in ("paperloom.plans", "paperloom.streaming")
        for file in (files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }


def job_sql(name: str) -> str:
    """Load a job's reference query with its dependencies included as CTEs."""
    return _with_shared_ctes(job_sql_files()[name].read_text("utf-8"))
