"""Test the command-line interface."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq

from paperloom import cli
from paperloom.definitions import job_sql_files
from paperloom.plans import report
from tests.helpers import assert_same_rows


def test_every_job_is_documented_and_every_sql_file_has_a_job():
    assert all(job.__doc__ for job in cli.jobs().values())
    assert job_sql_files().keys() <= cli.jobs().keys()
    assert "popular_articles" in cli.build_parser().format_help()


def test_keyword_parameters_become_typed_options():
    parse = cli.build_parser().parse_args
    options = parse(
        "filtered_vector_search --data d --sources a b --since 2024-05-01".split()
    )
    assert (options.sources, options.since, options.k) == (
        ["a", "b"],
        date(2024, 5, 1),
        10,
    )
    assert not parse("load_article_store --data d".split()).recreate
    options = parse("apply_retention --data d --as-of 2025-01-02T03:00".split())
    assert options.as_of == datetime(2025, 1, 2, 3, tzinfo=UTC)


def test_job_writes_result_to_parquet(spark, awkward, out):
    cli.main(["users_by_domain", "--data", awkward.path, "--result", out])
    assert_same_rows(
        pq.read_table(out).to_pylist(), awkward.expected(report.users_by_domain)
    )
