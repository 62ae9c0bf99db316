"""Spark session and dataset fixtures for job tests.

Tests that use the ``data`` fixture run once per dataset:

- ``sample``: the ``sf0.01`` tables in ``TEST_DATA_DIR``, with the library's default limits.
- ``awkward``: small synthetic tables with edge-case rows and hot keys. Broadcast joins are disabled
  and all size limits are tiny, so jobs exercise the code paths they use on a large cluster.

Use ``--tables`` to select other datasets: ``empty``, or any directory name in ``TEST_DATA_DIR``.
"""

import os
from pathlib import Path

import pytest

from paperloom.session import build_session, session_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import Tables

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "61",
}
TINY_LIMITS = {
    "accounts.MAX_CLASHES_IN_ORDER": 4,
    "clustering.GROUP_POINTS": 40,
    "clustering.MAX_SUMMARY_POINTS": 40,
    "clustering.POINTS_PER_GROUP": 12,
    "engagement.PAIRS_PER_BLOCK": 150,
    "item_similarity.ARTICLES_PER_PIECE": 25,
    "item_similarity.LONG_HISTORY_COST": 2,
    "least_squares.MAX_PAIRS_PER_KEY": 25,
    "least_squares.PAIRS_PER_BLOCK": 150,
    "lookups.MAX_PUSHED_BUCKETS": 30,
    "partitioning.MAX_BROADCAST_KEYS": 2,
    "profiles.MAX_BROADCAST_VECTORS": 10,
    "shortlists.CODES_PER_TILE": 70,
    "shortlists.KEYS_PER_BLOCK": 1_600,
    "shortlists.LISTS_PER_BLOCK": 40,
    "shortlists.MAX_BROADCAST_ITEMS": 10,
    "shortlists.PICKS_PER_TILE": 1_600,
    "sparse_products.MAX_VALUES_PER_KEY": 800,
    "text_index.MAX_PUSHED_TERMS": 2,
    "vector_index.MAX_BROADCAST_CENTROIDS": 5,
    "vector_index.MAX_CELL_ITEMS": 60,
    "vector_index.PART_ITEMS": 12,
    "vector_search.MAX_BROADCAST_QUERIES": 3,
    "vector_search.TILE_SHAPE": (40, 70),
}


def load_test_tables(name: str) -> Tables:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sample,awkward", help="sets of tables to check jobs on"
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables", "sample,awkward").split(
            ","
        )
        metafunc.parametrize("tables", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "2g",
            # Thousands of tiny queries run fastest with C1-only JIT compilation and a compact heap.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return load_test_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return Tables.create(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Tables.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cluster_like(spark, monkeypatch):
    for name, value in TINY_LIMITS.items():
        monkeypatch.setattr(f"paperloom.operators.{name}", value)
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def tables(request):
    return request.param


@pytest.fixture
def data(request, tables):
    if tables == "awkward":
        request.getfixturevalue("cluster_like")
    if tables in ("sample", "awkward", "empty"):
        return request.getfixturevalue(tables)
    return load_test_tables(tables)


@pytest.fixture
def out(tmp_path):
    """Return a temporary output path for the tables that jobs write."""
    return str(tmp_path / "out")
