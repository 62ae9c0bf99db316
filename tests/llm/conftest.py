"""Fixtures for building small DataFrames of synthetic documents."""

import pyarrow as pa
import pytest


@pytest.fixture
def documents(spark):
    """Return a factory for three-partition ``(doc_id, text)`` DataFrames; kwargs add columns."""

    def build(rows, **extra_columns):
        rows = list(rows.items() if isinstance(rows, dict) else rows)
        columns = {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
        for name, values in extra_columns.items():
            values = values if isinstance(values, list) else [values] * len(rows)
            columns[name] = pa.array(values, pa.string())
        return spark.createDataFrame(pa.table(columns)).repartition(3)

    return build
