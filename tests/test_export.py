"""Tests for exported documents."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from paperloom.functions import json_values
from paperloom.operators import audit


def parse_document(text):
    return {
        key: datetime.fromisoformat(value) if key.endswith("_at") else value
        for key, value in json.loads(text).items()
    }


@pytest.mark.parametrize(
    ("schema", "document", "violations"),
    [
        (
            audit.USER_PROFILE,
            {"top_domains": "ai"},
            {"user_id": "missing", "top_domains": "type"},
        ),
        (
            audit.ENRICHED_ARTICLE,
            {"id": "a", "source": "any", "title_clean": "", "publication_date": "soon"},
            {"abstract_clean": "missing", "publication_date": "type"},
        ),
    ],
)
def test_audit_reports_missing_fields_and_type_mismatches(
    spark, schema, document, violations
):
    documents_df = spark.sql("SELECT 1 AS id, ? AS document", [json.dumps(document)])
    violations_df = audit.find_schema_violations(
        documents_df, "id", "document", schema
    ).select("field", "violation")
    assert dict(violations_df.collect()) == violations


def test_audit_checks_array_type_without_extracting_elements(spark, monkeypatch):
    original_as_array = json_values.as_array

    # Allow up to two elements because parsing itself unpacks a two-element wrapper array.
    def guarded_as_array(value):
        elements = original_as_array(value)
        return F.when(
            F.array_size(elements) > 2, F.raise_error("taken apart")
        ).otherwise(elements)

    monkeypatch.setattr(json_values, "as_array", guarded_as_array)
    valid = ["[0.5, 1, 2]", "[null]", "[[]]", "[]", "null"]
    invalid = ['"[1]"', "1", '{"0": 1}']
    rows = [
        (value, f'{{"user_id": "u", "profile_vector": {value}}}')
        for value in valid + invalid
    ]
    documents_df = spark.createDataFrame(rows, ["id", "document"])
    violations = audit.find_schema_violations(
        documents_df, "id", "document", audit.USER_PROFILE
    ).collect()
    assert sorted(violations) == [
        (value, "profile_vector", "type") for value in invalid
    ]
