"""Tests that compare the filter audit with applying the filters in every possible order."""

import itertools
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paperloom.llm import jobs
from paperloom.llm.filter_audit import FILTER_STEPS_SQL, audit_corpus, audit_filters
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.plain import generate_words

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def run_reference_sql(documents: pa.Table, labels: pa.Table) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        connection.register("labels", labels)
        return pa.table(connection.sql(FILTER_STEPS_SQL)).to_pylist()


def test_sample_corpus_matches_reference_sql(spark, sample):
    tables = (
        pq.read_table(sample.folder / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    audit_df = jobs.filter_interactions(spark, sample.path)
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_same_rows(collect_rows(audit_df), run_reference_sql(*tables))


def test_edge_cases_and_filter_boundaries_match_reference_sql(
    spark, documents, cluster_like
):
    def make_text(num_words: int, num_distinct: int) -> str:
        return " \x0b".join(f"w{i % num_distinct}" for i in range(num_words))

    texts = [
        None,
        "",
        " ",
        make_text(199, 199),
        make_text(200, 100),
        make_text(201, 100),
        make_text(200, 100),
    ]
    texts += [
        "A" + "😀" * 49,
        "A" + "😀" * 48,
        "É é",
        "a|b",
        " ".join(generate_words(0, 200_000)) + "#",
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[4]), (None, "alone")]
    sources = [(None, "", "web")[i % 3] for i in range(len(rows))]
    docs_df = documents(
        rows, source=sources, part="clash", words="clash", is_good="clash"
    )
    label_rows = [
        (0, 1, None),
        (6, 1, 1),
        (6, 1, 0),
        (10, None, 1),
        (99, 1, 1),
        (None, 1, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    expected = run_reference_sql(docs_df.toArrow(), labels_df.toArrow())
    assert_same_rows(collect_rows(audit_corpus(docs_df, labels_df)), expected)


def test_empty_input_returns_no_rows(spark, documents):
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert audit_corpus(documents([], source=[]), labels_df).collect() == []


@pytest.mark.parametrize("letters", ["x", "zyx", "abcdef"])
def test_custom_filters_match_brute_force_over_all_permutations(spark, letters):
    rng = random.Random(0)
    rows = [
        [rng.choice([True, False, False, None]) for _ in letters] for _ in range(60)
    ]
    flags_df = spark.createDataFrame(
        rows, ", ".join(f"{name} boolean" for name in letters)
    )
    filters = {name: F.col(name) for name in letters}
    audit_df = audit_filters(flags_df, filters, F.lit(None).cast("string"))

    expected, total_removed = {}, Counter()
    for order in map("".join, itertools.permutations(letters)):
        remaining = rows
        for step, letter in enumerate(order, 1):
            passing = [row for row in remaining if not row[letters.index(letter)]]
            expected[order, step] = (len(passing), len(remaining) - len(passing))
            total_removed[letter] += len(remaining) - len(passing)
            remaining = passing
    actual = audit_df.collect()
    assert {
        (row.filter_order, row.step): (row.kept, row.removed) for row in actual
    } == expected
    assert all(
        row.shapley == total_removed[row.filter_order[row.step - 1]] for row in actual
    )


@pytest.mark.parametrize("names", [[], ["short"]])
def test_requires_filters_with_single_letter_names(spark, names):
    with pytest.raises(ValueError, match="single letter"):
        audit_filters(spark.range(1), dict.fromkeys(names, F.lit(True)), F.lit(""))
