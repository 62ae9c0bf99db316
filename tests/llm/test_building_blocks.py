"""Tests for the word splitting, hashing and bucketing utilities shared by several operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paperloom.llm import buckets, words
from paperloom.llm.hashing import hash_spans, hash_strings
from paperloom.llm.ragged import Ragged
from paperloom.llm.tasks import map_batches, rebatch_arrays, with_computed_columns
from tests.llm.plain import split_words

TEXTS = st.lists(st.none() | st.text("aAÉé語 \t\n\r\x0b\x0c\x00\x1c\xa0"), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_splits_words_on_ascii_whitespace_only(texts, lower):
    split = words.split_words(pa.array([None, *texts], pa.string())[1:], lower)
    actual = split.spelled.merged(split.offsets).to_binary().to_pylist()
    assert actual == [
        "".join(f"{w} " for w in split_words(text, lower)).encode() for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\x00", max_size=20), min_size=1))
def test_hashes_match_only_for_equal_strings(strings):
    hashes = hash_strings(Ragged.of_bytes(pa.array(strings))).tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_span_hash_is_position_independent_and_order_sensitive():
    starts = np.array([0, 3, 5])
    first, shifted, reversed_ = hash_spans(
        np.uint64([7, 8, 9, 7, 8, 9, 8, 7]), starts, starts + 3
    )
    assert first == shifted != reversed_


def test_word_token_cache_encodes_correctly_over_capacity(monkeypatch):
    monkeypatch.setattr(words, "MAX_REMEMBERED_WORDS", 2)
    cache = words.WordTokenCache(Ragged.of_bytes)
    for texts in (["a b c a", ""], [""], ["c d b", "a"]):
        text_bytes = Ragged.of_bytes(pa.array(texts))
        token_ids = cache.encode(text_bytes, text_bytes.values == words.SPACE)
        assert token_ids.to_lists().to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_rebatch_splits_and_merges_to_target_size():
    arrays = [pa.array(["x" * 96] * count) for count in (500, 1, 1, 1)]
    sizes = [len(array) for array in rebatch_arrays(arrays, 10_000)]
    assert sum(sizes) == 503 and len(sizes) <= 6 and max(sizes) <= 125


def test_filter_does_not_evaluate_udf_twice(documents, capsys):
    def compute_sizes(batches):
        return ({"size": Ragged.of_bytes(texts).lengths} for texts in batches)

    df = with_computed_columns(
        documents({1: "ab", 2: None}), "text", compute_sizes, "size long"
    )
    df.filter("size > 0").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("fan_out", [1_000, 4])
def test_routes_records_to_buckets_in_one_or_two_stages(spark, monkeypatch, fan_out):
    monkeypatch.setattr(buckets, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(buckets, "HELD_RECORDS", 10)
    dtype = np.dtype([("number", "i8")])
    partitioner = buckets.BucketPartitioner(
        dtype, 37, lambda records: records["number"] % 37
    )

    def emit_records(batches):
        return (batch["id"].to_numpy().view(dtype) for batch in batches)

    def sum_by_bucket(batches):
        for bucket, chunks in partitioner.read(batches):
            yield {
                "bucket": [bucket],
                "total": [sum(chunk["number"].sum() for chunk in chunks)],
            }

    bucketed_df = partitioner.fill(spark.range(3000, numPartitions=5), emit_records)
    expected = Counter()
    for number in range(3000):
        expected[number % 37] += number
    totals = map_batches(
        bucketed_df, sum_by_bucket, "bucket long, total long"
    ).collect()
    assert sorted(totals) == sorted(expected.items())
