"""Test substring deduplication against a reference that indexes every window in a dictionary."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from paperloom.llm import jobs, substring_dedup
from paperloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.plain import (
    apply_random_edits,
    remove_duplicate_spans,
    generate_words,
    split_words,
)


@pytest.mark.parametrize("window", [1, 4, 12])
def test_overlapping_duplicates_match_reference(documents, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "STRETCH", 16)
    monkeypatch.setattr("paperloom.llm.buckets.HELD_RECORDS", 100)
    rng = random.Random(window)
    passage = generate_words(1, 90)
    texts = [rng.choices("ab", k=rng.randrange(60)) for _ in range(60)]
    texts += [
        generate_words(n, n)
        + apply_random_edits(passage[n:], n, n % 4)
        + generate_words(-n, 9)
        for n in range(60)
    ]
    texts = dict(zip(rng.sample(range(-99, 99), len(texts)), map(" ".join, texts)))

    expected = remove_duplicate_spans(texts, window)
    actual = remove_repeated_passages(documents(texts), window).collect()
    assert {row.doc_id: split_words(row.text) for row in actual} == expected
    for row in actual:
        words = split_words(texts[row.doc_id])
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected[row.doc_id]),
        )
        for start, length in reversed(row.removed_spans):
            del words[start : start + length]
        assert words == expected[row.doc_id]


def test_job_matches_reference_on_sample_corpus(spark, sample):
    expected = remove_duplicate_spans(
        {row["doc_id"]: row["text"] for row in sample.rows("documents")}
    )
    actual = jobs.substring_dedup(spark, sample.path).collect()
    assert {row.doc_id: row.kept_sha256 for row in actual} == {
        doc_id: hashlib.sha256(" ".join(words).encode()).hexdigest()
        for doc_id, words in expected.items()
    }
    assert any(0 < row.n_removed < row.n_words for row in actual)


def test_unitigs_split_at_duplicate_span_boundaries(documents):
    df = documents({1: "a b c d e f g", 2: "a b c d e x", 3: "y c d e f g"}).coalesce(1)
    unitigs_df = substring_dedup._build_unitigs(
        substring_dedup._find_repeated_walks(df, window=2)
    )
    assert sorted(unitigs_df.drop("stretch").collect()) == [
        (1, 0, 2),
        (1, 2, 4),
        (1, 4, 6),
    ]


def test_hash_collisions_do_not_remove_text(documents, monkeypatch):
    def constant_hash(hashes, starts, stops, seed=0):
        return np.zeros(len(starts), np.uint64)

    monkeypatch.setattr(substring_dedup, "hash_spans", constant_hash)
    actual = remove_repeated_passages(
        documents({1: "a b c d", 2: "e f g h"}), 2
    ).collect()
    assert [row.n_removed for row in actual] == [0, 0]


def test_handles_edge_case_rows(documents):
    long_text = " ".join(f"w{number}" for number in range(80_000))
    rows = [
        (None, "one two three", "one two three"),
        (1, None, None),
        (2, "", ""),
        (3, "one two three, one two three", "one two three, one two three"),
        (3, "one two three, one two three", "one two three, one two three"),
        (4, " né\none\ttwo  three \n end\n", " né\nend\n"),
        (4, " né\none\ttwo  three \n end\n", " né\nend\n"),
        (4, "same id but another text", "same id but another text"),
        (5, "One two three", "One two three"),
        (6, "x x x x x x", "x x x x x x"),
        (7, "x x x x", ""),
        (8, long_text, long_text),
        (9, f"new {long_text}", "new "),
    ]
    df = documents(rows, paths="kept", owner="kept", n_words="clash")
    actual = remove_repeated_passages(df, 3).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        row[::2] for row in rows
    )
    assert all(
        row.paths == row.owner == "kept" and row.n_words >= row.n_removed
        for row in actual
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []
