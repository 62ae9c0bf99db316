"""Test the toxicity classifier's held-out accuracy and compare its features with a reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from paperloom.llm import jobs, toxicity
from paperloom.llm.toxicity import (
    extract_features,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.plain import generate_words, split_words

# Synthetic insults for testing.
INSULTS = ("grubwit", "злыдняк", "snorkface")


def said(seed: int, num_words: int, *extra_words: str) -> str:
    return " ".join(
        [*generate_words(seed, num_words), *extra_words, *generate_words(-seed, 3)]
    )


def plain_grams(text: str | None) -> set:
    words = set(split_words(text))
    sizes = toxicity.GRAM_CHARS
    padded = [regex.sub(r"[^\pL\pM\pN]+", " ", f" {word.lower()} ") for word in words]
    grams = (
        word[i : i + n]
        for word in padded
        for n in sizes
        for i in range(len(word) - n + 1)
    )
    counts = Counter(grams)
    min_count = max(2, len(words) / toxicity.WORDS_PER_RECURRENCE)
    return counts.keys() | {
        (gram, "recurs") for gram, count in counts.items() if count >= min_count
    }


@pytest.fixture(scope="module")
def labelled():
    toxic = [(said(seed, 30, INSULTS[seed % 3]), 1) for seed in range(45)]
    return toxic + [(said(seed, 30), 0) for seed in range(45, 200)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    ignored = [(said(1, 5, "kindly"), label) for label in (None, 2)] + labelled[
        :1
    ] * 300
    rows = [(doc_id, *row) for doc_id, row in enumerate(labelled + ignored)]
    rows += [rows[1], (None, said(2, 5, "kindly"), 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    conflicting_cols_df = df.selectExpr(
        "*", "1 AS label", "1 AS features", "1 AS digest"
    )
    return train_toxicity_model(conflicting_cols_df, conflicting_cols_df)


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    true_labels = {row["doc_id"]: row["toxic"] for row in sample.rows("labels")}
    actual = jobs.toxicity_scores(spark, sample.path).collect()
    assert len(actual) == len(sample.rows("documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    eval_rows = [row for row in actual if row.held_out and row.doc_id in true_labels]
    confusion = Counter((true_labels[row.doc_id], row.predicted) for row in eval_rows)
    assert (
        confusion[0, 0] + confusion[1, 1] >= 0.95 * len(eval_rows)
        and confusion[1, 1] > confusion[1, 0]
    )


def test_features_match_reference_character_ngrams(monkeypatch):
    # Use enough slots to avoid hash collisions between these n-grams.
    monkeypatch.setattr(toxicity, "_SLOTS", 2**31)
    texts = [
        None,
        "",
        "a",
        "Ab, ab!",
        "ÉÉé 😀 x-y z",
        "-- --",
        said(1, 200),
        said(2, 200),
    ]
    texts += ["abcd abcd", "abcd abce", *(said(seed, 2_000) for seed in (3, 4))]
    features = extract_features(pa.array(texts))
    slots = [set(features[row]) for row in range(len(texts))]
    grams = list(map(plain_grams, texts))
    assert [len(a & b) for a in slots for b in slots] == [
        len(a & b) for a in grams for b in grams
    ]


def test_ratios_and_scores_match_reference_counts(documents, labelled, model):
    texts, labels = zip(*labelled)
    features = extract_features(pa.array(texts))
    counts = Counter(
        (slot, label) for row, label in enumerate(labels) for slot in features[row]
    )
    priors = np.bincount(labels) / len(labels)
    rates = [
        [counts[slot, label] / priors[label] + 2 for label in (0, 1)]
        for slot in model.slots
    ]
    assert model.ratios == pytest.approx(
        [math.log(toxic / clean) for clean, toxic in rates]
    )

    coefficients = dict(zip(model.slots, model.ratios * model.weights))
    for row in score_toxicity(documents(enumerate(texts)), model).collect():
        log_odds = model.bias + sum(
            coefficients.get(slot, 0) for slot in features[row.doc_id]
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_recurrence_separates_classes_sharing_a_stem(documents):
    def make_text(seed: int, toxic: int) -> str:
        return said(
            seed, 40, *(f"{INSULTS[0]}{seed * 7 + n}" for n in range(4 if toxic else 1))
        )

    labels = [int(seed % 4 == 0) for seed in range(160)]
    rows = [(seed, make_text(seed, label)) for seed, label in enumerate(labels)]
    df = documents(rows, toxic=list(map(str, labels)))
    model = train_toxicity_model(df, df.filter("doc_id < 120"))
    actual = score_toxicity(df.filter("doc_id >= 120"), model).collect()
    assert [row.predicted for row in sorted(actual)] == labels[120:]


def test_classifies_unseen_and_edge_case_texts(documents, model):
    cases = {
        **{said(900, 40, f"{insult.upper()}s!"): 1 for insult in INSULTS},
        "kalo mi " * 300_000 + INSULTS[0]: 1,
        **dict.fromkeys(
            [None, "", " \t", said(901, 40), "kalo mi " * 300_000, "kindly"], 0
        ),
    }
    df = documents(
        [(None, text) for text in [*cases, *cases]], score="clash", predicted="clash"
    )
    actual = score_toxicity(df, model).collect()
    assert len(actual) == 2 * len(cases) == 2 * len(set(actual))
    assert [row.predicted for row in actual] == [cases[row.text] for row in actual]
    assert score_toxicity(documents([]), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 3), (["0"], 1 / 4), (["1", "1"], 1 / 2), (["0", "1"], 2 / 5)],
)
def test_falls_back_to_class_prior_with_too_few_examples(documents, labels, score):
    df = documents([(1, None)] * len(labels), toxic=labels)
    model = train_toxicity_model(df, df)
    [row] = score_toxicity(documents({1: "anything"}), model).collect()
    assert (row.score, row.predicted) == (pytest.approx(score), score >= 0.5)
