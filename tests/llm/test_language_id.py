"""Test language identification accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from paperloom.llm import jobs
from paperloom.llm.language_id import (
    MAX_LANGUAGES,
    _hash_subwords,
    identify_language,
    train_language_model,
)
from tests.llm.plain import generate_words

# Synthetic languages; the last two share most of their syllables.
SYLLABLES = {
    "aa": "ка ло ми ну пе",
    "bb": "ta ri so ne du wh",
    "cc": "ta ri so ne du ñé",
}


def said(lang: str, seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words, SYLLABLES[lang]))


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    true_labels = {row["doc_id"]: row["lang"] for row in sample.rows("documents")}
    actual = jobs.language_id(spark, sample.path).collect()
    correct = [
        row.lang_pred == true_labels[row.doc_id] for row in actual if row.held_out
    ]
    assert len(actual) == len(true_labels) and sum(correct) >= 0.98 * len(correct) > 100
    assert sum(row.rejected for row in actual) <= 0.01 * len(actual)


def test_rejects_ambiguous_texts_and_handles_edge_cases(documents):
    langs = [*SYLLABLES] * 60
    rows = [(n, said(lang, n, 40)) for n, lang in enumerate(langs)]
    edge_case_rows = [(None, None), (1, "12 34"), (2, "no label")]
    model = train_language_model(
        documents(rows + edge_case_rows, lang=[*langs, "aa", "dd", None]), steps=4000
    )
    assert model.languages == tuple(SYLLABLES)

    cases = {
        **{said(lang, 999, 30): (lang, False) for lang in SYLLABLES},
        said("aa", 5, 9).upper(): ("aa", False),
        said("bb", 1, 300) + " " + said("cc", 2, 60_000): ("cc", False),
        **dict.fromkeys([None, "", " 12, -- ́"], ("und", True)),
    }
    df = documents(
        [(None, text) for text in [*cases, *cases, "tari"]], score="clash", lang="aa"
    )
    *actual, ambiguous = sorted(
        identify_language(df, model).collect(), key=lambda row: row.text == "tari"
    )
    assert len(actual) == 2 * len(cases) == 2 * len(set(actual))
    for row in actual:
        assert (row.lang_pred, row.rejected) == cases[row.text]
        assert row.score == pytest.approx(float(row.lang_pred != "und"), abs=0.1)
    assert (
        ambiguous.rejected
        and ambiguous.lang_pred in ("bb", "cc")
        and ambiguous.score > 0.33
    )


@pytest.mark.parametrize(("labels", "prediction"), [([], "und"), (["xx"], "xx")])
def test_undertrained_model_accepts_text_with_letters(documents, labels, prediction):
    model = train_language_model(documents([(1, "word")] * len(labels), lang=labels))
    [row] = identify_language(documents({1: "other"}), model).collect()
    assert (row.lang_pred, row.rejected) == (prediction, False)
    assert identify_language(documents([]), model).collect() == []


def test_raises_on_too_many_labels(documents):
    labels = [f"label {number}" for number in range(MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="More than 2000"):
        train_language_model(documents([(1, "word")] * len(labels), lang=labels))


def test_scores_are_calibrated_and_match_per_word_reference(documents):
    langs = [*SYLLABLES] * 100
    rows = [(n, said(lang, n, 40)) for n, lang in enumerate(langs)]
    model = train_language_model(documents(rows, lang=langs), steps=4000)
    true_labels = np.array(langs * 10)
    texts = [said(lang, -n - 1, 1 + n % 4) for n, lang in enumerate(true_labels)]
    predicted, scores, _ = model.predict(pa.array(texts))
    correct = predicted == true_labels
    accepted = scores >= 0.75
    assert scores[accepted].mean() == pytest.approx(correct[accepted].mean(), abs=0.05)
    assert correct[~accepted].mean() < 0.75

    for text, score in zip(texts[:40], scores):
        subwords = [
            index
            for word in text.split()
            for index in _hash_subwords(pa.array([word]))[0].values
        ]
        logits = sum(model.table[:, index] for index in subwords) @ model.output
        odds = np.exp(
            logits * model.sharpness / (len(subwords) + model.patience)
            + model.log_prior
        )
        assert score == pytest.approx(odds.max() / odds.sum(), abs=1e-5)
