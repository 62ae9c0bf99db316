"""Test context mixing on held-out text and the unigram baseline against reference counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paperloom.llm import context_mixing, jobs, word_frequencies
from paperloom.llm.context_mixing import (
    count_grams,
    score_texts,
    text_grams,
    train_context_mixer,
)
from tests.llm.plain import generate_words, split_words

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "A  a\nÉ"),
    (3, "A  a\nÉ"),
    (None, "no id"),
    (4, "\x00 " * 9),
]


def generate_sentences(seed: int, count: int) -> str:
    """Generate synthetic text in which word order matters."""
    rng = random.Random(seed)
    return " ".join(
        " ".join(generate_words(rng.randrange(60), 6)) for _ in range(count)
    )


def reference_ngrams(text: str | None) -> list[int]:
    padded = (
        "\n" * 5 + "".join(f"{word} " for word in split_words(text, lower=True)) + "\n"
    ).encode()
    return [
        int.from_bytes(b"\0\0" + padded[i : i + 6], "little")
        for i in range(len(padded) - 5)
    ]


def reference_bit_contexts(text: str | None):
    """Yield each bit of the text, the preceding bits of its byte, and each predictor's context."""
    for gram in reference_ngrams(text):
        *history, byte = gram.to_bytes(8, "little")[2:]
        word = bytes(history).replace(b"\n", b" ").rpartition(b" ")[2]
        contexts = [*(bytes(history[5 - order :]) for order in range(6)), word]
        for shift in reversed(range(8)):
            yield byte >> shift & 1, (byte + 256) >> (shift + 1), contexts


def reference_score(text: str | None, counts: Counter, model) -> float:
    score = 0.0
    for bit, prefix, contexts in reference_bit_contexts(text):
        bit_counts = [
            (counts[key, prefix, 0], counts[key, prefix, 1])
            for key in enumerate(contexts)
        ]
        inputs = [
            *(math.log((ones + 0.1) / (zeros + 0.1)) for zeros, ones in bit_counts),
            1,
        ]
        order5_bin, order4_bin = (
            min(int(math.log1p(2 * sum(bit_counts[order]))), 7) for order in (5, 4)
        )
        logit = (
            model.weights[(order5_bin * 8 + order4_bin) * 2 + (len(contexts[-1]) == 5)]
            @ inputs
        )
        logit += model.refinements[prefix * 24 + int(min(max(logit + 12, 0), 23))]
        score -= math.log10(1 + math.exp(-logit if bit else logit))
    return score


def test_counts_all_ngrams_in_all_rows(documents, monkeypatch):
    monkeypatch.setattr("paperloom.llm.buckets.HELD_RECORDS", 50)
    rows = EDGE_CASE_ROWS + [(n, generate_sentences(n, 20)) for n in range(30)]
    count_rows = count_grams(documents(rows)).collect()
    actual = [(gram % 2**64, count) for row in count_rows for gram, count in zip(*row)]
    expected = Counter(gram for _, text in rows for gram in reference_ngrams(text))
    assert sorted(actual) == sorted(expected.items())


def test_model_is_normalized_and_scores_in_domain_text_higher(documents, monkeypatch):
    monkeypatch.setattr(context_mixing, "SHARD_GRAMS", 2_000)
    model = train_context_mixer(
        documents({n: generate_sentences(n, 50) for n in range(100)}), 18
    )
    for gram in [*reference_ngrams("kalo mi"), 12345 << 16]:
        continuations = np.uint64(gram % 2**56) | np.arange(256, dtype=np.uint64) << 56
        assert (2 ** -model.costs(continuations)).sum() == pytest.approx(1, abs=1e-4)

    unseen = generate_sentences(999, 100)
    shuffled = " ".join(random.Random(0).sample(unseen.split(), 600))
    texts = [unseen, shuffled, " ".join(generate_words(1, 600, "qw xj 7 z"))]
    rows = [*enumerate(texts, 10), (13, generate_sentences(5, 40_000)), *EDGE_CASE_ROWS]
    scored = score_texts(documents(rows, score="clash"), model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        costs = model.costs(np.uint64(reference_ngrams(row.text)))
        assert row.score == pytest.approx(-costs.sum() * math.log10(2))
        assert row.bits_per_byte == pytest.approx(costs.mean())
    bits = {row.doc_id: row.bits_per_byte for row in scored}
    assert bits[10] < 1 and 1.5 * bits[10] < bits[11] < bits[12]

    learner = context_mixing._OnlineLearner()
    untrained = type(model)(model.slots, *learner.merged(learner.knowledge()))
    assert (
        bits[10] < 0.95 * untrained.costs(text_grams(pa.array([unseen])).values).mean()
    )


@pytest.mark.parametrize(
    ("options", "split"),
    [
        ({}, 2_048),
        ({"frequent_bits": 8}, 2_048),
        ({"frequent_bits": 0}, 2_048),
        ({}, 20),
    ],
)
def test_scores_use_exact_per_context_counts(documents, monkeypatch, options, split):
    monkeypatch.setattr(context_mixing, "SHARD_GRAMS", 2_000)
    monkeypatch.setattr(context_mixing, "SPLIT_CONTEXTS", split)

    def generate_noise(seed: int) -> str:
        """Generate random text in which nearly every long context is unique."""
        return "".join(random.Random(seed).choices("abcdefghijklmnop\x00é語  ", k=400))

    train_rows = EDGE_CASE_ROWS + [
        (n, f"{generate_sentences(n, 5)} {generate_noise(n)}") for n in range(10, 40)
    ]
    counts = Counter(
        (key, prefix, bit)
        for _, text in train_rows
        for bit, prefix, contexts in reference_bit_contexts(text)
        for key in enumerate(contexts)
    )
    model = train_context_mixer(documents(train_rows), **options)
    rows = [
        *train_rows[:9],
        (50, generate_noise(50)),
        (51, generate_sentences(51, 5)),
        (52, "#unseen# " * 30),
    ]
    scored = score_texts(documents(rows, digest="kept", row="kept"), model).collect()
    assert Counter(row[:4] for row in scored) == Counter(
        (*row, "kept", "kept") for row in rows
    )
    expected = [reference_score(row.text, counts, model) for row in scored]
    assert [row.score for row in scored] == pytest.approx(expected)


def test_short_context_counts_stay_bounded_for_high_entropy_text(
    documents, monkeypatch
):
    monkeypatch.setattr(context_mixing, "SPLIT_CONTEXTS", 4)
    # The random texts cover nearly all 46,656 trigrams of this alphabet.
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789"
    random_texts = {
        n: "".join(random.Random(n).choices(alphabet, k=20_000)) for n in range(10)
    }
    short_contexts = train_context_mixer(documents(random_texts)).slots.short
    assert short_contexts.is_split.sum() == 4
    assert sum(len(keys) for keys, _ in short_contexts.counts) < 2_000


def test_job_matches_reference_word_counts(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(word_frequencies, "MAX_FREQUENT_WORDS", 40)
    rows = EDGE_CASE_ROWS + [(n, " ".join(generate_words(n, 50))) for n in range(5, 80)]
    documents(rows, digest="clash").write.parquet(str(tmp_path / "documents.parquet"))

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    tokens = {doc_id: [*split_words(text, lower=True), None] for doc_id, text in rows}
    counts = Counter(
        token
        for doc_id, _ in rows
        if not is_held_out(doc_id)
        for token in tokens[doc_id]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    actual = jobs.language_model_scores(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        freqs = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            is_held_out(row.doc_id),
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / total) for c in freqs)
        )
        assert -math.inf < row.score < 0


def test_empty_corpus_yields_uniform_models(documents):
    model = train_context_mixer(documents([]), 12)
    corpus = word_frequencies.count_words(documents([]))
    df = documents({1: "new words"}, row="kept", rare="kept")
    assert score_texts(df, model).first().bits_per_byte == pytest.approx(8)
    assert word_frequencies.score_by_frequency(df, corpus).collect() == [
        (1, "kept", "kept", 3, 0, pytest.approx(0))
    ]
    assert score_texts(documents([]), model).collect() == []
    assert word_frequencies.score_by_frequency(documents([]), corpus).collect() == []
