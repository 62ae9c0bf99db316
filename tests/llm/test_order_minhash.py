"""Test Order MinHash against a reference implementation and check its sensitivity to edits."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperloom.llm.hashing import mix_hash
from paperloom.llm.order_minhash import fingerprint, fingerprint_similarity
from tests.llm.plain import apply_random_edits, generate_words


def seeded_hash(value: int, seed: int = 0) -> int:
    return int(mix_hash(np.uint64([value % 2**64]), seed)[0])


def reference_fingerprint(text: str | None, order: int, num_tuples: int) -> str:
    data = (text or "").encode()
    occurrences = Counter()
    kmers = []
    hex_digest = ""
    for start in range(max(len(data) - 7, 1)):
        packed = int.from_bytes(data[start : start + 8], "little")
        kmer = seeded_hash(packed, min(len(data), 8)) % 2**32
        kmers.append((start, kmer, seeded_hash(occurrences[kmer] << 32 | kmer)))
        occurrences[kmer] += 1
    for tuple_index in range(num_tuples):
        value = multiplier = seeded_hash(tuple_index) % 2**32 | 1
        smallest = sorted(kmers, key=lambda entry: entry[2] * multiplier % 2**32)[
            :order
        ]
        for _, kmer, _ in sorted(smallest):
            value = seeded_hash(value + kmer)
        hex_digest += f"{value % 2**16:04x}"
    return hex_digest


def test_edge_case_rows_match_reference(documents):
    texts = [
        None,
        "",
        "\x00",
        "é",
        "nine byte",
        "ab" * 40,
        "ab" * 41,
        " ".join(generate_words(1, 2_000)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[4])]
    actual = fingerprint(
        documents(rows, fingerprint="clash"), order=3, tuples=8
    ).collect()
    assert (
        len(actual) == len(rows)
        and len({row.fingerprint for row in actual}) >= len(texts) - 2
    )
    assert all(
        row.fingerprint == reference_fingerprint(row.text, 3, 8) for row in actual
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(documents):
    words = generate_words(1, 3_000)
    chunks = [words[start : start + 300] for start in range(0, len(words), 300)]
    variants = {
        "same": words,
        "few edits": apply_random_edits(words, 1, 30),
        "many edits": apply_random_edits(words, 2, 600),
        "other end": words[:1500] + generate_words(3, 1500, "bra cle dri"),
        "moved": sum(reversed(chunks), []),
        "doubled": words * 2,
        "unrelated": generate_words(2, 3_000, "bra cle dri"),
    }
    df = documents(enumerate(map(" ".join, variants.values())), kind=list(variants))
    pairs_df = fingerprint(
        fingerprint(df, tuples=512), F.lit(" ".join(words)), "base", tuples=512
    )
    similarity = dict(
        pairs_df.select("kind", fingerprint_similarity("fingerprint", "base")).collect()
    )

    assert (
        1
        == similarity["same"]
        > similarity["few edits"]
        > 0.85
        > similarity["many edits"]
        > 0.2
    )
    assert 0.1 < similarity["moved"] < 0.5 and similarity["unrelated"] < 0.01
    assert (
        similarity["doubled"] == pytest.approx(1 / 4, abs=0.07)
        and 0.03 < similarity["other end"] < 0.2
    )


def test_empty_input_returns_no_rows(documents):
    assert fingerprint(documents([])).collect() == []
