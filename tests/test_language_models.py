"""Tests for jobs that run a user-supplied language model, using a stub embedding lookup model."""

import numpy as np
import pytest

from paperloom.plans import enrich
from tests.helpers import Tables

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

TOKEN_EMBEDDINGS = {
    "[UNK]": [0, 0, 0],
    "gene": [1, 0, 0],
    "editing": [0, 1, 0],
    "weather": [0, 0, 1],
}


def encode_protobuf(*fields) -> bytes:
    """Encode ``(field number, integer or bytes)`` pairs as a protobuf message."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    return b"".join(
        (
            encode_varint(8 * field_number) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
        )
        for field_number, value in fields
    )


@pytest.fixture
def model_dir(tmp_path):
    """Write an ONNX model with one Gather node and its tokenizer, and return their directory."""
    weights = np.array(list(TOKEN_EMBEDDINGS.values()), np.float32)
    float32, int64 = (
        encode_protobuf((1, encode_protobuf((1, code)))) for code in (1, 7)
    )
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, b"table"), (1, b"input_ids"), (2, b"hidden"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            encode_protobuf(
                (1, 4), (1, 3), (2, 1), (8, b"table"), (9, weights.tobytes())
            ),
        ),
        (11, encode_protobuf((1, b"input_ids"), (2, int64))),
        (12, encode_protobuf((1, b"hidden"), (2, float32))),
    )
    (tmp_path / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    vocabulary = {token: token_id for token_id, token in enumerate(TOKEN_EMBEDDINGS)}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocabulary, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path)


def test_embeddings_include_text_beyond_context_window(spark, tmp_path, model_dir):
    articles = [
        {"id": "long", "title": "gene " * 600, "abstract": "weather " * 800},
        {"id": "none"},
    ]
    tables = Tables.create(tmp_path / "data", articles_raw=articles)
    vectors_df = enrich.transformer_embeddings(
        spark, tables.path, model="toy", model_dir=model_dir
    )
    assert vectors_df.collect() == [("long", "toy", 3, pytest.approx([0.6, 0, 0.8]))]


def test_keyphrases_are_ranked_by_similarity_to_text(spark, tmp_path, model_dir):
    articles = [
        {
            "id": "a",
            "title": "gene editing in the weather",
            "abstract": "gene, gene editing",
        },
        {"id": "b", "title": "the"},
    ]
    tables = Tables.create(tmp_path / "data", articles_raw=articles[:1])
    tables.land("articles_raw", articles[1:])
    phrases_df = enrich.transformer_keyphrases(
        spark, tables.path, model_dir=model_dir
    ).orderBy("rank")
    assert [row.phrase for row in phrases_df.collect()] == [
        "gene editing",
        "gene",
        "editing",
        "weather",
    ]
