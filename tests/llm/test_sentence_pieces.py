"""Test the batched Viterbi search against the SentencePiece library."""

import os
import random
import string
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from paperloom.llm import jobs, sentence_pieces
from paperloom.llm.sentence_pieces import DEFAULT_MODEL, PieceEncoder
from tests.llm.plain import generate_words

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    " " * 47 + "x\r\n\ty",
    "日本語のテキスト 😀 \x00 \U000e0001",
    "<s> is ordinary text </s> <0x41>",
    "a" * 700,
    " ".join(generate_words(1, 30_000)),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def encoder(library):
    return PieceEncoder.of(library)


def test_token_ids_match_library_and_round_trip(documents, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    encoded_df = sentence_pieces.encode(
        documents(rows, ids="clash", other="kept"), verify=True
    )
    actual = sentence_pieces.decode(
        encoded_df.withColumnRenamed("text", "given")
    ).collect()

    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == library.encode(row.given or "") and row.n_tokens == len(
            row.ids
        )
        assert (row.text, row.round_trip, row.other) == (row.given or "", True, "kept")


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(259, 31_999) | st.text(" ae=.\r語😀\U000e0001"), min_size=1)
)
def test_segmentation_matches_bpe_for_arbitrary_pieces(library, encoder, parts):
    text = "x" + "".join(
        p if isinstance(p, str) else library.decode([p]) for p in parts
    )
    ids = encoder.encode_words(pa.array([library.normalize(text)]))
    assert ids.values.tolist() == library.encode(text)


def test_encodes_million_character_word_within_time_limit(library, encoder):
    word = "".join(random.Random(0).choices(string.ascii_lowercase, k=1_000_000))
    start_time = time.process_time()
    ids = encoder.encode_words(pa.array([library.normalize(word)]))
    assert time.process_time() - start_time < 20
    assert ids.values.tolist() == library.encode(word)


def test_job_matches_library_on_sample_corpus(spark, sample, library):
    expected = {
        row["doc_id"]: library.encode(row["text"]) for row in sample.rows("documents")
    }
    actual = jobs.sentence_piece_ids(spark, sample.path).collect()
    assert {row.doc_id: row.ids for row in actual} == expected


def test_unigram_model_finds_best_path_and_handles_unknown_spans(documents, tmp_path):
    # Synthetic vocabulary in which the longest match is not the best segmentation.
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.1,
        "c": -9,
        "▁a": -2.5,
        "▁ab": -2.7,
        "bc": -1.3,
        "ab": -4,
    }
    model = sentencepiece_model_pb2.ModelProto()
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    path = tmp_path / "tiny.model"
    path.write_bytes(model.SerializeToString())
    library = SentencePieceProcessor(model_file=str(path))

    texts = ["abc", "ab  abcab cab", "a??b ?", ""]
    for row in sentence_pieces.encode(
        documents(enumerate(texts)), path.as_uri()
    ).collect():
        assert row.ids == library.encode(row.text)
    assert library.encode("abc", out_type=str) == ["▁a", "bc"]


def test_decode_handles_special_invalid_and_null_ids(spark, library):
    word_id = library.piece_to_id("▁the")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    cases = {
        (1, word_id, 2): "the",
        (word_id, invalid_byte_id): "the�",
        (word_id, -5, None): "the ⁇  ⁇ ",
    }
    rows = [(list(ids), text) for ids, text in cases.items()] + [(None, ""), ([], "")]
    decoded_df = sentence_pieces.decode(
        spark.createDataFrame(rows, "ids array<int>, wanted string")
    )
    assert [row.text for row in decoded_df.collect()] == [text for _, text in rows]


def test_empty_input_returns_no_rows(documents):
    assert sentence_pieces.encode(documents([])).collect() == []
