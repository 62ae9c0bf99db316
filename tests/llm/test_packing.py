"""Test that sequence packing preserves every token and matches reference best-fit bin packing."""

import os
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paperloom.llm import jobs, packing
from tests.llm.plain import generate_words


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / packing.DEFAULT_TOKENIZER).read_text(
        "utf-8"
    )


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return packing._ByteLevelEncoder(definition, packing._space_endings())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.none() | st.text("ast'.,!1é語  \n\n\t\x1c\x85\xa0 "), min_size=1))
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_lists().to_pylist() == list(map(ids_of, texts))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bin_packer_selects_best_fit_and_closes_fullest_bin(sizes, max_open_bins):
    packer, open_loads, loads = packing.BinPacker(20, max_open_bins), [], Counter()
    for size in sizes:
        load = max((load for load in open_loads if load + size <= 20), default=0)
        bin_id, offset = packer.place(size)
        assert offset == load == loads[bin_id]
        loads[bin_id] += size
        if load:
            open_loads.remove(load)
        if load + size < 20:
            open_loads = [*sorted(open_loads)[: max_open_bins - 1], load + size]
        assert packer.open == len(open_loads)


def test_sequences_contain_every_piece_without_gaps(documents, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 200)
    rows = [(n, " ".join(generate_words(n, n % 40))) for n in range(500)]
    rows += [
        (7, rows[7][1]),
        (None, "no id"),
        (-1, None),
        (-2, " ".join(generate_words(0, 20_000))),
    ]
    rows += [(-3, " a" * 63), (-4, " a" * 64), (-5, "<|endoftext|>")]
    packed_df = packing.pack_documents(
        documents(rows, length="clash"), None, 64, open_bins=100
    )
    sequences = packing.assemble_sequences(packed_df.coalesce(1)).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*ids_of(text), packing.END_ID]
        for piece, stop in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            expected[doc_id, piece, tuple(ids[max(stop - 64, 0) : stop])] += 1
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        position = 0
        for offset, length, doc_id, piece in sequence.pieces:
            assert offset == position
            position += length
            actual[doc_id, piece, tuple(ids[offset:position])] += 1
        assert position == len(ids) == sequence.length <= 64
    assert actual == expected
    assert len(sequences) <= 1.02 * sum(sequence.length for sequence in sequences) / 64


def test_piece_start_is_token_offset_in_document(documents):
    pieces_df = packing.token_pieces(documents({1: " a" * 2050})).select(
        "piece", "start", "length"
    )
    assert sorted(pieces_df.collect()) == [(0, 0, 3), (1, 3, 1024), (2, 1027, 1024)]


def test_empty_input_returns_no_rows(documents):
    assert packing.pack_documents(documents([])).collect() == []


def test_packing_plan_matches_sample_token_ids(spark, sample, ids_of):
    ids = {row["doc_id"]: [*ids_of(row["text"]), 2] for row in sample.rows("documents")}
    pieces = jobs.packing_plan(spark, sample.path).collect()
    assert sum(row.length for row in pieces) == sum(map(len, ids.values()))
    for row in pieces:
        packed = struct.pack(
            f"<{row.length}I", *ids[row.doc_id][row.start :][: row.length]
        )
        assert row.ids_crc32 == zlib.crc32(packed) and row.offset + row.length <= 1_024
