"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

Pieces are processed one at a time, and each is assigned to the open sequence with the tightest fit.
The number of open sequences is bounded; at the limit, the fullest is closed to make room for a new
one (Csirik and Johnson, 2001). Corpus shards are packed independently, each in constant memory.

Token ids are stored as little-endian uint32 values in a binary column, which a trainer can
memory-map directly.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from paperloom.llm.ragged import Ragged, lengths_to_offsets, ranges
from paperloom.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    cache_per_worker,
    rebatch_arrays,
    with_computed_columns,
)
from paperloom.llm.tokenizer_files import read_tokenizer_file
from paperloom.llm.words import CACHE_BATCH_BYTES, SPACE, WordTokenCache
from paperloom.operators.partitioning import repartition_if_small, unique_column_name

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 2
OPEN_BINS = 8_192
SHARD_DOCUMENTS = 32_768

_LINE_FEED = 0x0A


class BinPacker:
    """Best-fit packer with at most ``max_open_bins`` open bins, numbered in creation order."""

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        # Bit ``n`` is set while some open bin has exactly ``n`` free slots.
        self._bitset = 0
        self._opened = 0
        self.open = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {size}."
            )
        if self._bitset >> size:
            bin_id, free_space = self._take_tightest(size)
        else:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > size:
            if self.open == self._limit:
                self._take_tightest(0)
            self._by_free_space[free_space - size].append(bin_id)
            self._bitset |= 1 << (free_space - size)
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, size: int) -> tuple[int, int]:
        fit_mask = self._bitset >> size
        free_space = size + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bins.pop(), free_space


class _ByteLevelEncoder:
    """Byte-level BPE encoder that caches token ids so each distinct word is tokenized once."""

    def __init__(self, tokenizer_json: str, whitespace_suffixes: np.ndarray):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        [(self._space_symbol, _)] = self._split(" ")
        self._space_endings = whitespace_suffixes
        self._memo = WordTokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        data = Ragged.of_bytes(texts)
        return self._memo.encode(data, self._cuts(data))

    def _cuts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of bytes before which the pre-tokenizer always splits, whatever follows.

        These boundaries are the start of whitespace, punctuation after a letter, and a letter after
        a single line feed.
        """
        data = texts.values
        previous = np.roll(texts.values, 1)
        is_boundary = ((data == SPACE) | (data == _LINE_FEED)) & (previous > SPACE)
        positions = np.flatnonzero(is_boundary & (previous > 0x7F))
        suffixes = data[positions - 2].astype(np.uint16) << 8 | previous[positions]
        is_boundary[positions[np.isin(suffixes, self._space_endings)]] = False
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary |= is_letter & (previous == _LINE_FEED) & np.roll(is_boundary, 1)
        return is_boundary | (data > SPACE) & (data < ord("0")) & np.roll(is_letter, 1)

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Call the pre-tokenizer and BPE model directly to avoid the cost of offset tracking."""
        ids, offsets = [], [0]
        for word in words.to_pylist():
            if word.isascii() and word.removeprefix(" ").isalpha():
                ids += [
                    token.id
                    for token in self._merge(word.replace(" ", self._space_symbol))
                ]
            else:
                ids += [
                    token.id
                    for part, _ in self._split(word)
                    for token in self._merge(part)
                ]
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.int32), np.array(offsets))


def _check_byte_level(tokenizer_json: str) -> None:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    uses_regex = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if not uses_regex or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
        raise ValueError(
            "Packing needs a byte-level tokenizer that leaves the text as it is."
        )


def _space_endings() -> np.ndarray:
    """Return the last two UTF-8 bytes of each non-ASCII whitespace character."""
    spaces = filter(str.isspace, map(chr, range(0x80, sys.maxunicode + 1)))
    return np.array([int.from_bytes(space.encode()[-2:]) for space in spaces])


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces that fit a sequence.

    Columns: ``doc_id, piece`` (zero-based), ``start`` (token offset), ``length, ids``. Only
    documents longer than a sequence are split: the remainder comes first, then full-length pieces.
    The default tokenizer is loaded from ``TOKENIZER_DIR``. Special-token strings are encoded as
    ordinary text.

    A null text is treated as empty and produces only ``end_id``. Each row is processed
    independently, even if its id is null or duplicated. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer_json = read_tokenizer_file(
        spark, tokenizer_path, DEFAULT_TOKENIZER
    ).decode()
    _check_byte_level(tokenizer_json)
    get_encoder = cache_per_worker(
        spark, partial(_ByteLevelEncoder, tokenizer_json, _space_endings())
    )

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for rows in rebatch_arrays(
            (batch.to_struct_array() for batch in batches), CACHE_BATCH_BYTES
        ):
            encoded = get_encoder().encode(rows.field("text"))
            ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype("<u4")
            counts = encoded.lengths // sequence_length + 1
            row_indices = np.repeat(np.arange(len(rows)), counts)
            piece_indices = ranges(0, counts)
            stops = (
                encoded.lengths[row_indices] % sequence_length
                + 1
                + piece_indices * sequence_length
            )
            lengths = np.minimum(stops, sequence_length)
            yield {
                "doc_id": rows.field("doc_id").take(row_indices),
                "piece": piece_indices,
                "start": stops - lengths,
                "length": lengths,
                "ids": Ragged(ids, lengths_to_offsets(lengths)).to_binary(),
            }

    texts = repartition_if_small(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    )
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def shard_count(documents: DataFrame) -> int:
    """Return the number of shards needed to pack the documents."""
    return max(1, math.ceil(documents.count() / SHARD_DOCUMENTS))


def place_pieces(
    pieces: DataFrame,
    num_shards: int,
    sequence_length: int = SEQUENCE_LENGTH,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``; pieces in a sequence are contiguous.

    Pieces are partitioned round-robin across shards, regardless of id. Each shard is processed in
    hash buckets of about ``open_bins`` documents, longest piece first within each bucket, so that
    short pieces fill the space left by long ones. Ties are broken by ``doc_id`` and ``piece``.
    Existing columns are preserved unless an output column has the same name.
    """
    if open_bins < 1:
        raise ValueError("At least one bin must be open.")

    def pack_partition(batches: Iterator[pa.StructArray]) -> Iterator[Columns]:
        packer = BinPacker(sequence_length, open_bins)
        for lengths, shard_ids in (rows.flatten() for rows in batches):
            bin_ids, offsets = np.array(
                [packer.place(length) for length in lengths.to_pylist()]
            ).T
            yield {
                "sequence_id": bin_ids * num_shards + shard_ids.to_numpy(),
                "offset": offsets,
            }

    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(SHARD_DOCUMENTS / open_bins)))
    sorted_pieces = pieces.repartition(num_shards).sortWithinPartitions(
        bucket, F.desc("length"), "doc_id", "piece"
    )
    shard_column = unique_column_name(pieces, "shard")
    sharded = sorted_pieces.withColumn(shard_column, F.spark_partition_id())
    inputs = F.struct("length", shard_column)
    # Keep batches small because Spark buffers the other columns until a batch is placed.
    placed = with_computed_columns(
        sharded, inputs, pack_partition, "sequence_id long, offset long", 16 * 1024
    )
    return placed.drop(shard_column)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Run ``token_pieces`` followed by ``place_pieces``. Empty input produces empty output."""
    pieces = token_pieces(documents, tokenizer_path, sequence_length)
    return place_pieces(pieces, shard_count(documents), sequence_length, open_bins)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length`` and the layout of its ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
    )
    return placed.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.sum("length").alias("length"),
        sorted_pieces.alias("pieces"),
    )
