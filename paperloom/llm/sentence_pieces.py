"""SentencePiece encoding and decoding using a batched Viterbi search.

Texts are split into words, and the lattices of a batch's distinct words are searched in lockstep,
one character per step. Substring hashes are looked up in the sorted piece keys, and a vectorised
argmax stores the best last piece of every prefix as its backpointer.

For a unigram model the best path is the one with the highest score. A BPE model has no such
objective, but its output is the only path on which no two adjacent pieces would have been merged
differently. Masking out the other transitions makes the same search return exactly that output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from paperloom.llm.hashing import mix_hash
from paperloom.llm.ragged import Ragged, find_sorted, lengths_to_offsets, ranges
from paperloom.llm.tasks import Columns, with_computed_columns
from paperloom.llm.tokenizer_files import read_tokenizer_file
from paperloom.llm.words import CACHE_BATCH_BYTES, WordTokenCache
from paperloom.operators.partitioning import repartition_if_small

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_LATTICE_CHARS = 200_000
_NO_PIECE = -1


def _code_points(strings: pa.Array) -> Ragged:
    text = Ragged.of_bytes(strings).values.tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return Ragged(code_points, lengths_to_offsets(pc.utf8_length(strings).to_numpy()))


def _last_merge(piece: str, scores: dict[str, float]) -> list[str]:
    """Apply BPE to a piece's text and return the symbols, stopping before the final merge."""
    symbols, prev_score = list(piece), np.inf
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -np.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(pair_scores)
        if best_score > prev_score:
            raise ValueError(
                f"The piece {piece!r} is built by merges that are out of order."
            )
        if len(symbols) == 2 or best_score == -np.inf:
            break
        idx = pair_scores.index(best_score)
        prev_score = best_score
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return symbols


def _lattice_segments(lattice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split at boundaries that no piece spans; return segment starts and lengths, longest first."""
    positions = np.arange(len(lattice))
    lookbacks = lattice.shape[1] - 1 - (lattice[:, ::-1] != _NO_PIECE).argmax(axis=1)
    starts = np.flatnonzero(
        np.minimum.accumulate((positions - lookbacks)[::-1])[::-1] == positions
    )
    lengths = np.diff(starts, append=len(lattice))
    longest_first = np.argsort(-lengths, kind="stable")
    return starts[longest_first], lengths[longest_first]


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


@dataclass(frozen=True)
class PieceEncoder:
    """An encoder backed by arrays indexed by piece id, each with an extra ``_NO_PIECE`` entry.

    ``keys`` holds the sorted hashes of all piece prefixes, and ``key_ids`` the id of the piece each
    one matches exactly, if any. ``halves`` holds each piece's BPE merge pair, and is ``None`` for a
    unigram model.
    """

    keys: np.ndarray
    key_ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray
    halves: np.ndarray | None
    byte_ids: np.ndarray | None
    unknown: int

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> "PieceEncoder":
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        vocab = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        }
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab):
            raise ValueError(
                "Models whose pieces span several words are not supported."
            )
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in vocab.items()
        }
        merges = (
            None
            if _is_unigram(processor)
            else np.full((len(processor) + 1, 2), _NO_PIECE)
        )
        for piece in scores if merges is not None else ():
            symbols = _last_merge(piece, scores)
            if len(symbols) == 2:
                merges[vocab[piece]] = [
                    processor.piece_to_id(symbol) for symbol in symbols
                ]
            elif len(symbols) > 2:
                del vocab[piece]

        ids = np.array(list(vocab.values()))
        chars = _code_points(pa.array(list(vocab)))
        hashes = mix_hash(chars.values)
        prefix_ids = np.full(len(chars.values), _NO_PIECE, np.int32)
        for length in range(1, chars.lengths.max()):
            positions = chars.offsets[:-1][chars.lengths > length] + length
            hashes[positions] = mix_hash(
                hashes[positions - 1] + chars.values[positions]
            )
        prefix_ids[chars.offsets[1:] - 1] = ids
        pieces_first = np.argsort(-prefix_ids)
        keys, unique_indices = np.unique(hashes[pieces_first], return_index=True)

        # As in SentencePiece, an unknown character scores 10 less than the lowest-scoring piece.
        scores_by_id = np.full(len(processor) + 1, min(scores.values()) - 10)
        scores_by_id[ids], scores_by_id[_NO_PIECE] = [
            scores[piece] for piece in vocab
        ], -np.inf
        lengths = np.ones(len(processor) + 1, np.int64)
        lengths[ids] = chars.lengths
        byte_ids = np.int32(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        byte_fallback = None if processor.unk_id() in byte_ids else byte_ids
        key_ids = prefix_ids[pieces_first][unique_indices]
        return cls(
            keys,
            key_ids,
            scores_by_id,
            lengths,
            merges,
            byte_fallback,
            processor.unk_id(),
        )

    def encode_words(self, words: pa.Array) -> Ragged:
        """Encode each normalised word as piece ids."""
        chars = _code_points(words)
        longest_first = np.argsort(-chars.lengths, kind="stable")
        chunk_ids = np.cumsum(chars.lengths[longest_first]) // _LATTICE_CHARS
        ids = Ragged(np.empty(0, np.int32), np.zeros(1, np.int64))
        for rows in np.split(longest_first, np.flatnonzero(np.diff(chunk_ids)) + 1):
            ids = ids.followed_by(self._search(chars.take(rows)))
        return ids.take(np.argsort(longest_first))

    def _lattice(self, words: Ragged) -> np.ndarray:
        """Build the lattice: ``[c, n]`` is the piece spanning characters ``c - n`` to ``c``."""
        lattice = np.full((len(words.values), self.lengths.max()), _NO_PIECE, np.int32)
        ends = np.arange(len(words.values))
        hashes = np.zeros(len(words.values), np.uint64)
        has_next_char = np.ones(len(ends), bool)
        has_next_char[words.offsets[1:] - 1] = False
        for lookback in range(lattice.shape[1]):
            hashes = mix_hash(hashes + words.values[ends])
            key_idx = find_sorted(self.keys, hashes)
            lattice[ends, lookback] = np.where(
                key_idx >= 0, self.key_ids[key_idx], _NO_PIECE
            )
            can_extend = (key_idx >= 0) & has_next_char[ends]
            ends = ends[can_extend] + 1
            hashes = hashes[can_extend]
        lattice[lattice[:, 0] == _NO_PIECE, 0] = self.unknown
        return lattice

    def _merged_across(
        self,
        left: np.ndarray,
        right: np.ndarray,
        boundaries: np.ndarray,
        lattice: np.ndarray,
    ) -> np.ndarray:
        """Check whether BPE would merge across the boundary of two pieces before building both.

        Their merges are undone in reverse order. At each step, the two symbols at the boundary must
        not form a piece that outranks the merge just undone. Ties go to the leftmost merge.
        """
        merge_scores = np.where(self.lengths > 1, self.scores, np.inf)
        is_merged = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        threshold = np.full(len(left), -np.inf)
        while len(pairs):
            lookback = self.lengths[left] + self.lengths[right] - 1
            spanning_ids = lattice[
                boundaries + self.lengths[right] - 1, lookback % lattice.shape[1]
            ]
            would_merge = (self.scores[spanning_ids] > threshold) & (
                lookback < lattice.shape[1]
            )
            is_merged[pairs[would_merge]] = True
            active = np.flatnonzero(~would_merge & (lookback > 1))
            left = left[active]
            right = right[active]
            boundaries = boundaries[active]
            pairs = pairs[active]
            left_score = merge_scores[left]
            right_score = merge_scores[right]
            undo_left = left_score < right_score
            threshold = np.where(
                undo_left, left_score, np.nextafter(right_score, -np.inf)
            )
            left = np.where(undo_left, self.halves[left, 1], left)
            right = np.where(undo_left, right, self.halves[right, 0])
        return is_merged

    def _search(self, words: Ragged) -> Ragged:
        """Find the Viterbi path through each word, processing all lattice segments in lockstep."""
        lattice = self._lattice(words)
        starts, lengths = _lattice_segments(lattice)
        best_scores = np.zeros(len(lattice))
        backpointers = np.empty(len(lattice), np.int32)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            ends = starts[:n_active] + step
            pieces = lattice[ends, : step + 1]
            segment, lookback = np.nonzero(pieces[:, :step] != _NO_PIECE)
            boundaries = ends[segment] - lookback
            prefix_scores = best_scores[boundaries - 1]
            if self.halves is not None:
                adjacent_pieces = (
                    backpointers[boundaries - 1],
                    pieces[segment, lookback],
                )
                prefix_scores[
                    self._merged_across(*adjacent_pieces, boundaries, lattice)
                ] = -np.inf
            path_scores = self.scores[pieces]
            path_scores[segment, lookback] += prefix_scores
            best_idx = np.arange(n_active), path_scores.argmax(axis=1)
            best_scores[ends], backpointers[ends] = (
                path_scores[best_idx],
                pieces[best_idx],
            )

        on_path = np.zeros(len(lattice), bool)
        ends = starts + lengths - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self.lengths[backpointers[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        path = Ragged(backpointers, words.offsets).keep(on_path)
        return self._spell_unknown(path, words.values[on_path])

    def _spell_unknown(self, path: Ragged, last_chars: np.ndarray) -> Ragged:
        """Apply byte fallback to unknown characters or, without it, collapse each run to one id."""
        is_unk = path.values == self.unknown
        if self.byte_ids is None:
            return path.keep(
                ~(is_unk & np.roll(is_unk, 1)) | (ranges(0, path.lengths) == 0)
            )
        unk_text = last_chars[is_unk].tobytes().decode("utf-32-le")
        unk_bytes = Ragged.of_bytes(pa.array(list(unk_text), pa.string()))
        counts = np.ones(len(is_unk), np.int64)
        counts[is_unk] = unk_bytes.lengths
        ids = np.repeat(path.values, counts)
        ids[np.repeat(is_unk, counts)] = self.byte_ids[unk_bytes.values]
        return Ragged(ids, lengths_to_offsets(counts)[path.offsets])


@dataclass(frozen=True)
class PieceDecoder:
    """A decoder backed by the surface bytes of all ids, followed by their start-of-text forms."""

    surfaces: Ragged
    unknown: int

    @classmethod
    def of(cls, processor: SentencePieceProcessor) -> "PieceDecoder":
        def get_surface(piece_id: int, at_start: bool) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            if (
                at_start
                or processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
            ):
                return processor.decode([piece_id]).encode()
            return piece.replace(SPACE_MARK, " ").encode()

        ids = range(len(processor))
        surfaces = [
            get_surface(piece_id, at_start)
            for at_start in (False, True)
            for piece_id in ids
        ]
        return cls(Ragged.of_bytes(pa.array(surfaces)), processor.unk_id())

    def decode(self, ids: Ragged) -> pa.Array:
        vocab_size = len(self.surfaces) // 2
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < vocab_size), ids.values, self.unknown
        )
        valid_ids = valid_ids.astype(np.int64)
        non_empty = Ragged(valid_ids, ids.offsets).keep(
            self.surfaces.lengths[valid_ids] > 0
        )
        non_empty.values[non_empty.offsets[:-1][non_empty.lengths > 0]] += vocab_size
        data = (
            self.surfaces.take(non_empty.values).merged(non_empty.offsets).to_binary()
        )
        return pa.array(
            [row.decode(errors="replace") for row in data.to_pylist()], pa.string()
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag the first byte of each run of space markers in normalised UTF-8."""
    first, second, third = SPACE_MARK.encode()
    mask = (
        (data == first) & (np.roll(data, -1) == second) & (np.roll(data, -2) == third)
    )
    mask[3:] &= ~mask[:-3]
    return mask


def encode(
    documents: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Encode ``text`` and add the ``ids`` and ``n_tokens`` columns. No BOS or EOS id is added.

    The model, loaded from ``TOKENIZER_DIR`` by default, supplies the vocabulary and normalises the
    text; user-defined symbols get no special treatment. With ``verify``, the ids are decoded and
    ``round_trip`` indicates whether the result matches the text. It is false where normalisation
    is lossy, as for a literal space marker.

    Rows are encoded independently and without truncation, and empty input gives empty output. A
    null text is treated as empty and has no ids. Ties between paths go to the shorter last piece.
    Existing columns are preserved unless an output column has the same name.
    """
    model = read_tokenizer_file(documents.sparkSession, model_path, DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_proto=model)
    encoder = PieceEncoder.of(processor)
    decoder = PieceDecoder.of(processor) if verify else None

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        normalizer = SentencePieceProcessor(model_proto=model)
        cache = WordTokenCache(encoder.encode_words)
        for batch in batches:
            texts = batch.cast(pa.string()).fill_null("")
            data = Ragged.of_bytes(
                pa.array(normalizer.normalize(texts.to_pylist()), pa.string())
            )
            ids = cache.encode(data, _word_starts(data.values))
            round_trip_ok = pc.equal(decoder.decode(ids), texts) if verify else None
            yield {
                "ids": ids.to_lists(),
                "n_tokens": ids.lengths,
                "round_trip": round_trip_ok,
            }

    schema = "ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(
        repartition_if_small(documents),
        "text",
        encode_batches,
        schema,
        CACHE_BATCH_BYTES,
    )


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    A null list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    model = read_tokenizer_file(df.sparkSession, model_path, DEFAULT_MODEL)
    decoder = PieceDecoder.of(SentencePieceProcessor(model_proto=model))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return ({"text": decoder.decode(Ragged.of_lists(ids))} for ids in batches)

    return with_computed_columns(df, "ids", decode_batches, "text string")
