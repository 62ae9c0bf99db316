"""Split batches of texts into words on ASCII whitespace (space and U+0009 to U+000D)."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.llm.ragged import Ragged, lengths_to_offsets

SPACE = 0x20
# Each batch is dictionary-encoded along with all cached words, so it should hold about as many words.
MAX_REMEMBERED_WORDS = 400_000
CACHE_BATCH_BYTES = 3 << 20


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse whitespace to single spaces. Null becomes an empty string."""
    return F.coalesce(
        F.trim(F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " ")), F.lit("")
    )


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch, in order; text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``spelled`` holds each word's bytes with one trailing space. ``positions`` holds each word's
    starting byte offset within its text.
    """

    spelled: Ragged
    offsets: np.ndarray
    positions: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def by_text(self) -> Ragged:
        """Concatenate the word bytes for each text, keeping each word's trailing space."""
        return self.spelled.merged(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode ``spelled``, returning the distinct words and each word's index."""
        encoded = self.spelled.to_binary().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, lower: bool = False) -> WordBatch:
    """Split texts into words, treating nulls as empty. ``lower`` applies ASCII lowercasing first."""
    texts = texts.cast(pa.string()).fill_null("")
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts) if lower else texts, "", " "
    )
    text_bytes = Ragged.of_bytes(padded)
    word_mask = (text_bytes.values != SPACE) & (text_bytes.values - np.uint8(9) > 4)
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, stops = boundaries[0::2], boundaries[1::2]
    word_mask[stops] = True
    word_bytes = Ragged(
        text_bytes.values[word_mask], lengths_to_offsets(stops - starts + 1)
    )
    word_bytes.values[word_bytes.offsets[1:] - 1] = SPACE
    offsets = np.searchsorted(starts, text_bytes.offsets)
    return WordBatch(
        word_bytes,
        offsets,
        starts - np.repeat(text_bytes.offsets[:-1], np.diff(offsets)),
    )


class WordTokenCache:
    """Tokenizes texts word by word, caching each distinct word's token ids until the cache is full."""

    def __init__(self, encode_words: Callable[[pa.Array], Ragged]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = Ragged(np.empty(0, np.int32), np.zeros(1, np.int64))

    def encode(self, texts: Ragged, boundary_mask: np.ndarray) -> Ragged:
        """Return each text's token ids. ``boundary_mask`` marks bytes that must start a new token."""
        boundary_mask = np.append(boundary_mask, True)
        boundary_mask[texts.offsets] = True
        words = Ragged(texts.values, np.flatnonzero(boundary_mask))
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words.to_binary()]).dictionary_encode()
        token_ids = self._ids
        if len(encoded.dictionary) > num_cached:
            token_ids = token_ids.followed_by(
                self._encode_words(encoded.dictionary[num_cached:].cast(pa.string()))
            )
        self._words = encoded.dictionary[:MAX_REMEMBERED_WORDS]
        self._ids = token_ids.head(MAX_REMEMBERED_WORDS)
        ids_by_word = token_ids.take(encoded.indices.to_numpy()[num_cached:])
        return ids_by_word.merged(np.searchsorted(words.offsets, texts.offsets))
