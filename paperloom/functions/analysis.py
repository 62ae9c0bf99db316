"""Text analysis for the full-text index."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.stemming import fold_to_ascii, stem
from paperloom.functions.text import terms

# Standard English stop words for full-text search.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then "
    "there these they this to was will with"
).split()

_WORD_CACHE_SIZE = 500_000


def content_words(text: Column) -> Column:
    """Tokenise the text and remove stop words."""
    return F.filter(terms(text), lambda word: ~word.isin(STOP_WORDS))


def index_terms(text: Column) -> Column:
    """Tokenise, lowercase, drop stop words, stem and fold to ASCII, keeping order and duplicates.

    Stems are cached per task, so the Python cost scales with vocabulary size rather than text
    length, and no vocabulary table has to be shuffled and joined back.
    """

    @F.arrow_udf("array<string>")
    def stem_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[str, str] = {}
        for word_lists in batches:
            if len(cache) > _WORD_CACHE_SIZE:
                cache.clear()
            words = word_lists.flatten().dictionary_encode()
            vocabulary = words.dictionary.to_pylist()
            cache.update(
                {
                    word: fold_to_ascii(stem(word))
                    for word in vocabulary
                    if word not in cache
                }
            )
            stems = pa.array([cache[word] for word in vocabulary], pa.string())
            offsets = pc.subtract(word_lists.offsets, word_lists.offsets[0])
            yield pa.ListArray.from_arrays(offsets, stems.take(words.indices))

    return stem_words(content_words(text))
