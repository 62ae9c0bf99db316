"""Generate article embeddings with a pluggable encoder."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import text
from paperloom.functions.matrices import to_vectors, normalize_rows
from paperloom.operators.partitioning import repartition_if_small

TextModel = Callable[[list[str]], np.ndarray]

_ENCODE_BATCH_SIZE = 32


@dataclass(frozen=True)
class Encoder:
    """A named function that maps title and abstract columns to a column of unit vectors."""

    name: str
    encode: Callable[[Column, Column], Column]


def encode_normalized(model: TextModel, texts: pa.Array) -> np.ndarray:
    """Encode a non-empty array of texts in batches and L2-normalize the embeddings."""
    offsets = range(0, len(texts), _ENCODE_BATCH_SIZE)
    return normalize_rows(
        np.vstack(
            [
                model(texts.slice(offset, _ENCODE_BATCH_SIZE).tolist())
                for offset in offsets
            ]
        )
    )


def model_encoder(name: str, load_model: Callable[[], TextModel]) -> Encoder:
    """Create an encoder that runs a user-supplied model on ``title [SEP] abstract``.

    ``load_model`` is called once per task. It must return a model that maps a list of texts to a
    matrix with one row per text.
    """

    def encode(title: Column, abstract: Column) -> Column:
        @F.arrow_udf("array<float>")
        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for texts in batches:
                yield to_vectors(encode_normalized(model, texts).astype(np.float32))

        return run_model(text.encoder_input(text.clean(title), text.clean(abstract)))

    return Encoder(name, encode)


def filter_with_text(articles: DataFrame) -> DataFrame:
    return articles.filter(text.has_terms(text.title_and_abstract()))


def embed(articles: DataFrame, encoder: Encoder) -> DataFrame:
    """Compute an embedding for each article that has text."""
    embedding = encoder.encode(F.col("title"), F.col("abstract"))
    encoded = repartition_if_small(filter_with_text(articles)).select(
        "id", embedding.alias("embedding")
    )
    return encoded.select(
        F.col("id").alias("article_id"),
        F.lit(encoder.name).alias("embedding_model"),
        F.size("embedding").alias("embedding_dims"),
        "embedding",
    )
