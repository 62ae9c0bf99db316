"""Pretrained language model inference in Spark tasks. The caller supplies the model files."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import text
from paperloom.functions.analysis import STOP_WORDS
from paperloom.operators.encoders import TextModel, encode_normalized
from paperloom.operators.partitioning import repartition_if_small, with_column_once
from paperloom.operators.ranking import top_scores

_ARTICLES_PER_VOCABULARY = 256


def load_onnx(folder: str, window: int = 512) -> TextModel:
    """A BERT-style model from ``model.onnx`` and ``tokenizer.json``, with mean pooling.

    A text longer than the model's window is read in several, so all of it counts. This needs the
    optional packages ``onnxruntime`` and ``tokenizers``.
    """
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(f"{folder}/model.onnx", options)
    tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
    tokenizer.no_padding()
    tokenizer.enable_truncation(window)

    def embed_tokens(chunk) -> np.ndarray:
        inputs = {
            "input_ids": chunk.ids,
            "attention_mask": chunk.attention_mask,
            "token_type_ids": chunk.type_ids,
        }
        input_feed = {
            spec.name: np.array([inputs[spec.name]], np.int64)
            for spec in session.get_inputs()
        }
        return session.run(None, input_feed)[0][0]

    def encode(texts: list[str]) -> np.ndarray:
        chunked_texts = (
            (encoding, *encoding.overflowing)
            for encoding in tokenizer.encode_batch(texts)
        )
        return np.stack(
            [
                np.vstack([*map(embed_tokens, chunks)]).mean(axis=0)
                for chunks in chunked_texts
            ]
        )

    return encode


def _candidate_phrases(clause: Column) -> Column:
    """Return a clause's unigrams and bigrams that contain no stop words."""
    words = F.transform(
        text.terms(clause), lambda word: F.when(~word.isin(STOP_WORDS), word)
    )
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.array_compact(F.concat(words, bigrams))


def extract_keyphrases(
    articles: DataFrame, load_model: Callable[[], TextModel], k: int
) -> DataFrame:
    """Return each article's top ``k`` phrases by cosine similarity to its document embedding."""

    @F.arrow_udf("array<double>")
    def score_phrases(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        model = load_model()
        for texts, phrase_lists in batches:
            for start in range(0, len(texts), _ARTICLES_PER_VOCABULARY):
                chunk = phrase_lists.slice(start, _ARTICLES_PER_VOCABULARY)
                phrases = chunk.flatten().dictionary_encode()
                phrase_vectors = encode_normalized(model, phrases.dictionary)
                doc_vectors = encode_normalized(model, texts.slice(start, len(chunk)))
                indices_by_doc = np.split(
                    phrases.indices.to_numpy(), np.cumsum(chunk.value_lengths())[:-1]
                )
                yield pa.array(
                    [
                        phrase_vectors[indices] @ vector
                        for indices, vector in zip(indices_by_doc, doc_vectors)
                    ]
                )

    title = text.clean(F.col("title"))
    abstract = text.clean(F.col("abstract"))
    clauses = F.split(F.concat_ws(". ", title, abstract), r"[.,;:!?()]")
    phrases = F.array_distinct(F.flatten(F.transform(clauses, _candidate_phrases)))
    texts = repartition_if_small(articles).withColumns(
        {"article_id": F.col("id"), "text": text.encoder_input(title, abstract)}
    )
    candidates = with_column_once(texts, "phrase", phrases).filter(F.size("phrase") > 0)
    scored = candidates.withColumn("score", score_phrases("text", "phrase")).select(
        "article_id", F.inline(F.arrays_zip("phrase", "score"))
    )
    return top_scores(scored, ["article_id"], "phrase", k)
