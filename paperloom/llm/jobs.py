"""Jobs that run the corpus operators on a directory of tables with production settings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.llm import packing, sentence_pieces, vector_approximation
from paperloom.llm.context_mixing import score_texts, train_context_mixer
from paperloom.llm.filter_audit import audit_corpus
from paperloom.llm.html_extraction import bootstrap_extractor, extract_main_text
from paperloom.llm.jaccard_join import near_duplicate_groups
from paperloom.llm.language_id import identify_language, train_language_model
from paperloom.llm.substring_dedup import remove_repeated_passages
from paperloom.llm.toxicity import score_toxicity, train_toxicity_model
from paperloom.llm.word_frequencies import count_words, score_by_frequency
from paperloom.llm.words import normalize_whitespace
from paperloom.operators.partitioning import lookup
from paperloom.session import configure
from paperloom.sources.files import escape_glob

# DuckDB SQL equivalent of ``exact_top_k``.
TOP_INNER_PRODUCTS_SQL = """
WITH fixed AS (
    SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, item.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(query.vector, item.vector)]), 0) AS score
    FROM fixed AS query JOIN fixed AS item ON query.vec_id <> item.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, CAST(score AS BIGINT) AS score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from ``data_dir``."""
    return configure(spark).read.parquet(f"{escape_glob(str(data_dir))}/{name}.parquet")


def held_out(num_folds: int) -> Column:
    """Return whether a document hashes to the one fold of ``num_folds`` held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "ids", "round_trip")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, bootstrap_extractor(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages; return the removed spans and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 1,024-token sequence.

    Token ids are replaced with a checksum to avoid shuffling them.
    """
    documents = read_table(spark, data_dir, "documents")
    pieces = (
        packing.token_pieces(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.place_pieces(pieces, packing.shard_count(documents))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(5)
    )
    model = train_language_model(documents.filter("NOT held_out"))
    predictions = identify_language(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every 50th ``vec_id``.

    Components are quantized in steps of 1/256, so scores are exact and identical across machines.
    """

    def quantize(component: Column) -> Column:
        is_finite = F.abs(component) < math.inf
        return F.when(is_finite, F.floor(256 * component.cast("double")))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    index = vector_approximation.build_approximation_file(vectors)
    matches = vector_approximation.search(index, queries, k=5)
    return matches.withColumn("score", F.col("score").try_cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with context mixing and a unigram baseline.

    Both models are trained on 90% of the documents.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        held_out(10).alias("held_out"),
        F.md5(F.coalesce("text", F.lit(""))).alias("digest"),
    )
    training = documents.filter("NOT held_out")
    word_counts = count_words(training)
    baseline = score_by_frequency(documents.select("digest", "text"), word_counts)
    scored = score_texts(documents, train_context_mixer(training))
    return lookup(scored, baseline.dropDuplicates(["digest"]), ["digest"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(word_counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five quality filters remove per source and step, for every filter ordering."""
    return audit_corpus(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(5))
    scored = score_toxicity(documents, train_toxicity_model(documents, labels))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")
