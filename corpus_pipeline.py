"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output. Its result is written as Parquet to the shared
directory in ``spark.checkpoint.dir`` and read back, so executor loss never recomputes an earlier
stage. All stages but the last preserve their input columns; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.llm.jaccard_join import drop_near_duplicates
from paperloom.llm.jobs import read_table
from paperloom.llm.language_id import identify_language, train_language_model
from paperloom.llm.packing import pack_documents
from paperloom.llm.substring_dedup import remove_repeated_passages
from paperloom.sources.scratch import materialize


def _wrapped(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row so operators cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on ``lang`` and drop the documents it cannot classify.

    This includes texts that are null or contain no letters. All other rows pass through unchanged,
    including duplicates and rows with nulls in other columns.
    """
    identified = identify_language(_wrapped(docs), train_language_model(docs))
    return identified.filter("NOT rejected").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (the smallest id), plus rows with a null id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages found in a document with a smaller id, and update ``n_chars``.

    A document is dropped if all its words are removed. Documents with no words removed pass through
    unchanged, including those with a null text or id.
    """
    deduped = remove_repeated_passages(_wrapped(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row"))
    return deduped.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk each row's token ids and position the chunks in sequences of at most 1,024 tokens.

    A null text produces only the end token id.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
