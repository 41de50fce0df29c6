"""Queries that run each operator on a full table with production parameters. Tables are `<data_dir>/<name>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from tallyflow.llm.bpe import BpeTokenizer, encode_documents
from tallyflow.llm.chunk_dedup import remove_repeated_chunks
from tallyflow.llm.class_model import score_documents, train_class_model
from tallyflow.llm.collocations import find_collocations
from tallyflow.llm.hamming import nearest_codes, sign_code
from tallyflow.llm.jaccard import near_duplicates
from tallyflow.llm.language import identify_languages, train_language_models
from tallyflow.llm.mixing import cycled_weights, plan_mix
from tallyflow.llm.quality import score_quality, train_quality_model
from tallyflow.llm.suffix_dedup import remove_repeats
from tallyflow.llm.warc import read_archive, write_archive
from tallyflow.storage import resolve_job_folder

# DuckDB reference query for the expected records in a WARC archive of `pages`.
WARC_RECORDS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), marked AS (
        SELECT *, CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM marked
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(num_folds: int) -> Column:
    """Assign each document to one of `num_folds` folds by the CRC32 of its id, so any tool can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def load_word_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the word-level BPE tokenizer from `tokenizer_dir` (default: the `TOKENIZER_DIR` environment variable)."""
    return BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix 1.5 times the corpus size, cycling source weights 3, 1, 2, with at most two epochs per source."""
    return plan_mix(docs, cycled_weights(docs, (3, 1, 2)), share=1.5, max_epochs=2)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_weighted_mix(read_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated 400-byte substrings, and return its training `text`.

    The training text keeps the first occurrence of each 50-word passage and drops later duplicates.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(docs, length=400, passage_words=50, keep=["doc_id"]).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        col("passage_kept").cast("string").alias("text"),
        col("passage_n_removed").alias("n_removed_passages"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a class-based trigram model trained with 10% of documents held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(10) == 0
    scores = score_documents(docs, train_class_model(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, with revisit records for duplicate payloads, and read the records back."""
    records = read_archive(
        write_archive(
            read_table(spark, data_dir, "pages"), resolve_job_folder(spark, output_dir)
        )
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by sign-bit Hamming distance for each embedding whose id is divisible by 50."""
    codes = read_table(spark, data_dir, "embeddings").select(
        "vec_id", sign_code(col("embedding")).alias("code")
    )
    return nearest_codes(
        codes.where(col("vec_id") % 50 == 0), codes, 10, id_col="vec_id"
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages within and across documents, keeping the first occurrence."""
    deduplicated = remove_repeated_chunks(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, load_word_tokenizer(tokenizer_dir), decoded=True, keep=["doc_id"]
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained with one third of the documents held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold(3) == 1)
    return identify_languages(
        docs,
        train_language_models(docs.where("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 two- or three-word collocations that occur at least ten times."""
    return find_collocations(
        read_table(spark, data_dir, "documents"), min_count=10, max_words=3, top=2_000
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a k-nearest-neighbour classifier trained with 20% of labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(5) == 0
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(
        docs.withColumn("held_out", held_out),
        model,
        threshold=0.3,
        keep=["doc_id", "held_out"],
    )
