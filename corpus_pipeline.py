"""Pipeline from raw documents to training tokens: filter, deduplicate documents and passages, mix and encode.

Each stage takes the Spark session, the previous stage's output and the table directory.
All stages but the last preserve the input columns and pass extra columns through, regardless of their names.
Every stage returns empty output for empty input and processes very long texts without truncation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    length,
    min_by,
    size,
    struct,
    xxhash64,
)

from tallyflow.functions.columns import column, columns
from tallyflow.llm.bpe import encode_documents
from tallyflow.llm.chunk_dedup import remove_repeated_chunks
from tallyflow.llm.jaccard import near_duplicates
from tallyflow.llm.language import identify_languages, train_language_models
from tallyflow.llm.mixing import apply_mix
from tallyflow.llm.queries import read_table, plan_weighted_mix, load_word_tokenizer
from tallyflow.storage import spill_and_clean_up, spill

_CORE = ("doc_id", "text")


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or match no labelled language. Keep all rows if there are no labels.

    Null and empty texts have no letters. Null labels are ignored in training, and duplicate rows get the same result.
    """
    models = train_language_models(docs)
    if not models.languages:
        return docs
    return _restore_columns(
        identify_languages(_prefix_extra_columns(docs), models).where("NOT rejected"),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, ordering null ids last.

    Matching uses only the text, so dissimilar texts are kept even if their ids are equal or null. Identical
    rows are deduplicated. A null or empty text is never a near duplicate of another document.
    """
    keyed_df = _prefix_extra_columns(docs).withColumn("row_key", _row_key(docs))
    clusters_df = near_duplicates(keyed_df, id_col="row_key").join(
        keyed_df.select("row_key", "doc_id").distinct(), "row_key"
    )
    canonical_key = min_by("row_key", struct(isnull("doc_id"), "doc_id", "row_key"))
    canonical_df = spill(
        clusters_df.groupBy("component_id")
        .agg(canonical_key.alias("row_key"))
        .select("row_key")
    )
    # Deduplicate and join on the same key so the texts are shuffled only once.
    return _restore_columns(
        keyed_df.dropDuplicates(["row_key"]).join(canonical_df, "row_key", "left_semi"),
        docs,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that become empty as a result.

    Documents are ordered by id, nulls last. Rows with the same id, including duplicate rows, are not deduplicated
    against each other. Null texts become empty strings, and texts that were already empty are kept.
    """
    return _restore_columns(
        remove_repeated_chunks(_prefix_extra_columns(docs)).where(
            "n_removed = 0 OR n_removed < n_bytes"
        ),
        docs,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per epoch that includes it.

    Null is treated as a regular source. Null and empty texts have no words and are never sampled. The last epoch is
    sampled by a hash of id and text, so null or duplicate ids are safe and duplicate rows are sampled together.
    """
    key = _content_key()
    plan = plan_weighted_mix(docs.withColumn("doc_id", key)).withColumnRenamed(
        "doc_id", "row_key"
    )
    return _restore_columns(
        apply_mix(
            _prefix_extra_columns(docs).withColumn("row_key", key),
            plan,
            id_col="row_key",
        ),
        docs,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and decoded text for each document in the mix. Null texts are treated as empty.

    Rows are encoded independently, so ids and duplicates do not affect the result.
    """
    encoded = encode_documents(
        docs, load_word_tokenizer(), decoded=True, keep=["doc_id", "lang", "source"]
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results as Parquet to the shared directory."""
    return _run_stages(spark, sf_dir, STAGES)


def _run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[tuple]) -> DataFrame:
    """Return the final stage's output, deleting upstream intermediate data as each stage is materialized."""
    *upstream_stages, (_, stage) = stages
    docs = (
        spill_and_clean_up(lambda: _run_stages(spark, sf_dir, upstream_stages))
        if upstream_stages
        else read_table(spark, sf_dir, "documents")
    )
    return stage(spark, docs, sf_dir)


def _content_key() -> Column:
    return xxhash64("doc_id", "text")


def _row_key(docs: DataFrame) -> Column:
    """Return the document key: `doc_id` if it is unique and non-null, otherwise a hash of the id and text."""
    has_unique_ids = docs.select(count_distinct("doc_id") == count("*")).first()[0]
    return col("doc_id") if has_unique_ids else _content_key()


def _prefixed_name(name: str) -> str:
    return name if name in _CORE else f"given_{name}"


def _prefix_extra_columns(docs: DataFrame) -> DataFrame:
    """Prefix the non-core columns so that operator output columns cannot overwrite them."""
    return docs.toDF(*map(_prefixed_name, docs.columns))


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original columns of `docs` and recompute `n_chars` if present."""
    restored_df = result_df.select(*columns(map(_prefixed_name, docs.columns))).toDF(
        *docs.columns
    )
    if "n_chars" not in docs.columns:
        return restored_df
    return restored_df.withColumn(
        "n_chars", length(column("text")).cast(docs.schema["n_chars"].dataType)
    )
