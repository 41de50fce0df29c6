import numpy as np
import pytest
from pyspark.sql.functions import col, lit, size

from tallyflow.llm.arrays import HASH_MULTIPLIER, mix64
from tallyflow.llm.fingerprints import (
    containment,
    containment_in_corpus,
    sketch_union,
    resemblance,
    sketch,
    sketch_to_hex,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text, words
from tests.support import assert_rows_equal, make_df, collect_rows


def shingles(text: str | None) -> set[bytes]:
    padded = b"\xff" * 15 + " ".join(words(text)).encode() + b"\xff" * 15
    return {padded[i : i + 16] for i in range(len(padded) - 15)} - {b"\xff" * 16}


def test_estimates_approximate_exact_values_for_skewed_text_lengths(spark):
    long_text = generate_text(1, 60_000)
    pairs = [
        (long_text[:9_000], long_text),
        (long_text[:6_000] + generate_text(2, 1_000), long_text),
        (generate_text(3, 900), long_text),
        (long_text[:99_000], long_text[33_000:]),
    ]
    df = make_df(
        spark, "n int, a string, b string", [(i, *pair) for i, pair in enumerate(pairs)]
    )
    a, b = sketch(col("a")), sketch(col("b"))
    for i, est_containment, est_jaccard, sketch_size in collect_rows(
        df.select("n", containment(a, b), resemblance(a, b), size(b))
    ):
        left, right = map(shingles, pairs[i])
        assert est_containment == pytest.approx(len(left & right) / len(left), abs=0.08)
        assert est_jaccard == pytest.approx(
            len(left & right) / len(left | right), abs=0.03
        )
        assert sketch_size == pytest.approx(len(right) / 16, rel=0.05)


def test_sketch_and_union_match_reference(spark):
    def reference_sketch(text: str | None) -> set[int]:
        shingle_halves = (
            np.frombuffer(shingle, "<u8").reshape(2, 1) for shingle in shingles(text)
        )
        return {
            value
            for low, high in shingle_halves
            if (value := int(mix64(mix64(HASH_MULTIPLIER + low) + high)[0]))
            < 2**64 // 16
        }

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 9),
        generate_text(2, 300).upper(),
        generate_text(3, 12_000),
    ]
    doc_sketch = sketch(col("text"))
    other_sketch = sketch(lit(generate_text(2, 400)))
    actual_df = make_documents_df(spark, texts).select(
        "doc_id", doc_sketch, sketch_union(doc_sketch, other_sketch)
    )
    doc_hashes = map(reference_sketch, texts)
    other_hashes = reference_sketch(generate_text(2, 400))
    assert_rows_equal(
        actual_df,
        [
            (doc_id, sorted(hashes), sorted(hashes | other_hashes))
            for doc_id, hashes in enumerate(doc_hashes)
        ],
    )


def test_sketches_distinguish_short_texts(spark):
    df = make_df(
        spark,
        "a string, b string",
        [(generate_text(seed, 9), generate_text(seed + 999, 9)) for seed in range(200)],
    )
    similarities = sorted(
        collect_rows(df.select(resemblance(sketch(col("a")), sketch(col("b")))))
    )
    # A few pairs share a shingle because both texts start or end with the same letter.
    assert similarities[195] == (0,) and similarities[-1] < (0.2,)


def test_containment_in_merged_corpus(spark):
    corpus_df = make_documents_df(
        spark, [generate_text(1, 300), generate_text(2, 300), generate_text(2, 300)]
    ).withColumn("s", sketch(col("text")))
    docs_df = make_documents_df(
        spark, [generate_text(1, 300), generate_text(3, 200), None]
    ).withColumn("s", sketch(col("text")))
    assert_rows_equal(
        containment_in_corpus(docs_df, corpus_df, "doc_id", "s"),
        [(0, 1.0), (1, 0.0), (2, None)],
    )


def test_fingerprints_are_deterministic_and_empty_for_blank_texts(spark):
    doc_sketch = sketch(col("text"), scale=2)
    df = make_documents_df(spark, EDGE_CASE_TEXTS * 2).select(
        "text",
        sketch_to_hex(doc_sketch).alias("print"),
        resemblance(doc_sketch, doc_sketch).alias("same"),
    )
    assert (
        df.distinct().count() == len(EDGE_CASE_TEXTS)
        and df.where("same IS DISTINCT FROM 1").isEmpty()
    )
    assert df.where("(text IS NULL OR text = '') AND print != ''").isEmpty()
    assert make_documents_df(spark, []).select(doc_sketch).count() == 0
