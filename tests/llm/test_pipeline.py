import os

import pytest

import corpus_pipeline
from tallyflow import storage
from tallyflow.storage import OwnFolder, spill
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, make_df, collect_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    def make_text(seed: int, word_count: int = 120) -> str:
        return generate_text(seed, word_count, "abcdefgh")

    clean = {doc_id: make_text(doc_id) for doc_id in range(150)}
    injected = {
        200: generate_text(1, 80, "pqrstuvw"),
        201: clean[1],
        202: apply_random_edits(clean[2], 0, 1),
        203: f"{make_text(900)} {clean[3][:450]} {make_text(901)}",
        204: make_text(902, 20_000),
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (doc_id, text, "x", f"s{doc_id % 3}", len(text))
        for doc_id, text in clean.items()
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in (injected | edge_cases).items()
    ]
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, rows[5], (None, make_text(903), None, None, None)],
    )
    docs = docs.selectExpr(
        "*", "'mine' AS rejected", "'mine' AS n_removed", "'mine' AS epoch"
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = spill(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        assert docs.where(
            "rejected != 'mine' OR n_removed != 'mine' OR epoch != 'mine' OR n_chars != length(text)"
        ).isEmpty()
        results[name] = collect_rows(docs.select("doc_id", "text"))

    identified, deduplicated, trimmed, _ = (
        dict(stage_rows) for stage_rows in results.values()
    )
    assert {201, 202, 203, 204} <= identified.keys() and not {
        200,
        300,
        301,
        302,
    } & identified.keys()
    assert identified.keys() - deduplicated.keys() == {201, 202} and len(
        results["near_duplicates"]
    ) == len(deduplicated)
    assert (
        clean.items() <= trimmed.items()
        and len(trimmed[203]) < len(injected[203]) - 250
        and trimmed[204] == injected[204]
    )
    word_counts = {
        name: sum(len(words(text)) for _, text in rows)
        for name, rows in results.items()
    }
    assert abs(word_counts["source_mix"] - 1.5 * word_counts["substring_dedup"]) <= 2
    assert corpus_pipeline.encode_tokens(spark, docs, "").where(
        "n_tokens > 0"
    ).count() == len(results["source_mix"])


def test_distinct_texts_are_kept_with_duplicate_or_null_ids(spark):
    ids = [1, 2, 2, 3, *[None] * 8]
    clean = [
        (doc_id, generate_text(seed, 100 + seed)) for seed, doc_id in enumerate(ids)
    ]
    duplicates = [
        clean[0],
        clean[4],
        (3, apply_random_edits(clean[0][1], 0, 1)),
        (None, clean[1][1]),
        (9, clean[2][1]),
    ]
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "x", "s", len(text)) for doc_id, text in clean + duplicates],
    )
    deduplicated_df = spill(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), clean)
    mixed = collect_rows(
        corpus_pipeline.mix_sources(spark, deduplicated_df, "").select("text")
    )
    assert sum(len(words(text)) for (text,) in mixed) == 1.5 * sum(
        len(words(text)) for _, text in clean
    )


def test_full_run_encodes_source_mix_and_keeps_only_last_spill(
    spark, tmp_path, monkeypatch
):
    texts = [generate_text(seed, 100, "abcdefgh") for seed in range(40)]
    rows = [
        (doc_id, text, "x", "s", None)
        for doc_id, text in enumerate([*texts, texts[0], None])
    ]
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    # Use an isolated spill directory because concurrent sessions may write to the shared one.
    monkeypatch.setattr(
        storage,
        "OwnFolder",
        lambda session, _, prefix: OwnFolder(session, str(tmp_path), prefix),
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(encoded) == 60 and {row.doc_id for row in encoded} == set(range(40))
    assert all(row.n_tokens == len(row.token_ids) >= 100 for row in encoded)
    assert len(list(tmp_path.glob("spill-*"))) == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
