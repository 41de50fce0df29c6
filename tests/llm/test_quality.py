import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm.arrays import PackedTexts
from tallyflow.llm.quality import (
    SHARPNESS,
    QualityModel,
    score_quality,
    term_counts,
    train_quality_model,
)
from tallyflow.llm.queries import quality_scores
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    get_physical_plan,
    query_duckdb,
    collect_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Generate synthetic low-quality text: uppercase with exclamation marks, or one repeated line."""
    return (
        generate_text(seed, 60).upper().replace(" ", "!! ")
        if seed % 2
        else f"{generate_text(seed, 8)}\n" * 9
    )


def compute_term_counts(texts: list) -> np.ndarray:
    return np.concatenate(
        list(term_counts(PackedTexts.of(pa.array(texts, pa.string()))))
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(seed, 40 + seed) for seed in range(60)),
        *map(junk, range(60)),
    ]
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(120)]
    return train_quality_model(
        make_documents_df(spark, texts),
        make_df(spark, LABEL_SCHEMA, label_rows),
        dimensions=8,
    )


def test_scores_match_reference_knn_vote(spark, model):
    # Alternating labels make the neighbours disagree.
    model = model._replace(labels=np.arange(len(model.labels)) % 2.0)
    texts = [
        *(
            generate_text(seed, 30) + junk(seed)[: 9 * (seed % 50)]
            for seed in range(200, 500)
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = []
    for text in texts:
        (vector,) = model.embed(compute_term_counts([text]))
        ranked = sorted(
            zip((model.vectors * vector).sum(axis=1), model.labels), reverse=True
        )
        votes = [
            (cosine**SHARPNESS, label)
            for cosine, label in ranked
            if cosine >= ranked[6][0] and cosine > 0
        ]
        score = (
            sum(weight * label for weight, label in votes)
            / sum(weight for weight, _ in votes)
            if votes
            else 0.5
        )
        expected.append((text, float(score), int(score >= 0.4), "mine"))
    docs = make_documents_df(spark, texts, [i % 9 or None for i in range(len(texts))])
    scored_df = score_quality(docs, model, neighbours=7, threshold=0.4)
    assert_rows_equal(scored_df.select("text", "score", "predicted", "`a.b`"), expected)
    assert any(0 < row[1] < 1 for row in expected[:300])
    assert get_physical_plan(scored_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")


def test_vote_includes_ties_and_excludes_negative_similarity():
    vectors = np.array([[1.0, 0.0], [0.6, 0.8], [0.6, -0.8], [-1.0, 0.0]])
    model = QualityModel(None, None, vectors, np.array([1.0, 0.0, 1.0, 0.0]))
    score_with_ties = (1 + 0.6**SHARPNESS) / (1 + 2 * 0.6**SHARPNESS)
    for neighbours, score in ((1, 1), (2, score_with_ties), (9, score_with_ties)):
        assert model.vote(vectors[:1], neighbours) == pytest.approx([score])


def test_very_long_texts_are_not_truncated(spark, model):
    clean_text = generate_text(1, 60_000)
    texts = [
        clean_text,
        f"{clean_text} {generate_text(2, 400_000).upper().replace(' ', '!! ')}",
    ]
    assert compute_term_counts(texts).sum(axis=1) == pytest.approx(
        [len(text) + 2 * len(text.split()) for text in texts], rel=1e-4
    )
    assert_rows_equal(
        score_quality(make_documents_df(spark, texts), model, keep=["doc_id"]),
        [(0, 1.0, 1), (1, 0.0, 0)],
    )


def test_training_examples_are_capped_and_deduplicated(spark):
    texts = [
        *[generate_text(1, 30)] * 4,
        generate_text(2, 30),
        generate_text(3, 30),
        generate_text(4, 30),
        None,
    ]
    ids = [0, 1, 2, 3, 4, 5, None, 6]
    label_rows = [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (5, 7),
        (None, 1),
        (6, 0),
        (99, 1),
    ]
    docs = make_documents_df(spark, texts, ids)
    labels = make_df(spark, LABEL_SCHEMA, label_rows)
    assert sorted(train_quality_model(docs, labels).labels) == [0, 0.5, 0.75]
    assert len(train_quality_model(docs, labels, max_examples=1).labels) == 1


@pytest.mark.parametrize(
    ("texts", "marks", "score"), [([], [], 0.5), ([None, ""], [(0, 0)], 0.0)]
)
def test_empty_training_data_gives_constant_score(spark, texts, marks, score):
    model = train_quality_model(
        make_documents_df(spark, texts), make_df(spark, LABEL_SCHEMA, marks)
    )
    assert (
        collect_rows(
            score_quality(make_documents_df(spark, ["a b c", None]), model).select(
                "score"
            )
        )
        == [(score,)] * 2
    )
    assert score_quality(make_documents_df(spark, []), model).count() == 0


def test_held_out_predictions_match_labels(spark):
    true_labels = dict(
        query_duckdb(data_dir("sf0.1"), "SELECT doc_id, quality FROM labels")
    )
    rows = quality_scores(spark, data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)
