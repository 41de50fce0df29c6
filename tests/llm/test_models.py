import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyflow.llm.arrays import PackedTexts
from tallyflow.llm.class_model import (
    exchange_cluster,
    score_documents,
    train_class_model,
)
from tallyflow.llm.language import (
    _LETTERS,
    _hash_ngrams,
    _fit_kneser_ney,
    identify_languages,
    train_language_models,
)
from tallyflow.llm.queries import class_model_scores, language_id
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text, words
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    query_duckdb,
    collect_rows,
)


def reference_unigram_scores(train_texts: list, texts: list) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for tokens in ([*words(text), None] for text in texts)
    ]


def get_word_classes(model, vocabulary: list[str]) -> dict[str, int]:
    class_by_hash = dict(collect_rows(model.vocabulary.select("word", "class")))
    hashes = (
        PackedTexts.of(pa.array(vocabulary)).word_hashes()[0].view(np.int64).tolist()
    )
    return {
        word: class_by_hash.get(word_hash, 1)
        for word, word_hash in zip(vocabulary, hashes)
    }


def reference_trigram_scores(
    train_texts: list, texts: list, word_classes: dict, n_classes: int
) -> list[float]:
    """Return each text's log10 probability under a class trigram model fitted here with the given word classes."""

    def get_token_trigrams(text: str | None) -> list[tuple]:
        class_ids = [0, 0, *map(word_classes.get, words(text)), 0]
        return [
            (token, tuple(class_ids[i : i + 3]))
            for i, token in enumerate([*words(text), None])
        ]

    train_pairs = [pair for text in train_texts for pair in get_token_trigrams(text)]
    token_counts = Counter(token for token, _ in train_pairs)
    class_totals = Counter({1: 0.1})
    for token, count in token_counts.items():
        class_totals[word_classes.get(token, 0)] += count + 0.1
    ngram_counts, context_counts = (
        Counter(trigram[start:end] for _, trigram in train_pairs for start in (0, 1))
        for end in (3, 2)
    )

    def compute_probability(token: str | None, trigram: tuple) -> float:
        transition = class_totals[trigram[-1]] / class_totals.total()
        for ngram in (trigram[1:], trigram):
            transition = (ngram_counts[ngram] + 8 * n_classes * transition) / (
                context_counts[ngram[:-1]] + 8 * n_classes
            )
        return transition * (token_counts[token] + 0.1) / class_totals[trigram[-1]]

    return [
        sum(math.log10(compute_probability(*pair)) for pair in get_token_trigrams(text))
        for text in texts
    ]


def test_scores_match_reference_trigram_model_regardless_of_cache_size(spark):
    train_texts = [generate_text(seed, 300, "abc") for seed in range(9)] + [None]
    texts = [*train_texts[:2], generate_text(99, 300, "abcd"), *EDGE_CASE_TEXTS]
    model = train_class_model(
        make_documents_df(spark, train_texts),
        n_classes=6,
        passes=1,
        min_count=5,
        cached_words=7,
    )
    expected = reference_trigram_scores(
        train_texts,
        texts,
        get_word_classes(model, words(" ".join(filter(None, train_texts + texts)))),
        6,
    )
    for cached_words in (3, 10_000):
        scores_df = score_documents(
            make_documents_df(spark, texts), model, cached_words=cached_words
        )
        assert_rows_equal(scores_df.select("doc_id", "score"), enumerate(expected))


def test_large_vocabulary_is_clustered_by_context(spark):
    nouns, verbs = (
        [f"{prefix}{i}" for i in range(35_000)] for prefix in ("noun", "verb")
    )
    sentences = [f"the {noun} can {verb} it" for noun, verb in zip(nouns, verbs)]
    texts = [" ".join(sentences[start::9]) for start in range(9)] * 2 + [
        " ".join(sentences[:9])
    ] * 500
    model = train_class_model(
        make_documents_df(spark, texts), n_classes=8, passes=2, min_count=2
    )
    noun_classes, verb_classes = (
        set(get_word_classes(model, vocabulary[9:]).values())
        for vocabulary in (nouns, verbs)
    )
    assert not noun_classes & verb_classes and min(noun_classes | verb_classes) > 1


def test_class_model_outperforms_exact_unigram_baseline_on_held_out_documents(spark):
    ids, texts = zip(
        *query_duckdb(data_dir("sf0.01"), "SELECT doc_id, text FROM documents")
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    baseline = reference_unigram_scores(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], texts
    )
    scores_df = class_model_scores(spark, data_dir("sf0.01"))
    assert_rows_equal(
        scores_df.drop("score", "perplexity"),
        [(*key, *row) for key, row in zip(zip(ids, held_out), baseline)],
    )
    assert (
        scores_df.where("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.1
    )


@pytest.mark.parametrize("training", [[], [None], ["one two " * 30, *EDGE_CASE_TEXTS]])
def test_edge_case_rows_have_exact_baseline_and_finite_score(spark, training):
    texts = [*EDGE_CASE_TEXTS, "one two", "one two", generate_text(1, 40_000)]
    ids = [*range(len(EDGE_CASE_TEXTS)), 1, 1, None]
    scores_df = score_documents(
        make_documents_df(spark, texts, ids),
        train_class_model(make_documents_df(spark, training), passes=1),
    )
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(ids, reference_unigram_scores(training, texts))
    ]
    assert_rows_equal(scores_df.drop("score", "perplexity"), expected)
    assert all(
        -math.inf < score <= 0 for (score,) in collect_rows(scores_df.select("score"))
    )


def test_bigram_next_token_probabilities_sum_to_one(spark):
    model = train_class_model(
        make_documents_df(spark, ["a x b y " * 20, "a y b x rare", "b"]),
        n_classes=4,
        order=2,
        min_count=5,
    )
    vocabulary = ["a", "b", "x", "y", "rare", "unknown"]
    texts = ["", *vocabulary]
    scores = dict(
        collect_rows(
            score_documents(make_documents_df(spark, texts), model).select(
                "doc_id", "score"
            )
        )
    )
    assert model.vocabulary.count() == 5 and model.transitions.sum(
        axis=-1
    ) == pytest.approx(1)
    # A one-word text has probability P(word | start) * P(end | class of word).
    classes = get_word_classes(model, vocabulary).values()
    start_probs = [
        10 ** scores[i + 1] / model.transitions[class_id, 0]
        for i, class_id in enumerate(classes)
    ]
    assert 10 ** scores[0] + sum(start_probs) == pytest.approx(1)


def test_exchange_clustering_groups_words_with_identical_contexts():
    contexts = np.array([[5, 5], [5, 5], *[[9, 0], [0, 9]] * 6])
    classes = exchange_cluster(contexts, np.minimum(np.arange(len(contexts)), 3), 4)
    assert (
        classes[:2].tolist() == [0, 1]
        and len(set(classes[2::2])) == len(set(classes[3::2])) == 1
    )
    assert classes[2] != classes[3]


def test_kneser_ney_probabilities_sum_to_one_in_any_context():
    code_points = [ord(char) for char in "  " + generate_text(1, 200, "abc")]
    ngrams, counts = np.unique(
        np.lib.stride_tricks.sliding_window_view(np.array(code_points, np.uint32), 3),
        axis=0,
        return_counts=True,
    )
    for context in ("ab", "c ", "zz", "za"):
        queries = np.array([[*map(ord, context + char)] for char in "abc z"], np.uint32)
        probs = np.full(len(queries), 1 / _LETTERS)
        for order, (discounted, backoff) in enumerate(
            _fit_kneser_ney(ngrams, counts), 1
        ):
            probs = (
                discounted.get(_hash_ngrams(queries[:, -order:]), 0)
                + backoff.get(_hash_ngrams(queries[:, -order:-1]), 1) * probs
            )
        assert probs[:4].sum() + probs[4] * (_LETTERS - 4) == pytest.approx(1)


def reference_cross_entropy(train_texts: list[str], text: str, order: int) -> float:
    def extract_ngrams(doc: str) -> list[str]:
        symbols = " " * (order - 1) + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", doc.lower())
        )
        return [symbols[i : i + order] for i in range(len(symbols) - order + 1)]

    def compute_probability(ngram: str, counts: Counter) -> float:
        if not ngram:
            return 1 / _LETTERS
        lower_order_prob = compute_probability(
            ngram[1:], Counter(other[1:] for other in counts)
        )
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
        discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
        if not successor_counts:
            return lower_order_prob
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        ) / sum(successor_counts)

    counts = Counter(ngram for doc in train_texts for ngram in extract_ngrams(doc))
    return -sum(
        math.log2(compute_probability(ngram, counts)) for ngram in extract_ngrams(text)
    ) / len(extract_ngrams(text))


def test_cross_entropy_matches_reference_kneser_ney(spark):
    train_text = generate_text(1, 300, "aabcé")
    texts = [generate_text(2, 20, "abcÉ"), "A-b, 12 cz漢!", "a"]
    models = train_language_models(
        make_df(spark, "text string, lang string", [(train_text, "x")]), order=3
    )
    actual_df = identify_languages(make_documents_df(spark, texts), models).select(
        "text", "cross_entropy"
    )
    assert_rows_equal(
        actual_df,
        [(text, reference_cross_entropy([train_text], text, 3)) for text in texts],
    )


def test_training_sample_is_bounded_and_preserves_low_resource_languages(spark):
    rows = [(generate_text(seed, 40), "large") for seed in range(400)] + [
        (generate_text(seed, 40), "small") for seed in range(5)
    ]
    labelled_df = make_df(
        spark,
        "text string, lang string",
        [*rows, (generate_text(1, 9_000), "one long text")],
    )
    full_sizes, sampled_sizes = (
        [
            len(orders[-1][0].keys)
            for orders in train_language_models(
                labelled_df, max_training_bytes=max_bytes
            ).tables
        ]
        for max_bytes in (1 << 20, 15_000)
    )
    assert (
        2_500 < sampled_sizes[0] < 10_000 < full_sizes[0] / 5
        and sampled_sizes[1:] == full_sizes[1:]
    )


def test_language_prediction_does_not_truncate_long_texts(spark):
    labelled_rows = [
        (generate_text(1, 600, "abcé"), "x"),
        (generate_text(1, 600, "cé漢g"), "y"),
    ]
    models = train_language_models(
        make_df(spark, "text string, lang string", labelled_rows)
    )
    text = (
        f"{generate_text(2, 1_000, 'abcé')} " * 150
        + f"{generate_text(2, 1_000, 'cé漢g')} " * 400
    )
    assert (
        identify_languages(make_documents_df(spark, [text]), models).first().lang_pred
        == "y"
    )


def test_held_out_documents_are_classified_correctly_and_accepted(spark):
    labels = dict(
        query_duckdb(data_dir("sf0.01"), "SELECT doc_id, lang FROM documents")
    )
    rows = language_id(spark, data_dir("sf0.01")).where("held_out").collect()
    assert {row.doc_id for row in rows} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.02 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_rejects_unknown_languages_and_handles_edge_case_texts(spark):
    labelled_rows = [
        (generate_text(seed, 60, alphabet), lang)
        for lang, alphabet in (("x", "abcde"), ("y", "cdéfg"))
        for seed in range(200)
    ]
    models = train_language_models(
        make_df(
            spark,
            "text string, lang string",
            [*labelled_rows, (None, "z"), ("qqq", None)],
        )
    )
    texts = [
        generate_text(900, 40_000, "abcde"),
        generate_text(901, 30, "CDÉFG"),
        generate_text(902, 30, "pqrst"),
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        identify_languages(make_documents_df(spark, texts), models)
        .orderBy("doc_id")
        .collect()
    )
    assert models.languages == ["x", "y"]
    assert [(row.lang_pred, row.rejected) for row in rows[:2]] == [
        ("x", False),
        ("y", False),
    ] and rows[2].rejected
    for row in rows:
        has_no_letters = not any(char.isalpha() for char in row.text or "")
        assert (row.lang_pred == "und") == (row.score == 0) == has_no_letters and row[
            "a.b"
        ] == "mine"


def test_language_is_undetermined_without_training_data(spark):
    models = train_language_models(make_df(spark, "text string, lang string", []))
    assert_rows_equal(
        identify_languages(make_documents_df(spark, ["a"]), models, keep=[]),
        [("und", 0.0, None, True)],
    )
    assert identify_languages(make_documents_df(spark, []), models).count() == 0
