from collections import Counter

import pytest

from tallyflow.llm.mixing import apply_mix, cycled_weights, plan_mix
from tallyflow.llm.queries import plan_weighted_mix
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text, words
from tests.support import assert_rows_equal, make_df, collect_rows

SCHEMA = "doc_id long, text string, source string"


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark, "source string", [("b",), (None,), ("B",), ("😀",), ("～",), ("b",)]
    )
    assert_rows_equal(
        cycled_weights(docs_df, (3, 1, 2)),
        [("B", 3.0), ("b", 1.0), ("～", 2.0), ("😀", 3.0), (None, 1.0)],
    )


def test_word_targets_are_capped_redistributed_and_met_exactly(spark):
    # The budget is 6,000 words. Source a is capped at 2 * 200, then the null source at 2 * 1,000; b gets the rest.
    source_specs = {"a": (20, 10), "b": (100, 28), None: (40, 25)}
    rows = [
        (generate_text(seed, n_words), source)
        for source, (n_docs, n_words) in source_specs.items()
        for seed in range(n_docs)
    ]
    docs_df = make_df(
        spark,
        SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate([*rows, (None, "b"), (" ", "z")])],
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("a", 3.0), ("b", 1.0), (None, 2.0), ("z", 5.0)],
    )
    plan_df = plan_mix(docs_df, weights_df, share=1.5, max_epochs=2)
    totals_df = plan_df.groupBy("source", "source_size", "target").sum("taken")
    assert_rows_equal(
        totals_df,
        [
            ("a", 200, 400.0, 400),
            ("b", 2800, 3600.0, 3600),
            (None, 1000, 2000.0, 2000),
            ("z", 0, 0.0, 0),
        ],
    )
    assert (
        plan_df.where("taken > 2 * size").isEmpty()
        and plan_df.where("size > 0 AND taken % size > 0").count() == 1
    )
    assert_rows_equal(
        plan_mix(docs_df.repartition(5), weights_df, share=1.5, max_epochs=2),
        collect_rows(plan_df),
    )

    word_counts = Counter()
    for doc_id, text in collect_rows(
        apply_mix(docs_df, plan_df).select("doc_id", "text")
    ):
        assert rows[doc_id][0].startswith(text)
        word_counts[doc_id] += len(words(text))
    assert word_counts == dict(
        collect_rows(plan_df.where("taken > 0").select("doc_id", "taken"))
    )


def test_source_without_weight_is_not_sampled(spark):
    docs_df = make_df(spark, SCHEMA, [(1, "a b", "x"), (2, "c d", "y")])
    plan_df = plan_mix(
        docs_df, make_df(spark, "source string, weight double", [("x", 1.0)])
    )
    assert_rows_equal(plan_df.select("doc_id", "taken"), [(1, 2), (2, 0)])


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 50_000)]],
)
def test_edge_case_rows_count_as_separate_documents(spark, texts):
    ids = [i % 10 or None for i in range(len(texts))]
    docs_df = make_documents_df(spark, texts, ids).selectExpr("*", "'only' AS source")
    plan_df = plan_weighted_mix(docs_df)
    assert_rows_equal(
        plan_df.select("doc_id", "size"), zip(ids, (len(words(text)) for text in texts))
    )
    total_words = sum(len(words(text)) for text in texts)
    assert (
        abs(
            sum(n_sampled for (n_sampled,) in collect_rows(plan_df.select("taken")))
            - 1.5 * total_words
        )
        <= 0.5
    )
    assert (apply_mix(docs_df, plan_df).where("size = 'mine'").count() > 0) == (
        total_words > 0
    )
