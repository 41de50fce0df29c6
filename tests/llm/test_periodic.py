import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyflow.llm.periodic import (
    collapse_runs,
    iter_periodic_runs,
    most_repetitive_run,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows_equal, get_physical_plan


def reference_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Compare words at every lag and return (start, length, period) for each run, sorted by start and period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(np.concatenate([[0], word_ids[lag:] == word_ids[:-lag], [0]]))
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + lag
        is_long_enough = lengths >= max(min_words, min_repeats * lag)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            periods.setdefault(span, lag)
    return sorted(
        ((*span, lag) for span, lag in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(text: str | None) -> tuple[list[tuple], tuple | None, str]:
    """Return the periodic runs, the most repetitive run and the collapsed text."""
    words = [word.decode() for word in (text or "").encode().split()]
    runs = reference_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    most_repetitive = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        runs,
        most_repetitive,
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 9))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (pattern * 6)[
        : rng.randint(2 * len(pattern), 6 * len(pattern))
    ] + generate_nested_repeats(rng, 0)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.integers(),
    st.sampled_from([7, 64, 10_000]),
    st.integers(1, 9),
    st.integers(3, 5),
)
def test_runs_match_reference_for_any_step_size(seed, step, min_words, min_repeats):
    words = generate_nested_repeats(random.Random(seed), 3)
    actual = [
        run
        for runs in iter_periodic_runs(np.array(words), min_words, min_repeats, step)
        for run in zip(*runs)
    ]
    assert sorted(actual) == sorted(reference_runs(words, min_words, min_repeats))


def test_run_is_emitted_in_step_where_it_ends():
    steps = iter_periodic_runs(np.array([0, 1] * 6 + list(range(2, 30))), 6, 4, step=5)
    assert [list(zip(*runs)) for runs in steps][:4] == [[], [], [(0, 12, 2)], []]


def test_collapse_runs_matches_reference_without_shuffle(spark):
    texts = [
        " ".join(map(str, generate_nested_repeats(random.Random(seed), 3)))
        for seed in range(20)
    ]
    texts += [
        "x " * 5,
        "x\n" * 6,
        "x X " * 3,
        "a b " * 4 + "c " + "d e " * 4,
        f"{generate_text(1, 33)} " * 4,
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = make_documents_df(spark, texts, [i % 7 or None for i in range(len(texts))])
    result_df = collapse_runs(docs.withColumn("runs", lit("replaced")))
    expected = [(text, *reference_collapse_runs(text), "mine") for text in texts]
    assert_rows_equal(
        result_df.select(
            "text", "runs", most_repetitive_run(col("runs")), "collapsed", "`a.b`"
        ),
        expected,
    )
    assert get_physical_plan(result_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")


def test_very_long_texts_are_not_truncated(spark):
    pattern = generate_text(1, 70_000)
    result_df = collapse_runs(
        make_documents_df(
            spark, ["echo " * 500_000, f"start {' '.join([pattern] * 4)} end"]
        ),
        keep=[],
    )
    single_word_row = (500_000, 499_999, [(0, 500_000, 1)], "echo")
    assert_rows_equal(
        result_df,
        [
            single_word_row,
            (280_002, 210_000, [(1, 280_000, 70_000)], f"start {pattern} end"),
        ],
    )


def test_accepts_empty_input_and_rejects_low_min_repeats(spark):
    assert collapse_runs(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_runs(make_documents_df(spark, []), min_repeats=2)
