from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow import MergeRule, diff
from tallyflow.operators.merge import get_latest_per_key, merge_rows
from tests.support import assert_rows_equal, make_df

SCHEMA = "k1 string, k2 int, v string"
KEYS = ["k1", "k2"]
MERGE_STRATEGIES = [{}, {"hot_rows": 3}, {"small_batch": True}]

rows = st.lists(
    st.tuples(
        *(
            st.sampled_from(values)
            for values in (["a", "b", None], [1, 2, None], ["x", "y", None])
        )
    )
)


def reference_merge(target, source, null_safe):
    """Drop source rows that would match a target row ambiguously, and return the rest with their merge result."""
    target_keys = {row[:2] for row in target if null_safe or None not in row[:2]}
    source_key_counts = Counter(row[:2] for row in source)
    source = [
        row
        for row in source
        if row[:2] not in target_keys or source_key_counts[row[:2]] == 1
    ]
    updates = {row[:2]: row for row in source if row[:2] in target_keys}
    existing = [
        (*updates[row[:2]], "update") if row[:2] in updates else (*row, "keep")
        for row in target
    ]
    return source, [
        *existing,
        *((*row, "insert") for row in source if row[:2] not in target_keys),
    ]


@pytest.mark.parametrize("null_safe", [False, True])
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(rows, rows)
def test_all_strategies_match_reference_merge(spark, null_safe, target, source):
    source, expected = reference_merge(target, source, null_safe)
    target = make_df(spark, SCHEMA, target)
    source = make_df(spark, SCHEMA, source)
    for strategy in MERGE_STRATEGIES:
        assert_rows_equal(
            merge_rows(target, source, MergeRule(KEYS, null_safe), **strategy), expected
        )


@pytest.mark.parametrize("plan", MERGE_STRATEGIES)
def test_all_strategies_apply_deletes_skip_stale_updates_and_keep_target_only_columns(
    spark, plan
):
    target_df = make_df(
        spark,
        "k bigint, at int, own string",
        [(1, 5, "a"), (1, 7, "b"), (2, 5, "c"), (3, 5, "d")],
    )
    source_df = make_df(
        spark,
        "k int, at int, gone boolean",
        [(1, 6, None), (2, 6, True), (8, 1, True), (9, 1, None)],
    )
    merged_df = merge_rows(
        target_df,
        source_df,
        MergeRule(["k"], newer_by=["at"], delete_flag="gone"),
        **plan
    )
    unchanged_rows = [(1, 7, "b", "keep"), (3, 5, "d", "keep")]
    assert_rows_equal(
        merged_df,
        [
            *unchanged_rows,
            (1, 6, "a", "update"),
            (2, 5, "c", "delete"),
            (9, 1, None, "insert"),
        ],
    )


def test_hash_column_name_is_not_reserved(spark):
    old_df, new_df = (
        make_df(spark, "k int, _hash string", [(1, value)]) for value in ("a", "b")
    )
    assert_rows_equal(
        merge_rows(old_df, new_df, MergeRule(["k"])), [(1, "b", "update")]
    )
    assert_rows_equal(diff(old_df, new_df, ["k"]), [(1, "a", 1, "b", "MODIFICADO")])


def test_get_latest_per_key_returns_entire_row_and_treats_null_as_oldest(spark):
    versions = [
        ("a", None, "x"),
        ("a", 2, None),
        ("a", 1, "y"),
        (None, None, "x"),
        (None, -5, "y"),
        ("b", None, "x"),
    ]
    latest_df = get_latest_per_key(make_df(spark, SCHEMA, versions), ["k1"], ["k2"])
    assert_rows_equal(latest_df, [("a", 2, None), (None, -5, "y"), ("b", None, "x")])
