from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from tallyflow import ChangeLabels, count_changes, diff
from tallyflow.errors import MissingColumnsError
from tallyflow.operators.diff import changed_columns, coalesce_key_columns
from tests.support import assert_rows_equal, make_df, collect_rows

SCHEMA = "k1 string, k2 string, v string"
KEYS = ["k1", "k2"]
NULL_ROW = (None, None, None)


def reference_diff(old_rows, new_rows):
    def keys_match(a, b):
        return None not in a[:2] and a[:2] == b[:2]

    return [
        *(
            (*NULL_ROW, *n, "NUEVO")
            for n in new_rows
            if not any(keys_match(o, n) for o in old_rows)
        ),
        *(
            (*o, *NULL_ROW, "ELIMINADO")
            for o in old_rows
            if not any(keys_match(o, n) for n in new_rows)
        ),
        *(
            (*o, *n, "MODIFICADO")
            for o in old_rows
            for n in new_rows
            if keys_match(o, n) and o != n
        ),
    ]


@pytest.mark.parametrize(
    ("old", "new", "labels"),
    [
        ([("a", "b", None)], [("a", "b", None)], []),
        ([("a", "b", None)], [("a", "b", "1")], ["MODIFICADO"]),
        ([("a", "b", "1.000")], [("a", "b", "1000")], ["MODIFICADO"]),
        ([("a", None, "1")], [("a", None, "1")], ["ELIMINADO", "NUEVO"]),
        ([NULL_ROW], [], ["ELIMINADO"]),
        (
            [("a", "b", "1"), ("a", "b", "2")],
            [("a", "b", "1"), ("a", "b", "2")],
            ["MODIFICADO"] * 2,
        ),
    ],
)
def test_assigns_change_labels(spark, old, new, labels):
    changes_df = diff(make_df(spark, SCHEMA, old), make_df(spark, SCHEMA, new), KEYS)
    assert sorted(row[-1] for row in collect_rows(changes_df)) == labels


rows = st.lists(
    st.tuples(
        *(
            st.sampled_from(values)
            for values in (["a", "b", None], ["x", None], ["1", "2", None])
        )
    )
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(rows, rows)
def test_all_diff_strategies_match_reference_implementation(spark, old, new):
    expected = reference_diff(old, new)
    old = make_df(spark, SCHEMA, old)
    new = make_df(spark, SCHEMA, new)
    for hot_rows in (None, 1, 4):
        assert_rows_equal(diff(old, new, KEYS, hot_rows=hot_rows), expected)
    assert_rows_equal(
        count_changes(old, new, KEYS), Counter(row[-1] for row in expected).items()
    )


def test_identical_hot_key_rows_do_not_cause_join_explosion(spark):
    duplicates_df = spark.range(300_000).select(
        lit("hot").alias("k"), lit("same").alias("v")
    )
    new_df = duplicates_df.union(
        make_df(spark, "k string, v string", [("hot", "other")])
    )
    assert_rows_equal(
        diff(duplicates_df, new_df, ["k"]).groupBy("old_v", "new_v").count(),
        [("same", "other", 300_000)],
    )
    assert_rows_equal(
        count_changes(duplicates_df, new_df, ["k"]), [("MODIFICADO", 300_000)]
    )


def test_hot_key_with_many_values_is_distributed_across_tasks(spark):
    old_df = spark.range(50_000).select(lit("hot").alias("k"), col("id").alias("v"))
    changes_df = diff(old_df, old_df.where("v = 0"), ["k"])
    rows_per_task = [
        count
        for _, count in collect_rows(changes_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 49_999
    assert max(rows_per_task) < 15_000


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_int_and_bigint_keys_match(spark, hot_rows):
    old_df = make_df(spark, "k int, v int", [(1, 1), (2, 2)])
    new_df = make_df(spark, "k bigint, v int", [(1, 1), (2, 3)])
    assert_rows_equal(
        diff(old_df, new_df, ["k"], hot_rows=hot_rows), [(2, 2, 2, 3, "MODIFICADO")]
    )


def test_old_schema_determines_compared_columns(spark):
    old_df = make_df(spark, "`the key` string, `a.b` string", [("k", "1")])
    new_df = make_df(
        spark, "extra string, `A.B` string, `The Key` string", [("x", "1", "k")]
    )
    changes_df = diff(old_df, new_df, ["THE KEY"])
    assert changes_df.columns == [
        "old_the key",
        "old_a.b",
        "new_the key",
        "new_a.b",
        "TIPO_CAMBIO",
    ]
    assert changes_df.count() == 0
    assert diff(old_df.select("the key"), new_df, ["the key"]).count() == 0
    with pytest.raises(MissingColumnsError, match="extra"):
        diff(new_df, old_df, ["the key"])
    with pytest.raises(ValueError, match="at least one key"):
        diff(old_df, new_df, [])


def test_custom_labels_coalesced_keys_and_changed_columns(spark):
    schema = "k int, a int, b array<int>"
    old_df = make_df(spark, schema, [(1, 1, [1]), (2, 2, None)])
    new_df = make_df(spark, schema, [(1, 1, [2]), (3, 3, [])])
    changes_df = coalesce_key_columns(
        diff(old_df, new_df, ["k"], ChangeLabels("change", "+", "-", "~")), ["k"]
    )
    expected = [(1, "~", ["b"]), (2, "-", ["a"]), (3, "+", ["a", "b"])]
    assert_rows_equal(
        changes_df.select("k", "change", changed_columns(["a", "b"])), expected
    )
