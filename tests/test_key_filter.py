"""Tests that batches too large to broadcast shuffle only the target rows they may match."""

import pytest

from tallyflow import Buckets, MergeRule, Table
from tallyflow.errors import MergeConflictError
from tallyflow.operators.key_filter import KeyFilter
from tallyflow.sinks import table as tables
from tests.support import assert_rows_equal, make_df, collect_rows, settings, work_of
from tests.test_buckets import make_range_df


@pytest.fixture
def no_small_batches(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("count", [0, 1_000, 200_000])
def test_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    key_filter = KeyFilter.of(spark.range(count), ["id"], count)
    df = spark.range(count + 100_000)
    assert key_filter.strangers(df).where(f"id < {count}").isEmpty()
    candidate_count = key_filter.candidates(df).count()
    assert (
        count <= candidate_count < count + 300
        and candidate_count + key_filter.strangers(df).count() == count + 100_000
    )


def test_filter_respects_max_bytes(spark):
    capped_filter = KeyFilter.of(spark.range(10_000), ["id"], 10_000, max_bytes=8_000)
    assert (
        capped_filter.blocks.count() == 100
        and capped_filter.strangers(spark.range(20_000)).count() > 7_000
    )
    assert KeyFilter.of(spark.range(20_000), ["id"], 20_000, max_bytes=8_000) is None


def test_filter_matches_equal_keys_across_types_and_representations(spark):
    keys_df = make_df(
        spark, "`a.b` bigint, x double", [(1, -0.0), (None, float("nan")), (None, None)]
    )
    rows = [(1, 0.0), (None, float("nan")), (None, None)]
    assert_rows_equal(
        KeyFilter.of(keys_df, ["a.b", "x"], 3).candidates(
            make_df(spark, "`a.b` int, x float", rows)
        ),
        rows,
    )


def test_large_batch_spanning_all_buckets_shuffles_only_matching_rows(
    spark, tmp_path, no_small_batches
):
    table = Table(spark, str(tmp_path), buckets=Buckets(["k"], 8))
    table.append(make_range_df(spark, 100_000))
    with work_of(spark) as metrics:
        merge_result = table.merge(
            make_range_df(spark, 0, 110_000, 100, value="new"), ["k"]
        )
    assert (merge_result.rows_inserted, merge_result.rows_updated) == (
        100,
        1_000,
    ) and metrics.rows_shuffled < 8_000
    expected_keys = [*range(100_000), *range(100_000, 110_000, 100)]
    assert_rows_equal(
        table.read(), [(k, "old" if k % 100 else "new") for k in expected_keys]
    )

    with work_of(spark) as metrics:
        matched_rows = collect_rows(
            table.read_keys(make_range_df(spark, 50, 110_000, 100), ["k"])
        )
    assert (
        sorted(matched_rows) == [(k, "old") for k in range(50, 100_000, 100)]
        and metrics.rows_shuffled < 5_000
    )


@pytest.mark.parametrize(
    "rule",
    [
        MergeRule(["k"]),
        MergeRule(["k"], null_safe=True, newer_by=["n"], delete_flag="gone"),
        MergeRule(["k"], null_safe=True, whole_keys=True),
    ],
)
def test_filtered_merge_matches_broadcast_merge_with_bucket_splits(
    spark, tmp_path, monkeypatch, rule
):
    target_df = spark.range(399).selectExpr(
        "nullif(id % 150, 9) AS k", "id % 2 AS p", "id % 5 AS n", "'old' AS v"
    )
    changes = [
        (None, 0, 9, False),
        (1, 0, 0, False),
        (2, 1, 9, True),
        *((k, 0, 3, None) for k in range(145, 170)),
    ]
    results = []
    for broadcast_bytes in (0, 1 << 20):
        monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
        table = Table(
            spark,
            f"{tmp_path}/{broadcast_bytes}",
            partition_by=["p"],
            buckets=Buckets(["k"], max_rows=100),
        )
        table.append(target_df)
        merge_result = table.merge(
            make_df(spark, "k int, p int, n int, gone boolean", changes), rule
        )
        results.append(
            (
                table.read(written_in=True),
                (
                    merge_result.rows_inserted,
                    merge_result.rows_updated,
                    merge_result.rows_deleted,
                ),
            )
        )
    (filtered_df, counts), (broadcast_df, expected_counts) = results
    assert counts == expected_counts
    assert_rows_equal(filtered_df, collect_rows(broadcast_df))


def test_filtered_merge_rejects_ambiguous_matches_and_inserts_unmatched_batch(
    spark, tmp_path, no_small_batches
):
    table = Table(spark, str(tmp_path))
    table.merge(make_range_df(spark, 100), ["k"])
    with pytest.raises(MergeConflictError):
        table.merge(make_range_df(spark, 2).union(make_range_df(spark, 1)), ["k"])
    assert table.merge(make_range_df(spark, 100, 103), ["k"]).rows_inserted == 3
    assert_rows_equal(table.read(), [(k, "old") for k in range(103)])
