"""Tests for skew-handling operators that spread a hot key across multiple tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tallyflow import MergeRule
from tallyflow.jobs.analysis.trends import largest_municipalities
from tallyflow.operators.chains import resolve_chains
from tallyflow.operators.merge import ACTION_COLUMN, merge_rows
from tallyflow.operators.ordered import with_running_aggregate, asof_join_next
from tallyflow.operators.skew import (
    deduplicate_stream,
    join_lookup,
    repeat_rows,
    tiled_join,
    with_group_aggregates,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
)

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 1_000)
    return spark.range(0, 60_000, 1, 8).select(
        key.alias("k"), xxhash64("id").alias("v")
    )


def generate_keyed_rows(count, seed):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [None, None, "a", "b", "c"]
    return [
        (rng.choice(keys), n, rng.choice([None, rng.randint(-9, 9)]))
        for n in rng.sample(range(1_000), count)
    ]


@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("fold", ["sum", "max", "min"])
def test_running_aggregates_match_window_functions(spark, keys, fold):
    df = make_df(spark, "k string, n int, v int", generate_keyed_rows(300, 1))
    window = Window.partitionBy(*keys).orderBy("n")
    frame_ends = (-1, 0, Window.unboundedFollowing)
    expected_columns = (
        getattr(F, fold)("v").over(window.rowsBetween(Window.unboundedPreceding, end))
        for end in frame_ends
    )
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        result_df = with_running_aggregate(
            df, keys, ["n"], fold, col("v"), before="a", through="b", overall="c"
        )
        assert_rows_equal(result_df, collect_rows(df.select("*", *expected_columns)))


def test_asof_join_next_finds_first_strictly_later_row(spark):
    left, right = generate_keyed_rows(200, 2), generate_keyed_rows(300, 3)
    expected = [
        (k, n, v, min(((m,) for j, m, _ in right if j == k and m > n), default=None))
        for k, n, v in left
    ]
    left, right = (
        make_df(spark, "k string, n int, v int", rows) for rows in (left, right)
    )
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        assert_rows_equal(asof_join_next(left, right, ["k"], ["n"], "next"), expected)


def test_group_aggregates_use_skew_join_for_hot_key(spark, skewed):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        result_df = with_group_aggregates(skewed, ["k"], {"size": F.count("*")})
        group_sizes = {row.k: row.size for row in result_df.collect()}
        assert "skew=true" in get_physical_plan(result_df)
    assert (group_sizes[-1], group_sizes[1]) == (30_000, 60)


@pytest.mark.parametrize("plan", [{"hot_rows": 5_000}, {"small_batch": True}])
def test_merge_splits_hot_keys_in_source_and_target(spark, skewed, plan):
    source_df = skewed.select((col("k") - 5_000).alias("k"), "v").union(
        make_df(spark, "k bigint, v bigint", [(-1, 0)])
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        merged_df = merge_rows(skewed, source_df, MergeRule(["k"]), **plan).withColumn(
            "task", spark_partition_id()
        )
        rows = merged_df.collect()
    assert Counter(row[ACTION_COLUMN] for row in rows) == {
        "keep": 30_000,
        "update": 30_000,
        "insert": 60_000,
    }
    for hot_key in (-1, -5_001):
        assert (
            max(Counter(row.task for row in rows if row.k == hot_key).values()) < 10_000
        )


def test_small_batch_merge_uses_only_broadcast_joins(spark):
    target_df = spark.range(60_000).selectExpr("id AS k", "1L AS v")
    source_df = make_df(
        spark, "k bigint, v bigint", [(7, 0), (-1, 0), (-1, 0), (None, 0)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merged_df = merge_rows(target_df, source_df, MergeRule(["k"]), small_batch=True)
        change_counts = Counter(
            tuple(row) for row in merged_df.collect() if row[-1] != "keep"
        )
    assert change_counts == {
        (7, 0, "update"): 1,
        (-1, 0, "insert"): 2,
        (None, 0, "insert"): 1,
    }
    assert (
        "SortMergeJoin" not in get_physical_plan(merged_df).partition("Initial Plan")[0]
    )


def test_lookup_matches_null_keys_only_when_null_safe(spark):
    df = make_df(spark, "k int", [(1,), (None,)])
    lookup_df = make_df(spark, "k bigint, v string", [(1, "a"), (None, "b")])
    assert_rows_equal(join_lookup(df, lookup_df, ["k"]), [(1, "a"), (None, None)])
    assert_rows_equal(
        join_lookup(df, lookup_df, ["k"], null_safe=True), [(1, "a"), (None, "b")]
    )


def test_tiled_join_matches_inner_join(spark):
    left_df = make_df(spark, "k string, a int, b int", generate_keyed_rows(80, 4) * 2)
    right_df = make_df(spark, "k string, c int, d int", generate_keyed_rows(50, 5))
    assert_rows_equal(
        tiled_join(left_df, right_df, ["k"], tile_rows=7),
        collect_rows(left_df.join(right_df, "k")),
    )


def test_repeat_rows_handles_chunk_boundaries(spark):
    counts = [(1,), (100_000,), (100_001,), (350_000,)]
    repeated_df = repeat_rows(make_df(spark, "n bigint", counts), col("n"), spread=True)
    assert_rows_equal(repeated_df.groupBy("n").count(), [(n, n) for (n,) in counts])


def test_deduplicate_stream_keeps_one_row_per_key(skewed):
    counts = dict(collect_rows(deduplicate_stream(skewed, "k").groupBy("k").count()))
    assert len(counts) == 501
    assert set(counts.values()) == {1}


def test_rank_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan_lines = get_physical_plan(
        largest_municipalities(spark, awkward_dir)
    ).splitlines()
    assert "Partial" in next(
        line for line in reversed(plan_lines) if "WindowGroupLimit" in line
    )


def test_resolve_chains_handles_deep_chains_cycles_and_dangling_links(spark):
    depth = 700
    chain_edges = [(n, n - 1) for n in range(depth)]
    cyclic_edges = [(-2, -2), (-3, -4), (-4, -5), (-5, -3), (-6, -5)]
    df = make_df(
        spark, "node int, link int", [*chain_edges, *cyclic_edges, (-9, None)]
    ).selectExpr("*", "node AS root", "1L AS along", "1L AS below")
    resolved_df = resolve_chains(
        df, "node", "link", from_end=["root"], sum_along=["along"], sum_below=["below"]
    )
    expected = [(n, 0, n + 1, depth - n, n) for n in range(depth)] + [
        (n, None, None, None, None) for n, _ in cyclic_edges
    ]
    assert_rows_equal(
        resolved_df.select("node", "root", "along", "below", "hops"),
        [*expected, (-9, -9, 1, 1, 0)],
    )
