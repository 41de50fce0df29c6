"""Tests for tables bucketed by key and for retention of replaced files."""

from datetime import timedelta
from pathlib import Path

import pytest

from tallyflow import Buckets, MergeRule, Table
from tallyflow.sinks import table as tables
from tests.support import assert_rows_equal, list_part_files, make_df, settings, work_of

KV_SCHEMA = "k bigint, v string"


def make_range_df(spark, *bounds, value="old"):
    return spark.range(*bounds).selectExpr("id AS k", f"'{value}' AS v")


def get_input_files(table):
    return set(table.read().inputFiles())


def get_bucket_ids(files):
    return {int(Path(file).parent.name.removeprefix("_bucket=")) for file in files}


def test_small_merge_reads_and_rewrites_one_bucket_without_shuffling_target(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), buckets=Buckets(["k"], 16))
    table.append(make_range_df(spark, 16_000))
    files_before = get_input_files(table)
    with work_of(spark) as metrics:
        table.merge(make_df(spark, "K int, v string", [(7, "new")]), ["k"])
    assert len(files_before) == 16 and len(files_before - get_input_files(table)) == 1
    assert metrics.rows_read < 3_500 and metrics.rows_shuffled <= 2
    assert_rows_equal(
        table.read(), [(k, "new" if k == 7 else "old") for k in range(16_000)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_buckets_split_as_table_grows_and_merge_finds_unsplit_buckets(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    table = Table(spark, str(tmp_path), buckets=Buckets(["k"], max_rows=100))
    table.merge(make_range_df(spark, 150), ["k"])
    table.merge(make_range_df(spark, 150, 700), ["k"])
    assert get_bucket_ids(get_input_files(table)) == {2, 3, *range(8, 16)}

    result = table.merge(
        make_df(spark, KV_SCHEMA, [(3, "new"), (600, "new"), (None, "new")]), ["k"]
    )
    assert (result.rows_inserted, result.rows_updated) == (1, 2) and len(
        get_bucket_ids(get_input_files(table)) & {2, 3}
    ) == 1
    table.compact()
    assert len(get_input_files(table)) == 9
    table.merge(
        make_range_df(spark, 100, 200, value="new").union(
            make_df(spark, KV_SCHEMA, [(None, "x")])
        ),
        MergeRule(["k"], True),
    )
    updated_keys = {3, 600, *range(100, 200)}
    assert_rows_equal(
        table.read(),
        [
            (None, "x"),
            *((k, "new" if k in updated_keys else "old") for k in range(700)),
        ],
    )


def test_table_created_by_merge_is_bucketed_within_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["p"])
    table.merge(
        spark.range(2_100_000).selectExpr("id < 1050000 AS p", "id AS k", "0 AS v"),
        ["p", "k"],
    )
    files_before = get_input_files(table)
    table.merge(spark.sql("SELECT true AS p, 5 AS k, 1 AS v"), ["p", "k"])
    assert (
        get_bucket_ids(files_before) == {2, 3}
        and len({Path(file).parent for file in files_before - get_input_files(table)})
        == 1
    )
    assert_rows_equal(table.read().where("k = 5"), [(True, 5, 1)])


def test_bucketing_stays_correct_after_type_widening_and_key_updates(spark, tmp_path):
    table = Table(spark, str(tmp_path), buckets=Buckets(["k", "x"], 8), widen=True)
    table.append(
        make_df(
            spark,
            "k int, x float, v string",
            [(1, 0.0, "a"), (2, float("nan"), "b"), (3, 0.5, "c")],
        )
    )
    table.merge(make_df(spark, "k int, v string", [(9, "c")]), ["v"])
    source_rows = [(1, -0.0, "A"), (2, float("nan"), "B"), (9, 0.5, "C")]
    table.merge(make_df(spark, "k bigint, x double, v string", source_rows), ["k", "x"])
    assert_rows_equal(table.read(), source_rows)


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path):
    table = Table(spark, str(tmp_path), buckets=Buckets(["k"], 4))
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    ), work_of(spark) as metrics:
        table.append(
            spark.range(0, 80_000, 1, 16).selectExpr(
                "if(id % 4 = 0, id, NULL) AS k", "xxhash64(id) AS v"
            )
        )
    assert metrics.most_shuffled_to_a_task < 15_000 and table.row_count() == 80_000


def test_snapshot_stays_readable_after_writes_until_retention_expires(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), retain=timedelta(hours=2))
    table.merge(make_range_df(spark, 3), ["k"])
    snapshot_df = table.read()
    for step in range(3):
        table.merge(make_range_df(spark, 3, value=str(step)), ["k"])
    assert table.clean_up() == []
    assert_rows_equal(snapshot_df, [(k, "old") for k in range(3)])

    expiry_time = tables.time.time() + 2 * 3_600
    monkeypatch.setattr(tables.time, "time", lambda: expiry_time)
    assert len(table.unused_paths()) == 3 and table.clean_up() == []
    assert len(list_part_files(tmp_path)) == len(get_input_files(table))


def test_cleanup_reports_but_never_deletes_files_from_other_processes(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), retain=timedelta(0))
    table.merge(make_range_df(spark, 3), ["k"])
    other_process_files = list_part_files(tmp_path)
    monkeypatch.setattr(tables, "_own_folders", {})
    for step in range(2):
        table.merge(make_range_df(spark, 3, value=str(step)), ["k"])
    (remaining_path,) = table.clean_up()
    assert (
        list_part_files(Path(remaining_path.removeprefix("file:")))
        == other_process_files
    )
