from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, lit, raise_error

from tallyflow import MergeRule, Table, preview_merge
from tallyflow.errors import (
    MergeConflictError,
    MissingColumnsError,
    SchemaConflictError,
    TableNotFound,
    TableUnreadableError,
    WriteRejectedError,
)
from tallyflow.sinks.table import WriteId
from tallyflow.storage import Location
from tests.support import assert_rows_equal, make_df, collect_rows, write_text

KV_SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def inject_failure(df):
    return df.withColumn("v", raise_error("made to fail").cast("string"))


@pytest.mark.parametrize(
    ("stored", "incoming", "expected", "counts"),
    [
        (
            [(1, "a"), (2, "b")],
            [(2, "c"), (3, "d")],
            [(1, "a"), (2, "c"), (3, "d")],
            (1, 1),
        ),
        ([(1, "a")], [(1, None)], [(1, None)], (0, 1)),
        ([(1, "a")], [], [(1, "a")], (0, 0)),
        ([], [(1, "a")], [(1, "a")], (1, 0)),
        (
            [(None, "a"), (1, "a")],
            [(None, "a"), (1, "a")],
            [(None, "a"), (None, "a"), (1, "a")],
            (1, 1),
        ),
        (
            [(1, "a"), (1, "b")],
            [(1, "c"), (2, "x"), (2, "y")],
            [(1, "c"), (1, "c"), (2, "x"), (2, "y")],
            (2, 2),
        ),
    ],
)
def test_merge_updates_matched_and_inserts_unmatched_rows(
    spark, table, stored, incoming, expected, counts
):
    table.merge(make_df(spark, KV_SCHEMA, stored), ["k"])
    version = table.merge(make_df(spark, KV_SCHEMA, incoming), ["k"])
    assert_rows_equal(table.read(), expected)
    assert (version.rows_inserted, version.rows_updated, version.row_count) == (
        *counts,
        len(expected),
    )


def test_ambiguous_merge_is_flagged_in_preview_and_rejected(spark, table):
    table.append(
        make_df(spark, KV_SCHEMA, [(1, "a"), (2, "b"), (3, None), (None, "c")])
    )
    source_df = make_df(
        spark,
        KV_SCHEMA,
        [(1, "a"), (1, "a"), (2, "x"), (3, None), (4, "y"), (None, "c")],
    )
    expected = [
        (1, 2, 1, "conflict"),
        (2, 1, 1, "update"),
        (3, 1, 1, "unchanged"),
        (4, 1, 0, "insert"),
    ]
    assert_rows_equal(
        preview_merge(table.read(), source_df, ["k"]),
        [*expected, (None, 1, 0, "insert")],
    )
    with pytest.raises(MergeConflictError, match="'k': 1"):
        table.merge(source_df, ["k"])
    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (3, None), (None, "c")])
    assert (table.history().count(), table.unused_paths()) == (1, [])


def test_merge_adds_new_columns_and_preserves_columns_missing_from_source(spark, table):
    table.append(make_df(spark, KV_SCHEMA, [(1, "a"), (2, "b")]))
    table.merge(make_df(spark, "`w.x` string, K int", [("x", 2), ("y", 3)]), ["K"])
    assert table.read().columns == ["k", "v", "w.x"]
    assert_rows_equal(table.read(), [(1, "a", None), (2, "b", "x"), (3, None, "y")])


def test_append_widens_numeric_types_when_enabled_and_adds_nested_fields(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), widen=True)
    table.append(make_df(spark, "n int, s array<struct<a: float>>", [(1, [(0.5,)])]))
    table.append(
        make_df(
            spark,
            "S array<struct<b: string, A: double>>, N bigint",
            [([("x", 0.1)], 2**40)],
        )
    )
    table.append(spark.sql("SELECT 3Y AS n, NULL AS s"))
    assert (
        table.read().schema.simpleString()
        == "struct<n:bigint,s:array<struct<a:double,b:string>>>"
    )
    assert_rows_equal(
        table.read(), [(1, [(0.5, None)]), (2**40, [(0.1, "x")]), (3, None)]
    )


@pytest.mark.parametrize(
    ("write", "error"),
    [
        (
            lambda table, df: table.append(df.withColumn("k", lit("text"))),
            SchemaConflictError,
        ),
        (
            lambda table, df: table.merge(df.withColumn("V", lit(1)), ["k"]),
            SchemaConflictError,
        ),
        (
            lambda table, df: table.append(df.select("*", lit(1).alias("K"))),
            SchemaConflictError,
        ),
        (lambda table, df: table.merge(df, []), ValueError),
        (lambda table, df: table.merge(df, ["absent"]), MissingColumnsError),
        (lambda table, df: table.merge(inject_failure(df), ["k"]), Exception),
        (lambda table, df: table.append(inject_failure(df)), Exception),
        (lambda table, df: table.overwrite(inject_failure(table.read())), Exception),
    ],
)
def test_rejected_or_failed_write_leaves_table_unchanged(spark, table, write, error):
    df = make_df(spark, KV_SCHEMA, [(1, "a")])
    table.append(df)
    with pytest.raises(error):
        write(table, df)
    assert_rows_equal(table.read(), [(1, "a")])
    assert table.unused_paths() == []


def test_failed_first_write_does_not_create_table(spark, table):
    with pytest.raises(Exception, match="made to fail"):
        table.append(inject_failure(make_df(spark, KV_SCHEMA, [(1, "a")])))
    assert not table.exists()
    assert table.history().count() == 0
    with pytest.raises(TableNotFound):
        table.read()
    assert table.merge(make_df(spark, KV_SCHEMA, [(1, "a")]), ["k"]).version == 0


def test_unreadable_table_is_not_treated_as_missing(spark, tmp_path):
    df = make_df(spark, KV_SCHEMA, [(1, "a")])
    # These files are deliberately invalid to simulate corrupt tables.
    write_text(tmp_path / "foreign" / "part.parquet", "not a table")
    write_text(tmp_path / "damaged" / "current.json", '{"schema": ')
    write_text(tmp_path / "pruned" / "audit" / "000000000007.json", "{}")
    for name in ("foreign", "damaged", "pruned"):
        with pytest.raises(TableUnreadableError):
            Table(spark, str(tmp_path / name)).merge(df, ["k"])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t [1]"), partition_by=["P"])
    partitions = ["a/b", "50% é*+", "01", None]
    rows = [(partition, k, "old") for partition in partitions for k in range(3)]
    table.append(make_df(spark, f"p string, {KV_SCHEMA}", rows))
    for index, partition in enumerate(partitions[:3]):
        files_before = set(table.read().inputFiles())
        table.merge(
            make_df(spark, f"p string, {KV_SCHEMA}", [(partition, 0, "new")]),
            ["p", "k"],
        )
        rows[3 * index] = (partition, 0, "new")
        assert (
            len(
                {
                    file.rpartition("/")[0]
                    for file in files_before - set(table.read().inputFiles())
                }
            )
            == 1
        )
    assert_rows_equal(table.read(), rows)
    assert "part-" not in (tmp_path / "t [1]" / "current.json").read_text()

    # If the merge key excludes the partition column, a row can move to another partition or stay in place.
    table.overwrite(
        make_df(spark, f"p string, {KV_SCHEMA}", [("x", 1, "a"), ("x", 2, "b")])
    )
    table.merge(make_df(spark, "k int, p string", [(1, "y")]), ["k"])
    table.merge(make_df(spark, KV_SCHEMA, [(2, "c"), (3, "d")]), ["k"])
    assert_rows_equal(table.read(), [("y", 1, "a"), ("x", 2, "c"), (None, 3, "d")])
    with pytest.raises(WriteRejectedError, match="empty text"):
        table.append(make_df(spark, f"p string, {KV_SCHEMA}", [("", 4, "e")]))
    with pytest.raises(SchemaConflictError, match="partitioned"):
        Table(spark, str(tmp_path / "t [1]"), partition_by=["k"]).append(table.read())
    assert table.read().count() == 3


def test_disk_usage_stays_bounded_over_many_merges(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["p"], retain=timedelta(0))
    table.append(spark.range(1_000).selectExpr("id % 2 AS p", "id AS k", "0 AS v"))
    for step in range(10):
        table.merge(
            spark.sql(f"SELECT {step % 2}L AS p, {step}L AS k, 1 AS v"), ["p", "k"]
        )
        assert (
            spark.read.option("recursiveFileLookup", True)
            .parquet(str(tmp_path / "data"))
            .count()
            <= 1_500
        )
    assert table.read().groupBy().sum("v").first()[0] == 10
    assert [Path(path).name[:7] for path in table.unused_paths()] == ["_write="]


def test_compaction_rewrites_only_small_folders(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by=["p.q"])
    table.append(
        spark.range(0, 5_000, 1, 2).selectExpr(
            "'a/b' AS `p.q`", "int(id) AS k", "sha(string(id)) AS v"
        )
    )
    table.append(make_df(spark, f"`p.q` string, {KV_SCHEMA}", [("alone", 1, "a")]))
    untouched_files = set(table.read().inputFiles())
    batch_df = make_df(
        spark, f"`p.q` string, {KV_SCHEMA}", [("a/b", 1, "a"), (None, None, None)]
    )
    for batch_id in range(3):
        table.append(
            batch_df.withColumn("later", lit(batch_id)) if batch_id else batch_df,
            WriteId("feed", batch_id),
        )
    rows = collect_rows(table.read())

    table.compact(50_000)
    version = table.history().orderBy("version").tail(1)[0]
    assert (
        version.operation,
        version.rows_inserted,
        version.rows_deleted,
        version.row_count,
    ) == ("COMPACT", 0, 0, len(rows))
    assert_rows_equal(table.read(), rows)
    files = set(table.read().inputFiles())
    assert untouched_files < files and len(files - untouched_files) == 2
    table.compact(50_000)
    assert set(table.read().inputFiles()) == files
    assert table.append(batch_df, WriteId("feed", 2)) is None


def test_compaction_reports_stats_for_selected_partitions_and_splits_large_partition(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), partition_by=["p"])
    target_bytes = 200_000
    for step in range(3):
        ids_df = spark.range(step * 8_000, (step + 1) * 8_000, 1, 4)
        table.append(
            ids_df.selectExpr(
                "CASE id % 100 WHEN 0 THEN 1 WHEN 1 THEN 2 END AS p",
                "sha(string(id)) AS v",
            )
        )
    rows = collect_rows(table.read())
    untouched_files = set(
        table.read().where("p = 2").select(input_file_name()).collect()
    )

    small, large = table.compact(target_bytes, [{"p": None}, {"p": 1}])
    assert (
        small.partition,
        small.files_before,
        small.files_after,
        large.files_before,
    ) == ("p=1", 12, 1, 12)
    assert (
        large.files_after > 3
        and 0.7 * target_bytes
        < large.bytes_after / large.files_after
        < 1.1 * target_bytes
    )
    assert (
        set(table.read().where("p = 2").select(input_file_name()).collect())
        == untouched_files
    )
    assert_rows_equal(table.read(), rows)
    with pytest.raises(MissingColumnsError):
        table.compact(target_bytes, [{"v": 1}])


def test_compaction_handles_unpartitioned_and_empty_tables(spark, table, monkeypatch):
    with pytest.raises(TableNotFound):
        table.compact()
    for _ in range(2):
        table.append(make_df(spark, KV_SCHEMA, []))
    table.compact()
    assert_rows_equal(table.read(), [])
    for _ in range(2):
        table.append(make_df(spark, KV_SCHEMA, [(1, "a")]))
    with monkeypatch.context() as patch:
        patch.setattr(Location, "replace_json", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact()
    assert_rows_equal(table.read(), [(1, "a"), (1, "a")])
    table.compact()
    assert_rows_equal(table.read(), [(1, "a"), (1, "a")])
    assert len(table.read().inputFiles()) == 1


def test_merge_casts_to_table_types_only_when_lossless(spark, table):
    table_schema = "k bigint, x double, d decimal(10,2), t timestamp_ntz"
    table.append(make_df(spark, table_schema, [(1, 0.5, Decimal("1.25"), None)]))
    table.merge(
        make_df(
            spark,
            "k int, x int, d decimal(5,1), t date",
            [(1, 7, Decimal("2.5"), date(2025, 3, 30))],
        ),
        ["k"],
    )
    oversized_exprs = [
        f"2 AS k, {2**53 + 1} AS x",
        f"2 AS k, {2**63 - 1} AS x",
        f"double({2**63}) AS k",
    ]
    for lossy_expr in (
        "2.5 AS k",
        *oversized_exprs,
        "2 AS k, 0.125 AS d",
        "2 AS k, 1e9 AS d",
    ):
        with pytest.raises(SchemaConflictError, match="exactly"):
            table.merge(spark.sql(f"SELECT {lossy_expr}"), ["k"])
    assert table.read().dtypes == make_df(spark, table_schema, []).dtypes
    assert_rows_equal(table.read(), [(1, 7.0, Decimal("2.50"), datetime(2025, 3, 30))])


def test_wider_source_types_do_not_change_table_schema(spark, table):
    table.merge(make_df(spark, "k int, x float, s array<int>", [(1, 0.5, [1])]), ["k"])
    table.merge(make_df(spark, "k bigint, x double", [(1, 0.25)]), ["k"])
    for incompatible_expr in (
        f"{2**31} AS k",
        "1 AS k, 0.1D AS x",
        "1 AS k, array(1L) AS s",
    ):
        with pytest.raises(SchemaConflictError):
            table.merge(spark.sql(f"SELECT {incompatible_expr}"), ["k"])
    assert table.read().schema.simpleString() == "struct<k:int,x:float,s:array<int>>"
    assert_rows_equal(table.read(), [(1, 0.25, [1])])


def test_whole_keys_merge_replaces_all_rows_per_key_and_tracks_row_versions(
    spark, table
):
    table.merge(
        make_df(
            spark, KV_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")]
        ),
        ["k"],
    )
    rows = [(1, None, True), (2, "x", None), (2, "y", None), (None, "z", False)]
    source_df = make_df(spark, f"{KV_SCHEMA}, gone boolean", rows)
    version = table.merge(
        source_df, MergeRule(["k"], null_safe=True, delete_flag="gone", whole_keys=True)
    )
    table.compact()
    assert_rows_equal(
        table.read(written_in=True),
        [(2, "x", 1), (2, "y", 1), (None, "z", 1), (3, "e", 0)],
    )
    assert (version.rows_inserted, version.rows_deleted, version.row_count) == (3, 4, 4)


def test_merge_rule_applies_delete_flag_ordering_and_null_safe_keys(spark, table):
    rule = MergeRule(["k"], null_safe=True, newer_by=["at"], delete_flag="gone")
    schema = "k int, at int, gone boolean"
    first_batch = [
        (None, 1, False),
        (1, 5, None),
        (2, 5, False),
        (3, None, False),
        (9, 1, True),
    ]
    second_batch = [
        (None, 2, False),
        (1, 4, True),
        (2, 6, True),
        (3, 0, False),
        (8, 1, True),
    ]
    table.merge(make_df(spark, schema, first_batch), rule)
    version = table.merge(make_df(spark, schema, second_batch), rule)
    assert_rows_equal(table.read(), [(None, 2), (1, 5), (3, 0)])
    assert (version.rows_inserted, version.rows_updated, version.rows_deleted) == (
        0,
        2,
        1,
    )
    table.merge(make_df(spark, schema, [(7, 1, True), (6, 1, False)]), rule)
    assert_rows_equal(table.read(), [(None, 2), (1, 5), (3, 0), (6, 1)])


def test_audit_log_records_writes_and_is_not_required_for_reads(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), {"year": "2025"})
    table.merge(make_df(spark, KV_SCHEMA, [(1, "a"), (2, "b")]), ["k"])
    table.merge(make_df(spark, KV_SCHEMA, [(2, "c")]), ["k"])
    table.overwrite(table.read().where("k = 2").drop("v"))
    history = table.history().orderBy("version")
    assert collect_rows(history.drop("written_at", "parameters")) == [
        (0, "WRITE", "merge", 2, 0, 0, 2),
        (1, "MERGE", "merge", 0, 1, 0, 2),
        (2, "WRITE", "overwrite", 1, 0, 2, 1),
    ]
    assert all(
        isinstance(row.written_at, datetime) and row.parameters == {"year": "2025"}
        for row in history.collect()
    )
    (tmp_path / "table" / "audit").rename(tmp_path / "elsewhere")
    assert_rows_equal(table.read(), [(2,)])


def test_crash_after_commit_does_not_lose_audit_row(spark, table, monkeypatch):
    df = make_df(spark, KV_SCHEMA, [(1, "a")])
    with monkeypatch.context() as patch:
        patch.setattr(Location, "create_json", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.append(df)
    table.append(df)
    assert_rows_equal(table.history().select("version", "row_count"), [(0, 1), (1, 2)])


def test_write_id_makes_writes_idempotent(spark, table):
    df = make_df(spark, KV_SCHEMA, [(None, "a")])
    for write_id in (
        WriteId("feed", 0),
        WriteId("feed", 0),
        WriteId("feed", 1),
        WriteId("other"),
        WriteId("feed", 0),
    ):
        table.merge(df, ["k"], write_id)
    assert table.read().count() == 3


def test_concurrent_write_from_stale_snapshot_is_rejected(spark, table):
    table.append(make_df(spark, KV_SCHEMA, [(1, "a")]))
    stale_snapshot = table._current()
    table.append(make_df(spark, KV_SCHEMA, [(2, "b")]))
    with pytest.raises(WriteRejectedError, match="another writer"):
        table._add(
            stale_snapshot, make_df(spark, KV_SCHEMA, [(3, "c")]), "append", None
        )
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
