"""Tests for the shuffle volume and output size of the loads and their checks. All data is synthetic."""

import gzip
import json
from datetime import date

import pytest
from pyspark.sql.functions import expr

from tallyflow import Buckets, DigestTree, MergeRule, Table, diff
from tallyflow.errors import MergeConflictError
from tallyflow.jobs.changes.sections import check_sections
from tallyflow.jobs.loading.folders import publish_snapshot, read_snapshot
from tallyflow.jobs.loading.tables import get_merge_changes
from tallyflow.jobs.loading.withdrawal import roll_back_load
from tallyflow.jobs.loading.yearly import INPUT_FOLDER, YearlyLoad
from tallyflow.jobs.population import SECTION_KEY
from tallyflow.jobs.quality.audit import audit_outputs, repair_outputs
from tallyflow.operators import diff as diffs
from tallyflow.operators import skew
from tallyflow.sinks import packing
from tallyflow.sinks import table as tables
from tallyflow.sinks.files import FileSink
from tests.support import (
    assert_rows_equal,
    list_part_files,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
    work_of,
    write_text,
)
from tests.test_buckets import get_input_files, make_range_df

TOWN_COUNT = 2_000


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def load_date_for_year(year):
    return date(year + 1, 1, 15)


@pytest.fixture
def load(spark, tmp_path):
    for year in (2023, 2024, 2025):
        lines = (f"P;Town {town};Hombres;{year}" for town in range(TOWN_COUNT))
        write_text(
            tmp_path / INPUT_FOLDER / f"yr={year}",
            "\n".join(["provincia;municipio;sexo;total", *lines]),
        )
    return YearlyLoad(spark, str(tmp_path))


def test_json_outputs_are_smaller_than_input(load, tmp_path):
    load.run(2024, load_date_for_year(2024), stop_after="historic")
    for name in ("last", "historic"):
        (part_file,) = list_part_files(tmp_path / "data/output/population" / name)
        assert (
            part_file.stat().st_size
            < (tmp_path / INPUT_FOLDER / "yr=2024").stat().st_size / 2
        )
        towns = [
            json.loads(line)["municipio"]
            for line in gzip.decompress(part_file.read_bytes()).splitlines()
        ]
        assert towns == [f"Town {town}" for town in range(TOWN_COUNT)]


def test_large_merge_joins_within_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tables, "TASK_ROWS", 3_000, raising=False)
    table = Table(spark, str(tmp_path), buckets=Buckets(["k"], 4))
    table.append(make_range_df(spark, 10_000))
    with work_of(spark) as metrics:
        table.merge(make_range_df(spark, 100, 10_100, value="new"), ["k"])
    # Expect three shuffles of hashes, plus one each for the target and source rows.
    assert metrics.rows_shuffled < 51_000 and len(get_input_files(table)) == 8
    assert_rows_equal(
        table.read(), [(k, "old" if k < 100 else "new") for k in range(10_100)]
    )
    assert_rows_equal(table.read_keys(make_range_df(spark, 7, 8), ["k"]), [(7, "old")])


def test_key_hash_collision_is_not_a_merge_conflict(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    table = Table(spark, str(tmp_path))
    rule = MergeRule(["a", "b"], null_safe=True)
    # Spark's hash skips nulls, so these two keys collide.
    colliding_rows = [("x", None, 2), (None, "x", 3)]
    schema = "a string, b string, v int"
    table.merge(make_df(spark, schema, [("x", None, 1)]), rule)
    table.merge(make_df(spark, schema, colliding_rows), rule)
    with pytest.raises(MergeConflictError):
        table.merge(make_df(spark, schema, [*colliding_rows, (None, "x", 4)]), rule)
    assert_rows_equal(table.read(), colliding_rows)


def figures(spark, num_towns, total_expr):
    key_exprs = "'P' AS provincia", "string(id) AS municipio", "'Hombres' AS sexo"
    return spark.range(num_towns).selectExpr(*key_exprs, f"{total_expr} AS total")


def test_merge_changes_use_a_single_shuffle(spark):
    with work_of(spark) as metrics:
        changes_df = get_merge_changes(
            figures(spark, TOWN_COUNT, "'1'"), figures(spark, TOWN_COUNT + 1, "'2'")
        )
        expected = [(str(town), "1", "2", "MODIFICADO") for town in range(TOWN_COUNT)]
        assert_rows_equal(
            changes_df.drop("provincia", "sexo"),
            [*expected, (str(TOWN_COUNT), None, "2", "NUEVO")],
        )
    assert metrics.rows_shuffled < 2.1 * TOWN_COUNT


def test_merge_changes_use_a_splittable_join_for_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 1_000)
    before_df, after_df = (
        figures(spark, 8_000, total_expr).withColumn(
            "municipio", expr("if(municipio = '0', '0', 'hot')")
        )
        for total_expr in ("string(id)", "'new'")
    )
    expected = [
        ("hot" if old_total else "0", str(old_total), "new")
        for old_total in range(8_000)
    ]
    changes_df = get_merge_changes(before_df, after_df).select(
        "municipio", "old_total", "new_total"
    )
    assert "Join" in get_physical_plan(changes_df)
    assert_rows_equal(changes_df, expected)


def test_rollback_shuffles_loaded_rows_once(spark, load):
    for year in (2024, 2025):
        load.run(year, load_date_for_year(year))
    with work_of(spark) as metrics:
        roll_back_load(load, load_date_for_year(2025))
    assert metrics.rows_shuffled < 3.1 * TOWN_COUNT
    assert_rows_equal(
        load.read("merged").select("municipio", "total"),
        [(f"Town {town}", "2024") for town in range(TOWN_COUNT)],
    )


@pytest.fixture
def hot_load(spark, tmp_path, monkeypatch):
    """Return a skewed load where town A and the null town are hot keys, while towns B and C are not."""
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 5)
    towns_by_year = {
        2023: [*"AAAAA", *[""] * 5, "B"],
        2024: ["A", "", "B"],
        2025: ["A", "", "C"],
    }
    for year, towns in towns_by_year.items():
        lines = (f"P;{town};Hombres;{year}" for town in towns)
        write_text(
            tmp_path / INPUT_FOLDER / f"yr={year}",
            "\n".join(["provincia;municipio;sexo;total", *lines]),
        )
    return YearlyLoad(spark, str(tmp_path))


def test_rollback_restores_hot_keys(hot_load):
    for year in (2023, 2024, 2025):
        hot_load.run(year, load_date_for_year(year))
    roll_back_load(hot_load, load_date_for_year(2025))
    expected = [*[("A", "2024"), (None, "2023")] * 5, (None, "2024"), ("B", "2024")]
    assert_rows_equal(hot_load.read("merged").select("municipio", "total"), expected)


def test_repairing_merged_table_shuffles_raw_table_once(spark, load):
    for year in (2025, 2024):
        load.run(year, load_date_for_year(year))
    load.output("last").sink.write(
        load.read_history(load_date_for_year(2025), load_date_for_year(2025))
    )
    with work_of(spark) as audit_metrics:
        assert audit_outputs(load, f"{load.base_dir}/audit").check.counts == {
            "merged": 2 * TOWN_COUNT
        }
    with work_of(spark) as repair_metrics:
        assert repair_outputs(load)[-1] == ("merged", TOWN_COUNT, TOWN_COUNT)
    assert repair_metrics.rows_shuffled - audit_metrics.rows_shuffled < 4.1 * TOWN_COUNT
    assert_rows_equal(
        load.read("merged").select("municipio", "total"),
        [(f"Town {town}", "2025") for town in range(TOWN_COUNT)],
    )


def test_repair_handles_hot_keys(hot_load):
    hot_load.run(2023, load_date_for_year(2023))
    hot_load.run(2025, load_date_for_year(2025), stop_after="historic")
    assert repair_outputs(hot_load) == [("last", 0, 0), ("raw", 3, 0), ("merged", 3, 1)]
    expected = [
        *[(None, "2023")] * 5,
        ("B", "2023"),
        ("A", "2025"),
        (None, "2025"),
        ("C", "2025"),
    ]
    assert_rows_equal(hot_load.read("merged").select("municipio", "total"), expected)


def cells(spark, num_rows, total_expr="'1'"):
    """Build a skewed DataFrame with ten rows per section and 90% of the sections in one province."""
    location_exprs = (
        "if(id div 10 % 10 = 0, string(id div 100 % 5), 'large') AS provincia",
        "'M' AS municipio",
    )
    cell_exprs = (
        "string(id div 10) AS seccion",
        "'Hombres' AS sexo",
        "string(id % 10) AS edad",
        f"{total_expr} AS total",
    )
    return spark.range(0, num_rows, 1, 2).selectExpr(*location_exprs, *cell_exprs)


@pytest.mark.parametrize("count", [20_000, 80_000])
def test_snapshot_rows_per_task_are_bounded_at_any_input_size(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(packing, "WRITE_TASK_BYTES", 1 << 20, raising=False)
    df = cells(spark, count).selectExpr("2025 AS yr", "*")
    with work_of(spark) as metrics:
        assert publish_snapshot(df, str(tmp_path)) == count
    assert (
        metrics.most_shuffled_to_a_task < 8_000
        and len(list_part_files(tmp_path)) <= 6 + count // 6_000
    )
    assert_rows_equal(read_snapshot(spark, str(tmp_path)), collect_rows(df))


@pytest.mark.parametrize("count", [0, 5])
def test_rebalance_handles_unpartitioned_data_with_no_hashable_columns(
    spark, tmp_path, count
):
    df = spark.range(count).selectExpr("map('id', id) AS entries")
    written_df = FileSink(
        str(tmp_path), "parquet", "overwrite", rebalance=True
    ).write_and_read(df)
    assert_rows_equal(
        written_df.selectExpr("entries['id']"), [(i,) for i in range(count)]
    )


def test_audit_shuffles_each_compared_row_once(spark, load):
    for year in (2024, 2025):
        load.run(year, load_date_for_year(year))
    with work_of(spark) as metrics:
        audit = audit_outputs(load, f"{load.base_dir}/audit")
    # Years of data on the two sides of each comparison: 1 + 1 for `last`, 2 + 2 for `raw` and 1 + 2 for `merged`.
    assert (
        metrics.rows_shuffled < 9.1 * TOWN_COUNT
        and audit.check.passed
        and audit.summary.count() == 4
    )


def test_section_check_bounds_task_size_and_compresses_export(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(diffs, "TASK_ROWS", 5_000, raising=False)
    old_df = cells(spark, 20_000)
    new_df = cells(spark, 20_000, "'2'")
    paths = [str(tmp_path / name) for name in ("old", "new", "export")]
    for df, path in zip((old_df, new_df), paths):
        DigestTree.of(df, SECTION_KEY, path)
    with work_of(spark) as metrics:
        result = check_sections(old_df, new_df, *paths)
    assert metrics.most_shuffled_to_a_task < 6_000 and metrics.rows_shuffled < 55_000
    (export_file,) = list_part_files(tmp_path / "export")
    assert (
        len(gzip.decompress(export_file.read_bytes()).splitlines())
        == 1 + result.cells.findings
        == 20_001
    )


def test_diff_by_group_matches_diff(spark):
    def make_skewed_df(step):
        group_expr = "if(id < 5000, 0, nullif(id % 40, 7)) AS g"
        return spark.range(0, 5_300, step).selectExpr(
            group_expr, "nullif(id % 4999 div 2, 3) AS k", f"id % {step + 1} AS v"
        )

    old_df = make_skewed_df(1)
    new_df = make_skewed_df(2).selectExpr("int(g) AS G", "k", "v")
    assert_rows_equal(
        diffs.diff_by_group(old_df, new_df, ["g", "k"], ["G"]),
        collect_rows(diff(old_df, new_df, ["g", "k"])),
    )
