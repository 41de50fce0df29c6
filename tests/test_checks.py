import csv
from pathlib import Path

import pytest

from tallyflow import TotalRule
from tallyflow.errors import MissingColumnsError
from tallyflow.jobs.population import SEX_RULE
from tallyflow.jobs.quality.checks import (
    DIFF_EXPORT,
    SEX_TOTAL_EXPORT,
    check_sex_totals,
    check_snapshots,
    run_detail_suite,
    run_suite,
)
from tests.awkward import MAX_LONG
from tests.samples import CSV_2024, CSV_2025
from tests.support import assert_rows_equal, make_df, write_text

KEYS = "provincia, municipio ,sexo"


@pytest.fixture
def files(tmp_path):
    return write_text(tmp_path / "2024.csv", CSV_2024), write_text(
        tmp_path / "2025.csv", CSV_2025
    )


def read_exported_csv(folder, sep=";"):
    (file,) = Path(folder).glob("*.csv")
    with file.open(encoding="utf-8", newline="") as stream:
        return list(csv.reader(stream, delimiter=sep))


def test_groups_fail_when_incomplete_or_totals_mismatch(spark):
    groups = {
        "zero": [("Ambos sexos", "0"), ("Hombres", "0"), ("Mujeres", "0")],
        "largest counts": [
            ("Ambos sexos", "30"),
            ("Hombres", "5"),
            ("Hombres", "10"),
            ("Mujeres", "20"),
        ],
        "other label": [
            ("Ambos sexos", "1.030"),
            ("Hombres", "10"),
            ("Mujeres", "1.020"),
            ("No consta", "99"),
        ],
        "unreadable": [("Ambos sexos", "30"), ("Hombres", "10"), ("Mujeres", "n/a")],
        "no total": [("Hombres", "10"), ("Mujeres", "20")],
        "overflow": [
            ("Ambos sexos", "-2"),
            ("Hombres", str(MAX_LONG)),
            ("Mujeres", str(MAX_LONG)),
        ],
        None: [("hombres", "99")],
    }
    rows = [(k, *row) for k, group in groups.items() for row in group]
    df = make_df(spark, "k string, sexo string, total string", rows)
    expected = [
        ("unreadable", 30, 10, None),
        ("no total", None, 10, 20),
        ("overflow", -2, MAX_LONG, MAX_LONG),
    ]
    assert_rows_equal(
        SEX_RULE.violations(df, ["k"]), [*expected, (None, None, None, None)]
    )


def test_rule_accepts_custom_labels_and_preserves_numeric_values(spark):
    rule = TotalRule("part", "All", ("Part A", "Part B"), value="amount")
    rows = [(1, "All", 2.0), (1, "Part A", 1.5), (1, "Part B", 0.5)]
    rows += [(2, "All", 20.0), (2, "Part A", 1.5), (2, "Part B", 0.5)]
    violations_df = rule.violations(
        make_df(spark, "k int, part string, amount double", rows), ["k"]
    )
    assert violations_df.columns == ["k", "all", "part_a", "part_b"]
    assert_rows_equal(violations_df, [(2, 20.0, 1.5, 0.5)])
    with pytest.raises(ValueError, match="labels"):
        TotalRule("part", "a", ("a",))


def test_rule_accepts_labels_differing_only_in_symbols(spark):
    df = make_df(
        spark,
        "k int, part string, total int",
        [(1, "*", 4), (1, "<65", 1), (1, "65+", 2)],
    )
    assert_rows_equal(
        TotalRule("part", "*", ("<65", "65+")).violations(df, ["k"]), [(1, 4, 1, 2)]
    )
    aliased_rule = TotalRule(
        "part", "*", ("<65", "65+"), names=("everyone", "young", "old")
    )
    assert aliased_rule.violations(df, ["k"]).columns == [
        "k",
        "everyone",
        "young",
        "old",
    ]


def test_diff_check_fails_and_counts_and_exports_changes(spark, files, tmp_path):
    result = check_snapshots(spark, *files, KEYS, str(tmp_path / "out"))
    assert (result.passed, result.findings) == (False, 10)
    assert result.counts == {"NUEVO": 5, "ELIMINADO": 3, "MODIFICADO": 2}
    header, *lines = read_exported_csv(tmp_path / "out")
    assert header == result.rows.columns
    assert len(lines) == result.rows.count() == 10
    assert [
        "Norte",
        "Álamo",
        "Hombres",
        "1.000",
        "Norte",
        "Álamo",
        "Hombres",
        "1.050",
        "MODIFICADO",
    ] in lines


def test_passing_check_overwrites_previous_findings(spark, files, tmp_path):
    failed_result = check_sex_totals(spark, files[1], str(tmp_path / "out"))
    assert [tuple(row) for row in failed_result.sample] == [
        ("Sur", "Cedro", 31, 10, 20),
        ("Sur", "Duna", 7, 7, None),
    ]
    assert "2 findings" in failed_result.describe()
    assert check_sex_totals(spark, files[0], str(tmp_path / "out")).passed
    assert read_exported_csv(tmp_path / "out") == [
        ["provincia", "municipio", "ambos_sexos", "hombres", "mujeres"]
    ]


def test_sample_is_capped_but_export_keeps_all_rows_and_delimiter(spark, tmp_path):
    lines = [f'P|" a|""{n}"" "|Hombres|1' for n in range(25)]
    path = write_text(
        tmp_path / "in.csv", "\n".join(["provincia|municipio|sexo|total", *lines])
    )
    result = check_sex_totals(spark, path, str(tmp_path / "out"), sep="|")
    assert (result.findings, len(result.sample)) == (25, 10)
    assert {line[1] for line in read_exported_csv(tmp_path / "out", "|")[1:]} == {
        f' a|"{n}" ' for n in range(25)
    }


def test_missing_column_in_new_snapshot_raises(spark, files, tmp_path):
    missing_column_csv = write_text(
        tmp_path / "narrow.csv", "provincia;municipio;sexo\n"
    )
    with pytest.raises(MissingColumnsError, match="total"):
        check_snapshots(
            spark, files[0], missing_column_csv, KEYS, str(tmp_path / "out")
        )


def test_suite_reports_each_check_separately(spark, files, tmp_path):
    old_csv, new_csv = files
    suite = run_suite(
        spark,
        str(tmp_path),
        old_csv=old_csv,
        new_csv=new_csv,
        key_columns=KEYS,
        csv=old_csv,
    )
    assert not suite.passed
    assert_rows_equal(
        suite.to_frame(spark), [("diff", 10, False), ("sex_total", 0, True)]
    )
    assert (
        len(read_exported_csv(tmp_path / DIFF_EXPORT)),
        len(read_exported_csv(tmp_path / SEX_TOTAL_EXPORT)),
    ) == (11, 1)


def test_suite_skips_checks_with_missing_arguments_and_continues_after_error(
    spark, files, tmp_path
):
    def run_and_get_statuses(**kwargs):
        suite = run_suite(spark, str(tmp_path), **kwargs)
        return [outcome.status for outcome in suite.outcomes], suite.passed

    assert run_and_get_statuses() == (["skipped", "skipped"], False)
    assert run_and_get_statuses(old_csv=files[0], csv=files[0]) == (
        ["skipped", "passed"],
        True,
    )
    missing_path = str(tmp_path / "absent.csv")
    assert run_and_get_statuses(
        old_csv=files[0], new_csv=missing_path, key_columns=KEYS, csv=files[0]
    ) == (["error", "passed"], False)


def test_detail_suite_exports_both_checks(spark, awkward_dir, tmp_path):
    suite = run_detail_suite(spark, awkward_dir, str(tmp_path))
    assert not suite.passed
    for outcome in suite.outcomes:
        assert (
            len(read_exported_csv(tmp_path / outcome.name)) - 1
            == outcome.result.findings
            > 0
        )
