import json
import shutil

import pytest

from tallyflow import Table
from tallyflow.cli import main
from tallyflow.jobs.loading.yearly import INPUT_FOLDER
from tests.samples import CSV_2024, CSV_2025
from tests.support import assert_rows_equal, write_text


@pytest.fixture
def cli(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args], spark)
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_cli


def test_run_inspection_and_maintenance_commands(cli, tmp_path):
    write_text(tmp_path / INPUT_FOLDER / "yr=2024", CSV_2024)
    assert (
        cli("run", "--year", 2024, "--run-date", "2025-01-15", "--base-dir", tmp_path)[
            0
        ]
        == 0
    )
    assert "Brezo" in cli("show", tmp_path / "data/delta/merged")[1]
    assert "WRITE" in cli("history", tmp_path / "data/delta/raw")[1]
    assert cli("audit", "--base-dir", tmp_path, "--export-dir", tmp_path) == (
        0,
        "outputs: passed\n",
    )
    assert "raw: 0 rows added, 0 removed" in cli("repair", "--base-dir", tmp_path)[1]
    assert cli("compact", tmp_path / "data/delta/raw")[1].startswith(
        "load_date=2025-01-15: 1 files of"
    )
    assert cli("withdraw", "2020-01-15", "--base-dir", tmp_path) == (
        0,
        "no run is dated 2020-01-15\n",
    )
    assert cli("withdraw", "2025-01-15", "--base-dir", tmp_path)[0] == 0
    assert "Brezo" not in cli("show", tmp_path / "data/delta/merged")[1]
    assert cli("history", tmp_path / "data/delta/absent")[0] == 2
    assert cli("unused", tmp_path / "data/delta/raw") == (0, "")
    assert cli("compact", tmp_path / "data/delta/absent")[0] == 2
    assert cli("run", "--year", 1999, "--base-dir", tmp_path)[0] == 2
    assert (
        cli(
            "run",
            write_text(tmp_path / "cut_off.json", '{"dataflows": ['),
            "--year",
            2024,
        )[0]
        == 2
    )
    assert cli("backfill", "--years", 1999, "--base-dir", tmp_path)[0] == 1
    exit_code, output = cli("run")
    assert exit_code == 2 and "no value for placeholder {{ year }}" in output
    with pytest.raises(SystemExit):
        cli("withdraw")


def test_invalid_cast_returns_null_unless_ansi_is_enabled(cli, spark, tmp_path):
    write_text(tmp_path / "in.csv", "total\n7\nn/d\n")
    csv_input = {
        "name": "rows",
        "config": {"path": "in.csv", "format": "csv"},
        "spark_options": {"header": True},
    }
    cast_step = {
        "name": "rows",
        "type": "select",
        "input": "rows",
        "config": {"columns": ["CAST(total AS INT) AS n"]},
    }
    output = {
        "name": "out",
        "type": "delta",
        "input": "rows",
        "config": {"table": "t", "save_mode": "append"},
    }
    dataflow = {
        "name": "flow",
        "inputs": [csv_input],
        "transformations": [cast_step],
        "outputs": [output],
    }
    document_path = write_text(
        tmp_path / "document.json", json.dumps({"dataflows": [dataflow]})
    )
    run_args = (
        "run",
        f"file://{document_path}",
        "--year",
        2025,
        "--base-dir",
        tmp_path,
    )
    assert (cli(*run_args)[0], cli(*run_args, "--ansi")[0]) == (0, 2)
    assert_rows_equal(
        Table(spark, str(tmp_path / "data/delta/t")).read(), [(7,), (None,)]
    )


def test_check_exit_code_reflects_result(cli, tmp_path):
    old_path = write_text(tmp_path / "old.csv", CSV_2024)
    new_path = write_text(tmp_path / "new.csv", CSV_2025)
    check_args = ("check", "--export-dir", tmp_path)
    assert cli(*check_args, "--csv", old_path) == (
        0,
        "diff: skipped\nsex_total: passed\n",
    )
    assert (
        cli(
            *check_args,
            "--csv1",
            old_path,
            "--csv2",
            new_path,
            "--key-cols",
            "provincia,municipio,sexo",
        )[0]
        == 1
    )
    cp1252_args = (
        "--csv1",
        write_text(tmp_path / "western.csv", CSV_2024, "cp1252"),
        "--key-cols",
        "municipio,sexo",
    )
    utf16_args = (
        "--csv2",
        write_text(tmp_path / "marked.csv", CSV_2024, "utf-16"),
        "--reader",
        "detect_encoding",
    )
    assert (
        cli(
            *check_args,
            *cp1252_args,
            *utf16_args,
            "--encoding",
            "windows-1252",
            "--digest-first",
        )[0]
        == 0
    )
    assert cli(*check_args, "--csv", tmp_path / "absent.csv")[0] == 2


def test_report_saves_output_and_rejects_unsupported_year_option(
    cli, spark, awkward_dir, tmp_path
):
    options = ("--data-dir", awkward_dir, "--year", 2025)
    assert cli("report", "upsert_preview", *options, "--save", tmp_path / "out")[0] == 0
    assert "action" in spark.read.parquet(str(tmp_path / "out")).columns
    assert cli("report", "pivot_by_sex", *options) == (
        2,
        "error: pivot_by_sex takes no year\n",
    )


def test_stream_ingests_files_from_landing_dir(cli, spark, awkward_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{awkward_dir}/corrections.parquet", tmp_path / "landing")
    assert (
        cli(
            "stream",
            "archive",
            "--landing-dir",
            tmp_path / "landing",
            "--output-dir",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert Table(spark, str(tmp_path / "out" / "archive")).read().count() == 400
