"""Tests for auditing and repairing yearly load outputs, rolling back a load, and logging merge changes."""

from datetime import date

import pytest

from tallyflow.errors import AmbiguousLoadError
from tallyflow.jobs.loading.flows import custom_dataflow_run
from tallyflow.jobs.loading.tables import table_version_diff
from tallyflow.jobs.loading.withdrawal import roll_back_load
from tallyflow.jobs.loading.yearly import INPUT_FOLDER, YearlyLoad
from tallyflow.jobs.quality.audit import audit_outputs, repair_outputs
from tallyflow.plans import OutputFailed
from tallyflow.sinks.files import FileSink
from tallyflow.sinks.table import Table
from tests.awkward import write_dataset
from tests.support import assert_rows_equal, list_part_files, write_text

# Municipality A has a duplicate key in its first year, B has an ambiguous merge in 2022, and one municipality is null.
FILES = {
    2020: [
        "P;A;Hombres;1",
        "P;A;Hombres;2",
        "P;B;Hombres;3",
        "P;;Mujeres;4",
        "P;A;Ambos sexos;5",
    ],
    2021: ["P;A;Hombres;6", "P;C;Hombres;7"],
    2022: ["P;B;Hombres;8", "P;B;Hombres;9"],
    2023: ["P;C;Hombres;10"],
}


def load_date_for_year(year: int) -> date:
    return date(year + 1, 1, 15)


def collect_totals(load: YearlyLoad) -> dict:
    totals_by_output = {}
    for row in load.read_all().collect():
        totals_by_output.setdefault(row.output_name, []).append(int(row.total))
    return {name: sorted(values) for name, values in totals_by_output.items()}


@pytest.fixture
def load(spark, tmp_path):
    for year, lines in FILES.items():
        write_text(
            tmp_path / INPUT_FOLDER / f"yr={year}",
            "\n".join(["provincia;municipio;sexo;total", *lines]),
        )
    return YearlyLoad(spark, str(tmp_path))


def test_audit_and_rollback_produce_expected_outputs(load, tmp_path, monkeypatch):
    for year in FILES:
        try:
            load.run(year, load_date_for_year(year))
        except OutputFailed:
            assert year == 2022
    (tmp_path / INPUT_FOLDER).rename(tmp_path / "gone")
    assert collect_totals(load)["merged"] == [3, 4, 6, 6, 10]

    audit = audit_outputs(load, str(tmp_path / "audit"))
    assert_rows_equal(
        audit.summary.where("NOT agrees"),
        [("raw", load_date_for_year(2022), 2, 0, False)],
    )
    assert (audit.summary.count(), audit.check.passed, audit.check.counts) == (
        8,
        False,
        {"raw": 2},
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSink, "drop_partitions", lambda *_: 1 / 0)
        roll_back_load(load, load_date_for_year(2021))
    roll_back_load(load, load_date_for_year(2021))
    assert collect_totals(load) == {
        "last": [10],
        "historic": [1, 2, 3, 4, 5, 8, 9, 10],
        "merged": [1, 2, 3, 4, 10],
        "raw": [1, 2, 3, 4, 10],
    }
    roll_back_load(load, load_date_for_year(2023))
    assert collect_totals(load) == {
        "last": [8, 9],
        "historic": [1, 2, 3, 4, 5, 8, 9],
        "merged": [1, 2, 3, 4],
        "raw": [1, 2, 3, 4],
    }


def test_rollback_follows_run_order_and_rejects_ambiguous_loads(load, tmp_path):
    load.backfill([2021, 2020], load_date_for_year(2029))
    load.run(2023, load_date_for_year(2028))
    load.run(2021, load_date_for_year(2027))
    totals_before = collect_totals(load)
    files_before = list_part_files(tmp_path)
    assert not roll_back_load(load, load_date_for_year(1999))
    with pytest.raises(AmbiguousLoadError):
        roll_back_load(load, load_date_for_year(2029))
    assert (collect_totals(load), list_part_files(tmp_path)) == (
        totals_before,
        files_before,
    )

    # Municipality C reverts to the previous run's value, even though the backfill has a later load date.
    raw_files = set(load.read("raw").inputFiles())
    assert roll_back_load(load, load_date_for_year(2027)) and not roll_back_load(
        load, load_date_for_year(2027)
    )
    assert [collect_totals(load)[name] for name in ("last", "merged", "raw")] == [
        [10],
        [6, 10],
        [6, 7, 10],
    ]
    assert set(load.read("raw").inputFiles()) < raw_files
    with pytest.raises(AmbiguousLoadError):
        roll_back_load(load, load_date_for_year(2028))


def test_rollback_replays_same_day_runs_in_order(load):
    load.backfill([2020, 2021], load_date_for_year(2021))
    load.run(2021, load_date_for_year(2022))
    load.run(2023, load_date_for_year(2023))
    roll_back_load(load, load_date_for_year(2022))
    assert_rows_equal(
        load.read("merged").where("municipio = 'A'").select("total", "load_date"),
        [("6", load_date_for_year(2021))] * 2,
    )
    assert collect_totals(load)["merged"] == [3, 4, 6, 6, 10]


def test_repair_fixes_only_mismatches_and_is_idempotent(load, tmp_path, monkeypatch):
    load.run(2020, load_date_for_year(2020))
    load.run(2022, load_date_for_year(2022), stop_after="historic")
    load.run(2021, load_date_for_year(2021), stop_after="merged")
    valid_files = set(load.read("raw").inputFiles())
    load.table("raw").append(
        load.read("last").selectExpr(
            "* EXCEPT (load_date)", "DATE '1999-01-01' AS load_date"
        )
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "drop_partitions", lambda *_: 1 / 0)
        repair_outputs(load)
    assert repair_outputs(load) == [("last", 0, 0), ("raw", 0, 2), ("merged", 2, 1)]
    assert collect_totals(load) == {
        "last": [8, 9],
        "historic": [*range(1, 10)],
        "merged": [4, 6, 6, 7, 8, 9],
        "raw": [1, 2, 3, 4, 6, 7, 8, 9],
    }
    assert valid_files < set(load.read("raw").inputFiles())

    files_before = list_part_files(tmp_path)
    assert repair_outputs(load) == [(name, 0, 0) for name in ("last", "raw", "merged")]
    assert (
        list_part_files(tmp_path) == files_before
        and audit_outputs(load, str(tmp_path / "audit")).check.passed
    )


def test_table_version_diff_reports_inserts_and_updates_per_write(spark, tmp_path):
    rows = [(year, *line.split(";")) for year, lines in FILES.items() for line in lines]
    rows_2024 = [
        (2024, "P", "A", "Hombres", ""),
        (2024, "P", "C", "Hombres", "10"),
        (2024, "P", None, "Mujeres", "4"),
    ]
    write_dataset(tmp_path, "muni_population", rows + rows_2024)
    inserted = [
        (2020, "A", "1"),
        (2020, "A", "2"),
        (2020, "B", "3"),
        (2020, None, "4"),
        (2021, "C", "7"),
        (2024, None, "4"),
    ]
    modified = [
        (2021, "A", "1", "6"),
        (2021, "A", "2", "6"),
        (2023, "C", "7", "10"),
        *[(2024, "A", "6", None)] * 2,
    ]
    assert_rows_equal(
        table_version_diff(spark, str(tmp_path)).drop("provincia", "sexo"),
        [
            *(
                (year, municipality, None, total, "NUEVO")
                for year, municipality, total in inserted
            ),
            *((*row, "MODIFICADO") for row in modified),
        ],
    )


def test_dataflow_without_outputs_returns_empty_report(spark, tmp_path):
    metadata = {
        "dataflows": [
            {"name": "idle", "inputs": [], "transformations": [], "outputs": []}
        ]
    }
    report_df = custom_dataflow_run(spark, str(tmp_path), metadata=metadata)
    assert (report_df.columns, report_df.count()) == (
        ["dataflow", "output_name", "rows_written", "rows_stored"],
        0,
    )
