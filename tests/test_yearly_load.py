from collections import Counter
from datetime import date

import pytest

from tallyflow.errors import DocumentError
from tallyflow.jobs.loading.yearly import INPUT_FOLDER, YearlyLoad, read_legacy_file
from tallyflow.plans import OutputFailed
from tallyflow.plans.journal import RunJournal
from tallyflow.sinks.files import write_csv
from tallyflow.sources.datasets import read_dataset
from tallyflow.storage import Location
from tests.load_model import LoadModel
from tests.samples import CSV_2024, CSV_2025
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, write_text

DAY = date(2026, 1, 15)
NULL_KEY_ROW = ";Sin provincia;Hombres;1\n"


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException to bypass `except Exception` cleanup handlers."""


@pytest.fixture
def load(spark, tmp_path):
    write_text(tmp_path / INPUT_FOLDER / "yr=2024", CSV_2024)
    write_text(tmp_path / INPUT_FOLDER / "yr=2025", CSV_2025)
    return YearlyLoad(spark, str(tmp_path))


def sizes(load):
    counts = Counter(row[0] for row in collect_rows(load.read_all()))
    return [counts[name] for name in ("last", "historic", "merged", "raw")]


def test_consecutive_yearly_loads_and_rerun(load):
    for year, expected in (
        (2024, [6, 6, 4, 4]),
        (2025, [8, 14, 7, 9]),
        (2025, [8, 22, 7, 14]),
    ):
        load.run(year)
        assert sizes(load) == expected
    merged_df = load.read("merged")
    assert collect_rows(merged_df.select("domain", "load_date").distinct()) == [
        ("demography", date.today())
    ]
    assert_rows_equal(
        merged_df.where("sexo = 'Hombres' AND provincia = 'Norte'").select("total"),
        [("1.050",), ("40",)],
    )


def test_backfill_of_edge_case_files_matches_reference_model(
    spark, awkward_dir, tmp_path
):
    write_csv(
        read_dataset(spark, awkward_dir, "muni_population"),
        str(tmp_path / INPUT_FOLDER),
        partition_by=["yr"],
    )
    load = YearlyLoad(spark, str(tmp_path), multiline=True)
    model = LoadModel(awkward_dir)
    report_df = load.backfill(run_date=DAY)
    assert_rows_equal(report_df.drop("cause"), model.backfill(DAY))
    causes = [
        cause
        for (cause,) in collect_rows(
            report_df.where("status = 'failed'").select("cause")
        )
    ]
    assert len(causes) == 2 and all(
        "several incoming rows" in cause for cause in causes
    )
    assert_rows_equal(load.read_all(), model.rows())
    assert_rows_equal(load.inventory(), model.inventory())
    assert_rows_equal(load.table_writes().drop("written_at"), model.writes)


def test_backfill_continues_after_year_with_missing_file(load):
    load.run(2024)
    report_rows = collect_rows(load.backfill([1999, 2025]))
    assert [row[:-1] for row in report_rows] == [
        (1999, "failed", None, 6, 4, 4),
        (2025, "loaded", 8, 14, 7, 9),
    ]
    assert "PATH_NOT_FOUND" in report_rows[0][-1]


def test_resumed_run_keeps_original_run_date_and_year(load):
    load.run(2024, "2025-01-15")
    load.run(2025, DAY, run_id="new year", stop_after="historic")
    assert sizes(load) == [8, 14, 4, 4]
    with pytest.raises(DocumentError, match="year"):
        load.run(2024, run_id="new year")
    assert [
        entry.output.name for entry in load.run(2025, "2030-01-01", run_id="new year")
    ] == ["merged", "raw"]
    assert load.run(2025, run_id="new year") == []
    assert sizes(load) == [8, 14, 7, 9]
    assert_rows_equal(
        load.read("raw").groupBy("load_date").count(),
        [(date(2025, 1, 15), 4), (DAY, 5)],
    )


def test_crash_at_each_step_causes_no_data_loss_or_duplicates(
    load, tmp_path, monkeypatch
):
    """Crash each attempt at the first file move or journal update that has not already crashed."""
    write_text(tmp_path / INPUT_FOLDER / "yr=2030" / "a.csv", CSV_2025 + NULL_KEY_ROW)
    write_text(
        tmp_path / INPUT_FOLDER / "yr=2030" / "b.csv",
        "provincia;municipio;sexo;total\n" + NULL_KEY_ROW,
    )
    load.run(2024)
    move_to = Location.move_to
    mark_done = RunJournal.mark_done
    seen_crash_points = set()

    def crash_once(point):
        if point not in seen_crash_points:
            seen_crash_points.add(point)
            raise SimulatedCrash

    monkeypatch.setattr(
        Location,
        "move_to",
        lambda self, target: crash_once(target.uri) or move_to(self, target),
    )
    monkeypatch.setattr(
        RunJournal,
        "mark_done",
        lambda self, step, n: crash_once(step) or mark_done(self, step, n),
    )
    for _ in range(30):
        try:
            load.run(2030, DAY, run_id="crashing")
            break
        except SimulatedCrash:
            continue
    assert sum("load_date=2026-01-15" in point for point in seen_crash_points) == 1
    assert sizes(load) == [10, 16, 9, 11]


def test_failed_merge_leaves_both_tables_unchanged(load, tmp_path):
    load.run(2024)
    write_text(
        tmp_path / INPUT_FOLDER / "yr=2026", CSV_2024 + "Norte;Brezo;Hombres;41\n"
    )
    with pytest.raises(OutputFailed, match="merged"):
        load.run(2026)
    assert sizes(load) == [7, 13, 4, 4]


def test_read_history_prunes_partitions_outside_date_range(load, tmp_path):
    load.run(2024, "2025-01-15", stop_after="historic")
    # This file is deliberately corrupt, so the read fails unless its partition is pruned.
    write_text(
        tmp_path / "data/output/population/historic/load_date=2026-01-15/part.json.gz",
        "not gzip",
    )
    history_df = load.read_history(date(2025, 1, 15), date(2025, 12, 31))
    assert "PartitionFilters: [isnotnull(load_date" in get_physical_plan(history_df)
    assert_rows_equal(history_df.groupBy("load_date").count(), [(date(2025, 1, 15), 6)])


def test_decade_summary_reads_only_matching_years(load, tmp_path):
    write_text(tmp_path / INPUT_FOLDER / "yr=2019", CSV_2024)
    assert_rows_equal(
        load.decade_summary("202"), [(2024, 6, 2, 2190), (2025, 8, 3, 2188)]
    )
    assert_rows_equal(load.decade_summary("199"), [])


def test_read_legacy_file_parses_latin1_tsv(spark, tmp_path):
    path = write_text(
        tmp_path / "legacy.tsv",
        'Peñón\t" a\t""b"""\t..\t1.000\n\t""\tÁ \t..\n',
        "latin-1",
    )
    assert_rows_equal(
        read_legacy_file(spark, path),
        [("Peñón", ' a\t"b"', None, "1.000"), (None, None, "Á ", None)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_legacy_file_preserves_quoted_line_break(spark, tmp_path, line_end):
    path = write_text(
        tmp_path / "legacy.tsv",
        f'"a\rb"\tc\td\t1{line_end}e\tf\tg\t2{line_end}',
        "latin-1",
    )
    assert_rows_equal(
        read_legacy_file(spark, path, True, line_end),
        [("a\rb", "c", "d", "1"), ("e", "f", "g", "2")],
    )
