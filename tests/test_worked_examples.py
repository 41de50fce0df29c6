"""Hand-computed test cases that catch logic errors shared by a job and its SQL. All data is synthetic."""

from datetime import date, datetime

import pytest

from tallyflow import Table
from tallyflow.jobs.catalog import REPORTS
from tallyflow.jobs.population import AGE_BANDS, ALL_AGES
from tallyflow.sources.datasets import SCHEMAS
from tests.awkward import OTHER_SCHEMAS, write_dataset
from tests.support import assert_rows_equal, list_part_files, get_physical_plan

BOTH = "Ambos sexos"
MEN = "Hombres"
WOMEN = "Mujeres"
HEADER = "provincia;municipio;sexo;total"


@pytest.fixture
def run(spark, tmp_path):
    def run_report(name, *args, **datasets):
        for dataset in (*SCHEMAS, *OTHER_SCHEMAS):
            write_dataset(tmp_path, dataset, datasets.get(dataset, []))
        return REPORTS[name](spark, str(tmp_path), *args)

    return run_report


def make_town_rows(year, name, both, men, women):
    return [
        (year, "P", name, sex, total)
        for sex, total in zip((BOTH, MEN, WOMEN), (both, men, women))
        if total
    ]


def make_correction(
    correction_id, issued_day, received_month, name, sex, total, year=2025
):
    issued_at = datetime(2025, 1, issued_day) if issued_day else None
    return (
        correction_id,
        issued_at,
        datetime(2025, received_month, 1),
        year,
        "P",
        name,
        sex,
        total,
        None,
        None,
    )


def files(*contents, replaces=()):
    """Build one delivery per list of lines, with IDs from 0. `replaces` maps a delivery ID to the ID it supersedes."""
    received_at = datetime(2025, 1, 1)
    replaced_ids = dict(replaces)
    return {
        "deliveries": [
            (n, 2025, "office", None, received_at, None, replaced_ids.get(n))
            for n in range(len(contents))
        ],
        "delivery_lines": [
            (n, line_no, line)
            for n, lines in enumerate(contents)
            for line_no, line in enumerate(lines, 1)
        ],
    }


def test_register_latest_entries(run):
    entries = [
        (1, 2024, "Old", 2.0),
        (1, 2025, "New", 1.5),
        (2, 2024, "Same", 3.0),
        (2, 2025, "Same", 4.0),
    ]
    entries += [(3, 2024, "Gone", None), (3, 2026, "Future", 9.0)]
    register = [
        (muni_id, edition, "P", name, area, None, None, None)
        for muni_id, edition, name, area in entries
    ]
    expected = [
        (1, 2025, 2, "New", "Old", -0.5, 2.0),
        (2, 2025, 2, "Same", None, 1.0, 4.0),
    ]
    assert_rows_equal(
        run("register_latest_entries", muni_register=register),
        [*expected, (3, 2024, 1, "Gone", *[None] * 3)],
    )


def test_delivery_total_verdicts(run):
    valid_lines = [HEADER, f"P;A;{BOTH};1.000", f"P;A;{MEN};600", f"P;A;{WOMEN};400"]
    invalid_lines = [
        *valid_lines,
        f"P;B;{MEN};1",
        f"P;C;{BOTH};5",
        f"P;C;{MEN};2",
        f"P;C;{WOMEN};2",
    ]
    assert_rows_equal(
        run(
            "delivery_total_verdicts", **files(valid_lines, invalid_lines, [HEADER])
        ).drop("sender"),
        [(0, 1, 0, 0, True), (1, 3, 1, 1, False), (2, 0, 0, 0, False)],
    )


def test_corrections_total_impact(run):
    published = [
        row
        for name, both in (("A", "5"), ("B", "9"), ("C", "5"), ("D", "5"))
        for row in make_town_rows(2025, name, both, "2", "3")
    ]
    corrections = [
        make_correction(1, 2, 1, "A", MEN, "4"),
        make_correction(2, 1, 2, "A", MEN, "2"),
        make_correction(3, 1, 1, "B", BOTH, "5"),
        make_correction(4, 1, 1, "C", WOMEN, None),
        make_correction(5, 1, 1, "D", MEN, "02"),
        make_correction(6, 1, 1, "Unknown", MEN, "1"),
    ]
    assert_rows_equal(
        run(
            "corrections_total_impact",
            muni_population=published,
            corrections=corrections,
        ).drop("yr", "provincia"),
        [
            ("A", "sound", "unbalanced", 5, 4, 3),
            ("B", "unbalanced", "sound", 5, 2, 3),
            ("C", "sound", "incomplete", 5, 2, None),
        ],
    )


def test_corrections_upsert(run):
    published = [
        *make_town_rows(2025, "A", None, "1", "2"),
        *make_town_rows(2025, "A", None, "9", None),
        *make_town_rows(2024, "Z", "1", None, None),
    ]
    corrections = [
        make_correction(1, 9, 1, "A", MEN, "newest issue, first quarter"),
        make_correction(2, 3, 4, "A", MEN, "wins"),
        make_correction(3, None, 5, "A", MEN, "undated"),
        make_correction(4, 1, 1, "B", MEN, None),
        *[make_correction(5, 1, 1, None, MEN, "7")] * 2,
    ]
    assert_rows_equal(
        run(
            "corrections_upsert", muni_population=published, corrections=corrections
        ).drop("provincia"),
        [
            *[("A", MEN, "wins", 2)] * 2,
            ("A", WOMEN, "2", None),
            ("B", MEN, None, 4),
            (None, MEN, "7", 5),
        ],
    )


def test_partitioned_table_output(spark, tmp_path, run):
    published = [
        row
        for year in (2023, 2024, 2025)
        for row in make_town_rows(year, "A", None, "1", "2")
    ]
    corrections = [
        make_correction(1, 1, 1, "A", MEN, "5", 2024),
        make_correction(2, 1, 1, "A", MEN, "6"),
    ]
    result_df = run(
        "partitioned_table_output",
        str(tmp_path / "out"),
        muni_population=published,
        corrections=corrections,
    )
    assert_rows_equal(
        result_df,
        [(*row[:4], "5") if row[::3] == (2024, MEN) else row for row in published],
    )
    table = Table(spark, str(tmp_path / "out/data/tables/population"))
    active_files = {file.rpartition("/data/")[2] for file in table.read().inputFiles()}
    all_files = {
        str(file).rpartition("/data/")[2] for file in list_part_files(tmp_path)
    }
    assert {file.split("/")[1] for file in all_files - active_files} == {"yr=2024"}
    assert (
        "(yr"
        in get_physical_plan(table.read().where("yr = 2023"))
        .partition("PartitionFilters")[2]
        .partition("]")[0]
    )


def test_resent_delivery_diff(run):
    old_lines = [HEADER, "P;A;H;1", "P;A;H;2", "P;B;H;3", "P;;H;4"]
    new_lines = [
        "TOTAL;sexo;municipio;provincia",
        "2;H;A;P",
        "5;H;C;P",
        "4;H;;P",
        '"6;H;D;P',
    ]
    assert_rows_equal(
        run(
            "resent_delivery_diff",
            **files(old_lines, new_lines, new_lines, replaces={1: 0, 2: 99}),
        ).drop("provincia", "sexo"),
        [
            (1, "A", "1", "2", "MODIFICADO"),
            (1, "B", "3", None, "ELIMINADO"),
            (1, "C", None, "5", "NUEVO"),
            (1, None, "4", None, "ELIMINADO"),
            (1, None, None, "4", "NUEVO"),
        ],
    )


def test_csv_type_inference(run):
    lines = ["a;b;c;d", "+1;1.234;1.234.567;", "a;b;c;d", "-20;7;;", "too;few"]
    assert_rows_equal(
        run("csv_type_inference", **files(lines)),
        [
            (0, 1, "a", 2, "bigint"),
            (0, 2, "b", 2, "double"),
            (0, 3, "c", 1, "string"),
            (0, 4, "d", 0, "string"),
        ],
    )


def test_constant_boundary_totals(run):
    totals = [
        (2020, "A", "1"),
        (2020, "B", "2"),
        (2022, "A", "40"),
        (2022, "B", "3"),
        (2024, "C", "1.000"),
    ]
    published = [
        row
        for year, name, total in totals
        for row in make_town_rows(year, name, total, None, None)
    ]
    changes = [
        (1, 2022, "P", "A", "B", "merged"),
        (2, 2023, "P", "B", "C", "renamed"),
        (3, 2023, "Q", "C", "D", "renamed"),
    ]
    assert_rows_equal(
        run(
            "constant_boundary_totals", muni_population=published, name_changes=changes
        ).drop("provincia"),
        [
            (2020, "C", 3, 2),
            (2022, "A", 40, 1),
            (2022, "C", 3, 1),
            (2024, "C", 1000, 1),
        ],
    )


def test_figure_validity_history(run):
    totals = [
        (2018, "A", "5"),
        (2020, "A", "05"),
        (2021, "B", ".."),
        (2022, "A", "5"),
        (2023, "A", "6"),
    ]
    published = [
        row
        for year, name, total in totals
        for row in make_town_rows(year, name, total, None, None)
    ]
    assert_rows_equal(
        run("figure_validity_history", muni_population=published).drop(
            "provincia", "sexo"
        ),
        [
            ("A", 1, 5, 2018, 2021),
            ("A", 2, 5, 2022, 2023),
            ("A", 3, 6, 2023, None),
            ("B", 1, None, 2021, 2022),
        ],
    )


def test_age_sex_balancing(run):
    # With uniform seed cells, the fit is proportional to the product of the marginals: each band of 30 splits 1:2.
    band_totals = [
        (sex, band, total)
        for band in AGE_BANDS
        for sex, total in ((BOTH, "30"), (MEN, "1"), (WOMEN, "1"))
    ]
    cells = [
        (2025, "P", "A", "01", *row)
        for row in [*band_totals, (MEN, ALL_AGES, "60"), (WOMEN, ALL_AGES, "120")]
    ]
    assert_rows_equal(
        run("age_sex_balancing", age_population=cells).select(
            "sexo", "edad", "reported", "fitted"
        ),
        [
            (sex, band, 1, fitted)
            for band in AGE_BANDS
            for sex, fitted in ((MEN, 10.0), (WOMEN, 20.0))
        ],
    )


def test_events_json_dataflow(run):
    event_time = datetime(2024, 3, 1, 23, 59)
    props = [
        '{"k": -4}',
        '{"k": 4.0}',
        '{"k": "4"}',
        '{"k":2}],"x":[1',
        '{"k":3}],"complete":true} junk',
    ]
    events = [
        (event_id, event_time, 7, "view", payload)
        for event_id, payload in enumerate(props)
    ]
    events += [(8, event_time, 7, "error", props[0]), (9, None, 7, "view", props[0])]
    assert_rows_equal(
        run("events_json_dataflow", events=events),
        [(0, 7, "view", date(2024, 3, 1), 23, -4)],
    )


def make_total_rows(*totals):
    """Build both-sexes population rows from (year, town, total) tuples."""
    return [
        row
        for year, name, total in totals
        for row in make_town_rows(year, name, total, None, None)
    ]


def sections(*totals):
    return [
        (2025, "P", name, section, BOTH, ALL_AGES, total)
        for name, section, total in totals
    ]


def test_year_over_year_change(run):
    published = make_total_rows(
        (2020, "A", "0"),
        (2021, "A", "10"),
        (2022, "A", "5"),
        (2022, "A", "20"),
        (2024, "A", "30"),
    )
    assert_rows_equal(
        run("year_over_year_change", muni_population=published).drop(
            "provincia", "municipio", "sexo"
        ),
        [
            (2020, 0, None, None, None, 0.0),
            (2021, 10, 0, 10, None, 5.0),
            (2022, 20, 10, 10, 1.0, 10.0),
            (2024, 30, None, None, None, 25.0),
        ],
    )


def test_largest_municipalities(run):
    sizes = [*range(20, 11, -1), 5, 5, 4]
    published = make_total_rows(
        *((2025, f"T{index}", str(size)) for index, size in enumerate(sizes))
    )
    result_df = run("largest_municipalities", muni_population=published).select(
        "population", "size_rank"
    )
    assert_rows_equal(
        result_df, [*zip(range(20, 11, -1), range(1, 10)), (5, 10), (5, 10)]
    )


def test_section_running_share(run):
    cells = sections(
        ("A", "10", "1"),
        ("A", "9", "3"),
        ("A", "9", "2"),
        ("A", "02", ".."),
        ("B", "1", "0"),
    )
    assert_rows_equal(
        run("section_running_share", age_population=cells).drop("provincia"),
        [
            ("A", "10", 1, 1, 4, 0.25),
            ("A", "9", 3, 4, 4, 0.75),
            ("B", "1", 0, 0, 0, None),
        ],
    )


def test_territorial_totals(run):
    published = [
        *make_town_rows(2025, "A", "99", "1", "2"),
        *make_town_rows(2025, "B", None, "10", "20"),
        *make_town_rows(2025, "C", "5", "5", None),
    ]
    result_df = run(
        "territorial_totals",
        muni_population=published,
        provinces=[("P", "01", "R"), ("Q", "02", "R")],
    )
    areas = [("provincia", "R", "P"), ("comunidad", "R", None), ("country", None, None)]
    assert_rows_equal(result_df, [(2025, *area, 2, 11, 22, 33) for area in areas])


def test_table_state_as_of(run):
    published = [
        *make_town_rows(2020, "A", "3", "1", "2"),
        *make_town_rows(2023, "A", None, "..", None),
        *make_town_rows(2024, "A", None, "7", "8"),
    ]
    assert_rows_equal(
        run("table_state_as_of", muni_population=published).drop(
            "provincia", "municipio"
        ),
        [(MEN, None, 2020, 2023, 2), (WOMEN, 2, 2020, 2020, 1)],
    )


def test_stale_key_report(run):
    published = make_total_rows(
        (2020, "A", "1"),
        (2021, "A", "1"),
        (2020, "B", "1"),
        (2020, "C", "1"),
        (2025, "C", "1"),
    )
    changes = [
        (1, 2021, "P", "A", "Early", "renamed"),
        (3, 2022, "P", "A", "Late", "renamed"),
    ]
    changes += [(2, 2022, "P", "A", "C", "merged")]
    assert_rows_equal(
        run("stale_key_report", muni_population=published, name_changes=changes).drop(
            "provincia"
        ),
        [("A", 2021, "merged", "C"), ("B", 2020, None, None)],
    )


def test_duplicate_key_report(run):
    records = [
        ("A", "1.000"),
        ("A", "1000"),
        ("B", "1"),
        ("B", "1"),
        (None, "1"),
        ("", "1"),
    ]
    result_df = run(
        "duplicate_key_report",
        muni_population=make_total_rows(*((2025, *record) for record in records)),
    )
    assert_rows_equal(
        result_df.drop("yr", "provincia", "sexo"),
        [("A", 2, 2, "conflicting"), ("B", 2, 1, "repeated"), (None, 1, 1, "null_key")],
    )


def test_repair_missing_figure(run):
    records = [
        ("A", None, "1", "2"),
        ("B", "5", "n/d", "2"),
        ("C", "1", "2", None),
        ("D", "5", None, None),
    ]
    published = [row for record in records for row in make_town_rows(2025, *record)]
    result_df = run("repair_missing_figure", muni_population=published).drop(
        "yr", "provincia"
    )
    assert_rows_equal(result_df, [("A", BOTH, 3, False), ("B", MEN, 3, True)])


def test_successor_names(run):
    changes = [
        (1, 2000, "P", "A", "B", "renamed"),
        (2, 2001, "P", "B", "A", "merged"),
        (3, 2002, "P", "A", "C", None),
    ]
    assert_rows_equal(
        run(
            "successor_names",
            name_changes=[*changes, (4, None, "P", "C", "D", "merged")],
        ).drop("provincia"),
        [(1, "A", "C", 3, True), (2, "B", "C", 2, True), (3, "A", "C", 1, False)],
    )


def test_current_delivery_versions(run):
    result_df = run(
        "current_delivery_versions",
        **files(*[[]] * 6, replaces={1: 0, 2: 1, 3: 99, 4: 5, 5: 4}),
    )
    cycle_rows = [(4, None, None, False), (5, None, None, False)]
    assert_rows_equal(
        result_df,
        [
            (0, 0, 0, False),
            (1, 0, 1, False),
            (2, 0, 2, True),
            (3, 3, 0, True),
            *cycle_rows,
        ],
    )


def test_material_change_diff(run):
    pairs = [
        ("A", "100", "110"),
        ("B", "100", "111"),
        ("C", "10", "15"),
        ("D", "1", ".."),
        ("E", "1", None),
    ]
    published = make_total_rows(
        *((2024, name, old) for name, old, _ in pairs),
        *((2025, f" {name}", new) for name, _, new in pairs),
    )
    assert_rows_equal(
        run("material_change_diff", muni_population=published).drop(
            "provincia", "sexo"
        ),
        [
            ("b", 100, 111, "MODIFICADO"),
            ("d", 1, None, "MODIFICADO"),
            ("e", 1, None, "ELIMINADO"),
        ],
    )


def test_diff_summary_by_year(run):
    old_totals = [
        (2020, "A", "1"),
        (2020, "A", "2"),
        (2020, None, "1"),
        (2020, "B", "1"),
    ]
    published = make_total_rows(
        *old_totals,
        (2021, "A", "2"),
        (2021, "A", "3"),
        (2021, None, "1"),
        (2023, "A", "1"),
    )
    result_df = run("diff_summary_by_year", muni_population=published)
    assert_rows_equal(
        result_df, [(2021, "MODIFICADO", 3), (2021, "NUEVO", 1), (2021, "ELIMINADO", 2)]
    )


def test_delivery_control_counts(run):
    datasets = files(*[[HEADER, "a", "", HEADER, "a"]] * 4, [], [HEADER])
    declared_counts = [2, 3, 1, None, 0]
    datasets["deliveries"] = [
        (*row[:5], count, None)
        for row, count in zip(datasets["deliveries"], declared_counts)
    ]
    assert_rows_equal(
        run("delivery_control_counts", **datasets).select(
            "delivery_id", "data_lines", "status"
        ),
        [
            (0, 2, "ok"),
            (1, 2, "short"),
            (2, 2, "long"),
            (3, 2, "undeclared"),
            (4, 0, "no_lines"),
            (5, 0, "no_manifest"),
        ],
    )


def test_sex_total_scorecard(run):
    records = [
        ("A", "3", "1", "2"),
        (None, "3", "1", "2"),
        ("C", "4", "1", "2"),
        ("D", "3", "1", None),
    ]
    published = [row for record in records for row in make_town_rows(2025, *record)]
    assert_rows_equal(
        run("sex_total_scorecard", muni_population=published),
        [(2025, "P", 4, 1, 1, 0.5)],
    )


def test_register_coverage_check(run):
    register = [
        (muni_id, 2025, "P", name, *[None] * 4)
        for muni_id, name in enumerate(["A", "B", "B", "C"])
    ]
    published = make_total_rows(
        (2025, "A", "1"), (2025, "B", "1"), (2025, "D", "1"), (2024, "E", "1")
    )
    assert_rows_equal(
        run(
            "register_coverage_check", muni_population=published, muni_register=register
        ).drop("yr", "provincia"),
        [
            ("B", 1, 2, "ambiguous"),
            ("C", 0, 1, "not_in_file"),
            ("D", 1, 0, "not_in_register"),
        ],
    )


def test_section_sum_check(run):
    published = make_total_rows(
        (2025, "A", "3"),
        (2025, "B", "3"),
        (2025, "C", "3"),
        (2025, "D", "3"),
        (2024, "A", "9"),
    )
    cells = sections(
        ("A", "1", "1"),
        ("A", None, "2"),
        ("B", "1", "4"),
        ("C", "1", "3"),
        ("C", "2", ".."),
    )
    assert_rows_equal(
        run("section_sum_check", muni_population=published, age_population=cells).drop(
            "yr", "provincia", "sexo"
        ),
        [("B", 3, 4, 1), ("C", 3, None, 2), ("D", 3, None, 0)],
    )


def make_cell_row(year, section, sex, band, total):
    return year, "P", "A", section, sex, band, total


def test_yearly_file_derived_fields_shares_parsing_and_save_modes(run):
    rows = [
        *make_town_rows(2025, "A", "19.999", "999", "1.000"),
        *make_town_rows(2025, None, "20001", "n/d", None),
    ]
    rows += make_town_rows(2024, "A", "5", None, None)
    assert_rows_equal(
        run("derived_field_chain", muni_population=rows).select(
            "total", "total_text", "size_band", "place"
        ),
        [
            (19_999, "19.999", "medium", "A (P)"),
            (999, "999", "small", "A (P)"),
            (1_000, "1.000", "medium", "A (P)"),
            (20_001, "20001", "large", None),
            (None, "n/d", None, None),
        ],
    )
    expected_shares = [
        ("P", "A", 19_999, 40_000, 0.499975),
        ("P", None, 20_001, 40_000, 0.500025),
    ]
    assert_rows_equal(run("chained_dataflows", muni_population=rows), expected_shares)
    irregular_df = run("parse_grouped_totals", muni_population=rows * 2).where(
        "NOT regular"
    )
    assert_rows_equal(
        irregular_df, [("20001", 20_001, False, 2), ("n/d", None, False, 2)]
    )
    outcomes = {
        "overwrite": (0, 5, False),
        "append": (1, 5, False),
        "ignore": (1, 0, False),
        "error": (1, 0, True),
    }
    expected_modes = [
        (mode, *outcome)
        for mode, outcome in (outcomes | {"errorifexists": outcomes["error"]}).items()
    ]
    assert_rows_equal(run("file_save_modes", muni_population=rows), expected_modes)


def test_standardization_and_profiling_pick_most_frequent_spelling(run):
    rows = [
        (2025, "P", name, None, "1")
        for name in ("El Álamo", "El Álamo", " EL  ALAMO", "El Ãlamo ", "Olmo", None)
    ]
    preferred_df = run("standardize_place_names", muni_population=rows).select(
        "municipio_key", "preferred_municipio"
    )
    assert_rows_equal(preferred_df, [*[("el alamo", "El Álamo")] * 3, ("olmo", "Olmo")])
    profile_df = run("column_profile", muni_population=rows).where(
        "column_name IN ('municipio', 'sexo')"
    )
    assert_rows_equal(
        profile_df,
        [
            (2025, "municipio", 6, 1, 2, 4, 10, "El Álamo"),
            (2025, "sexo", 6, 6, 0, 0, None, None),
        ],
    )


def test_municipality_failing_validation_keeps_previous_year_rows(run):
    rows = [
        *make_town_rows(2024, "A", "3", "1", "2"),
        *make_town_rows(2025, "A", "9", "1", "2"),
        *make_town_rows(2025, "B", "7", "3", "4"),
    ]
    loaded_df = run(
        "gated_yearly_load",
        muni_population=[*rows, *make_town_rows(2025, "C", "2", "1", "1") * 2],
    ).drop("provincia")
    assert_rows_equal(
        loaded_df,
        [
            ("A", MEN, 1, 2024),
            ("A", WOMEN, 2, 2024),
            ("B", MEN, 3, 2025),
            ("B", WOMEN, 4, 2025),
        ],
    )


def test_register_nested_fields_postal_codes_and_diffs(run):
    founded = date(1959, 12, 31)
    postal_codes = ["00002", " 00001 ", None, "00002", "123"]
    register = [
        (1, 2024, "P", "Old", 1.5, founded, (3.0, 4.0, 7), postal_codes[::-1]),
        (1, 2025, "P", "New", 1.5, founded, (3.0, 4.0, 7), postal_codes),
        (2, 2024, "P", "Gone", 2.0, None, None, None),
        (3, 2025, "P", "Bare", None, None, None, None),
    ]
    expected_fields = [
        (1, 7, 5.0, 150.0, 1950, ["00001", "00002", "123"], 3),
        (3, None, None, None, None, [], 0),
    ]
    assert_rows_equal(
        run("register_nested_fields", muni_register=register), expected_fields
    )
    expected_codes = [(1, "P", "New", code) for code in ("00001", "00002", "00002")]
    assert_rows_equal(
        run("explode_postal_codes", muni_register=register), expected_codes
    )
    expected_diff = [
        (1, "New", "MODIFICADO", "municipio,postal_codes"),
        (2, "Gone", "ELIMINADO", None),
    ]
    expected_diff += [(3, "Bare", "NUEVO", None)]
    assert_rows_equal(run("register_typed_diff", muni_register=register), expected_diff)
    boundary_changes = [
        (1, "MODIFICADO", 1.5, 1.5, "postal_codes"),
        (2, "ELIMINADO", 2.0, None, "area_km2"),
    ]
    assert_rows_equal(
        run("register_boundary_changes", muni_register=register),
        [*boundary_changes, (3, "NUEVO", None, None, "")],
    )


def test_age_detail_diff_branching_filters_and_findings_sample(run):
    cells = [
        make_cell_row(2024, "1", MEN, "75+", "4"),
        make_cell_row(2025, "1", MEN, "75+", "04"),
        make_cell_row(2025, "1", BOTH, "75+", "4"),
    ]
    cells += [make_cell_row(year, None, None, "75+", "1") for year in (2024, 2025)]
    diff_df = run("age_detail_diff", age_population=cells).select(
        "sexo", "old_total", "new_total", "TIPO_CAMBIO"
    )
    unmatched_rows = [
        (BOTH, None, "4", "NUEVO"),
        (None, None, "1", "NUEVO"),
        (None, "1", None, "ELIMINADO"),
    ]
    assert_rows_equal(diff_df, [(MEN, "4", "04", "MODIFICADO"), *unmatched_rows])
    branch_counts = [
        (name, year, 1)
        for name in ("by_sex", "small_cells", "unlabelled")
        for year in (2024, 2025)
    ]
    assert_rows_equal(
        run("branching_filters", age_population=cells),
        [*branch_counts, ("totals", 2025, 1)],
    )
    extra_cells = [
        make_cell_row(2025, str(section), WOMEN, "75+", "1")
        for section in range(20, 30)
    ]
    sample_df = run("findings_sample", age_population=cells + extra_cells).select(
        "seccion", "findings"
    )
    assert_rows_equal(
        sample_df, [(str(section), 12) for section in (1, *range(20, 29))]
    )


def test_age_band_check_flags_missing_bands_and_sum_mismatches(run):
    totals = {"sound": "6", "off by one": "7", "short": "5"}
    cells = [
        make_cell_row(2025, section, MEN, ALL_AGES, total)
        for section, total in totals.items()
    ]
    cells += [
        make_cell_row(2025, section, MEN, band, "1")
        for section in totals
        for band in AGE_BANDS
    ][:-1] * 2
    result_df = run("age_band_total_check", age_population=cells).select(
        "seccion", "all_ages", "band_sum", "missing_bands"
    )
    assert_rows_equal(result_df, [("off by one", 7, 6, 0), ("short", 5, None, 1)])


def test_rollup_check_sums_leaf_nodes_not_direct_children(run):
    units = [
        (1, None, "5"),
        (2, 1, "9"),
        (3, 2, "2"),
        (4, 2, "3"),
        (5, 99, ".."),
        (6, 6, "1"),
        (7, 6, "1"),
    ]
    result_df = run(
        "settlement_rollup_check",
        settlements=[(*ids, "P", "unit", total) for *ids, total in units],
    )
    tree_rows = [
        (1, 5, 0, 2, 5, "ok"),
        (2, 9, 1, 2, 5, "mismatch"),
        (3, 2, 2, 1, 2, "ok"),
        (4, 3, 2, 1, 3, "ok"),
    ]
    cycle_rows = [(unit_id, 1, None, None, None, "cycle") for unit_id in (6, 7)]
    assert_rows_equal(
        result_df, [*tree_rows, (5, None, 0, 1, None, "incomplete"), *cycle_rows]
    )


def test_delivery_columns_are_resolved_by_name(run):
    lines = [
        "TOTAL;extra;Municipio",
        '1;x;" A;""B"""',
        "TOTAL;extra;Municipio",
        "",
        '2;x;"open',
        "3",
    ]
    result_df = run("csv_delivery_scan", **files(lines)).select(
        "line_no", "provincia", "municipio", "total"
    )
    assert_rows_equal(result_df, [(2, None, ' A;"B"', "1"), (6, None, None, "3")])


def test_only_csv_converts_empty_strings_to_null(run):
    result_df = run(
        "format_conversion", corrections=[make_correction(1, 2, 3, ' "A"\n', MEN, "")]
    )
    totals = {"parquet": "", "orc": "", "json": "", "csv": None}
    assert_rows_equal(
        result_df.select("file_format", "total", "municipio"),
        [(*item, ' "A"\n') for item in totals.items()],
    )
