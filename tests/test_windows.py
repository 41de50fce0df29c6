"""Tests that window fields match native Spark window functions without shuffling a whole group to one task."""

import random
from datetime import datetime, timedelta

import pytest

from tallyflow import WindowField, with_window_fields
from tallyflow.jobs.quality.undated import impute_issue_times
from tests.support import assert_rows_equal, make_df, collect_rows, settings, work_of
from tests.test_large_groups import MANY_PARTITIONS_SETTINGS

FRAME_BOUNDS = [
    (None, None),
    (None, -1),
    (None, 0),
    (None, 2),
    (-3, None),
    (0, None),
    (1, None),
    (0, 0),
    (-30, 2),
    (4, 4),
]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    times = [None, *range(-20, 20)]
    values = [
        (rng.choice(keys), n, rng.choice(times), rng.choice([None, n % 7]))
        for n in range(250)
    ]
    return make_df(
        spark, "k string, n int, t int, v int", [*values, ("alone", 250, 1, None)]
    )


def to_window_sql(field: WindowField, window: str) -> str:
    def format_bound(offset: int | None, direction: str) -> str:
        return (
            f"UNBOUNDED {direction}"
            if offset is None
            else f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
        )

    arguments = (
        f"{field.expression}, {field.offset}"
        if field.function in ("lag", "lead")
        else field.expression or ""
    )
    call = f"{field.function}({field.tiles or arguments})"
    if field.function.endswith("_known"):
        call = f"{call.replace('_known', '_value')} IGNORE NULLS"
    if bounds := field.rows or field.range:
        frame_type = "ROWS" if field.rows else "RANGE"
        window += f" {frame_type} BETWEEN {format_bound(bounds[0], 'PRECEDING')} AND {format_bound(bounds[1], 'FOLLOWING')}"
    return f"{call} OVER ({window})"


def assert_matches_native_window(df, keys, order, field_specs):
    fields = [
        WindowField(f"field{index}", *spec[:-1], **spec[-1])
        for index, spec in enumerate(field_specs)
    ]
    window = f"PARTITION BY {', '.join(keys) or 'true'} ORDER BY {', '.join(order)}"
    expected = collect_rows(
        df.selectExpr("*", *(to_window_sql(field, window) for field in fields))
    )
    with settings(df.sparkSession, MANY_PARTITIONS_SETTINGS):
        assert_rows_equal(with_window_fields(df, keys, order, fields), expected)


@pytest.mark.parametrize(("keys", "order"), [(["k"], ["t DESC", "n"]), ([], ["N"])])
def test_positional_functions_and_row_frames_match_native_window(rows, keys, order):
    field_specs = [("row_number", {}), ("lag", "v", {}), ("lead", "v", {"offset": 40})]
    field_specs += [("collect_list", "v", {"rows": (-2, 1)})]
    field_specs += [
        (function, "v", {"rows": bounds})
        for function in ("sum", "max", "count")
        for bounds in FRAME_BOUNDS
    ]
    assert_matches_native_window(rows, keys, order, field_specs)


@pytest.mark.parametrize("keys", [["k"], []])
def test_ntile_and_first_last_non_null_match_native_window_on_sparse_values(rows, keys):
    field_specs = [("ntile", {"tiles": tiles}) for tiles in (1, 7, 100, 1_000)]
    for function in ("first_known", "last_known"):
        field_specs += [
            (function, "if(n % 40 = 3, string(v), NULL)", {"rows": bounds})
            for bounds in FRAME_BOUNDS
        ]
    assert_matches_native_window(rows, keys, ["t DESC", "n"], field_specs)


@pytest.mark.parametrize("order", [["t"], ["t DESC NULLS FIRST", "v NULLS LAST"]])
def test_ranks_and_aggregates_match_native_window_with_ties(rows, order):
    field_specs = [
        (function, {})
        for function in ("rank", "dense_rank", "percent_rank", "cume_dist")
    ]
    field_specs += [
        ("avg", "v", {}),
        ("count_if", "v > 2", {}),
        ("min", "string(n)", {"range": (None, None)}),
    ]
    assert_matches_native_window(rows, ["k"], order, field_specs)


@pytest.mark.parametrize(
    ("order", "reaches"),
    [
        ("t", [(-7, 0), (None, -3), (2, 2)]),
        ("t DESC", [(-2, 5), (4, None), (0, None)]),
        ("t NULLS LAST", [(None, 3), (0, 0)]),
    ],
)
def test_range_frames_match_native_window(rows, order, reaches):
    field_specs = [
        (function, "v", {"range": bounds})
        for function in ("sum", "min", "count")
        for bounds in reaches
    ]
    assert_matches_native_window(rows, ["k"], [order], field_specs)


def test_timestamp_range_frame_has_microsecond_precision_regardless_of_time_zone(spark):
    # Madrid skipped 02:00-03:00 on this date for daylight saving time.
    start = datetime(2025, 3, 30, 1, 30)
    times = [
        start + timedelta(hours=hours, microseconds=micros)
        for hours, micros in ((0, 0), (1, 0), (1, 1), (2, 1))
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        timestamps_df = make_df(spark, "n int, at timestamp_ntz", enumerate(times))
        result = with_window_fields(
            timestamps_df, [], ["at"], [WindowField("at", "count", range=(-3_600, 0))]
        )
        assert_rows_equal(result, [(0, 1), (1, 2), (2, 2), (3, 2)])


def test_imputes_missing_issue_time_from_neighbour_delay_in_same_channel(spark):
    def day(day_of_month: int | None) -> datetime | None:
        return day_of_month and datetime(2025, 1, day_of_month)

    records = [
        (1, None, 10, None),
        (2, None, 11, 9),
        (3, None, 12, 13),
        (4, None, 20, None),
        (5, "fax", 21, None),
    ]
    rows = [
        (correction_id, channel, day(received), day(issued))
        for correction_id, channel, received, issued in records
    ]
    schema = "correction_id bigint, channel string, received_at timestamp_ntz, issued_at timestamp_ntz"
    result = impute_issue_times(make_df(spark, schema, rows * 2)).select(
        "correction_id", "issued_at", "estimated_from"
    )
    assert_rows_equal(
        result,
        [
            (1, day(8), 2),
            (2, day(9), None),
            (3, day(13), None),
            (4, day(21), 3),
            (5, None, None),
        ],
    )


@pytest.mark.parametrize("order", ["id", "tied"])
def test_skewed_group_is_split_across_tasks_even_when_all_rows_tie(spark, order):
    skewed_df = spark.range(0, 60_000, 1, 20).selectExpr(
        "id", "int(id < 0) AS k", "int(id < -1) AS tied"
    )
    fields = [WindowField("number", "row_number"), WindowField("before", "lag", "id")]
    fields += [WindowField("near", "count", range=(-9, 0))]
    with settings(spark, MANY_PARTITIONS_SETTINGS), work_of(spark) as metrics:
        result = collect_rows(
            with_window_fields(skewed_df, ["k"], [order], fields).select(
                "number", "before", "near"
            )
        )
    assert (
        sorted(row[0] for row in result) == list(range(1, 60_001))
        and len({row[1] for row in result}) == 60_000
    )
    assert metrics.most_shuffled_to_a_task < 30_000


@pytest.mark.parametrize(
    "mistake",
    [
        {"function": "rank", "expression": "v"},
        {"function": "lag"},
        {"function": "ntile"},
        {"function": "ntile", "tiles": 0},
        {"function": "rank", "tiles": 4},
        {"function": "last_known", "expression": "v"},
        {"function": "lag", "expression": "v", "rows": (0, 1)},
        {"function": "sum", "expression": "v", "rows": (1, 0)},
        {"function": "sum", "expression": "v", "rows": (None, -2)},
        {"function": "median", "expression": "v", "range": (-1, 0)},
    ],
)
def test_rejects_invalid_window_field(mistake):
    with pytest.raises(ValueError):
        WindowField("field", **mistake)
