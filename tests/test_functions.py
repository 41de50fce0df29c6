import itertools
import re
import statistics

import pytest
from pyspark.sql.functions import col, lit, transform

from tallyflow.functions.delimited import (
    build_dialect_patterns,
    field_value,
    split_record,
)
from tallyflow.functions.names import fold, normalize_name
from tallyflow.functions.numbers import (
    differs_materially,
    exact_sum,
    parse_grouped_integer,
    is_canonical_count,
)
from tallyflow.functions.statistics import array_median
from tests.awkward import MAX_LONG, EDGE_CASE_TOTALS
from tests.support import assert_rows_equal, make_df, number, collect_rows, settings


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_grouped_integer_is_independent_of_ansi_mode(spark, ansi):
    cases = {
        "1.234": 1234,
        "1.234.567": 1234567,
        "-1.000": -1000,
        "1.5": 15,
        " +12 ": 12,
        "1.234,5": None,
        "..": None,
    }
    expected = [*cases.items(), *((text, number(text)) for text in EDGE_CASE_TOTALS)]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_df(spark, "text string", [(text,) for text, _ in expected])
        assert_rows_equal(df.select("text", parse_grouped_integer("text")), expected)


def test_is_canonical_count_accepts_only_standard_format(spark):
    cases = [
        ("0", True),
        ("999", True),
        ("1.000", True),
        ("1000", False),
        ("01", False),
        ("1.00", False),
    ]
    cases += [
        ("+1", False),
        ("1\n", False),
        ("9.999.999.999.999.999.999", False),
        (None, False),
    ]
    df = make_df(spark, "text string", [case[:1] for case in cases])
    assert_rows_equal(df.select("text", is_canonical_count(col("text"))), cases)


def test_exact_sum_is_null_only_if_final_value_overflows(spark):
    rows = [
        ("fits", MAX_LONG),
        ("fits", MAX_LONG),
        ("fits", -MAX_LONG),
        ("over", MAX_LONG),
        ("over", 1),
    ]
    df = make_df(spark, "k string, n bigint", rows)
    assert_rows_equal(
        df.coalesce(1).groupBy("k").agg(exact_sum("n")),
        [("fits", MAX_LONG), ("over", None)],
    )


def test_material_change_exceeds_absolute_and_relative_thresholds(spark):
    cases = [
        (10, 15, False),
        (10, 16, True),
        (100, 110, False),
        (100, 89, True),
        (-100, -110, False),
    ]
    cases += [(MAX_LONG, -MAX_LONG, True), (None, 1, None)]
    df = make_df(spark, "old bigint, new bigint", [case[:2] for case in cases])
    assert_rows_equal(df.select("*", differs_materially(col("old"), col("new"))), cases)


def test_name_folding_and_normalization(spark):
    cases = [
        (" Á\N{NO-BREAK SPACE}\tA\N{COMBINING ACUTE ACCENT}Ñ ", "a an"),
        ("İSTANBUL", "istanbul"),
        ("Straße Ø", "straße ø"),
        ("\x1fa", "\x1fa"),
        (None, None),
    ]
    assert_rows_equal(
        make_df(spark, "name string", [case[:1] for case in cases]).select(
            "name", fold("name")
        ),
        cases,
    )
    assert_rows_equal(
        make_df(spark, "name string", [(" ÁB ",), ("  ",)]).select(
            normalize_name("name")
        ),
        [("áb",), (None,)],
    )


def reference_split(line, sep):
    fields = []
    while True:
        if quoted := re.match(r'"((?:[^"]|"")*)"(?!")', line):
            value = quoted[1].replace('""', '"')
            line = line[quoted.end() :]
        else:
            value = line.split(sep)[0]
            line = line[len(value) :]
            if '"' in value:
                return None
        fields.append(value or None)
        if not line:
            return fields
        if not line.startswith(sep):
            return None
        line = line[len(sep) :]


@pytest.mark.parametrize("sep", [";", "|", "\t", "\\", "]", "^", "é", "x", "<->"])
def test_split_record_matches_reference_on_all_short_lines(spark, sep):
    lines = [
        "".join(parts)
        for n in range(7)
        for parts in itertools.product(['"', sep, "a", " "], repeat=n)
    ]
    df = make_df(spark, "line string, sep string", [(line, sep) for line in lines])
    fields = transform(
        split_record(col("line"), build_dialect_patterns(col("sep"))), field_value
    )
    assert_rows_equal(
        df.select("line", fields),
        [(line, reference_split(line, sep)) for line in lines],
    )


def test_long_quoted_field_is_not_truncated(spark):
    value = 'a";' * 200_000
    df = make_df(spark, "line string", [('x;"' + value.replace('"', '""') + '"',)])
    assert collect_rows(
        df.select(
            field_value(split_record(col("line"), build_dialect_patterns(lit(";")))[1])
        )
    ) == [(value,)]


def test_array_median_ignores_nulls(spark):
    arrays = [[3.0], [4.0, None, 1.0], [5.0, 1.0, 2.0], [1.0, 9.0, 2.0, 4.0]]
    df = make_df(
        spark,
        "values array<double>",
        [(values,) for values in (*arrays, [], [None], None)],
    )
    expected = [
        (statistics.median(v for v in values if v is not None),) for values in arrays
    ] + [(None,)] * 3
    assert_rows_equal(df.select(array_median(col("values"))), expected)
