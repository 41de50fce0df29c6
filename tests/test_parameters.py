"""Tests for typed document parameters. The values are synthetic and deliberately resemble SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyflow import build_datasets, read_document, run_document
from tallyflow.errors import DocumentError
from tallyflow.jobs.loading.documents import document
from tallyflow.jobs.loading.flows import SAMPLE_EXTRACTS, parameterised_extracts
from tallyflow.plans.parameters import Spelled
from tests.awkward import write_dataset
from tests.support import assert_rows_equal, make_df, get_physical_plan, settings
from tests.test_documents import (
    fields,
    make_dataflow,
    make_filter_step,
    make_window_step,
)

TYPES = {"s": "text", "n": "integer", "x": "number", "yes": "boolean", "day": "date"}
VALUES = {
    "s": "a",
    "n": -5,
    "x": Decimal("1.50"),
    "yes": True,
    "day": date(2026, 1, 15),
}


def apply_steps(rows, steps, **overrides):
    declarations = {
        "parameters": {name: {"type": param_type} for name, param_type in TYPES.items()}
    }
    (dataflow,) = read_document(
        {**declarations, "dataflows": [make_dataflow(transformations=steps)]},
        VALUES | overrides,
    )
    return build_datasets(rows.sparkSession, dataflow, {"rows": rows})["rows"]


def test_text_parameter_is_bound_as_literal(spark):
    texts = [
        "l'a",
        "x' OR '1'='1",
        "\\",
        "\\'",
        "a\\nb",
        ":n ?",
        "{{ n }} {rows}",
        "${env:HOME}",
        "a\n--",
        "😀\0",
        "",
    ]
    df = make_df(spark, "name string", [(text,) for text in texts])
    steps = [
        make_filter_step("rows", "rows", "name = :s"),
        fields("rows", "rows", ("name", "concat(:s, '-:s {}') -- or :n")),
    ]
    for text in texts:
        assert_rows_equal(apply_steps(df, steps, s=text), [(text + "-:s {}",)])


@pytest.mark.parametrize(
    "values",
    [{}, {"n": Spelled("-5"), "x": 1.5, "yes": Spelled("true"), "day": "2026-01-15"}],
)
def test_parameter_markers_bind_in_every_step_type(spark, values):
    fields_step = fields(
        "rows",
        "rows",
        ("total", "explode(array(total-:n, total::int))"),
        ("all", "sum(total * :x)"),
    )
    fields_step["config"]["fields"][1]["group_by"] = "k"
    config = {"columns": ["*", "if(:yes, :day, NULL) AS d"]}
    select_step = {"name": "rows", "type": "select", "input": "rows", "config": config}
    steps = [
        fields_step,
        make_window_step(function="lag", expression="total + :n"),
        select_step,
    ]
    result = apply_steps(
        make_df(spark, "k int, total int", [(None, 3)]), steps, **values
    )
    group_total, day = Decimal("16.5"), VALUES["day"]
    assert_rows_equal(
        result, [(None, 3, group_total, None, day), (None, 8, group_total, -2, day)]
    )


def test_rejects_interpolating_typed_parameter_into_sql(spark):
    with pytest.raises(DocumentError, match="write :s instead"):
        apply_steps(
            spark.range(1), [make_filter_step("rows", "rows", "name = '{{ s }}'")]
        )


@pytest.mark.parametrize(
    "mistake",
    [
        {"province": None},
        {"province": 7},
        {"from_year": "2018"},
        {"from_year": True},
        {"run_date": datetime.min},
    ],
)
def test_rejects_missing_or_mistyped_parameter_before_writing(spark, tmp_path, mistake):
    params = {
        name: value
        for name, value in (SAMPLE_EXTRACTS[0]._asdict() | mistake).items()
        if value is not None
    }
    params["data_dir"] = "input"
    with pytest.raises(DocumentError, match=next(iter(mistake))):
        run_document(
            spark,
            document("province_extract"),
            params,
            base_dir=str(tmp_path),
            run_id="one",
        )
    assert not list(tmp_path.iterdir())


def test_extracts_province_containing_quote_with_predicate_pushdown(spark, tmp_path):
    rows = [
        (year, extract.province, "A", "Hombres", "1")
        for year in (2017, 2020)
        for extract in SAMPLE_EXTRACTS
    ]
    write_dataset(
        tmp_path,
        "muni_population",
        [*rows, (2025, "x", "A", None, None), (2025, None, "A", None, None)],
    )
    result = parameterised_extracts(spark, str(tmp_path)).select(
        "provincia", "label", "yr", "load_date"
    )
    assert_rows_equal(
        result, [SAMPLE_EXTRACTS[index]._replace(from_year=2020) for index in (0, 2)]
    )

    params = {**SAMPLE_EXTRACTS[0]._asdict(), "data_dir": f"file:{tmp_path}"}
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            build_datasets(spark, *read_document(document("province_extract"), params))[
                "extract"
            ]
        )
    assert "EqualTo(provincia,L'Arvença), GreaterThanOrEqual(yr,2018)" in plan
    (output_result,) = run_document(
        spark,
        document("province_extract"),
        params,
        base_dir=str(tmp_path),
        run_id="one",
    )
    assert output_result.rows == 1
