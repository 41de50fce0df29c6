import json
from datetime import date

import pytest

from tallyflow import Table, build_datasets, read_document, run_document
from tallyflow.errors import DocumentError, OutputExistsError
from tallyflow.jobs.loading.flows import custom_dataflow_run
from tallyflow.plans import OutputFailed
from tests.samples import CSV_2024
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_rows,
    write_text,
)

CSV_OPTIONS = {"header": "true", "delimiter": ";"}


def source(path="/in.csv", file_format="csv", name="rows", **config):
    return {
        "name": name,
        "config": {"path": path, "format": file_format, **config},
        "spark_options": CSV_OPTIONS,
    }


def fields(name, source_name, *field_exprs):
    field_specs = [
        {"name": field, "expression": expression} for field, expression in field_exprs
    ]
    return {
        "name": name,
        "type": "add_fields",
        "input": source_name,
        "config": {"fields": field_specs},
    }


def make_filter_step(name, source_name, predicate):
    return {
        "name": name,
        "type": "filter",
        "input": source_name,
        "config": {"filter": predicate},
    }


def make_window_step(**field_spec):
    config = {"order_by": "total", "fields": [{"name": "field", **field_spec}]}
    return {"name": "rows", "type": "window", "input": "rows", "config": config}


def make_file_output(
    source_name, path="/out", file_format="parquet", save_mode="overwrite", **config
):
    config = {"path": path, "format": file_format, "save_mode": save_mode, **config}
    return {"name": path, "type": "file", "input": source_name, "config": config}


def make_table_output(source_name, save_mode, kind="delta", **config):
    config = {"table": "t", "save_mode": save_mode, **config}
    return {"name": "table", "type": kind, "input": source_name, "config": config}


def make_dataflow(inputs=None, transformations=(), outputs=()):
    inputs = [source()] if inputs is None else inputs
    return {
        "name": "flow",
        "inputs": inputs,
        "transformations": [*transformations],
        "outputs": [*outputs],
    }


@pytest.fixture
def run(spark, tmp_path):
    write_text(tmp_path / "in.csv", CSV_2024)

    def run_dataflows(*dataflows, **options):
        return run_document(
            spark, {"dataflows": [*dataflows]}, base_dir=str(tmp_path), **options
        )

    return run_dataflows


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        (
            make_dataflow(
                transformations=[
                    {**make_filter_step("a", "rows", "true"), "type": "join"}
                ]
            ),
            "unknown type 'join'",
        ),
        (
            make_dataflow(
                transformations=[
                    make_filter_step("a", "b", "true"),
                    make_filter_step("b", "rows", "true"),
                ]
            ),
            "'b' is not defined",
        ),
        (
            make_dataflow(inputs=[], outputs=[make_file_output("rows")]),
            "'rows' is not defined",
        ),
        (
            make_dataflow(outputs=[make_file_output("rows", save_mode="merge")]),
            "unknown save_mode",
        ),
        (
            make_dataflow(outputs=[make_table_output("rows", "ignore")]),
            "unknown save_mode",
        ),
        (
            make_dataflow(outputs=[make_table_output("rows", "append", kind="queue")]),
            "unknown type",
        ),
        (
            make_dataflow(outputs=[make_table_output("rows", "merge")]),
            "'primary_key' is missing",
        ),
        (
            make_dataflow(outputs=[make_table_output("rows", "merge", primary_key=[])]),
            "at least one column",
        ),
        (
            make_dataflow(inputs=[source("/in{{ decade }}.csv")]),
            "no value for placeholder",
        ),
        (
            make_dataflow(inputs=[{"name": "rows", "config": {"path": 7}}]),
            r"dataflows\[1\].inputs\[0\].config",
        ),
        ({"name": "flow"}, "'inputs' is missing"),
        (
            make_dataflow(
                outputs=[make_file_output("rows", save_mode="overwrite_partitions")]
            ),
            "'partition' is missing",
        ),
        (
            make_dataflow(
                outputs=[make_table_output("rows", "merge", primary_key="a", buckets=3)]
            ),
            "power of two",
        ),
        (
            make_dataflow(inputs=[source(file_format="json", reader="split")]),
            "unknown reader",
        ),
        (
            make_dataflow(inputs=[source(line_column="line")]),
            "needs the reader 'split'",
        ),
        (
            make_dataflow(
                inputs=[{**source(reader="split"), "spark_options": {"comment": "#"}}]
            ),
            "does not support comment",
        ),
        (
            make_dataflow(
                transformations=[make_window_step(function="median", expression="a")]
            ),
            "needs a bounded number of rows",
        ),
        (
            make_dataflow(
                transformations=[make_window_step(function="count", rows=[1])]
            ),
            "a first and a last offset",
        ),
    ],
)
def test_invalid_document_fails_before_any_write(run, tmp_path, mistake, message):
    with pytest.raises(DocumentError, match=message):
        run(make_dataflow(outputs=[make_file_output("rows")]), mistake)
    assert not (tmp_path / "out").exists()


def test_resolves_placeholders_paths_and_run_date(tmp_path):
    inputs = [
        source("/in/{{year}}-{{  year }}-{{ kind }}.csv"),
        source("s3a://bucket/{a,b}"),
    ]
    date_step = fields(
        "dated",
        "rows",
        ("a", "Current_Date( )"),
        ("b", "concat('current_date()', {{ year }})"),
    )
    dataflows = [
        make_dataflow(inputs, [date_step], [make_table_output("dated", "append")])
    ]
    document = {"parameters": {"kind": "final", "year": 1}, "dataflows": dataflows}
    path = write_text(tmp_path / "document.json", json.dumps(document))
    (dataflow,) = read_document(
        path, {"year": 2025, "run_date": date(2026, 1, 15)}, base_dir="/base/"
    )
    assert [input_spec.source.path for input_spec in dataflow.inputs] == [
        "/base/in/2025-2025-final.csv",
        "s3a://bucket/{a,b}",
    ]
    assert dataflow.transformations[0].expressions == [
        "DATE'2026-01-15'",
        "concat('current_date()', 2025)",
    ]
    assert dataflow.outputs[0].path == "/base/data/delta/t"
    assert read_document(path, table_root="/tables")[0].outputs[0].path == "/tables/t"
    with pytest.raises(DocumentError, match="run_date"):
        read_document(path, {"run_date": "yesterday"})


def test_add_fields_applies_in_order_and_supports_windows_generators_and_aggregates(
    spark,
):
    step = fields(
        "rows",
        "rows",
        ("n", "n * 10"),
        ("after", "n + 1"),
        ("place", "rank() OVER (PARTITION BY k ORDER BY n DESC)"),
        ("copy", "explode(sequence(1, place))"),
    )
    step["config"]["fields"].append(
        {"name": "N", "expression": "sum(n)", "group_by": "k"}
    )
    (dataflow,) = read_document(
        {
            "dataflows": [
                make_dataflow(
                    transformations=[
                        step,
                        make_filter_step("rows", "rows", "after != 31"),
                    ]
                )
            ]
        }
    )
    input_df = make_df(
        spark, "k string, n int", [(None, 1), (None, 2), ("b", 3), ("c", None)]
    )
    result_df = build_datasets(spark, dataflow, {"rows": input_df})["rows"]
    assert_rows_equal(
        result_df, [(None, 40, 11, 2, 1), (None, 40, 11, 2, 2), (None, 40, 21, 1, 1)]
    )


def test_filter_after_add_fields_is_pushed_down(spark, tmp_path):
    steps = [
        fields("tagged", "rows", ("domain", "'demography'")),
        make_filter_step("by_sex", "tagged", "sexo != 'Ambos sexos'"),
    ]
    (dataflow,) = read_document(
        {
            "dataflows": [
                make_dataflow(
                    [source(write_text(tmp_path / "in.csv", CSV_2024))], steps
                )
            ]
        }
    )
    plan = get_physical_plan(build_datasets(spark, dataflow)["by_sex"])
    assert "PushedFilters: [IsNotNull(sexo), Not(EqualTo(sexo,Ambos sexos))]" in plan


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet", "xml"])
def test_downstream_dataflow_reads_upstream_output(spark, run, file_format):
    options = {**CSV_OPTIONS, "rowTag": "row"}
    upstream_flow = make_dataflow(
        outputs=[
            {
                **make_file_output("rows", "/step", file_format, partition="sexo"),
                "spark_options": options,
            }
        ]
    )
    staged_input = {**source("/step", file_format), "spark_options": options}
    downstream_flow = make_dataflow(
        [staged_input],
        [make_filter_step("men", "rows", "sexo = 'Hombres'")],
        [make_file_output("men")],
    )
    assert_rows_equal(
        run(upstream_flow, downstream_flow)[-1].read(spark).select("municipio"),
        [("Álamo",), ("Brezo",)],
    )


def test_supports_text_format_and_explicit_schema(spark, run):
    filter_step = make_filter_step("short", "rows", "value LIKE '%;40'")
    text_flow = make_dataflow(
        [source(file_format="text")],
        [filter_step],
        [make_file_output("short", file_format="text")],
    )
    typed_flow = make_dataflow(
        [source(schema="p string, m string, s string, n int")],
        outputs=[make_file_output("rows", "/typed")],
    )
    text_df, typed_df = (result.read(spark) for result in run(text_flow, typed_flow))
    assert collect_rows(text_df) == [("Norte;Brezo;Hombres;40",)]
    assert_rows_equal(typed_df.select("n").dropna(), [(90,), (40,), (50,)])


def test_tables_are_read_by_name_and_by_path(spark, run, tmp_path):
    run(
        make_dataflow(
            outputs=[
                make_table_output("rows", "append"),
                make_table_output("rows", "append"),
            ]
        )
    )
    inputs = [
        {"name": "named", "type": "table", "config": {"table": "t"}},
        source("/data/delta/t", "delta", "first"),
    ]
    results = run(
        make_dataflow(
            inputs,
            outputs=[
                make_file_output("named", "/a"),
                make_file_output("first", "/b", "delta"),
            ],
        )
    )
    assert [result.rows for result in results] == [12, 12]
    assert Table(spark, str(tmp_path / "b")).read().count() == 12
    with pytest.raises(DocumentError, match="version"):
        run(make_dataflow([source("/data/delta/t", "delta", "first", version=0)]))


def test_failed_output_preserves_earlier_outputs_and_skips_later_ones(run, tmp_path):
    failing_flow = make_dataflow(
        outputs=[
            make_file_output("rows", "/a"),
            make_file_output("rows", "/a", save_mode="error"),
            make_file_output("rows", "/b"),
        ]
    )
    with pytest.raises(OutputFailed) as exc_info:
        run(failing_flow, make_dataflow(outputs=[make_file_output("rows", "/c")]))
    assert isinstance(exc_info.value.cause, OutputExistsError)
    assert [result.output.name for result in exc_info.value.written] == ["/a"]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "in.csv"]


def test_dataflow_can_overwrite_its_input_directory(spark, run):
    run(
        make_dataflow(
            outputs=[make_file_output("rows", partition=["provincia", "municipio"])]
        )
    )
    outputs = [make_file_output("men"), make_file_output("rows", "/backup")]
    men_result, backup_result = run(
        make_dataflow(
            [source("/out/*", "parquet")],
            [make_filter_step("men", "rows", "sexo = 'Hombres'")],
            outputs,
        )
    )
    assert (men_result.read(spark).count(), backup_result.read(spark).count()) == (2, 6)


def test_appending_to_input_does_not_affect_later_outputs(run):
    run(make_dataflow(outputs=[make_file_output("rows", file_format="json")]))
    outputs = [
        make_file_output("rows", file_format="json", save_mode="append"),
        make_file_output("rows", "/copy"),
    ]
    assert [
        result.rows
        for result in run(make_dataflow([source("/out", "json")], outputs=outputs))
    ] == [6, 6]


def test_shared_text_input_is_unpersisted_after_run_and_preserves_input_file_name(
    spark, run
):
    run(
        make_dataflow(
            outputs=[make_file_output("rows", "/a"), make_file_output("rows", "/b")]
        )
    )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    file_name_step = fields(
        "named", "rows", ("file", "substring_index(input_file_name(), '/', -1)")
    )
    results = run(
        make_dataflow(
            transformations=[file_name_step],
            outputs=[make_file_output("rows", "/a"), make_file_output("named", "/b")],
        )
    )
    assert collect_rows(results[1].read(spark).select("file").distinct()) == [
        ("in.csv",)
    ]


@pytest.mark.parametrize("save_mode", ["append", "ignore", "error"])
def test_resumable_run_writes_files_idempotently_in_any_save_mode(
    spark, run, save_mode
):
    dataflow = make_dataflow(
        outputs=[make_file_output("rows", save_mode=save_mode, partition="sexo")]
    )
    (result,) = run(dataflow, run_id="one")
    assert run(dataflow, run_id="one") == []
    assert result.read(spark).count() == 6


def test_open_data_release_written_and_stored_row_counts_match(spark, awkward_dir):
    report = custom_dataflow_run(spark, awkward_dir).collect()
    assert len(report) == 5
    assert all(row.rows_written == row.rows_stored > 0 for row in report)


def test_table_input_keeps_its_snapshot_while_dataflow_overwrites_table(
    spark, run, tmp_path
):
    run(make_dataflow(outputs=[make_table_output("rows", "append")]))
    inputs = [{"name": "stored", "type": "table", "config": {"table": "t"}}]
    outputs = [
        *[make_table_output("stored", "overwrite")] * 3,
        make_file_output("stored", "/copy"),
    ]
    assert [result.rows for result in run(make_dataflow(inputs, outputs=outputs))] == [
        6
    ] * 4


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        ({"function": "ntile", "tiles": 2}, [1, 1, 2]),
        (
            {"function": "last_known", "expression": "note", "rows": [None, 0]},
            [None, "revised", "revised"],
        ),
    ],
)
def test_window_step_supports_ntile_and_forward_fill(
    spark, run, tmp_path, field, expected
):
    write_text(tmp_path / "notes.csv", "total,note\n3,\n1,\n2,revised\n")
    notes_input = {
        "name": "rows",
        "config": {"path": "/notes.csv", "format": "csv"},
        "spark_options": {"header": "true"},
    }
    run(
        make_dataflow(
            [notes_input], [make_window_step(**field)], [make_file_output("rows")]
        )
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("total", "field"),
        zip("123", expected),
    )
