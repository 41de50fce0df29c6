"""Tests for overwriting and dropping individual partitions of file sinks and tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tallyflow import Table, read_document
from tallyflow.errors import MissingColumnsError, WriteRejectedError
from tallyflow.jobs.loading.flows import load_date_reload
from tallyflow.sinks.files import FileSink
from tests.awkward import write_dataset
from tests.support import assert_rows_equal, list_part_files, make_df, collect_rows
from tests.test_documents import make_dataflow, make_file_output

SCHEMA = "v int, day date, place string"
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.mark.parametrize("file_format", ["json", "table"])
def test_overwrite_and_drop_leave_other_partition_files_untouched(
    spark, tmp_path, file_format
):
    output_config = make_file_output(
        "rows", "/out", file_format, "overwrite_partitions", partition=["day", "place"]
    )
    (output,) = read_document(
        {"dataflows": [make_dataflow(outputs=[output_config])]}, base_dir=str(tmp_path)
    )[0].outputs

    def read_output():
        return output.read(spark, SCHEMA)

    output.write(
        spark,
        make_df(
            spark,
            SCHEMA,
            [(1, MONDAY, "a/b"), (2, MONDAY, None), (3, TUESDAY, "a/b")] * 2,
        ),
        None,
    )
    untouched_files = {
        file for file in read_output().inputFiles() if str(TUESDAY) in file
    }
    reload_df = make_df(spark, SCHEMA, [(4, MONDAY, None), (5, None, "c")])
    with pytest.raises(Exception, match="made to fail"):
        output.write(
            spark,
            reload_df.withColumn("v", raise_error("made to fail").cast("int")),
            None,
        )
    assert read_output().count() == 6
    for df in (reload_df, reload_df, reload_df.limit(0)):
        output.write(spark, df, None)
    assert_rows_equal(
        read_output(),
        [(1, MONDAY, "a/b"), (3, TUESDAY, "a/b")] * 2 + collect_rows(reload_df),
    )

    for _ in range(2):
        output.drop_partitions(spark, {"day": MONDAY}, {"day": None, "place": "absent"})
    assert_rows_equal(read_output(), [(3, TUESDAY, "a/b")] * 2 + [(5, None, "c")])
    assert untouched_files < set(read_output().inputFiles())
    with pytest.raises(MissingColumnsError):
        output.drop_partitions(spark, {"v": 3})


def test_file_sink_backs_up_dropped_partition(spark, tmp_path):
    sink = FileSink(str(tmp_path / "out"), "json", "append", ["day"])
    sink.write(make_df(spark, SCHEMA, [(1, MONDAY, "a")]))
    backup_path = sink.drop_partitions(spark, {"day": MONDAY})
    assert_rows_equal(
        spark.read.json(backup_path, SCHEMA).select("v", "day"), [(1, MONDAY)]
    )
    assert (
        not list_part_files(Path(sink.path))
        and sink.drop_partitions(spark, {"day": MONDAY}) is None
    )


def test_table_partition_writes_report_row_counts_and_require_partitioning(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "table"), partition_by=["day"])
    table.merge(
        make_df(spark, SCHEMA, [(1, MONDAY, "a"), (2, MONDAY, "b"), (3, TUESDAY, "a")]),
        ["day", "place"],
    )
    overwrite_version = table.overwrite_partitions(table.read().where("v = 2"))
    drop_version = table.drop_partitions({"day": TUESDAY})
    counts = [
        (v.rows_inserted, v.rows_deleted, v.row_count)
        for v in (overwrite_version, drop_version)
    ]
    assert counts == [(1, 2, 2), (0, 1, 1)]
    with pytest.raises(WriteRejectedError, match="no partitions"):
        Table(spark, str(tmp_path / "flat")).overwrite_partitions(table.read())


def test_load_date_reload_is_idempotent(spark, tmp_path):
    rows = [
        (year, "P", "A", "Hombres", str(year)) for year in (2019, 2020, 2021, 2030)
    ] * 2
    rows += [(2024, "P", "", "Mujeres", "1"), (2024, "P", "A", "Ambos sexos", "2")]
    write_dataset(tmp_path, "muni_population", rows)
    # The 2024 reload has no rows for the raw table, so that table's partition is left unchanged.
    expected = [
        (name, total)
        for name in ("historic", "raw")
        for total in ("2020", "2020", "2021", "2030")
    ]
    for _ in range(2):
        result = load_date_reload(spark, str(tmp_path), str(tmp_path / "out"))
        assert_rows_equal(
            result.select("output_name", "total"),
            [*expected, ("historic", "2"), ("raw", "1")],
        )
