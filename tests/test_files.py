from itertools import count, product

import pytest

from tallyflow.jobs.loading.folders import publish_snapshot, read_snapshot
from tallyflow.sinks.files import FileSink, write_csv
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.sources.files import read_csv
from tallyflow.storage import Location
from tests.support import assert_rows_equal, make_df, write_text


@pytest.mark.parametrize("escape", ['"', "\\"])
@pytest.mark.parametrize("reader", ["spark", "split", "detect_encoding"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, escape, reader):
    # Build values from characters that a CSV parser may treat specially.
    alphabet = [
        "\r",
        "\n",
        "\0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "#",
        '"',
        "\\",
        ";",
        " ",
        "a",
    ]
    values = [
        "".join(characters)
        for length in (1, 2, 3)
        for characters in product(alphabet, repeat=length)
    ]
    rows = [
        *((value, None) for value in values),
        *((None, value) for value in values),
        (None, None),
        ("a", "b"),
    ]
    write_csv(
        make_df(spark, "a string, b string", rows), str(tmp_path / "out"), escape=escape
    )
    assert_rows_equal(
        read_csv(
            spark, str(tmp_path / "out"), multiline=True, escape=escape, reader=reader
        ),
        rows,
    )


def test_read_csv_rejects_files_with_different_column_orders(spark, tmp_path):
    write_text(tmp_path / "1.csv", "a;b\n1;2\n")
    write_text(tmp_path / "2.csv", "b;a\n2;1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()


def test_province_is_used_as_partition_directory_name_when_valid(spark, tmp_path):
    valid_names = ["A_B", "a/b: c", "x" * 245, "/" * 81]
    invalid_names = ["x" * 246, "/" * 82, "a\0", "__HIVE_DEFAULT_PARTITION__"]
    rows = [
        (2025, name, "m", "1", "s", "e", "1") for name in valid_names + invalid_names
    ]
    publish_snapshot(make_df(spark, SCHEMAS["age_population"], rows), str(tmp_path))
    assert_rows_equal(read_snapshot(spark, str(tmp_path)), rows)
    unchanged_df = spark.read.parquet(str(tmp_path)).where("provincia = true_provincia")
    assert_rows_equal(
        unchanged_df.select("provincia"), [(name,) for name in valid_names]
    )


def test_staged_append_is_idempotent_and_moves_files_directly_into_partitions(
    spark, tmp_path, monkeypatch
):
    sink = FileSink(str(tmp_path / "out"), "json", "append", ["p"])
    move_targets = []
    original_move = Location.move_to
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda source, target: move_targets.append(target.uri)
        or original_move(source, target),
    )
    df = spark.range(0, 40, 1, 8).selectExpr("id", "int(id % 2) AS p")
    for commit_marker in ("first", "second", "second"):
        assert sink.write_once(df, Location(spark, str(tmp_path / commit_marker))) == 40
    assert_rows_equal(
        spark.read.json(sink.path), [(row_id, row_id % 2) for row_id in range(40)] * 2
    )
    assert_rows_equal(
        spark.read.json(f"{sink.path}/p=1"),
        [(row_id,) for row_id in range(1, 40, 2)] * 2,
    )
    # The first append moves two new partition directories; the second moves eight files into each.
    assert sum("/out/" in target for target in move_targets) == 2 + 16


@pytest.mark.parametrize("partition_by", [[], ["p"]])
def test_retry_after_publish_failure_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, partition_by
):
    sink = FileSink(str(tmp_path / "out"), "json", "append", partition_by)
    move_counter = count(1)
    original_move = Location.move_to
    df = spark.range(0, 6, 1, 3).selectExpr("id", "int(id % 3) AS p")
    sink.write(df)

    def fail_on_second_move(source, target):
        if "/out/" in target.uri and next(move_counter) == 2:
            raise SystemError("made to crash")
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", fail_on_second_move)
    with pytest.raises(SystemError):
        sink.write_once(df, Location(spark, str(tmp_path / "receipt")))
    sink.write_once(df, Location(spark, str(tmp_path / "receipt")))
    assert_rows_equal(
        spark.read.json(sink.path), [(row_id, row_id % 3) for row_id in range(6)] * 2
    )
