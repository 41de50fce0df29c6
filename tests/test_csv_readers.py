"""Tests for the multiline and mixed-encoding CSV readers. All data is synthetic, including the corrupt bytes."""

import csv
import gzip
import io
import random

import pytest

from tallyflow.errors import UnreadableInputError
from tallyflow.jobs.intake.formats import load_encoded_files
from tallyflow.jobs.loading.yearly import INPUT_FOLDER, YearlyLoad
from tallyflow.jobs.quality.checks import run_suite
from tallyflow.sources.encoded_csv import EncodedCsvSource
from tallyflow.sources.files import read_csv
from tallyflow.sources.split_csv import SplittableCsvSource
from tests.samples import CSV_2024
from tests.support import assert_rows_equal, settings, work_of, write_text

RFC_CSV_OPTIONS = {"sep": ";", "escape": '"'}
THREE_COLUMN_SCHEMA = "a string, b string, c string"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def block_size_settings(block_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(max(block_bytes // 100, 3)),
    }


def generate_messy_csv(seed: int, num_records: int) -> str:
    """Generate CSV text with quoted newlines and delimiters, unescaped quotes, blank lines and varying field counts."""
    rng = random.Random(seed)

    def generate_field() -> str:
        tokens = ["a", "é😀", ";", '""', "\n", "\n\n", "\r\n", "\\", " ", "x;y;z\n"]
        content = "".join(rng.choices(tokens, k=rng.randint(0, 6)))
        return rng.choice(
            [
                "",
                " plain ",
                '5" disk',
                f'"{content}"',
                f'"{content}"',
                f'"{content}" or"so',
            ]
        )

    lines = [
        ";".join(generate_field() for _ in range(rng.choice([0, 2, 3, 3, 4])))
        for _ in range(num_records)
    ]
    lines.insert(num_records // 2, '"' + "a long value\n" * 150 + '";b')
    return "".join(line + rng.choice(["\n", "\r\n"]) for line in lines) + "no;line;end"


def reference_parse_csv(text: str) -> list[tuple]:
    """Parse with Python's `csv` module, returning each record's first three fields and starting line number."""
    reader = csv.reader(io.StringIO(text, newline="\n"), delimiter=";")
    rows = []
    start_line = 1
    for record in reader:
        if record:
            rows.append(
                (*(value or None for value in [*record, "", ""][:3]), start_line)
            )
        start_line = reader.line_num + 1
    return rows


@pytest.mark.parametrize("block_bytes", [150, 1_000, 1 << 20])
def test_records_and_line_numbers_match_python_csv_for_any_split_size(
    spark, tmp_path, block_bytes
):
    csv_by_partition = {
        partition: generate_messy_csv(partition, 120) for partition in (1, 2)
    }
    for partition, text in csv_by_partition.items():
        write_text(tmp_path / f"part={partition}" / "file.csv", text)
    with settings(spark, block_size_settings(block_bytes)):
        df = SplittableCsvSource(
            str(tmp_path), RFC_CSV_OPTIONS, THREE_COLUMN_SCHEMA, "line"
        ).read(spark)
    expected = [
        (*row, partition)
        for partition, text in csv_by_partition.items()
        for row in reference_parse_csv(text)
    ]
    assert_rows_equal(df.select("a", "b", "c", "line", "part"), expected)


def test_large_file_is_read_in_parallel_and_only_multiline_records_are_shuffled(
    spark, tmp_path
):
    text = "".join(
        f'{n};"quoted";"two\nlines"\n' if n % 100 == 0 else f"{n};plain;\n"
        for n in range(30_000)
    )
    path = write_text(tmp_path / "large.csv", text)
    with settings(spark, block_size_settings(20_000)), work_of(spark) as metrics:
        df = SplittableCsvSource(
            path, RFC_CSV_OPTIONS, THREE_COLUMN_SCHEMA, "line"
        ).read(spark)
        assert_rows_equal(df, reference_parse_csv(text))
    assert len(df.inputFiles()) > 15 and metrics.rows_shuffled < 1_000


@pytest.mark.parametrize("reader", ["split", "detect_encoding"])
def test_headers_define_column_names_and_must_match_across_files(
    spark, tmp_path, reader
):
    write_text(tmp_path / "1.csv", f'{BOM}\n"a\nb";;x;X\r\n1;2;3;4\r\n"a\nb";;x;X')
    write_text(tmp_path / "2.csv", '"a\nb";;x;X\n')
    write_text(tmp_path / "3.csv", "")
    df = read_csv(spark, str(tmp_path), reader=reader)
    assert df.columns == ["a\nb", "_c1", "x2", "X3"]
    assert_rows_equal(df, [("1", "2", "3", "4"), ("a\nb", None, "x", "X")])
    write_text(tmp_path / "4.csv", "other\n1\n")
    with pytest.raises(Exception, match="header that differs"):
        read_csv(spark, str(tmp_path), reader=reader).collect()


def test_split_reader_handles_types_null_value_failfast_and_unsupported_encodings(
    spark, tmp_path
):
    (tmp_path / "typed.csv.gz").write_bytes(
        gzip.compress("1|'5 € \\'net\\''\nn/d|..\n".encode("cp1252"))
    )
    options = {
        "delimiter": "|",
        "quote": "'",
        "nullValue": "..",
        "encoding": "windows-1252",
    }
    assert_rows_equal(
        SplittableCsvSource(str(tmp_path), options, "n int, s string").read(spark),
        [(1, "5 € 'net'"), (None, None)],
    )
    for schema, message in (
        ("n int, s string", "unreadable n"),
        ("n string", "exactly 1 fields"),
    ):
        with pytest.raises(Exception, match=message):
            SplittableCsvSource(
                str(tmp_path), {**options, "mode": "FAILFAST"}, schema
            ).read(spark).collect()
    for encoding in ("UTF-16LE", "shift_jis", "absent"):
        with pytest.raises(ValueError):
            SplittableCsvSource(str(tmp_path), {"encoding": encoding})


def test_unclosed_quote_raises(spark, tmp_path):
    path = write_text(tmp_path / "open.csv", 'a;b\n"1\n2";3\n4;"5\n6;7\n')
    with pytest.raises(
        UnreadableInputError,
        match=r"open\.csv never closes a quote of the record on line 4",
    ):
        read_csv(spark, path, reader="split")
    with pytest.raises(Exception, match=r"open\.csv never closes a quote"):
        read_csv(spark, path, reader="detect_encoding").collect()


def test_yearly_load_and_quality_checks_support_split_reader(spark, tmp_path):
    old_path = write_text(
        tmp_path / INPUT_FOLDER / "yr=2024", CSV_2024.replace("Brezo", '"Bre\nzo"')
    )
    new_path = write_text(
        tmp_path / "new.csv",
        CSV_2024.replace("Brezo", '"Bre\nzo"').replace(";40", ";41"),
    )
    suite_kwargs = {
        "old_csv": old_path,
        "new_csv": new_path,
        "csv": new_path,
        "key_columns": "municipio,sexo",
    }
    changes_df, violations_df = (
        outcome.result.rows
        for outcome in run_suite(
            spark, str(tmp_path), **suite_kwargs, reader="split"
        ).outcomes
    )
    assert_rows_equal(
        changes_df.select("new_municipio", "new_total"), [("Bre\nzo", "41")]
    )
    assert_rows_equal(violations_df.select("municipio"), [("Bre\nzo",)])
    assert [
        result.rows
        for result in YearlyLoad(spark, str(tmp_path), reader="split").run(2024)
    ] == [6, 6, 4, 4]


def test_detects_encoding_per_file_from_bom(spark, tmp_path):
    text = generate_messy_csv(3, 60)
    csv_by_encoding = {
        "utf-8": text,
        "utf-16le": text,
        "utf-16be": text,
        "windows-1252": text.replace("😀", "€†"),
    }
    for encoding, content in csv_by_encoding.items():
        write_text(
            tmp_path / f"{encoding}.csv",
            BOM * encoding.startswith("utf") + content,
            encoding,
        )
    df = EncodedCsvSource(
        str(tmp_path),
        {**RFC_CSV_OPTIONS, "encoding": "Windows-1252"},
        THREE_COLUMN_SCHEMA,
        "encoding",
    ).read(spark)
    assert_rows_equal(
        df,
        [
            (*row[:3], encoding)
            for encoding, content in csv_by_encoding.items()
            for row in reference_parse_csv(content)
        ],
    )


def test_undecodable_files_are_reported_and_abort_the_load(spark, tmp_path):
    input_dir = tmp_path / "files" / "yr=2024"
    write_text(input_dir / "sound.csv", CSV_2024 * 9, "cp1252")
    corrupt_files = {
        "byte": b"a\x81",
        "cut": b"\xef\xbb\xbfa\xc3",
        "odd": b"\xff\xfea\0b",
        "lone": b"\xff\xfe\0\xd8a\0",
    }
    for name, content in corrupt_files.items():
        (input_dir / f"{name}.csv").write_bytes(content)
    undecodable_df = EncodedCsvSource(
        str(input_dir), {"encoding": "cp1252"}
    ).undecodable_files(spark)
    assert_rows_equal(
        undecodable_df.select("path"),
        [(f"file:{input_dir}/{name}.csv",) for name in corrupt_files],
    )
    with pytest.raises(
        Exception, match=rf"({'|'.join(corrupt_files)})\.csv cannot be decoded"
    ):
        load_encoded_files(spark, str(input_dir.parent), str(tmp_path))
    assert not list(tmp_path.rglob("current.json"))
