"""Test helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyflow.sources.reports import create_local_dataframe


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in the folder."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        source = f"{file}/*.parquet" if file.is_dir() else file
        connection.execute(f"CREATE VIEW {file.stem} AS FROM read_parquet('{source}')")
    return connection


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    return connect_duckdb(folder).execute(sql).fetchall()


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, list(rows), schema)


def write_text(path: Path, text: str, encoding: str = "utf-8") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@dataclass
class JobMetrics:
    """Input and shuffle row counts for a group of Spark jobs."""

    rows_read: int = 0
    rows_shuffled: int = 0
    most_shuffled_to_a_task: int = 0


@contextmanager
def work_of(spark: SparkSession) -> Iterator[JobMetrics]:
    """Collect Spark task metrics for the jobs run in the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    job_metrics = JobMetrics()
    group_id = os.urandom(8).hex()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = store.taskList(stage, 0, 10_000)
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            job_metrics.rows_read += task_metrics.inputMetrics().recordsRead()
            job_metrics.rows_shuffled += (
                task_metrics.shuffleWriteMetrics().recordsWritten()
            )
            shuffle_rows_read = task_metrics.shuffleReadMetrics().recordsRead()
            job_metrics.most_shuffled_to_a_task = max(
                job_metrics.most_shuffled_to_a_task, shuffle_rows_read
            )


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def number(text: str | None) -> int | None:
    """Parse a count with dot thousands separators in pure Python. Return None if it is not a valid int64."""
    match = re.fullmatch(
        r"[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*", (text or "").replace(".", "")
    )
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    found, wanted = (
        Counter(map(_normalize_value, rows)) for rows in (collect_rows(df), expected)
    )
    unexpected, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (found - wanted, wanted - found)
    )
    matched = len(unexpected) == len(missing) and all(
        map(_rows_close, unexpected, missing)
    )
    assert (
        matched
    ), f"{len(unexpected)} surplus rows: {unexpected[:5]}\n{len(missing)} missing rows: {missing[:5]}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    expected = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows_equal(df, expected.fetchall())


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _rows_close(found: tuple, wanted: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(found, wanted, strict=True)
    )
