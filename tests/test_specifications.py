"""Tests that each report with a SQL specification returns the same rows as that query."""

import re
from pathlib import Path

import pytest

from tallyflow import jobs
from tallyflow.jobs.catalog import REPORTS
from tallyflow.jobs.specification import load_specification_sql
from tallyflow.sources.datasets import SCHEMAS
from tests.awkward import OTHER_SCHEMAS, write_dataset
from tests.support import assert_matches_sql, get_physical_plan

REPORTS_WITH_SQL_SPEC = sorted(
    REPORTS.keys() & {file.stem for file in Path(jobs.__file__).parent.rglob("*.sql")}
)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in (*SCHEMAS, *OTHER_SCHEMAS):
        write_dataset(folder, name, [])
    return str(folder)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL_SPEC)
def test_report_matches_sql_spec(spark, dataset_dir, stored_plans, name):
    result = REPORTS[name](spark, dataset_dir)
    assert_matches_sql(result, dataset_dir, load_specification_sql(name))
    for plan in (*stored_plans, get_physical_plan(result)):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


@pytest.mark.parametrize(
    "name", sorted(REPORTS.keys() - {"file_save_modes", "custom_dataflow_run"})
)
def test_report_on_empty_datasets_is_empty(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []
