"""Audit and repair consistency across the four outputs of the yearly load after failed or interrupted runs.

`last` must match the latest load in `historic`, `raw` its per-sex rows, and `merged` the rows of `raw` that are
the latest for their key or have a null key column. Duplicates are counted, except in `merged`. An output that
was never written is treated as empty.
"""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tallyflow.functions.columns import all_not_null
from tallyflow.jobs.loading.withdrawal import replace_figures
from tallyflow.jobs.loading.yearly import YearlyLoad
from tallyflow.jobs.population import FIGURE_KEY, MUNICIPALITY_KEY, by_sex
from tallyflow.operators.gate import CheckResult, gate
from tallyflow.operators.skew import (
    transform_groups,
    repeat_rows,
    with_group_aggregates,
)
from tallyflow.storage import spill, spilled

# In dependency order: each output is derived from `historic` or from an earlier entry.
_DERIVED_OUTPUTS = ("last", "raw", "merged")
_COMPARED_COLUMNS = [*FIGURE_KEY, "total", "domain", "load_date"]

log = logging.getLogger(__name__)


class AuditResult(NamedTuple):
    """`summary` counts missing and surplus rows per output and load date; `check` has the rows and pass/fail status."""

    summary: DataFrame
    check: CheckResult


class RepairResult(NamedTuple):
    output_name: str
    rows_added: int
    rows_removed: int


def audit_outputs(load: YearlyLoad, export_path: str) -> AuditResult:
    """Compare each derived output with its upstream source without modifying either."""
    comparison_df = spill(
        reduce(
            DataFrame.unionByName,
            (_compare_output(load, name) for name in _DERIVED_OUTPUTS),
        )
    )
    findings = repeat_rows(comparison_df.where("excess != 0"), F.abs("excess")).select(
        "output_name",
        *_COMPARED_COLUMNS,
        when(col("excess") > 0, "surplus").otherwise("missing").alias("finding"),
    )
    kinds = {name: col("output_name") == name for name in _DERIVED_OUTPUTS}
    return AuditResult(
        _summarize_by_date(comparison_df).drop("expected"),
        gate(findings, export_path, kinds=kinds),
    )


def repair_outputs(load: YearlyLoad) -> list[RepairResult]:
    """Reconcile the derived outputs with `historic` without reading the input files.

    Consistent outputs are not rewritten. Only mismatched load dates are replaced in `raw`, and only mismatched
    keys in `merged`. Each step reads the stored state, so an interrupted repair is safe to rerun.
    """
    repairs = []
    for name in _DERIVED_OUTPUTS:
        with spilled(load.spark, _compare_output(load, name)) as comparison_df:
            mismatches = _summarize_by_date(comparison_df).where("NOT agrees").collect()
            if mismatches and name == "last":
                load.output(name).sink.write(_get_expected_rows(load, name))
            elif mismatches and name == "raw":
                _repair_raw(load, {row.load_date: row.expected for row in mismatches})
            elif mismatches:
                _repair_merged(
                    load, comparison_df.where("excess != 0").select(*FIGURE_KEY)
                )
        repairs.append(
            RepairResult(
                name,
                sum(row.missing_rows for row in mismatches),
                sum(row.surplus_rows for row in mismatches),
            )
        )
        log.info("%s: %d rows added, %d removed", *repairs[-1])
    return repairs


def _repair_raw(load: YearlyLoad, expected_counts: dict) -> None:
    raw_table = load.table("raw", repaired="true")
    if dates_to_reload := [
        load_date for load_date, count in expected_counts.items() if count
    ]:
        raw_table.overwrite_partitions(
            _get_expected_rows(load, "raw").where(
                col("load_date").isin(dates_to_reload)
            )
        )
    if partitions_to_drop := [
        {"load_date": load_date}
        for load_date, count in expected_counts.items()
        if not count
    ]:
        raw_table.drop_partitions(*partitions_to_drop)


def _repair_merged(load: YearlyLoad, keys_df: DataFrame) -> None:
    absent = col("absent")

    def select_replacements(df: DataFrame, colocated: bool) -> DataFrame:
        aggs = {
            "_named": bool_or(absent),
            "_gone": bool_and(absent),
            "_newest": F.max("load_date"),
        }
        flagged_df = with_group_aggregates(df, FIGURE_KEY, aggs, colocated)
        return flagged_df.where(
            col("_named") & when(absent, col("_gone")).otherwise(_belongs_in_merged())
        ).drop(*aggs)

    raw_df = load.read("raw").withColumn("absent", lit(False))
    combined_df = raw_df.unionByName(
        keys_df.withColumn("absent", lit(True)), allowMissingColumns=True
    )
    replace_figures(
        load.table("merged", repaired="true"),
        transform_groups(combined_df, MUNICIPALITY_KEY, select_replacements),
    )


def _belongs_in_merged() -> Column:
    """Whether a row of `raw` belongs in `merged`, given the `_newest` load date of its key."""
    return ~all_not_null(*FIGURE_KEY, "_newest") | (col("load_date") == col("_newest"))


def _get_expected_rows(load: YearlyLoad, name: str) -> DataFrame:
    """Return the rows of `historic` that `last` or `raw` should contain."""
    historic_df = load.read("historic")
    if name == "raw":
        return by_sex(historic_df)
    return historic_df.where(
        col("load_date") == lit(historic_df.agg(F.max("load_date")).first()[0])
    )


def _compare_output(load: YearlyLoad, name: str) -> DataFrame:
    """Return each distinct row of an output with its `expected` count and `excess` (stored minus expected)."""
    source_df = load.read("raw") if name == "merged" else _get_expected_rows(load, name)
    expected_df, stored_df = (
        df.select(*_COMPARED_COLUMNS, lit(is_stored).alias("stored"))
        for df, is_stored in ((source_df, False), (load.read(name), True))
    )

    def compare_counts(df: DataFrame, colocated: bool) -> DataFrame:
        stored = count_if("stored")
        expected = count_if(~col("stored"))
        if name == "merged":
            aggs = {"_newest": F.max(when(~col("stored"), col("load_date")))}
            df = with_group_aggregates(df, FIGURE_KEY, aggs, colocated).where(
                col("stored") | _belongs_in_merged()
            )
            stored = least(stored, lit(1))
            expected = least(expected, lit(1))
        return df.groupBy(*_COMPARED_COLUMNS).agg(
            expected.alias("expected"), (stored - expected).alias("excess")
        )

    return transform_groups(
        expected_df.union(stored_df), MUNICIPALITY_KEY, compare_counts
    ).withColumn("output_name", lit(name))


def _summarize_by_date(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.groupBy("output_name", "load_date").agg(
        F.sum(greatest(-col("excess"), lit(0))).alias("missing_rows"),
        F.sum(greatest("excess", lit(0))).alias("surplus_rows"),
        bool_and(col("excess") == 0).alias("agrees"),
        F.sum("expected").alias("expected"),
    )
