"""Roll back one run of the yearly load across its four outputs."""

from __future__ import annotations

import logging
import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count_if,
    lit,
    struct,
    when,
)

from tallyflow.errors import AmbiguousLoadError
from tallyflow.functions.columns import all_not_null
from tallyflow.jobs.loading.yearly import YearlyLoad
from tallyflow.jobs.population import FIGURE_KEY, MUNICIPALITY_KEY
from tallyflow.operators.merge import MergeRule
from tallyflow.operators.skew import (
    transform_groups,
    repeat_rows,
    with_group_aggregates,
)
from tallyflow.sinks.layout import parse_partition_values
from tallyflow.sinks.table import VERSION_COLUMN, Table
from tallyflow.storage import Location

# All part files from one Spark write share the UUID that follows the task number.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")

log = logging.getLogger(__name__)


def roll_back_load(load: YearlyLoad, load_date: date) -> bool:
    """Restore the four outputs to the state they would have without the `load_date` run. Failed runs are not retried.

    One partition is dropped from each of `historic` and `raw`. In `merged`, only that run's keys are rebuilt,
    by replaying the other runs from `raw` in their original order. A rollback therefore needs no input files
    and is safe to retry after any interruption. Any other run that stopped between the two table writes must
    be resumed first.

    Returns False without changing anything if no run has that date. Raises `AmbiguousLoadError` before any
    change if several runs have that date, or if `last` would be restored from a date with several runs.
    """
    append_counts = _count_appends_per_date(load)
    completed_runs = _get_completed_runs(load)
    last_output_row = load.read("last").select("load_date").first()
    if load_date not in {
        *append_counts,
        *completed_runs.values(),
        *(last_output_row or ()),
    }:
        return False

    should_restore_last = (
        last_output_row is None or last_output_row.load_date == load_date
    )
    previous_date = _get_latest_run_date(
        append_counts.keys() - {load_date},
        [run_date for run_date in completed_runs.values() if run_date != load_date],
    )
    for run_date in (load_date, previous_date) if should_restore_last else (load_date,):
        if append_counts.get(run_date, 0) > 1:
            raise AmbiguousLoadError(
                f"{append_counts[run_date]} runs are dated {run_date}, and the history cannot tell their rows apart"
            )

    if load.exists("merged"):
        _restore_merged(load, load_date, _run_order(completed_runs))
    if should_restore_last:
        load.output("last").sink.write(
            load.read("historic").where(col("load_date") == lit(previous_date))
        )
    if (
        load_date in completed_runs.values()
        or load.exists("raw")
        and load_date in append_counts
    ):
        load.table("raw", withdrawn=str(load_date)).drop_partitions(
            {"load_date": load_date}
        )
    if backup_path := load.output("historic").sink.drop_partitions(
        load.spark, {"load_date": load_date}
    ):
        log.info("the history of %s is kept in %s", load_date, backup_path)
    return True


def replace_figures(table: Table, replacements: DataFrame) -> None:
    """Replace all rows of each key in `replacements`, using null-safe key matching.

    Rows flagged `absent` are not written, so a key with only such rows is deleted. Other buckets are untouched.
    """
    table.merge(
        replacements,
        MergeRule(FIGURE_KEY, null_safe=True, delete_flag="absent", whole_keys=True),
    )


def _count_appends_per_date(load: YearlyLoad) -> dict[date, int]:
    """Count the runs that appended rows to each `historic` partition, using the write IDs in its file names."""
    root = Location(load.spark, load.output("historic").sink.path)
    counts = {}
    for partition in root.partitions(1):
        files = (name for name, size in (root / partition).data_files().items() if size)
        if write_ids := {
            match[1] if (match := _WRITE_ID_PATTERN.match(name)) else None
            for name in files
        }:
            counts[
                date.fromisoformat(parse_partition_values(partition)["load_date"])
            ] = len(write_ids)
    return counts


def _get_completed_runs(load: YearlyLoad) -> dict[int, date]:
    """Map commit version to run date, in version order, for runs committed to `raw` and not rolled back."""
    runs = {}
    for commit in sorted(
        load.table("raw")
        .history()
        .select("version", "save_mode", "parameters")
        .collect()
    ):
        if "withdrawn" in commit.parameters:
            runs = {
                version: run_date
                for version, run_date in runs.items()
                if str(run_date) != commit.parameters["withdrawn"]
            }
        elif commit.save_mode == "append" and "run_date" in commit.parameters:
            runs[commit.version] = date.fromisoformat(commit.parameters["run_date"])
    return runs


def _get_latest_run_date(
    appended_dates: set[date], completed_dates: list[date]
) -> date | None:
    """Return the latest run's date. A failed run has no commit version, so it is latest only if its date is."""
    max_date = max((*appended_dates, *completed_dates), default=None)
    return completed_dates[-1] if max_date in completed_dates else max_date


def _run_order(completed_runs: dict[int, date]) -> Column:
    """Build a sort key that orders rows by run. Repaired or reloaded rows sort after the runs up to their load date."""
    load_date = col("load_date")
    version = col(VERSION_COLUMN)
    preceding_version = array_max(
        array(
            lit(-1),
            *(
                when(load_date >= run_date, run_version)
                for run_version, run_date in completed_runs.items()
            ),
        )
    )
    return struct(
        when(version.isin(list(completed_runs)), version)
        .otherwise(preceding_version)
        .alias("version"),
        load_date,
    )


def _restore_merged(load: YearlyLoad, load_date: date, run_order: Column) -> None:
    is_rolled_back = col("load_date") == load_date
    raw_df = load.read("raw").withColumn(VERSION_COLUMN, lit(0))
    if load.exists("raw"):
        raw_df = load.table("raw").read(written_in=True)
    affected_keys = (
        load.read("raw")
        .unionByName(load.read("merged"))
        .where(is_rolled_back)
        .select(*FIGURE_KEY)
    )
    replay_df = raw_df.where(~is_rolled_back).withColumn("absent", lit(False))
    replay_df = replay_df.unionByName(
        affected_keys.withColumn("absent", lit(True)), allowMissingColumns=True
    )

    def rebuild_rows(df: DataFrame, colocated: bool) -> DataFrame:
        return _replay_merges(
            df.withColumn("_run", when(~col("absent"), run_order)).drop(VERSION_COLUMN),
            colocated,
        )

    replace_figures(
        load.table("merged", withdrawn=str(load_date)),
        transform_groups(replay_df, MUNICIPALITY_KEY, rebuild_rows),
    )


def _replay_merges(df: DataFrame, colocated: bool) -> DataFrame:
    """Compute the result of merging the runs in `_run` order, for keys marked by an `absent` tombstone row.

    Each key gets the rows of its last run. If that run has a single row, it overwrites every row from the key's
    first run. A key that appears in no run keeps its tombstones.
    """
    run_aggs = {
        "_named": bool_or("absent"),
        "_first_run": F.min("_run"),
        "_last_run": F.max("_run"),
    }
    count_aggs = {
        f"_{position}_rows": count_if(col("_run") == col(f"_{position}_run"))
        for position in ("first", "last")
    }
    affected_df = with_group_aggregates(df, FIGURE_KEY, run_aggs, colocated).where(
        "_named"
    )
    has_full_key = all_not_null(*FIGURE_KEY)
    in_last_run = col("_run").eqNullSafe(col("_last_run"))
    retained_df = with_group_aggregates(
        affected_df, FIGURE_KEY, count_aggs, colocated
    ).where(in_last_run | ~has_full_key & ~col("absent"))
    repeat_count = when(
        has_full_key & (col("_last_rows") == 1), col("_first_rows")
    ).otherwise(1)
    return repeat_rows(retained_df, repeat_count, spread=not colocated).drop(
        "_run", *run_aggs, *count_aggs
    )
