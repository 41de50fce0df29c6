"""Change detection for census sections in the large age detail file, using digests stored once per year."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyflow.jobs.population import CURRENT_YEAR, SECTION_KEY, select_year
from tallyflow.operators.diff import diff_by_group
from tallyflow.operators.digests import DigestTree
from tallyflow.operators.gate import CheckResult, gate
from tallyflow.sources.datasets import read_dataset
from tallyflow.storage import resolve_job_folder, spill

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SectionChanges:
    """The changed `sections` and the exported diff of their `cells`. `passed` is true if no section changed."""

    sections: DataFrame
    cells: CheckResult
    passed: bool


def check_sections(
    old_df: DataFrame,
    new_df: DataFrame,
    old_digest_path: str,
    new_digest_path: str,
    export_path: str,
) -> SectionChanges:
    """Compare two age detail snapshots using their stored digest trees, and diff only the changed sections.

    A section's digest covers the raw values of all its rows, regardless of order. The export can be larger than
    both inputs combined, so it is gzipped.
    """
    old_tree, new_tree = (
        DigestTree.read(old_df.sparkSession, path)
        for path in (old_digest_path, new_digest_path)
    )
    changed_sections = old_tree.changes_to(new_tree)
    filtered_dfs = (spill(changed_sections.narrow(df)) for df in (old_df, new_df))
    cell_check = gate(
        diff_by_group(*filtered_dfs, [*SECTION_KEY, "sexo", "edad"], SECTION_KEY),
        export_path,
        compressed=True,
    )
    result = SectionChanges(
        changed_sections.rows, cell_check, changed_sections.rows.isEmpty()
    )
    log.info("check of the sections %s", "passed" if result.passed else "failed")
    return result


def digest_change_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Return the sections added, deleted or modified since the previous year, with their row counts."""
    output_dir, age_df = resolve_job_folder(spark, output_dir), read_dataset(
        spark, data_dir, "age_population"
    )
    snapshots_by_digest_path = {
        f"{output_dir}/digests/{snapshot_year}": select_year(age_df, snapshot_year)
        for snapshot_year in (year - 1, year)
    }
    for path, df in snapshots_by_digest_path.items():
        DigestTree.of(df, SECTION_KEY, path)
    return check_sections(
        *snapshots_by_digest_path.values(),
        *snapshots_by_digest_path,
        f"{output_dir}/changed_cells",
    ).sections
