"""Data quality checks that export their findings and return a pass/fail result."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tallyflow.errors import TallyflowError
from tallyflow.functions.columns import column, all_not_null
from tallyflow.functions.numbers import exact_sum
from tallyflow.jobs.population import (
    AGE_RULE,
    ALL_AGES,
    CURRENT_YEAR,
    FIGURE_KEY,
    MUNICIPALITY_KEY,
    SECTION_KEY,
    SEX_RULE,
    figures,
    select_year,
    collect_years,
)
from tallyflow.operators.diff import DEFAULT_LABELS, diff
from tallyflow.operators.digests import digest_diff
from tallyflow.operators.gate import CheckResult, get_first_findings, gate
from tallyflow.operators.reconcile import TotalRule
from tallyflow.sources.datasets import read_dataset
from tallyflow.sources.files import read_csv
from tallyflow.sources.reports import create_local_dataframe
from tallyflow.storage import checkpoint, resolve_job_folder, observe_metrics

# Export subdirectories for the suite's two checks.
DIFF_EXPORT = "diff_output"
SEX_TOTAL_EXPORT = "consistencia_sexo_errores"

log = logging.getLogger(__name__)


def check_snapshots(
    spark: SparkSession,
    old_csv: str,
    new_csv: str,
    key_columns: str,
    export_path: str,
    sep: str = ";",
    *,
    escape: str = '"',
    digest_first: bool = False,
    **reading: str | bool,
) -> CheckResult:
    """Fail if two CSV datasets differ, matching rows by the comma-separated `key_columns`.

    Values are compared as strings, so `1.000` differs from `1000`. Changes are counted per label. `digest_first`
    gives the same result with less shuffling when few rows changed. `reading` options are passed to `read_csv`.
    """
    keys = [name.strip() for name in key_columns.split(",")]
    old_df, new_df = (
        read_csv(spark, path, sep, escape=escape, **reading)
        for path in (old_csv, new_csv)
    )
    kinds = {
        label: column(DEFAULT_LABELS.column) == label for label in DEFAULT_LABELS.kinds
    }
    return gate(
        (digest_diff if digest_first else diff)(old_df, new_df, keys),
        export_path,
        sep,
        escape=escape,
        kinds=kinds,
    )


def check_sex_totals(
    spark: SparkSession,
    csv: str,
    export_path: str,
    sep: str = ";",
    *,
    escape: str = '"',
    **reading: str | bool,
) -> CheckResult:
    """Fail if any municipality in a CSV dataset has a missing count or a total that differs from men plus women."""
    violations = SEX_RULE.violations(
        read_csv(spark, csv, sep, escape=escape, **reading), MUNICIPALITY_KEY
    )
    return gate(violations, export_path, sep, escape=escape, sample_by=MUNICIPALITY_KEY)


@dataclass(frozen=True)
class Outcome:
    """Outcome of one check in a suite. If neither `result` nor `error` is set, the check was skipped."""

    name: str
    result: CheckResult | None = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        if self.result is None:
            return "error" if self.error else "skipped"
        return "passed" if self.result.passed else "failed"


@dataclass(frozen=True)
class SuiteResult:
    outcomes: Sequence[Outcome]

    @property
    def passed(self) -> bool:
        """Whether at least one check ran and every check that ran passed."""
        return {outcome.status for outcome in self.outcomes} - {"skipped"} == {"passed"}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check. Skipped or errored checks have null `findings` and `passed` set to false."""
        rows = [
            (o.name, o.result and o.result.findings, o.status == "passed")
            for o in self.outcomes
        ]
        return create_local_dataframe(
            spark, rows, "check_name string, findings bigint, passed boolean"
        )


def run_suite(
    spark: SparkSession,
    export_dir: str,
    *,
    old_csv: str | None = None,
    new_csv: str | None = None,
    key_columns: str | None = None,
    csv: str | None = None,
    digest_first: bool = False,
    **csv_options: str | bool,
) -> SuiteResult:
    """Run the snapshot diff and sex total check with shared `csv_options`, skipping any with missing arguments."""

    def run_or_skip(
        name: str, check: Callable[..., CheckResult], subdir: str, *args: str | None
    ) -> Outcome:
        if not all(args):
            return Outcome(name)
        return _run_check_safely(
            name, lambda: check(spark, *args, f"{export_dir}/{subdir}", **csv_options)
        )

    check_changes = partial(check_snapshots, digest_first=digest_first)
    return SuiteResult(
        [
            run_or_skip(
                "diff", check_changes, DIFF_EXPORT, old_csv, new_csv, key_columns
            ),
            run_or_skip("sex_total", check_sex_totals, SEX_TOTAL_EXPORT, csv),
        ]
    )


def run_detail_suite(
    spark: SparkSession, data_dir: str, export_dir: str
) -> SuiteResult:
    """Run the age band and section sum checks on the detailed file."""
    detail_df, population_df = (
        read_dataset(spark, data_dir, name)
        for name in ("age_population", "muni_population")
    )
    return SuiteResult(
        [
            _run_check_safely(
                "age_bands",
                lambda: check_age_bands(detail_df, f"{export_dir}/age_bands"),
            ),
            _run_check_safely(
                "section_sums",
                lambda: check_section_sums(
                    detail_df, population_df, f"{export_dir}/section_sums"
                ),
            ),
        ]
    )


def _run_check_safely(name: str, check: Callable[[], CheckResult]) -> Outcome:
    """Run a check, capturing Spark and Tallyflow errors so that the remaining checks still run."""
    try:
        return Outcome(name, check())
    except (PySparkException, Py4JJavaError, TallyflowError) as error:
        log.error("check %s could not run: %s", name, error)
        return Outcome(name, error=error)


def check_age_bands(
    detail_df: DataFrame,
    export_path: str,
    keys: Sequence[str] = ("yr", *SECTION_KEY, "sexo"),
    rule: TotalRule = AGE_RULE,
) -> CheckResult:
    """Fail if any `keys` group has a missing count or an all-ages total that differs from the sum of its age bands."""
    violations = (
        rule.assess(detail_df, keys)
        .where(all_not_null("reason"))
        .select(
            *keys,
            column(rule.figure_columns[0]).alias("all_ages"),
            col("parts_sum").try_cast("bigint").alias("band_sum"),
            col("missing_parts").alias("missing_bands"),
        )
    )
    return gate(violations, export_path, sample_by=keys)


def check_section_sums(
    detail_df: DataFrame, population_df: DataFrame, export_path: str
) -> CheckResult:
    """Fail if a municipality's sections do not sum to its published count, or either side is missing.

    Only years that have a detailed file are checked.
    """
    keys = ["yr", *FIGURE_KEY]
    has_valid_key = col("sexo").isin(*SEX_RULE.labels) & all_not_null(*MUNICIPALITY_KEY)
    published_df = figures(
        population_df.where(has_valid_key & col("yr").isin(collect_years(detail_df))),
        keys,
    )
    sections = figures(
        detail_df.where(has_valid_key & (col("edad") == ALL_AGES)), [*keys, "seccion"]
    )
    section_sums = sections.groupBy(*keys).agg(
        when(count("population") == count("*"), exact_sum("population")).alias(
            "section_sum"
        ),
        count("*").alias("sections"),
    )
    violations = (
        published_df.withColumnRenamed("population", "published")
        .join(section_sums, keys, "full")
        .where("(published = section_sum) IS NOT TRUE")
        .fillna(0, "sections")
    )
    return gate(violations, export_path, sample_by=keys)


def age_band_total_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the section and sex groups whose six age bands do not sum to the all-ages total."""
    detail_df = read_dataset(spark, data_dir, "age_population")
    return check_age_bands(
        detail_df, f"{resolve_job_folder(spark, output_dir)}/age_bands"
    ).rows


def section_sum_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the published counts that do not reconcile with the detailed file."""
    detail_df, population_df = (
        read_dataset(spark, data_dir, name)
        for name in ("age_population", "muni_population")
    )
    return check_section_sums(
        detail_df,
        population_df,
        f"{resolve_job_folder(spark, output_dir)}/section_sums",
    ).rows


def findings_sample(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return a detailed file's first ten sex total violations in key order, each with the overall violation count."""
    keys = [*SECTION_KEY, "edad"]
    violations = SEX_RULE.violations(
        select_year(read_dataset(spark, data_dir, "age_population"), year), keys
    )
    violations, observation = observe_metrics(violations, findings=count("*"))
    sample_df = get_first_findings(checkpoint(violations), keys)
    return sample_df.withColumn(
        "findings", lit(observation.get["findings"]).cast("bigint")
    )
