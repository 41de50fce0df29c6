"""Jobs that update stored tables with corrections, validated loads and change sets."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    desc,
    lit,
    nullif,
    trunc,
    when,
)

from tallyflow.errors import MergeConflictError
from tallyflow.functions.columns import all_of, all_not_null
from tallyflow.functions.numbers import parse_grouped_integer, wide
from tallyflow.jobs.population import (
    ARRIVAL_ORDER,
    CURRENT_YEAR,
    YEARLY_FIGURE_KEY,
    FIGURE_KEY,
    ISSUE_ORDER,
    MUNICIPALITY_KEY,
    SEX_RULE,
    by_sex,
    figures,
    select_year,
    collect_years,
)
from tallyflow.operators.diff import DEFAULT_LABELS, diff, coalesce_key_columns
from tallyflow.operators.merge import MergeRule, get_latest_per_key, preview_merge
from tallyflow.operators.skew import (
    transform_groups,
    join_lookup,
    repeat_rows,
    with_group_aggregates,
)
from tallyflow.sinks.files import FileSink
from tallyflow.sinks.layout import Buckets
from tallyflow.sinks.packing import TARGET_FILE_BYTES
from tallyflow.sinks.table import RETENTION, Table, Commit, WriteId
from tallyflow.sources.datasets import read_dataset
from tallyflow.sources.reports import create_local_dataframe
from tallyflow.storage import checkpoint, resolve_job_folder, observe_metrics

log = logging.getLogger(__name__)


def upsert_preview(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Dry-run a merge of `year` into the previous year, reporting the action per key and any conflicting keys."""
    df = by_sex(read_dataset(spark, data_dir, "muni_population"))
    return preview_merge(select_year(df, year - 1), select_year(df, year), FIGURE_KEY)


def apply_corrections(table: Table, corrections: DataFrame) -> None:
    """Upsert corrections in one batch per quarter of receipt, oldest first, so the last batch wins.

    Each batch keeps the latest-issued correction per key. Corrections with a null key column
    never match, so they are deduplicated by `correction_id` and inserted.
    """
    batched_df = corrections.select(
        trunc(col("received_at").cast("date"), "quarter").alias("quarter"),
        when(~all_not_null(*FIGURE_KEY), col("correction_id")).alias("unmatchable_id"),
        *FIGURE_KEY,
        "total",
        *ISSUE_ORDER,
    )
    latest_df = get_latest_per_key(
        batched_df, ["quarter", "unmatchable_id", *FIGURE_KEY], ISSUE_ORDER
    )
    latest_df, observation = observe_metrics(latest_df, quarters=collect_set("quarter"))
    latest_df = checkpoint(latest_df)
    for quarter in sorted(observation.get["quarters"]):
        table.merge(
            latest_df.where(col("quarter") == quarter).select(
                *FIGURE_KEY, "total", "correction_id"
            ),
            FIGURE_KEY,
        )


def corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Apply all corrections to a year's published rows and return each row with the ID of its last correction."""
    table = Table(
        spark,
        f"{resolve_job_folder(spark, output_dir)}/corrected",
        buckets=Buckets(FIGURE_KEY),
    )
    published_df = select_year(read_dataset(spark, data_dir, "muni_population"), year)
    table.overwrite(published_df.withColumn("correction_id", lit(None).cast("bigint")))
    apply_corrections(
        table, select_year(read_dataset(spark, data_dir, "corrections"), year)
    )
    return table.read()


def upsert_corrections(table: Table, corrections: DataFrame) -> Commit:
    """Upsert one batch into a multi-year table, keeping the last correction received per key.

    Corrections with a null key column never match, so they are deduplicated by `correction_id` and inserted.
    """
    keyed_df = corrections.select(
        when(~all_not_null(*YEARLY_FIGURE_KEY), col("correction_id")).alias(
            "unmatchable_id"
        ),
        *YEARLY_FIGURE_KEY,
        "total",
        *ARRIVAL_ORDER,
    )
    latest_df = get_latest_per_key(
        keyed_df, ["unmatchable_id", *YEARLY_FIGURE_KEY], ARRIVAL_ORDER
    )
    return table.merge(
        latest_df.select(*YEARLY_FIGURE_KEY, "total", "correction_id"),
        YEARLY_FIGURE_KEY,
    )


def live_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    singly: int = 3,
    retain: timedelta = RETENTION,
) -> DataFrame:
    """Upsert corrections into a multi-year table while a reader holds an earlier snapshot.

    The backlog is applied in one batch, then the last `singly` corrections one at a time. Returns the earlier
    snapshot as `before` and the current one as `after`. A single correction rewrites one bucket, and the
    earlier snapshot stays readable because its files are kept for the `retain` period.
    """
    table = Table(
        spark,
        f"{resolve_job_folder(spark, output_dir)}/live",
        buckets=Buckets(YEARLY_FIGURE_KEY, 16),
        retain=retain,
    )
    published_df = read_dataset(spark, data_dir, "muni_population")
    table.overwrite(published_df.withColumn("correction_id", lit(None).cast("bigint")))
    before_df = table.read()

    corrections = read_dataset(spark, data_dir, "corrections")
    latest_ids = (
        corrections.select(*ARRIVAL_ORDER).distinct().orderBy(*map(desc, ARRIVAL_ORDER))
    )
    latest_ids = [
        row.correction_id
        for row in reversed(latest_ids.select("correction_id").take(singly))
    ]
    upsert_corrections(table, corrections.where(~col("correction_id").isin(latest_ids)))
    for correction_id in latest_ids:
        upsert_corrections(
            table, corrections.where(col("correction_id") == correction_id)
        )
    return before_df.select(lit("before").alias("read_name"), "*").union(
        table.read().select(lit("after"), "*")
    )


def withdrawn_figure_sections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the section-level rows of every figure withdrawn by a correction (null total), for review.

    The detailed dataset is written once, partitioned by year and bucketed by municipality. Later runs with the
    same `output_dir` read only the buckets that contain the withdrawn keys.
    """
    table = Table(
        spark,
        f"{resolve_job_folder(spark, output_dir)}/sections",
        partition_by=["yr"],
        buckets=Buckets(MUNICIPALITY_KEY, 4),
    )
    if not table.exists():
        table.append(read_dataset(spark, data_dir, "age_population"))
    return table.read_keys(
        read_dataset(spark, data_dir, "corrections").where("total IS NULL"),
        YEARLY_FIGURE_KEY,
    )


def table_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append corrections by month to a year-partitioned archive table, compacting it after November and December."""
    table = Table(
        spark, f"{resolve_job_folder(spark, output_dir)}/archive", partition_by=["yr"]
    )
    corrections = read_dataset(spark, data_dir, "corrections")
    for month in range(1, 13):
        table.append(
            corrections.where(F.month("received_at") == month),
            WriteId("monthly archive", month),
        )
        if month >= 11:
            for compaction_stats in table.compact(target_bytes):
                log.info("%s: %d files of %d bytes are now %d of %d", *compaction_stats)
    return table.read()


@dataclass(frozen=True)
class ValidatedLoadResult:
    year: int
    accepted_rows: int
    quarantined_rows: int


def load_validated(
    table: Table, df: DataFrame, year: int, quarantine_dir: str
) -> ValidatedLoadResult:
    """Merge the per-sex rows of valid municipalities and quarantine all rows of invalid ones.

    A municipality is valid if its key is non-null, it has exactly one parseable row for each sex and for the
    total, and the two sexes sum to that total. The quarantine is partitioned by year, and rerunning a year
    overwrites its partition.
    """
    one_row_per_label = all_of(
        count_if(col("sexo") == label) == 1 for label in SEX_RULE.labels
    )
    total, men, women = SEX_RULE.figure_columns
    reason = (
        when(~all_not_null(*MUNICIPALITY_KEY), "unnamed")
        .when(~all_not_null(total, men, women), "incomplete")
        .when(~col("once_each"), "repeated")
        .when(wide(total) != wide(men) + wide(women), "unbalanced")
    )
    validation_df = SEX_RULE.pivot(
        df, MUNICIPALITY_KEY, one_row_per_label.alias("once_each")
    ).select(*MUNICIPALITY_KEY, reason.alias("reason"))
    flagged_df = checkpoint(
        join_lookup(
            df,
            validation_df.where(all_not_null("reason")),
            MUNICIPALITY_KEY,
            null_safe=True,
        )
    )

    quarantined_count = FileSink(
        f"{quarantine_dir}/yr={year}", "parquet", "overwrite"
    ).write(flagged_df.where(all_not_null("reason")))
    valid_df = flagged_df.where(
        col("reason").isNull() & col("sexo").isin(*SEX_RULE.parts)
    ).select(
        *FIGURE_KEY,
        parse_grouped_integer("total").alias("population"),
        lit(year).alias("source_yr"),
    )
    commit = table.merge(valid_df, FIGURE_KEY)
    result = ValidatedLoadResult(
        year, commit.rows_inserted + commit.rows_updated, quarantined_count
    )
    log.info(
        "year %d: %d rows accepted, %d quarantined",
        year,
        result.accepted_rows,
        result.quarantined_rows,
    )
    return result


def gated_yearly_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Load `year - 1` and `year` with sex total validation. A municipality that fails keeps its existing rows."""
    output_dir = resolve_job_folder(spark, output_dir)
    table = Table(spark, f"{output_dir}/validated")
    population = read_dataset(spark, data_dir, "muni_population")
    for load_year in (year - 1, year):
        load_validated(
            table,
            select_year(population, load_year),
            load_year,
            f"{output_dir}/quarantine",
        )
    return table.read()


def write_change_set(
    table: Table, snapshot: DataFrame, year: int, path: str
) -> DataFrame:
    """Write the changes that sync the table to `snapshot` and read them back. `snapshot` must have unique keys."""
    changes = diff(table.read().drop("changed_in"), snapshot, FIGURE_KEY, hot_rows=None)
    change_set = coalesce_key_columns(changes, FIGURE_KEY).select(
        *FIGURE_KEY,
        col("new_population").alias("population"),
        lit(year).alias("changed_in"),
        DEFAULT_LABELS.column,
    )
    return FileSink(path, "parquet", "overwrite").write_and_read(change_set)


def apply_change_set(table: Table, change_set: DataFrame) -> Commit:
    """Apply inserts, updates and deletes in a single idempotent merge."""
    flagged_df = change_set.withColumn(
        "deleted", col(DEFAULT_LABELS.column) == DEFAULT_LABELS.deleted
    ).drop(DEFAULT_LABELS.column)
    return table.merge(flagged_df, MergeRule(FIGURE_KEY, delete_flag="deleted"))


def diff_sync_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Incrementally sync the previous year's figures to `year` by applying their diff, including deletes."""
    output_dir = resolve_job_folder(spark, output_dir)
    population = read_dataset(spark, data_dir, "muni_population").where(
        all_not_null(*FIGURE_KEY)
    )
    table = Table(spark, f"{output_dir}/synced")
    if not table.exists():
        table.append(
            figures(select_year(population, year - 1), FIGURE_KEY).withColumn(
                "changed_in", lit(year - 1)
            )
        )
    snapshot = figures(select_year(population, year), FIGURE_KEY)
    apply_change_set(
        table,
        write_change_set(table, snapshot, year, f"{output_dir}/change_sets/{year}"),
    )
    return table.read()


def get_merge_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff the snapshots before and after a merge on `FIGURE_KEY`, returning inserted rows and changed totals.

    Rows are counted per key and total, which avoids join fan-out on duplicate keys. If one of a key's totals
    has a negative count delta, those rows were updated to the single total with a positive delta. For all
    other keys, positive deltas are inserts.
    """
    signed_df = before_df.withColumn("gain", lit(-1)).unionByName(
        after_df.withColumn("gain", lit(1))
    )
    is_overwritten = col("gain") < 0
    new_total = F.max(when(col("gain") > 0, col("total")))

    def compute_deltas(df: DataFrame, colocated: bool) -> DataFrame:
        changed_df = (
            df.groupBy(*FIGURE_KEY, "total")
            .agg(F.sum("gain").alias("gain"))
            .where("gain != 0")
        )
        return with_group_aggregates(
            changed_df,
            FIGURE_KEY,
            {"overwritten": bool_or(is_overwritten), "gained": new_total},
            colocated,
        )

    deltas = transform_groups(signed_df, MUNICIPALITY_KEY, compute_deltas)
    return repeat_rows(
        deltas.where(is_overwritten | ~col("overwritten")), F.abs("gain")
    ).select(
        *FIGURE_KEY,
        when(is_overwritten, col("total")).alias("old_total"),
        when(is_overwritten, col("gained")).otherwise(col("total")).alias("new_total"),
        DEFAULT_LABELS.classify(is_overwritten, lit(True), lit(True)),
    )


def table_version_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each year in order and return the change log. A year with a merge conflict is skipped entirely."""
    output_dir = resolve_job_folder(spark, output_dir)
    df = read_dataset(spark, data_dir, "muni_population")
    df = by_sex(
        df.select(
            "yr",
            *(nullif(name, lit("")).alias(name) for name in (*FIGURE_KEY, "total")),
        )
    )
    table, change_log = (
        Table(spark, f"{output_dir}/{name}") for name in ("merged", "changes")
    )
    empty_df = create_local_dataframe(
        spark, [], "provincia string, municipio string, sexo string, total string"
    )
    table.overwrite(empty_df)
    change_log.overwrite(
        get_merge_changes(empty_df, empty_df).select(lit(0).alias("yr"), "*")
    )
    for year in collect_years(df):
        before_df = table.read()
        try:
            table.merge(select_year(df, year), FIGURE_KEY)
        except MergeConflictError as exc:
            log.warning("year %d was refused: %s", year, exc)
        else:
            change_log.append(
                get_merge_changes(before_df, table.read()).withColumn("yr", lit(year))
            )
    return change_log.read()
