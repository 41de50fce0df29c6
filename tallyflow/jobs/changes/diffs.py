"""Diffs between yearly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, bool_or, col, when

from tallyflow.functions.columns import all_not_null
from tallyflow.functions.names import normalize_name
from tallyflow.functions.numbers import differs_materially, parse_grouped_integer
from tallyflow.jobs.population import (
    CURRENT_YEAR,
    FIGURE_KEY,
    SECTION_KEY,
    select_year,
    collect_years,
)
from tallyflow.operators.diff import (
    DEFAULT_LABELS,
    changed_columns,
    count_changes,
    diff,
    coalesce_key_columns,
)
from tallyflow.operators.digests import digest_diff
from tallyflow.sources.datasets import read_dataset


def diff_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, deleted and modified rows in each yearly file compared with the previous year."""
    population_df = read_dataset(spark, data_dir, "muni_population")
    years = set(collect_years(population_df))
    comparable_years = [year for year in years if year - 1 in years]
    old_df = population_df.where(
        col("yr").isin([year - 1 for year in comparable_years])
    ).withColumn("yr", col("yr") + 1)
    return count_changes(
        old_df,
        population_df.where(col("yr").isin(comparable_years)),
        ["yr", *FIGURE_KEY],
        by=["yr"],
    )


def age_detail_diff(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return the age detail rows that differ from the previous year, with their old and new raw values."""
    age_df = read_dataset(spark, data_dir, "age_population")
    keys = [*SECTION_KEY, "sexo", "edad"]
    return coalesce_key_columns(
        diff(select_year(age_df, year - 1), select_year(age_df, year), keys), keys
    )


def register_typed_diff(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return the municipalities that differ between two register editions, listing the changed columns."""
    register_df = read_dataset(spark, data_dir, "muni_register")
    old_df, new_df = (
        register_df.where(col("edition") == edition).drop("edition")
        for edition in (year - 1, year)
    )
    changed_column_names = array_join(
        changed_columns([name for name in old_df.columns if name != "muni_id"]), ","
    )
    change_type = col(DEFAULT_LABELS.column)
    return coalesce_key_columns(
        diff(old_df, new_df, ["muni_id"], hot_rows=None), ["muni_id"]
    ).select(
        "muni_id",
        when(change_type == DEFAULT_LABELS.deleted, col("old_municipio"))
        .otherwise(col("new_municipio"))
        .alias("municipio"),
        change_type,
        when(change_type == DEFAULT_LABELS.modified, changed_column_names).alias(
            "changed_columns"
        ),
    )


def register_boundary_changes(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return the municipalities that need new maps: added, deleted, or with a changed area, centre or postal codes.

    Few rows change between editions, so digests are compared first.
    """
    register_df = read_dataset(spark, data_dir, "muni_register")
    geo_columns = ["area_km2", "centre", "postal_codes"]
    old_df, new_df = (
        register_df.where(col("edition") == edition).select("muni_id", *geo_columns)
        for edition in (year - 1, year)
    )
    changes_df = coalesce_key_columns(
        digest_diff(old_df, new_df, ["muni_id"], unique_keys=True), ["muni_id"]
    )
    changed_column_names = array_join(changed_columns(geo_columns), ",").alias(
        "changed_columns"
    )
    return changes_df.select(
        "muni_id",
        DEFAULT_LABELS.column,
        "old_area_km2",
        "new_area_km2",
        changed_column_names,
    )


def material_change_diff(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return only material changes: added or deleted keys, and counts that change by more than 5 and more than 10%.

    Differences in case, leading or trailing spaces and number formatting are ignored.
    """
    population_df = read_dataset(spark, data_dir, "muni_population").where(
        col("yr").isin(year - 1, year)
    )
    normalized_df = population_df.select(
        *(normalize_name(name).alias(name) for name in FIGURE_KEY),
        parse_grouped_integer("total").alias("number"),
        (col("yr") == year).alias("is_new"),
    )
    is_new = col("is_new")
    old_value = col("old_value")
    new_value = col("new_value")
    comparison_df = normalized_df.groupBy(*FIGURE_KEY).agg(
        F.max(when(~is_new, col("number"))).alias("old_value"),
        F.max(when(is_new, col("number"))).alias("new_value"),
        bool_or(~is_new).alias("in_old"),
        bool_or(is_new).alias("in_new"),
    )
    is_modified = (old_value.isNull() != new_value.isNull()) | differs_materially(
        old_value, new_value
    )
    change_type = DEFAULT_LABELS.classify(col("in_old"), col("in_new"), is_modified)
    return comparison_df.select(*FIGURE_KEY, old_value, new_value, change_type).where(
        all_not_null(*FIGURE_KEY, DEFAULT_LABELS.column)
    )
