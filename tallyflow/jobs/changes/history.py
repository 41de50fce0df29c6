"""Change history of population counts across yearly loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    lag,
    lit,
    max_by,
)

from tallyflow.functions.columns import all_not_null
from tallyflow.jobs.population import (
    FIGURE_KEY,
    by_sex,
    figures,
    year_window,
    collect_years,
)
from tallyflow.sources.datasets import read_dataset


def figure_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version when a count changes or reappears after missing a load.

    `valid_to` is the first load year in which the version is no longer valid, or null for a current version.
    """
    population_df = read_dataset(spark, data_dir, "muni_population")
    load_years = lit(collect_years(population_df)).cast("array<int>")
    yearly_df = figures(
        population_df.where(all_not_null(*FIGURE_KEY)), [*FIGURE_KEY, "yr"]
    ).withColumn(
        "next_load", get(load_years, array_position(load_years, col("yr")).cast("int"))
    )
    window = year_window(FIGURE_KEY)
    is_same_version = lag("next_load").over(window).eqNullSafe(col("yr")) & (
        lag("population").over(window).eqNullSafe(col("population"))
    )
    return (
        yearly_df.withColumn("opens", ~is_same_version)
        .withColumn("version", count_if("opens").over(window).cast("int"))
        .groupBy(*FIGURE_KEY, "version", "population")
        .agg(
            F.min("yr").alias("valid_from"), max_by("next_load", "yr").alias("valid_to")
        )
    )


def table_state_as_of(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Return each key's latest population by sex as of the `year` load, with the range and number of loads containing it."""
    as_of_df = by_sex(read_dataset(spark, data_dir, "muni_population")).where(
        (col("yr") <= year) & all_not_null(*FIGURE_KEY)
    )
    return (
        figures(as_of_df, [*FIGURE_KEY, "yr"])
        .groupBy(*FIGURE_KEY)
        .agg(
            max_by("population", "yr").alias("population"),
            F.min("yr").alias("first_yr"),
            F.max("yr").alias("last_yr"),
            count("*").alias("loads"),
        )
    )
