"""Age profiles of census sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, least

from tallyflow.functions.columns import columns, all_not_null
from tallyflow.jobs.population import (
    AGE_RULE,
    BOTH_SEXES,
    CURRENT_YEAR,
    SECTION_KEY,
    select_year,
)
from tallyflow.operators.clustering import assign_clusters
from tallyflow.sources.datasets import read_dataset

MIN_SECTION_POPULATION = 100


def age_profile_clusters(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR, clusters: int = 4
) -> DataFrame:
    """Cluster sections by their population share in each of six age bands. A large `distance` indicates an outlier.

    Sections with a missing or negative band count, or fewer than 100 people, are excluded as unreliable.
    """
    detail_df = select_year(read_dataset(spark, data_dir, "age_population"), year)
    sections_df = AGE_RULE.assess(
        detail_df.where((col("sexo") == BOTH_SEXES) & all_not_null(*SECTION_KEY)),
        SECTION_KEY,
    )
    bands = columns(AGE_RULE.figure_columns[1:])
    population = col("parts_sum")
    profiles_df = sections_df.where(
        (least(*bands) >= 0) & (population >= MIN_SECTION_POPULATION)
    ).select(
        *SECTION_KEY,
        array(*(band / population.cast("double") for band in bands)).alias("profile"),
    )
    return assign_clusters(profiles_df, "profile", clusters).drop("profile")
