"""Reports on published population counts by sex, year and territory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank, try_divide, try_subtract, when

from tallyflow.functions.columns import all_not_null
from tallyflow.functions.numbers import wide
from tallyflow.jobs.population import (
    ALL_AGES,
    BOTH_SEXES,
    CURRENT_YEAR,
    FIGURE_KEY,
    MUNICIPALITY_KEY,
    SECTION_KEY,
    SEX_RULE,
    figures,
    select_year,
    municipality_figures,
    year_window,
)
from tallyflow.operators.ordered import with_running_aggregate
from tallyflow.operators.windows import WindowField, with_window_fields
from tallyflow.sources.datasets import read_dataset


def pivot_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per year and municipality, with columns for both sexes, men and women."""
    return SEX_RULE.pivot(
        read_dataset(spark, data_dir, "muni_population"), ["yr", *MUNICIPALITY_KEY]
    )


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each population count with its change from the previous calendar year and its three-year moving average."""
    valid_df = read_dataset(spark, data_dir, "muni_population").where(
        all_not_null(*FIGURE_KEY)
    )
    yearly_df = figures(valid_df, ["yr", *FIGURE_KEY]).where(all_not_null("population"))
    previous_year_window, three_year_window = (
        year_window(FIGURE_KEY).rangeBetween(*bounds) for bounds in ((-1, -1), (-2, 0))
    )
    moving_avg = F.sum(wide("population")).over(three_year_window).cast(
        "double"
    ) / count("*").over(three_year_window)
    delta = try_subtract("population", "previous")
    return yearly_df.withColumns(
        {
            "previous": F.max("population").over(previous_year_window),
            "moving_avg": moving_avg,
        }
    ).select(
        *yearly_df.columns,
        "previous",
        delta.alias("delta"),
        try_divide(delta, "previous").alias("growth"),
        "moving_avg",
    )


def largest_municipalities(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the most populous municipalities per province and year. Ties share a rank and are all kept."""
    rank_window = Window.partitionBy("yr", "provincia").orderBy(desc("population"))
    # Spark pushes the rank limit into each task before the shuffle, which avoids shuffling entire provinces.
    ranked_df = municipality_figures(
        read_dataset(spark, data_dir, "muni_population")
    ).withColumn("size_rank", rank().over(rank_window))
    return ranked_df.where(col("size_rank") <= top)


def size_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's national population decile (1 is the smallest) and its previous year's decile.

    A jump of several deciles indicates a count to review, regardless of its size. Ties are broken by name.
    """
    yearly_df = municipality_figures(read_dataset(spark, data_dir, "muni_population"))
    deciles_df = with_window_fields(
        yearly_df,
        ["yr"],
        ["population", *MUNICIPALITY_KEY],
        [WindowField("decile", "ntile", tiles=10)],
    )
    previous_decile = F.max("decile").over(
        year_window(MUNICIPALITY_KEY).rangeBetween(-1, -1)
    )
    return deciles_df.select(
        *yearly_df.columns, "decile", previous_decile.alias("previous_decile")
    )


def section_running_share(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute each census section's running total and share within its municipality. Scales to any municipality size."""
    totals_df = select_year(
        read_dataset(spark, data_dir, "age_population"), year
    ).where(
        (col("sexo") == BOTH_SEXES)
        & (col("edad") == ALL_AGES)
        & all_not_null(*SECTION_KEY)
    )
    sections_df = figures(totals_df, SECTION_KEY).where(all_not_null("population"))
    sum_columns = ["running_population", "municipality_population"]
    return (
        with_running_aggregate(
            sections_df,
            MUNICIPALITY_KEY,
            ["seccion"],
            "sum",
            wide("population"),
            through=sum_columns[0],
            overall=sum_columns[1],
        )
        .withColumns({name: col(name).try_cast("bigint") for name in sum_columns})
        .withColumn("share", try_divide("population", "municipality_population"))
    )


def territorial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up municipal counts of men and women, and their sum, to official province, region and country level.

    A municipality is included only if both counts can be parsed, so each level sums to the next.
    """
    population_df = read_dataset(spark, data_dir, "muni_population").where(
        all_not_null(*MUNICIPALITY_KEY) & col("sexo").isin(*SEX_RULE.parts)
    )
    province_totals_df = (
        SEX_RULE.pivot(population_df, ["yr", *MUNICIPALITY_KEY])
        .where(all_not_null("hombres", "mujeres"))
        .groupBy("yr", "provincia")
        .agg(
            count("*").alias("places"),
            F.sum(wide("hombres")).alias("men"),
            F.sum(wide("mujeres")).alias("women"),
        )
        .join(read_dataset(spark, data_dir, "provinces"), "provincia")
    )
    group_columns = ["yr", "comunidad", "provincia"]
    area_level = (
        when(all_not_null("provincia"), "provincia")
        .when(all_not_null("comunidad"), "comunidad")
        .otherwise("country")
    )
    return (
        province_totals_df.groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            F.sum("places").alias("municipalities"),
            F.sum("men").try_cast("bigint").alias("hombres"),
            F.sum("women").try_cast("bigint").alias("mujeres"),
            F.sum(col("men") + col("women")).try_cast("bigint").alias("ambos_sexos"),
        )
        .select(
            "yr",
            area_level.alias("area_level"),
            *group_columns[1:],
            "municipalities",
            "hombres",
            "mujeres",
            "ambos_sexos",
        )
    )
