"""Data repairs based on the constraint that a total equals the sum of its parts."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    expr,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from tallyflow.functions.balancing import fit_to_margins
from tallyflow.functions.columns import all_of, any_of, all_not_null
from tallyflow.functions.numbers import parse_grouped_integer, wide
from tallyflow.jobs.population import (
    AGE_BANDS,
    ALL_AGES,
    BOTH_SEXES,
    CURRENT_YEAR,
    MEN,
    MUNICIPALITY_KEY,
    SECTION_KEY,
    SEX_RULE,
    WOMEN,
    select_year,
)
from tallyflow.sources.datasets import read_dataset

BALANCING_ITERATIONS = 20


def repair_missing_figure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a single missing count (total, men or women) per municipality and year from the other two.

    Negative inputs and results are excluded. `had_row` distinguishes an unparseable row from a missing one.
    """
    population_df = read_dataset(spark, data_dir, "muni_population").where(
        all_not_null(*MUNICIPALITY_KEY)
    )
    column_names = dict(zip(SEX_RULE.labels, SEX_RULE.figure_columns))
    presence_flags = (
        bool_or(col("sexo").eqNullSafe(label)).alias(f"has_{name}")
        for label, name in column_names.items()
    )
    total, men, women = (
        when(col(name) >= 0, wide(name)) for name in column_names.values()
    )
    imputed = {BOTH_SEXES: men + women, MEN: total - women, WOMEN: total - men}
    # An imputed value is null unless both inputs are present, so at most one repair has a non-null population.
    repairs = (
        struct(
            lit(label).alias("sexo"),
            when(col(name).isNull(), imputed[label].try_cast("bigint")).alias(
                "population"
            ),
            col(f"has_{name}").alias("had_row"),
        )
        for label, name in column_names.items()
    )
    return (
        SEX_RULE.pivot(population_df, ["yr", *MUNICIPALITY_KEY], *presence_flags)
        .where(~all_not_null(*column_names.values()))
        .select("yr", *MUNICIPALITY_KEY, inline(array(*repairs)))
        .where("population >= 0")
    )


def age_sex_balancing(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Fit the age-by-sex cells of each unbalanced section to its published marginal totals.

    A section can only be fitted if all its cells and totals are positive and its age and sex totals have
    the same sum. Each section is pivoted to a single row, so the fitting iterations need no shuffle.
    """
    sexes = SEX_RULE.parts
    labels = [(sex, band) for sex in SEX_RULE.labels for band in (*AGE_BANDS, ALL_AGES)]
    labels.remove((BOTH_SEXES, ALL_AGES))
    count_columns = {
        label: col(f"figure_{position}") for position, label in enumerate(labels)
    }
    sections = (
        select_year(read_dataset(spark, data_dir, "age_population"), year)
        .where(all_not_null(*SECTION_KEY))
        .withColumn("number", parse_grouped_integer("total"))
        .groupBy(*SECTION_KEY)
        .agg(
            *(
                expr(
                    f"max(number) FILTER (WHERE sexo = '{sex}' AND edad = '{band}') AS figure_{position}"
                )
                for position, (sex, band) in enumerate(labels)
            )
        )
    )

    band_targets = [count_columns[BOTH_SEXES, band] for band in AGE_BANDS]
    sex_targets = [count_columns[sex, ALL_AGES] for sex in sexes]
    cells = [[count_columns[sex, band] for sex in sexes] for band in AGE_BANDS]
    margins = [*zip(cells, band_targets), *zip(zip(*cells), sex_targets)]
    unbalanced_df = sections.where(
        all_of(value > 0 for value in count_columns.values())
        & (_wide_sum(band_targets) == _wide_sum(sex_targets))
        & any_of(_wide_sum(parts) != target for parts, target in margins)
    )

    reported = array(*(array(*row) for row in cells))
    fitted = fit_to_margins(
        reported.cast("array<array<double>>"),
        array(*band_targets),
        array(*sex_targets),
        BALANCING_ITERATIONS,
    )
    return (
        unbalanced_df.select(
            *SECTION_KEY,
            flatten(reported).alias("reported"),
            flatten(fitted).alias("fitted"),
        )
        .withColumns(
            {
                "sexo": lit([sex for _ in AGE_BANDS for sex in sexes]),
                "edad": lit([band for band in AGE_BANDS for _ in sexes]),
            }
        )
        .select(*SECTION_KEY, inline(arrays_zip("sexo", "edad", "reported", "fitted")))
    )


def _wide_sum(values: Iterable[Column]) -> Column:
    return reduce(operator.add, map(wide, values))
