"""Keys, labels and helpers for the population datasets, shared by all jobs.

A *figure* is the maximum parseable count among the rows that share a key, so duplicate rows are never
double-counted. Strings are compared exactly unless a job states otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_set

from tallyflow.functions.columns import all_not_null
from tallyflow.functions.numbers import parse_grouped_integer
from tallyflow.operators.reconcile import TotalRule

MUNICIPALITY_KEY = ["provincia", "municipio"]
FIGURE_KEY = [*MUNICIPALITY_KEY, "sexo"]
YEARLY_FIGURE_KEY = ["yr", *FIGURE_KEY]
SECTION_KEY = [*MUNICIPALITY_KEY, "seccion"]

# When a figure has several corrections, the last one in this sort order takes precedence.
ISSUE_ORDER = ["issued_at", "correction_id"]
# The order in which corrections arrive from the feed, ignoring redeliveries.
ARRIVAL_ORDER = ["received_at", "correction_id"]

# Category labels in the `sexo` and `edad` columns.
BOTH_SEXES = "Ambos sexos"
MEN = "Hombres"
WOMEN = "Mujeres"
ALL_AGES = "Todas las edades"
AGE_BANDS = ("0-14", "15-29", "30-44", "45-59", "60-74", "75+")

SEX_RULE = TotalRule("sexo", BOTH_SEXES, (MEN, WOMEN))
AGE_RULE = TotalRule("edad", ALL_AGES, AGE_BANDS)

# The default year that jobs process.
CURRENT_YEAR = 2025


def select_year(df: DataFrame, year: int) -> DataFrame:
    """Filter to one year and drop the `yr` column, leaving the source file's columns."""
    return df.where(col("yr") == year).drop("yr")


def by_sex(df: DataFrame) -> DataFrame:
    """Filter out both-sexes total rows and rows where `sexo` is null."""
    return df.where(col("sexo") != BOTH_SEXES)


def figures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum parsed count per key as `population`, or null if none can be parsed."""
    return df.groupBy(*keys).agg(
        F.max(parse_grouped_integer("total")).alias("population")
    )


def municipality_figures(df: DataFrame) -> DataFrame:
    """Return the both-sexes figure per municipality and year, excluding null municipality keys and null figures."""
    totals = df.where((col("sexo") == BOTH_SEXES) & all_not_null(*MUNICIPALITY_KEY))
    return figures(totals, ["yr", *MUNICIPALITY_KEY]).where(all_not_null("population"))


def year_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by year. Expects at most one row per key and year."""
    # Sorting is fastest with the highest-cardinality column first.
    return Window.partitionBy(
        *sorted(keys, key=lambda name: name != "municipio")
    ).orderBy("yr")


def collect_years(df: DataFrame, column: str = "yr") -> list[int]:
    """Collect the distinct years in `df` into an ascending list, usable for predicate pushdown in other scans."""
    return df.agg(array_sort(collect_set(column))).first()[0]
