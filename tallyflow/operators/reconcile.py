"""Reconcile each group's total row against the sum of its part rows in a long-format table."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import IntegralType, StringType

from tallyflow.functions.columns import column, columns, all_not_null, resolve_columns
from tallyflow.functions.numbers import parse_grouped_integer, wide


def reconciliation_error(total: Column, parts_sum: Column) -> Column:
    """Return `incomplete` if either value is missing or unparseable, `unbalanced` if they differ, otherwise null."""
    return when(total.isNull() | parts_sum.isNull(), "incomplete").when(
        total != parts_sum, "unbalanced"
    )


@dataclass(frozen=True)
class TotalRule:
    """The row labelled `total` in column `category` must equal the sum of the rows labelled `parts`.

    Labels can be any distinct strings. `names` optionally sets their output column names, total first.
    """

    category: str
    total: str
    parts: tuple[str, ...]
    value: str = "total"
    names: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.parts or not len(set(self.labels)) == len(
            set(self.figure_columns)
        ) == len(self.labels):
            raise ValueError(
                f"a total rule needs parts, and distinct labels with a name each: {self.labels}"
            )

    @property
    def labels(self) -> tuple[str, ...]:
        return self.total, *self.parts

    @property
    def figure_columns(self) -> list[str]:
        """The `pivot` column name for each label, total first. By default, `Ambos sexos` becomes `ambos_sexos`.

        If any normalized name is empty, duplicated or reserved, all are named by position: `figure_0` and so on.
        """
        normalized = [
            re.sub(r"\W+", "_", label.lower()).strip("_") for label in self.labels
        ]
        all_valid = len(
            set(normalized) - {"", "parts_sum", "missing_parts", "reason"}
        ) == len(normalized)
        return list(self.names) or (
            normalized if all_valid else [f"figure_{i}" for i in range(len(normalized))]
        )

    def figures(self, value: Column) -> list[Column]:
        """Return aggregate expressions for the maximum `value` per label, total first."""
        return [
            F.max(when(column(self.category) == label, value)) for label in self.labels
        ]

    def pivot(
        self, df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Pivot to one row per group, with the maximum value per label and any additional `aggregates`.

        Strings are parsed as integers with dots as thousands separators; numeric values are used as is.
        Null keys form groups, and a group with only unknown labels is returned with null values.
        """
        *keys, _, value_col = resolve_columns(df, [*keys, self.category, self.value])
        is_string = isinstance(df.schema[value_col].dataType, StringType)
        numeric_value = (
            parse_grouped_integer(column(value_col)) if is_string else column(value_col)
        )
        label_aggs = (
            agg.alias(name)
            for agg, name in zip(self.figures(numeric_value), self.figure_columns)
        )
        return df.groupBy(*columns(keys)).agg(*label_aggs, *aggregates)

    def assess(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pivot and add the exact `parts_sum`, `missing_parts`, and the group's `reconciliation_error` as `reason`."""
        groups = self.pivot(df, keys)
        total_col, *part_cols = self.figure_columns
        is_integer = isinstance(groups.schema[total_col].dataType, IntegralType)
        parts_sum = reduce(
            operator.add,
            (wide(part) if is_integer else part for part in columns(part_cols)),
        )
        return groups.withColumns(
            {
                "parts_sum": parts_sum,
                "missing_parts": reduce(
                    operator.add,
                    (part.isNull().cast("int") for part in columns(part_cols)),
                ),
                "reason": reconciliation_error(column(total_col), parts_sum),
            }
        )

    def violations(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys and pivoted values of incomplete or unbalanced groups. No tolerance is applied."""
        return (
            self.assess(df, keys)
            .where(all_not_null("reason"))
            .drop("parts_sum", "missing_parts", "reason")
        )

    def score(self, df: DataFrame, by: Sequence[str], keys: Sequence[str]) -> DataFrame:
        """Count the checked, incomplete and unbalanced `keys` groups for each value of `by`."""
        failure_counts = (
            count_if(col("reason") == reason).alias(reason)
            for reason in ("incomplete", "unbalanced")
        )
        groups = self.assess(df, [*by, *keys])
        return groups.groupBy(*columns(by)).agg(
            count("*").alias("groups_checked"), *failure_counts
        )
