"""Iterative proportional fitting of a small matrix stored in a single row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, reduce, sequence, transform, when, zip_with


def fit_to_margins(
    cells: Column, row_targets: Column, column_targets: Column, iterations: int
) -> Column:
    """Scale a 2D array of positive doubles towards the target margins. Each iteration fits rows, then columns."""

    def fit_rows(matrix: Column) -> Column:
        def scale_row(row: Column, target: Column) -> Column:
            return reduce(
                row,
                lit(0.0),
                _add,
                lambda total: transform(row, lambda c: c * target / total),
            )

        return zip_with(matrix, row_targets, scale_row)

    def fit_columns(matrix: Column) -> Column:
        def scale_columns(totals: Column) -> Column:
            return transform(
                matrix,
                lambda row: transform(
                    row, lambda c, i: c * column_targets[i] / totals[i]
                ),
            )

        zeros = transform(column_targets, lambda _: lit(0.0))
        return reduce(
            matrix,
            zeros,
            lambda totals, row: zip_with(totals, row, _add),
            scale_columns,
        )

    def fit_step(matrix: Column, step: Column) -> Column:
        return when(step % 2 == 1, fit_rows(matrix)).otherwise(fit_columns(matrix))

    return reduce(sequence(lit(1), lit(2 * iterations)), cells, fit_step)


def _add(first: Column, second: Column) -> Column:
    return first + second
