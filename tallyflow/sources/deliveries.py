"""Parse CSV deliveries from local offices, stored one line per row. Each file has its own separator and header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    nullif,
    size,
    transform,
    when,
)

from tallyflow.functions.columns import any_of, prevent_inlining
from tallyflow.functions.delimited import (
    build_dialect_patterns,
    field_value,
    split_record,
    strip_byte_order_mark,
)
from tallyflow.operators.skew import join_lookup

DEFAULT_SEPARATOR = ";"


def read_headers(manifest_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Join each manifest row to its delivery's first line, adding it as `header` and its parsed fields as `names`.

    Deliveries without a first line are dropped. `names` is null if the header has malformed quoting.
    """
    header_lines_df = lines_df.where("line_no = 1").select(
        "delivery_id", col("line").alias("header")
    )
    sep = coalesce(nullif("sep", lit("")), lit(DEFAULT_SEPARATOR))
    raw_fields = split_record(strip_byte_order_mark(col("header")), col("dialect"))
    return (
        manifest_df.withColumn("dialect", build_dialect_patterns(sep))
        .join(header_lines_df, "delivery_id")
        .withColumn("names", prevent_inlining(transform(raw_fields, field_value)))
    )


def split_lines(
    headers_df: DataFrame,
    lines_df: DataFrame,
    required_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each non-empty line after the header to its delivery, split it into raw `fields` and extract `required_cols`.

    Columns are matched to the header case-insensitively and are null if missing from the header or the
    line. `lacks_wanted` flags headers that are missing a required column. `fields` is null if the line
    has malformed quoting. With `how="left"`, lines from unknown deliveries are kept.
    """
    lowercase_names = transform("names", lambda name: lower(name))
    positions = {
        name: array_position(lowercase_names, name.lower()).cast("int")
        for name in required_cols
    }
    headers_df = headers_df.withColumns(
        {
            **{
                f"_place_of_{name}": position - 1
                for name, position in positions.items()
            },
            "lacks_wanted": any_of(position == 0 for position in positions.values()),
        }
    )
    # The join key may be skewed, as one file can hold a large share of all lines.
    joined_df = join_lookup(
        lines_df.where("line_no > 1 AND line != ''"), headers_df, ["delivery_id"], how
    )
    values = {
        name: field_value(get("fields", f"_place_of_{name}")) for name in required_cols
    }
    return (
        joined_df.withColumn(
            "fields", prevent_inlining(split_record(col("line"), col("dialect")))
        )
        .withColumns(values)
        .drop(*(f"_place_of_{name}" for name in required_cols))
    )


def is_data_record() -> Column:
    """Check that a `split_lines` row and its header both parsed, and that the row is not a repeated header."""
    return expr("names IS NOT NULL AND fields IS NOT NULL AND line != header")


def rejection_reason() -> Column:
    """Return the reason a strict load rejects a `split_lines` row, or null if the row is valid."""
    return (
        when(col("header").isNull(), "no_header")
        .when(col("names").isNull() | col("lacks_wanted"), "bad_header")
        .when(col("line") == col("header"), "repeated_header")
        .when(col("fields").isNull(), "bad_quoting")
        .when(size("fields") < size("names"), "too_few_fields")
        .when(size("fields") > size("names"), "too_many_fields")
    )
