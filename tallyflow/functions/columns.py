"""Helpers for columns whose names come from users and files."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tallyflow.errors import MissingColumnsError


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "TRUE"
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression as a top-level column that the optimizer cannot inline into downstream filters.

    Otherwise, an expensive parse used in a filter would be evaluated once per reference.
    """
    return explode(array(value))


def resolve_columns(
    source: DataFrame | StructType, names: Sequence[str], label: str = "the dataset"
) -> list[str]:
    """Resolve names case-insensitively to the actual column names of a DataFrame or schema."""
    available = source.names if isinstance(source, StructType) else source.columns
    name_lookup = {name.lower(): name for name in available}
    missing = [name for name in names if name.lower() not in name_lookup]
    if missing:
        raise MissingColumnsError(
            f"{label} has no column {', '.join(missing)}; it has {', '.join(available)}"
        )
    return [name_lookup[name.lower()] for name in names]


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size, erring on the high side. Compressed file size is a poor proxy for it."""

    def size_sql(expr: str, dtype: DataType) -> str:
        if isinstance(dtype, StructType):
            return " + ".join(
                [
                    "16L",
                    *(
                        size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                        for field in dtype
                    ),
                ]
            )
        if isinstance(dtype, ArrayType):
            return f"nvl(aggregate({expr}, 16L, (total, item) -> total + {size_sql('item', dtype.elementType)}), 0)"
        if isinstance(dtype, MapType):
            keys_type = ArrayType(dtype.keyType)
            values_type = ArrayType(dtype.valueType)
            return f"{size_sql(f'map_keys({expr})', keys_type)} + {size_sql(f'map_values({expr})', values_type)}"
        if isinstance(dtype, (StringType, BinaryType, VariantType)):
            return f"16L + nvl(octet_length(CAST({expr} AS string)), 0)"
        return "16L"

    return F.expr(
        " + ".join(size_sql(quoted(field.name), field.dataType) for field in df.schema)
    )
