"""Read JSON as VARIANT values to handle field types that drift between loads.

Schema inference requires a pass over all files and coerces mixed-type fields to strings. A variant preserves each
value's original type and needs no inference pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    is_variant_null,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_variant_get,
    when,
)

from tallyflow.functions.columns import columns
from tallyflow.sources.files import FileSource

RECORD_COLUMN = "record"

# The Spark type for each JSON type that can be extracted as a column.
_SPARK_TYPES = {
    "string": "string",
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines into the variant `RECORD_COLUMN`, plus partition columns. A malformed line fails the read."""
    return FileSource(
        path, "json", {"singleVariantColumn": RECORD_COLUMN, "mode": "FAILFAST"}
    ).read(spark)


def get_variant_field(value: Column, name: str) -> Column:
    """Return a field of a variant, or null if the field is missing or the variant is not an object."""
    return try_variant_get(value, f'$["{name}"]', "variant")


def json_type(value: Column) -> Column:
    """Return the original JSON type, or null for a null or missing value.

    The type is one of `string`, `integer`, `number`, `boolean`, `array` or `object`.
    """
    variant_type = schema_of_variant(value)
    type_names = {
        "STRING": "string",
        "BIGINT": "integer",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = map_from_arrays(lit([*type_names]), lit([*type_names.values()]))
    mapped_type = try_element_at(type_map, substring_index(variant_type, "<", 1))
    # Integers wider than 64 bits are stored as decimals.
    numeric_type = when(
        variant_type.rlike(r"^DECIMAL\((19|[23]\d),0\)"), "integer"
    ).when(variant_type != "VOID", "number")
    return coalesce(mapped_type, numeric_type)


def get_value_if_type(value: Column, expected_type: str) -> Column:
    """Return the value if it has the expected JSON type and fits its Spark type, else null. Types are not coerced."""
    return when(
        json_type(value) == expected_type, value.try_cast(_SPARK_TYPES[expected_type])
    )


def count_field_types(records: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count non-null values by the `group_by` columns, top-level `field` and `json_type`."""
    members = explode(col(RECORD_COLUMN).try_cast("map<string, variant>"))
    fields = records.select(*columns(group_by), members.alias("field", "_value"))
    typed_fields = fields.withColumn("json_type", json_type(col("_value"))).where(
        ~is_variant_null("_value")
    )
    return typed_fields.groupBy(*columns(group_by), "field", "json_type").agg(
        count("*").alias("value_count")
    )
