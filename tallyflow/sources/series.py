"""Parse JSON responses from an open-data service, where any field may be missing or have the wrong type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from tallyflow.functions import json_text as J
from tallyflow.functions.columns import prevent_inlining


def parse_bodies(responses: DataFrame, body_column: str = "body") -> DataFrame:
    """Add a `document` column with each body's JSON token, or null if the body is not a valid JSON object."""
    return responses.withColumn(
        "document", prevent_inlining(J.object_token(col(body_column)))
    )


def flatten_series(documents: DataFrame) -> DataFrame:
    """Explode each document's `datos` array into one row per element. Values of an unexpected type become null."""
    dimensions = ("provincia", "municipio", "sexo")
    series, point = col("series"), col("point")
    return (
        documents.withColumn(
            "series",
            prevent_inlining(J.extract_fields(col("document"), *dimensions, "datos")),
        )
        .select(
            "fetch_id",
            *(J.as_string(series[name]).alias(name) for name in dimensions),
            posexplode(
                J.extract_array_fields(series["datos"], "anio", "valor", "provisional")
            ).alias("position", "point"),
        )
        .select(
            "fetch_id",
            (col("position") + 1).alias("point_no"),
            *dimensions,
            J.as_integer(point["anio"], "int").alias("yr"),
            J.as_integer(point["valor"]).alias("population"),
            J.as_boolean(point["provisional"]).alias("provisional"),
        )
    )


def discover_fields(documents: DataFrame) -> DataFrame:
    """Count the documents that contain each combination of field path and JSON type.

    Top-level fields are listed by name, and the fields of objects in a top-level array as `list[].field`.
    A duplicate key within an object is counted under each of its types.
    """

    def describe_field(path: Column, token: Column) -> Column:
        return struct(path.alias("field_path"), J.json_type(token).alias("json_type"))

    def describe_with_nested_fields(field: Column) -> Column:
        nested_fields = transform(
            J.extract_array_members(field["token"]),
            lambda member: describe_field(
                concat(field["name"], lit("[]."), member["name"]), member["token"]
            ),
        )
        return concat(
            array(describe_field(field["name"], field["token"])),
            coalesce(nested_fields, array()),
        )

    distinct_fields = array_distinct(
        flatten(transform(J.members(col("document")), describe_with_nested_fields))
    )
    return (
        documents.select(inline(distinct_fields))
        .groupBy("field_path", "json_type")
        .agg(count("*").alias("documents"))
    )
