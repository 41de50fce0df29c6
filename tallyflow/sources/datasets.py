"""The statistics office's raw datasets, each stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "muni_population": "yr int, provincia string, municipio string, sexo string, total string",
    "age_population": """
        yr int, provincia string, municipio string, seccion string, sexo string, edad string, total string
    """,
    "corrections": """
        correction_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, yr int, provincia string,
        municipio string, sexo string, total string, channel string, note string
    """,
    "deliveries": """
        delivery_id bigint, yr int, sender string, sep string, received_at timestamp_ntz, declared_rows int,
        replaces_id bigint
    """,
    "delivery_lines": "delivery_id bigint, line_no int, line string",
    "muni_register": """
        muni_id bigint, edition int, provincia string, municipio string, area_km2 double, founded_on date,
        centre struct<x_km: double, y_km: double, altitude_m: int>, postal_codes array<string>
    """,
    "name_changes": "change_id bigint, yr int, provincia string, old_name string, new_name string, kind string",
    "settlements": "unit_id bigint, parent_id bigint, provincia string, unit_name string, total string",
    "series_docs": "fetch_id bigint, fetched_at timestamp_ntz, body string",
    "review_labels": "review_id bigint, yr int, provincia string, municipio string, is_error int",
    "provinces": "provincia string, province_code string, comunidad string",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
