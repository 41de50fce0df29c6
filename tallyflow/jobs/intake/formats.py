"""Readers for inputs that Spark's built-in readers handle incorrectly or slowly: multiline CSV, mixed encodings, schema drift and XML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyflow.jobs.loading.documents import document
from tallyflow.jobs.population import FIGURE_KEY
from tallyflow.plans import build_datasets, read_document, run_document
from tallyflow.sources.variants import (
    RECORD_COLUMN,
    count_field_types,
    json_type,
    get_variant_field,
    read_records,
    get_value_if_type,
)
from tallyflow.storage import Location


def read_corrections_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a semicolon-delimited corrections CSV with multiline notes in parallel, including each record's `line_no`."""
    (dataflow,) = read_document(document("corrections_file"), {"path": path})
    return build_datasets(spark, dataflow)["result"]


def load_encoded_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    fallback_encoding: str = "windows-1252",
) -> DataFrame:
    """Load the mixed-encoding yearly files under `input_dir/yr=<year>` into a table, and return the table."""
    return _run_and_read_output(
        spark, "encoded_files", input_dir, output_dir, unmarked=fallback_encoding
    )


def load_register_xml(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Upsert the `entry` elements of XML files into the typed, nested register table, and return the table."""
    return _run_and_read_output(spark, "register_xml", input_dir, output_dir)


def read_history_with_schema_drift(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON history partitioned by `yr`, where `total` may be a string, an integer, or an object containing both.

    Each row has the original JSON type in `total_type`, the string in `total_text` and the integer in `total_number`.
    """
    record = col(RECORD_COLUMN)
    key_columns = (
        get_value_if_type(get_variant_field(record, name), "string").alias(name)
        for name in FIGURE_KEY
    )
    records_df = _read_yearly_records(spark, path).select(
        "yr", *key_columns, get_variant_field(record, "total").alias("total")
    )
    total = col("total")
    return records_df.withColumns(
        {
            "total_type": json_type(total),
            "total_text": get_value_if_type(
                coalesce(get_variant_field(total, "texto"), total), "string"
            ),
            "total_number": get_value_if_type(
                coalesce(get_variant_field(total, "valor"), total), "integer"
            ),
        }
    ).drop("total")


def report_schema_drift(spark: SparkSession, path: str) -> DataFrame:
    """Report each field's types per year in a JSON history, to show when a sender changed a type."""
    return count_field_types(_read_yearly_records(spark, path), ["yr"])


def _read_yearly_records(spark: SparkSession, path: str) -> DataFrame:
    records_df = read_records(spark, path)
    # An empty history has no partitions, so partition discovery cannot infer the `yr` column.
    return (
        records_df
        if "yr" in records_df.columns
        else records_df.withColumn("yr", lit(None).cast("int"))
    )


def _run_and_read_output(
    spark: SparkSession,
    document_name: str,
    input_dir: str,
    output_dir: str,
    **parameters: str,
) -> DataFrame:
    parameters["folder"] = Location(spark, input_dir).uri
    return run_document(
        spark, document(document_name), parameters, base_dir=output_dir
    )[-1].read(spark)
