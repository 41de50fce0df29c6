"""Population series fetched as JSON from an open-data service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyflow.sinks.files import FileSink
from tallyflow.sources.datasets import read_dataset
from tallyflow.sources.series import discover_fields, flatten_series, parse_bodies
from tallyflow.storage import checkpoint, resolve_job_folder


def json_series_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the series to long format, one row per data point. Response bodies that are not JSON objects are quarantined."""
    documents_df = parse_bodies(read_dataset(spark, data_dir, "series_docs"))
    documents_df = checkpoint(
        documents_df.withColumn("body", when(col("document").isNull(), col("body")))
    )
    rejected_df = documents_df.where("document IS NULL").drop("document")
    FileSink(
        f"{resolve_job_folder(spark, output_dir)}/set_aside", "parquet", "overwrite"
    ).write(rejected_df)
    return flatten_series(documents_df)


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types the service returns, with document counts, to help define a schema."""
    return discover_fields(parse_bodies(read_dataset(spark, data_dir, "series_docs")))
