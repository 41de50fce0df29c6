"""Jobs that publish yearly data to file sinks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    nullif,
    octet_length,
    regexp_count,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from tallyflow.errors import OutputExistsError
from tallyflow.jobs.population import CURRENT_YEAR, SECTION_KEY
from tallyflow.sinks.files import SAVE_MODES, FileSink
from tallyflow.sources.datasets import SCHEMAS, read_dataset
from tallyflow.sources.files import FileSource
from tallyflow.storage import NULL_PARTITION_VALUE, resolve_job_folder

# File systems limit names to 255 bytes, and the `provincia=` prefix uses 10.
_MAX_FOLDER_VALUE_BYTES = 245
# Characters that Spark percent-encodes (three bytes each) in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""
# Paths cannot contain NUL, and Spark ignores names ending in `._COPYING_` and reserves one partition value for null.
_INVALID_PARTITION_VALUE_PATTERN = rf"\x00|\._COPYING_\z|\A{NULL_PARTITION_VALUE}\z"


def file_save_modes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Write `year - 1` and then `year` to one directory per save mode, and count the stored rows per year."""
    output_dir = resolve_job_folder(spark, output_dir)
    population = read_dataset(spark, data_dir, "muni_population")
    dfs_by_year = {
        load_year: population.where(col("yr") == load_year)
        for load_year in (year - 1, year)
    }
    year_counts = [
        count_if(col("yr") == load_year).alias(f"rows_{load_year}")
        for load_year in dfs_by_year
    ]

    def write_and_count(save_mode: str) -> DataFrame:
        sink = FileSink(f"{output_dir}/{save_mode}", "parquet", save_mode)
        write_rejected = False
        for df in dfs_by_year.values():
            try:
                sink.write(df)
            except OutputExistsError:
                write_rejected = True
        stored_df = sink.source(population.schema).read(spark)
        return stored_df.agg(
            lit(save_mode).alias("save_mode"),
            *year_counts,
            lit(write_rejected).alias("refused"),
        )

    return reduce(DataFrame.unionByName, map(write_and_count, SAVE_MODES))


def publish_snapshot(df: DataFrame, path: str) -> int:
    """Overwrite the full snapshot of the detailed dataset, partitioned by year and province.

    The original province name is preserved in `true_provincia`. It is also the partition value, unless
    it is too long or invalid as a directory name, in which case its SHA-256 hash is used.
    """
    province = col("provincia")
    escaped_bytes = octet_length(province) + 2 * regexp_count(
        province, lit(_ESCAPED_CHARS_PATTERN)
    )
    needs_hash = (escaped_bytes > _MAX_FOLDER_VALUE_BYTES) | province.rlike(
        _INVALID_PARTITION_VALUE_PATTERN
    )
    output_df = df.withColumns(
        {
            "true_provincia": province,
            "provincia": when(needs_hash, sha2(province, 256)).otherwise(province),
        }
    )
    return FileSink(
        path,
        "parquet",
        "overwrite",
        ["yr", "provincia"],
        rebalance=True,
        together=SECTION_KEY,
    ).write(output_df)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the published snapshot and restore the original province names. Empty names are returned as null."""
    stored_df = FileSource(
        path, "parquet", schema=f"{SCHEMAS['age_population']}, true_provincia string"
    ).read(spark)
    restored_df = stored_df.withColumn("provincia", nullif("true_provincia", lit("")))
    return restored_df.select(*StructType.fromDDL(SCHEMAS["age_population"]).names)


def partitioned_snapshot_overwrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Publish the snapshot for `year - 1`, overwrite it with `year`, and count rows and sections per partition."""
    path = f"{resolve_job_folder(spark, output_dir)}/snapshot"
    age_population = read_dataset(spark, data_dir, "age_population")
    for load_year in (year - 1, year):
        publish_snapshot(age_population.where(col("yr") == load_year), path)
    section_counts = (
        read_snapshot(spark, path)
        .groupBy("yr", "provincia", "municipio", "seccion")
        .count()
    )
    return section_counts.groupBy("yr", "provincia").agg(
        F.sum("count").alias("row_count"), count("*").alias("sections")
    )
