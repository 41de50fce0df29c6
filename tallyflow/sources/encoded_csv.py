"""Read a folder of CSV files with mixed encodings, or an encoding that Spark's built-in reader does not support."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode, try_element_at, when
from pyspark.sql.types import StructType

from tallyflow.functions.columns import columns, prevent_inlining
from tallyflow.functions.encodings import decode_with_bom
from tallyflow.sources.csv_records import (
    CsvDialect,
    raise_file_error,
    get_listing_options,
)

_FILE_COLUMNS = ("path", "modificationTime", "length", "content")


@dataclass(frozen=True)
class EncodedCsvSource:
    """CSV source that accepts `CsvDialect` options, with `encoding` as the fallback for files without a byte-order mark.

    `encoding_column` names an extra column holding the source file's encoding. A file that cannot be decoded fails
    the read with its path in the error, so text is never silently corrupted. Each file is decoded whole in a single
    task, which suits many files of up to a few hundred megabytes each. Use `SplittableCsvSource` for larger files
    with a known encoding.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: str | StructType | None = None
    encoding_column: str | None = None

    costly_to_rescan = True

    def __post_init__(self):
        CsvDialect.of(self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        dialect = CsvDialect.of(self.options)
        files_df = self._files(spark)
        path = col("_path")
        records = col("_records")
        partition_cols = columns(files_df.drop("_path", "_file").columns)
        text = coalesce("_file.text", raise_file_error("cannot be decoded", path))
        last_record = try_element_at(records, lit(-1))
        unclosed_quote_check = when(
            dialect.ends_quoted(last_record),
            raise_file_error("never closes a quote", path),
        )
        records_df = (
            files_df.withColumn("_records", prevent_inlining(dialect.records(text)))
            .select(
                *partition_cols, path, col("_file.encoding").alias("_encoding"), records
            )
            .select(
                "*",
                posexplode(unclosed_quote_check.otherwise(records)).alias(
                    "_place", "_record"
                ),
            )
            .withColumn("_first", col("_place") == 0)
        )
        encoding_cols = (
            [col("_encoding").alias(self.encoding_column)]
            if self.encoding_column
            else []
        )
        return dialect.table(records_df, self.schema, [*partition_cols, *encoding_cols])

    def undecodable_files(self, spark: SparkSession) -> DataFrame:
        """Return the `path` and `encoding` of every file that would fail the read with a decoding error."""
        return (
            self._files(spark)
            .where("_file.text IS NULL")
            .select(col("_path").alias("path"), "_file.encoding")
        )

    def _files(self, spark: SparkSession) -> DataFrame:
        files_df = spark.read.options(**get_listing_options(self.options)).load(
            self.path, "binaryFile"
        )
        decoded = decode_with_bom(col("content"), CsvDialect.of(self.options).encoding)
        return (
            files_df.withColumn("_path", col("path"))
            .withColumn("_file", prevent_inlining(decoded))
            .drop(*_FILE_COLUMNS)
        )
