"""Read files, directories and glob patterns in any Spark format."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyflow.functions.columns import column
from tallyflow.sources.encoded_csv import EncodedCsvSource
from tallyflow.sources.split_csv import SplittableCsvSource

CSV_READERS = {"split": SplittableCsvSource, "detect_encoding": EncodedCsvSource}
_TEXT_FORMATS = ("csv", "json", "xml")


@dataclass(frozen=True)
class FileSource:
    """A file source configured with Spark reader options. Without a `schema`, Spark infers one."""

    path: str
    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: str | StructType | None = None

    @property
    def costly_to_rescan(self) -> bool:
        """Whether this is a text format that must be fully parsed on every scan."""
        return self.format.lower() in _TEXT_FORMATS

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.options(**self._reader_options()).load(
            self.path, self.format, self.schema
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream files as they arrive, oldest first. Requires an explicit schema."""
        return spark.readStream.options(**self._reader_options()).load(
            self.path, self.format, self.schema
        )

    def _reader_options(self) -> Mapping[str, str]:
        if self.format.lower() == "csv" and self.options.get("escape") == '"':
            # When quotes are escaped by doubling, the parser would otherwise treat NUL as an escape and drop it.
            return {"charToEscapeQuoteEscaping": '"', **self.options}
        return self.options


AnyFileSource = FileSource | SplittableCsvSource | EncodedCsvSource


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    *,
    multiline: bool = False,
    escape: str = '"',
    encoding: str = "UTF-8",
    reader: str = "spark",
) -> DataFrame:
    """Read a CSV dataset with a header. All columns are strings, and empty strings become null.

    Quotes inside a value are doubled as in RFC 4180, unless `escape` specifies another character, such as a
    backslash. A file with a mismatched header fails the read instead of having its columns mapped by position.
    Spark's built-in reader needs `multiline` if quoted values contain line breaks, and then reads each file in a
    single task. The readers in `CSV_READERS` always support multiline values.
    """
    options = {
        "header": "true",
        "enforceSchema": "false",
        "sep": sep,
        "escape": escape,
        "encoding": encoding,
    }
    if reader == "spark":
        return FileSource(
            path, "csv", {**options, "multiLine": str(multiline).lower()}
        ).read(spark)
    return CSV_READERS[reader](path, options).read(spark)


def read_date_range(
    spark: SparkSession,
    source: FileSource,
    partition_column: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Read a date-partitioned source from `start_date` to `end_date` inclusive, pruning all other partitions.

    Give the source an explicit schema: JSON omits null fields, and schema inference would require a full scan.
    """
    return source.read(spark).where(
        column(partition_column).between(lit(start_date), lit(end_date))
    )
