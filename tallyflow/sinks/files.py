"""Write DataFrames to file-based sinks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyflow.errors import OutputExistsError
from tallyflow.sinks.layout import PartitionSpec, filter_paths_by_partition
from tallyflow.sinks.packing import repartition_by_size
from tallyflow.sources.files import FileSource
from tallyflow.storage import Location, OwnFolder, observe_metrics

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
FILE_SAVE_MODES = (*SAVE_MODES, "overwrite_partitions")
_MAX_PARALLEL_MOVES = 16

# Use RFC 4180 quoting and disable the whitespace trimming that Spark's CSV writer applies by default.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileSink:
    """Writes to a folder using any Spark format and save mode.

    `overwrite` replaces all existing partitions. `overwrite_partitions` is Spark's dynamic partition overwrite:
    it replaces only the partitions present in the input. `rebalance` estimates partition sizes and adds a shuffle
    that keeps the file count per partition low and splits large partitions across tasks to bound memory use.
    Adjacent rows with equal values in the `together` columns stay in the same file for better compression.
    """

    path: str
    format: str
    save_mode: str
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = False
    together: Sequence[str] = ()

    def __post_init__(self):
        if self.save_mode not in FILE_SAVE_MODES:
            raise ValueError(
                f"unknown save mode {self.save_mode!r}; use one of {', '.join(FILE_SAVE_MODES)}"
            )
        if self.save_mode == "overwrite_partitions" and not self.partition_by:
            raise ValueError("overwrite_partitions needs partition columns")

    def write(self, df: DataFrame) -> int:
        """Write `df` and return the number of rows written."""
        if self._leaves_existing(df):
            return 0
        if self.rebalance:
            df = repartition_by_size(df, self.partition_by, self.together)
        df, observation = observe_metrics(df, rows=count("*"))
        dynamic_overwrite = self.save_mode == "overwrite_partitions"
        writer = df.write.option(
            "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
        ).options(**self.options)
        writer.save(
            self.path,
            self.format,
            "overwrite" if dynamic_overwrite else self.save_mode,
            list(self.partition_by) or None,
        )
        return observation.get["rows"]

    def source(self, schema: StructType | str | None = None) -> FileSource:
        """Return a source that reads the output back. Text formats need `schema` to restore types and all-null columns."""
        return FileSource(self.path, self.format, self.options, schema)

    def write_and_read(self, df: DataFrame) -> DataFrame:
        self.write(df)
        return self.source(df.schema).read(df.sparkSession)

    def write_once(self, df: DataFrame, receipt: Location) -> int:
        """Write idempotently: retrying with the same `receipt` after any failure never duplicates rows.

        Files are first written to a hidden staging folder next to the target, and the receipt records that
        folder. Only then are they published: a new partition with a single rename, and an existing one file by
        file, so the layout matches a plain append. A retry moves any remaining staged files.
        Overwrites skip staging because they are already idempotent.
        """
        if self.save_mode.startswith("overwrite"):
            return self.write(df)
        spark = df.sparkSession
        target = Location(spark, self.path)
        if receipt.exists():
            staged_write = receipt.read_json()
            _publish_staged_files(
                Location(spark, staged_write["folder"]), target, len(self.partition_by)
            )
            return staged_write["rows"]
        if self._leaves_existing(df):
            return 0

        staging = OwnFolder(spark, target.parent.uri, "_staging")
        try:
            row_count = replace(self, path=staging.uri, save_mode="error").write(df)
        except Exception:
            staging.discard()
            raise
        receipt.create_json({"folder": staging.uri, "rows": row_count})
        _publish_staged_files(staging, target, len(self.partition_by))
        staging.discard()
        return row_count

    def drop_partitions(
        self, spark: SparkSession, *partitions: PartitionSpec
    ) -> str | None:
        """Drop the given partitions with one move each, leaving the others untouched.

        No data is deleted: partitions are moved to a new backup folder next to the target, so they can be restored.
        Returns the URI of that folder, or None if none of the partitions exists.
        """
        target = Location(spark, self.path)
        paths_to_drop = filter_paths_by_partition(
            target.partitions(len(self.partition_by)), self.partition_by, partitions
        )
        backup = OwnFolder(spark, target.parent.uri, "_dropped")
        for partition in paths_to_drop:
            (target / partition).move_to(backup / partition)
        return backup.uri if paths_to_drop else None

    def _leaves_existing(self, df: DataFrame) -> bool:
        if (
            self.save_mode.startswith(("overwrite", "append"))
            or not Location(df.sparkSession, self.path).exists()
        ):
            return False
        if self.save_mode == "ignore":
            return True
        raise OutputExistsError(
            f"{self.path} exists and the save mode is {self.save_mode}"
        )


def _publish_staged_files(
    staging: Location, target: Location, partition_depth: int
) -> None:
    paths = []
    for partition in staging.partitions(partition_depth) if staging.exists() else ():
        if (target / partition).exists():
            paths += [
                f"{partition}/{name}" for name in (staging / partition).data_files()
            ]
        else:
            paths.append(partition)
    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        list(pool.map(lambda path: (staging / path).move_to(target / path), paths))
    target.make_folder()


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ";",
    partition_by: Sequence[str] = (),
    escape: str = '"',
    options: Mapping[str, str] | None = None,
) -> int:
    """Overwrite `path` with CSV files that have a header and preserve values exactly. `options` are passed to the writer."""
    options = {
        **LOSSLESS_CSV_OPTIONS,
        "header": "true",
        "sep": sep,
        "escape": escape,
        **(options or {}),
    }
    return FileSink(path, "csv", "overwrite", partition_by, options).write(df)
