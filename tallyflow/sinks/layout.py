"""Table layout: map rows to folders by partition, then by hash bucket of the key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, lit, nvl, pmod, xxhash64
from pyspark.sql.types import (
    AtomicType,
    DataType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from tallyflow.errors import MissingColumnsError
from tallyflow.functions.columns import column
from tallyflow.sources.reports import create_local_dataframe
from tallyflow.storage import NULL_PARTITION_VALUE

BUCKET_COLUMN = "_bucket"

# Selects partitions by the values of some or all partition columns, e.g. {"yr": 2025}.
PartitionSpec = Mapping[str, Any]
# Identifies a single partition by the string values of all partition columns.
PartitionValues = tuple[str | None, ...]


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing on `keys`, starting with `count` buckets per partition.

    A partition doubles its bucket count when its buckets average more than `max_rows` rows.
    A bucket ID is `count + hash(key) % count`, so bucket 5 is the second of four and splits into buckets 9 and 13
    of eight. Doubling rewrites no data: an existing bucket is split lazily by the next merge that touches it.
    """

    keys: Sequence[str]
    count: int = 1
    max_rows: int = 1_000_000

    def __post_init__(self):
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("buckets need a list of at least one key column")
        if self.count < 1 or self.count.bit_count() != 1 or self.max_rows < 1:
            raise ValueError(
                "the number of buckets must be a power of two, and max_rows at least 1"
            )

    def count_for(self, row_count: int) -> int:
        """Return the number of buckets needed for a partition of `row_count` rows, rounded up to a power of two."""
        min_buckets = max(-(-row_count // self.max_rows), self.count)
        return 1 << (min_buckets - 1).bit_length()

    def number(self, df: DataFrame, schema: StructType, bucket_count: Column) -> Column:
        """Compute each row's bucket ID from its keys, cast to the types in `schema`. IDs are stable under type widening."""

        def normalize_key(key: str) -> Column:
            stored_type = schema[key].dataType
            value = _cast_to_stored_type(df, key, schema)
            if isinstance(stored_type, IntegralType):
                return value.cast("bigint")
            return value.cast("double") if stored_type == FloatType() else value

        return (
            bucket_count + pmod(xxhash64(*map(normalize_key, self.keys)), bucket_count)
        ).cast("int")


def _cast_to_stored_type(df: DataFrame, name: str, schema: StructType) -> Column:
    has_column = name.lower() in (input_column.lower() for input_column in df.columns)
    return (column(name) if has_column else lit(None)).try_cast(schema[name].dataType)


def _partition_values_column(
    df: DataFrame, levels: Sequence[str], schema: StructType
) -> Column:
    """Return each row's partition values for the given folder levels as an array of strings."""
    values = (
        (
            column(name)
            if name == BUCKET_COLUMN
            else _cast_to_stored_type(df, name, schema)
        )
        for name in levels
    )
    return array(*(value.cast("string") for value in values))


def is_bucketable_type(data_type: DataType) -> bool:
    """Return whether equal values of this type always have the same hash, even after schema evolution."""
    return (
        data_type == StringType()
        if isinstance(data_type, StringType)
        else isinstance(data_type, AtomicType)
    )


@dataclass(frozen=True)
class TableLayout:
    partition_by: Sequence[str] = ()
    buckets: Buckets | None = None

    @property
    def levels(self) -> list[str]:
        """The column for each folder level: the partition columns, then the bucket column if bucketed."""
        return [*self.partition_by, *([BUCKET_COLUMN] if self.buckets else [])]

    def levels_fixed_by(self, keys: Sequence[str]) -> list[str]:
        """Return the folder levels whose values are fully determined by `keys`."""
        covers_bucket_keys = self.buckets is not None and set(self.buckets.keys) <= set(
            keys
        )
        return [
            name
            for name in self.levels
            if (covers_bucket_keys if name == BUCKET_COLUMN else name in keys)
        ]

    def rows_per_partition(
        self, df: DataFrame, schema: StructType
    ) -> dict[PartitionValues, int]:
        if not self.partition_by:
            return {(): df.count()}
        counts_df = df.groupBy(
            _partition_values_column(df, self.partition_by, schema)
        ).count()
        return {tuple(values): count for values, count in counts_df.collect()}

    def bucketed(
        self,
        df: DataFrame,
        schema: StructType,
        bucket_counts: Mapping[PartitionValues, int],
    ) -> DataFrame:
        """Add `BUCKET_COLUMN` to `df`. Partitions missing from `bucket_counts` use the minimum bucket count."""
        overrides = [
            (list(values), count)
            for values, count in bucket_counts.items()
            if count > self.buckets.count
        ]
        bucket_count = lit(max(bucket_counts.get((), 1), self.buckets.count))
        if overrides and self.partition_by:
            # Safe to broadcast: at most one row per partition, and all partitions fit in the table's pointer file.
            overrides = broadcast(
                create_local_dataframe(
                    df.sparkSession,
                    overrides,
                    f"_grown array<string>, {BUCKET_COLUMN} int",
                )
            )
            df = df.join(
                overrides,
                _partition_values_column(df, self.partition_by, schema)
                == overrides["_grown"],
                "left",
            )
            df = df.drop(overrides["_grown"])
            bucket_count = nvl(BUCKET_COLUMN, bucket_count)
        return df.withColumn(
            BUCKET_COLUMN, self.buckets.number(df, schema, bucket_count)
        )

    def located(
        self,
        df: DataFrame,
        schema: StructType,
        folders: Iterable[str],
        levels: Sequence[str],
    ) -> tuple[DataFrame, Column]:
        """Return `df` and a column of its partition values on `levels`, for use with `prune_folders`.

        Bucket IDs are computed with the highest bucket count found in the corresponding `folders`.
        """
        if BUCKET_COLUMN in levels:
            # A key that does not determine its partition could be in the partition with the most buckets.
            layout = self if levels == self.levels else replace(self, partition_by=())
            max_bucket_counts = {}
            for folder in folders:
                values = layout.values_of(folder)
                bucket_id = int(folder.rpartition("=")[2])
                max_bucket_counts[values] = max(
                    max_bucket_counts.get(values, 1), 1 << (bucket_id.bit_length() - 1)
                )
            df = layout.bucketed(df, schema, max_bucket_counts)
        return df, _partition_values_column(df, levels, schema)

    def values_of(self, folder: str) -> PartitionValues:
        return tuple(map(parse_partition_values(folder).get, self.partition_by))

    def partition_of(self, folder: str) -> str:
        """Extract the relative partition path from a folder path whose first segment identifies the write."""
        return "/".join(folder.split("/")[1 : 1 + len(self.partition_by)])


def parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse a relative Hive-style partition path into a mapping of column names to string values."""
    segments = (segment.partition("=") for segment in path.split("/"))
    return {
        unquote(name): None if value == NULL_PARTITION_VALUE else unquote(value)
        for name, _, value in segments
    }


def filter_paths_by_partition(
    paths: Iterable[str],
    partition_by: Sequence[str],
    partitions: Sequence[PartitionSpec],
) -> list[str]:
    """Return the relative paths that match any of the partition specs."""
    if unknown_columns := {
        name for partition in partitions for name in partition
    } - set(partition_by):
        raise MissingColumnsError(
            f"there is no partition column {', '.join(sorted(unknown_columns))}"
        )

    def format_value(value: Any) -> str | None:
        return (
            None
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )

    normalized_specs = [
        {(name, format_value(value)) for name, value in partition.items()}
        for partition in partitions
    ]
    return [
        path
        for path in paths
        if any(
            spec <= parse_partition_values(path).items() for spec in normalized_specs
        )
    ]


def prune_folders(
    folders: Iterable[str],
    levels: Sequence[str],
    partition_values: Iterable[Sequence[str | None]],
) -> list[str]:
    """Return the folders matching any entry in `partition_values` (one value per level), including unsplit parent buckets."""
    candidates = set(map(tuple, partition_values))
    if BUCKET_COLUMN in levels:
        candidates = {
            (*partition, str(2**bits + int(bucket_id) % 2**bits))
            for *partition, bucket_id in candidates
            for bits in range(int(bucket_id).bit_length())
        }
    return [
        folder
        for folder in folders
        if tuple(map(parse_partition_values(folder).get, levels)) in candidates
    ]
