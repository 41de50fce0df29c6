"""Plan small-file compaction and repartition rows into output files."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallyflow.functions.columns import columns, estimate_row_bytes
from tallyflow.sources.reports import create_local_dataframe

TARGET_FILE_BYTES = 128 << 20
# A task sorts all its rows by partition before writing, so this approximates its memory requirement.
WRITE_TASK_BYTES = 256 << 20
_MIN_FILL_RATIO = 0.75


class CompactionResult(NamedTuple):
    """Compaction metrics for one partition, identified by its relative path."""

    partition: str
    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


class CompactionTask(NamedTuple):
    """Assigns a folder's rows to `files` output files, numbered from `first`."""

    folder: str
    first: int
    files: int


def plan_compaction(
    sizes: Mapping[str, Sequence[int]], target_bytes: int
) -> list[CompactionTask]:
    """Return the compaction tasks that reduce the file count, given the file sizes in each folder.

    Folders whose files are already near the target size are skipped, so the cost scales with the data added
    since the last compaction rather than with the table size.
    """
    folders_by_partition = defaultdict(list)
    for folder in sizes:
        folders_by_partition[folder.partition("/")[2]].append(folder)
    tasks, next_file_id = [], 0
    for folders in folders_by_partition.values():
        if sum(sum(sizes[name]) for name in folders) > target_bytes:
            folders = [
                name
                for name in folders
                if sum(sizes[name]) < _MIN_FILL_RATIO * target_bytes * len(sizes[name])
            ]
        input_file_sizes = [size for name in folders for size in sizes[name]]
        output_file_count = math.ceil(sum(input_file_sizes) / target_bytes)
        if output_file_count < len(input_file_sizes):
            tasks += [
                CompactionTask(name, next_file_id, output_file_count)
                for name in folders
            ]
            next_file_id += output_file_count
    return tasks


def repartition_for_compaction(
    rows: DataFrame, tasks: Sequence[CompactionTask]
) -> DataFrame:
    """Repartition `rows` into one Spark partition per output file.

    The input must have a `_folder` column and a `_draw` salt column, which spreads even duplicate rows across files.
    """
    # Safe to broadcast: one compaction task per folder, and all folders fit in the table's pointer file.
    plan_df = broadcast(
        create_local_dataframe(
            rows.sparkSession, tasks, "_folder string, _first int, _files int"
        )
    )
    assigned_df = rows.join(plan_df, "_folder").withColumn(
        "_file", expr("int(_first + pmod(_draw, _files))")
    )
    assigned_df = assigned_df.drop("_folder", "_draw", "_first", "_files")
    return assigned_df.repartitionById(tasks[-1].first + tasks[-1].files, "_file").drop(
        "_file"
    )


def repartition_by_size(
    rows: DataFrame, partition_by: Sequence[str], together: Sequence[str] = ()
) -> DataFrame:
    """Repartition `rows` into tasks of about `WRITE_TASK_BYTES` in memory, minimizing the tasks per output partition.

    Adaptive query execution sizes tasks by compressed bytes, so it would overload them with highly compressible rows.
    Instead, each partition gets a contiguous byte range based on its estimated size, and each row is hashed to
    an offset within that range. Adjacent rows with equal values in the `together` columns get the same offset.
    """
    partition_hash = xxhash64(lit(0), *columns(partition_by))
    sizes = rows.groupBy(partition_hash).agg(F.sum(estimate_row_bytes(rows))).collect()
    byte_ranges, total_bytes = [], 0
    for hash_value, size in sorted(sizes):
        byte_ranges.append((hash_value, total_bytes, size))
        total_bytes += size
    # Safe to broadcast: one row per output partition.
    plan_df = broadcast(
        create_local_dataframe(
            rows.sparkSession,
            byte_ranges,
            "_stretch bigint, _start bigint, _bytes bigint",
        )
    )
    hashable_columns = [
        name
        for name, data_type in rows.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    salted_df = rows.withColumn(
        "_draw", xxhash64(spark_partition_id(), *columns(together or hashable_columns))
    )
    task_count = math.ceil(total_bytes / WRITE_TASK_BYTES) or 1
    task_id = expr(
        f"int(nvl(_start + pmod(_draw, _bytes), 0) div {total_bytes // task_count + 1})"
    )
    assigned_df = salted_df.join(
        plan_df, partition_hash == col("_stretch"), "left"
    ).withColumn("_task", task_id)
    return (
        assigned_df.drop("_draw", *plan_df.columns)
        .repartitionById(task_count, "_task")
        .drop("_task")
    )
