"""Ordered window aggregates over groups too large for a single task."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    call_function,
    coalesce,
    count,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyflow.functions.columns import columns
from tallyflow.operators.skew import join_lookup
from tallyflow.sources.reports import create_local_dataframe
from tallyflow.storage import checkpoint


class WindowFrame(NamedTuple):
    """An aggregate `function` of `value` between row offsets `start` and `end`. None means unbounded."""

    function: str
    value: Column
    start: int | None
    end: int | None


def _add(first: Column, second: Column) -> Column:
    return coalesce(first + second, first, second)


# Functions that combine two partial aggregates, either of which may be null.
_COMBINE_FUNCTIONS = {"sum": _add, "max": greatest, "min": least}
# The first and last non-null values, computed as the min and max of (position, value) structs.
NON_NULL_AGGREGATES = {"first_known": "min", "last_known": "max"}


def with_row_frames(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    frames: Mapping[str, WindowFrame],
) -> DataFrame:
    """Add a column per window frame, grouped by `keys` and sorted by `order_by`. With no keys, all rows form one group.

    A regular window sorts each group in one task. Here rows are range-partitioned by key and sort order, and each
    partition evaluates its own window. Boundary rows are replicated to the partitions whose frames include them.
    An unbounded frame only receives partial aggregates from other partitions, so it must use sum, min, max or one
    of `NON_NULL_AGGREGATES`, and must extend to the current row or an adjacent one. Ties are broken arbitrarily,
    but consistently across frames.
    """
    frames_by_col = {f"_value_{i}": frame for i, frame in enumerate(frames.values())}
    sort_columns = [*columns(keys), *order_by]
    # Salt with the input partition ID so that even tied rows spread across range partitions.
    values_df = df.withColumns(
        {
            "_range": spark_partition_id(),
            **{col: frame.value for col, frame in frames_by_col.items()},
        }
    )
    partitioned = values_df.repartitionByRange(
        *sort_columns, "_range"
    ).sortWithinPartitions(*sort_columns)
    # Range bounds are sampled, so checkpoint to fix them before multiple plans depend on them.
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    partitioned = checkpoint(partitioned.withColumns(position_columns))
    non_null_frames = {
        col: frame._replace(function=NON_NULL_AGGREGATES[frame.function])
        for col, frame in frames_by_col.items()
        if frame.function in NON_NULL_AGGREGATES
    }
    frames_by_col |= non_null_frames
    partitioned = partitioned.withColumns(
        {col: when(isnotnull(col), struct("_place", col)) for col in non_null_frames}
    )

    offsets = [
        offset or 0
        for frame in frames.values()
        for offset in (frame.start, frame.end, 0)
    ]
    window_input = partitioned.withColumn("_home", F.col("_range"))
    if any(offsets):
        window_input = _replicate_boundary_rows(
            window_input, -min(offsets), max(offsets)
        )
    if agg_functions := {
        col: frame.function
        for col, frame in frames_by_col.items()
        if None in (frame.start, frame.end)
    }:
        window_input = join_lookup(
            window_input,
            broadcast(_aggregate_boundary_groups(partitioned, keys, agg_functions)),
            ["_range", *keys],
            null_safe=True,
        )
    results = {
        name: _frame_aggregate(col, frame, keys)
        for name, (col, frame) in zip(frames, frames_by_col.items())
    }
    results |= {
        name: results[name][col]
        for name, col in zip(frames, frames_by_col)
        if col in non_null_frames
    }
    temp_columns = [name for name in window_input.columns if name not in df.columns]
    return window_input.withColumns(results).where("_home = _range").drop(*temp_columns)


def _replicate_boundary_rows(
    partitioned: DataFrame, preceding: int, following: int
) -> DataFrame:
    """Copy each row to every `_range` that needs it for frames spanning `preceding` and `following` rows."""
    stats = sorted(
        partitioned.groupBy("_home").agg(F.min("_place"), count("*")).collect()
    )
    starts = [0, *accumulate(size for *_, size in stats)]
    overlaps = []
    for (source_partition, first_row_id, size), start in zip(stats, starts):
        target_indices = range(
            max(bisect_right(starts, start - following) - 1, 0),
            bisect_left(starts[:-1], start + size + preceding),
        )
        offset = first_row_id - start
        overlaps += [
            (
                source_partition,
                stats[i][0],
                starts[i] - preceding + offset,
                starts[i + 1] + following + offset,
            )
            for i in target_indices
        ]
    # Safe to broadcast: only nearby partitions overlap, so this is a few rows per shuffle partition.
    overlaps = broadcast(
        create_local_dataframe(
            partitioned.sparkSession,
            overlaps,
            "_home int, _range int, _from long, _until long",
        )
    )
    return (
        partitioned.drop("_range")
        .join(overlaps, "_home")
        .where("_place >= _from AND _place < _until")
    )


def _aggregate_boundary_groups(
    partitioned: DataFrame, keys: Sequence[str], agg_functions: Mapping[str, str]
) -> DataFrame:
    """Aggregate each partition's first and last group over earlier and later partitions.

    Only these groups can cross a partition boundary.
    """
    agg_exprs = (
        call_function(function, F.col(col)).alias(col)
        for col, function in agg_functions.items()
    )
    partials = partitioned.groupBy("_range", *columns(keys)).agg(
        F.min("_place").alias("_place"), *agg_exprs
    )
    partial = struct("_place", *columns(keys), *agg_functions)
    boundary_groups = partials.groupBy("_range").agg(
        array_distinct(array(F.min(partial), F.max(partial))).alias("_ends")
    )
    window = Window.partitionBy(*columns(keys)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_partition_aggs = (
        call_function(function, F.col(col))
        .over(window.orderBy(direction("_range")))
        .alias(f"{col}_{side}")
        for col, function in agg_functions.items()
        for side, direction in (("earlier", asc), ("later", desc))
    )
    return boundary_groups.select("_range", inline("_ends")).select(
        "_range", *columns(keys), *cross_partition_aggs
    )


def _frame_aggregate(value_col: str, frame: WindowFrame, keys: Sequence[str]) -> Column:
    def aggregate_window(
        filter_sql: str, order_by: Column, start: int, end: int
    ) -> Column:
        window = (
            Window.partitionBy("_range", *columns(keys))
            .orderBy(order_by)
            .rowsBetween(start, end)
        )
        return call_function(
            frame.function, when(expr(filter_sql), F.col(value_col))
        ).over(window)

    # Exclude replicated rows that are already counted in the partial aggregates of other partitions.
    ascending = asc("_place")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    match frame.start, frame.end:
        case None, None:
            local_agg, sides = aggregate_window(
                "_home = _range", ascending, first, last
            ), ("earlier", "later")
        case None, end:
            local_agg, sides = aggregate_window(
                "_home >= _range", ascending, first, end
            ), ("earlier",)
        case start, None:
            # Spark recomputes an unbounded-following frame for every row, so evaluate it in reverse order.
            local_agg, sides = aggregate_window(
                "_home <= _range", desc("_place"), first, -start
            ), ("later",)
        case start, end:
            return aggregate_window("true", ascending, start, end)
    return reduce(
        _COMBINE_FUNCTIONS[frame.function],
        (F.col(f"{value_col}_{side}") for side in sides),
        local_agg,
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    function: str,
    value: Column,
    *,
    before: str | None = None,
    through: str | None = None,
    overall: str | None = None,
) -> DataFrame:
    """Add the running sum, max or min of `value`, grouped by `keys` and sorted by `order_by`.

    `before`, `through` and `overall` name the output columns for the preceding rows, the preceding
    and current rows, and the whole group. To get the previous row, take the `max` of a struct
    that starts with the `order_by` columns. See `with_row_frames`.
    """
    frame_ends = {before: -1, through: 0, overall: None}
    frames = {
        name: WindowFrame(function, value, None, end)
        for name, end in frame_ends.items()
        if name
    }
    return with_row_frames(df, keys, order_by, frames)


def asof_join_next(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct `output_col` with the `order_by` values of the first later candidate that has the same key.

    This forward as-of join avoids generating row pairs by unioning both sides and scanning in descending order.
    """
    combined = df.withColumn("_candidate", lit(False)).unionByName(
        candidates.select(*columns([*keys, *order_by]), lit(True).alias("_candidate")),
        allowMissingColumns=True,
    )
    descending = [*(key.desc() for key in columns(order_by)), "_candidate"]
    position = when(F.col("_candidate"), struct(*columns(order_by)))
    return (
        with_running_aggregate(
            combined, keys, descending, "min", position, before=output_col
        )
        .where("NOT _candidate")
        .drop("_candidate")
    )
