"""Skew-resistant joins and row expansions that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyflow.functions.columns import columns, all_not_null, quoted

# Maximum measured in-memory size of a DataFrame that may be broadcast.
BROADCAST_BYTES = 32 << 20
HOT_KEY_ROWS = 2_000
# Operations that do not generate row pairs only suffer from skew at much larger group sizes.
HOT_GROUP_ROWS = 50_000
MAX_HOT_KEYS = 10_000
# Number of rows of typical width that one task can sort or join without spilling.
TASK_ROWS = 500_000
_HOT_KEY_SAMPLE_HITS = 20
_COPIES_PER_CHUNK = 100_000
_STREAM_SALT_BUCKETS = 1_024


@dataclass(frozen=True)
class Partitioner:
    """Assigns each row to one of `count` partitions using the integer expression `number`.

    DataFrames partitioned the same way can be joined without another shuffle.
    """

    count: int
    number: Column

    def deal(self, rows: DataFrame, name: str) -> DataFrame:
        """Repartition by `number`, adding it as the column `name`, which join and grouping keys must include."""
        return rows.withColumn(name, self.number).repartitionById(self.count, name)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle. A table that was just grouped by the join key would reuse its partitioning and prevent
    that optimization. Wrapping the join key in a struct forces a separate shuffle.
    """
    if not null_safe:
        table = table.where(all_not_null(*keys))
    key_struct = struct(*columns(keys))
    condition = key_struct == col("_lookup_key")
    if all(rows.schema[key].dataType == table.schema[key].dataType for key in keys):
        # Sorting by a struct is slow, so use its hash as the leading join key.
        condition = (xxhash64(key_struct) == xxhash64("_lookup_key")) & condition
    value_cols = [name for name in table.columns if name not in keys]
    return rows.join(
        table.select(key_struct.alias("_lookup_key"), *columns(value_cols)),
        condition,
        how,
    ).drop("_lookup_key")


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key occurs in `batch`.

    A left join cannot broadcast its left side and would shuffle the whole table. Prefiltering the table
    with a semi join lets Spark broadcast the batch's keys instead, if they are small enough.
    """
    return join_lookup(
        table, batch.select(*columns(keys)).distinct(), keys, "left_semi"
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each `key` of a stream, assuming rows with the same key are identical.

    Streaming `dropDuplicates` has no partial aggregation, so all duplicates of a row would go to one task.
    Deduplicating on a salted key first leaves at most one row per key and salt for the final pass.
    """
    salted_df = stream.withColumn(
        "_salt", spark_partition_id() % _STREAM_SALT_BUCKETS
    ).dropDuplicates([key, "_salt"])
    return salted_df.drop("_salt").dropDuplicates([key])


def transform_groups(
    rows: DataFrame, keys: Sequence[str], func: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply `func`, which must process each group of `keys` independently, shuffling the rows only once.

    The second argument of `func` says whether its input is already partitioned by `keys`. If so, aggregations and
    windows that include `keys` need no further shuffle. Hot keys are detected eagerly from a sample, and their rows
    are passed separately, without repartitioning, so that `func` can distribute them across many tasks.
    """
    is_hot = hot_key_condition(rows, keys, HOT_GROUP_ROWS)
    if is_hot is None:
        return func(rows.repartition(*columns(keys)), True)
    return func(rows.where(~is_hot).repartition(*columns(keys)), True).unionByName(
        func(rows.where(is_hot), False)
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    prepartitioned: bool = False,
) -> DataFrame:
    """Add group-level aggregates to each row, treating null keys as equal.

    Equivalent to `aggregate OVER (PARTITION BY keys)`, without sending a whole group to one task.
    If the rows were `prepartitioned` by `transform_groups`, that window is used directly.
    """
    if prepartitioned:
        window = Window.partitionBy(*columns(keys))
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    aliases = {name: f"_group_field_{index}" for index, name in enumerate(aggregates)}
    agg_df = rows.groupBy(*columns(keys)).agg(
        *(expr.alias(aliases[name]) for name, expr in aggregates.items())
    )
    joined_df = join_lookup(rows, agg_df, keys, null_safe=True)
    return joined_df.withColumns(
        {name: col(alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def hot_key_condition(
    rows: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate matching keys with roughly `hot_rows` rows or more, or None if there are none.

    The predicate is based on a sample of key hashes, so use it only to choose between two exact plans, never to
    determine a result. Equal keys always evaluate the same way, even in DataFrames with narrower key types.
    """
    hash_sql = key_hash_sql(rows, keys)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_rows)
    hot_keys = (
        rows.sample(fraction, seed=0)
        .groupBy(F.expr(hash_sql).alias("fingerprint"))
        .count()
        .where(col("count") >= hot_rows * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return F.expr(
        f"{hash_sql} IN ({', '.join(f'{row.fingerprint}L' for row in hot_keys)})"
    )


def key_hash_sql(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys, cast to their types in `rows` because int and bigint hash differently."""
    cast_exprs = (
        f"CAST({quoted(key)} AS {rows.schema[key].dataType.simpleString()})"
        for key in keys
    )
    return f"xxhash64({', '.join(cast_exprs)})"


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 1_000
) -> DataFrame:
    """Inner join two DataFrames whose join keys are skewed on both sides.

    Each key's rows are split into slices of about `tile_rows` rows. Every pair of slices gets its own salted
    join key, which distributes the work for one key across the cluster. Both inputs are read twice.
    """
    tagged_keys_df = left.select(*columns(keys), lit(True).alias("_left")).unionByName(
        right.select(*columns(keys), lit(False).alias("_left"))
    )
    slice_counts_df = tagged_keys_df.groupBy(*columns(keys)).agg(
        ceil(count_if("_left") / tile_rows).alias("_left_slices"),
        ceil(count_if(~col("_left")) / tile_rows).alias("_right_slices"),
    )
    slice_counts_df = slice_counts_df.where("_left_slices > 0 AND _right_slices > 0")
    join_keys = [*keys, "_left_slice", "_right_slice"]

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            join_lookup(rows, slice_counts_df, keys, "inner")
            .withColumn(
                f"_{side}_slice",
                pmod(xxhash64(*columns(rows.columns)), col(f"_{side}_slices")),
            )
            .withColumn(
                f"_{other_side}_slice",
                explode(sequence(lit(0), col(f"_{other_side}_slices") - 1)),
            )
            .drop("_left_slices", "_right_slices")
            .repartition(get_shuffle_partitions(rows), *columns(join_keys))
        )

    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left"), join_keys)
        .drop("_left_slice", "_right_slice")
    )


def repeat_rows(rows: DataFrame, times: Column, *, spread: bool = False) -> DataFrame:
    """Repeat each row `times` times (at least once). With `spread`, a row's copies are generated across many tasks."""
    chunks_df = rows.withColumn("_times", times).withColumn(
        "_made", explode(sequence(lit(0), col("_times") - 1, lit(_COPIES_PER_CHUNK)))
    )
    if spread:
        chunks_df = chunks_df.repartition(get_shuffle_partitions(rows))
    copy_indices = sequence(
        lit(1), least(col("_times") - col("_made"), lit(_COPIES_PER_CHUNK))
    )
    return chunks_df.withColumn("_copy", explode(copy_indices)).drop(
        "_times", "_made", "_copy"
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured shuffle partition count, for stages whose cost AQE cannot infer from input size."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
