"""Storage-independent logic for upserting source (incoming) rows into target (stored) rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    max_by,
    nvl,
    struct,
    when,
)

from tallyflow.functions.columns import all_of, column, columns, all_not_null
from tallyflow.operators.skew import (
    Partitioner,
    hot_key_condition,
    key_hash_sql,
    join_lookup,
)

ACTION_COLUMN = "_merge_action"

# A merge matches each target row at most once, so a key needs many rows to cause a straggler task.
HOT_KEY_ROWS = 50_000


@dataclass(frozen=True)
class MergeRule:
    """Options for matching source rows and applying them to the target.

    keys: columns that must be equal for a match.
    null_safe: whether keys use null-safe equality. By default a key containing a null never matches.
    newer_by: if given, a target row is updated or deleted only by a source row that is greater in these columns.
    delete_flag: a boolean source column. Where true, the matching target rows are deleted.
    whole_keys: whether to replace all target rows for a source key with all source rows for that key.
    """

    keys: Sequence[str]
    null_safe: bool = False
    newer_by: Sequence[str] = ()
    delete_flag: str | None = None
    whole_keys: bool = False

    def __post_init__(self):
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("a merge needs a list of at least one key column")
        if self.whole_keys and self.newer_by:
            raise ValueError("whole keys are replaced whatever their order")

    def without_deletions(self, source: DataFrame) -> DataFrame:
        if self.delete_flag is None:
            return source
        return source.where(~column(self.delete_flag).eqNullSafe(True)).drop(
            self.delete_flag
        )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key. Nulls sort lowest, and null keys form groups."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*columns(value_columns)), struct(*columns(order_by)))
    return (
        df.groupBy(*columns(keys))
        .agg(latest.alias("_latest"))
        .select(*columns(keys), "_latest.*")
    )


def count_matches(
    target: DataFrame, source: DataFrame, rule: MergeRule, *, small_batch: bool = False
) -> DataFrame:
    """Return the matched target rows, with the number of matching source rows in `_matches`."""
    key_counts = source.groupBy(*columns(rule.keys)).agg(count("*").alias("_matches"))
    key_counts = broadcast(key_counts) if small_batch else key_counts
    return join_lookup(target, key_counts, rule.keys, "inner", null_safe=rule.null_safe)


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    rule: MergeRule,
    *,
    small_batch: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
    slots: Partitioner | None = None,
) -> DataFrame:
    """Return all target and inserted rows, with `keep`, `update`, `delete` or `insert` in `ACTION_COLUMN`.

    An update overwrites the columns present in the source, even with nulls, and keeps the others. All
    unmatched source rows are inserted, including duplicates. `target` must have every source column
    except the delete flag, and no target row may have multiple matches: see `count_matches`.

    Each side is shuffled once for a full outer join. That join cannot split a hot key, so keys with
    roughly `hot_rows` rows or more, detected by eager sampling, use a broadcast join instead.
    `small_batch` broadcasts the whole source and avoids shuffling the target; the caller must check the source size.
    `slots` controls the join's partitioning so rows land where they are needed. It must depend only on the key.
    """
    if rule.whole_keys:
        return _replace_keys(target, source, rule, small_batch)
    key_columns = columns(rule.keys)
    changes = source.select(
        *key_columns, struct(*columns(source.columns)).alias("_change")
    )
    flagged_target = target.withColumn("_stored", lit(True))
    if small_batch:
        return _apply_changes(
            _broadcast_join_changes(flagged_target, changes, changes, rule), rule
        )

    all_keys = target.select(*key_columns).union(source.select(*key_columns))
    key_hash = expr(key_hash_sql(all_keys, rule.keys))
    is_hot = hot_key_condition(all_keys, rule.keys, hot_rows)
    if is_hot is None:
        return _apply_changes(
            _shuffle_join_changes(flagged_target, changes, rule, key_hash, slots), rule
        )
    non_hot_joined = _shuffle_join_changes(
        flagged_target.where(~is_hot), changes.where(~is_hot), rule, key_hash, slots
    )
    # At most MAX_HOT_KEYS keys are hot. Duplicate source keys match no target row, so an arbitrary row per key is safe.
    deduped_changes = (
        changes.where(is_hot)
        .groupBy(*key_columns)
        .agg(first("_change").alias("_change"))
    )
    hot_joined = _broadcast_join_changes(
        flagged_target.where(is_hot), changes.where(is_hot), deduped_changes, rule
    )
    return _apply_changes(non_hot_joined.unionByName(hot_joined), rule)


def _replace_keys(
    target: DataFrame, source: DataFrame, rule: MergeRule, small_batch: bool
) -> DataFrame:
    delete_keys = (
        source.select(*columns(rule.keys))
        .distinct()
        .withColumn(ACTION_COLUMN, lit("delete"))
    )
    existing = join_lookup(
        target,
        broadcast(delete_keys) if small_batch else delete_keys,
        rule.keys,
        null_safe=rule.null_safe,
    )
    inserts = rule.without_deletions(source).withColumn(ACTION_COLUMN, lit("insert"))
    return existing.withColumn(
        ACTION_COLUMN, nvl(ACTION_COLUMN, lit("keep"))
    ).unionByName(inserts, allowMissingColumns=True)


def _shuffle_join_changes(
    target: DataFrame,
    changes: DataFrame,
    rule: MergeRule,
    key_hash: Column,
    slots: Partitioner | None,
) -> DataFrame:
    key_pairs = ((column(key), col("_change")[key]) for key in rule.keys)
    same_key = all_of(
        left.eqNullSafe(right) if rule.null_safe else left == right
        for left, right in key_pairs
    )
    if slots:
        # The join output is sorted by key, which gives the best compression.
        partitioned_changes = slots.deal(changes, "_change_slot").select(
            "_change_slot", "_change"
        )
        same_partition = col("_stored_slot") == col("_change_slot")
        return (
            slots.deal(target, "_stored_slot")
            .join(partitioned_changes, same_key & same_partition, "full")
            .drop("_stored_slot", "_change_slot")
        )
    # With a hash as the first join key, the join's sort rarely has to compare full keys.
    hashed_changes = changes.select(key_hash.alias("_join_hash"), "_change")
    return target.join(
        hashed_changes, (key_hash == col("_join_hash")) & same_key, "full"
    ).drop("_join_hash")


def _broadcast_join_changes(
    target: DataFrame, changes: DataFrame, change_lookup: DataFrame, rule: MergeRule
) -> DataFrame:
    """Join without shuffling the target. `change_lookup` must be small and have a row for every key in `changes`."""

    def broadcast_join(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            df, broadcast(lookup), rule.keys, how, null_safe=rule.null_safe
        )

    matched_keys = broadcast_join(
        target.select(*columns(rule.keys)), change_lookup.drop("_change"), "left_semi"
    ).distinct()
    unmatched = broadcast_join(changes, matched_keys, "left_anti").select("_change")
    return broadcast_join(target, change_lookup, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _apply_changes(joined: DataFrame, rule: MergeRule) -> DataFrame:
    """Build merged rows from target rows joined to a `_change` struct. Either side may be missing."""
    change = col("_change")
    is_new = col("_stored").isNull()
    is_delete = (
        change[rule.delete_flag].eqNullSafe(True) if rule.delete_flag else lit(False)
    )
    action = when(is_new, "insert").when(change.isNull(), "keep")
    if rule.newer_by:
        source_version = struct(*(change[name].alias(name) for name in rule.newer_by))
        action = action.when(source_version <= struct(*columns(rule.newer_by)), "keep")
    action = action.when(is_delete, "delete").otherwise("update")

    source_columns = joined.schema["_change"].dataType.names
    is_upsert = col(ACTION_COLUMN).isin("insert", "update")
    values = (
        (
            when(is_upsert, change[name]).otherwise(column(name)).alias(name)
            if name in source_columns
            else column(name)
        )
        for name in joined.drop("_stored", "_change").columns
    )
    return (
        joined.where(~(is_new & is_delete))
        .withColumn(ACTION_COLUMN, action)
        .select(*values, ACTION_COLUMN)
    )


def preview_merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upsert outcome for each source key: `insert`, `conflict`, `unchanged` or `update`.

    The upsert succeeds if and only if there are no conflicts. Both sides must have the source columns.
    """
    values = struct(*columns(name for name in source.columns if name not in keys))
    combined = source.select(
        *columns(keys), values.alias("_values"), lit(True).alias("_incoming")
    ).unionByName(
        target.where(all_not_null(*keys)).select(
            *columns(keys), values.alias("_values"), lit(False).alias("_incoming")
        )
    )
    per_key = combined.groupBy(*columns(keys)).agg(
        count_if("_incoming").alias("incoming_rows"),
        count_if(~col("_incoming")).alias("stored_rows"),
        (F.min("_values") == F.max("_values")).alias("_all_equal"),
    )
    action = (
        when(col("stored_rows") == 0, "insert")
        .when(col("incoming_rows") > 1, "conflict")
        .when(col("_all_equal"), "unchanged")
        .otherwise("update")
    )
    return (
        per_key.where("incoming_rows > 0")
        .withColumn("action", action)
        .drop("_all_equal")
    )
