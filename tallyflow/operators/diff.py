"""Keyed comparison of two versions of a dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
)

from tallyflow.functions.columns import (
    all_of,
    any_of,
    column,
    columns,
    all_not_null,
    quoted,
    resolve_columns,
)
from tallyflow.operators.skew import (
    HOT_KEY_ROWS,
    TASK_ROWS,
    Partitioner,
    hot_key_condition,
    key_hash_sql,
    join_lookup,
    repeat_rows,
    tiled_join,
)
from tallyflow.storage import checkpoint


@dataclass(frozen=True)
class ChangeLabels:
    """The name of the change type column and its labels."""

    column: str = "TIPO_CAMBIO"
    new: str = "NUEVO"
    deleted: str = "ELIMINADO"
    modified: str = "MODIFICADO"

    @property
    def kinds(self) -> tuple[str, str, str]:
        return self.new, self.deleted, self.modified

    def classify(self, in_old: Column, in_new: Column, differs: Column) -> Column:
        """Return the change label, or null for an unchanged row."""
        label = (
            when(~in_old, self.new)
            .when(~in_new, self.deleted)
            .when(differs, self.modified)
        )
        return label.alias(self.column)


DEFAULT_LABELS = ChangeLabels()


def diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    labels: ChangeLabels = DEFAULT_LABELS,
    hot_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Return new, deleted and modified rows with all `old_*` columns, all `new_*` columns and the change label.

    The columns of `old` are compared as is, using null-safe equality. Extra columns in `new` are
    ignored and missing ones raise an error. A key containing a null never matches. A duplicate
    key produces one row for each old-new pair that differs.

    Exact duplicates are counted instead of joined, so identical pairs add no cost. Each side is
    shuffled once. Keys are sampled eagerly to detect hot keys, which use a separate plan that
    spreads them over many tasks. Pass `hot_rows=None` to skip sampling if keys are known to be unique.
    """
    old, new, keys = align_schemas(old, new, keys)
    is_hot = (
        hot_key_condition(old.unionByName(new), keys, hot_rows) if hot_rows else None
    )
    if is_hot is None:
        return _diff_by_key(old, new, keys, labels)
    return _diff_by_key(
        old.where(~is_hot), new.where(~is_hot), keys, labels
    ).unionByName(_diff_hot_keys(old.where(is_hot), new.where(is_hot), keys, labels))


def diff_by_group(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    labels: ChangeLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Return the same rows as `diff`, optimized for datasets clustered on `by`, a subset of the key columns.

    Each group stays in one shuffle partition, which greatly improves compression. Both sides are counted first
    to size the partitions so that no task is overloaded. Large groups, detected by sampling, fall back to `diff`.
    """
    old, new, keys = align_schemas(old, new, keys)
    combined = old.unionByName(new)
    by = resolve_columns(old.select(*columns(keys)), by, "the key")
    num_partitions = combined.count() // TASK_ROWS + 1
    partitioner = Partitioner(
        num_partitions,
        pmod(expr(key_hash_sql(combined, by)), lit(num_partitions)).cast("int"),
    )
    is_hot = hot_key_condition(combined, by)
    if is_hot is None:
        return _diff_by_key(old, new, keys, labels, partitioner)
    return _diff_by_key(
        old.where(~is_hot), new.where(~is_hot), keys, labels, partitioner
    ).unionByName(diff(old.where(is_hot), new.where(is_hot), keys, labels))


def count_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    labels: ChangeLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Count the rows `diff` would return per label and `by` group, without joining the two sides.

    `by` must be a subset of the key columns. Labels with no changes are omitted.
    """
    old, new, keys = align_schemas(old, new, keys)
    combined = old.withColumn("_old", lit(True)).unionByName(
        new.withColumn("_old", lit(False))
    )
    row_counts = combined.groupBy(*columns(old.columns)).agg(
        count_if("_old").alias("_olds"), count_if(~col("_old")).alias("_news")
    )
    old_count = col("_olds")
    new_count = col("_news")
    per_key = row_counts.groupBy(*columns(keys)).agg(
        F.sum(old_count).alias("_olds"),
        F.sum(new_count).alias("_news"),
        F.sum(old_count * new_count).alias("_equal"),
    )
    is_matched = all_not_null(*keys) & (old_count > 0) & (new_count > 0)
    counts = per_key.groupBy(*columns(by)).agg(
        F.sum(when(~is_matched, new_count)).alias(labels.new),
        F.sum(when(~is_matched, old_count)).alias(labels.deleted),
        F.sum(when(is_matched, old_count * new_count - col("_equal"))).alias(
            labels.modified
        ),
    )
    return counts.unpivot(
        columns(by), columns(labels.kinds), labels.column, "change_count"
    ).where("change_count > 0")


def coalesce_key_columns(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Coalesce the `old_` and `new_` versions of each key column into a single column."""
    prefixed_keys = {f"{side}_{key}" for key in keys for side in ("old", "new")}
    return changes.select(
        *(
            coalesce(column(f"new_{key}"), column(f"old_{key}")).alias(key)
            for key in keys
        ),
        *columns(name for name in changes.columns if name not in prefixed_keys),
    )


def changed_columns(names: Sequence[str]) -> Column:
    """Return an array of the column `names` whose old and new values differ in a `diff` row."""
    return array_compact(array(*(when(_column_differs(name), name) for name in names)))


def align_schemas(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both DataFrames with the columns of `old`, and the key names resolved against `old`."""
    if not keys:
        raise ValueError("a diff needs at least one key column")
    new_columns = resolve_columns(new, old.columns, "the new dataset")
    return (
        old,
        new.select(*columns(new_columns)).toDF(*old.columns),
        resolve_columns(old, keys, "the old dataset"),
    )


def _column_differs(name: str) -> Column:
    return expr(f"NOT {quoted('old_' + name)} <=> {quoted('new_' + name)}")


def _count_distinct_rows(rows: DataFrame, side: str) -> DataFrame:
    """Return distinct rows and their occurrence counts, with column names prefixed by `side`."""
    row_counts = rows.groupBy(*columns(rows.columns)).agg(count("*"))
    return row_counts.toDF(
        *(f"{side}_{name}" for name in rows.columns), f"_{side}_copies"
    )


def _diff_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    labels: ChangeLabels,
    slots: Partitioner | None = None,
) -> DataFrame:
    # With a short hash as the first join key, the join's sort rarely has to compare full keys.
    join_keys = ["_join_hash", *keys, *(["_slot"] if slots else [])]
    key_hash = shiftrightunsigned(expr(key_hash_sql(old.unionByName(new), keys)), 40)

    def repartition_for_join(rows: DataFrame) -> DataFrame:
        if slots:
            return slots.deal(rows, "_slot").withColumn("_join_hash", key_hash)
        return rows.withColumn("_join_hash", key_hash).repartition(*columns(join_keys))

    # The duplicate count and the join reuse the same partitioning.
    old_counts = _count_distinct_rows(repartition_for_join(old), "old")
    new_counts = _count_distinct_rows(repartition_for_join(new), "new")
    joined = old_counts.join(
        new_counts,
        all_of(column(f"old_{key}") == column(f"new_{key}") for key in join_keys),
        "full",
    )
    return _changes(joined, old.columns, keys, labels, spread=False)


def _diff_hot_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str], labels: ChangeLabels
) -> DataFrame:
    def prepare_join_side(rows: DataFrame, side: str) -> DataFrame:
        key = when(
            all_not_null(*(f"{side}_{k}" for k in keys)),
            struct(*(column(f"{side}_{k}").alias(k) for k in keys)),
        )
        return checkpoint(_count_distinct_rows(rows, side).withColumn("_key", key))

    def get_unmatched(rows: DataFrame, other: DataFrame) -> DataFrame:
        # Safe to broadcast: at most MAX_HOT_KEYS keys take this path.
        return join_lookup(
            rows, broadcast(other.select("_key").distinct()), ["_key"], "left_anti"
        )

    old_counts = prepare_join_side(old, "old")
    new_counts = prepare_join_side(new, "new")
    joined = (
        tiled_join(old_counts, new_counts, ["_key"])
        .unionByName(get_unmatched(old_counts, new_counts), allowMissingColumns=True)
        .unionByName(get_unmatched(new_counts, old_counts), allowMissingColumns=True)
    )
    return _changes(joined, old.columns, keys, labels, spread=True)


def _changes(
    joined: DataFrame,
    names: Sequence[str],
    keys: Sequence[str],
    labels: ChangeLabels,
    spread: bool,
) -> DataFrame:
    old_count = col("_old_copies")
    new_count = col("_new_copies")
    differs = any_of(_column_differs(name) for name in names if name not in keys)
    changes = joined.select(
        *columns(f"{side}_{name}" for side in ("old", "new") for name in names),
        labels.classify(old_count.isNotNull(), new_count.isNotNull(), differs),
        coalesce(old_count * new_count, old_count, new_count).alias("_pairings"),
    ).where(all_not_null(labels.column))
    return repeat_rows(changes, col("_pairings"), spread=spread).drop("_pairings")
