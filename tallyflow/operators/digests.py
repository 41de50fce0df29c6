"""Digest-based change detection that limits a row-level diff to the changed parts of a dataset.

A group's digest is its row count and the sums of two 64-bit row hashes. It has a fixed size, is independent of
row order, is sensitive to duplicate rows, and is partially aggregated before any shuffle. Groups form the leaves
of a hash tree. Each group key is hashed to one of 65,536 branches, whose digest is the sum of its leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    lit,
    map_entries,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StructType

from tallyflow.functions.columns import (
    column,
    columns,
    all_not_null,
    resolve_columns,
    estimate_row_bytes,
)
from tallyflow.operators.diff import DEFAULT_LABELS, ChangeLabels, align_schemas, diff
from tallyflow.operators.key_filter import KeyFilter
from tallyflow.operators.skew import BROADCAST_BYTES, key_hash_sql, join_lookup
from tallyflow.storage import observe_metrics, spill

_BUCKET_BITS = 16
_SUM_COLUMN_TYPES = {
    "_rows": "bigint",
    "_sum_0": "decimal(38,0)",
    "_sum_1": "decimal(38,0)",
}
_DIGEST_COLUMNS = ["_branch", *_SUM_COLUMN_TYPES, "_ambiguous"]


@dataclass(frozen=True)
class ChangedGroups:
    """A digest comparison result. `rows` holds each changed group's `by` columns, `old_rows`, `new_rows` and label."""

    rows: DataFrame
    by: Sequence[str]
    name_bytes: int
    count: int

    def narrow(
        self, df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Filter `df` to the changed groups, without a shuffle if the group keys fit in `broadcast_bytes`.

        Otherwise a `KeyFilter` of the group keys is broadcast, and only rows that pass it are shuffled for the join.
        """
        groups = self.rows.select(*columns(self.by))
        if self.name_bytes <= broadcast_bytes:
            return join_lookup(
                df, broadcast(groups), self.by, "left_semi", null_safe=True
            )
        # The union widens the group key types to cover those of `df`.
        if key_filter := KeyFilter.of(
            groups.union(df.select(*columns(self.by)).limit(0)), self.by, self.count
        ):
            df = key_filter.candidates(df)
        return join_lookup(df, groups, self.by, "left_semi", null_safe=True)


@dataclass(frozen=True)
class DigestTree:
    """The digests of one dataset version. Trees are comparable if they have the same columns in the same order."""

    leaves: DataFrame
    branches: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        path: str | None = None,
        keys: Sequence[str] = (),
    ) -> DigestTree:
        """Compute a digest per `by` group, including null groups, and persist the tree at `path` or for this session.

        If diff `keys` are given, groups with different rows for the same key are flagged as ambiguous. A diff
        reports such rows even between identical datasets, so these groups always count as changed.
        """

        def persist_level(level: DataFrame, name: str) -> DataFrame:
            if path is None:
                return spill(level)
            level.write.parquet(f"{path}/{name}", "overwrite")
            return df.sparkSession.read.schema(level.schema).parquet(f"{path}/{name}")

        by = resolve_columns(df, by)
        encoded_row = _encode_for_hash(struct(*columns(df.columns)), df.schema)
        row_hashes = {
            f"_sum_{seed}": xxhash64(lit(seed), encoded_row).cast("decimal(38,0)")
            for seed in range(2)
        }
        digests = df.withColumns(
            {"_rows": lit(1), **row_hashes, "_ambiguous": lit(False)}
        )
        if keys:
            per_key = digests.groupBy(
                *columns(by), xxhash64(*columns(keys)).alias("_key")
            )
            digests = per_key.agg(
                *_sum_aggregates(col),
                (F.min("_sum_0") != F.max("_sum_0")).alias("_ambiguous"),
            )
        leaves = persist_level(
            _combine_digests(digests, by).withColumn("_branch", _hash_bucket(df, by)),
            "leaves",
        )
        return cls(
            leaves, persist_level(_combine_digests(leaves, ["_branch"]), "branches")
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DigestTree:
        return cls(
            spark.read.parquet(f"{path}/leaves"), spark.read.parquet(f"{path}/branches")
        )

    def changes_to(
        self, new_tree: DigestTree, labels: ChangeLabels = DEFAULT_LABELS
    ) -> ChangedGroups:
        """Find changed groups using only the two trees. Leaves of unchanged branches are not shuffled."""
        by = [name for name in self.leaves.columns if name not in _DIGEST_COLUMNS]
        branches = broadcast(
            _compare_digests(self.branches, new_tree.branches, ["_branch"]).select(
                "_branch"
            )
        )
        groups = _compare_digests(
            *(
                tree.leaves.join(branches, "_branch", "left_semi")
                for tree in (self, new_tree)
            ),
            by,
        )
        label = labels.classify(col("old_rows") > 0, col("new_rows") > 0, lit(True))
        key_bytes = F.sum(estimate_row_bytes(groups.select(*columns(by))))
        groups, observation = observe_metrics(
            groups.select("*", label), bytes=key_bytes, rows=F.count("*")
        )
        return ChangedGroups(
            spill(groups), by, observation.get["bytes"] or 0, observation.get["rows"]
        )


def digest_diff(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    labels: ChangeLabels = DEFAULT_LABELS,
    *,
    buckets: int = 1 << 20,
    unique_keys: bool = False,
) -> DataFrame:
    """Return the same rows as `diff` without shuffling unchanged buckets. Best for mostly identical versions.

    Keys are hashed into `buckets`, which should be several times the number of changes. Each side is read twice.
    Unless `unique_keys` is set, the key hashes are shuffled once to detect duplicate keys.
    """
    old, new, keys = align_schemas(old, new, keys)
    combined = old.unionByName(new)
    # A key containing a null never matches, so its row is always a change and needs no bucket.
    bucket = pmod(expr(key_hash_sql(combined, keys)), lit(buckets))
    bucketed_dfs = [
        df.where(all_not_null(*keys)).withColumn("_key_bucket", bucket)
        for df in (old, new)
    ]
    common_type_casts = {
        field.name: column(field.name).cast(field.dataType) for field in combined.schema
    }
    old_tree, new_tree = (
        DigestTree.of(
            df.withColumns(common_type_casts),
            ["_key_bucket"],
            keys=() if unique_keys else keys,
        )
        for df in bucketed_dfs
    )
    changed = old_tree.changes_to(new_tree)
    null_key_dfs = [df.where(~all_not_null(*keys)) for df in (old, new)]
    sides = (
        changed.narrow(df).drop("_key_bucket").union(null_key_df)
        for df, null_key_df in zip(bucketed_dfs, null_key_dfs)
    )
    if unique_keys:
        return diff(*sides, keys, labels, hot_rows=None)
    return diff(*map(spill, sides), keys, labels)


def _encode_for_hash(value: Column, data_type: DataType) -> Column:
    """Encode a value with explicit null flags and lengths, which Spark's hash would otherwise ignore."""
    if isinstance(data_type, StructType):
        parts = [
            _encode_for_hash(value[field.name], field.dataType) for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        parts = [
            size(value),
            transform(
                value, lambda item: _encode_for_hash(item, data_type.elementType)
            ),
        ]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        parts = [
            sort_array(
                transform(
                    map_entries(value),
                    lambda item: xxhash64(_encode_for_hash(item, entry_type)),
                )
            )
        ]
    else:
        parts = [value.cast("bigint") if isinstance(data_type, IntegralType) else value]
    return struct(value.isNull(), *parts)


def _hash_bucket(df: DataFrame, by: Sequence[str]) -> Column:
    encoded_keys = (
        _encode_for_hash(column(key), df.schema[key].dataType) for key in by
    )
    return shiftrightunsigned(xxhash64(*encoded_keys), 64 - _BUCKET_BITS)


def _sum_aggregates(value_fn: Callable[[str], Column]) -> list[Column]:
    return [
        F.sum(value_fn(name)).cast(data_type).alias(name)
        for name, data_type in _SUM_COLUMN_TYPES.items()
    ]


def _combine_digests(digests: DataFrame, by: Sequence[str]) -> DataFrame:
    return digests.groupBy(*columns(by)).agg(
        *_sum_aggregates(col), bool_or("_ambiguous").alias("_ambiguous")
    )


def _compare_digests(old: DataFrame, new: DataFrame, by: Sequence[str]) -> DataFrame:
    is_new = col("_new")
    combined = old.withColumn("_new", lit(False)).unionByName(
        new.withColumn("_new", lit(True))
    )
    deltas = combined.groupBy(*columns(by)).agg(
        *_sum_aggregates(lambda name: when(is_new, col(name)).otherwise(-col(name))),
        bool_or("_ambiguous").alias("_ambiguous"),
        F.sum(when(is_new, 0).otherwise(col("_rows"))).alias("old_rows"),
    )
    changed = deltas.where("_rows != 0 OR _sum_0 != 0 OR _sum_1 != 0 OR _ambiguous")
    return changed.select(
        *columns(by), "old_rows", (col("old_rows") + col("_rows")).alias("new_rows")
    )
