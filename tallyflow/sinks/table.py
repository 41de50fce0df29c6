"""Parquet tables with atomic append, merge and overwrite.

Each write puts its rows in a new folder under `data/`, using Spark's standard partition layout, then commits
by replacing the manifest, `current.json`, which lists the table's folders. Readers see the previous snapshot
until the commit, so a failed write leaves the table unchanged. Each write also adds a row to the audit log
in `audit/`, which is not needed to read the data.
"""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta, timezone
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count_if,
    expr,
    lit,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyflow.errors import (
    MergeConflictError,
    SchemaConflictError,
    TableNotFound,
    TableUnreadableError,
    WriteRejectedError,
)
from tallyflow.functions.columns import (
    any_of,
    column,
    columns,
    all_not_null,
    resolve_columns,
    estimate_row_bytes,
)
from tallyflow.operators.key_filter import KeyFilter
from tallyflow.operators.merge import (
    ACTION_COLUMN,
    MergeRule,
    count_matches,
    merge_rows,
)
from tallyflow.operators.skew import (
    BROADCAST_BYTES,
    TASK_ROWS,
    Partitioner,
    key_hash_sql,
    join_lookup,
)
from tallyflow.sinks.evolution import conform_to_schema, evolve_schema, has_lossy_cast
from tallyflow.sinks.layout import (
    BUCKET_COLUMN,
    Buckets,
    TableLayout,
    PartitionSpec,
    PartitionValues,
    is_bucketable_type,
    filter_paths_by_partition,
    prune_folders,
)
from tallyflow.sinks.packing import (
    TARGET_FILE_BYTES,
    CompactionResult,
    repartition_for_compaction,
    plan_compaction,
)
from tallyflow.sources.reports import create_local_dataframe
from tallyflow.storage import NULL_PARTITION_VALUE, Location, OwnFolder, observe_metrics

HISTORY_SCHEMA = """
    version bigint, written_at timestamp, operation string, save_mode string, rows_inserted bigint,
    rows_updated bigint, rows_deleted bigint, row_count bigint, parameters map<string,string>
"""

# Hidden column holding the version of the commit that inserted or last updated the row.
VERSION_COLUMN = "_written_in"
RETENTION = timedelta(hours=1)

_PARTITION_TYPES = (IntegralType, StringType, DateType, BooleanType)

# Folders written by this process, per table. Only these are ever deleted.
_own_folders: dict[str, dict[str, OwnFolder]] = {}


class WriteId(NamedTuple):
    """Idempotency key. A write is skipped if its writer has already committed this sequence number or a later one."""

    writer: str
    sequence: int = 0


@dataclass(frozen=True)
class Commit:
    """Audit log entry for one write. Versions start at 0."""

    operation: str = ""
    save_mode: str = ""
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    row_count: int = 0
    version: int = -1
    written_at: str = ""
    parameters: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table snapshot.

    `folders` are paths under `data/`, each a leaf partition or bucket of one write. `kept_until` maps replaced
    folders to their expiry as a Unix timestamp. `sizes` caches the folder row counts used to size buckets.
    """

    schema: StructType = field(default_factory=StructType)
    layout: TableLayout = TableLayout()
    folders: Sequence[str] = ()
    kept_until: Mapping[str, float] = field(default_factory=dict)
    writers: Mapping[str, int] = field(default_factory=dict)
    last: Commit = field(default_factory=Commit)
    sizes: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, payload: dict[str, Any]) -> _Manifest:
        buckets = payload.pop("buckets", None)
        layout = TableLayout(
            payload.pop("partition_by"), buckets and Buckets(**buckets)
        )
        return cls(
            StructType.fromJson(payload.pop("schema")),
            layout,
            last=Commit(**payload.pop("last")),
            **payload,
        )

    def to_json(self) -> dict[str, Any]:
        payload = asdict(replace(self, schema=self.schema.jsonValue()))
        return payload.pop("layout") | payload

    @property
    def exists(self) -> bool:
        return self.last.version >= 0

    @property
    def retained(self) -> dict[str, float]:
        return {
            name: expires_at
            for name, expires_at in self.kept_until.items()
            if expires_at > time.time()
        }

    def has_written(self, write_id: WriteId | None) -> bool:
        return (
            write_id is not None
            and self.writers.get(write_id.writer, -1) >= write_id.sequence
        )

    def without(self, folders: Collection[str]) -> _Manifest:
        return replace(self, folders=sorted(set(self.folders) - set(folders)))


class Table:
    """A single-writer table at `path`. `parameters` are recorded with each commit.

    `partition_by` and `buckets` take effect when the table is created or overwritten; other writes must
    declare the same partition columns or none. A table created by a merge is bucketed by the merge key by
    default. Column types never change, unless `widen` enables type widening for integers and floats.

    Replaced folders are kept for `retain`, so reads opened before the write stay valid for that long. After
    that, a later write or `clean_up` deletes the ones written by this process. Folders written by other
    processes are never deleted; `unused_paths` lists them.

    With `compact_every`, an append or merge first runs `compact` whenever the commit count is a multiple of it.
    This keeps the file count of a streaming sink proportional to its size rather than its age.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        parameters: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        *,
        buckets: Buckets | None = None,
        retain: timedelta = RETENTION,
        widen: bool = False,
        compact_every: int | None = None,
    ):
        if compact_every is not None and compact_every < 1:
            raise ValueError("compact_every must be at least 1")
        self._spark = spark
        self._root = Location(spark, path)
        self._data, self._audit, self._pointer = (
            self._root / name for name in ("data", "audit", "current.json")
        )
        self._parameters = dict(parameters or {})
        self._declared = TableLayout(list(partition_by), buckets)
        self._retain = retain
        self._widen = widen
        self._compact_every = compact_every

    def exists(self) -> bool:
        return self._current().exists

    def row_count(self) -> int:
        return self._current().last.row_count

    def has_written(self, write_id: WriteId) -> bool:
        return self._current().has_written(write_id)

    def read(self, *, written_in: bool = False) -> DataFrame:
        """Read the current snapshot, unaffected by later writes. Set `written_in` to include `VERSION_COLUMN`."""
        manifest = self._existing()
        df = self._scan(manifest.folders, manifest.schema)
        return df if written_in else df.drop(VERSION_COLUMN)

    def read_keys(
        self, lookup_df: DataFrame, keys: Sequence[str], *, null_safe: bool = False
    ) -> DataFrame:
        """Return the rows whose `keys` occur in `lookup_df`, using partition and bucket pruning.

        This is a semi join, so duplicate lookup keys do not duplicate rows. Keys containing nulls match only if
        `null_safe`, and keys that do not fit the table's types match nothing. `lookup_df` is evaluated up to three
        times. If its keys fit in `BROADCAST_BYTES`, no table rows are shuffled; otherwise only those that pass
        the `KeyFilter` are.
        """
        manifest = self._existing()
        schema, folders, keys = (
            manifest.schema,
            manifest.folders,
            resolve_columns(manifest.schema, keys, "the table"),
        )
        lookup_df = lookup_df.select(
            *columns(resolve_columns(lookup_df, keys, "the dataset of wanted keys"))
        )
        key_schema = evolve_schema(
            StructType([schema[key] for key in keys]), lookup_df.schema
        )
        lookup_df = conform_to_schema(
            lookup_df.where(~has_lossy_cast(lookup_df, key_schema).eqNullSafe(True)),
            key_schema,
        )

        levels = manifest.layout.levels_fixed_by(keys)
        located_df, location = manifest.layout.located(
            lookup_df, schema, folders, levels
        )
        located_df, observation = observe_metrics(
            located_df,
            places=collect_set(location),
            bytes=F.sum(estimate_row_bytes(lookup_df)),
            rows=F.count("*"),
        )
        located_df.write.save(format="noop", mode="append")
        locations, size_bytes, row_count = observation.get.values()
        existing_df = self._scan(
            prune_folders(folders, levels, locations or ()), schema
        ).drop(VERSION_COLUMN)
        if (size_bytes or 0) <= BROADCAST_BYTES:
            return join_lookup(
                existing_df,
                broadcast(lookup_df),
                keys,
                "left_semi",
                null_safe=null_safe,
            )
        if key_filter := KeyFilter.of(lookup_df, keys, row_count):
            existing_df = key_filter.candidates(existing_df)
        return join_lookup(
            existing_df, lookup_df.distinct(), keys, "left_semi", null_safe=null_safe
        )

    def history(self) -> DataFrame:
        """Return the audit log: one row per commit, with its timestamp, operation, row counts and parameters."""
        manifest = self._current()
        if not manifest.exists:
            return create_local_dataframe(self._spark, [], HISTORY_SCHEMA)
        self._record(manifest.last)
        return self._spark.read.json(self._audit.uri, HISTORY_SCHEMA)

    def append(self, rows: DataFrame, write_id: WriteId | None = None) -> Commit | None:
        """Append the rows, adding any new columns. Returns None if `write_id` was already committed."""
        return self._add(self._tidied(), rows, "append", write_id)

    def overwrite(
        self, rows: DataFrame, write_id: WriteId | None = None
    ) -> Commit | None:
        """Replace the table's data and schema. `rows` may be derived from the table itself."""
        return self._add(self._current(), rows, "overwrite", write_id)

    def overwrite_partitions(
        self, rows: DataFrame, write_id: WriteId | None = None
    ) -> Commit | None:
        """Dynamically overwrite the partitions present in `rows`. Other partitions are neither read nor written."""
        base = self._current()
        if not (base.layout if base.exists else self._declared).partition_by:
            raise WriteRejectedError(f"{self._root.uri} has no partitions to overwrite")
        return self._add(base, rows, "overwrite_partitions", write_id)

    def drop_partitions(self, *partitions: PartitionSpec) -> Commit:
        """Drop the given partitions if they exist, leaving the others untouched."""
        base = self._existing()
        dropped_folders = filter_paths_by_partition(
            base.folders, base.layout.partition_by, partitions
        )
        commit = Commit(
            "DELETE", "drop_partitions", rows_deleted=self._count(dropped_folders, base)
        )
        return self._commit(base, base.without(dropped_folders), None, commit)

    def merge(
        self,
        rows: DataFrame,
        rule: MergeRule | Sequence[str],
        write_id: WriteId | None = None,
    ) -> Commit | None:
        """Upsert the rows using a merge rule or a list of key columns. A missing table is created from the rows as is.

        Reads only the partitions and buckets of the source keys, and rewrites only the folders that contain a
        matching key. A batch of up to `BROADCAST_BYTES` is broadcast, so no table rows are shuffled. For a larger
        batch, a `KeyFilter` is broadcast instead, limiting the shuffle to little more than the matching rows.
        Raises `MergeConflictError` if multiple source rows match the same table row.
        """
        rule = rule if isinstance(rule, MergeRule) else MergeRule(rule)
        resolve_columns(rows, [*rule.keys, *rule.newer_by], "the incoming dataset")
        base = self._tidied()
        if not base.exists:
            return self._add(
                base, rule.without_deletions(rows), "merge", write_id, rule.keys
            )
        if base.has_written(write_id):
            return None
        target = self._evolved(base, rule.without_deletions(rows))
        rule = replace(
            rule,
            keys=resolve_columns(target.schema, rule.keys),
            newer_by=resolve_columns(target.schema, rule.newer_by),
        )

        with self._staged(rows, target, rule.keys) as (
            source_df,
            batch_metrics,
            candidate_folders,
        ):
            if not batch_metrics["rows"]:
                return self._commit(
                    base, target, None, Commit("MERGE", "merge"), write_id
                )
            small_batch = batch_metrics["bytes"] <= BROADCAST_BYTES
            # In a single partition, a small batch is grouped without a shuffle and adds at most one file per bucket.
            source_df = source_df.coalesce(1) if small_batch else source_df
            # The key filter needs a second scan, which is not worth it if the batch may match most of the table.
            use_key_filter = (
                not small_batch and 2 * batch_metrics["rows"] <= base.last.row_count
            )
            key_filter = (
                KeyFilter.of(source_df, rule.keys, batch_metrics["rows"])
                if use_key_filter
                else None
            )
            matched_folders, matched_count = self._folders_matching(
                candidate_folders, target, source_df, rule, small_batch, key_filter
            )
            existing_df = self._scan(matched_folders, target.schema)
            candidates_df = (
                key_filter.candidates(existing_df) if key_filter else existing_df
            )
            estimated_inserts = max(batch_metrics["rows"] - matched_count, 0)

            def estimate_growth() -> dict[PartitionValues, int]:
                source_counts = target.layout.rows_per_partition(
                    source_df, target.schema
                )
                estimates = {
                    values: count * estimated_inserts // batch_metrics["rows"]
                    for values, count in source_counts.items()
                }
                return (
                    dict.fromkeys(map(target.layout.values_of, matched_folders), 0)
                    | estimates
                )

            target, bucket_counts = self._bucket_counts(
                target, base.last.row_count + estimated_inserts, estimate_growth
            )
            target = target.without(matched_folders)
            join_row_count = batch_metrics["rows"] + (
                matched_count if key_filter else base.last.row_count
            )
            partitioner = (
                None
                if small_batch
                else _get_bucket_partitioner(
                    source_df, target, rule, bucket_counts, join_row_count
                )
            )
            merged_df = merge_rows(
                candidates_df,
                source_df,
                rule,
                small_batch=small_batch,
                slots=partitioner,
            )
            merged_df = self._placed(
                merged_df,
                target,
                bucket_counts,
                gather=not (small_batch or partitioner),
            )
            if key_filter:
                unmatched_df = key_filter.strangers(existing_df).withColumn(
                    ACTION_COLUMN, lit("keep")
                )
                merged_df = merged_df.unionByName(
                    self._placed(unmatched_df, target, bucket_counts, gather=False)
                )
            with self._new_folder() as output_folder:
                merged_df, action_counts = observe_metrics(
                    merged_df,
                    **{
                        action: expr(f"count_if({ACTION_COLUMN} = '{action}')")
                        for action in ("insert", "update", "delete")
                    },
                )
                self._store(
                    merged_df.where(f"{ACTION_COLUMN} != 'delete'").drop(ACTION_COLUMN),
                    target,
                    output_folder,
                )
        return self._commit(
            base,
            target,
            output_folder,
            Commit("MERGE", "merge", *action_counts.get.values()),
            write_id,
        )

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        partitions: Sequence[PartitionSpec] = ({},),
    ) -> list[CompactionResult]:
        """Compact small files in the given partitions (all by default) into files of about `target_bytes`.

        Rows and write IDs are unchanged, and partitions that are already compacted are not rewritten.
        Returns the file count and total bytes of each selected partition before and after compaction.
        """
        base = self._existing()
        sizes_before = sizes_after = self._file_sizes(base, partitions)
        # Tiny files are mostly Parquet footer, so the output may be small enough to compact again.
        while plan := plan_compaction(sizes_after, target_bytes):
            folders = [rewrite.folder for rewrite in plan]
            df = self._scan(folders, base.schema)
            file_metadata = df.metadataColumn("_metadata")
            row_hash = xxhash64(file_metadata.file_name, file_metadata.row_index)
            df = df.withColumns(
                {
                    "_folder": _folder(file_metadata.file_path, base.layout),
                    "_draw": row_hash,
                }
            )
            with self._new_folder() as output_folder:
                # Rows keep their folder's bucket ID, even if the table has grown since they were written.
                df = df.withColumn(
                    BUCKET_COLUMN, substring_index("_folder", "=", -1).try_cast("int")
                )
                self._store(repartition_for_compaction(df, plan), base, output_folder)
            self._commit(
                base, base.without(folders), output_folder, Commit("COMPACT", "compact")
            )
            base = self._existing()
            sizes_after = self._file_sizes(base, partitions)

        sizes_by_partition = defaultdict(lambda: ([], []))
        for index, sizes in enumerate((sizes_before, sizes_after)):
            for folder, file_sizes in sizes.items():
                sizes_by_partition[base.layout.partition_of(folder)][index].extend(
                    file_sizes
                )
        return [
            CompactionResult(name, len(old), sum(old), len(new), sum(new))
            for name, (old, new) in sorted(sizes_by_partition.items())
        ]

    def clean_up(self) -> list[str]:
        """Delete replaced folders written by this process whose retention period has expired.

        Returns the `unused_paths` that remain because another process wrote them.
        """
        manifest = self._current()
        self._remove_own_except({*manifest.folders, *manifest.retained})
        return self.unused_paths()

    def unused_paths(self) -> list[str]:
        """List expired folders and orphans of interrupted writes. They are safe to delete while no write is running."""
        manifest = self._current()
        referenced = {*manifest.folders, *manifest.retained}
        write_folders = {folder.partition("/")[0] for folder in referenced}
        unused = [name for name in self._data.names() if name not in write_folders]
        for write_folder, depth in {
            (name.partition("/")[0], name.count("/")) for name in referenced
        }:
            unused += set(self._folders_of(write_folder, depth)) - referenced
        return [f"{self._data.uri}/{name}" for name in sorted(unused)]

    def _tidied(self) -> _Manifest:
        """Auto-compact if due and return the manifest. Runs before the write, so a failed call never adds rows."""
        manifest = self._current()
        if (
            not (self._compact_every and manifest.exists)
            or (manifest.last.version + 1) % self._compact_every
        ):
            return manifest
        self.compact()
        return self._current()

    def _add(
        self,
        base: _Manifest,
        rows: DataFrame,
        save_mode: str,
        write_id: WriteId | None,
        keys: Sequence[str] = (),
    ) -> Commit | None:
        if base.has_written(write_id):
            return None
        create_or_replace = save_mode == "overwrite" or not base.exists
        target = (
            self._created(base, rows, keys)
            if create_or_replace
            else self._evolved(base, rows)
        )
        rows_deleted = base.last.row_count if create_or_replace else 0
        partition_cols = columns(
            resolve_columns(rows, target.layout.partition_by, "the incoming dataset")
        )
        source_counts = (
            target.layout.rows_per_partition(rows, target.schema)
            if target.layout.buckets
            else {}
        )
        total_rows = base.last.row_count - rows_deleted + sum(source_counts.values())
        target, bucket_counts = self._bucket_counts(
            target,
            total_rows,
            lambda: source_counts,
            save_mode == "overwrite_partitions",
        )

        self._audit.make_folder()
        with self._new_folder() as output_folder:
            bucketed_df = self._placed(
                _with_version_column(rows, base), target, bucket_counts, gather=True
            )
            rows_inserted = self._store(bucketed_df, target, output_folder)["rows"]
            if save_mode == "overwrite_partitions":
                partition_of = target.layout.partition_of
                written_partitions = set(
                    map(
                        partition_of,
                        self._folders_of(output_folder.name, len(partition_cols)),
                    )
                )
                replaced_folders = [
                    name
                    for name in target.folders
                    if partition_of(name) in written_partitions
                ]
                target, rows_deleted = target.without(replaced_folders), self._count(
                    replaced_folders, base
                )
        return self._commit(
            base,
            target,
            output_folder,
            Commit("WRITE", save_mode, rows_inserted, 0, rows_deleted),
            write_id,
        )

    def _created(
        self, base: _Manifest, rows: DataFrame, keys: Sequence[str]
    ) -> _Manifest:
        schema = evolve_schema(StructType(), _get_data_schema(rows))
        partition_by = resolve_columns(
            schema,
            self._declared.partition_by or base.layout.partition_by,
            "the incoming dataset",
        )
        if not all(
            isinstance(schema[name].dataType, _PARTITION_TYPES) for name in partition_by
        ):
            raise SchemaConflictError(
                "a table can be partitioned by integers, texts, dates and booleans only"
            )
        if buckets := self._declared.buckets:
            keys = resolve_columns(schema, buckets.keys, "the incoming dataset")
        elif buckets := base.layout.buckets:
            keys = buckets.keys
        candidate_keys = {name.lower() for name in keys} - {
            name.lower() for name in partition_by
        }
        bucket_keys = [
            f.name
            for f in schema
            if f.name.lower() in candidate_keys and is_bucketable_type(f.dataType)
        ]
        buckets = (
            replace(buckets or Buckets(bucket_keys), keys=bucket_keys)
            if bucket_keys
            else None
        )
        return replace(
            base, schema=schema, layout=TableLayout(partition_by, buckets), folders=()
        )

    def _evolved(self, base: _Manifest, rows: DataFrame) -> _Manifest:
        declared_cols, existing_cols = (
            [name.lower() for name in layout.partition_by]
            for layout in (self._declared, base.layout)
        )
        if declared_cols and declared_cols != existing_cols:
            raise SchemaConflictError(
                f"{self._root.uri} is partitioned by {existing_cols}, not by {declared_cols}"
            )
        return replace(
            base, schema=evolve_schema(base.schema, _get_data_schema(rows), self._widen)
        )

    @contextmanager
    def _staged(
        self, rows: DataFrame, target: _Manifest, keys: Sequence[str]
    ) -> Iterator[tuple[DataFrame, dict[str, Any], list[str]]]:
        """Materialize a batch in a staging folder, cast to the table's types, so it is evaluated only once.

        Yields the staged batch, its metrics and the table folders that may contain matching keys.
        """
        schema = evolve_schema(target.schema, _get_data_schema(rows))
        levels = target.layout.levels_fixed_by(keys)
        source_cols = {name.lower() for name in rows.columns}
        staging_folder = OwnFolder(self._spark, self._data.uri, "_write=batch")
        try:
            rows, staging_manifest = _with_version_column(rows, target), replace(
                target, schema=schema, layout=TableLayout()
            )
            located_df, location = target.layout.located(
                rows, schema, target.folders, levels
            )
            metrics = self._store(
                located_df,
                staging_manifest,
                staging_folder,
                bytes=F.sum(estimate_row_bytes(rows)),
                places=collect_set(location),
            )
            staged_df = self._scan(
                [staging_folder.name],
                StructType([f for f in schema if f.name.lower() in source_cols]),
            )
            yield staged_df, metrics, prune_folders(
                target.folders, levels, metrics["places"]
            )
        finally:
            staging_folder.discard()

    def _bucket_counts(
        self,
        target: _Manifest,
        total: int,
        estimate_growth: Callable[[], Mapping[PartitionValues, int]],
        overwrite: bool = False,
    ) -> tuple[_Manifest, dict[PartitionValues, int]]:
        """Compute the bucket count for each partition affected by a write.

        `estimate_growth` returns the rows added per partition, and `total` is the table's row count after the write.
        Partitions are sized independently, so a large one gets more buckets without creating small files in the
        others. Each folder is counted once, on the next write to its partition, and cached in the returned manifest.
        """
        layout = target.layout
        buckets = target.layout.buckets
        if buckets is None or buckets.count_for(total) == buckets.count:
            return target, {}
        if not layout.partition_by:
            return target, {(): buckets.count_for(total)}
        row_counts = Counter(estimate_growth())
        existing_folders = (
            []
            if overwrite
            else [
                name for name in target.folders if layout.values_of(name) in row_counts
            ]
        )
        sizes = {
            **target.sizes,
            **self._rows_per_folder(
                sorted(set(existing_folders) - target.sizes.keys()), target
            ),
        }
        for name in existing_folders:
            row_counts[layout.values_of(name)] += sizes[name]
        return replace(target, sizes=sizes), {
            values: buckets.count_for(count) for values, count in row_counts.items()
        }

    @staticmethod
    def _placed(
        rows: DataFrame,
        target: _Manifest,
        bucket_counts: Mapping[PartitionValues, int],
        gather: bool,
    ) -> DataFrame:
        """Add the bucket column. `gather` rebalances the rows, costing a shuffle to avoid one file per task per bucket."""
        layout = target.layout
        if layout.buckets is None:
            return rows
        rows = layout.bucketed(rows, target.schema, bucket_counts)
        has_multiple_buckets = max([layout.buckets.count, *bucket_counts.values()]) > 1
        # Unlike repartition, the rebalance hint lets Spark split a skewed bucket.
        return (
            rows.hint("rebalance", *columns(layout.levels))
            if gather and has_multiple_buckets
            else rows
        )

    def _store(
        self,
        rows: DataFrame,
        target: _Manifest,
        folder: Location,
        **extra_metrics: Column,
    ) -> dict[str, Any]:
        """Write the rows with the target's schema and layout. Returns the row count as `rows`, plus `extra_metrics`."""
        schema, layout = target.schema, target.layout
        string_partition_cols = (
            column(name)
            for name in layout.partition_by
            if isinstance(schema[name].dataType, StringType)
        )
        rows, observation = observe_metrics(
            rows,
            rows=F.count("*"),
            inexact=count_if(has_lossy_cast(rows, schema)),
            unnamed=count_if(
                any_of(
                    col.isin("", NULL_PARTITION_VALUE) for col in string_partition_cols
                )
            ),
            **extra_metrics,
        )
        write_schema = (
            _with_version_field(schema).add(BUCKET_COLUMN, IntegerType())
            if layout.buckets
            else _with_version_field(schema)
        )
        conform_to_schema(rows, write_schema).write.parquet(
            folder.uri, partitionBy=layout.levels or None
        )
        metrics = observation.get
        if metrics["inexact"]:
            raise SchemaConflictError(
                f"{metrics['inexact']} rows hold a value that {self._root.uri} cannot store exactly"
            )
        if metrics["unnamed"]:
            raise WriteRejectedError(
                f"an empty text in {', '.join(layout.partition_by)} would come back as null"
            )
        return metrics

    def _folders_matching(
        self,
        folders: Sequence[str],
        target: _Manifest,
        source_df: DataFrame,
        rule: MergeRule,
        small_batch: bool,
        key_filter: KeyFilter | None,
    ) -> tuple[list[str], int]:
        """Return the folders containing a source key and the matched row count, scanning only the key columns.

        For a large batch, only key hashes are shuffled. At worst, a hash collision causes an unnecessary folder
        rewrite, because merge conflicts are confirmed against the actual keys.
        """
        if not folders:
            return [], 0
        existing_df = self._scan(folders, target.schema)
        keys_df = existing_df.select(
            *columns(rule.keys),
            existing_df.metadataColumn("_metadata").file_path.alias("_path"),
        )
        keys_df = key_filter.candidates(keys_df) if key_filter else keys_df
        key_hash = expr(key_hash_sql(keys_df, rule.keys))
        if small_batch:
            matches_df = count_matches(
                keys_df, source_df, rule, small_batch=True
            ).withColumn("_key_hash", key_hash)
        else:
            join_key = when(
                all_not_null(*rule.keys) | lit(rule.null_safe), key_hash
            ).alias("_key_hash")
            matches_df = count_matches(
                keys_df.select(join_key, "_path"),
                source_df.select(join_key),
                MergeRule(["_key_hash"]),
            )
        min_duplicate_hash = F.min(when(F.col("_matches") > 1, F.col("_key_hash")))
        file_stats_df = matches_df.groupBy("_path").agg(
            min_duplicate_hash.alias("suspect"), F.count("*").alias("rows")
        )
        folder = _folder(F.col("_path"), target.layout)
        file_stats_df, observation = observe_metrics(
            file_stats_df,
            folders=collect_set(folder),
            suspect=F.min("suspect"),
            rows=F.sum("rows"),
        )
        file_stats_df.write.save(format="noop", mode="append")
        matched_folders, duplicate_hash, matched_count = observation.get.values()
        if matched_folders and duplicate_hash is not None and not rule.whole_keys:
            # Compare all keys only if the duplicate hash turns out to be a collision.
            for predicate in (key_hash == duplicate_hash, lit(True)):
                exact_matches_df = count_matches(
                    keys_df.where(predicate),
                    source_df.where(predicate),
                    rule,
                    small_batch=small_batch,
                )
                if (
                    conflict := exact_matches_df.where("_matches > 1")
                    .select(*columns(rule.keys))
                    .first()
                ):
                    raise MergeConflictError(
                        f"several incoming rows match one row of {self._root.uri}, for example on {conflict.asDict()}"
                    )
        return matched_folders, matched_count or 0

    def _count(self, folders: Sequence[str], manifest: _Manifest) -> int:
        return self._scan(folders, manifest.schema).count() if folders else 0

    def _rows_per_folder(
        self, folders: Sequence[str], manifest: _Manifest
    ) -> dict[str, int]:
        if not folders:
            return {}
        df = self._scan(folders, manifest.schema)
        per_file_df = (
            df.select(df.metadataColumn("_metadata").file_path.alias("path"))
            .groupBy("path")
            .count()
        )
        per_folder_df = per_file_df.groupBy(
            _folder(F.col("path"), manifest.layout)
        ).sum("count")
        return dict.fromkeys(folders, 0) | dict(per_folder_df.collect())

    def _file_sizes(
        self, manifest: _Manifest, partitions: Sequence[PartitionSpec]
    ) -> dict[str, list[int]]:
        selected_folders = filter_paths_by_partition(
            manifest.folders, manifest.layout.partition_by, partitions
        )
        return {
            name: list((self._data / name).data_files().values())
            for name in selected_folders
        }

    def _folders_of(self, write_folder: str, depth: int) -> list[str]:
        return [
            f"{write_folder}/{subpath}".rstrip("/")
            for subpath in (self._data / write_folder).partitions(depth)
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        schema = _with_version_field(schema)
        reader = (
            self._spark.read.schema(schema)
            .option("basePath", self._data.uri)
            .option("__globPaths__", "false")
        )
        return reader.parquet(
            *(f"{self._data.uri}/{folder}" for folder in folders)
        ).select(*columns(schema.names))

    @contextmanager
    def _new_folder(self) -> Iterator[OwnFolder]:
        # Use a partition-style name so Spark can read the folders of multiple writes in a single scan.
        folder = OwnFolder(self._spark, self._data.uri, "_write=rows")
        try:
            yield folder
        except Exception:
            folder.discard()
            raise

    def _commit(
        self,
        base: _Manifest,
        target: _Manifest,
        output_folder: OwnFolder | None,
        commit: Commit,
        write_id: WriteId | None = None,
    ) -> Commit:
        if self._current().last != base.last:
            raise WriteRejectedError(
                f"another writer changed {self._root.uri} meanwhile"
            )
        commit = replace(
            commit,
            row_count=base.last.row_count + commit.rows_inserted - commit.rows_deleted,
            version=base.last.version + 1,
            written_at=datetime.now(timezone.utc).isoformat(),
            parameters=self._parameters,
        )
        added_folders = (
            self._folders_of(output_folder.name, len(target.layout.levels))
            if output_folder
            else []
        )
        replaced_folders = set(base.folders) - set(target.folders)
        target = replace(
            target,
            folders=[*target.folders, *added_folders],
            kept_until=base.retained
            | dict.fromkeys(
                replaced_folders, time.time() + self._retain.total_seconds()
            ),
            writers=(
                {**base.writers, write_id.writer: write_id.sequence}
                if write_id
                else base.writers
            ),
            last=commit,
            sizes={
                name: target.sizes[name]
                for name in target.folders
                if name in target.sizes
            },
        )
        self._record(base.last)
        self._pointer.replace_json(target.to_json())
        self._record(commit)

        if output_folder and not added_folders:
            output_folder.discard()
        _own_folders.setdefault(self._root.uri, {}).update(
            dict.fromkeys(added_folders, output_folder)
        )
        self._remove_own_except({*target.folders, *target.kept_until})
        return commit

    def _remove_own_except(self, referenced: set[str]) -> None:
        owned_folders = _own_folders.get(self._root.uri, {})
        for name in owned_folders.keys() - referenced:
            folder = owned_folders.pop(name)
            folder.discard(
                name.partition("/")[2] if folder in owned_folders.values() else ""
            )

    def _record(self, commit: Commit) -> None:
        """Add the commit to the audit log if it is missing, which also recovers from a crash right after committing."""
        entry = self._audit / f"{commit.version:012d}.json"
        if commit.version >= 0 and not entry.exists():
            entry.create_json(asdict(commit))

    def _existing(self) -> _Manifest:
        manifest = self._current()
        if not manifest.exists:
            raise TableNotFound(f"there is no table at {self._root.uri}")
        return manifest

    def _current(self) -> _Manifest:
        if not self._pointer.exists():
            if any(name.endswith(".json") for name in self._audit.names()):
                raise TableUnreadableError(
                    f"{self._root.uri} was written to but has lost its pointer"
                )
            if not self._audit.exists() and self._root.names():
                raise TableUnreadableError(f"{self._root.uri} holds files but no table")
            return _Manifest()
        try:
            return _Manifest.from_json(self._pointer.read_json())
        except (ValueError, TypeError, KeyError, AttributeError) as error:
            raise TableUnreadableError(f"{self._pointer.uri} is damaged") from error


def _get_bucket_partitioner(
    source_df: DataFrame,
    target: _Manifest,
    rule: MergeRule,
    bucket_counts: Mapping[PartitionValues, int],
    rows: int,
) -> Partitioner | None:
    """Return a bucket-aligned partitioner for a merge of `rows` rows, avoiding a second shuffle before the write.

    Returns None unless the merge matches individual rows and the merge key alone determines their folder.
    """
    buckets = target.layout.buckets
    if (
        rule.whole_keys
        or buckets is None
        or target.layout.partition_by
        or set(buckets.keys) != set(rule.keys)
    ):
        return None
    num_partitions = max(
        [replace(buckets, max_rows=TASK_ROWS).count_for(rows), *bucket_counts.values()]
    )
    return Partitioner(
        num_partitions, buckets.number(source_df, target.schema, lit(num_partitions))
    )


def _get_data_schema(rows: DataFrame) -> StructType:
    if BUCKET_COLUMN in (name.lower() for name in rows.columns):
        raise SchemaConflictError(
            f"a table cannot have a column called {BUCKET_COLUMN}"
        )
    return StructType([f for f in rows.schema if f.name.lower() != VERSION_COLUMN])


def _with_version_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(VERSION_COLUMN, LongType())])


def _with_version_column(rows: DataFrame, base: _Manifest) -> DataFrame:
    return rows.withColumn(VERSION_COLUMN, expr(f"{base.last.version + 1}L"))


def _folder(file: Column, layout: TableLayout) -> Column:
    """Extract the parent folder path, relative to `data/`, from a file URI."""
    depth = 1 + len(layout.levels)
    encoded_path = substring_index(substring_index(file, "/", -depth - 1), "/", depth)
    return url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
