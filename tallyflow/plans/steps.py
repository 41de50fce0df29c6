"""Dataflow inputs, transformations and outputs, with placeholders substituted and paths resolved."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.functions.columns import columns, resolve_columns
from tallyflow.operators.merge import get_latest_per_key
from tallyflow.operators.windows import WindowField, with_window_fields
from tallyflow.plans.parameters import Parameters
from tallyflow.sinks.files import FileSink
from tallyflow.sinks.layout import Buckets, PartitionSpec
from tallyflow.sinks.table import RETENTION, Table, WriteId
from tallyflow.sources.files import AnyFileSource
from tallyflow.storage import Location


@dataclass(frozen=True)
class TableSource:
    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return Table(spark, self.path).read()


@dataclass(frozen=True)
class Input:
    name: str
    source: AnyFileSource | TableSource


@dataclass(frozen=True)
class Field:
    """A column defined by a SQL expression. With `group_by`, the expression is an aggregate over the row's group."""

    name: str
    expression: str
    group_by: Sequence[str] = ()


@dataclass(frozen=True)
class AddFields:
    """Adds fields in order. Each can reference earlier fields and replaces any column with the same name."""

    name: str
    input: str
    fields: Sequence[Field]
    parameters: Parameters

    @property
    def expressions(self) -> list[str]:
        return [field.expression for field in self.fields]

    def apply(self, df: DataFrame) -> DataFrame:
        for field in self.fields:
            group_keys = field.group_by and resolve_columns(df, field.group_by)
            df = self.parameters.with_column(
                df, field.name, field.expression, group_keys
            )
        return df


@dataclass(frozen=True)
class Filter:
    """Keeps the rows for which a SQL predicate is true; null counts as false."""

    name: str
    input: str
    predicate: str
    parameters: Parameters

    @property
    def expressions(self) -> list[str]:
        return [self.predicate]

    def apply(self, df: DataFrame) -> DataFrame:
        return self.parameters.where(df, self.predicate)


@dataclass(frozen=True)
class Select:
    """Selects columns or SQL expressions in the given order."""

    name: str
    input: str
    expressions: Sequence[str]
    parameters: Parameters

    def apply(self, df: DataFrame) -> DataFrame:
        return self.parameters.select(df, self.expressions)


@dataclass(frozen=True)
class LatestPerKey:
    """Deduplicates ahead of a merge, keeping the latest row per key by the `order` columns. Nulls sort lowest."""

    name: str
    input: str
    keys: Sequence[str]
    order: Sequence[str]
    expressions: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, resolve_columns(df, self.keys), resolve_columns(df, self.order)
        ).select(*columns(df.columns))


@dataclass(frozen=True)
class Distinct:
    """Removes duplicate rows, comparing all columns with null-safe equality."""

    name: str
    input: str
    expressions: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        return df.distinct()


@dataclass(frozen=True)
class AddWindowFields:
    """Adds fields over a single window spec. Unlike SQL `OVER`, it splits a skewed partition across many tasks."""

    name: str
    input: str
    partition_by: Sequence[str]
    order_by: Sequence[str]
    fields: Sequence[WindowField]
    parameters: Parameters

    @property
    def expressions(self) -> list[str]:
        return [field.expression for field in self.fields if field.expression]

    def apply(self, df: DataFrame) -> DataFrame:
        temp_columns = {
            expression: f"_argument_{index}"
            for index, expression in enumerate(self.expressions)
        }
        for expression, temp_column in temp_columns.items():
            df = self.parameters.with_column(df, temp_column, expression)
        fields = [
            replace(field, expression=temp_columns.get(field.expression))
            for field in self.fields
        ]
        return with_window_fields(df, self.partition_by, self.order_by, fields).drop(
            *temp_columns.values()
        )


@dataclass(frozen=True)
class IdempotencyContext:
    """The write ID and receipt location that give an output exactly-once semantics across retries."""

    write_id: WriteId
    receipt: Location


@dataclass(frozen=True)
class FileOutput:
    name: str
    input: str
    sink: FileSink

    def write(
        self, spark: SparkSession, df: DataFrame, idempotency: IdempotencyContext | None
    ) -> int:
        return (
            self.sink.write_once(df, idempotency.receipt)
            if idempotency
            else self.sink.write(df)
        )

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        return self.sink.source(schema).read(spark)

    def drop_partitions(self, spark: SparkSession, *partitions: PartitionSpec) -> None:
        self.sink.drop_partitions(spark, *partitions)


@dataclass(frozen=True)
class TableOutput:
    name: str
    input: str
    path: str
    save_mode: str
    primary_key: Sequence[str]
    parameters: Mapping[str, str]
    partition_by: Sequence[str] = ()
    buckets: Buckets | None = None
    retain: timedelta = RETENTION
    widen: bool = False
    compact_every: int | None = None

    def open(
        self, spark: SparkSession, parameters: Mapping[str, str] | None = None
    ) -> Table:
        settings = {"buckets": self.buckets, "retain": self.retain, "widen": self.widen}
        return Table(
            spark,
            self.path,
            parameters,
            self.partition_by,
            **settings,
            compact_every=self.compact_every,
        )

    def write(
        self, spark: SparkSession, df: DataFrame, idempotency: IdempotencyContext | None
    ) -> int:
        table = self.open(spark, self.parameters)
        write_id = idempotency.write_id if idempotency else None
        if self.save_mode == "merge":
            result = table.merge(df, self.primary_key, write_id)
        else:
            result = getattr(table, self.save_mode)(df, write_id)
        return result.rows_inserted + result.rows_updated if result else 0

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table. `schema` is ignored because the table stores its own."""
        return self.open(spark).read()

    def drop_partitions(self, spark: SparkSession, *partitions: PartitionSpec) -> None:
        self.open(spark, self.parameters).drop_partitions(*partitions)


Transformation = AddFields | Filter | Select | LatestPerKey | Distinct | AddWindowFields
Output = FileOutput | TableOutput


@dataclass(frozen=True)
class Dataflow:
    """Named datasets and the outputs they feed. A reused name replaces the earlier dataset."""

    name: str
    inputs: Sequence[Input]
    transformations: Sequence[Transformation]
    outputs: Sequence[Output]
