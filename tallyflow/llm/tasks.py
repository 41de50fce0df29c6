"""Helpers for running NumPy code over a DataFrame of texts in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.functions.columns import column
from tallyflow.llm.arrays import PackedTexts, run_starts
from tallyflow.operators.key_filter import KeyFilter

SLICE_BYTES = 1 << 20
_CELLS_PER_CHUNK = 1 << 16

BatchIterator = Iterator[pa.RecordBatch]


def slice_batches(
    batches: BatchIterator, slice_bytes: int = SLICE_BYTES
) -> BatchIterator:
    """Split batches into slices with about `slice_bytes` of `text`, exceeding that size by at most one text."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        starts = run_starts((np.cumsum(lengths) - lengths) // slice_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame,
    func: Callable[[BatchIterator], Iterable[Sequence]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each partition of `df`, which must have a `text` column. `func` yields lists of output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: BatchIterator) -> BatchIterator:
        for values in func(slice_batches(batches, slice_bytes)):
            yield pa.record_batch(_cast_to_schema(values, arrow_schema), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_text_columns(
    df: DataFrame,
    text: Column,
    compute: Callable[[PackedTexts], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the `keep` columns (all by default), followed by the `schema` columns that `compute` derives from `text`."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    keep_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_schema.names
    ]
    passthrough_cols = [column(name).alias(f"_{i}") for i, name in enumerate(keep_cols)]
    output_schema = StructType([*df.select(*passthrough_cols).schema, *added_schema])
    output_names = output_schema.names
    num_keep_cols = len(keep_cols)

    def process_partition(batches: BatchIterator) -> BatchIterator:
        for batch in slice_batches(batches, slice_bytes):
            yield pa.record_batch(
                [
                    *batch.columns[:num_keep_cols],
                    *_cast_to_schema(
                        compute(PackedTexts.of(batch["text"])), arrow_schema
                    ),
                ],
                output_names,
            )

    return (
        df.select(*passthrough_cols, text.alias("text"))
        .mapInArrow(process_partition, output_schema)
        .toDF(*keep_cols, *added_schema.names)
    )


def _cast_to_schema(values: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            value.cast(field.type)
            if isinstance(value, pa.Array)
            else pa.array(value, field.type)
        )
        for value, field in zip(values, schema, strict=True)
    ]


def count_cells(
    df: DataFrame, get_cells: Callable[[PackedTexts], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Build a fixed-size histogram of the cell indices that `get_cells` returns for the `text` column.

    Each task builds a partial histogram. These are summed in chunks on the executors,
    so the driver collects only `size` counts regardless of the input size.
    """

    def compress_chunks(chunks: dict[int, np.ndarray]) -> list[list]:
        return [
            list(chunks),
            [zstandard.compress(counts.tobytes(), 1) for counts in chunks.values()],
        ]

    def decompress_counts(counts: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(counts), np.int64)

    def count_partition(batches: BatchIterator) -> Iterator[list]:
        histogram = None
        for batch in batches:
            histogram = np.zeros(size, np.int64) if histogram is None else histogram
            for cells in get_cells(PackedTexts.of(batch["text"])):
                np.add.at(histogram, cells, 1)
        if histogram is not None:
            yield compress_chunks(
                {
                    offset: histogram[offset : offset + _CELLS_PER_CHUNK]
                    for offset in range(0, size, _CELLS_PER_CHUNK)
                }
            )

    def sum_chunks(batches: BatchIterator) -> Iterator[list]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, counts in zip(
                batch["start"].to_pylist(), batch["text"].to_pylist()
            ):
                totals[offset] = totals.get(offset, 0) + decompress_counts(counts)
        yield compress_chunks(totals)

    chunk_schema = "start long, text binary"
    histogram = np.zeros(size, np.int64)
    for offset, counts in map_text_batches(
        map_text_batches(df, count_partition, chunk_schema).repartition("start"),
        sum_chunks,
        chunk_schema,
    ).collect():
        histogram[offset : offset + _CELLS_PER_CHUNK] = decompress_counts(bytes(counts))
    return histogram


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in `keys_df`, plus possible false positives, without shuffling `df`.

    Use this to prune most rows before an exact join. `keys_df` is counted to size the filter, so it should be
    materialized. If there are too many keys for the filter's size limit, all rows are returned.
    """
    key_filter = KeyFilter.of(keys_df, [key], keys_df.count())
    return key_filter.candidates(df) if key_filter else df
