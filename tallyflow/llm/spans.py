"""Byte span removal, the final step of both substring deduplication methods."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_distinct,
    lit,
    sha2,
    shiftleft,
    substring,
    unhex,
)
from pyspark.sql.types import StructField, StructType

from tallyflow.functions.columns import column, columns
from tallyflow.llm.arrays import PackedTexts, list_column, counts_to_offsets
from tallyflow.llm.tasks import SLICE_BYTES, BatchIterator, slice_batches
from tallyflow.storage import spill

DOCUMENT_KEY = ["id", "version"]
DOCUMENT_KEY_SCHEMA = "id long, version binary"
_NULL_ID_SENTINEL = 2**63 - 1
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"


class SpanRemoval(NamedTuple):
    """The `spans` (`id`, `version`, `start`, `end`) to remove. If set, `adjust` transforms the merged spans first."""

    spans: DataFrame
    adjust: (
        Callable[[PackedTexts, np.ndarray, np.ndarray], tuple[np.ndarray, ...]] | None
    ) = None
    prefix: str = ""


def identity_columns(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    """Return the `id`, `version` and `text` columns.

    The version is a 128-bit digest that distinguishes texts with duplicate or null ids.
    It is left empty when all ids are unique.
    """
    text = coalesce(column(text_col).cast("binary"), lit(b""))
    doc_id = coalesce(column(id_col).cast("long"), lit(_NULL_ID_SENTINEL))
    has_unique_ids = docs.select(count_distinct(doc_id) == count("*")).first()[0]
    version = lit(b"") if has_unique_ids else substring(unhex(sha2(text, 256)), 1, 16)
    return [doc_id.alias("id"), version.alias("version"), text.alias("text")]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans. Spans that only touch at one of the `boundaries` are not merged."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    if boundaries is not None:
        is_run_start[1:] |= (starts[1:] == max_ends[:-1]) & np.isin(
            starts[1:], boundaries
        )
    return starts[is_run_start], max_ends[np.roll(is_run_start, -1)]


def remove_spans(
    docs: DataFrame,
    identity_cols: Sequence[Column],
    removals: Sequence[SpanRemoval],
    keep: Sequence[str] | None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply each removal independently to the documents. `identity_cols` must come from `identity_columns`.

    Returns the `keep` columns (all by default) plus, under each removal's prefix, `n_bytes`, `n_removed`,
    `removed_spans` and the remaining bytes in `kept`. The texts are shuffled once.
    """
    added_fields = [
        StructField(removal.prefix + field.name, field.dataType)
        for removal in removals
        for field in StructType.fromDDL(_RESULT_SCHEMA)
    ]
    keep_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in StructType(added_fields).names
    ]
    df = docs.select(
        *(col.alias(f"_{i}") for i, col in enumerate(columns(keep_cols))),
        *identity_cols,
    )
    output_schema = StructType([*df.schema[: len(keep_cols)], *added_fields])
    packed_span = shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    for removal in removals:
        spans_by_doc = spill(
            removal.spans.groupBy(*DOCUMENT_KEY).agg(
                collect_set(packed_span).alias(f"{removal.prefix}spans")
            )
        )
        # Force a sort-merge join: span lists compress so well that their on-disk size could trigger a broadcast.
        df = df.join(spans_by_doc.hint("merge"), DOCUMENT_KEY, "left")
    output_names = output_schema.names
    num_keep_cols = len(keep_cols)
    adjust_by_col = {f"{removal.prefix}spans": removal.adjust for removal in removals}

    def apply_removals(batches: BatchIterator) -> BatchIterator:
        for batch in slice_batches(batches, slice_bytes):
            texts = PackedTexts.of(batch["text"])
            results = [
                value
                for name, adjust in adjust_by_col.items()
                for value in _strip_spans(texts, batch[name], adjust)
            ]
            yield pa.record_batch(
                [*batch.columns[:num_keep_cols], *results], output_names
            )

    return (
        df.drop(*DOCUMENT_KEY)
        .mapInArrow(apply_removals, output_schema)
        .toDF(*keep_cols, *output_names[num_keep_cols:])
    )


def _strip_spans(
    texts: PackedTexts, spans: pa.ListArray, adjust: Callable | None
) -> list:
    span_counts = spans.value_lengths().fill_null(0).to_numpy()
    text_starts = np.repeat(texts.offsets[:-1], span_counts)
    packed_spans = spans.flatten().to_numpy()
    starts, ends = merge_spans(
        text_starts + (packed_spans >> 32),
        text_starts + (packed_spans & 0xFFFFFFFF),
        texts.offsets,
    )
    if adjust is not None:
        starts, ends = adjust(texts, starts, ends)

    span_offsets = np.searchsorted(starts, texts.offsets)
    cumulative_removed = counts_to_offsets(ends - starts)[span_offsets]
    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], 1).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    text_starts = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
    removed_spans = list_column(
        pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        ),
        span_offsets,
    )
    remaining_texts = (
        PackedTexts(texts.data[keep_mask], texts.offsets - cumulative_removed)
        .column()
        .cast(pa.binary())
    )
    return [
        np.diff(texts.offsets),
        np.diff(cumulative_removed),
        removed_spans,
        remaining_texts,
    ]
