"""FracMinHash (scaled) sketches: a fingerprint holds every shingle hash below a fixed fraction of the hash range.

All sketches sample the same shingles, so they grow with the text and can be merged by union. Unlike
fixed-size sketches, they can estimate the containment of a short text in a long one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    count,
    explode,
    explode_outer,
    lit,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from tallyflow.functions.columns import column, columns
from tallyflow.llm.arrays import (
    HASH_MULTIPLIER,
    PackedTexts,
    hash_list_column,
    join_byte_strings,
    mix64,
    sorted_distinct,
)
from tallyflow.llm.tasks import slice_batches
from tallyflow.storage import spill

_PADDING = b"\xff"  # Never occurs in valid UTF-8.
_STEP = 1 << 16


def sketch(text: Column, *, scale: int = 16, shingle_bytes: int = 16) -> Column:
    """Return the sorted, distinct hashes of the text's UTF-8 byte shingles in the lowest `1 / scale` of the range.

    Text is ASCII-lowercased and its words are joined by single spaces. Both ends are padded, so even a single letter
    has `shingle_bytes` shingles. Null texts and texts with no words have empty sketches; with the defaults, so do
    one in three single letters and one in 1,700 texts of 100 bytes. Identical texts have identical sketches.
    Very long texts are processed in chunks without truncation, using about 10 bytes of memory per input byte.
    """
    if scale < 2 or shingle_bytes < 8 or shingle_bytes % 8:
        raise ValueError("scale must be at least 2 and shingle_bytes a multiple of 8")
    threshold = np.uint64(2**64 // scale)
    padding = _PADDING * (shingle_bytes - 1)

    def iter_sketches(texts: PackedTexts) -> Iterator[np.ndarray]:
        starts, ends, offsets = texts.words()
        pad = pa.scalar(padding, pa.large_binary())
        normalized = join_byte_strings(texts.word_column(starts, ends), offsets)
        padded = PackedTexts.of(pc.binary_join_element_wise(pad, pad, normalized))
        positions, hashes = map(
            np.concatenate,
            zip(*_iter_hashes_below(padded.data, shingle_bytes, threshold)),
        )
        limits = np.where(np.diff(offsets) > 0, padded.offsets[1:] - len(padding), 0)
        for start, end in zip(
            np.searchsorted(positions, padded.offsets[:-1]),
            np.searchsorted(positions, limits),
        ):
            yield sorted_distinct(hashes[start:end])

    @arrow_udf("array<bigint>")
    def scaled_sketch(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch([texts], ["text"])])
        return hash_list_column(
            [
                hashes
                for batch in batches
                for hashes in iter_sketches(PackedTexts.of(batch["text"]).lower_ascii())
            ]
        )

    return scaled_sketch(text)


def _iter_hashes_below(
    data: np.ndarray, width: int, threshold: np.uint64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte offsets and hashes of shingles that hash below the threshold, one chunk at a time."""
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    num_shingles = len(data) - width + 1
    for start in range(0, num_shingles, _STEP):
        hashes = np.full(min(_STEP, num_shingles - start), HASH_MULTIPLIER)
        for offset in range(start, start + width, 8):
            hashes = mix64(hashes + uint64_windows[offset : offset + len(hashes)])
        sampled_indices = np.flatnonzero(hashes < threshold)
        yield start + sampled_indices, hashes[sampled_indices]


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def sketch_union(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return sort_array(array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query`'s shingles that occur in `reference`; null if the `query` sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches. Identical sketches return 1, even if empty."""
    union_size = size(array_union(left, right))
    return when(union_size == 0, 1.0).otherwise(
        (size(left) + size(right) - union_size) / union_size
    )


def merge_sketches(df: DataFrame, keys: Sequence[str], sketch_col: str) -> DataFrame:
    """Merge sketches by `keys`, returning one row per group and `hash` so that groups can be arbitrarily large."""
    return df.select(
        *columns(keys), explode(column(sketch_col)).alias("hash")
    ).distinct()


def containment_in_corpus(
    df: DataFrame, corpus: DataFrame, id_col: str, sketch_col: str
) -> DataFrame:
    """Estimate the fraction of each id's shingles that occur anywhere in `corpus`; null for an empty sketch.

    Both inputs must hold sketches of the same scale in `sketch_col`. Rows are grouped by id; null ids form one group.
    """
    corpus_hashes = spill(merge_sketches(corpus, [], sketch_col)).withColumn(
        "found", lit(1)
    )
    hashes = df.select(
        column(id_col).alias("id"), explode_outer(column(sketch_col)).alias("hash")
    )
    scores = (
        hashes.join(corpus_hashes, "hash", "left")
        .groupBy("id")
        .agg(try_divide(count("found"), count("hash")))
    )
    return scores.toDF(id_col, "containment")
