"""Exact substring deduplication using content-defined chunking.

A window is a substring of the minimum length to remove. Each window has a chunk boundary that depends only
on its own bytes, and consecutive windows with the same boundary form a chunk. A passage is therefore chunked
the same way at any position, and identical windows always share the bytes around their boundary (the seed).

Most seeds are unique and need no further processing. A chunk found in an earlier document is removed in full.
Chunks that share a seed but differ, such as those at the ends of a passage, are compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct

from tallyflow.functions.columns import columns
from tallyflow.llm.arrays import (
    HASH_MULTIPLIER,
    PackedTexts,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    sorted_distinct,
)
from tallyflow.llm.spans import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    SpanRemoval,
    identity_columns,
    remove_spans,
    merge_spans,
)
from tallyflow.llm.tasks import BatchIterator, map_text_batches, prefilter_by_keys
from tallyflow.storage import spill_and_clean_up, spill

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64))
_GEAR_BYTES = 16
_SLICE_BYTES = 1 << 17
_STEP_BYTES = 1 << 18
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
_METRIC_COLUMNS = ["n_bytes", "n_removed", "removed_spans"]
_LOCATION_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, size int"


def chunk_bounds(texts: PackedTexts, radius: int) -> np.ndarray:
    """Return all chunk and text boundaries. Interior ones are about `radius` bytes apart, and at most twice that."""
    _, _, _, boundaries = _window_runs(texts, 2 * radius, _GEAR_BYTES + 2 * radius)
    return sorted_distinct(np.concatenate([boundaries, texts.offsets]))


def _window_runs(
    texts: PackedTexts, search_width: int, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end and boundary of each run of `length`-byte windows that share a boundary.

    The 16-bit gear hash `h = 2 h + gear[byte]` covers the last 16 bytes. A window's boundary is the first
    position with the minimum hash among the `search_width` positions after the window's first 16 bytes.
    Word starts take priority over all other positions, and character starts over UTF-8 continuation bytes.
    """
    data = np.concatenate([texts.data, np.zeros(_GEAR_BYTES + search_width, np.uint8)])
    gear = _GEAR_TABLE.astype(np.uint16)[data]
    for width in (1, 2, 4, 8):
        gear[width:] += gear[:-width] << width
    is_blank = PackedTexts(data, texts.offsets).blanks()
    rank = gear[:-1] >> 1 | (is_blank[1:] | ~is_blank[:-1]).astype(np.uint16) << 15
    rank[(data[1:] & 0xC0) == 0x80] = 0xFFFF

    rolling_min = (rank.astype(np.int64) << 32 | np.arange(1, len(data)))[
        _GEAR_BYTES - 1 :
    ]
    width = 1
    while width < search_width:
        shift = min(width, search_width - width)
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        width = width + shift
    limits = np.maximum(texts.offsets - length + 1, 0)
    edges = sorted_distinct(
        np.concatenate([run_starts(rolling_min), texts.offsets, limits])
    )
    starts, ends = edges[:-1], edges[1:] + length - 1
    row = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = ends <= texts.offsets[row + 1]
    return (
        row[in_bounds],
        starts[in_bounds],
        ends[in_bounds],
        rolling_min[starts[in_bounds]] & 0xFFFFFFFF,
    )


@cache
def _hash_powers(bits: int) -> tuple[np.ndarray, ...]:
    """Return the first 2^bits powers of the hash multiplier and of its modular inverse."""
    return tuple(
        np.cumprod(np.full(1 << bits, base))
        for base in (HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
    )


class _SpanHasher:
    """Computes polynomial hashes of byte spans in O(1) per span using prefix sums."""

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _hash_powers(max(len(data), _STEP_BYTES).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_GEAR_TABLE.take(data) * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


class _Chunks(NamedTuple):
    """Row, start, end, seed digest and digest of each chunk. The seed is the span shared by all of a chunk's windows."""

    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    seeds: np.ndarray
    digests: np.ndarray

    def where(self, mask: np.ndarray) -> _Chunks:
        return _Chunks(*(values[mask] for values in self))


def _iter_chunks(texts: PackedTexts, radius: int, length: int) -> Iterator[_Chunks]:
    """Yield chunks from bounded-size blocks, which overlap so that each window is contained in exactly one.

    A block's end may split a chunk in two. Both parts keep the seed, so no duplicate windows are missed.
    """
    search_width = max(min(2 * radius, length - _GEAR_BYTES), 1)
    for block_start in range(0, max(len(texts.data), 1), _STEP_BYTES):
        data = texts.data[block_start : block_start + _STEP_BYTES + length - 1]
        block = PackedTexts(data, np.clip(texts.offsets - block_start, 0, len(data)))
        row, starts, ends, boundaries = _window_runs(block, search_width, length)
        hasher = _SpanHasher(data)
        seeds = boundaries - _GEAR_BYTES
        seeds = hasher.of(seeds, seeds + length - search_width + 1)
        yield _Chunks(
            row,
            block_start + starts,
            block_start + ends,
            seeds,
            hasher.of(starts, ends),
        )


def _iter_windows(
    texts: PackedTexts,
    row: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    length: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row, start and digest of every window in the given chunks, in bounded-size blocks."""
    for block in np.split(
        np.arange(len(sizes)), run_starts(np.cumsum(sizes) // _STEP_BYTES)[1:]
    ):
        counts = sizes[block] - length + 1
        packed_starts = concat_ranges(counts_to_offsets(sizes[block])[:-1], counts)
        digests = _SpanHasher(
            texts.data[concat_ranges(starts[block], sizes[block])]
        ).of(packed_starts, packed_starts + length)
        yield np.repeat(row[block], counts), concat_ranges(
            starts[block], counts
        ), digests


def _is_duplicate_in_row(
    row: np.ndarray, digests: np.ndarray, keep: str | bool = "first"
) -> np.ndarray:
    return pd.Index(digests + row.view(np.uint64) * HASH_MULTIPLIER).duplicated(keep)


def _find_repeats_within_docs(
    texts: PackedTexts, radius: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans covering the windows that also occur earlier in the same text."""
    chunks = _Chunks(*map(np.concatenate, zip(*_iter_chunks(texts, radius, length))))
    is_duplicate = _is_duplicate_in_row(chunks.row, chunks.digests)
    starts = chunks.starts[is_duplicate]
    ends = chunks.ends[is_duplicate]
    chunks = chunks.where(~is_duplicate)
    chunks = chunks.where(_is_duplicate_in_row(chunks.row, chunks.seeds, keep=False))
    blocks = _iter_windows(
        texts, chunks.row, chunks.starts, chunks.ends - chunks.starts, length
    )
    row, window_starts, digests = map(np.concatenate, zip(*blocks))
    window_starts = window_starts[_is_duplicate_in_row(row, digests)]
    return np.append(starts, window_starts), np.append(ends, window_starts + length)


def _finalize_spans(
    texts: PackedTexts, starts: np.ndarray, ends: np.ndarray, radius: int, length: int
) -> tuple[np.ndarray, ...]:
    """Merge the spans with within-document repeats, then shrink them to avoid splitting characters or short words."""
    starts, ends = merge_spans(
        *map(
            np.append, (starts, ends), _find_repeats_within_docs(texts, radius, length)
        ),
        texts.offsets,
    )

    def snap_to_boundary(positions: np.ndarray, direction: int) -> np.ndarray:
        candidates = np.clip(
            positions[:, None] + direction * np.arange(max(radius, 4)),
            0,
            len(texts.data),
        )
        before, after = (
            texts._replace(data=texts.data.take(idx, mode="clip"))
            for idx in (candidates - 1, candidates)
        )
        is_text_boundary = (
            texts.offsets[np.searchsorted(texts.offsets, candidates)] == candidates
        )
        is_word_boundary = (
            is_text_boundary | before.blanks() | (after.blanks() & (direction < 0))
        )
        priority = 2 * is_word_boundary + (
            is_text_boundary | ((after.data & 0xC0) != 0x80)
        )
        return candidates[np.arange(len(candidates)), priority.argmax(axis=1)]

    starts = snap_to_boundary(starts, 1)
    ends = snap_to_boundary(ends, -1)
    return starts[starts < ends], ends[starts < ends]


def _find_owners(occurrences: DataFrame, *keys: str) -> DataFrame:
    return occurrences.groupBy(*keys).agg(
        F.min("id").alias("owner"), F.max("id").alias("last")
    )


def _find_repeats_across_docs(docs: DataFrame, radius: int, length: int) -> DataFrame:
    """Return spans covering windows that also occur in a row with a smaller id, excluding within-row chunk repeats."""

    def extract_seeds(batches: BatchIterator) -> Iterator[list]:
        for batch in batches:
            for block in _iter_chunks(PackedTexts.of(batch["text"]), radius, length):
                yield [
                    block.seeds[~_is_duplicate_in_row(block.row, block.seeds)].view(
                        np.int64
                    )
                ]

    def build_location_columns(
        batch: pa.RecordBatch,
        texts: PackedTexts,
        row: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> list:
        return [
            batch["id"].take(row),
            batch["version"].take(row),
            starts - texts.offsets[row],
            ends - starts,
        ]

    def extract_chunks(batches: BatchIterator) -> Iterator[list]:
        for batch in batches:
            texts = PackedTexts.of(batch["text"])
            for block in _iter_chunks(texts, radius, length):
                row, starts, ends, seeds, digests = block.where(
                    ~_is_duplicate_in_row(block.row, block.digests)
                )
                yield [
                    *build_location_columns(batch, texts, row, starts, ends),
                    seeds.view(np.int64),
                    digests.view(np.int64),
                ]

    def extract_windows(batches: BatchIterator) -> Iterator[list]:
        for batch in batches:
            texts, chunk_lists = PackedTexts.of(batch["text"]), batch["chunks"]
            row = np.repeat(
                np.arange(len(batch)), chunk_lists.value_lengths().to_numpy()
            )
            starts, sizes = (
                field.to_numpy().astype(np.int64)
                for field in chunk_lists.flatten().flatten()
            )
            for window_row, window_starts, digests in _iter_windows(
                texts, row, texts.offsets[row] + starts, sizes, length
            ):
                yield [
                    *build_location_columns(
                        batch, texts, window_row, window_starts, window_starts + length
                    ),
                    digests.view(np.int64),
                ]

    # Most seeds are unique, so chunking twice is cheaper than storing all of their chunks.
    seeds = map_text_batches(docs, extract_seeds, "seed long", _SLICE_BYTES)
    shared_seeds = spill(
        seeds.groupBy("seed").count().where("count > 1").select("seed")
    )
    chunks = map_text_batches(
        docs,
        extract_chunks,
        f"{_LOCATION_SCHEMA}, seed long, digest long",
        _SLICE_BYTES,
    )
    chunks = spill(prefilter_by_keys(chunks, shared_seeds, "seed"))

    chunk_owners = spill(_find_owners(chunks, "seed", "digest"))
    multi_owner_seeds = (
        chunk_owners.groupBy("seed")
        .agg((F.min("owner") < F.max("owner")).alias("contested"))
        .where("contested")
    )
    candidates = chunk_owners.join(spill(multi_owner_seeds), "seed", "left").where(
        "contested OR owner < last"
    )
    matched = chunks.drop("seed").join(
        candidates.select("digest", "owner", "contested"), "digest"
    )
    matched = spill(
        matched.where("contested OR id > owner").select(
            *DOCUMENT_KEY, "start", "size", "owner"
        )
    )

    # Only expand a chunk's first occurrence into windows, since it represents all of its duplicates.
    first_occurrences = matched.where("id = owner")
    chunks_by_doc = first_occurrences.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "size"))).alias("chunks")
    )
    owner_docs = prefilter_by_keys(docs, first_occurrences, "id").join(
        chunks_by_doc.hint("merge"), DOCUMENT_KEY
    )
    windows = spill(
        map_text_batches(
            owner_docs,
            extract_windows,
            f"{_LOCATION_SCHEMA}, digest long",
            _SLICE_BYTES,
        )
    )
    window_owners = spill(
        _find_owners(windows, "digest").where("owner < last").drop("last")
    )
    repeated_windows = (
        prefilter_by_keys(windows, window_owners, "digest")
        .join(window_owners, "digest")
        .drop("digest")
    )
    duplicates = matched.unionByName(repeated_windows).where("id > owner")
    return duplicates.select(
        *DOCUMENT_KEY, "start", (col("start") + col("size")).alias("end")
    )


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    radius: int = 24,
    min_run_bytes: int = 96,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate repeated passages, keeping the first occurrence of each.

    Removes every substring of `min_run_bytes` bytes that occurs earlier in the same document or in one with
    a smaller id. The default catches any passage of over 50 words, however short the words, but preserves common
    phrases, even several in a row. A partially matched word is kept unless at least `radius` of its bytes match,
    and characters are never split. Otherwise `radius` only controls the chunk size.

    Returns the `keep` columns (default: all) with the cleaned text, plus `n_bytes`, `n_removed` and
    `removed_spans`, measured in UTF-8 bytes of the original. Null texts become empty strings. Rows with the same
    id are not deduplicated against each other, and null ids sort last. Very long texts are scanned in full,
    block by block, using about 5 bytes of task memory per input byte, or more if a text contains many
    near-duplicate passages.
    """
    if radius < 1 or min_run_bytes < 1:
        raise ValueError("radius and min_run_bytes must be at least 1")
    keep_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in _METRIC_COLUMNS
    ]
    passthrough_cols = [name for name in keep_cols if name != text_col]
    aliases = [f"column_{i}" for i in range(len(passthrough_cols))]
    renamed = docs.select(*columns([id_col, text_col, *passthrough_cols])).toDF(
        "id", "text", *aliases
    )
    identity_cols = identity_columns(renamed, "id", "text")
    spans = spill_and_clean_up(
        lambda: _find_repeats_across_docs(
            renamed.select(*identity_cols), radius, min_run_bytes
        )
    )
    adjust_spans = partial(_finalize_spans, radius=radius, length=min_run_bytes)
    deduped = remove_spans(
        renamed,
        identity_cols,
        [SpanRemoval(spans, adjust_spans)],
        aliases,
        _SLICE_BYTES,
    )
    deduped = deduped.select(
        *aliases, col("kept").cast("string"), *_METRIC_COLUMNS
    ).toDF(*passthrough_cols, text_col, *_METRIC_COLUMNS)
    return deduped.select(
        *columns(
            [
                *keep_cols,
                *([] if text_col in keep_cols else [text_col]),
                *_METRIC_COLUMNS,
            ]
        )
    )
