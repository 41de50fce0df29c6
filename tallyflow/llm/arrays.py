"""Vectorized NumPy helpers for tokenizing, shingling and hashing the texts in an Arrow batch."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for every start and count pair."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the rows between consecutive offsets. Empty runs sum to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def list_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def hash_list_column(hash_arrays: list[np.ndarray]) -> pa.Array:
    """Convert arrays of unsigned hashes to an `array<bigint>` column."""
    return list_column(
        np.concatenate(hash_arrays).view(np.int64),
        counts_to_offsets([len(hashes) for hashes in hash_arrays]),
    )


def join_byte_strings(
    strings: pa.Array, offsets: np.ndarray, separator: bytes = b" "
) -> pa.Array:
    """Join the byte strings between consecutive offsets with `separator`."""
    return pc.binary_join(
        list_column(strings, offsets), pa.scalar(separator, strings.type)
    )


class PackedTexts(NamedTuple):
    """Byte strings in a contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PackedTexts:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def column(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def segments(self, size: int) -> Iterator[tuple[np.ndarray, PackedTexts]]:
        """Split the texts at UTF-8 character boundaries into segments of about `size` bytes.

        Yields batches of up to about `2 * size` bytes with each segment's source row index. Empty texts are skipped.
        """
        counts = -(-np.diff(self.offsets) // size)
        row_indices = np.repeat(np.arange(len(counts)), counts)
        segment_indices = concat_ranges(np.zeros_like(counts), counts)
        starts = self.offsets[row_indices] + size * segment_indices
        batch_offsets = [*run_starts(starts // size), len(row_indices)]
        for _ in range(3):
            starts -= (segment_indices > 0) & (self.data[starts] & 0xC0 == 0x80)
        bounds = np.append(starts, self.offsets[-1])
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            byte_offsets = bounds[start : end + 1]
            yield row_indices[start:end], PackedTexts(
                self.data[byte_offsets[0] : byte_offsets[-1]],
                byte_offsets - byte_offsets[0],
            )

    def lower_ascii(self) -> PackedTexts:
        is_upper = (self.data - np.uint8(65)) < 26
        return PackedTexts(
            self.data | (is_upper.view(np.uint8) * np.uint8(32)), self.offsets
        )

    def blanks(self) -> np.ndarray:
        return (self.data == 32) | ((self.data - np.uint8(9)) < 5)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end byte positions of every word, and each text's offsets into those arrays."""
        is_space = np.concatenate([[True], self.blanks(), [True]])
        is_boundary = is_space[:-1] | is_space[1:]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & ~is_space[1:])
        ends = np.flatnonzero(is_boundary & ~is_space[:-1])
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_column(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return all words as byte strings, given their start and end positions."""
        return PackedTexts(
            self.data[~self.blanks()], counts_to_offsets(ends - starts)
        ).column()

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte span in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        remaining = np.repeat(lengths[long_spans], counts) - block_offsets
        blocks = (
            uint64_view[np.repeat(starts[long_spans], counts) + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_spans] += run_sums(
            mix64(blocks + block_offsets.view(np.uint64) * HASH_MULTIPLIER),
            counts_to_offsets(counts),
            np.uint64,
        )
        return mix64(hashes + lengths.view(np.uint64) * HASH_MULTIPLIER)

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the ASCII-lowercased words, and each text's offsets into them."""
        starts, ends, offsets = self.words()
        return self.lower_ascii().span_hashes(starts, ends), offsets

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of all `width`-word shingles and each text's offsets. A shorter text forms one shingle."""
        return _hash_shingles(*self.word_hashes(), width)

    def shingle_sets(self, width: int, chunk_size: int = 1 << 20) -> list[np.ndarray]:
        """Return each text's sorted distinct shingle hashes, reading long texts about `chunk_size` bytes at a time."""
        long_rows = np.flatnonzero(np.diff(self.offsets) > chunk_size)
        bounds = np.unique([0, *long_rows, *(long_rows + 1), len(self.offsets) - 1])
        hash_sets = []
        for start, end in zip(bounds, bounds[1:]):
            byte_offsets = self.offsets[start : end + 1]
            data = self.data[byte_offsets[0] : byte_offsets[-1]]
            if start in long_rows:
                hash_sets.append(_chunked_shingle_set(data, width, chunk_size))
            else:
                hashes, offsets = PackedTexts(
                    data, byte_offsets - byte_offsets[0]
                ).shingle_hashes(width)
                hash_sets += map(sorted_distinct, np.split(hashes, offsets[1:-1]))
        return hash_sets


def _hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = concat_ranges(offsets[:-1], shingle_counts)
    words_in_text = np.repeat(word_counts, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        hashes = hashes * HASH_MULTIPLIER + word_hashes.take(
            starts + i, mode="clip"
        ) * (i < words_in_text)
    return mix64(hashes), counts_to_offsets(shingle_counts)


def _chunked_shingle_set(data: np.ndarray, width: int, chunk_size: int) -> np.ndarray:
    """Build a text's shingle set in chunks split at word boundaries, carrying over the last `width - 1` words."""
    start = 0
    word_hashes = np.zeros(0, np.uint64)
    shingles = []
    while start < len(data):
        whitespace_match = _WHITESPACE_PATTERN.search(data, start + chunk_size)
        end = whitespace_match.start() if whitespace_match else len(data)
        word_hashes = np.append(
            word_hashes,
            PackedTexts(
                data[start:end], counts_to_offsets([end - start])
            ).word_hashes()[0],
        )
        if len(word_hashes) >= width or (end == len(data) and not shingles):
            shingles.append(
                sorted_distinct(
                    _hash_shingles(
                        word_hashes, counts_to_offsets([len(word_hashes)]), width
                    )[0]
                )
            )
        start = end
        word_hashes = word_hashes[max(len(word_hashes) - width + 1, 0) :]
    shingles = np.concatenate(shingles)
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]]
