"""Suffix array (SA-IS; Nong, Zhang and Chan) and permuted longest common prefix (PLCP) construction for one shard."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallyflow.llm.arrays import (
    PackedTexts,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)

_UNFILLED = -1
_SHORT_STRETCH = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start positions in lexicographic order. The text must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    # A suffix is S-type if it sorts before the next one. A run of equal symbols takes the type of its last position.
    runs = run_starts(text)
    is_s_type = np.repeat(
        np.append(text[runs[:-1]] < text[runs[1:]], True),
        np.diff(runs, append=len(text)),
    )
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_ranks = _rank_lms_substrings(text, is_s_type, lms_positions)
    order = (
        suffix_array(lms_ranks)
        if lms_ranks.max() + 1 < len(lms_ranks)
        else np.argsort(lms_ranks)
    )
    return _induced_sort(text, is_s_type, lms_positions[order])


def permuted_common_prefixes(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their longest common prefix (LCP) length, in text order.

    Only irreducible LCP values are computed by comparison (Kärkkäinen, Manzini and Puglisi). When both
    suffixes are preceded by the same symbol, the LCP is that of the previous position minus one.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    irreducible = np.flatnonzero(
        (np.roll(text, 1) != text[predecessors - 1]) | (text == 0)
    )
    lcp = np.zeros(len(irreducible), np.int64)
    padded = np.concatenate([text, np.zeros(2 * len(text) + 8, text.dtype)])
    pending_pairs = np.arange(len(irreducible) - 1)
    width = 8
    while len(pending_pairs):
        positions = irreducible[pending_pairs]
        matched_lengths = lcp[pending_pairs]
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[positions + matched_lengths]
            != windows[predecessors[positions] + matched_lengths]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lcp[pending_pairs] += np.where(has_mismatch, first_mismatch, width)
        pending_pairs = pending_pairs[~has_mismatch]
        width = 2 * width
    return predecessors, np.repeat(
        lcp + irreducible, np.diff(irreducible, append=len(text))
    ) - np.arange(len(text))


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the sorted leftmost S-type (LMS) suffixes in their buckets and induce the order of all other suffixes."""
    size = len(text)
    bucket_sizes = np.bincount(text)
    lms_symbols = text[sorted_lms]
    bucket_offsets = counts_to_offsets(bucket_sizes)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    is_s_slot = np.repeat(
        np.tile([False, True], len(bucket_sizes)),
        np.stack([bucket_sizes - s_type_counts, s_type_counts], 1).ravel(),
    )
    # Target bucket of each suffix's preceding position in the L and S scans, or -1. The extra entry is for empty slots.
    l_buckets, s_buckets = np.full((2, size + 1), -1, np.int32)
    l_buckets[1:-1] = np.where(is_s_type[:-1], -1, text[:-1].astype(np.int32))
    s_buckets[1:-1] = np.where(
        is_s_type[:-1], len(bucket_sizes) - 1 - text[:-1].astype(np.int32), -1
    )

    slots = np.where(is_s_slot, size, _UNFILLED).astype(np.int32)
    lms_ends = counts_to_offsets(np.bincount(lms_symbols))[1:]
    slots[
        bucket_offsets[1:][lms_symbols]
        - lms_ends[lms_symbols]
        + np.arange(len(sorted_lms))
    ] = sorted_lms
    _scan(slots, l_buckets, bucket_offsets[:-1].copy())
    slots[1:][is_s_slot[1:]] = _UNFILLED
    slots = slots[::-1].copy()
    _scan(slots, s_buckets, size - bucket_offsets[:0:-1])
    return slots[::-1]


def _scan(slots: np.ndarray, target_buckets: np.ndarray, heads: np.ndarray) -> None:
    """Scan the slots in order and, for each suffix, append the one starting a position earlier to its bucket.

    A block of filled slots is final and only induces later slots, so it can be vectorized.
    A plain loop is faster for short blocks, which occur with long runs and large alphabets.
    """
    slot_view = memoryview(slots)
    bucket_view = memoryview(target_buckets)
    head_view = memoryview(heads)
    offset, width = 0, 4 * _SHORT_STRETCH
    while offset < len(slots):
        block = slots[offset : offset + width]
        min_index = int(block.argmin())
        block_size = min_index if block[min_index] == _UNFILLED else len(block)
        if block_size < _SHORT_STRETCH:
            block_size = _SHORT_STRETCH
            for suffix in slot_view[offset : offset + block_size]:
                bucket = bucket_view[suffix]
                if bucket >= 0:
                    head = head_view[bucket]
                    slot_view[head] = suffix - 1
                    head_view[bucket] = head + 1
        else:
            buckets = target_buckets[block[:block_size]]
            inducing_indices = np.flatnonzero(buckets >= 0)
            by_bucket = np.sort(
                buckets[inducing_indices].astype(np.int64) << 32 | inducing_indices
            )
            group_starts = run_starts(by_bucket >> 32)
            bucket_ids = by_bucket[group_starts] >> 32
            counts = np.append(group_starts[1:], len(by_bucket)) - group_starts
            slots[concat_ranges(heads[bucket_ids], counts)] = (
                block[by_bucket & 0xFFFFFFFF] - 1
            )
            heads[bucket_ids] += counts
        offset = offset + block_size
        width = 4 * block_size


def _rank_lms_substrings(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, ordered by symbols and suffix types.

    Most are duplicates, so sorting the distinct ones as byte strings is cheaper than an induced sort of all of them.
    """
    lengths = np.diff(lms_positions, append=lms_positions[-1]) + 1
    typed_symbols = (text.astype(np.uint32) << 1 | is_s_type).astype(">u4")[
        concat_ranges(lms_positions, lengths)
    ]
    substrings = (
        PackedTexts(typed_symbols.view(np.uint8), 4 * counts_to_offsets(lengths))
        .column()
        .dictionary_encode()
    )
    return (
        pc.rank(substrings.dictionary)
        .take(substrings.indices)
        .to_numpy()
        .astype(np.int32)
        - 1
    )
