"""Detect periodic runs of words, such as loops in generated text, with online sparse diagonal dynamic programming.

The diagonal for a lag compares each word with the word that many positions earlier. Words are processed in order,
in chunks. Each earlier occurrence of a word extends the match on its diagonal; a match that is not extended ends
there and is emitted immediately as a run if it is long enough. Non-matching cells are never visited.

For lags up to 16, all earlier occurrences are checked. A run with a longer period matches for at least twice that
period, so an occurrence is only a candidate if its preceding words also match, and by the Fine-Wilf theorem only
the nearest one is needed. This leaves few cells per word, even if a text repeats one word a million times.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from tallyflow.functions.columns import column
from tallyflow.llm.arrays import (
    PackedTexts,
    join_byte_strings,
    list_column,
    counts_to_offsets,
    run_starts,
)
from tallyflow.llm.tasks import with_text_columns

_NEAR_LAGS = 16
_STEP_WORDS = 1 << 16
_LOW_32_MASK = (1 << 32) - 1
_RESULT_SCHEMA = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def collapse_runs(
    docs: DataFrame,
    *,
    min_words: int = 6,
    min_repeats: int = 4,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Find the periodic runs in each text and collapse each to its first period. Requires no shuffle.

    A run is a maximal periodic sequence of words, at least `min_words` long and spanning at least `min_repeats`
    repeats of its smallest period. Words are compared byte for byte. Runs may overlap or be nested.

    Returns the `keep` columns (default: all) with `n_words`, `n_dropped`, `runs` (zero-based word index
    `start`, `length`, `period`) sorted by start and then period, and the `collapsed` text, which drops every
    word past the first period of any run and joins the rest with single spaces. A null text or one with no words
    has no runs and collapses to an empty string. Rows are processed independently, so ids and duplicates do not
    matter. Very long texts are searched in full, in O(n log n) time and about 100 bytes of memory per word.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")

    def collapse_batch(texts: PackedTexts) -> list:
        word_starts, word_ends, offsets = texts.words()
        words = texts.word_column(word_starts, word_ends)
        sizes = np.diff(offsets)
        # Include the text index in each key so that words never match across texts.
        word_keys = (
            np.repeat(np.arange(len(sizes)) << 32, sizes)
            | words.dictionary_encode().indices.to_numpy()
        )
        run_chunks = iter_periodic_runs(
            pd.factorize(word_keys)[0], min_words, min_repeats
        )
        starts, lengths, periods = (np.concatenate(parts) for parts in zip(*run_chunks))

        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        np.add.at(coverage_deltas, starts + periods, 1)
        np.add.at(coverage_deltas, starts + lengths, -1)
        keep_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int32) == 0
        kept_offsets = counts_to_offsets(keep_mask)[offsets]

        order = np.lexsort((periods, starts))
        run_offsets = np.searchsorted(starts[order], offsets)
        fields = [
            starts[order] - np.repeat(offsets[:-1], np.diff(run_offsets)),
            lengths[order],
            periods[order],
        ]
        runs = list_column(
            pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
            run_offsets,
        )
        return [
            sizes,
            sizes - np.diff(kept_offsets),
            runs,
            join_byte_strings(words.filter(keep_mask), kept_offsets),
        ]

    result = with_text_columns(
        docs, column(text_col), collapse_batch, _RESULT_SCHEMA, keep
    )
    return result.withColumn("collapsed", col("collapsed").cast("string"))


def most_repetitive_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def iter_periodic_runs(
    word_ids: np.ndarray, min_words: int, min_repeats: int, step: int = _STEP_WORDS
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the starts, lengths and periods of the runs ending in each chunk of `step` words. Word ids start at 0.

    Only the lags and match lengths of active diagonals are carried over between chunks.
    """
    occurrences = _OccurrenceIndex(word_ids)
    active_lags = active_lengths = np.zeros(0, np.int64)
    for offset in range(0, len(word_ids) + 1, step):
        # Cells pack the lag in the high 32 bits and the position in the low 32, so they sort along diagonals.
        cells = np.sort(
            np.concatenate(
                [
                    active_lags << 32 | offset - 1,
                    *occurrences.cells(offset, offset + step),
                ]
            )
        )
        start_idx = run_starts(cells - np.arange(len(cells)))
        lags = cells[start_idx] >> 32
        positions = cells[start_idx] & _LOW_32_MASK
        counts = np.diff(start_idx, append=len(cells))
        match_lengths = _context_width(lags)
        match_lengths[positions < offset] = active_lengths
        match_lengths += counts - 1

        ends = positions + counts
        lengths = match_lengths + lags
        is_active = ends == offset + step
        active_lags = lags[is_active]
        active_lengths = match_lengths[is_active]
        completed = np.flatnonzero(
            ~is_active & (lengths >= np.maximum(min_words, min_repeats * lags))
        )
        # Multiples of a period produce the same span. Deduplicate, keeping the smallest lag, which sorts first.
        completed = completed[
            np.unique(ends[completed] << 32 | lengths[completed], return_index=True)[1]
        ]
        yield ends[completed] - lengths[completed], lengths[completed], lags[completed]


class _OccurrenceIndex:
    """Index of each word's earlier occurrences that could be part of a run."""

    def __init__(self, word_ids: np.ndarray):
        self._previous, is_repeated = _previous_occurrences(word_ids)
        self._far: list[tuple[np.ndarray, np.ndarray]] = []
        positions = np.flatnonzero(is_repeated)
        context_ids = word_ids[is_repeated]
        width = 1
        # Prefix doubling: each context is identified by the ids of its two halves. Unique contexts are
        # pruned because they cannot be part of a longer repeated context.
        while len(positions):
            shifted_ids = np.full(len(word_ids) + width, -1, np.int32)
            shifted_ids[positions + width] = context_ids
            left_ids = shifted_ids[positions].astype(np.int64)
            positions = positions[left_ids >= 0]
            context_ids = pd.factorize((left_ids << 32 | context_ids)[left_ids >= 0])[0]
            width *= 2
            previous, is_repeated = _previous_occurrences(context_ids)
            if width > _NEAR_LAGS:
                lags = positions - positions[previous]
                in_lag_range = (lags > width // 2) & (lags <= width)
                self._far.append((positions[in_lag_range], lags[in_lag_range]))
            positions = positions[is_repeated]
            context_ids = context_ids[is_repeated]

    def cells(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield the matching cells for word positions in [`start`, `end`)."""
        positions = np.arange(start, min(end, len(self._previous)))
        previous = self._previous[start:end]
        while len(positions):
            is_near = (previous >= 0) & (positions - previous <= _NEAR_LAGS)
            positions = positions[is_near]
            previous = previous[is_near]
            yield (positions - previous) << 32 | positions
            previous = self._previous[previous]
        for positions, lags in self._far:
            chunk = slice(*np.searchsorted(positions, [start, end]))
            yield lags[chunk] << 32 | positions[chunk]


def _context_width(lags: np.ndarray) -> np.ndarray:
    """Return the match length at a diagonal's first cell: 1 for near lags, else the lag rounded up to a power of 2."""
    return np.where(lags > _NEAR_LAGS, np.int64(1) << np.frexp(lags - 1)[1], 1)


def _previous_occurrences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each id's previous occurrence (-1 if none), and whether the id occurs more than once."""
    sorted_keys = np.sort(ids << 32 | np.arange(len(ids)))
    duplicate_idx = np.flatnonzero(sorted_keys[1:] >> 32 == sorted_keys[:-1] >> 32)
    earlier = sorted_keys[duplicate_idx] & _LOW_32_MASK
    later = sorted_keys[duplicate_idx + 1] & _LOW_32_MASK
    previous = np.full(len(ids), -1, np.int32)
    is_repeated = np.zeros(len(ids), bool)
    previous[later] = earlier
    is_repeated[earlier] = is_repeated[later] = True
    return previous, is_repeated
