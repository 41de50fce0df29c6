"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is a substring of the target length. Its anchor (minimizer) is its substring with the smallest hash, so
equal windows have equal anchors. Consecutive windows with the same anchor form a piece. Sharding pieces by anchor
puts all occurrences of a window in the same suffix array, regardless of corpus size.

A piece with a unique anchor cannot contain duplicates and is not sent to a shard. For identical pieces, only the
first and last copies are indexed, and the rest are treated like the last. When first occurrences are kept, only
the first copy is needed. A skewed anchor, with too many distinct pieces for one shard, is handled by splitting
its pieces again with longer anchors, down to single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tallyflow.llm.arrays import PackedTexts, counts_to_offsets, run_starts, mix64
from tallyflow.llm.spans import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    SpanRemoval,
    identity_columns,
    remove_spans,
    merge_spans,
)
from tallyflow.llm.suffix_array import permuted_common_prefixes, suffix_array
from tallyflow.llm.tasks import BatchIterator, map_text_batches, prefilter_by_keys
from tallyflow.operators.skew import get_shuffle_partitions
from tallyflow.storage import spill_and_clean_up, spill

_STEP = 1 << 17
_CELL_BYTES = 4096
_WORD_BYTES = 3
_SEPARATOR = b"\xff"  # Never occurs in UTF-8 or in a word code, so matches cannot cross text boundaries.
_SPAN_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, end int"


class _SearchConfig(NamedTuple):
    """Settings for finding duplicate windows of `length` bytes in the texts produced by `encode`."""

    length: int
    shard_bytes: int
    encode: Callable[[PackedTexts], PackedTexts] = lambda texts: texts
    keeps_first: bool = False


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = 400,
    passage_words: int | None = None,
    shard_bytes: int = 1 << 19,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never cross documents.
    Returns the `keep` columns (all by default) plus `n_bytes`, `n_removed`, the merged `removed_spans`
    and the remaining bytes in `kept`, where a removal may split a multi-byte character. Each row is a separate
    document, even if its id is null or duplicated. Null text is treated as empty.

    This leaves only unique content, but a training corpus should keep one copy of each passage. Setting
    `passage_words` adds the same four columns with the prefix `passage_`. They describe the original text after
    removing every sequence of that many words that occurs earlier in the document or under a smaller id. Passage
    matching ignores whitespace and ASCII case, indexes each word as a 24-bit code, and removes only whole words.
    Null ids sort last, ties on id are broken by text digest, and rows with the same id and digest get the same result.

    `shard_bytes` limits the suffix array size and does not affect the result. Very long texts are searched in full,
    in chunks across multiple shards, using about 15 bytes of memory per input byte.
    """
    identity_cols = identity_columns(docs, id_col, text_col)
    texts = docs.select(*identity_cols)
    removals = [
        SpanRemoval(
            spill_and_clean_up(
                lambda: _find_repeated_spans(texts, _SearchConfig(length, shard_bytes))
            )
        )
    ]
    if passage_words:
        passage_search = _SearchConfig(
            passage_words * _WORD_BYTES, shard_bytes, _encode_words, keeps_first=True
        )
        removals.append(
            SpanRemoval(
                spill_and_clean_up(lambda: _find_repeated_spans(texts, passage_search)),
                _code_spans_to_text_spans,
                "passage_",
            )
        )
    return remove_spans(docs, identity_cols, removals, keep)


def _find_repeated_spans(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the spans that cover duplicate windows."""
    regions = texts.withColumn("start", lit(0))
    encode = search.encode
    length = search.length
    span_dfs = []
    for anchor_length in sorted(
        {max(length // 4, 1), length - length // 12, length - length // 128, length}
    ):
        pieces = spill_and_clean_up(
            partial(
                _placed,
                _build_anchored_pieces(regions, encode, length, anchor_length),
                search,
                anchor_length < length,
            )
        )
        candidate_regions = spill(
            _extract_regions(texts, pieces.where("shipped"), search)
        )
        span_dfs.append(
            _find_duplicate_spans(candidate_regions.where("cell IS NOT NULL"), search)
        )
        span_dfs.append(
            pieces.where("further_copy").select(*DOCUMENT_KEY, "start", "end")
        )
        regions = candidate_regions.where("cell IS NULL").drop("cell")
        encode = lambda encoded: encoded
        if regions.isEmpty():
            break
    return reduce(DataFrame.unionByName, span_dfs)


def _placed(pieces: DataFrame, search: _SearchConfig, splittable: bool) -> DataFrame:
    """Assign each candidate piece a `cell` (its partition key), or null if its anchor is too large for one shard.

    `shipped` flags pieces that need comparing, and `further_copy` flags those already known to be duplicates.
    """
    pieces = spill(_filter_shared_anchors(spill(pieces)))
    location = struct(*DOCUMENT_KEY, "start", "end")
    variants = pieces.groupBy("key", "digest").agg(
        count("*").alias("copies"),
        F.min(location).alias("first"),
        (F.min if search.keeps_first else F.max)(location).alias("last"),
        bool_or("periodic").alias("periodic"),
    )
    variants = spill(variants.withColumn("sent", expr("if(first = last, 1, 2)")))
    anchors = variants.groupBy("key").agg(
        F.min("first").alias("owner"),
        expr("sum(sent * (first.end - first.start))").alias("bytes"),
        expr("sum(sent) > 1 OR bool_or(periodic)").alias("compared"),
    )
    # Anchors that are close together in their first document share a cell, so a long match is shuffled as one region.
    cell = xxhash64(
        "owner.id", "owner.version", floor(col("owner.start") / _CELL_BYTES)
    )
    cell = when(col("bytes") <= search.shard_bytes, cell) if splittable else cell
    anchor_cells = spill(anchors.select("key", "compared", cell.alias("cell")))

    is_representative = (location == col("first")) | (location == col("last"))
    # Copies from duplicate rows share the same location, so the suffix array cannot match them against each other.
    is_duplicate_row = (
        lit(False) if search.keeps_first else expr("sent = 1 AND copies > 1")
    )
    return pieces.join(variants.join(anchor_cells, "key"), ["key", "digest"]).select(
        *DOCUMENT_KEY,
        "start",
        "end",
        "cell",
        (is_representative & col("compared")).alias("shipped"),
        (~is_representative | is_duplicate_row).alias("further_copy"),
    )


def _encode_words(texts: PackedTexts) -> PackedTexts:
    hashes, offsets = texts.word_hashes()
    codes = hashes.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES] % _SEPARATOR[0]
    return PackedTexts(codes.ravel(), offsets * _WORD_BYTES)


def _code_spans_to_text_spans(
    texts: PackedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word code spans, measured from each text's start, to byte spans of the words and trailing whitespace."""
    word_starts, _, offsets = texts.words()
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    start_word = offsets[rows] - (texts.offsets[rows] - starts) // _WORD_BYTES
    end_word = offsets[rows] + (ends - texts.offsets[rows]) // _WORD_BYTES
    word_starts = np.append(word_starts, len(texts.data))
    return word_starts[start_word], np.minimum(
        word_starts[end_word], texts.offsets[rows + 1]
    )


def _filter_shared_anchors(pieces: DataFrame) -> DataFrame:
    """Return the pieces whose anchor occurs more than once. The result may include false positives."""
    anchor_counts = pieces.groupBy("key").agg(
        F.sum(1 + col("periodic").cast("int")).alias("occurrences")
    )
    return prefilter_by_keys(
        pieces, spill(anchor_counts.where("occurrences > 1").select("key")), "key"
    )


def _build_anchored_pieces(
    regions: DataFrame,
    encode: Callable[[PackedTexts], PackedTexts],
    length: int,
    anchor_length: int,
) -> DataFrame:
    """Return one row per piece with its location, anchor hash, digest and whether the anchor repeats within it."""

    def split_into_pieces(batches: BatchIterator) -> Iterator[list]:
        for batch in batches:
            texts = encode(PackedTexts.of(batch["text"]))
            view = memoryview(texts.data)
            for offset in range(0, len(texts.data) - length + 1, _STEP):
                chunk = PackedTexts(
                    texts.data[offset : offset + _STEP + length - 1],
                    texts.offsets - offset,
                )
                rows, starts, ends, keys, periodic = _find_anchor_runs(
                    chunk, length, anchor_length
                )
                starts, ends = starts + offset, ends + offset
                digests = [
                    xxh3_64_intdigest(view[start:end])
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                shift = batch["start"].to_numpy()[rows] - texts.offsets[rows]
                hashes = [
                    keys.view(np.int64),
                    np.array(digests, np.uint64).view(np.int64),
                ]
                doc_keys = [batch[name].take(rows) for name in DOCUMENT_KEY]
                yield [*doc_keys, starts + shift, ends + shift, *hashes, periodic]

    return map_text_batches(
        regions,
        split_into_pieces,
        f"{_SPAN_SCHEMA}, key long, digest long, periodic boolean",
        16 * _STEP,
    )


def _find_anchor_runs(
    texts: PackedTexts, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    hashes = mix64(np.arange(1, 257, dtype=np.uint64))[texts.data]
    width = 1
    while width < anchor_length:
        shift = min(width, anchor_length - width)
        hashes = (
            hashes[:-shift] * (mix64(np.array([width], np.uint64)) | np.uint64(1))
            + hashes[shift:]
        )
        width += shift
    # Pack the position into the low bits so that each window's minimum identifies its leftmost anchor.
    minimizers = hashes >> np.uint64(20) << np.uint64(20) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < length - anchor_length + 1:
        shift = min(width, length - anchor_length + 1 - width)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        width += shift

    boundaries = np.concatenate([texts.offsets, texts.offsets - length + 1])
    starts = np.union1d(
        run_starts(minimizers),
        boundaries[(boundaries >= 0) & (boundaries < len(minimizers))],
    )
    ends = np.append(starts[1:], len(minimizers)) + length - 1
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = ends <= texts.offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    keys = hashes[minimizers[starts] & np.uint64((1 << 20) - 1)]

    is_run_start = np.ones(len(keys), bool)
    if anchor_length < length:
        is_run_start[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    is_run_end = np.roll(is_run_start, -1)
    return (
        rows[is_run_start],
        starts[is_run_start],
        ends[is_run_end],
        keys[is_run_start],
        ~is_run_end[is_run_start],
    )


def _extract_regions(
    texts: DataFrame, selected_pieces: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Extract the bytes of the selected pieces, merging consecutive pieces in the same cell into one region."""
    pieces_by_doc = selected_pieces.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "end", "cell"))).alias("own")
    )

    def merge_pieces(pieces: list[dict]) -> Iterator[tuple[int, int, int | None]]:
        start, end, cell = pieces[0].values()
        for piece in pieces[1:]:
            if (piece["start"], piece["cell"]) != (end - search.length + 1, cell):
                yield start, end, cell
                start, cell = piece["start"], piece["cell"]
            end = piece["end"]
        yield start, end, cell

    def extract(batches: BatchIterator) -> Iterator[list]:
        last_key = None
        for batch in batches:
            regions = []
            encoded = search.encode(PackedTexts.of(batch["text"])).column()
            for row in (
                batch.drop_columns("text").append_column("text", encoded).to_pylist()
            ):
                # Duplicate rows are adjacent after sorting, so process only the first row for each key.
                if (row["id"], row["version"]) != last_key:
                    last_key = row["id"], row["version"]
                    regions += [
                        (*last_key, start, cell, row["text"][start:end])
                        for start, end, cell in merge_pieces(row["own"])
                    ]
            if regions:
                yield list(zip(*regions))

    joined_df = (
        prefilter_by_keys(texts, selected_pieces, "id")
        .join(pieces_by_doc.hint("merge"), DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    return map_text_batches(
        joined_df, extract, f"{DOCUMENT_KEY_SCHEMA}, start int, cell long, text binary"
    )


def _find_duplicate_spans(regions: DataFrame, search: _SearchConfig) -> DataFrame:
    """Pack whole cells into shards and return the spans that cover duplicate windows within each shard."""
    length = search.length

    def find_shard_duplicates(shard: list[dict]) -> list:
        shard.sort(key=itemgetter(*DOCUMENT_KEY, "start"))
        offsets = counts_to_offsets([len(region["text"]) + 1 for region in shard])
        data = np.frombuffer(
            b"".join(region["text"] + _SEPARATOR for region in shard), np.uint8
        )
        text = np.append(data + np.uint16(1), np.uint16(0))
        suffixes = suffix_array(text)
        predecessors, plcp = permuted_common_prefixes(text, suffixes)
        is_duplicate = plcp >= length
        # Equal windows are adjacent in the suffix array, and their smallest position is the first in the corpus.
        first_occurrences = (
            np.minimum.reduceat(suffixes, np.flatnonzero(~is_duplicate[suffixes]))
            if search.keeps_first
            else []
        )
        is_duplicate[predecessors[is_duplicate]] = True
        is_duplicate[first_occurrences] = False
        window_starts = np.flatnonzero(is_duplicate)
        window_starts = window_starts[
            window_starts + length
            < offsets[np.searchsorted(offsets, window_starts, "right")]
        ]
        starts, ends = merge_spans(window_starts, window_starts + length)
        rows = np.searchsorted(offsets, starts, "right") - 1
        doc_ids, versions, region_starts = (
            [shard[row][name] for row in rows] for name in (*DOCUMENT_KEY, "start")
        )
        shift = np.array(region_starts, np.int64) - offsets[rows]
        return [doc_ids, versions, starts + shift, ends + shift]

    def search_partition(batches: BatchIterator) -> Iterator[list]:
        shard, size = [], 0
        for region in (row for batch in batches for row in batch.to_pylist()):
            if size >= search.shard_bytes and region["cell"] != shard[-1]["cell"]:
                yield find_shard_duplicates(shard)
                shard, size = [], 0
            shard.append(region)
            size += len(region["text"])
        if shard:
            yield find_shard_duplicates(shard)

    return map_text_batches(
        regions.repartition(
            get_shuffle_partitions(regions), "cell"
        ).sortWithinPartitions("cell"),
        search_partition,
        _SPAN_SCHEMA,
    )
