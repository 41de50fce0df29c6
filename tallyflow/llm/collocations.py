"""Collocation mining with mergeable Misra-Gries summaries (Agarwal et al.).

Phrases are hash-partitioned, and the number of partitions scales with the corpus. In the first pass, each partition
merges counts of truncated hashes into one summary. Its capacity exceeds the partition's total count divided by the
threshold, so no frequent phrase is evicted. The second pass computes exact counts for phrases with a candidate hash.
A task therefore holds counters only for potentially frequent phrases, and nothing is broadcast or collected.

Both passes pre-aggregate over a few megabytes of text before the shuffle, so very common phrases do not cause skew.
Internally, each phrase is prefixed with its hex-encoded language as the first word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    unhex,
    xxhash64,
)

from tallyflow.functions.columns import column
from tallyflow.llm.arrays import (
    PackedTexts,
    join_byte_strings,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)
from tallyflow.llm.tasks import BatchIterator, map_text_batches
from tallyflow.operators.skew import join_lookup, get_shuffle_partitions
from tallyflow.storage import spill

# Phrases never span these punctuation marks or line breaks.
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_SLICE_BYTES = 3 << 20
_STEP_WORDS = 600_000
_PHRASE_BATCH_SIZE = 1 << 16
_MERGED_BYTES = 1 << 20
_FAN_IN = 32


class MisraGries:
    """Summary with up to `capacity` counters. Undercounts by at most `error` <= total count / (capacity + 1)."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys = np.zeros(0, np.uint32)
        self.counts = np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray, error: int = 0) -> None:
        """Merge in exact counts, or another summary's counters and error bound."""
        key_indices, keys = pd.factorize(np.concatenate([self.keys, keys]))
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, key_indices, np.concatenate([self.counts, counts]))
        excess = len(keys) - self.capacity
        cutoff = int(np.partition(totals, excess - 1)[excess - 1]) if excess > 0 else 0
        self.keys, self.counts = keys[totals > cutoff], totals[totals > cutoff] - cutoff
        self.error += error + cutoff

    def may_reach(self, count: int) -> np.ndarray:
        """Return the keys whose true count may be at least `count`."""
        return self.keys[self.counts + self.error >= count]


def find_frequent_phrases(
    docs: DataFrame,
    *,
    min_count: int = 10,
    max_words: int = 3,
    partition_bytes: int = 16 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Find phrases of up to `max_words` words that occur at least `min_count` times in a language.

    Returns `lang`, `words` and `count`. Text is ASCII-lowercased and split at `.,;:!?` and line breaks. Phrases never
    span a delimiter, and occurrences may overlap. The empty phrase holds the language's total word count.

    Null languages are treated as `und` and null texts as empty. Duplicate rows are counted. Very long texts are
    processed in chunks without truncation, using about 10 bytes of memory per input byte. One hash partition is
    used per `partition_bytes` of text, which bounds the summary size without affecting the result.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    lang_hex = F.hex(coalesce(column(lang_col).cast("string"), lit("und")))
    texts = docs.select(lang_hex.alias("lang"), column(text_col).alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        math.ceil(text_bytes / partition_bytes), get_shuffle_partitions(docs)
    )

    def build_shuffle_blocks(
        serialize: Callable[[pa.Array, np.ndarray, np.ndarray], pa.Array | list],
    ) -> DataFrame:
        def partition_phrases(batches: BatchIterator) -> Iterator[list]:
            for batch in batches:
                for phrases, hashes, counts in _count_phrases(batch, max_words):
                    sort_keys = np.sort(
                        (hashes >> 32).view(np.int64) % num_partitions << 32
                        | np.arange(len(hashes))
                    )
                    order = sort_keys & 0xFFFFFFFF
                    starts = run_starts(sort_keys >> 32)
                    offsets = np.append(starts, len(order))
                    counts = counts[order]
                    packed = serialize(phrases.take(order), hashes[order], offsets)
                    yield [
                        sort_keys[starts] >> 32,
                        np.add.reduceat(counts, starts),
                        _as_bytes(counts, offsets),
                        packed,
                    ]

        return map_text_batches(
            texts,
            partition_phrases,
            "part int, mass long, counts binary, text binary",
            _SLICE_BYTES,
        )

    def find_candidate_hashes(batches: BatchIterator) -> Iterator[list]:
        for group_key, blocks in groupby(
            _iter_rows(batches), itemgetter("part", "mass")
        ):
            summary = MisraGries(group_key[1] // min_count + 1)
            for hashes, counts in _batch_blocks(blocks):
                summary.merge(np.frombuffer(b"".join(hashes), np.uint32), counts)
            yield [[group_key[0]], [summary.may_reach(min_count).tobytes()]]

    def count_candidates(batches: BatchIterator) -> Iterator[list]:
        for _, blocks in groupby(_iter_rows(batches), itemgetter("part")):
            candidate_hashes = pd.Index(np.frombuffer(next(blocks)["text"], np.uint32))
            totals = _exact_counts(_batch_blocks(blocks), candidate_hashes)
            yield [
                values.combine_chunks()
                for values in totals.filter(pc.field("count") >= min_count).columns
            ]

    hash_df = build_shuffle_blocks(
        lambda _, hashes, offsets: _as_bytes(hashes, offsets)
    ).repartitionById(num_partitions, "part")
    hash_df = hash_df.withColumn(
        "mass", F.sum("mass").over(Window.partitionBy("part"))
    ).sortWithinPartitions("part")
    phrase_df = build_shuffle_blocks(
        lambda phrases, _, offsets: _compress_blocks(
            join_byte_strings(phrases, offsets, b"\n")
        )
    )
    combined = phrase_df.unionByName(
        map_text_batches(hash_df, find_candidate_hashes, "part int, text binary"),
        allowMissingColumns=True,
    )
    # The row of candidate hashes has a null `mass`, so it sorts before the partition's phrase blocks.
    combined = combined.repartitionById(num_partitions, "part").sortWithinPartitions(
        "part", asc_nulls_first("mass")
    )
    words = split(col("phrase").cast("string"), " ")
    return map_text_batches(
        combined, count_candidates, "phrase binary, count long"
    ).select(
        unhex(words[0]).cast("string").alias("lang"),
        F.slice(words, 2, max_words).alias("words"),
        "count",
    )


def find_collocations(
    docs: DataFrame,
    *,
    min_count: int = 10,
    max_words: int = 3,
    nested_percent: int = 50,
    top: int = 2_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the `top` most cohesive multi-word phrases from `find_frequent_phrases` for each language.

    A phrase with count `a` is split into two parts with counts `l` and `r`. Its score is the minimum of
    floor(1,000,000 a^2 / (l r)) over all splits, in exact arithmetic; ties go to the first split. A phrase is
    dropped if it is nested in a longer frequent phrase with at least `nested_percent` percent of its count.

    Returns `lang`, 1-based `rank`, `phrase`, `a`, `l`, `r`, the language's word count `n`, and `score`. Score ties
    are broken by count, then by the phrase's byte order. Languages with no frequent phrases produce no rows.
    """
    counts = find_frequent_phrases(
        docs,
        min_count=min_count,
        max_words=max_words,
        text_col=text_col,
        lang_col=lang_col,
    )
    counts = spill(
        counts.select(
            "lang", _phrase_text(1, max_words), size("words").alias("size"), "count"
        )
    )
    candidates = counts.where("size > 1").select(
        "lang",
        "phrase",
        "size",
        split("phrase", " ").alias("words"),
        col("count").alias("a"),
    )

    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("size") - 1)))
    for name, part in (
        ("l", _phrase_text(1, col("cut"))),
        ("r", _phrase_text(col("cut") + 1, max_words)),
    ):
        part_counts = (
            counts.where(col("size") < max_words)
            .select("lang", "phrase", "count")
            .toDF("lang", "piece", name)
        )
        splits = splits.withColumn("piece", part).join(part_counts, ["lang", "piece"])
    a, left, right = (col(name).cast("decimal(19,0)") for name in "alr")
    split_score = struct(
        call_function("div", a * a * 1_000_000, left * right).alias("score"),
        "cut",
        "l",
        "r",
    )
    scored = splits.groupBy("lang", "phrase", "a").agg(
        F.min(split_score).alias("weakest")
    )

    nested = candidates.where("size > 2").withColumn(
        "span", explode(sequence(lit(2), col("size") - 1))
    )
    nested = nested.withColumn(
        "first", explode(sequence(lit(1), col("size") - col("span") + 1))
    )
    parent_counts = nested.groupBy("lang", _phrase_text(col("first"), col("span"))).agg(
        F.max("a").alias("host")
    )
    standalone = scored.join(parent_counts, ["lang", "phrase"], "left").where(
        col("host").isNull() | (100 * col("host") < nested_percent * col("a"))
    )

    top_k = _top_k_per_language(
        standalone.select("lang", "phrase", "a", "weakest.*"),
        [desc("score"), desc("a"), "phrase"],
        top,
    )
    word_counts = counts.where("size = 0").select("lang", col("count").alias("n"))
    return join_lookup(top_k, word_counts, ["lang"], "inner").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _phrase_text(start: Column | int, length: Column | int) -> Column:
    return array_join(F.slice("words", start, length), " ").alias("phrase")


def _top_k_per_language(
    df: DataFrame, order_by: list[Column | str], top: int
) -> DataFrame:
    """Return the `top` rows per language, using a tree reduction so that no task sorts an entire language."""
    num_buckets = get_shuffle_partitions(df)
    while True:
        window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), num_buckets)
        ).orderBy(*order_by)
        df = df.withColumn("rank", row_number().over(window).cast("long")).where(
            col("rank") <= top
        )
        if num_buckets == 1:
            return df
        num_buckets = math.ceil(num_buckets / _FAN_IN)


def _count_phrases(
    batch: pa.RecordBatch, max_words: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each chunk of words in the batch, yield the distinct phrases starting in it, their hashes and counts."""
    texts = PackedTexts.of(batch["text"]).lower_ascii()
    delimiter_positions = np.flatnonzero(_IS_PHRASE_DELIMITER[texts.data])
    texts.data[delimiter_positions] = ord(" ")
    starts, ends, offsets = texts.words()
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[offsets] = is_segment_start[
        np.searchsorted(starts, delimiter_positions)
    ] = True

    tokens = pa.concat_arrays(
        [texts.word_column(starts, ends), batch["lang"].cast(pa.large_binary())]
    )
    tokens = tokens.dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    num_words = len(starts)
    lang_ids = np.repeat(token_ids[num_words:], np.diff(offsets))
    for chunk_start in range(0, num_words, _STEP_WORDS):
        positions = np.arange(chunk_start, min(chunk_start + _STEP_WORDS, num_words))
        phrase_ids, phrases, counts = lang_ids[positions].astype(np.int64), [], []
        for n in range(max_words + 1):
            if n > 1:
                in_segment = ~is_segment_start[positions + n - 1]
                positions = positions[in_segment]
                phrase_ids = phrase_ids[in_segment]
            phrase_ids, distinct = pd.factorize(
                phrase_ids << 32 | token_ids[positions + n - 1] if n else phrase_ids
            )
            phrase_starts = np.zeros(len(distinct), np.int64)
            phrase_starts[phrase_ids] = positions
            counts.append(np.bincount(phrase_ids))
            for indices in np.split(
                phrase_starts,
                range(_PHRASE_BATCH_SIZE, len(phrase_starts), _PHRASE_BATCH_SIZE),
            ):
                ngrams = np.column_stack(
                    [lang_ids[indices], token_ids[indices[:, None] + np.arange(n)]]
                )
                phrases.append(
                    join_byte_strings(
                        tokens.dictionary.take(ngrams.ravel()),
                        np.arange(len(indices) + 1) * (n + 1),
                    )
                )
        hashes = [
            packed.span_hashes(packed.offsets[:-1], packed.offsets[1:])
            for packed in map(PackedTexts.of, phrases)
        ]
        yield pa.concat_arrays(phrases), np.concatenate(hashes), np.concatenate(counts)


def _as_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of the values into one byte string per offset range."""
    return PackedTexts(values.astype(np.uint32).view(np.uint8), 4 * offsets).column()


def _compress_blocks(blocks: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdCompressor(level=1).compress, blocks.to_pylist()))


def _iter_rows(batches: BatchIterator) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_blocks(blocks: Iterable[dict]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield block payloads and counts in batches large enough to amortize the cost of a merge."""
    payloads, counts, buffered_bytes = [], [], 0
    for block in blocks:
        if buffered_bytes >= _MERGED_BYTES:
            yield payloads, np.frombuffer(b"".join(counts), np.uint32)
            payloads, counts, buffered_bytes = [], [], 0
        payloads.append(block["text"])
        counts.append(block["counts"])
        buffered_bytes += len(block["counts"])
    yield payloads, np.frombuffer(b"".join(counts), np.uint32)


def _exact_counts(
    batches: Iterable[tuple[list[bytes], np.ndarray]], candidate_hashes: pd.Index
) -> pa.Table:
    """Return `phrase` and `count` for phrases with a candidate hash. Colliding phrases are counted separately."""
    totals = pa.table(
        {"phrase": pa.array([], pa.large_binary()), "count": pa.array([], pa.int64())}
    )
    for payloads, counts in batches:
        lines = b"\n".join(
            [*map(zstandard.ZstdDecompressor().decompress, payloads), b""]
        )
        data = np.frombuffer(lines, np.uint8)
        ends = np.flatnonzero(data == ord("\n"))
        starts = np.append(0, ends[:-1] + 1)
        hashes = PackedTexts(data, np.array([0, len(data)])).span_hashes(starts, ends)
        is_candidate = candidate_hashes.get_indexer(hashes.astype(np.uint32)) >= 0
        lengths = (ends - starts)[is_candidate]
        phrases = PackedTexts(
            data[concat_ranges(starts[is_candidate], lengths)],
            counts_to_offsets(lengths),
        ).column()
        matched = pa.table(
            [phrases, counts[is_candidate].astype(np.int64)], totals.schema
        )
        summed = (
            pa.concat_tables([totals, matched])
            .group_by("phrase", use_threads=False)
            .aggregate([("count", "sum")])
        )
        totals = pa.table([summed["phrase"], summed["count_sum"]], totals.schema)
    return totals
