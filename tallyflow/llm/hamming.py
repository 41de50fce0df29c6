"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet).

Each code is split into m segments of about log2(rows) bits, and every row is indexed by each segment. A segment's
index is sharded by its leading bits. Round r looks up values that differ from the query's in exactly r bits, probing
only the shards that can contain them. By the pigeonhole principle, any row not yet found differs in at least
m (r + 1) bits, so a query terminates once its kth verified distance across all shards is below that bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    expr,
    isnan,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from tallyflow.functions.columns import column
from tallyflow.llm.arrays import concat_ranges, run_starts
from tallyflow.llm.tasks import BatchIterator
from tallyflow.operators.skew import get_shuffle_partitions
from tallyflow.storage import spill

_PROBE_CELLS = 1 << 21


def sign_code(vector: Column) -> Column:
    """Binarize a vector as `array<bigint>`, setting a bit per positive component. Null for a null or empty vector."""

    def pack_word(word_index: Column) -> Column:
        return aggregate(
            F.slice(vector, word_index * 64 + 1, 64),
            lit(0).cast("long"),
            lambda acc, value: shiftleft(acc, 1).bitwiseOR(
                coalesce((value > 0) & ~isnan(value), lit(False)).cast("long")
            ),
        )

    return when(
        size(vector) > 0,
        transform(sequence(lit(0), shiftright(size(vector) - 1, 6)), pack_word),
    )


def nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    *,
    shard_rows: int = 1 << 18,
    id_col: str = "id",
    code_col: str = "code",
) -> DataFrame:
    """Return each query's `k` nearest rows by Hamming distance: `query_id`, 1-based `rank`, the id and `distance`.

    Codes are `array<bigint>`, and only codes of equal length are compared. Ties go to the smaller id, and
    a query that also appears in `rows` matches itself. Both inputs are deduplicated, and records with a
    null id, a null or empty code, or a null element in the code are dropped.

    A task holds one shard of about `shard_rows` rows at a time; shard size does not affect the result.
    Identical query codes are searched only once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid_codes(df: DataFrame) -> DataFrame:
        codes = df.select(
            column(id_col).cast("long").alias("id"),
            column(code_col).cast("array<bigint>").alias("code"),
        )
        return codes.where(
            "id IS NOT NULL AND size(code) > 0 AND forall(code, word -> word IS NOT NULL)"
        ).distinct()

    # Among rows with the same code, only the k smallest ids can appear in a result.
    row_number = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    indexed = spill(
        select_valid_codes(rows)
        .withColumn("copy", row_number)
        .where(col("copy") <= k)
        .drop("copy")
    )
    valid_queries = spill(select_valid_codes(queries))
    counts_by_length = spill(indexed.groupBy(size("code").alias("words")).count())
    num_rows = counts_by_length.agg(F.sum("count")).first()[0] or 0
    segments_per_word = min(max(round(64 / math.log2(num_rows + 2)), 2), 8)
    prefix_bits = min((num_rows // shard_rows).bit_length(), 64 // segments_per_word)

    # Clustered codes share leading bits, causing skew. Oversized shards are split, and a query probes every part.
    entries = _explode_segments(indexed, segments_per_word, prefix_bits, [0])
    shards = spill(
        entries.groupBy("shard").agg(ceil(F.count("*") / shard_rows).alias("parts"))
    )
    entries = spill(
        entries.join(shards, "shard").withColumn(
            "part", pmod(xxhash64("id"), col("parts"))
        )
    )

    active = (
        valid_queries.select("code", size("code").alias("words"))
        .distinct()
        .join(counts_by_length, "words")
    )
    active = spill(
        active.select(
            "code", least("count", lit(k)).alias("wanted"), expr("64L * words AS bound")
        )
    )
    top_k = indexed.selectExpr("code", "id", "0L AS distance", "0 AS rank").limit(0)
    # A row can match on several segments; dense_rank gives these duplicates the same rank.
    rank = dense_rank().over(Window.partitionBy("code").orderBy("distance", "id"))
    num_segments = size("code") * segments_per_word
    for radius in count():
        if active.isEmpty():
            break
        masks = [
            mask
            for num_flips in range(radius + 1)
            for mask in _flip_masks(prefix_bits, num_flips).tolist()
        ]
        probes = _explode_segments(active, segments_per_word, prefix_bits, masks)
        probes = probes.where(
            col("bound") >= num_segments * radius + col("segment")
        ).join(shards, "shard")
        probes = probes.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        matches = _search_shards(
            entries.unionByName(probes, allowMissingColumns=True),
            segments_per_word,
            prefix_bits,
            radius,
            k,
        )
        top_k = spill(
            matches.union(top_k.drop("rank"))
            .withColumn("rank", rank)
            .where(col("rank") <= k)
            .distinct()
        )

        kth = top_k.select("code", col("rank").alias("wanted"), "distance")
        active = active.join(kth, ["code", "wanted"], "left").withColumn(
            "bound", coalesce("distance", "bound")
        )
        active = spill(
            active.drop("distance").where(col("bound") >= num_segments * (radius + 1))
        )
    results = valid_queries.withColumnRenamed("id", "query_id").join(top_k, "code")
    return results.select("query_id", "rank", col("id").alias(id_col), "distance")


def _explode_segments(
    codes: DataFrame, segments_per_word: int, prefix_bits: int, masks: list[int]
) -> DataFrame:
    """Explode each code into a row per `segment` and mask, deriving `shard` from the segment prefix XOR the mask."""
    end_bit = f"int(64 * (segment % {segments_per_word} + 1) DIV {segments_per_word})"
    prefix = f"(shiftrightunsigned(code[segment DIV {segments_per_word}], {end_bit} - {prefix_bits}) & {(1 << prefix_bits) - 1})"
    return (
        codes.selectExpr(
            "*",
            f"explode(sequence(0, size(code) * {segments_per_word} - 1)) AS segment",
        )
        .selectExpr("*", f"explode(array({', '.join(map(str, masks))})) AS flip")
        .selectExpr(
            "* EXCEPT (flip)",
            f"xxhash64(size(code), segment, {prefix} ^ flip) AS shard",
        )
    )


def _search_shards(
    df: DataFrame, segments_per_word: int, prefix_bits: int, radius: int, k: int
) -> DataFrame:
    """For each shard and probe, return the `k` nearest rows at `radius` that are within the probe's `bound`.

    `df` holds both index entries and probes; index entries have a null `bound`.
    """

    def search(batches: BatchIterator) -> BatchIterator:
        current_shard_id = None
        index_batches = []
        shard = None
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            is_probe = batch["bound"].is_valid().to_numpy(zero_copy_only=False)
            starts = np.union1d(run_starts(shard_ids), run_starts(is_probe)).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                if shard_ids[start] != current_shard_id:
                    current_shard_id = shard_ids[start]
                    index_batches = []
                    shard = None
                if not is_probe[start]:
                    index_batches.append(batch[start:end])
                elif index_batches:
                    shard = shard or Shard(
                        pa.concat_batches(index_batches), segments_per_word, prefix_bits
                    )
                    yield from shard.nearest(batch[start:end], radius, k)

    df = df.select(
        xxhash64("shard", "part").alias("shard"), "segment", "id", "code", "bound"
    )
    df = df.repartition(get_shuffle_partitions(df), "shard").sortWithinPartitions(
        "shard", isnotnull("bound")
    )
    return df.mapInArrow(search, "code array<bigint>, id long, distance long")


class Shard:
    """In-memory index of rows (`segment`, `id`, `code`) that share a segment prefix, keyed by segment value."""

    def __init__(self, rows: pa.RecordBatch, segments_per_word: int, prefix_bits: int):
        self._word, segment_in_word = divmod(
            rows["segment"][0].as_py(), segments_per_word
        )
        self._shift = 64 * segment_in_word // segments_per_word
        self._bits = 64 * (segment_in_word + 1) // segments_per_word - self._shift
        self._own_bits = self._bits - prefix_bits
        codes = _code_matrix(rows)
        order = np.argsort(self._values_of(codes))
        self._codes = codes[order]
        self._ids = rows["id"].to_numpy()[order]
        values = self._values_of(self._codes)
        self._bounds = np.append(run_starts(values), len(values))
        self._values = values[self._bounds[:-1]]

    def nearest(
        self, probes: pa.RecordBatch, radius: int, k: int
    ) -> Iterator[pa.RecordBatch]:
        batch_size = max(_PROBE_CELLS // len(self._ids), 1)
        for batch in (
            probes[start : start + batch_size]
            for start in range(0, len(probes), batch_size)
        ):
            codes = _code_matrix(batch)
            query_idx, row_idx = self.candidates(codes, radius)
            distance = np.bitwise_count(self._codes[row_idx] ^ codes[query_idx]).sum(
                axis=1, dtype=np.int64
            )
            hits = np.flatnonzero(distance <= batch["bound"].to_numpy()[query_idx])
            hits = hits[
                np.lexsort((self._ids[row_idx[hits]], distance[hits], query_idx[hits]))
            ]
            hits = hits[
                np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits])
                < k
            ]
            result_columns = [
                batch["code"].take(query_idx[hits]),
                self._ids[row_idx[hits]],
                distance[hits],
            ]
            yield pa.record_batch(result_columns, ["code", "id", "distance"])

    def candidates(
        self, codes: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and row indices of pairs whose segments differ in exactly `radius` bits."""
        values = self._values_of(codes)
        pairs = [np.zeros((2, 0), np.int64)]
        prefix_diff = (values ^ self._values[0]) >> self._own_bits << self._own_bits
        remaining_flips = radius - np.bitwise_count(prefix_diff).astype(np.int64)
        for num_flips in np.unique(remaining_flips[remaining_flips >= 0]).tolist():
            selected = np.flatnonzero(remaining_flips == num_flips)
            # One lookup costs about as much as scanning 16 of the shard's values.
            if 16 * math.comb(self._own_bits, num_flips) < len(self._values):
                lookup_keys = (values ^ prefix_diff)[selected, None] ^ _flip_masks(
                    self._own_bits, num_flips
                )
                buckets = np.searchsorted(self._values[:-1], lookup_keys)
                query_idx, probe_idx = np.nonzero(self._values[buckets] == lookup_keys)
                buckets = buckets[query_idx, probe_idx]
            else:
                query_idx, buckets = np.nonzero(
                    np.bitwise_count(values[selected, None] ^ self._values) == radius
                )
            pairs.append(np.stack([selected[query_idx], buckets]))
        query_idx, buckets = np.hstack(pairs)
        sizes = self._bounds[buckets + 1] - self._bounds[buckets]
        return np.repeat(query_idx, sizes), concat_ranges(self._bounds[buckets], sizes)

    def _values_of(self, codes: np.ndarray) -> np.ndarray:
        return (codes[:, self._word] >> self._shift).view(np.int64) & (
            1 << self._bits
        ) - 1


def _code_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["code"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)


def _flip_masks(width: int, num_flips: int) -> np.ndarray:
    """Return all `width`-bit masks with exactly `num_flips` bits set."""
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in combinations(range(width), num_flips)
        ],
        np.int64,
    )
