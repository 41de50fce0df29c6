"""Prefilter rows, without shuffling them, against a key set that is too large to broadcast.

Implements a split-block Bloom filter (Putze, Sanders and Singler) stored as a DataFrame. A key's hash selects one
row (the block) and one bit in each of its eight words. The filter is therefore built with one aggregation and probed
with one broadcast join, both in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyflow.operators.skew import BROADCAST_BYTES, key_hash_sql

_WORDS_PER_BLOCK = 8
# The false positive rate is about 0.1% at 16 bits per key and about one third at 4 bits per key.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 32, 128
# Each Spark row needs two extra words: one for the null bitmap and one for the block index.
_BLOCK_BYTES = 8 * (_WORDS_PER_BLOCK + 2)


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over keys, including null keys. It allows false positives but no false negatives."""

    blocks: DataFrame
    block_count: int
    hash_sql: str

    @classmethod
    def of(
        cls,
        keys_df: DataFrame,
        keys: Sequence[str],
        key_count: int,
        max_bytes: int = BROADCAST_BYTES,
    ) -> KeyFilter | None:
        """Build a filter sized for `key_count` rows, or return None if `max_bytes` is too small for it to be selective.

        An inaccurate count only affects the false positive rate. `keys_df` is recomputed for each plan that uses
        the filter, and its key types must be at least as wide as those of the filtered rows.
        """
        block_count = min(key_count // _KEYS_PER_BLOCK + 1, max_bytes // _BLOCK_BYTES)
        if key_count >= block_count * _MOST_KEYS_PER_BLOCK:
            return None
        hash_sql = key_hash_sql(keys_df, keys)
        words = (
            expr(f"bit_or({mask}) AS {word}") for word, mask in _bits("_hash").items()
        )
        hashes = keys_df.selectExpr(f"{hash_sql} AS _hash")
        blocks = hashes.groupBy(
            expr(_block_index_sql("_hash", block_count)).alias("_filter_block")
        ).agg(*words)
        return cls(blocks, block_count, hash_sql)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the key set."""
        return self._probed(df, "left_semi")

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by `candidates`, whose keys are definitely not in the key set."""
        return self._probed(df, "left_anti")

    def _probed(self, df: DataFrame, how: str) -> DataFrame:
        in_block = (
            f"{_block_index_sql(self.hash_sql, self.block_count)} = _filter_block"
        )
        bits_set = (
            f"({word} & {mask}) != 0" for word, mask in _bits(self.hash_sql).items()
        )
        return df.join(
            broadcast(self.blocks), expr(" AND ".join([in_block, *bits_set])), how
        )


def _block_index_sql(hash_sql: str, block_count: int) -> str:
    # Rehash for the block index, because the bit masks consume most of the original hash.
    return f"pmod(xxhash64({hash_sql}), {block_count})"


def _bits(hash_sql: str) -> dict[str, str]:
    return {
        f"_filter_word_{i}": f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    }
