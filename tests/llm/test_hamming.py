import random

import pytest
from pyspark.sql.functions import col

from tallyflow.llm.hamming import nearest_codes, sign_code
from tallyflow.llm.queries import hamming_neighbours
from tests.support import assert_rows_equal, data_dir, make_df, query_duckdb, work_of

CODE_SCHEMA = "id long, code array<bigint>, distance string"


def nearest(queries: list, candidates: list, k: int) -> list[tuple]:
    def hamming_distance(left: list, right: list) -> int:
        return sum(((a ^ b) % 2**64).bit_count() for a, b in zip(left, right))

    return [
        (query_id, rank, neighbour_id, distance)
        for query_id, code in queries
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                (hamming_distance(code, other), other_id)
                for other_id, other in candidates
                if len(other) == len(code)
            )[:k],
            1,
        )
    ]


@pytest.mark.parametrize(("k", "shard_rows"), [(1, 1000), (10, 100)])
def test_neighbours_match_brute_force_with_duplicates_ties_and_mixed_lengths(
    spark, k, shard_rows
):
    rng = random.Random(0)
    codes = [
        [rng.getrandbits(64) - 2**63 for _ in range(1 + i % 2)] for i in range(500)
    ]
    codes += (
        [codes[0]] * 200
        + [[codes[0][0] ^ 1 << bit] for bit in range(63)]
        + [[0, 0, 0], [-1, -1, -1]]
    )
    rows = list(zip(rng.sample(range(-500, 500), len(codes)), codes))
    invalid_rows = [(None, [1]), (900, None), (901, []), (902, [None])]
    codes_df, queries_df = (
        make_df(spark, CODE_SCHEMA, [(*row, "mine") for row in data * 2 + invalid_rows])
        for data in (rows, rows[::4])
    )
    assert_rows_equal(
        nearest_codes(queries_df, codes_df, k, shard_rows=shard_rows),
        nearest(rows[::4], rows, k),
    )


def test_queries_on_clustered_codes_terminate_early_and_probe_few_shards(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(63) for _ in range(1_000)]
    rows = list(
        enumerate(
            [centre ^ 1 << rng.randrange(63)] for centre in centres for _ in range(4)
        )
    )
    codes_df, queries_df = (
        make_df(spark, CODE_SCHEMA, [(*row, None) for row in data])
        for data in (rows, rows[::8])
    )
    rows_shuffled = []
    expected = nearest(rows[::8], rows, 3)
    for shard_rows in (1 << 18, 16):
        with work_of(spark) as metrics:
            assert_rows_equal(
                nearest_codes(queries_df, codes_df, 3, shard_rows=shard_rows), expected
            )
        rows_shuffled.append(metrics.rows_shuffled)
    # With 256 shards per segment, replicating the 500 queries to every shard would shuffle 640,000 rows.
    assert rows_shuffled[1] < rows_shuffled[0] + 20_000


def test_returns_no_neighbours_when_either_input_is_empty(spark):
    empty_df = make_df(spark, CODE_SCHEMA, [])
    single_row_df = make_df(spark, CODE_SCHEMA, [(1, [1], None)])
    assert (
        nearest_codes(empty_df, single_row_df).count()
        == nearest_codes(single_row_df, empty_df).count()
        == 0
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors_df = make_df(
        spark,
        "v array<float>",
        [([1.0, 0.0, None, float("nan"), 2.0],), ([1.0] * 65,), ([],), (None,)],
    )
    assert_rows_equal(
        vectors_df.select(sign_code(col("v"))),
        [([0b10001],), ([-1, 1],), (None,), (None,)],
    )


def test_neighbours_query_matches_brute_force(spark):
    vectors = query_duckdb(
        data_dir("sf0.01"), "SELECT vec_id, embedding FROM embeddings"
    )
    rows = [
        (vec_id, [int("".join("01"[value > 0] for value in vector), 2)])
        for vec_id, vector in vectors
    ]
    expected = nearest([row for row in rows if row[0] % 50 == 0], rows, 10)
    assert_rows_equal(hamming_neighbours(spark, data_dir("sf0.01")), expected)
