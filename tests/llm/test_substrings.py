import hashlib
import random
import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.llm import chunk_dedup
from tallyflow.llm.arrays import PackedTexts, counts_to_offsets
from tallyflow.llm.chunk_dedup import chunk_bounds, remove_repeated_chunks
from tallyflow.llm.queries import suffix_array_dedup
from tallyflow.llm.suffix_array import permuted_common_prefixes, suffix_array
from tallyflow.llm.suffix_dedup import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text_bytes,
    generate_text,
    measure_peak_memory,
    words,
)
from tests.support import assert_rows_equal, data_dir, query_duckdb, collect_rows


def reference_remove_repeats(texts: list, length: int) -> list[tuple]:
    """Count every window and return each text's size, removed byte count, removed span count and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[pos : pos + length])
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            if window_counts[hash(data[pos : pos + length])] > 1:
                removed_mask[pos : pos + length] = True
        span_count = sum(is_removed for is_removed, _ in groupby(removed_mask.tolist()))
        results.append(
            (
                len(data),
                int(removed_mask.sum()),
                span_count,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def reference_deduplicate_passages(texts: list, passage_words: int) -> list[str]:
    """Remove previously seen sequences of `passage_words` words, including their trailing whitespace."""
    seen, results = set(), []
    for text in texts:
        tokens, removed_positions = words(text), set()
        for pos in range(len(tokens) - passage_words + 1):
            passage_hash = hash(tuple(tokens[pos : pos + passage_words]))
            removed_positions.update(
                range(pos, pos + passage_words) if passage_hash in seen else ()
            )
            seen.add(passage_hash)
        parts = re.findall(r"(?a)\A\s*|\S+\s*", text or "")
        results.append(
            "".join(
                part
                for pos, part in enumerate(parts, -1)
                if pos not in removed_positions
            )
        )
    return results


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 30))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, repeats):
    text = bytes([*symbols * repeats, 0])
    array = np.frombuffer(text, np.uint8).astype(np.uint16)
    suffixes = suffix_array(array)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    previous, lcp = permuted_common_prefixes(array, suffixes)
    assert lcp[:-1].tolist() == [
        len(commonprefix([text[pos:], text[prev_pos:]]))
        for pos, prev_pos in enumerate(previous[:-1])
    ]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(400, 1 << 19), (400, 300), (24, 200)]
)
def test_remove_repeats_matches_reference_even_with_split_anchors(
    spark, length, shard_bytes
):
    base = generate_text(1, 400)
    passage = generate_text(2, 90)
    source = generate_text(3, 200)
    texts = [apply_random_edits(base, seed, seed % 5) for seed in range(12)]
    texts += [
        f"{generate_text(seed, 70)} {passage} {generate_text(-seed - 99, seed)}"
        for seed in range(10, 50)
    ]
    texts += [
        f"<{source[:length]}>",
        f"[{source[:length]}]",
        f"({source[500 : 499 + length]})",
        source[500 : 499 + length],
    ]
    texts += [
        source[900:1000],
        source[1000:1100],
        source[900:1100] + "é",
        generate_text(5, 80) * 2,
        generate_text(6, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    result_df = remove_repeats(
        make_documents_df(spark, texts), length=length, shard_bytes=shard_bytes
    )
    summary_df = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed_spans)", "kept", "version"
    )
    assert_rows_equal(
        summary_df,
        [
            (doc_id, *row, "mine")
            for doc_id, row in enumerate(reference_remove_repeats(texts, length))
        ],
    )


@pytest.mark.parametrize(("count", "shard_bytes"), [(50, 1 << 19), (8, 60)])
def test_passage_dedup_keeps_only_first_occurrence(spark, count, shard_bytes):
    base = generate_text(1, 400)
    passage = generate_text(2, count, "ab")
    short_passage = generate_text(3, count - 1)
    texts = [apply_random_edits(base, seed, seed % 5) for seed in range(12)]
    texts += [f" \n{passage}", passage.upper().replace(" ", "\t ")]
    texts += [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed - 99, 9)} {short_passage}"
        for seed in range(10, 40)
    ]
    texts += [
        f"{generate_text(5, 80)} " * 3,
        generate_text(6, 60_000),
        f"a {generate_text(6, 60_000)} z",
        *EDGE_CASE_TEXTS,
    ]
    result_df = remove_repeats(
        make_documents_df(spark, texts),
        length=2_000,
        passage_words=count,
        shard_bytes=shard_bytes,
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "string(passage_kept)"),
        enumerate(reference_deduplicate_passages(texts, count)),
    )


@pytest.mark.parametrize("operator", [remove_repeats, remove_repeated_chunks])
def test_null_id_texts_are_distinguished_despite_hash_collision(spark, operator):
    digest_expr = " || ".join(f"sha2(concat(id, '{letter}'), 512)" for letter in "abcd")
    candidates_df = spark.range(300_000).selectExpr(f"{digest_expr} AS text")
    colliding_hash = (
        candidates_df.groupBy(F.hash("text").alias("hash"))
        .count()
        .where("count = 2")
        .first()
        .hash
    )
    unique_text, duplicate_text = (
        row.text
        for row in candidates_df.where(F.hash("text") == colliding_hash).collect()
    )
    result_df = operator(
        make_documents_df(
            spark, [duplicate_text, duplicate_text, unique_text], [1, None, None]
        )
    ).where("doc_id IS NULL")
    assert_rows_equal(result_df.select("n_removed"), [(0,), (len(duplicate_text),)])


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    texts = [
        generate_text(1, 99),
        generate_text(1, 99),
        generate_text(2, 99),
        generate_text(3, 99),
        "x" + generate_text(3, 99),
    ]
    ids = [1, 1, 1, None, None]
    result_df = remove_repeats(
        make_documents_df(spark, texts, ids), keep=["doc_id"]
    ).select("doc_id", "kept")
    assert_rows_equal(
        result_df,
        [
            (doc_id, row[3])
            for doc_id, row in zip(ids, reference_remove_repeats(texts, 400))
        ],
    )


def test_suffix_array_dedup_query_matches_reference(spark):
    ids, texts = zip(
        *query_duckdb(
            data_dir("sf0.01"), "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
    )
    expected = [
        (
            doc_id,
            *row[:3],
            hashlib.sha256(row[3]).hexdigest(),
            text,
            row[0] - len(text.encode()),
        )
        for doc_id, row, text in zip(
            ids,
            reference_remove_repeats(texts, 400),
            reference_deduplicate_passages(texts, 50),
        )
    ]
    assert_rows_equal(suffix_array_dedup(spark, data_dir("sf0.01")), expected)


def split_into_chunks(*texts: str) -> list[str]:
    batch = PackedTexts.of(pa.array(texts))
    return [
        chunk.decode()
        for chunk in PackedTexts(batch.data, chunk_bounds(batch, 24))
        .column()
        .to_pylist()
    ]


def test_chunking_is_shift_resistant_and_independent_of_adjacent_texts():
    text = generate_text(1, 2_000, "abcdé漢")
    chunks = split_into_chunks(text)
    assert "".join(chunks) == text
    assert split_into_chunks("before", text, "after") == ["before", *chunks, "after"]
    assert (
        len(
            set(chunks)
            - set(split_into_chunks(f"x{text[:5000]} inserted {text[5000:]}"))
        )
        <= 6
    )


def reference_deduplicate_substrings(texts: list, length: int = 96) -> list[str]:
    """Remove previously seen byte windows, preserving partially covered words and characters."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = np.zeros(len(data), bool)
        removed_mask = np.zeros(len(data), bool)
        end = 0
        for pos in range(len(data) - length + 1):
            duplicate_mask[pos : pos + length] |= data[pos : pos + length] in seen
            seen.add(data[pos : pos + length])
        char_bounds = {pos for pos in range(len(data)) if data[pos] & 0xC0 != 0x80} | {
            len(data)
        }
        word_starts = {
            pos + 1 for pos in range(len(data)) if data[pos : pos + 1].isspace()
        } | {0, len(data)}
        word_bounds = word_starts | {
            pos for pos in range(len(data)) if data[pos : pos + 1].isspace()
        }
        for is_duplicate, run in groupby(duplicate_mask.tolist()):
            start, end = end, end + len(list(run))
            if is_duplicate:
                head = set(range(start, start + 24))
                tail = set(range(end, end - 24, -1))
                removed_mask[
                    min(head & word_starts or head & char_bounds) : max(
                        tail & word_bounds or tail & char_bounds
                    )
                ] = True
        results.append(np.frombuffer(data, np.uint8)[~removed_mask].tobytes().decode())
    return results


def test_chunk_dedup_matches_reference(spark):
    passage = generate_text(1, 55)
    texts = [
        f"{generate_text(seed, 40)} {passage} {generate_text(seed + 500, 30)}"
        for seed in range(10, 40)
    ]
    texts += [
        generate_text(2, 100),
        generate_text(2, 100),
        f"{generate_text(3, 90)} {generate_text(3, 90)}",
        generate_text(4, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(seed, 50)} {generate_text(5, 12)}" for seed in range(600, 605)
    ]
    expected = [
        (doc_id, text, "mine")
        for doc_id, text in enumerate(reference_deduplicate_substrings(texts))
    ]
    assert_rows_equal(
        remove_repeated_chunks(make_documents_df(spark, texts)).select(
            "doc_id", "text", "kept"
        ),
        expected,
    )

    changed = [
        text != (original or "") for (_, text, _), original in zip(expected, texts)
    ]
    assert changed[:34] == [False, *[True] * 29, False, True, True, False] and not any(
        changed[-5:]
    )


def test_removes_repeated_51_word_passages_and_empties_exact_duplicates(spark):
    passages = [generate_text(seed, 51) for seed in range(300)]
    first_texts = [
        f"{generate_text(i + 1_000, 30)} {passage} {generate_text(i + 2_000, 30)}"
        for i, passage in enumerate(passages)
    ]
    second_texts = [
        f"{generate_text(i + 3_000, 30)} {passage} {generate_text(i + 4_000, 30)}"
        for i, passage in enumerate(passages)
    ]
    result_df = remove_repeated_chunks(
        make_documents_df(spark, first_texts + second_texts + first_texts)
    ).orderBy("doc_id")
    deduplicated = [text for (text,) in collect_rows(result_df.select("text"))]
    assert deduplicated[:300] == first_texts and not any(deduplicated[600:])
    assert not any(
        passage in text for passage, text in zip(passages, deduplicated[300:])
    )


def test_repeated_passages_of_short_words_are_fully_removed(spark):
    rng = random.Random(1)
    passages = [
        " ".join(generate_text(rng.random(), 1)[: 1 + i % 3] for _ in range(51))
        for i in range(300)
    ]
    first_texts = [
        f"{generate_text(i + 1_000, 30)}1 {passage} 1{generate_text(i + 2_000, 30)}"
        for i, passage in enumerate(passages)
    ]
    contexts = [
        (f"{generate_text(i + 3_000, 30)}2", f"2{generate_text(i + 4_000, 30)}")
        for i in range(300)
    ]
    second_texts = [
        f"{prefix} {passage} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages)
    ]
    result_df = remove_repeated_chunks(
        make_documents_df(spark, first_texts + second_texts)
    ).select("doc_id", "text")
    assert_rows_equal(
        result_df, list(enumerate(first_texts + [" ".join(pair) for pair in contexts]))
    )


@pytest.mark.parametrize("length", [96, 30])
def test_overlapping_excerpts_and_near_duplicates_match_reference(spark, length):
    rng = random.Random(2)
    sources = [
        generate_text(1, 400, "abé漢"),
        generate_text(2, 300, "é漢😀").replace(" ", ""),
        "ab c " * 300,
    ]
    texts = [apply_random_edits(sources[0], seed, 6) for seed in range(5)]
    for _ in range(120):
        excerpts = [
            (rng.choice(sources), rng.randrange(1_200), rng.randrange(20, 130))
            for _ in range(3)
        ]
        texts.append(
            "".join(source[pos : pos + size] for source, pos, size in excerpts)
        )
    result_df = remove_repeated_chunks(
        make_documents_df(spark, texts), min_run_bytes=length
    ).select("doc_id", "text")
    assert_rows_equal(
        result_df, list(enumerate(reference_deduplicate_substrings(texts, length)))
    )


def test_passages_spanning_step_boundaries_match_reference(spark):
    step = chunk_dedup._STEP_BYTES
    long_text = generate_text(1, 100_000)
    excerpts_before, excerpts_after = (
        [long_text[pos : pos + 130] for pos in range(end - 9_000, end + 200, 90)]
        for end in (step, 2 * step)
    )
    texts = [
        *excerpts_before[::2],
        long_text,
        *excerpts_after,
        f"shifted {apply_random_edits(long_text, 2, 300)}",
        generate_text(3, 30_000) * 4,
    ]
    result_df = remove_repeated_chunks(make_documents_df(spark, texts)).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        result_df, list(enumerate(reference_deduplicate_substrings(texts)))
    )


@pytest.mark.parametrize("period", [50_000_000, 1_000_000])
def test_50_mb_text_is_searched_in_bounded_memory(period):
    data = np.resize(generate_text_bytes(period), 50_000_000)
    empty = np.zeros(0, np.int64)
    texts = PackedTexts(data, counts_to_offsets([len(data)]))
    (starts, ends), peak_bytes = measure_peak_memory(
        lambda: chunk_dedup._finalize_spans(texts, empty, empty, 24, 96)
    )
    assert 0 <= len(data) - period - (
        ends - starts
    ).sum() < 24 and peak_bytes < 6 * len(data)


def test_overlapping_matches_below_min_length_are_not_removed(spark):
    text = generate_text(1, 200)
    texts = [*(text[max(pos, 0) : pos + 95] for pos in range(-94, len(text))), text]
    assert (
        remove_repeated_chunks(make_documents_df(spark, texts))
        .where("n_removed > 0")
        .isEmpty()
    )


def test_single_repeated_word_is_deduplicated(spark):
    result_df = remove_repeated_chunks(
        make_documents_df(spark, ["Echo " * 2_000, "é" * 9_000])
    )
    assert all(
        0 < len(text) < 120 for (text,) in collect_rows(result_df.select("text"))
    )


def test_rows_with_same_id_are_not_deduplicated_against_each_other(spark):
    text = generate_text(1, 80)
    result_df = remove_repeated_chunks(
        make_documents_df(spark, [text] * 3, [4, 4, None]), keep=["doc_id"]
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"), [(4, text), (4, text), (None, "")]
    )


@pytest.mark.parametrize("operator", [remove_repeats, remove_repeated_chunks])
@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_removes_nothing_from_empty_or_null_input(spark, operator, texts):
    assert collect_rows(
        operator(make_documents_df(spark, texts)).select("n_removed")
    ) == [(0,)] * len(texts)
