from itertools import combinations

import pyarrow as pa
import pytest

from tallyflow.llm import jaccard
from tallyflow.llm.arrays import PackedTexts, counts_to_offsets
from tallyflow.llm.components import connected_components
from tallyflow.llm.queries import jaccard_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text_bytes,
    generate_text,
    shingles,
    measure_peak_memory,
)
from tests.support import assert_rows_equal, data_dir, make_df, query_duckdb


def reference_similar_pairs(shingle_sets: dict, threshold_pct: int) -> dict:
    return {
        (a, b): overlap / (len(x) + len(y) - overlap)
        for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2)
        if (overlap := len(x & y))
        and 100 * overlap >= threshold_pct * (len(x) + len(y) - overlap)
    }


def reference_components(shingle_sets: dict, threshold_pct: int) -> list[tuple]:
    root = {doc_id: doc_id for doc_id in shingle_sets}
    edges = reference_similar_pairs(shingle_sets, threshold_pct)
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return [
        (doc_id, len(shingle_set), root[doc_id])
        for doc_id, shingle_set in shingle_sets.items()
    ]


def make_corpus() -> list:
    base_text = generate_text(1, 120)
    shared_passage = generate_text(2, 60)
    tokens = generate_text(3, 400).split()
    texts = [apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(120)]
    texts += [
        f"{generate_text(seed, 3 + seed % 12)} {shared_passage}"
        for seed in range(100, 160)
    ]
    texts += [" ".join(tokens[i : i + 100]) for i in range(290, 0, -7)]
    texts += [
        generate_text(seed, 1 + seed % 9, "ab")[: 4 * (seed % 9) + 1]
        for seed in range(60)
    ]
    texts += [
        generate_text(4, 30_000),
        apply_random_edits(generate_text(4, 30_000), 0, 50),
    ]
    # Boundary case: the two prefixes share 17 of 20 four-word shingles, exactly the 0.85 threshold.
    return [
        *texts,
        " ".join(tokens[:23]),
        " ".join(tokens[:20]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 30)])
def test_components_match_brute_force_when_clusters_span_many_tiles(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 2_000)
    texts = make_corpus()
    actual_df = jaccard.near_duplicates(
        make_documents_df(spark, texts), shingle_words=width, threshold=percent / 100
    )
    assert_rows_equal(
        actual_df,
        reference_components(
            {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)},
            percent,
        ),
    )


@pytest.mark.parametrize("tile_rows", [2_000, 5])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(jaccard, "_TILE_POSTINGS", tile_rows)
    monkeypatch.setattr(jaccard, "_TILE_DOCUMENTS", tile_rows)
    texts = make_corpus()
    pairs_df, canonical_ids_df = jaccard.find_similar_pairs(
        make_documents_df(spark, texts)
    )
    shingle_sets = {
        doc_id: frozenset(shingles(text, 5)) for doc_id, text in enumerate(texts)
    }
    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    assert_rows_equal(
        canonical_ids_df,
        [
            (doc_id, canonical_ids[shingle_set])
            for doc_id, shingle_set in shingle_sets.items()
            if shingle_set
        ],
    )
    expected = reference_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, 80
    )
    assert_rows_equal(
        pairs_df, [(*pair, similarity) for pair, similarity in expected.items()]
    )


def test_components_query_matches_brute_force(spark):
    rows = query_duckdb(data_dir("sf0.01"), "SELECT doc_id, text FROM documents")
    expected = reference_components(
        {doc_id: set(map(hash, shingles(text, 4))) for doc_id, text in rows}, 85
    )
    assert_rows_equal(jaccard_components(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize("step", [1, 7, 500])
@pytest.mark.parametrize("width", [1, 5])
def test_shingle_sets_are_independent_of_chunk_size(width, step):
    sparse_texts = [
        " " * 900,
        f"few{' ' * 900}words ",
        generate_text(2, 5),
        generate_text(3, 6),
    ]
    texts = PackedTexts.of(
        pa.array([generate_text(1, 300), *EDGE_CASE_TEXTS, *sparse_texts])
    )
    actual = texts.shingle_sets(width, step)
    expected = texts.shingle_sets(width)
    assert [hashes.tolist() for hashes in actual] == [
        hashes.tolist() for hashes in expected
    ]


def test_compares_50_mb_text_in_bounded_memory():
    data = generate_text_bytes(50_000_000)

    def compute_overlaps():
        (hashes,) = PackedTexts(data, counts_to_offsets([len(data)])).shingle_sets(5)
        return len(hashes), jaccard._TileIndex([hashes]).overlaps(hashes[1:])

    (n_shingles, overlaps), peak_bytes = measure_peak_memory(compute_overlaps)
    assert (
        n_shingles > 6_000_000
        and overlaps.tolist() == [n_shingles - 1]
        and peak_bytes < 33 * n_shingles
    )


def test_handles_duplicate_and_null_ids(spark):
    docs_df = make_documents_df(
        spark, ["a b", "a b", "a b", "c d", "c d", "a b"], [5, 5, 7, 7, 9, None]
    )
    assert_rows_equal(
        jaccard.near_duplicates(docs_df),
        [(5, 1, 5), (5, 1, 5), (7, 1, 5), (7, 1, 5), (9, 1, 5), (None, 1, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.near_duplicates(make_documents_df(spark, [])).count() == 0


def test_long_path_forms_one_component(spark):
    nodes = [(7 * i) % 101 for i in range(101)]
    edges_df = make_df(
        spark, "a long, b long", [*zip(nodes, nodes[1:]), (200, 201), (300, 300)]
    )
    assert_rows_equal(
        connected_components(edges_df),
        [*((node, 0) for node in nodes), (200, 200), (201, 200)],
    )
