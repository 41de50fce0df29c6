import hashlib
import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyflow.llm.arrays import PackedTexts
from tallyflow.llm.bpe import BpeTokenizer, decode_documents, encode_documents
from tallyflow.llm.queries import bpe_round_trip
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows_equal, data_dir, make_df, query_duckdb

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "a",
    "the",
    "ing",
    "Σ",
    "İ",
    "é",
    "́",
    ".",
    "!",
    "7",
    " ",
    "<|endoftext|>",
]


@cache
def both(name: str) -> tuple[BpeTokenizer, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return BpeTokenizer(path), Tokenizer.from_file(path)


def expected(name: str, text: str | None) -> tuple[list[int], str]:
    reference_tokenizer = both(name)[1]
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    tokenizer = both(name)[0]
    ids = tokenizer.encode(PackedTexts.of(pa.array(texts)))
    decoded = tokenizer.decode(ids.values.to_numpy(), ids.offsets.to_numpy())
    assert list(zip(ids.to_pylist(), decoded)) == [
        expected(name, text) for text in texts
    ]


def test_token_pair_is_compatible_iff_reencoding_preserves_it():
    merges = both(TOKENIZER_FILES[1])[0].merges

    def expand_token(token: int) -> list[int]:
        return (
            [token]
            if merges.rank[token] < 0
            else expand_token(merges.left[token]) + expand_token(merges.right[token])
        )

    left_ids, right_ids = np.random.default_rng(0).integers(0, 2_000, (2, 3_000))
    reencoded = [
        [
            token
            for token in merges._merge_by_heap(expand_token(a) + expand_token(b))
            if token >= 0
        ]
        for a, b in zip(left_ids, right_ids)
    ]
    is_compatible = merges.compatible(left_ids, right_ids)
    assert (
        is_compatible.tolist()
        == [ids == [a, b] for ids, a, b in zip(reencoded, left_ids, right_ids)]
        and 0 < is_compatible.mean() < 1
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_and_decodes_edge_case_documents(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 4_000).replace(" ", ""),
    ]
    tokenizer = both(name)[0]
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, texts), tokenizer), tokenizer
    )
    actual_df = decoded_df.select("doc_id", "token_ids", "decoded_text", "_0")
    assert_rows_equal(
        actual_df,
        [(doc_id, *expected(name, text), "mine") for doc_id, text in enumerate(texts)],
    )
    assert encode_documents(make_documents_df(spark, []), tokenizer).count() == 0


def test_decoding_skips_null_and_unknown_ids(spark):
    df = make_df(spark, "token_ids array<int>", [(None,), ([None, 10**6, -1, 0],)])
    assert_rows_equal(
        decode_documents(df, both(TOKENIZER_FILES[1])[0]).select("decoded_text"),
        [("",), ("!",)],
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"model": {"type": "WordPiece", "vocab": {}}, "decoder": None})
    )
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(str(tmp_path / "other.json"))


def test_round_trip_query_matches_reference_tokenizer(spark):
    expected_rows = []
    for doc_id, text in query_duckdb(
        data_dir("sf0.001"), "SELECT doc_id, text FROM documents"
    ):
        ids, decoded = expected(TOKENIZER_FILES[0], text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected_rows.append((doc_id, len(ids), *digests))
    assert_rows_equal(bpe_round_trip(spark, data_dir("sf0.001")), expected_rows)
