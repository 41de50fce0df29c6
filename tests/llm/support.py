"""Small test corpora and pure-Python reference implementations of the shared definitions. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
import tracemalloc
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "one  TWO",
    "ÉÉ éé x \x00 y\x0bz",
    "漢字😀" * 150,
    "a" * 3000,
    "ab " * 700,
    "12 - 34",
]


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(text)
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def generate_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def generate_text_bytes(size: int) -> np.ndarray:
    """Generate `size` bytes of random words averaging about six letters each."""
    return np.frombuffer(f"{string.ascii_lowercase}     ".encode(), np.uint8)[
        np.random.default_rng(0).integers(31, size=size, dtype=np.uint8)
    ]


def measure_peak_memory(func: Callable[[], object]) -> tuple:
    """Call `func` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(tokens))
        tokens[i : i + rng.randint(0, 1)] = rng.choice(
            [[], [f"edit{rng.randrange(5)}"]]
        )
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that collide with the operators' column names."""
    df = make_df(
        spark, "doc_id long, text string", zip(ids or range(len(texts)), texts)
    )
    colliding_columns = (
        "id",
        "size",
        "key",
        "version",
        "spans",
        "kept",
        "row",
        "score",
        "rejected",
        "_0",
        "`a.b`",
    )
    return df.repartition(3).selectExpr(
        "*", *(f"'mine' AS {name}" for name in colliding_columns)
    )
