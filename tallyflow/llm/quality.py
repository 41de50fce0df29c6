"""Text quality classifier using cosine-weighted k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is represented by hashed term counts of three kinds: words, character trigram shapes, and repetition
features (consecutive duplicate words and recurring word trigrams). Terms are weighted by corpus-wide inverse document
frequency (IDF) and projected onto the leading singular vectors of the labelled examples (Deerwester et al.).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tallyflow.functions.columns import column
from tallyflow.llm.arrays import HASH_MULTIPLIER, PackedTexts
from tallyflow.llm.tasks import count_cells, with_text_columns
from tallyflow.storage import spill

_WORD_BITS, _SHAPE_BITS, _RECURRENCES = 11, 10, 8
_TERM_KIND_OFFSETS = np.cumsum(
    [0, 1 << _WORD_BITS, 1 << _SHAPE_BITS, _RECURRENCES + 1]
).tolist()
NUM_TERMS = _TERM_KIND_OFFSETS[-1]

# Map each byte to its shape class: uppercase letter, other letter or digit. Whitespace and punctuation are unchanged.
_SHAPES = np.arange(256, dtype=np.uint32)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")

_BLOCK_ROWS = 256
_SEGMENT_BYTES = 1 << 18
_QUANTIZATION_SCALE = 2.0**24
_POWER_ITERATIONS = 4
# Cosine similarities are tightly clustered in the latent space, so raise them to this power to weight the votes.
SHARPNESS = 8


class QualityModel(NamedTuple):
    """IDF `weights`, the latent-space `basis`, and the training examples' unit `vectors` and `labels`."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Project rows of term counts to unit vectors. A text with no terms maps to the zero vector."""
        return _normalize_rows(_tf_idf(counts, self.weights) @ self.basis)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's nearest examples, weighted by positive cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosines = vectors @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        query_idx, example_idx = np.nonzero(
            (cosines >= np.partition(cosines, kth)[:, [kth]]) & (cosines > 0)
        )
        weight = cosines[query_idx, example_idx] ** SHARPNESS
        votes, total = (
            np.bincount(query_idx, w, len(vectors))
            for w in (weight * self.labels[example_idx], weight)
        )
        return np.divide(
            votes, total, out=np.full(len(vectors), self.labels.mean()), where=total > 0
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 5_000,
    dimensions: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the latent space and embed the training examples. `labels` maps ids in `docs` to 1 (good) or 0.

    IDF is computed over all of `docs`. At most `max_examples` labelled texts are sampled by id hash, which
    bounds the data collected to the driver and later broadcast. Duplicate texts are merged into one example
    with their mean label, as are multiple labels for one id. Labels other than 0 and 1, null ids and ids
    with no matching document are ignored.
    """
    if max_examples < 1 or dimensions < 1:
        raise ValueError("max_examples and dimensions must be at least 1")
    texts = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )

    def iter_document_terms(batch: PackedTexts) -> Iterator[np.ndarray]:
        # The extra index after the last term holds the document count.
        yield np.full(len(batch.offsets) - 1, NUM_TERMS)
        yield from (np.nonzero(counts)[1] for counts in term_counts(batch))

    doc_freqs = count_cells(texts.select("text"), iter_document_terms, NUM_TERMS + 1)
    idf = 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))

    def pack_counts(batch: PackedTexts) -> list:
        return [
            [
                row.tobytes()
                for counts in term_counts(batch)
                for row in counts.astype(np.int32)
            ]
        ]

    doc_labels = labels.select(
        column(id_col).cast("long").alias("id"),
        column(label_col).try_cast("double").alias("label"),
    )
    doc_labels = (
        doc_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    sample = spill(
        doc_labels.join(texts.select("id").distinct(), "id")
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    examples = with_text_columns(
        texts.join(broadcast(sample), "id"),
        col("text"),
        pack_counts,
        "terms binary",
        ["label"],
    )
    examples = examples.groupBy("terms").agg(F.round(avg("label"), 9).alias("label"))
    examples = (
        spill(examples.orderBy(xxhash64("terms")).limit(max_examples))
        .toArrow()
        .sort_by("terms")
    )

    counts = (
        PackedTexts.of(examples["terms"].combine_chunks())
        .data.view(np.int32)
        .reshape(-1, NUM_TERMS)
    )
    blocks = np.split(counts, range(_BLOCK_ROWS, len(counts), _BLOCK_ROWS))
    model = QualityModel(
        idf,
        _fit_latent_basis(blocks, idf, dimensions),
        counts[:0],
        examples["label"].to_numpy(),
    )
    return model._replace(
        vectors=np.concatenate([model.embed(block) for block in blocks])
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    neighbours: int = 10,
    threshold: float = 0.5,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: all) with a `score` in [0, 1] and `predicted`, 1 if `score >= threshold`.

    The model is broadcast and each block of texts is compared against all examples, so the nearest-neighbour
    search is exact and requires no shuffle. All examples tied for the k-th neighbour vote. Scores depend only on
    the text, so duplicate rows get the same score. A text similar to no example, such as a null or empty one,
    gets the mean training label; with no examples, every text gets 0.5. Very long texts are processed in full,
    in segments to bound memory.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be at least 1")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(batch: PackedTexts) -> list:
        local_model = QualityModel(*broadcast_model.value)
        scores = np.concatenate(
            [
                local_model.vote(local_model.embed(counts), neighbours)
                for counts in term_counts(batch)
            ]
        )
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_text_columns(
        docs, column(text_col), score_batch, "score double, predicted int", keep
    )


def term_counts(texts: PackedTexts) -> Iterator[np.ndarray]:
    """Yield row blocks of the document-term matrix. Counts for a long text are summed over its segments."""
    for start in range(0, len(texts.offsets) - 1, _BLOCK_ROWS):
        block = PackedTexts(texts.data, texts.offsets[start : start + _BLOCK_ROWS + 1])
        counts = np.zeros((len(block.offsets) - 1, NUM_TERMS), np.int64)
        for rows, segments in block.segments(_SEGMENT_BYTES):
            counts[rows] += _segment_counts(segments)
        yield counts


def _segment_counts(texts: PackedTexts) -> np.ndarray:
    def get_rows_and_trigram_mask(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets))
        return rows, rows[2:] == rows[:-2]

    words, word_offsets = texts.word_hashes()
    word_rows, word_mask = get_rows_and_trigram_mask(word_offsets)
    trigram_ids = pd.factorize(
        (
            ((words[:-2] * HASH_MULTIPLIER + words[1:-1]) * HASH_MULTIPLIER + words[2:])
            * HASH_MULTIPLIER
            + word_rows[2:]
        )[word_mask]
    )[0]
    frequency_buckets = (
        np.minimum(np.frexp(np.bincount(trigram_ids))[1], _RECURRENCES)[trigram_ids] - 1
    )
    repeats_previous = (words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1])

    shapes = _SHAPES[texts.data]
    shapes = (shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]) * np.uint32(
        HASH_MULTIPLIER >> 32
    ) >> 32 - _SHAPE_BITS
    byte_rows, byte_mask = get_rows_and_trigram_mask(texts.offsets)
    flat_idx = [
        word_rows * NUM_TERMS + (words >> 64 - _WORD_BITS).astype(np.uint32),
        (byte_rows[2:] * NUM_TERMS + _TERM_KIND_OFFSETS[1] + shapes)[byte_mask],
        word_rows[2:][word_mask] * NUM_TERMS
        + _TERM_KIND_OFFSETS[2]
        + frequency_buckets.astype(np.uint32),
        word_rows[1:][repeats_previous] * NUM_TERMS
        + _TERM_KIND_OFFSETS[2]
        + _RECURRENCES,
    ]
    return np.bincount(
        np.concatenate(flat_idx), minlength=(len(texts.offsets) - 1) * NUM_TERMS
    ).reshape(-1, NUM_TERMS)


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize the rows, then quantize them so that dot products are exact and independent of block boundaries."""
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return (
        np.rint(rows * (_QUANTIZATION_SCALE / np.where(norms > 0, norms, 1)))
        / _QUANTIZATION_SCALE
    )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute sqrt(TF) * IDF, L2-normalizing each kind of term separately so that text length has no effect."""
    return np.hstack(
        [
            _normalize_rows(group)
            for group in np.split(
                np.sqrt(counts) * idf, _TERM_KIND_OFFSETS[1:-1], axis=1
            )
        ]
    )


def _fit_latent_basis(
    blocks: list[np.ndarray], idf: np.ndarray, dimensions: int
) -> np.ndarray:
    """Compute the leading right singular vectors of the TF-IDF matrix by subspace iteration (Halko et al.)."""

    def multiply_by_gram_matrix(basis: np.ndarray) -> np.ndarray:
        return sum(
            rows.T @ (rows @ basis)
            for rows in (_tf_idf(block, idf) for block in blocks)
        )

    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, min(2 * dimensions, NUM_TERMS))
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(multiply_by_gram_matrix(basis)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply_by_gram_matrix(basis))
    top_idx = np.flatnonzero(eigenvalues > 1e-9)[::-1][:dimensions]
    return _normalize_rows((basis @ eigenvectors[:, top_idx]).T).T
