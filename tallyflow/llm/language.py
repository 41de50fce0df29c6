"""Language identification using interpolated Kneser-Ney character n-gram models, with calibrated outlier rejection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tallyflow.functions.columns import column
from tallyflow.llm.arrays import (
    HASH_MULTIPLIER,
    PackedTexts,
    counts_to_offsets,
    concat_ranges,
    run_sums,
)
from tallyflow.llm.tasks import BatchIterator, map_text_batches, with_text_columns
from tallyflow.sources.reports import create_local_dataframe
from tallyflow.storage import spill

UNDETERMINED = "und"
_SPACE = 32
_LETTERS = 150_000  # Approximate number of Unicode letters; unigrams back off to a uniform distribution over them.
_SLICE_BYTES = 3 << 18
_CALIBRATION_FOLDS = 16
_MIN_REJECTION_LIMIT = 8.0
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


class _HashLookup(NamedTuple):
    """Lookup table that uses binary search over sorted hash keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class LanguageModels:
    """Discounted n-gram probabilities and context back-off weights for each language and order.

    A text is rejected if its cross-entropy exceeds the language's median (`usual`) by more than
    `limit` times `spread`, adjusted for text length.
    """

    languages: list[str]
    order: int
    tables: list[list[tuple[_HashLookup, _HashLookup]]]
    usual: np.ndarray
    spread: float = 1.0
    limit: float = np.inf

    def log_likelihoods(self, texts: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood (natural log) per language, and its symbol count."""
        num_texts = len(texts.offsets) - 1
        log_probs = np.zeros((num_texts, len(self.languages)))
        symbol_counts = np.zeros(num_texts, np.int64)
        for rows, segments in texts.segments(_SLICE_BYTES):
            segment_log_probs, segment_symbol_counts = self._of_segments(segments)
            log_probs[rows] += segment_log_probs
            symbol_counts[rows] += segment_symbol_counts
        return log_probs, symbol_counts

    def _of_segments(self, texts: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
        ngrams, ngram_ids, offsets = _extract_ngrams(texts, self.order)
        keys = [
            (_hash_ngrams(ngrams[:, -n:]), _hash_ngrams(ngrams[:, -n:-1]))
            for n in range(1, self.order + 1)
        ]
        log_probs = np.zeros((len(offsets) - 1, len(self.languages)))
        for lang_idx, order_tables in enumerate(self.tables):
            probs = np.full(len(ngrams), 1 / _LETTERS)
            for (discounted_probs, backoff), (ngram_keys, context_keys) in zip(
                order_tables, keys
            ):
                probs = (
                    discounted_probs.get(ngram_keys, 0.0)
                    + backoff.get(context_keys, 1.0) * probs
                )
            log_probs[:, lang_idx] = run_sums(np.log(probs)[ngram_ids], offsets)
        return log_probs, np.diff(offsets)

    def verdicts(self, texts: PackedTexts) -> list:
        num_texts = len(texts.offsets) - 1
        if not self.languages:
            return [
                [UNDETERMINED] * num_texts,
                np.zeros(num_texts),
                [None] * num_texts,
                np.ones(num_texts, bool),
            ]
        log_probs, symbol_counts = self.log_likelihoods(texts)
        best_idx = log_probs.argmax(axis=1)
        is_blank = symbol_counts == 0
        posterior = 1 / np.exp(log_probs - log_probs.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        entropy = _bits_per_symbol(log_probs.max(axis=1), symbol_counts)
        is_outlier = (entropy - self.usual[best_idx]) / (
            self.spread * _cross_entropy_noise(symbol_counts)
        ) > self.limit
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(is_blank, len(self.languages), best_idx)
        )
        return [
            labels,
            np.where(is_blank, 0, posterior),
            pa.array(entropy, mask=is_blank),
            is_blank | is_outlier,
        ]


def train_language_models(
    labelled_docs: DataFrame,
    *,
    order: int = 4,
    rejection_rate: float = 0.001,
    max_training_bytes: int = 64 << 20,
    max_calibration_docs: int = 100_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModels:
    """Fit one unpruned character n-gram model per language from labelled documents.

    Texts are lowercased, and each run of non-letters is replaced with one space. Training uses a sample of at
    most roughly `max_training_bytes`, which bounds the model size. Sampling is by text hash with an equal byte
    budget per language, so a language under its budget contributes all of its rows.

    One text in 16 is held out, split by hash so that duplicates land in the same fold. Up to
    `max_calibration_docs` of these calibrate a threshold that rejects about `rejection_rate` of similar
    texts, but never a text within eight robust standard deviations of the median. Rows with no language
    or no letters are ignored. If all of a language's texts are held out, it is trained on those instead.
    """
    docs = labelled_docs.select(
        column(lang_col).cast("string").alias("lang"), column(text_col).alias("text")
    )
    docs = _sample_per_language(docs.where("lang IS NOT NULL"), max_training_bytes)
    docs = docs.withColumn("aside", pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0)

    def count_ngrams(batches: BatchIterator) -> Iterator[list]:
        for batch in batches:
            group_ids, group_keys = pd.MultiIndex.from_frame(
                batch.select(["lang", "aside"]).to_pandas()
            ).factorize()
            for group_id, (lang, held_out) in enumerate(group_keys):
                for _, segments in PackedTexts.of(
                    batch["text"].filter(group_ids == group_id)
                ).segments(_SLICE_BYTES):
                    ngrams, ngram_ids, _ = _extract_ngrams(segments, order)
                    packed = PackedTexts(
                        ngrams.view(np.uint8).ravel(),
                        np.arange(len(ngrams) + 1) * 4 * order,
                    ).column()
                    yield [
                        pa.repeat(lang, len(ngrams)),
                        np.full(len(ngrams), held_out),
                        packed,
                        np.bincount(ngram_ids),
                    ]

    counts = map_text_batches(
        docs,
        count_ngrams,
        "lang string, aside boolean, gram binary, n long",
        2 * _SLICE_BYTES,
    )
    counts = spill(counts.groupBy("lang", "aside", "gram").agg(F.sum("n").alias("n")))
    train_splits = spill(counts.groupBy("lang").agg(F.min("aside").alias("aside")))
    train_counts = (
        counts.join(train_splits, ["lang", "aside"])
        .select("lang", "gram", "n")
        .toArrow()
    )
    languages = sorted(train_counts["lang"].unique().to_pylist())
    tables = [
        _fit_kneser_ney(*_get_language_ngrams(train_counts, lang, order))
        for lang in languages
    ]
    models = LanguageModels(languages, order, tables, np.zeros(len(languages)))
    return (
        _calibrate(models, docs.where("aside"), rejection_rate, max_calibration_docs)
        if languages
        else models
    )


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    *,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: all) with a language prediction for each document.

    `lang_pred` is the language with the lowest `cross_entropy` (bits per symbol), with ties broken by name,
    and `score` is its posterior probability. `rejected` flags texts that even the best language fits poorly.
    Null texts, texts without letters, and all texts if no language was trained are rejected as `und` with score 0.
    Rows are scored independently. Very long texts are processed in full, in 768 KB segments to bound memory.
    """
    return with_text_columns(
        docs, column(text_col), models.verdicts, _PREDICTION_SCHEMA, keep, _SLICE_BYTES
    )


def _sample_per_language(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Sample each language's lowest-hash rows (at least one), up to roughly an equal share of `max_bytes`."""
    unit_hash = shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    stats = (
        docs.where("text != ''")
        .groupBy("lang")
        .agg(F.sum(octet_length("text")), F.min(unit_hash))
        .collect()
    )
    thresholds = [
        (lang, max(max_bytes / len(stats) / num_bytes, min_hash))
        for lang, num_bytes, min_hash in stats
    ]
    # Safe to broadcast: there is one row per language, and every task receives each language's model anyway.
    thresholds = broadcast(
        create_local_dataframe(
            docs.sparkSession, thresholds, "lang string, last_draw double"
        )
    )
    return (
        docs.join(thresholds, "lang")
        .where(unit_hash <= col("last_draw"))
        .drop("last_draw")
    )


def _extract_ngrams(
    texts: PackedTexts, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as rows of code points, the id of the n-gram ending at each symbol, and text offsets."""
    separator = " " * order
    decoded = [text.decode(errors="replace") for text in texts.column().to_pylist()]
    code_points = np.frombuffer(
        separator.join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    alphabet = np.flatnonzero(np.bincount(code_points))
    normalization_map = np.zeros(alphabet[-1] + 1, np.uint32)
    normalization_map[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, alphabet)
    ]
    code_points = normalization_map[code_points]

    is_scored = code_points != _SPACE
    is_scored[1:] |= is_scored[:-1].copy()
    starts = counts_to_offsets([len(text) + order for text in decoded])
    padding = concat_ranges(starts[:-1] + 1, np.full(len(decoded), order - 1))
    keep_mask = is_scored.copy()
    keep_mask[padding] = True
    symbols = code_points[keep_mask]
    ngram_ends = np.flatnonzero(is_scored[keep_mask])

    rolling_hashes = np.zeros(len(symbols) - order + 1, np.uint64)
    for shift in range(order):
        rolling_hashes = (
            rolling_hashes * HASH_MULTIPLIER
            + symbols[shift : shift + len(rolling_hashes)]
        )
    ngram_starts = ngram_ends - order + 1
    ids, unique_hashes = pd.factorize(rolling_hashes[ngram_starts])
    start_by_id = np.zeros(len(unique_hashes), np.int64)
    start_by_id[ids] = ngram_starts
    return (
        symbols[start_by_id[:, None] + np.arange(order)],
        ids,
        counts_to_offsets(run_sums(is_scored, starts + 1, np.int64)),
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes = (hashes + symbols) * HASH_MULTIPLIER
    return hashes


def _fit_kneser_ney(
    ngrams: np.ndarray, counts: np.ndarray
) -> list[tuple[_HashLookup, _HashLookup]]:
    """Return tables from order 1 upwards. Lower orders use continuation counts (distinct preceding symbols)."""
    tables = []
    while ngrams.shape[1]:
        tables.append(_build_order_tables(ngrams, counts))
        _, unique_idx, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[unique_idx, 1:]
    return tables[::-1]


def _get_language_ngrams(
    ngram_counts: pa.Table, lang: str, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one language's n-grams as rows of code points, and their counts."""
    rows = ngram_counts.filter(pc.equal(ngram_counts["lang"], lang))
    return (
        PackedTexts.of(rows["gram"].combine_chunks())
        .data.view(np.uint32)
        .reshape(-1, order),
        rows["n"].to_numpy(),
    )


def _build_order_tables(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[_HashLookup, _HashLookup]:
    """Build the lookup tables of discounted n-gram probabilities and context back-off weights for one order."""
    num_singletons = (counts == 1).sum()
    num_doubletons = (counts == 2).sum()
    discount = np.clip(
        num_singletons / max(num_singletons + 2 * num_doubletons, 1), 0.1, 0.9
    )
    context_keys, context_ids = np.unique(
        _hash_ngrams(ngrams[:, :-1]), return_inverse=True
    )
    context_totals = np.bincount(context_ids, counts)
    keys = _hash_ngrams(ngrams)
    sort_idx = np.argsort(keys)
    discounted_probs = _HashLookup(
        keys[sort_idx], ((counts - discount) / context_totals[context_ids])[sort_idx]
    )
    return discounted_probs, _HashLookup(
        context_keys, discount * np.bincount(context_ids) / context_totals
    )


def _bits_per_symbol(
    log_likelihood: np.ndarray, symbol_counts: np.ndarray
) -> np.ndarray:
    return -log_likelihood / np.log(2) / np.maximum(symbol_counts, 1)


def _cross_entropy_noise(symbol_counts: np.ndarray) -> np.ndarray:
    """Estimate cross-entropy noise from text length: it scales like a standard error, with a floor for topic variance."""
    return np.sqrt(1 / np.maximum(symbol_counts, 1) + 1 / 500)


def _calibrate(
    models: LanguageModels, held_out: DataFrame, rejection_rate: float, max_docs: int
) -> LanguageModels:
    def score_batch(texts: PackedTexts) -> list:
        log_probs, symbol_counts = models.log_likelihoods(texts)
        return [
            log_probs.argmax(axis=1),
            _bits_per_symbol(log_probs.max(axis=1), symbol_counts),
            symbol_counts,
        ]

    schema = "best long, entropy double, symbols long"
    scores = with_text_columns(
        held_out.withColumn("draw", xxhash64("text")),
        col("text"),
        score_batch,
        schema,
        ["draw"],
    )
    sample = (
        scores.where("symbols > 0").distinct().orderBy("draw").limit(max_docs).toArrow()
    )
    if sample.num_rows < 2:
        return models
    best_idx, entropy, symbol_counts = (
        sample[name].to_numpy() for name in ("best", "entropy", "symbols")
    )
    # A language with no calibration texts has no baseline, so it never rejects a text.
    medians = (
        pd.Series(entropy)
        .groupby(best_idx)
        .median()
        .reindex(range(len(models.languages)), fill_value=np.inf)
    )
    residuals = (entropy - medians.to_numpy()[best_idx]) / _cross_entropy_noise(
        symbol_counts
    )
    robust_std = max(1.4826 * float(np.median(np.abs(residuals))), 1.0)
    threshold = max(
        float(np.quantile(residuals, 1 - rejection_rate)) / robust_std,
        _MIN_REJECTION_LIMIT,
    )
    return replace(models, usual=medians.to_numpy(), spread=robust_std, limit=threshold)
