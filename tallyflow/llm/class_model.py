"""A class-based n-gram language model (Brown et al.): P(word | history) = P(class | previous classes) P(word | class).

Classes are assigned by exchange clustering on the classes of adjacent common words. A word is common if it accounts
for at least one in 60,000 tokens, which caps their number at 60,000. Common words are clustered sequentially, and
all other words, however many, are clustered on the executors. Counts and classes are stored in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
)

from tallyflow.functions.columns import column
from tallyflow.llm.arrays import (
    PackedTexts,
    list_column,
    counts_to_offsets,
    run_starts,
    run_sums,
)
from tallyflow.llm.tasks import (
    BatchIterator,
    count_cells,
    map_text_batches,
    with_text_columns,
)
from tallyflow.storage import spill_and_clean_up, spill, spilled

SMOOTHING = 0.1
CACHED_WORDS = 1 << 18
_END, _RARE, _RESERVED = (
    0,
    1,
    2,
)  # The first two token ids are reserved, and each is also its own class id.
_CACHE_MISS_CLASS = 255
_COMMON_ONE_IN = 60_000
_FLUSH_WORDS = 2_000_000
_BLOCK_WORDS = 128


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based n-gram model.

    `vocabulary` (`word`, `count`, `class`) holds every training word, keyed by hash, and `ends` is the end token count.
    `masses` holds the smoothed class counts, and `transitions` has one axis per position in a class n-gram.
    """

    vocabulary: DataFrame
    ends: int
    tokens: int
    masses: np.ndarray
    transitions: np.ndarray


def train_class_model(
    docs: DataFrame,
    *,
    n_classes: int = 32,
    order: int = 3,
    passes: int = 3,
    min_count: int = 20,
    cached_words: int = CACHED_WORDS,
    text_col: str = "text",
) -> ClassModel:
    """Train on each full text: its ASCII-lowercased words followed by an end token, which null texts also get.

    Words with at least `min_count` occurrences are clustered, and the rest share the rare-word class. Each of the
    `passes` passes counts the classes on both sides of every common word across the corpus, and a final pass
    does the same for all other words. Up to `cached_words` frequent words are broadcast and the rest are
    looked up with a join; this setting does not affect the result.
    """
    if not (
        _RESERVED < n_classes <= _CACHE_MISS_CLASS
        and n_classes**order <= 1 << 24
        and order >= 1
        and passes >= 1
    ):
        raise ValueError(
            "need 3 to 255 classes, at most 2^24 class n-grams, and at least one pass"
        )
    texts = docs.select(column(text_col).alias("text"))
    vocabulary = spill_and_clean_up(
        lambda: _cluster_words(texts, n_classes, passes, min_count)
    )
    class_stats = (
        vocabulary.groupBy("class").agg(F.sum("count"), F.count("*")).collect()
    )
    n_end_tokens = texts.count()
    smoothed_counts = np.full(n_classes, np.finfo(np.float64).tiny ** 0.5)
    # The rare class also includes a single entry for unknown words.
    for class_id, count, n_distinct in (
        (_END, n_end_tokens, 1),
        (_RARE, 0, 1),
        *class_stats,
    ):
        smoothed_counts[class_id] += count + SMOOTHING * n_distinct

    def to_class_sequences(batches: BatchIterator) -> Iterator[list]:
        return ([_token_classes(batch).column()] for batch in batches)

    clustered = vocabulary.where(col("class") != _RARE)
    corpus = spill_and_clean_up(
        lambda: map_text_batches(
            _look_up_words(texts, clustered, n_end_tokens, cached_words),
            to_class_sequences,
            "text binary",
        )
    )
    ngram_counts = count_cells(
        corpus,
        lambda classes: [_class_ngram_indices(classes, n_classes, order)],
        n_classes**order,
    )
    transitions = _interpolate_transitions(
        ngram_counts.reshape((n_classes,) * order), smoothed_counts
    )
    return ClassModel(
        vocabulary, n_end_tokens, int(ngram_counts.sum()), smoothed_counts, transitions
    )


def score_documents(
    docs: DataFrame,
    model: ClassModel,
    *,
    cached_words: int = CACHED_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the full text including its end token, and `base_score` is the same under
    a unigram model. Both use add-0.1 smoothing with a single unknown-word entry, so they are distributions over
    the same vocabulary. A text that is null or has no words is scored as just the end token. Duplicate rows
    and rows with a null id are scored normally. Very long texts are scored in full, using about 100 bytes
    of memory per word.
    """
    n_classes = len(model.transitions)
    order = model.transitions.ndim
    log_weights = np.log10(model.transitions / model.masses).ravel()
    # An end token not seen in training is treated as the unknown word.
    log_total = np.log10(model.masses.sum() - SMOOTHING * (model.ends == 0))

    def score_batches(batches: BatchIterator) -> Iterator[list]:
        for batch in batches:
            classes = _token_classes(batch)
            emission_scores = batch["emitted"].to_numpy()
            n_tokens = np.diff(classes.offsets)
            transition_scores = run_sums(
                log_weights[_class_ngram_indices(classes, n_classes, order)],
                classes.offsets,
            )
            yield [
                batch["id"],
                n_tokens,
                batch["n_known"],
                emission_scores - n_tokens * log_total,
                emission_scores + transition_scores,
            ]

    texts = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )
    schema = "id long, n_tokens long, n_known long, base_score double, score double"
    return map_text_batches(
        _look_up_words(texts, model.vocabulary, model.ends, cached_words),
        score_batches,
        schema,
    ).select(
        col("id").alias(id_col),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def exchange_cluster(
    contexts: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Reassign each word, in frequency order, to the class that maximizes the likelihood of its `contexts`.

    Less frequent words have little effect on each other, so they are reassigned in blocks.
    """
    classes, class_contexts = classes.copy(), _class_context_counts(
        contexts, classes, n_classes
    )
    start = _RESERVED
    while start < len(classes):
        block = slice(start, start + min(1 + start // 64, _BLOCK_WORDS))
        np.subtract.at(class_contexts, classes[block], contexts[block])
        classes[block] = _best_classes(contexts[block], class_contexts)
        np.add.at(class_contexts, classes[block], contexts[block])
        start = block.stop
    return classes


def _class_context_counts(
    contexts: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    counts = np.zeros((n_classes, contexts.shape[1]), np.int64)
    np.add.at(counts, classes, contexts)
    return counts


def _best_classes(contexts: np.ndarray, class_contexts: np.ndarray) -> np.ndarray:
    """Return the class with the largest log-likelihood gain for each word.

    The log-likelihood is the sum of n log n over the counts in `class_contexts`, minus that over the class totals.
    """

    def compute_gain(before: np.ndarray, added: np.ndarray) -> np.ndarray:
        return (before + added) * np.log(
            np.maximum(before + added, 1)
        ) - before * np.log(np.maximum(before, 1))

    class_contexts = class_contexts[_RESERVED:]
    gains = compute_gain(class_contexts, contexts[:, None]).sum(axis=2) - compute_gain(
        class_contexts.sum(axis=1), contexts.sum(axis=1, keepdims=True)
    )
    return _RESERVED + gains.argmax(axis=1)


def _cluster_words(
    texts: DataFrame, n_classes: int, passes: int, min_count: int
) -> DataFrame:
    counts = (
        map_text_batches(texts, _count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("count"))
    )
    counts = spill(counts)
    threshold = max(
        min_count, (counts.agg(F.sum("count")).first()[0] or 0) / _COMMON_ONE_IN
    )
    common = (
        counts.where(col("count") >= threshold)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    word_index = pd.Index(common["word"].to_numpy())

    def encode_batch(batch: PackedTexts) -> list:
        token_ids, offsets, _ = _to_token_ids(batch, word_index)
        return [
            PackedTexts(
                token_ids.astype(np.uint16).view(np.uint8), 2 * offsets
            ).column()
        ]

    # Initialize with one class for each of the most frequent words and all other words in the last class.
    spark = texts.sparkSession
    classes = np.minimum(np.arange(len(common) + _RESERVED), n_classes - 1)
    with spilled(
        spark,
        with_text_columns(texts, col("text"), encode_batch, "text binary", keep=[]),
    ) as corpus:
        for _ in range(passes):
            classes = exchange_cluster(
                _context_counts(corpus, classes, n_classes), classes, n_classes
            )
        class_contexts = _class_context_counts(
            _context_counts(corpus, classes, n_classes), classes, n_classes
        )
    common = spark.createDataFrame(
        common.append_column("class", pa.array(classes[_RESERVED:], pa.int32()))
    )
    return _cluster_on_executors(
        _rare_word_contexts(texts, word_index, classes), class_contexts, min_count
    ).union(common)


def _rare_word_contexts(
    texts: DataFrame, common_words: pd.Index, classes: np.ndarray
) -> DataFrame:
    """Return the (previous, next) class pairs, packed into `text`, of each `word` not in `common_words`.

    A word's occurrences may be spread across multiple rows.
    """

    def group_by_word(buffer: list[tuple[np.ndarray, np.ndarray]]) -> list:
        words, pairs = map(np.concatenate, zip(*buffer))
        order = np.argsort(words)
        starts = run_starts(words[order])
        return [
            words[order[starts]],
            PackedTexts(
                pairs[order].ravel(), 2 * np.append(starts, len(order))
            ).column(),
        ]

    def extract_contexts(batches: BatchIterator) -> Iterator[list]:
        buffer = []
        for batch in batches:
            token_ids, _, words = _to_token_ids(
                PackedTexts.of(batch["text"]), common_words
            )
            buffer.append(
                (
                    words,
                    classes.astype(np.uint8)[
                        token_ids[np.argwhere(token_ids == _RARE) + [-1, 1]]
                    ],
                )
            )
            if sum(len(batch_words) for batch_words, _ in buffer) >= _FLUSH_WORDS:
                yield group_by_word(buffer)
                buffer = []
        if buffer:
            yield group_by_word(buffer)

    return map_text_batches(texts, extract_contexts, "word long, text binary")


def _cluster_on_executors(
    word_contexts: DataFrame, class_contexts: np.ndarray, min_count: int
) -> DataFrame:
    n_classes, width = class_contexts.shape

    def assign_classes(words: np.ndarray, contexts: np.ndarray) -> list:
        counts = contexts.sum(axis=1) // 2
        classes = np.full(len(words), _RARE)
        frequent = np.flatnonzero(counts >= min_count)
        for block in np.split(
            frequent, range(_BLOCK_WORDS, len(frequent), _BLOCK_WORDS)
        ):
            classes[block] = _best_classes(contexts[block], class_contexts)
        return [words, counts, classes]

    def cluster_partition(batches: BatchIterator) -> Iterator[list]:
        # Carry over each batch's last word, because its rows may continue in the next batch.
        carry_word = np.zeros(0, np.int64)
        carry_contexts = np.zeros((0, width), np.int64)
        for batch in batches:
            pairs = PackedTexts.of(batch["text"])
            codes, words = pd.factorize(np.append(carry_word, batch["word"].to_numpy()))
            rows = np.repeat(codes[len(carry_contexts) :], np.diff(pairs.offsets) // 2)
            flat_idx = (
                rows[:, None] * width + [0, n_classes] + pairs.data.reshape(-1, 2)
            )
            contexts = np.bincount(
                flat_idx.ravel(), minlength=len(words) * width
            ).reshape(-1, width)
            contexts[: len(carry_contexts)] += carry_contexts
            yield assign_classes(words[:-1], contexts[:-1])
            carry_word = words[-1:]
            carry_contexts = contexts[-1:]
        yield assign_classes(carry_word, carry_contexts)

    by_word = word_contexts.repartition("word").sortWithinPartitions("word")
    return map_text_batches(
        by_word, cluster_partition, "word long, count long, class int"
    )


def _most_frequent(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Return up to `max_words` of the most frequent words, using a histogram to choose the count threshold.

    This avoids a sort, which would send the top rows of every partition to a single task.
    """
    bucket = floor(8 * log2("count"))
    histogram = sorted(vocabulary.groupBy(bucket).count().collect(), reverse=True)
    excluded_buckets = (
        bucket_id
        for (bucket_id, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total > max_words
    )
    return vocabulary.where(bucket > next(excluded_buckets, -1))


def _look_up_words(
    docs: DataFrame, vocabulary: DataFrame, n_end_tokens: int, cached_words: int
) -> DataFrame:
    """Add `n_known` (known token count), `emitted` (sum of log counts) and the columns `_token_classes` needs."""
    cached = _most_frequent(vocabulary, cached_words).toArrow()
    words, counts, classes = (
        cached[name].to_numpy() for name in ("word", "count", "class")
    )
    cache = (
        pd.Index(words),
        np.append([n_end_tokens, 0], counts),
        np.append([_END, _CACHE_MISS_CLASS], classes).astype(np.uint8),
    )
    cache = docs.sparkSession.sparkContext.broadcast(cache)

    def look_up_cached(texts: PackedTexts) -> list:
        # Treat cache misses as unknown words for now; the join below supplies their counts and classes.
        word_index, counts, classes = cache.value
        token_ids, offsets, cache_misses = _to_token_ids(texts, word_index)
        return [
            run_sums(counts[token_ids] > 0, offsets, np.int64),
            run_sums(np.log10(counts[token_ids] + SMOOTHING), offsets),
            PackedTexts(classes[token_ids], offsets).column(),
            list_column(cache_misses, counts_to_offsets(token_ids == _RARE)[offsets]),
        ]

    schema = "n_known long, emitted double, text binary, others array<bigint>"
    docs = with_text_columns(docs, col("text"), look_up_cached, schema)
    docs = spill(docs.withColumn("row", monotonically_increasing_id()))
    joined = docs.select("row", posexplode("others").alias("turn", "word")).join(
        vocabulary.hint("merge"), "word"
    )
    matches = joined.groupBy("row").agg(
        F.count("*").alias("found"),
        # Sum as decimals so the result does not depend on row order.
        F.sum(log10(col("count") / SMOOTHING + 1).cast("decimal(16,13)"))
        .cast("double")
        .alias("gain"),
        collect_list(expr(f"if(class != {_RARE}, turn * 256L + class, NULL)")).alias(
            "joined_classes"
        ),
    )
    totals = {
        "n_known": expr("n_known + nvl(found, 0)"),
        "emitted": expr("emitted + nvl(gain, 0)"),
    }
    return (
        docs.drop("others")
        .join(matches.hint("merge"), "row", "left")
        .withColumns(totals)
        .drop("row", "found", "gain")
    )


def _token_classes(batch: pa.RecordBatch) -> PackedTexts:
    """Return the class of every token in a batch of `_look_up_words` output, one byte per token."""
    classes = PackedTexts.of(batch["text"])
    joined = batch["joined_classes"]
    miss_positions = np.flatnonzero(classes.data == _CACHE_MISS_CLASS)
    packed = joined.flatten().to_numpy()
    row_offsets = np.repeat(
        np.searchsorted(miss_positions, classes.offsets[:-1]),
        joined.value_lengths().fill_null(0).to_numpy(),
    )
    data = classes.data.copy()
    data[miss_positions] = _RARE
    data[miss_positions[row_offsets + (packed >> 8)]] = packed & 255
    return PackedTexts(data, classes.offsets)


def _count_words(batches: BatchIterator) -> Iterator[tuple]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(PackedTexts.of(batch["text"]).word_hashes()[0].view(np.int64))
        if sum(map(len, buffer)) >= _FLUSH_WORDS:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _to_token_ids(
    texts: PackedTexts, word_index: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids, per-text offsets and out-of-vocabulary word hashes. Ids of words in `word_index` start at 2."""
    hashes, offsets = texts.word_hashes()
    token_ids = word_index.get_indexer(hashes.view(np.int64)) + _RESERVED
    oov_hashes = hashes.view(np.int64)[token_ids == _RARE]
    return (
        np.insert(token_ids, offsets[1:], _END),
        offsets + np.arange(len(offsets)),
        oov_hashes,
    )


def _context_counts(
    corpus: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count how often each class precedes and follows each word."""

    def get_context_indices(batch: PackedTexts) -> list[np.ndarray]:
        token_ids = batch.data.view(np.uint16).astype(np.int64)
        class_ids = classes[token_ids]
        row_offsets = token_ids * (2 * n_classes)
        return [
            row_offsets + np.roll(class_ids, 1),
            (row_offsets + n_classes + np.roll(class_ids, -1))[token_ids != _END],
        ]

    return count_cells(
        corpus, get_context_indices, len(classes) * 2 * n_classes
    ).reshape(len(classes), -1)


def _class_ngram_indices(
    classes: PackedTexts, n_classes: int, order: int
) -> np.ndarray:
    """Return the flat index of each token's class n-gram. History before a text's start is padded with end tokens."""
    class_ids = classes.data.astype(np.int32)
    positions = np.arange(len(class_ids)) - np.repeat(
        classes.offsets[:-1], np.diff(classes.offsets)
    )
    return sum(
        np.roll(class_ids, lag) * (positions >= lag) * n_classes**lag
        for lag in range(order)
    )


def _interpolate_transitions(
    ngram_counts: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Compute transition probabilities, smoothing each order with the next lower order as a Dirichlet prior."""
    probs = class_counts / class_counts.sum()
    prior_strength = 8.0 * len(class_counts)
    for order in range(2, ngram_counts.ndim + 1):
        counts = ngram_counts.sum(axis=tuple(range(ngram_counts.ndim - order)))
        probs = (counts + prior_strength * probs) / (
            counts.sum(axis=-1, keepdims=True) + prior_strength
        )
    return probs
