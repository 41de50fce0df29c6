"""Mix corpus sources according to target weights, with exact word budgets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyflow.functions.columns import column, columns
from tallyflow.llm.tasks import with_text_columns
from tallyflow.operators.ordered import with_running_aggregate
from tallyflow.operators.skew import join_lookup
from tallyflow.storage import spill

_RANGE_BITS = 12


def cycled_weights(
    docs: DataFrame, pattern: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Return (`source`, `weight`) rows by cycling `pattern` over the sources in code-point order, nulls last."""
    sources = docs.select(column(source_col).alias("source")).distinct()
    ranked = with_running_aggregate(
        sources, [], [asc_nulls_last("source")], "sum", lit(1), through="place"
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return ranked.select(
        "source",
        get(weights, ((col("place") - 1) % len(pattern)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many words each document contributes to the mix.

    The budget, `share` times the corpus word count, is allocated in proportion to `weights` (`source`, `weight`).
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    A source is repeated for as many full epochs as its target allows. The final, partial epoch selects
    documents ordered by a seeded hash of their ids and truncates the one that crosses the rounded target.

    Returns one row per input row: the id, `size`, `source_size`, `target`, `taken` and the source.
    Null is treated as its own source, and a source without a positive weight contributes nothing. A text
    with no words has size 0. Duplicate rows and rows with a null id each count as a separate document.
    Very long texts are counted in full and, like any other, truncated if they cross their source's target.
    """
    texts = docs.select(
        column(id_col).alias("id"),
        column(source_col).alias("source"),
        column(text_col).alias("text"),
    )
    doc_sizes = with_text_columns(
        texts,
        col("text"),
        lambda batch: [np.diff(batch.words()[2])],
        "size long",
        keep=["id", "source"],
    )
    # Hash keys are uniformly distributed, so their top bits split even a very large source into balanced ranges.
    hash_key = xxhash64(lit(seed), "id")
    doc_sizes = spill(
        doc_sizes.withColumns(
            {"key": hash_key, "range": shiftright(hash_key, 64 - _RANGE_BITS)}
        )
    )

    range_totals = doc_sizes.groupBy("source", "range").agg(
        F.sum("size").alias("range_size")
    )
    source_window = Window.partitionBy("source")
    range_totals = spill(
        range_totals.select(
            "source",
            "range",
            (
                F.sum("range_size").over(source_window.orderBy("range"))
                - col("range_size")
            ).alias("range_start"),
            F.sum("range_size").over(source_window).alias("source_size"),
        )
    )
    targets = _compute_targets(
        range_totals.select("source", "source_size").distinct(),
        weights,
        share,
        max_epochs,
    )
    ranges = join_lookup(range_totals, targets, ["source"], null_safe=True)

    range_window = Window.partitionBy("source", "range").orderBy("key", "id", "size")
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = join_lookup(
        doc_sizes.withColumn("through", running_total),
        ranges,
        ["source", "range"],
        null_safe=True,
    )
    budget = least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
        "long"
    )
    epoch_size = greatest(col("source_size"), lit(1))
    doc_offset = col("range_start") + col("through") - col("size")
    partial_epoch_words = greatest(
        least(budget % epoch_size - doc_offset, col("size")), lit(0)
    )
    return joined.select(
        col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (
            call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
        ).alias("taken"),
        col("source").alias(source_col),
    )


def _compute_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit of weight until the capped targets exhaust the budget."""
    weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weight = greatest(col("weight"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    sources = spill(
        join_lookup(sources, weights, ["source"], null_safe=True).withColumn(
            "weight", weight
        )
    )
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (share * total_words - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "source", least(cap, col("weight") * level).alias("target")
            )
        level = next_level


def apply_mix(
    docs: DataFrame, plan: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the mixed corpus: one row per document for each epoch that includes it, with a zero-based `epoch`.

    The one document per source that crosses the budget is truncated after its last selected word. Rows
    with a duplicate id all use the plan entry with the most epochs for that id.
    """
    epochs = try_divide("taken", "size")
    selected = plan.where("taken > 0").groupBy(column(id_col).alias("_id"))
    selected = selected.agg(
        max_by("taken", epochs).alias("_taken"), max_by("size", epochs).alias("_size")
    )
    doc_cols = [name for name in docs.columns if name.lower() != "epoch"]
    packed = docs.select(
        struct(*columns(doc_cols)).alias("_row"), column(id_col).alias("_id")
    )
    last_epoch = ceil(col("_taken") / col("_size")) - 1
    mixed = join_lookup(packed, selected, ["_id"], "inner", null_safe=True)
    mixed = mixed.withColumn(
        "_epoch", explode(sequence(lit(0), last_epoch.cast("int")))
    )

    text = col("_row")[text_col]
    remaining = col("_taken") - col("_epoch") * col("_size")
    words = regexp_extract_all(text, lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++"), 0)
    truncated = when(remaining >= col("_size"), text).otherwise(
        array_join(F.slice(words, 1, remaining.cast("int")), "")
    )
    output_cols = [
        (truncated if name == text_col else col("_row")[name]).alias(name)
        for name in doc_cols
    ]
    return mixed.select(*output_cols, col("_epoch").alias("epoch"))
