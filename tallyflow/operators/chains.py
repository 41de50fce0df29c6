"""Resolve chains and hierarchies of any depth, where each row links to at most one parent row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    try_add,
    try_sum,
    when,
)

from tallyflow.functions.columns import column, columns
from tallyflow.storage import observe_metrics, spill


def resolve_chains(
    df: DataFrame,
    node_col: str,
    parent_col: str,
    *,
    from_end: Sequence[str] = (),
    sum_along: Sequence[str] = (),
    sum_below: Sequence[str] = (),
) -> DataFrame:
    """Follow `parent_col` from each row to its root, where the link is null or has no match in `node_col`.

    `node_col` must be unique. Returns the input columns except `parent_col`, plus `hops`, the
    number of links followed. Columns in `from_end` take their value from the root. Columns in
    `sum_along` are summed over the path to the root, and columns in `sum_below` over all
    descendants; both sums include the row itself. If a row's chain reaches a cycle, `hops`
    and all of these columns are null.

    Uses pointer doubling, so a hierarchy of depth `d` takes about log2(d) iterations.
    """
    state = df.withColumnRenamed(parent_col, "_next").withColumn(
        "hops", lit(0).cast("bigint")
    )
    prev_unresolved_count = None
    while True:
        state, metrics = observe_metrics(state, open=count("_next"))
        state = spill(state)
        unresolved_count = metrics.get["open"]
        # An acyclic chain has rows at every depth, so each iteration resolves at least one until only cycles remain.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        state = _propagate_sums(
            state,
            _double_pointers(state, node_col, from_end, sum_along),
            node_col,
            sum_below,
        )

    is_resolved = col("_next").isNull()
    result_cols = ["hops", *from_end, *sum_along, *sum_below]
    return state.withColumns(
        {name: when(is_resolved, column(name)) for name in result_cols}
    ).drop("_next")


def _propagate_sums(
    state: DataFrame, next_state: DataFrame, node_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add each row's sums to the ancestor that its `_next` pointer referenced before the doubling step."""
    if not sum_cols:
        return next_state
    descendant_sums = (
        state.where(col("_next").isNotNull())
        .groupBy(col("_next").alias(node_col))
        .agg(*(try_sum(column(name)).alias(f"_passed_{name}") for name in sum_cols))
    )
    updated_sums = {
        name: try_add(
            column(name), coalesce(column(f"_passed_{name}"), lit(0))
        ).try_cast(state.schema[name].dataType)
        for name in sum_cols
    }
    return (
        next_state.join(descendant_sums, node_col, "left")
        .withColumns(updated_sums)
        .select(*columns(state.columns))
    )


def _double_pointers(
    state: DataFrame, node_col: str, from_end: Sequence[str], sum_along: Sequence[str]
) -> DataFrame:
    """Advance each unresolved row's `_next` pointer to its ancestor's `_next`, combining their path values."""
    ancestor_cols = [node_col, "_next", "hops", *from_end, *sum_along]
    ancestors_df = state.select(struct(*columns(ancestor_cols)).alias("_ahead"))
    ancestor = col("_ahead")
    has_ancestor = ancestor.isNotNull()
    updates = {
        "_next": ancestor["_next"],
        "hops": col("hops") + when(has_ancestor, ancestor["hops"] + 1).otherwise(0),
        **{
            name: when(has_ancestor, ancestor[name]).otherwise(column(name))
            for name in from_end
        },
        **{
            name: try_add(column(name), coalesce(ancestor[name], lit(0)))
            for name in sum_along
        },
    }
    unresolved_df = state.where(col("_next").isNotNull()).join(
        ancestors_df, col("_next") == ancestor[node_col], "left"
    )
    return (
        unresolved_df.withColumns(updates)
        .drop("_ahead")
        .unionByName(state.where(col("_next").isNull()))
    )
