"""Impute missing issue timestamps in the corrections feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from tallyflow.jobs.population import ARRIVAL_ORDER
from tallyflow.operators.windows import WindowField, with_window_fields
from tallyflow.sources.datasets import read_dataset


def impute_issue_times(corrections: DataFrame) -> DataFrame:
    """Return one row per correction, imputing a null `issued_at` and recording the reference id in `estimated_from`.

    An undated correction is superseded by any dated one for the same key, however old. To avoid this, its delivery
    delay is assumed to match that of the previous dated correction in its channel, falling back to the next one.
    A null channel is treated as its own group. If a channel has no dated corrections, `issued_at` stays null.
    """
    deduplicated_df = corrections.select(
        "correction_id", "channel", "received_at", "issued_at"
    ).distinct()
    delay_expr = "if(issued_at IS NULL, NULL, struct(correction_id, received_at - issued_at AS delay))"
    window_fields = [
        WindowField("earlier", "last_known", delay_expr, rows=(None, -1)),
        WindowField("later", "first_known", delay_expr, rows=(1, None)),
    ]
    reference = when(isnull("issued_at"), coalesce("earlier", "later"))
    return with_window_fields(
        deduplicated_df, ["channel"], ARRIVAL_ORDER, window_fields
    ).select(
        "correction_id",
        "channel",
        "received_at",
        coalesce("issued_at", col("received_at") - reference["delay"]).alias(
            "issued_at"
        ),
        reference["correction_id"].alias("estimated_from"),
    )


def correction_issue_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `impute_issue_times` to the full corrections feed, which is skewed towards one channel."""
    return impute_issue_times(read_dataset(spark, data_dir, "corrections"))
