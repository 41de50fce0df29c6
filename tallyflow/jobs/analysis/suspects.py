"""Anomaly scores for published population counts, trained on manual review labels to catch errors that sum checks miss."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    exp,
    lead,
    least,
    lit,
    log,
    transform,
    when,
)

from tallyflow.functions.columns import all_not_null
from tallyflow.functions.statistics import array_median
from tallyflow.jobs.population import MUNICIPALITY_KEY, SEX_RULE, year_window
from tallyflow.sources.datasets import read_dataset
from tallyflow.storage import checkpoint

# Smoothing term that avoids log(0), set to roughly the noise level of a correct count.
_NOISE = 0.02
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)


def suspect_figure_scores(
    spark: SparkSession,
    data_dir: str,
    last_training_year: int = 2023,
    years: tuple[int, ...] = (2024, 2025),
) -> DataFrame:
    """Score each municipality in the given years from 0 to 1; a higher score means an error is more likely.

    Trains a logistic regression on review labels up to `last_training_year`, using features that measure
    how far a count deviates from the municipality's neighbouring years. If the training data does not
    contain both classes, the score is based on that deviation alone.
    """
    features_df = checkpoint(
        _build_features(read_dataset(spark, data_dir, "muni_population"))
    )
    labels_df = (
        read_dataset(spark, data_dir, "review_labels")
        .where((col("yr") <= last_training_year) & col("is_error").isin(0, 1))
        .groupBy("yr", *MUNICIPALITY_KEY, col("is_error").alias("label"))
        .agg(count("*").alias("weight"))
    )
    training_df = checkpoint(
        labels_df.join(features_df, ["yr", *MUNICIPALITY_KEY]).select(
            "label", "weight", "features"
        )
    )
    if training_df.select("label").distinct().count() == 2:
        model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=25).fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
        terms = (
            col("features")[i] * float(coefficient)
            for i, coefficient in enumerate(model.coefficients)
        )
        score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        score = 1 - exp(-col("deviation"))
    return features_df.where(col("yr").isin(*years)).select(
        "yr", *MUNICIPALITY_KEY, score.alias("score")
    )


def _build_features(population_df: DataFrame) -> DataFrame:
    """Build one row per non-null municipality key and year, with a `features` array that contains no nulls."""
    total, men, women = (
        when(col(name) > 0, col(name).cast("double"))
        for name in SEX_RULE.figure_columns
    )
    yearly_df = SEX_RULE.assess(
        population_df.where(all_not_null(*MUNICIPALITY_KEY)), ["yr", *MUNICIPALITY_KEY]
    ).select(
        "yr",
        *MUNICIPALITY_KEY,
        "reason",
        log(coalesce(total, men + women)).alias("size"),
        log(men / women).alias("balance"),
    )

    def get_neighbour_deltas(name: str) -> Column:
        return array(
            *(
                col(name) - lead(name, offset).over(year_window(MUNICIPALITY_KEY))
                for offset in _NEIGHBOUR_OFFSETS
            )
        )

    size_deltas = col("size_gaps")
    deviations_df = yearly_df.withColumns(
        {
            "size_gaps": get_neighbour_deltas("size"),
            "balance_gaps": get_neighbour_deltas("balance"),
        }
    ).withColumns(
        {
            "deviation": coalesce(F.abs(array_median(size_deltas)), lit(0.0)),
            "nearest": coalesce(
                array_min(transform(size_deltas, lambda delta: F.abs(delta))), lit(0.0)
            ),
            "imbalance": coalesce(F.abs(array_median(col("balance_gaps"))), lit(0.0)),
        }
    )
    features = array(
        *(log(col(name) + _NOISE) for name in ("deviation", "nearest", "imbalance")),
        least("nearest", lit(0.2)),
        coalesce("size", lit(0.0)),
        *(
            col("reason").eqNullSafe(reason).cast("double")
            for reason in ("incomplete", "unbalanced")
        ),
    )
    return deviations_df.select(
        "yr", *MUNICIPALITY_KEY, "deviation", features.alias("features")
    )
