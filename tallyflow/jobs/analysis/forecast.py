"""Population forecasts per municipality, used as a baseline for validating the next file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    exp,
    explode,
    least,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallyflow.functions.statistics import array_median
from tallyflow.jobs.population import (
    CURRENT_YEAR,
    MUNICIPALITY_KEY,
    municipality_figures,
)
from tallyflow.sources.datasets import read_dataset
from tallyflow.storage import checkpoint

MIN_HISTORY_YEARS = 3

# Candidate trend damping factors; zero gives a naive forecast that repeats the last observation.
_DAMPING_FACTORS = tuple(tenths / 10 for tenths in range(11))
# An absolute annual log growth rate above this indicates a municipal merger or a data error, not a trend.
_MAX_TREND = 0.1
_ERROR_DIGITS = 5


def population_forecast(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Forecast each municipality's population for `year` using only earlier years.

    A municipality needs at least three observations, including the previous year. The forecast applies its
    damped median annual growth to the previous year's population. The damping factor is chosen by
    backtesting on the previous year and minimizing the median relative error.
    """
    history_df = municipality_figures(
        read_dataset(spark, data_dir, "muni_population").where(col("yr") < year)
    )
    # There is one row per municipality and year at this point, so the collected arrays are small.
    series_df = (
        history_df.where("population > 0")
        .groupBy(*MUNICIPALITY_KEY)
        .agg(sort_array(collect_list(struct("yr", "population"))).alias("series"))
        .where(
            (size("series") >= MIN_HISTORY_YEARS)
            & (element_at("series", -1)["yr"] == year - 1)
        )
    )
    training_series = F.slice("series", 1, size("series") - 1)
    trends_df = checkpoint(
        series_df.select(
            *MUNICIPALITY_KEY,
            element_at("series", -1)["population"].alias("last_population"),
            size("series").alias("years_known"),
            _estimate_trend(col("series")).alias("trend"),
            element_at("series", -2)["population"].alias("earlier_population"),
            _estimate_trend(training_series).alias("earlier_trend"),
        )
    )
    forecast = _project_population("last_population", "trend", _fit_damping(trends_df))
    return trends_df.select(
        *MUNICIPALITY_KEY, "last_population", "years_known", forecast.alias("forecast")
    )


def _estimate_trend(series: Column) -> Column:
    def growth_rate(previous: Column, current: Column) -> Column:
        return log(current["population"] / previous["population"]) / (
            current["yr"] - previous["yr"].cast("double")
        )

    num_steps = size(series) - 1
    median = array_median(
        zip_with(
            F.slice(series, 1, num_steps), F.slice(series, 2, num_steps), growth_rate
        )
    )
    return when(F.abs(median) <= _MAX_TREND, median).otherwise(0.0)


def _project_population(
    population_col: str, trend_col: str, damping: Column | float
) -> Column:
    return col(population_col) * exp(col(trend_col) * damping)


def _fit_damping(trends_df: DataFrame) -> float:
    predicted = _project_population(
        "earlier_population", "earlier_trend", col("damping")
    )
    # Capped and rounded errors have low cardinality, so the exact median needs little memory.
    error = F.round(
        least(F.abs(predicted / col("last_population") - 1), lit(1.0)), _ERROR_DIGITS
    )
    best = (
        trends_df.withColumn("damping", explode(lit(list(_DAMPING_FACTORS))))
        .groupBy("damping")
        .agg(F.median(error).alias("error"))
        .orderBy("error", "damping")
        .first()
    )
    return best["damping"] if best else 0.0
