"""Fast estimates from mergeable sketches, for profiling a large file before running an expensive exact job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    percentile_approx,
    theta_difference,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from tallyflow.jobs.population import (
    CURRENT_YEAR,
    MUNICIPALITY_KEY,
    municipality_figures,
    year_window,
)
from tallyflow.sources.datasets import read_dataset

# 2**14 entries give a standard error below 1%.
_SKETCH_BITS = 14
_PERCENTILES = (1, 25, 50, 75, 99)
_PERCENTILE_ACCURACY = 2_000


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct keys and sections in the detailed file, by year and province."""

    def estimate_distinct(*names: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(_null_safe_hash(*names), _SKETCH_BITS)
        )

    return (
        read_dataset(spark, data_dir, "age_population")
        .groupBy("yr", "provincia")
        .agg(
            count("*").alias("row_count"),
            estimate_distinct("municipio", "seccion", "sexo", "edad").alias(
                "approx_keys"
            ),
            estimate_distinct("municipio", "seccion").alias("approx_sections"),
        )
    )


def approx_diff_size(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Estimate, per province, the distinct rows found only in the previous or only in the given year's detail data."""
    detail_df = read_dataset(spark, data_dir, "age_population").where(
        col("yr").isin(year - 1, year)
    )
    row_hash = _null_safe_hash("municipio", "seccion", "sexo", "edad", "total")
    filters = {"old": col("yr") < year, "new": col("yr") == year}
    sketches_df = detail_df.groupBy("provincia").agg(
        *(count_if(cond).alias(f"{side}_rows") for side, cond in filters.items()),
        *(
            theta_sketch_agg(when(cond, row_hash), _SKETCH_BITS).alias(side)
            for side, cond in filters.items()
        ),
    )
    return sketches_df.select(
        "provincia",
        "old_rows",
        "new_rows",
        theta_sketch_estimate(theta_difference("old", "new")).alias("approx_only_old"),
        theta_sketch_estimate(theta_difference("new", "old")).alias("approx_only_new"),
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of year-over-year population ratios across municipalities, to set diff thresholds."""
    yearly_df = municipality_figures(
        read_dataset(spark, data_dir, "muni_population")
    ).where("population > 0")
    prev_year_window = year_window(MUNICIPALITY_KEY).rangeBetween(-1, -1)
    ratios_df = yearly_df.select(
        "yr",
        (col("population") / F.max("population").over(prev_year_window)).alias("ratio"),
    )
    quantiles = percentile_approx(
        "ratio", [percentile / 100 for percentile in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        ratios_df.where("ratio IS NOT NULL")
        .groupBy("yr")
        .agg(
            count("*").alias("ratio_count"),
            quantiles.alias("ratio"),
            lit(list(_PERCENTILES)).alias("percentile"),
        )
        .select("yr", "ratio_count", inline(arrays_zip("percentile", "ratio")))
        .select("yr", "percentile", "ratio_count", "ratio")
    )


def _null_safe_hash(*names: str) -> Column:
    """Hash columns along with their null flags. `xxhash64` alone skips nulls, so their positions would be lost."""
    return xxhash64(*names, *(isnull(name) for name in names))
