"""Data quality reports on the raw files, for review before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    length,
    lit,
    min_by,
    struct,
    when,
)

from tallyflow.functions.columns import all_not_null
from tallyflow.functions.numbers import parse_grouped_integer, is_canonical_count, wide
from tallyflow.jobs.population import (
    FIGURE_KEY,
    ISSUE_ORDER,
    MUNICIPALITY_KEY,
    SEX_RULE,
    figures,
    collect_years,
)
from tallyflow.operators.chains import resolve_chains
from tallyflow.operators.merge import get_latest_per_key
from tallyflow.operators.reconcile import reconciliation_error
from tallyflow.sources.datasets import read_dataset


def sex_total_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked, incomplete and unbalanced municipalities per year and province, and compute the pass rate."""
    scores = SEX_RULE.score(
        read_dataset(spark, data_dir, "muni_population"),
        ["yr", "provincia"],
        ["municipio"],
    )
    return scores.withColumn(
        "pass_rate", expr("(groups_checked - incomplete - unbalanced) / groups_checked")
    )


def corrections_total_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipalities whose sex total check result would change after corrections, with the corrected counts.

    Correcting one sex without the total unbalances a valid municipality; other corrections restore the balance.
    Each count uses its most recently issued correction. Municipalities that were never published are excluded.
    """
    group_keys = ["yr", *MUNICIPALITY_KEY]
    join_keys = ["yr", *FIGURE_KEY]
    published_df = figures(
        read_dataset(spark, data_dir, "muni_population").where(
            all_not_null(*group_keys)
        ),
        join_keys,
    )
    corrections = read_dataset(spark, data_dir, "corrections").where(
        all_not_null(*join_keys)
    )
    latest_corrections = get_latest_per_key(
        corrections.select(*join_keys, "total", *ISSUE_ORDER), join_keys, ISSUE_ORDER
    )

    corrected = when(
        all_not_null("correction_id"), parse_grouped_integer("total")
    ).otherwise(col("population"))
    published_counts = SEX_RULE.figures(col("population"))
    corrected_counts = SEX_RULE.figures(corrected)

    def get_reconciliation_status(total: Column, *parts: Column) -> Column:
        return coalesce(
            reconciliation_error(total, sum(map(wide, parts))), lit("sound")
        )

    return (
        published_df.withColumn("is_published", lit(True))
        .join(latest_corrections, join_keys, "full")
        .groupBy(*group_keys)
        .agg(
            bool_or("is_published").alias("is_published"),
            get_reconciliation_status(*published_counts).alias("published_verdict"),
            get_reconciliation_status(*corrected_counts).alias("corrected_verdict"),
            *(
                value.alias(name)
                for name, value in zip(SEX_RULE.figure_columns, corrected_counts)
            ),
        )
        .where("is_published AND published_verdict != corrected_verdict")
        .drop("is_published")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that are duplicated within a year or contain nulls. These break merges and inflate diffs."""
    keys = ["yr", *FIGURE_KEY]
    value_counts = (
        read_dataset(spark, data_dir, "muni_population").groupBy(*keys, "total").count()
    )
    problem = (
        when(~all_not_null(*FIGURE_KEY), "null_key")
        .when(col("distinct_totals") > 1, "conflicting")
        .when(col("row_count") > 1, "repeated")
    )
    return (
        value_counts.groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_totals"))
        .withColumn("problem", problem)
        .where(all_not_null("problem"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per year: null, padded and distinct counts, maximum length and most frequent value."""
    unpivoted_df = read_dataset(spark, data_dir, "muni_population").unpivot(
        "yr", None, "column_name", "value"
    )
    value, count = col("value"), col("count")
    is_padded = value.startswith(" ") | value.endswith(" ")
    return (
        unpivoted_df.groupBy("yr", "column_name", "value")
        .count()
        .groupBy("yr", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(is_padded, count).otherwise(0)).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(value.isNotNull(), struct(-count, value))).alias(
                "top_value"
            ),
        )
    )


def parse_grouped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct `total` string, its parsed integer value and whether its format is canonical."""
    total = col("total")
    value_counts = (
        read_dataset(spark, data_dir, "muni_population")
        .groupBy(total)
        .agg(F.count("*").alias("row_count"))
    )
    return value_counts.select(
        total,
        parse_grouped_integer(total).alias("parsed"),
        is_canonical_count(total).alias("regular"),
        "row_count",
    )


def register_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report municipalities missing from a yearly file or that year's register, or duplicated in the register."""
    register_df = read_dataset(spark, data_dir, "muni_register").withColumnRenamed(
        "edition", "yr"
    )
    population_df = read_dataset(spark, data_dir, "muni_population").where(
        col("yr").isin(collect_years(register_df))
    )
    combined_df = population_df.select(
        "yr", *MUNICIPALITY_KEY, lit(True).alias("in_file")
    ).unionByName(
        register_df.select("yr", *MUNICIPALITY_KEY, lit(False).alias("in_file"))
    )
    problem = (
        when(col("register_rows") == 0, "not_in_register")
        .when(col("file_rows") == 0, "not_in_file")
        .when(col("register_rows") > 1, "ambiguous")
    )
    return (
        combined_df.where(all_not_null(*MUNICIPALITY_KEY))
        .groupBy("yr", *MUNICIPALITY_KEY)
        .agg(
            count_if("in_file").alias("file_rows"),
            count_if(~col("in_file")).alias("register_rows"),
        )
        .withColumn("problem", problem)
        .where(all_not_null("problem"))
    )


def settlement_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's published count with the sum of its leaf descendants, at any depth.

    The status is `ok`, `mismatch`, `incomplete` if a count cannot be parsed, or `cycle` if the unit's
    parent chain contains a cycle.
    """
    units = read_dataset(spark, data_dir, "settlements")
    parents = units.select(
        col("parent_id").alias("unit_id"), lit(True).alias("is_parent")
    ).distinct()
    is_leaf = col("is_parent").isNull()
    published_count = parse_grouped_integer("total")
    unit_metrics = units.join(parents, "unit_id", "left").select(
        "unit_id",
        "parent_id",
        published_count.alias("published"),
        is_leaf.cast("bigint").alias("leaves"),
        (is_leaf & published_count.isNull()).cast("bigint").alias("unreadable_leaves"),
        coalesce(when(is_leaf, published_count), lit(0))
        .cast("decimal(38,0)")
        .alias("leaf_sum"),
    )
    rollup_df = resolve_chains(
        unit_metrics,
        "unit_id",
        "parent_id",
        sum_below=["leaves", "unreadable_leaves", "leaf_sum"],
    )
    status = (
        when(col("hops").isNull(), "cycle")
        .when(~all_not_null("published", "leaf_sum"), "incomplete")
        .when(col("published") != col("leaf_sum"), "mismatch")
        .otherwise("ok")
    )
    leaf_sum = when(col("unreadable_leaves") == 0, col("leaf_sum").try_cast("bigint"))
    depth = col("hops").cast("int")
    return rollup_df.withColumn("leaf_sum", leaf_sum).select(
        "unit_id",
        "published",
        depth.alias("depth"),
        "leaves",
        "leaf_sum",
        status.alias("status"),
    )
