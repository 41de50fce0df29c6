"""Parse, validate and load CSV deliveries from local offices, processing all files in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tallyflow.functions.columns import all_not_null
from tallyflow.functions.delimited import field_value
from tallyflow.functions.numbers import parse_grouped_integer
from tallyflow.jobs.population import (
    CURRENT_YEAR,
    FIGURE_KEY,
    MUNICIPALITY_KEY,
    SEX_RULE,
    by_sex,
)
from tallyflow.operators.chains import resolve_chains
from tallyflow.operators.diff import diff, coalesce_key_columns
from tallyflow.operators.merge import get_latest_per_key
from tallyflow.operators.skew import join_lookup, tiled_join, with_group_aggregates
from tallyflow.sinks.files import FileSink
from tallyflow.sinks.table import Table
from tallyflow.sources.datasets import read_dataset
from tallyflow.sources.deliveries import (
    is_data_record,
    read_headers,
    rejection_reason,
    split_lines,
)
from tallyflow.storage import checkpoint, resolve_job_folder

FILE_COLUMNS = [*FIGURE_KEY, "total"]
LINE_KEY = ["delivery_id", "line_no"]

# Ordered from narrowest to widest type; values that match no pattern are strings.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]{1,18}\z",
    "double": r"\A[+-]?[0-9]+(\.[0-9]+)?\z",
}


def csv_delivery_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all parseable lines into one DataFrame of string fields, regardless of each file's delimiter and column order.

    Parsing is permissive: missing fields are null and extra fields are ignored.
    """
    manifest_df, lines_df = _read_deliveries(spark, data_dir)
    records_df = split_lines(
        read_headers(manifest_df, lines_df), lines_df, FILE_COLUMNS
    ).where(is_data_record())
    return records_df.select(*LINE_KEY, "yr", *FILE_COLUMNS)


def csv_malformed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse strictly, write well-formed lines to a table, and return the quarantined lines with a rejection reason."""
    output_dir = resolve_job_folder(spark, output_dir)
    manifest_df, lines_df = _read_deliveries(spark, data_dir)
    parsed_df = split_lines(
        read_headers(manifest_df, lines_df), lines_df, FILE_COLUMNS, how="left"
    )
    validated_df = checkpoint(
        parsed_df.select(
            *LINE_KEY, "yr", *FILE_COLUMNS, rejection_reason().alias("reason"), "line"
        )
    )

    Table(spark, f"{output_dir}/accepted").overwrite(
        validated_df.where("reason IS NULL").drop("reason", "line")
    )
    rejected_df = validated_df.where(all_not_null("reason")).select(
        *LINE_KEY, "reason", "line"
    )
    return FileSink(f"{output_dir}/quarantine", "parquet", "overwrite").write_and_read(
        rejected_df
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type that schema inference would assign to each column of each file.

    A `total` inferred as double shows where thousands separators would be misread as decimal points.
    """
    manifest_df, lines_df = _read_deliveries(spark, data_dir)
    headers_df = read_headers(manifest_df, lines_df)
    well_formed_df = split_lines(headers_df, lines_df).where(
        is_data_record() & (size("fields") == size("names"))
    )
    value = col("value")
    column_stats_df = (
        well_formed_df.select(
            "delivery_id", posexplode("fields").alias("place", "written")
        )
        .withColumn("value", field_value(col("written")))
        .where(value.isNotNull())
        .groupBy("delivery_id", "place")
        .agg(
            count("*").alias("value_count"),
            *(
                bool_and(value.rlike(pattern)).alias(type_name)
                for type_name, pattern in _TYPE_PATTERNS.items()
            ),
        )
    )
    header_columns_df = headers_df.select(
        "delivery_id", posexplode("names").alias("place", "column_name")
    )
    inferred_type = coalesce(
        *(when(col(type_name), type_name) for type_name in _TYPE_PATTERNS),
        lit("string"),
    )
    return header_columns_df.join(
        column_stats_df, ["delivery_id", "place"], "left"
    ).select(
        "delivery_id",
        (col("place") + 1).alias("column_no"),
        "column_name",
        coalesce("value_count", lit(0)).alias("value_count"),
        inferred_type.alias("inferred_type"),
    )


def delivery_control_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's data line count, including malformed lines, with the count declared by its sender."""
    manifest_df, lines_df = _read_deliveries(spark, data_dir)
    headers_df = lines_df.where("line_no = 1").select(
        "delivery_id", col("line").alias("header")
    )
    line_counts_df = (
        join_lookup(lines_df, headers_df, ["delivery_id"])
        .groupBy("delivery_id")
        .agg(
            expr("count_if(line_no > 1 AND line != '' AND NOT line <=> header)").alias(
                "data_lines"
            )
        )
    )
    actual_count = col("data_lines")
    declared_count = col("declared_rows")
    status = (
        when(col("listed").isNull(), "no_manifest")
        .when(actual_count.isNull(), "no_lines")
        .when(declared_count.isNull(), "undeclared")
        .when(actual_count < declared_count, "short")
        .when(actual_count > declared_count, "long")
        .otherwise("ok")
    )
    return (
        manifest_df.withColumn("listed", lit(True))
        .join(line_counts_df, "delivery_id", "full")
        .select(
            "delivery_id",
            declared_count,
            coalesce(actual_count, lit(0)).alias("data_lines"),
            status.alias("status"),
        )
    )


def delivery_total_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sex total check on each delivered file to decide which ones to return to the sender.

    A file passes if it has parseable lines and every municipality has complete counts that sum to its total.
    """
    manifest_df, _ = _read_deliveries(spark, data_dir)
    scores_df = SEX_RULE.score(
        csv_delivery_scan(spark, data_dir), ["delivery_id"], MUNICIPALITY_KEY
    )
    return (
        manifest_df.select("delivery_id", "sender")
        .join(scores_df, "delivery_id", "left")
        .fillna(0, scores_df.columns)
        .withColumn(
            "passed", expr("groups_checked > 0 AND incomplete = 0 AND unbalanced = 0")
        )
    )


def current_delivery_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each file to its original delivery, and flag the most recently received version per original as current.

    A file whose resend chain contains a cycle has no original and is never current.
    """
    manifest_df, _ = _read_deliveries(spark, data_dir)
    links_df = manifest_df.select(
        "delivery_id",
        "received_at",
        "replaces_id",
        col("delivery_id").alias("original_id"),
    )
    resolved_df = resolve_chains(
        links_df, "delivery_id", "replaces_id", from_end=["original_id"]
    )
    latest_id = F.max(struct("received_at", "delivery_id"))["delivery_id"]
    return with_group_aggregates(
        resolved_df, ["original_id"], {"latest_id": latest_id}
    ).select(
        "delivery_id",
        "original_id",
        col("hops").cast("int").alias("generation"),
        (all_not_null("original_id") & (col("delivery_id") == col("latest_id"))).alias(
            "is_current"
        ),
    )


def resent_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resent file with the file it replaces, using a single diff for all resends."""
    manifest_df, lines_df = _read_deliveries(spark, data_dir)
    headers_df = checkpoint(
        read_headers(manifest_df, lines_df).where(all_not_null("names"))
    )
    parseable_ids_df = headers_df.select(col("delivery_id").alias("replaces_id"))
    resends_df = headers_df.join(parseable_ids_df, "replaces_id", "left_semi").select(
        "delivery_id", "replaces_id"
    )
    compared_ids_df = resends_df.select(
        explode(array(*resends_df.columns)).alias("delivery_id")
    ).distinct()
    parsed_df = split_lines(
        headers_df.join(compared_ids_df, "delivery_id", "left_semi"),
        lines_df,
        FILE_COLUMNS,
    )
    records_df = checkpoint(
        parsed_df.where(is_data_record()).select("delivery_id", *FILE_COLUMNS)
    )

    new_df = join_lookup(
        records_df, resends_df.drop("replaces_id"), ["delivery_id"], "left_semi"
    )
    # This join can be skewed: a file's rows are replicated for each resend, and a large file may have many resends.
    old_df = tiled_join(
        records_df.withColumnRenamed("delivery_id", "replaces_id"),
        resends_df,
        ["replaces_id"],
    )
    keys = ["delivery_id", *FIGURE_KEY]
    return coalesce_key_columns(
        diff(checkpoint(old_df.select(*new_df.columns)), new_df, keys), keys
    )


def delivery_ingest_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Upsert a year's non-superseded files into a table of population counts by sex, and return the table.

    Rows are deduplicated by key, keeping the last line of the latest file. Lines with malformed quoting
    or a null key are quarantined. The job is idempotent.
    """
    output_dir = resolve_job_folder(spark, output_dir)
    manifest_df, lines_df = _read_deliveries(spark, data_dir)
    superseded_ids_df = manifest_df.select(
        col("replaces_id").alias("delivery_id")
    ).distinct()
    active_deliveries_df = manifest_df.where(col("yr") == year).join(
        superseded_ids_df, "delivery_id", "left_anti"
    )
    reason = when(col("fields").isNull(), "bad_quoting").when(
        ~all_not_null(*FIGURE_KEY), "null_key"
    )
    validated_df = checkpoint(
        split_lines(
            read_headers(active_deliveries_df, lines_df).where(all_not_null("names")),
            lines_df,
            FILE_COLUMNS,
        )
        .where("line != header")
        .select(*LINE_KEY, "received_at", *FILE_COLUMNS, reason.alias("reason"), "line")
    )

    rejected_df = validated_df.where(all_not_null("reason")).select(
        *LINE_KEY, "reason", "line"
    )
    FileSink(f"{output_dir}/set_aside/yr={year}", "parquet", "overwrite").write(
        rejected_df
    )
    accepted_df = by_sex(validated_df.where("reason IS NULL")).drop("reason", "line")
    latest_df = get_latest_per_key(accepted_df, FIGURE_KEY, ["received_at", *LINE_KEY])
    table = Table(spark, f"{output_dir}/delivered")
    table.merge(
        latest_df.select(
            *FIGURE_KEY,
            parse_grouped_integer("total").alias("population"),
            "delivery_id",
        ),
        FIGURE_KEY,
    )
    return table.read()


def _read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "deliveries"), read_dataset(
        spark, data_dir, "delivery_lines"
    )
