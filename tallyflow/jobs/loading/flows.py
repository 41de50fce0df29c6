"""Jobs defined entirely by a metadata document in `documents/`."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyflow.errors import MergeConflictError
from tallyflow.jobs.loading.documents import document
from tallyflow.jobs.population import CURRENT_YEAR
from tallyflow.plans import (
    OutputFailed,
    Written,
    build_datasets,
    read_document,
    run_document,
)
from tallyflow.plans.document import TABLE_FOLDER, Document
from tallyflow.sinks.table import Table
from tallyflow.sources.datasets import read_dataset
from tallyflow.sources.reports import create_local_dataframe
from tallyflow.storage import Location, resolve_job_folder

log = logging.getLogger(__name__)


class ExtractRequest(NamedTuple):
    """A request to extract one province's rows from `from_year` onwards."""

    province: str
    label: str
    from_year: int
    run_date: date


# Synthetic requests showing that quotes, placeholders and SQL in parameter values are treated as literals.
SAMPLE_EXTRACTS = (
    ExtractRequest("L'Arvença", "d'ofici", 2018, date(2026, 1, 15)),
    ExtractRequest("Valdorena", "{{ from_year }} :province", 2024, date(2026, 1, 16)),
    ExtractRequest("x' OR '1'='1", "other", 2018, date(2026, 1, 17)),
)


def derived_field_chain(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return one year's rows with the parsed count, its raw string, a size band and a place label."""
    return _build_result(spark, "size_bands", data_dir, year)


def register_nested_fields(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Flatten each municipality's register fields into altitude, distance, hectares, decade and codes."""
    return _build_result(spark, "register_fields", data_dir, year)


def register_latest_entries(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return each municipality's latest register entry as of `year`, with its name and area changes."""
    return _build_result(spark, "register_entries", data_dir, year)


def explode_postal_codes(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return one row per five-digit postal code listed in the register."""
    return _build_result(spark, "postal_codes", data_dir, year)


def channel_feed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each correction's row number, lag/lead values, rank and trailing-window arrivals within its channel."""
    return _build_result(spark, "channel_windows", data_dir, CURRENT_YEAR)


def chained_dataflows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compute each municipality's share of its province in a second dataflow that reads the first one's output."""
    return _run(spark, document("province_shares"), data_dir, output_dir, year=year)[
        -1
    ].read(spark)


def branching_filters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the detailed dataset into four outputs and return row counts per output and year."""
    branches = _read_all(
        spark, _run(spark, document("age_branches"), data_dir, output_dir), "branch"
    )
    return branches.groupBy("branch", "yr").agg(count("*").alias("row_count"))


def events_json_dataflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append events that have a timestamp and an integer `k` to a daily history, and return that history."""
    (history,) = _run(spark, document("event_history"), data_dir, output_dir)
    return history.read(spark).select(*history.schema.names)


def format_conversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corrections as Parquet, ORC, JSON and CSV, and return the rows read back from each format.

    The round trip is lossless, except that CSV reads empty strings back as null.
    """
    return _read_all(
        spark,
        _run(spark, document("corrections_formats"), data_dir, output_dir),
        "file_format",
    )


def orders_dataflow_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert two overlapping extracts of orders into one table, and return the table."""
    return _run(spark, document("order_extracts"), data_dir, output_dir)[-1].read(spark)


def upsert_older_year_last(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = (2025, 2023),
) -> DataFrame:
    """Merge years in the given order and return the table. The last write wins, regardless of its year.

    `source_yr` records which year wrote each row. A year that causes a merge conflict is skipped.
    """
    output_dir = resolve_job_folder(spark, output_dir)
    for year in years:
        try:
            _run(spark, document("stamped_merge"), data_dir, output_dir, year=year)
        except OutputFailed as exc:
            if not isinstance(exc.cause, MergeConflictError):
                raise
            log.warning("year %s was not merged: %s", year, exc.cause)
    return Table(spark, f"{output_dir}/{TABLE_FOLDER}/stamped").read()


def table_overwrite_in_place(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_from: int = 2021,
) -> DataFrame:
    """Load all years into a table, then run the retention dataflow to overwrite it with a subset of its own rows."""
    output_dir = resolve_job_folder(spark, output_dir)
    table = Table(spark, f"{output_dir}/{TABLE_FOLDER}/population")
    if not table.exists():
        table.append(read_dataset(spark, data_dir, "muni_population"))
    _run(
        spark,
        document("retention"),
        data_dir,
        output_dir,
        table="population",
        keep_from=keep_from,
    )
    return table.read()


def partitioned_table_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CURRENT_YEAR - 1,
) -> DataFrame:
    """Create a year-partitioned table with data up to `year`, append the later years, then correct only `year`."""
    return _run(spark, document("yearly_partitions"), data_dir, output_dir, year=year)[
        -1
    ].read(spark)


def load_date_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reloaded: Sequence[int] = (2021, 2024, 2025),
    dropped: date = date(2020, 1, 15),
) -> DataFrame:
    """Load the earlier years, reload selected years with cleaned data and drop one load date partition.

    Returns the history and the raw table. The reload and the drop are both idempotent and leave the
    files of other load dates untouched.
    """
    output_dir = resolve_job_folder(spark, output_dir)
    if not Table(spark, f"{output_dir}/{TABLE_FOLDER}/raw").exists():
        _run(
            spark, document("dated_loads"), data_dir, output_dir, up_to=CURRENT_YEAR - 1
        )
    years = ", ".join(str(int(year)) for year in reloaded)
    write_results = _run(
        spark, document("dated_reload"), data_dir, output_dir, years=years
    )
    for result in write_results:
        result.output.drop_partitions(spark, {"load_date": dropped})
    return _read_all(spark, write_results, "output_name")


def parameterised_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracts: Sequence[ExtractRequest] = SAMPLE_EXTRACTS,
) -> DataFrame:
    """Run the extract document once per request, passing values verbatim, and return the table of all extracts."""
    output_dir = resolve_job_folder(spark, output_dir)
    for extract in extracts:
        _run(
            spark,
            document("province_extract"),
            data_dir,
            output_dir,
            **extract._asdict(),
        )
    return Table(spark, f"{output_dir}/{TABLE_FOLDER}/extracts").read()


def custom_dataflow_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metadata: Document | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a metadata document (the open-data release by default) and report rows written and stored per output."""
    write_results = _run(
        spark,
        metadata or document("open_data_release"),
        data_dir,
        output_dir,
        **(parameters or {}),
    )
    if not write_results:
        return create_local_dataframe(
            spark,
            [],
            "dataflow string, output_name string, rows_written bigint, rows_stored bigint",
        )
    summaries = (
        result.read(spark).agg(
            lit(result.dataflow).alias("dataflow"),
            lit(result.output.name).alias("output_name"),
            lit(result.rows).cast("bigint").alias("rows_written"),
            count("*").alias("rows_stored"),
        )
        for result in write_results
    )
    return reduce(DataFrame.unionByName, summaries)


def _build_result(
    spark: SparkSession, document_name: str, data_dir: str, year: int
) -> DataFrame:
    (dataflow,) = read_document(
        document(document_name), {"data_dir": data_dir, "year": year}
    )
    return build_datasets(spark, dataflow)["result"]


def _run(
    spark: SparkSession,
    metadata: Document,
    data_dir: str,
    output_dir: str | None,
    **parameters,
) -> list[Written]:
    # Pass the data directory as a URI so it is not resolved against the base directory.
    parameters["data_dir"] = Location(spark, data_dir).uri
    return run_document(
        spark, metadata, parameters, base_dir=resolve_job_folder(spark, output_dir)
    )


def _read_all(
    spark: SparkSession, write_results: Sequence[Written], label_column: str
) -> DataFrame:
    output_dfs = (
        result.read(spark).select(lit(result.output.name).alias(label_column), "*")
        for result in write_results
    )
    return reduce(DataFrame.unionByName, output_dfs)
