"""The yearly population load, which reads one CSV dataset per year and writes four outputs.

Each year's input file or directory is `data/input/population/yr=<year>` under `base_dir`. Every run overwrites
`last` and appends to `historic`; its per-sex rows are upserted into `merged` and appended to `raw`.
Both `historic` and `raw` are partitioned by load date. `last` and `historic` are gzipped JSON, which is not
splittable, so each file is capped at one million rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyflow.functions.columns import all_not_null
from tallyflow.functions.numbers import exact_sum
from tallyflow.jobs.loading.documents import document
from tallyflow.jobs.population import BOTH_SEXES, FIGURE_KEY
from tallyflow.plans import (
    OutputFailed,
    Written,
    build_datasets,
    read_document,
    run_document,
)
from tallyflow.plans.steps import Output
from tallyflow.sinks.table import Table
from tallyflow.sources.files import read_date_range
from tallyflow.sources.reports import create_local_dataframe
from tallyflow.storage import Location

INPUT_FOLDER = "data/input/population"
LOADED_SCHEMA = "provincia string, municipio string, sexo string, total string, domain string, load_date date"
TABLES = ("merged", "raw")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class YearlyLoad:
    """The yearly load for one base directory. See `read_csv` for `multiline`, `encoding` and `reader`."""

    spark: SparkSession
    base_dir: str
    multiline: bool = False
    encoding: str = "UTF-8"
    reader: str = "spark"

    def run(
        self,
        year: int,
        run_date: date | str | None = None,
        *,
        run_id: str | None = None,
        stop_after: str | None = None,
    ) -> list[Written]:
        """Load one year. `run_date` defaults to today, and passing a `run_id` makes the run resumable."""
        return run_document(
            self.spark,
            document("yearly_population"),
            {
                "year": year,
                "multiline": self.multiline,
                "encoding": self.encoding,
                "reader": self.reader,
            },
            base_dir=self.base_dir,
            run_date=run_date,
            run_id=run_id,
            stop_after=stop_after,
        )

    def backfill(
        self, years: Iterable[int] | None = None, run_date: date | str | None = None
    ) -> DataFrame:
        """Load the given years in order (by default, all years with input), continuing past failed years.

        Returns one row per run with its status, the number of rows read, the resulting row counts of
        `historic`, `merged` and `raw`, and the error message if it failed.
        """
        historic_rows = self.read("historic").count()
        report = []
        for year in self.years_on_file() if years is None else years:
            try:
                write_results, cause = self.run(year, run_date), None
            except OutputFailed as exc:
                write_results, cause = exc.written, str(exc)
            except AnalysisException as read_error:
                write_results, cause = [], str(read_error)
            if cause:
                log.warning("year %s failed: %s", year, cause)
            rows_written = {result.output.name: result.rows for result in write_results}
            historic_rows += rows_written.get("historic", 0)
            table_row_counts = [self.table(name).row_count() for name in TABLES]
            report.append(
                (
                    year,
                    "failed" if cause else "loaded",
                    rows_written.get("last"),
                    historic_rows,
                    *table_row_counts,
                    cause,
                )
            )
        schema = """
            yr int, status string, rows_read bigint, historic_rows bigint, merged_rows bigint, raw_rows bigint,
            cause string
        """
        return create_local_dataframe(self.spark, report, schema)

    def years_on_file(self) -> list[int]:
        names = Location(self.spark, f"{self.base_dir}/{INPUT_FOLDER}").names()
        return sorted(
            int(name.removeprefix("yr=")) for name in names if name.startswith("yr=")
        )

    def output(self, name: str) -> Output:
        return self._outputs()[name]

    def table(self, name: str, **parameters: str) -> Table:
        """Open the `merged` or `raw` table. Each write records `parameters` in the table's audit dataset."""
        return self.output(name).open(self.spark, parameters)

    def exists(self, name: str) -> bool:
        return (
            self.table(name)
            if name in TABLES
            else Location(self.spark, self.output(name).sink.path)
        ).exists()

    def read(self, name: str) -> DataFrame:
        """Read one output, or return an empty DataFrame if it has never been written."""
        if not self.exists(name):
            return create_local_dataframe(self.spark, [], LOADED_SCHEMA)
        # Use an explicit schema, because the JSON writer omits all-null columns.
        return self.output(name).read(self.spark, LOADED_SCHEMA)

    def read_all(self) -> DataFrame:
        """Return the union of all four outputs, with each row tagged by `output_name`."""
        output_dfs = (
            self.read(name).select(lit(name).alias("output_name"), "*")
            for name in self._outputs()
        )
        return reduce(DataFrame.unionByName, output_dfs)

    def read_history(self, start_date: date, end_date: date) -> DataFrame:
        """Read the `historic` rows loaded between `start_date` and `end_date`, inclusive."""
        return read_date_range(
            self.spark,
            self.output("historic").sink.source(LOADED_SCHEMA),
            "load_date",
            start_date,
            end_date,
        )

    def inventory(self, *group_by: str) -> DataFrame:
        """Count rows and null-key rows (which never match in a merge) per output, load date and `group_by` columns."""
        return (
            self.read_all()
            .groupBy("output_name", "load_date", *group_by)
            .agg(
                count("*").alias("row_count"),
                count_if(~all_not_null(*FIGURE_KEY)).alias("null_key_rows"),
            )
        )

    def table_writes(self) -> DataFrame:
        """Return one row per commit from the histories of both tables."""
        histories = (
            self.table(name).history().withColumn("table_name", lit(name))
            for name in TABLES
        )
        return reduce(DataFrame.unionByName, histories).select(
            "table_name",
            "version",
            col("parameters")["year"].cast("int").alias("yr"),
            "operation",
            "rows_inserted",
            "rows_updated",
            "written_at",
        )

    def decade_summary(self, decade: str) -> DataFrame:
        """Return the row count, both-sexes row count and population per input year for a decade prefix such as `202`."""
        if all(str(year)[:-1] != decade for year in self.years_on_file()):
            # Spark raises an error if a glob pattern matches no files.
            return create_local_dataframe(
                self.spark,
                [],
                "yr int, row_count bigint, total_rows bigint, population bigint",
            )
        parameters = {"decade": decade, "multiline": self.multiline}
        (dataflow,) = read_document(
            document("decade_of_files"), parameters, self.base_dir
        )
        is_total = col("sexo") == BOTH_SEXES
        return (
            build_datasets(self.spark, dataflow)["dated"]
            .groupBy("yr")
            .agg(
                count("*").alias("row_count"),
                count_if(is_total).alias("total_rows"),
                exact_sum(when(is_total, col("population"))).alias("population"),
            )
        )

    def _outputs(self) -> dict[str, Output]:
        # The year only affects the input, so a placeholder is enough to resolve the outputs.
        (dataflow,) = read_document(
            document("yearly_population"), {"year": ""}, self.base_dir
        )
        return {output.name: output for output in dataflow.outputs}


def read_legacy_file(
    spark: SparkSession, path: str, multiline: bool = False, line_separator: str = "\n"
) -> DataFrame:
    """Read a yearly file in the legacy format: Latin-1, tab-separated, no header, `..` for null.

    The line separator is explicit because, without a header, Spark could infer it from a quoted line break.
    """
    (dataflow,) = read_document(
        document("legacy_file"),
        {"path": path, "multiline": multiline, "line_end": line_separator},
    )
    return build_datasets(spark, dataflow)["published"]
