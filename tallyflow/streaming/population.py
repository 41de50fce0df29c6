"""Streaming jobs that process yearly population files as they arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyflow.jobs.loading.documents import document
from tallyflow.jobs.population import MUNICIPALITY_KEY, SEX_RULE
from tallyflow.operators.merge import MergeRule
from tallyflow.plans import read_document
from tallyflow.plans.journal import start_or_resume
from tallyflow.plans.runner import run_dataflow
from tallyflow.plans.steps import Dataflow
from tallyflow.sinks.table import Table, WriteId
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.storage import Location
from tallyflow.streaming.feed import COMPACTION_INTERVAL, Feed


@dataclass(frozen=True)
class HistoryIngest:
    """Appends incoming rows to the date-partitioned JSON history, and per-sex rows to the raw table, exactly once.

    Each micro-batch is a resumable run of a metadata-driven dataflow. The run date is `load_date`, defaulting to
    the date the batch is first processed.
    """

    spark: SparkSession
    output_dir: str
    load_date: date | str | None = None

    def start(self, feed: Feed) -> StreamingQuery:
        stream_df = feed.read(self.spark, SCHEMAS["muni_population"])
        return feed.start(stream_df, self.output_dir, self._load, stateful=False)

    def read(self) -> DataFrame:
        """Return the union of both outputs, with each row tagged by its `output_name`."""
        schema = f"{SCHEMAS['muni_population']}, domain string, load_date date"
        output_dfs = (
            output.read(self.spark, schema).select(
                lit(output.name).alias("output_name"), "*"
            )
            for output in self._dataflow(date.today()).outputs
        )
        return reduce(DataFrame.unionByName, output_dfs)

    def _load(self, batch: DataFrame, write_id: WriteId) -> None:
        batch_dir = Location(
            self.spark,
            f"{self.output_dir}/batches/{write_id.writer}/{write_id.sequence}",
        )
        journal, parameters = start_or_resume(
            batch_dir, {"run_date": str(self.load_date or date.today())}, write_id
        )
        run_dataflow(
            self.spark,
            self._dataflow(parameters["run_date"]),
            [],
            journal,
            inputs={"published": batch},
        )

    def _dataflow(self, run_date: date | str) -> Dataflow:
        (dataflow,) = read_document(
            document("arriving_population"), {"run_date": run_date}, self.output_dir
        )
        return dataflow


@dataclass(frozen=True)
class SexTotalMonitor:
    """Maintains a table of the municipalities that fail the sex total check, updating it as rows arrive.

    The streaming state holds three values per municipality and year. A finding is deleted as soon
    as later rows resolve it.
    """

    spark: SparkSession
    output_dir: str

    @property
    def findings(self) -> Table:
        return Table(
            self.spark,
            f"{self.output_dir}/findings",
            partition_by=["yr"],
            compact_every=COMPACTION_INTERVAL,
        )

    def start(self, feed: Feed) -> StreamingQuery:
        groups = SEX_RULE.assess(
            feed.read(self.spark, SCHEMAS["muni_population"]), ["yr", *MUNICIPALITY_KEY]
        )
        check_results = groups.drop("parts_sum", "missing_parts").withColumn(
            "sound", col("reason").isNull()
        )
        return feed.start(check_results, self.output_dir, self._update, "update")

    def read(self) -> DataFrame:
        return self.findings.read()

    def _update(self, updates: DataFrame, write_id: WriteId) -> None:
        self.findings.merge(
            updates,
            MergeRule(["yr", *MUNICIPALITY_KEY], null_safe=True, delete_flag="sound"),
            write_id,
        )
