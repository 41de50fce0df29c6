"""Streaming jobs for the corrections feed, which has at-least-once delivery and may contain very late data.

These jobs never drop late rows, so none uses a watermark. Jobs that must count each correction once
deduplicate by ID in the state store, using two small entries per correction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyflow.errors import OutOfOrderError
from tallyflow.functions.columns import all_not_null
from tallyflow.functions.numbers import differs_materially, parse_grouped_integer
from tallyflow.jobs.population import (
    ARRIVAL_ORDER,
    YEARLY_FIGURE_KEY,
    ISSUE_ORDER,
    figures,
)
from tallyflow.operators.diff import DEFAULT_LABELS
from tallyflow.operators.merge import MergeRule, get_latest_per_key
from tallyflow.operators.ordered import with_running_aggregate
from tallyflow.operators.skew import (
    deduplicate_stream,
    join_lookup,
    filter_by_batch_keys,
)
from tallyflow.sinks.table import Table, WriteId
from tallyflow.sources.datasets import SCHEMAS
from tallyflow.storage import Location
from tallyflow.streaming.feed import COMPACTION_INTERVAL, Feed

_BASELINE_PARTITIONS = 32


@dataclass(frozen=True)
class _CorrectionsJob:
    spark: SparkSession
    output_dir: str
    compact_every: int | None = field(default=COMPACTION_INTERVAL, kw_only=True)

    def table(self, name: str, *partition_by: str) -> Table:
        path = f"{self.output_dir}/{name}"
        return Table(
            self.spark,
            path,
            partition_by=partition_by,
            compact_every=self.compact_every,
        )

    def _corrections(self, feed: Feed) -> DataFrame:
        return feed.read(self.spark, SCHEMAS["corrections"])

    def _first_arrivals(self, feed: Feed, *columns: str) -> DataFrame:
        return deduplicate_stream(
            self._corrections(feed).select(*columns), "correction_id"
        )


@dataclass(frozen=True)
class OrderedJob(_CorrectionsJob):
    """A job that requires its input files in order of receipt. Duplicate corrections may arrive at any time.

    A batch containing a new out-of-order correction fails before anything is written, and fails again on restart.
    To continue, restart with `set_aside` enabled, which quarantines such corrections in the `out_of_order` table.
    """

    set_aside: bool = field(default=False, kw_only=True)

    def _start_in_order(
        self,
        feed: Feed,
        corrections: DataFrame,
        write: Callable[[DataFrame, WriteId], None],
    ) -> StreamingQuery:
        position_file = Location(self.spark, f"{self.output_dir}/position.json")
        row_position = struct(*ARRIVAL_ORDER)

        def check_order_and_write(batch: DataFrame, write_id: WriteId) -> None:
            last_commit = (
                position_file.read_json()
                if position_file.exists()
                else {"batch": None, "place": [None, None]}
            )
            if last_commit["batch"] == list(write_id):
                return
            # Pass the timestamp through Python as a string to avoid time zone conversion.
            received_at, correction_id = map(lit, last_commit["place"])
            last_position = struct(
                received_at.cast("timestamp_ntz").alias("received_at"),
                correction_id.cast("long").alias("correction_id"),
            )
            max_position = greatest(F.max(row_position), last_position)
            out_of_order_count, *max_position = batch.agg(
                count_if(row_position < last_position),
                max_position.received_at.cast("string"),
                max_position.correction_id,
            ).first()
            if out_of_order_count and not self.set_aside:
                raise OutOfOrderError(
                    f"{out_of_order_count} new corrections were received before others that are already processed"
                )
            if out_of_order_count:
                self.table("out_of_order").append(
                    batch.where(row_position < last_position), write_id
                )
            write(
                (
                    batch.where(row_position >= last_position)
                    if out_of_order_count
                    else batch
                ),
                write_id,
            )
            # Commit the position last, so that a replay repeats the order check until all writes have succeeded.
            position_file.replace_json({"batch": write_id, "place": max_position})

        return feed.start(corrections, self.output_dir, check_order_and_write)


class CorrectionsArchive(_CorrectionsJob):
    """Maintains an append-only table of corrections, deduplicated no matter how late the duplicates arrive."""

    def start(self, feed: Feed) -> StreamingQuery:
        return feed.start(
            self._first_arrivals(feed, "*"),
            self.output_dir,
            self.table("archive").append,
        )

    def read(self) -> DataFrame:
        return self.table("archive").read()


class LatestCorrections(_CorrectionsJob):
    """Upserts the most recently issued correction per figure. Rows with a null key column go to `set_aside`.

    The target table serves as the state: a row is only replaced by a correction issued later. The table is bucketed
    by figure within each year, so a batch rewrites only the affected buckets.
    """

    def start(self, feed: Feed) -> StreamingQuery:
        return feed.start(
            self._corrections(feed), self.output_dir, self._upsert, stateful=False
        )

    def read(self) -> DataFrame:
        return self.table("latest").read()

    def _upsert(self, batch: DataFrame, write_id: WriteId) -> None:
        null_key_rows = batch.where(~all_not_null(*YEARLY_FIGURE_KEY)).dropDuplicates(
            ["correction_id"]
        )
        self.table("set_aside").merge(
            null_key_rows, MergeRule(["correction_id"]), write_id
        )
        valid_rows = batch.where(all_not_null(*YEARLY_FIGURE_KEY)).select(
            *YEARLY_FIGURE_KEY, "total", *ISSUE_ORDER
        )
        rule = MergeRule(YEARLY_FIGURE_KEY, newer_by=ISSUE_ORDER)
        self.table("latest", "yr").merge(
            get_latest_per_key(valid_rows, YEARLY_FIGURE_KEY, ISSUE_ORDER),
            rule,
            write_id,
        )


class DailyCorrections(_CorrectionsJob):
    """Counts corrections, withdrawals and corrections received over 24 hours late, by issue date and province."""

    def start(self, feed: Feed) -> StreamingQuery:
        keys = ["issue_date", "provincia"]
        counts = (
            self._first_arrivals(
                feed, "correction_id", "issued_at", "received_at", "provincia", "total"
            )
            .where(all_not_null("issued_at"))
            .withColumn("issue_date", col("issued_at").cast("date"))
            .groupBy(*keys)
            .agg(
                count("*").alias("correction_count"),
                count_if(col("total").isNull()).alias("withdrawals"),
                count_if(expr("received_at > issued_at + INTERVAL 24 HOURS")).alias(
                    "late_count"
                ),
            )
        )

        def upsert(updates: DataFrame, write_id: WriteId) -> None:
            self.table("daily").merge(
                updates, MergeRule(keys, null_safe=True), write_id
            )

        return feed.start(counts, self.output_dir, upsert, "update")

    def read(self) -> DataFrame:
        return self.table("daily").read()


class ChangeFeed(OrderedJob):
    """Writes a change log of new, modified and withdrawn figures, skipping no-op corrections.

    The `last_values` table stores each figure's latest value. A batch reads and rewrites only the affected buckets.
    """

    def start(self, feed: Feed) -> StreamingQuery:
        corrections = self._first_arrivals(
            feed, *ARRIVAL_ORDER, *YEARLY_FIGURE_KEY, "total"
        ).where(all_not_null(*YEARLY_FIGURE_KEY))
        return self._start_in_order(feed, corrections, self._log_changes)

    def read(self) -> DataFrame:
        return self.table("change_log").read()

    def _log_changes(self, batch: DataFrame, write_id: WriteId) -> None:
        last_values = self.table("last_values")
        # Write the change log first: until it is committed, a replay must see the previous `last_values`.
        self.table("change_log").append(self._changes(batch, last_values), write_id)
        latest = get_latest_per_key(batch, YEARLY_FIGURE_KEY, ARRIVAL_ORDER)
        last_values.merge(
            latest.select(*YEARLY_FIGURE_KEY, "total"), YEARLY_FIGURE_KEY, write_id
        )

    @staticmethod
    def _changes(batch: DataFrame, last_values: Table) -> DataFrame:
        stored_values = (
            last_values.read_keys(batch, YEARLY_FIGURE_KEY)
            if last_values.exists()
            else batch.limit(0)
        )
        batch = join_lookup(
            batch,
            stored_values.select(
                *YEARLY_FIGURE_KEY, col("total").alias("stored_total")
            ),
            YEARLY_FIGURE_KEY,
        )
        # Keys may be skewed: a single figure can account for a large share of a batch.
        with_previous = with_running_aggregate(
            batch,
            YEARLY_FIGURE_KEY,
            ARRIVAL_ORDER,
            "max",
            struct(*ARRIVAL_ORDER, "total"),
            before="previous",
        )
        old_total = col("old_total")
        new_total = col("new_total")
        return (
            with_previous.select(
                "correction_id",
                *YEARLY_FIGURE_KEY,
                when(all_not_null("previous"), col("previous.total"))
                .otherwise(col("stored_total"))
                .alias("old_total"),
                col("total").alias("new_total"),
            )
            .where(~old_total.eqNullSafe(new_total))
            .select(
                "*",
                DEFAULT_LABELS.classify(
                    old_total.isNotNull(), new_total.isNotNull(), lit(True)
                ),
            )
        )


@dataclass(frozen=True)
class LateCorrections(OrderedJob):
    """Routes corrections issued over `allowed_hours` before the high-water mark to `late`, the rest to `on_time`.

    The high-water mark is the latest issue time among all previously received corrections. Unlike a Spark
    watermark it is updated per row, so the result does not depend on micro-batch boundaries.
    """

    allowed_hours: int = 168

    def start(self, feed: Feed) -> StreamingQuery:
        return self._start_in_order(feed, self._first_arrivals(feed, "*"), self._route)

    def read(self) -> DataFrame:
        return (
            self.table("late")
            .read()
            .select("correction_id", "issued_at", "received_at", "high_mark")
        )

    def routes(self) -> DataFrame:
        """Return every processed correction with its `route`: `on_time`, `late` or, if quarantined, `out_of_order`."""
        route_dfs = (
            self.table(route)
            .read()
            .select(
                "correction_id", "issued_at", "received_at", lit(route).alias("route")
            )
            for route in ("on_time", "late", "out_of_order")
            if route == "on_time" or self.table(route).exists()
        )
        return reduce(DataFrame.union, route_dfs)

    def _route(self, batch: DataFrame, write_id: WriteId) -> None:
        high_mark_table = self.table("high_mark")
        # Pass the high-water mark through Python as a string to avoid time zone conversion.
        stored_high_mark = (
            high_mark_table.read().select(col("high_mark").cast("string")).first()[0]
            if high_mark_table.exists()
            else None
        )
        previous_high_mark = lit(stored_high_mark).cast("timestamp_ntz")
        with_high_mark = with_running_aggregate(
            batch, [], ARRIVAL_ORDER, "max", col("issued_at"), before="high_mark"
        ).withColumn("high_mark", greatest("high_mark", previous_high_mark))
        is_late = expr(
            f"(issued_at < high_mark - INTERVAL {self.allowed_hours} HOURS) IS TRUE"
        )
        self.table("late").append(with_high_mark.where(is_late), write_id)
        self.table("on_time").append(with_high_mark.where(~is_late), write_id)
        # Update the high-water mark last: until both outputs are committed, a replay must see the previous value.
        high_mark_table.overwrite(
            batch.agg(
                greatest(F.max("issued_at"), previous_high_mark).alias("high_mark")
            ),
            write_id,
        )


@dataclass(frozen=True)
class CorrectionScreening(_CorrectionsJob):
    """Validates each correction against the published figures in `population`.

    The verdict is the first match among `unknown_key`, `withdrawn`, `unreadable`, `no_baseline`,
    `suspect` (differs by more than 5 and more than 10%) and `accepted`. The baseline is written once, partitioned
    by a hash of year and province, so each batch reads only the partitions it needs.
    """

    population: DataFrame

    def start(self, feed: Feed) -> StreamingQuery:
        if not self.table("baseline").exists():
            self.refresh_baseline()
        return feed.start(
            self._first_arrivals(feed, "correction_id", *YEARLY_FIGURE_KEY, "total"),
            self.output_dir,
            self._screen,
        )

    def refresh_baseline(self) -> None:
        """Rebuild the baseline table, for example after a new yearly file arrives."""
        baseline = figures(
            self.population.where(all_not_null(*YEARLY_FIGURE_KEY)), YEARLY_FIGURE_KEY
        ).withColumn("part", _baseline_partition_id())
        self.table("baseline", "part").overwrite(baseline.hint("rebalance", "part"))

    def baseline_for(self, batch: DataFrame) -> DataFrame:
        partition_ids = batch.agg(collect_set(_baseline_partition_id())).first()[0]
        return filter_by_batch_keys(
            self.table("baseline")
            .read()
            .where(col("part").isin(partition_ids))
            .drop("part"),
            batch,
            YEARLY_FIGURE_KEY,
        )

    def read(self) -> DataFrame:
        return self.table("verdicts").read()

    def _screen(self, batch: DataFrame, write_id: WriteId) -> None:
        baseline = self.baseline_for(batch).withColumn("known", lit(True))
        corrected = parse_grouped_integer("total")
        published = col("population")
        verdict = (
            when(col("known").isNull(), "unknown_key")
            .when(col("total").isNull(), "withdrawn")
            .when(corrected.isNull(), "unreadable")
            .when(published.isNull(), "no_baseline")
            .when(differs_materially(published, corrected), "suspect")
            .otherwise("accepted")
        )
        results = join_lookup(batch, baseline, YEARLY_FIGURE_KEY).select(
            "correction_id",
            corrected.alias("corrected"),
            published.alias("published"),
            verdict.alias("verdict"),
        )
        self.table("verdicts").append(results, write_id)


def _baseline_partition_id() -> Column:
    return pmod(F.hash(col("yr").cast("int"), "provincia"), _BASELINE_PARTITIONS)
