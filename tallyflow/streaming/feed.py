"""Stream files from a landing directory with exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.sinks.table import WriteId
from tallyflow.sources.files import FileSource
from tallyflow.storage import Location, spilled

# Every micro-batch adds files to its output tables, so compact them after this many writes.
COMPACTION_INTERVAL = 50


@dataclass(frozen=True)
class Feed:
    """A landing directory whose files are read oldest first, at most `max_files` per micro-batch.

    With a trigger `interval` such as "5 minutes", the query keeps running. Without one, it processes all
    available files and stops.
    """

    path: str
    format: str = "parquet"
    max_files: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return FileSource(
            self.path, self.format, {"maxFilesPerTrigger": str(self.max_files)}, schema
        ).stream(spark)

    def start(
        self,
        stream_df: DataFrame,
        output_dir: str,
        write: Callable[[DataFrame, WriteId], object],
        output_mode: str = "append",
        stateful: bool = True,
    ) -> StreamingQuery:
        """Start a query that calls `write` for each micro-batch of `stream_df`, checkpointing under `output_dir`.

        After a failure, Spark replays the last batch with the same ID, so tables that already committed it
        skip it. A `stateful` batch is materialized before it is passed to `write`: its state must be
        updated exactly once, whether `write` reads the batch several times or skips it.
        """
        spark = stream_df.sparkSession
        checkpoint_dir = Location(spark, f"{output_dir}/progress")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with (
                spilled(spark, batch) if stateful else nullcontext(batch)
            ) as prepared_batch:
                write(
                    prepared_batch,
                    WriteId((checkpoint_dir / "metadata").read_json()["id"], batch_id),
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint_dir.uri
        )
        return writer.foreachBatch(write_batch).trigger(**trigger).start()
