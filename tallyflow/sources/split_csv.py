"""Read multiline CSV files in parallel splits. Spark's built-in reader is limited to one task per multiline file.

A task that starts mid-file cannot know whether it is inside a quoted value, so it tracks the parse state of its block
of lines for both cases. One summary row per block is then enough to resolve the actual state, and from that the line
on which each record starts. Each file is scanned once, and only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    last,
    lead,
    lit,
    min_by,
    nvl,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyflow.errors import UnreadableInputError
from tallyflow.functions.columns import columns
from tallyflow.functions.encodings import decode_bytes, is_ascii_based
from tallyflow.sources.csv_records import (
    CsvDialect,
    raise_file_error,
    is_blank,
    get_listing_options,
)
from tallyflow.storage import observe_metrics, spill

# Per-line parse state. `start` is the line within the block where the record starts (-1 if in an earlier block),
# and `open` is whether the line ends inside a quoted value.
_PARSE_STATE_TYPE = "struct<start: bigint, open: boolean>"


@dataclass(frozen=True)
class SplittableCsvSource:
    """A source for CSV files in UTF-8 or a single-byte encoding. Accepts the `CsvDialect` options.

    `line_column` names an extra column holding each record's starting line number. Lines are delimited by line feeds
    and numbered from 1 in each file. Reading is eager because it spills the lines to the checkpoint directory.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    schema: str | StructType | None = None
    line_column: str | None = None

    costly_to_rescan = True

    def __post_init__(self):
        if not is_ascii_based(CsvDialect.of(self.options).encoding):
            raise ValueError(
                "UTF-16 cannot be split at its line feeds; read such files whole"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        dialect = CsvDialect.of(self.options)
        raw_lines = spark.read.options(**get_listing_options(self.options)).text(
            self.path, lineSep="\n"
        )
        metadata = raw_lines.metadataColumn("_metadata")
        partition_columns = columns(raw_lines.columns[1:])
        decode_error = raise_file_error(
            f"is not valid {dialect.encoding}", metadata.file_path
        )
        lines = raw_lines.select(
            *partition_columns,
            metadata.file_path.alias("_path"),
            metadata.file_block_start.alias("_offset"),
            xxhash64(metadata.file_path, metadata.file_block_start).alias("_block"),
            coalesce(
                decode_bytes(col("value").cast("binary"), dialect.encoding),
                decode_error,
            ).alias("_line"),
        )
        # Materialize to keep block boundaries stable. A rescan after executor loss could split the files differently.
        lines = spill(
            lines.withColumn(
                "_courses", _line_parse_states(col("_block"), col("_line"), dialect)
            )
        )

        state = _select_parse_state()
        numbered_lines = lines.join(
            _compute_block_start_states(lines), "_block"
        ).withColumns(
            {
                "_number": col("_first_line") + col("_courses.line"),
                "_start": _record_start_line(state),
            }
        )
        is_single_line = (state.start == col("_courses.line")) & ~state.open
        record_keys = [
            *partition_columns,
            "_path",
            "_start",
            (col("_start") == col("_first_record")).alias("_first"),
        ]
        record_text = array_join(
            sort_array(collect_list(struct("_number", "_line")))["_line"], "\n"
        )
        records = numbered_lines.where(is_single_line & ~is_blank(col("_line"))).select(
            *record_keys, col("_line").alias("_record")
        )
        records = records.union(
            numbered_lines.where(~is_single_line).groupBy(*record_keys).agg(record_text)
        )
        line_number_columns = (
            [col("_start").alias(self.line_column)] if self.line_column else []
        )
        return dialect.table(
            records, self.schema, [*partition_columns, *line_number_columns]
        )


def _line_parse_states(block_id: Column, line: Column, dialect: CsvDialect) -> Column:
    """Return each line's index in its block and its parse states for a block starting `outside` or `inside` quotes."""

    def propagate_state(
        opens: np.ndarray,
        stays_open: np.ndarray,
        line_numbers: np.ndarray,
        initial_state: dict,
    ) -> pa.StructArray:
        # Each line preserves, toggles or resets the quote state, so count the toggles since the last reset.
        toggles = np.cumsum(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(opens)), -1)
        )
        is_open = (
            toggles
            + np.where(
                last_reset >= 0,
                opens[last_reset] - toggles[last_reset],
                initial_state["open"],
            )
        ) % 2 == 1
        record_starts = np.where(
            np.append(initial_state["open"], is_open[:-1]),
            initial_state["start"],
            line_numbers,
        )
        return pa.StructArray.from_arrays(
            [np.maximum.accumulate(record_starts), is_open], ["start", "open"]
        )

    @arrow_udf(f"line bigint, outside {_PARSE_STATE_TYPE}, inside {_PARSE_STATE_TYPE}")
    def compute_parse_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        initial_states = {
            "line": -1,
            "outside": {"start": -1, "open": False},
            "inside": {"start": -1, "open": True},
        }
        last_block_id, last_states = None, initial_states
        for batch in batches:
            fields, results = [
                array.to_numpy(zero_copy_only=False) for array in batch.flatten()
            ], []
            block_boundaries = np.flatnonzero(np.diff(fields[0])) + 1
            for block_ids, opens, stays_open in zip(
                *(np.split(array, block_boundaries) for array in fields)
            ):
                previous_states = (
                    last_states if block_ids[0] == last_block_id else initial_states
                )
                line_numbers = previous_states["line"] + 1 + np.arange(len(block_ids))
                states = [
                    propagate_state(
                        opens, stays_open, line_numbers, previous_states[key]
                    )
                    for key in ("outside", "inside")
                ]
                results.append(
                    pa.StructArray.from_arrays(
                        [line_numbers, *states], list(initial_states)
                    )
                )
                last_block_id = block_ids[0]
                last_states = results[-1][-1].as_py()
            yield pa.concat_arrays(results)

    ends_quoted = (
        dialect.ends_quoted(line, starts_quoted) for starts_quoted in (False, True)
    )
    return compute_parse_states.asNondeterministic()(struct(block_id, *ends_quoted))


def _select_parse_state() -> Column:
    return when(col("_quoted"), col("_courses.inside")).otherwise(
        col("_courses.outside")
    )


def _record_start_line(state: Column) -> Column:
    return when(state.start >= 0, col("_first_line") + state.start).otherwise(
        col("_carried")
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute the parse state at the start of each block.

    `_first_line` is the block's first line number, `_quoted` is whether it starts inside a quoted value, and
    `_carried` is the starting line of a record continued from an earlier block. `_first_record` is the starting
    line of the file's first record. Raises `UnreadableInputError` if a file ends inside a quoted value.
    """
    line_number = col("_courses.line")
    outside = col("_courses.outside")
    inside = col("_courses.inside")
    blocks = lines.groupBy("_block", "_path", "_offset").agg(
        F.max("_courses").alias("_courses"),
        F.min(when(~is_blank(col("_line")), line_number)).alias("_filled"),
    )
    file_window = Window.partitionBy("_path").orderBy("_offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # Like a single line, each block preserves, toggles or resets the quote state.
    reset_offset = when(
        outside.open == inside.open, outside.open.cast("int") - col("_flips")
    )
    state = _select_parse_state()
    blocks = (
        blocks.withColumn(
            "_flips", count_if(outside.open & ~inside.open).over(preceding_window)
        )
        .withColumn(
            "_first_line",
            1 + nvl(F.sum(line_number + 1).over(preceding_window), lit(0)),
        )
        .withColumn(
            "_quoted",
            (
                col("_flips")
                + nvl(last(reset_offset, True).over(preceding_window), lit(0))
            )
            % 2
            == 1,
        )
        .withColumn(
            "_carried",
            F.max(when(state.start >= 0, col("_first_line") + state.start)).over(
                preceding_window
            ),
        )
        .withColumn(
            "_first_record",
            F.min(col("_first_line") + col("_filled")).over(file_window),
        )
        .withColumn(
            "_unclosed",
            when(
                state.open & lead("_offset").over(file_window).isNull(),
                _record_start_line(state),
            ),
        )
    )
    blocks, unclosed_quote = observe_metrics(
        blocks, path=min_by("_path", "_unclosed"), line=F.min("_unclosed")
    )
    blocks = spill(
        blocks.select("_block", "_first_line", "_quoted", "_carried", "_first_record")
    )
    if unclosed_quote.get["line"]:
        raise UnreadableInputError(
            "{path} never closes a quote of the record on line {line}".format(
                **unclosed_quote.get
            )
        )
    return blocks
