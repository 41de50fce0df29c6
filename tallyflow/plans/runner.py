"""Run dataflows by building a lazy plan for each dataset, then writing the outputs in their declared order."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from os.path import commonprefix
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyflow.errors import DocumentError, TallyflowError
from tallyflow.plans.document import Document, read_document
from tallyflow.plans.journal import RunJournal, start_or_resume
from tallyflow.plans.parameters import Spelled, stringify_values
from tallyflow.plans.steps import Dataflow, FileOutput, Output, TableOutput, TableSource
from tallyflow.sources.files import AnyFileSource
from tallyflow.storage import Location, checkpoint, is_uri

RUNS_FOLDER = "data/runs"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Written:
    """A completed output, with the row count and schema that were written."""

    dataflow: str
    output: Output
    rows: int
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the output's full current contents, using the data types that were written."""
        return self.output.read(spark, self.schema)


class OutputFailed(TallyflowError):
    """An output failed and aborted the run. The outputs in `written` remain committed; later ones were not attempted."""

    def __init__(
        self, dataflow: str, output: str, cause: Exception, written: Sequence[Written]
    ):
        super().__init__(f"output {output!r} of dataflow {dataflow!r} failed: {cause}")
        self.output = output
        self.cause = cause
        self.written = list(written)


def run_document(
    spark: SparkSession,
    document: Document,
    parameters: Mapping[str, Any] | None = None,
    *,
    base_dir: str | None = None,
    table_root: str | None = None,
    run_date: date | str | None = None,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> list[Written]:
    """Run the document's dataflows in order, so that a later one can read what an earlier one wrote.

    Without a `run_id`, a rerun repeats its appends. With one, progress is persisted under `base_dir`:
    a rerun resumes where the run stopped, with its original `run_date`, and every output is written
    exactly once. `stop_after` ends the run after the named output.
    `document` may also be a URI on shared storage.
    """
    if isinstance(document, str) and is_uri(document):
        document = Location(spark, document).read_json()
    parameters = {**(parameters or {}), **({"run_date": run_date} if run_date else {})}
    dataflows = read_document(document, parameters, base_dir, table_root)
    journal = None
    if run_id is not None:
        folder = Location(spark, f"{base_dir or '.'}/{RUNS_FOLDER}/{run_id}")
        journal, initial_parameters = start_or_resume(
            folder, stringify_values(parameters)
        )
        parameters = {
            name: Spelled(value) for name, value in initial_parameters.items()
        }
        dataflows = read_document(document, parameters, base_dir, table_root)

    written: list[Written] = []
    for dataflow_index, dataflow in enumerate(
        _truncate_dataflows(dataflows, stop_after)
    ):
        run_dataflow(spark, dataflow, written, journal, dataflow_index)
    return written


def run_dataflow(
    spark: SparkSession,
    dataflow: Dataflow,
    written: list[Written],
    journal: RunJournal | None = None,
    dataflow_index: int = 0,
    inputs: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the outputs not yet marked as done in the journal, appending each result to `written`."""
    steps = {
        f"{dataflow_index}-{output_index}": output
        for output_index, output in enumerate(dataflow.outputs)
    }
    pending = {
        step_id: output
        for step_id, output in steps.items()
        if not (journal and journal.is_done(step_id))
    }
    if not pending:
        return
    with _prepare_output_datasets(
        spark, dataflow, list(pending.values()), inputs
    ) as datasets:
        for step_id, output in pending.items():
            try:
                row_count = output.write(
                    spark,
                    datasets[output.input],
                    journal.once(step_id) if journal else None,
                )
            except Exception as error:
                raise OutputFailed(
                    dataflow.name, output.name, error, written
                ) from error
            if journal:
                journal.mark_done(step_id, row_count)
            written.append(
                Written(dataflow.name, output, row_count, datasets[output.input].schema)
            )
            log.info(
                "dataflow %s wrote %d rows to %s", dataflow.name, row_count, output.name
            )


def build_datasets(
    spark: SparkSession,
    dataflow: Dataflow,
    inputs: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Build a lazy DataFrame for each named dataset of the dataflow. DataFrames in `inputs` override declared inputs."""
    plans, lineages = _build_step_plans(spark, dataflow, inputs)
    return {name: plans[lineage[-1]] for name, lineage in lineages.items()}


def _build_step_plans(
    spark: SparkSession, dataflow: Dataflow, inputs: Mapping[str, DataFrame] | None
) -> tuple[list[DataFrame], dict[str, list[int]]]:
    """Return the plans of all steps, inputs first, and each dataset's lineage as indices into those plans."""
    overrides = inputs or {}
    plans = [
        overrides[spec.name] if spec.name in overrides else spec.source.read(spark)
        for spec in dataflow.inputs
    ]
    lineages = {spec.name: [index] for index, spec in enumerate(dataflow.inputs)}
    for step in dataflow.transformations:
        lineage = lineages[step.input]
        lineages[step.name] = [*lineage, len(plans)]
        plans.append(step.apply(plans[lineage[-1]]))
    return plans, lineages


@contextmanager
def _prepare_output_datasets(
    spark: SparkSession,
    dataflow: Dataflow,
    outputs: Sequence[Output],
    inputs: Mapping[str, DataFrame] | None,
) -> Iterator[dict[str, DataFrame]]:
    """Yield the datasets to write, checkpointing on read/write conflicts and caching to avoid reparsing text files."""
    plans, lineages = _build_step_plans(spark, dataflow, inputs)
    datasets = {output.input: plans[lineages[output.input][-1]] for output in outputs}
    # Caching drops the source file metadata that the `input_file_*` functions need.
    cacheable = not any(
        "input_file_" in sql.lower()
        for step in dataflow.transformations
        for sql in step.expressions
    )
    cached_dfs = []
    try:
        for index, spec in enumerate(dataflow.inputs):
            downstream = [
                output.input for output in outputs if lineages[output.input][0] == index
            ]
            if _has_read_write_conflict(spark, spec.source, outputs):
                datasets.update(
                    {name: checkpoint(datasets[name]) for name in set(downstream)}
                )
            elif (
                len(downstream) > 1
                and isinstance(spec.source, AnyFileSource)
                and spec.source.costly_to_rescan
                and cacheable
            ):
                last_shared_step = commonprefix(
                    [lineages[name] for name in downstream]
                )[-1]
                cached_dfs.append(plans[last_shared_step].persist())
        yield datasets
    finally:
        for df in cached_dfs:
            df.unpersist()


def _has_read_write_conflict(
    spark: SparkSession, source: AnyFileSource | TableSource, outputs: Sequence[Output]
) -> bool:
    """Return whether writing an output may change what a later output reads from the source.

    A table snapshot stays readable after one write, so a table only conflicts if it is written more than once.
    """
    if isinstance(source, AnyFileSource):
        return any(_writes_to_source(spark, output, source) for output in outputs)
    target_uris = [
        Location(spark, output.path).uri
        for output in outputs
        if isinstance(output, TableOutput)
    ]
    return target_uris.count(Location(spark, source.path).uri) > 1


def _writes_to_source(
    spark: SparkSession, output: Output, source: AnyFileSource
) -> bool:
    """Return whether the output may overwrite or add to the files that the source reads."""
    if not isinstance(output, FileOutput):
        return False
    target_uri = Location(spark, output.sink.path).uri + "/"
    source_prefix = re.split(r"[*?\[{]", Location(spark, source.path).uri + "/")[0]
    return target_uri.startswith(source_prefix) or source_prefix.startswith(target_uri)


def _truncate_dataflows(
    dataflows: Sequence[Dataflow], last_output: str | None
) -> Sequence[Dataflow]:
    if last_output is None:
        return dataflows
    for index, dataflow in enumerate(dataflows):
        names = [output.name for output in dataflow.outputs]
        if last_output in names:
            return [
                *dataflows[:index],
                replace(
                    dataflow, outputs=dataflow.outputs[: names.index(last_output) + 1]
                ),
            ]
    raise DocumentError(f"there is no output {last_output!r} to stop after")
