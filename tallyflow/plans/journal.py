"""Persist the progress of a resumable run to a folder so that it survives process restarts."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date

from tallyflow.errors import DocumentError
from tallyflow.plans.steps import IdempotencyContext
from tallyflow.sinks.table import WriteId
from tallyflow.storage import Location


class RunJournal:
    """Tracks which outputs of a run have completed and makes retries of the others idempotent.

    An output is identified by its `step_id`, which is unique within the document.
    """

    def __init__(self, folder: Location, write_id: WriteId):
        self._folder = folder
        self._write_id = write_id
        self._entries = set(folder.names())

    def is_done(self, step_id: str) -> bool:
        return f"{step_id}.done.json" in self._entries

    def once(self, step_id: str) -> IdempotencyContext:
        write_id = self._write_id._replace(writer=f"{self._write_id.writer}/{step_id}")
        return IdempotencyContext(write_id, self._folder / f"{step_id}.staged.json")

    def mark_done(self, step_id: str, row_count: int) -> None:
        (self._folder / f"{step_id}.done.json").create_json({"rows": row_count})


def start_or_resume(
    folder: Location, parameters: Mapping[str, str], write_id: WriteId | None = None
) -> tuple[RunJournal, dict[str, str]]:
    """Start or resume a run, returning its journal and its original parameters, including `run_date`."""
    start_file = folder / "start.json"
    if not start_file.exists():
        initial_parameters = {"run_date": date.today().isoformat(), **parameters}
        start_file.create_json(
            {"writer": uuid.uuid4().hex, "parameters": initial_parameters}
        )
    run = start_file.read_json()
    changed = [
        name
        for name in parameters
        if name != "run_date" and run["parameters"].get(name) != parameters[name]
    ]
    if changed:
        raise DocumentError(
            f"the run in {folder.uri} was started with other values of {', '.join(changed)}"
        )
    return RunJournal(folder, write_id or WriteId(run["writer"])), run["parameters"]
