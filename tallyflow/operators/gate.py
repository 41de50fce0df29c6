"""Data quality gate: export a rule's findings, summarize them and report pass or fail."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tallyflow.functions.columns import columns
from tallyflow.sinks.files import write_csv
from tallyflow.storage import observe_metrics, spill

SAMPLE_ROWS = 10
ROWS_PER_EXPORT_FILE = 1_000_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. `rows` holds all findings, whether the check passed or failed."""

    rows: DataFrame
    findings: int
    counts: dict[str, int]
    sample: list[Row]
    export_path: str

    @property
    def passed(self) -> bool:
        return self.findings == 0

    def describe(self) -> str:
        if self.passed:
            return "no findings"
        lines = [f"{self.findings} findings, exported to {self.export_path}"]
        lines += [f"  {kind}: {count}" for kind, count in self.counts.items()]
        lines += [
            "  "
            + ", ".join(f"{name}={value!r}" for name, value in row.asDict().items())
            for row in self.sample
        ]
        return "\n".join(lines)


def get_first_findings(
    findings: DataFrame, order_by: Sequence[str], limit: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the first `limit` findings sorted by `order_by`, nulls last."""
    return findings.orderBy(*(key.asc_nulls_last() for key in columns(order_by))).limit(
        limit
    )


def gate(
    findings: DataFrame,
    export_path: str,
    sep: str = ";",
    *,
    escape: str = '"',
    kinds: Mapping[str, Column] | None = None,
    sample_by: Sequence[str] = (),
    compressed: bool = False,
) -> CheckResult:
    """Export all findings as CSV with a header and pass only if there are none.

    Even an empty export overwrites the previous one, so no stale findings remain. Small exports are written
    as a single file. `kinds` maps names to conditions to count; `sample_by` sorts the reported sample.
    The findings are materialized once for all later uses. Set `compressed` to gzip the export.
    """
    kinds = kinds or {}
    kind_metrics = {
        f"kind_{i}": count_if(condition) for i, condition in enumerate(kinds.values())
    }
    findings, observation = observe_metrics(
        findings, total=F.count("*"), **kind_metrics
    )
    findings = spill(findings)
    total, *counts = observation.get.values()

    num_files = math.ceil(total / ROWS_PER_EXPORT_FILE) or 1
    options = {
        "maxRecordsPerFile": str(ROWS_PER_EXPORT_FILE),
        **(_GZIP_OPTIONS if compressed else {}),
    }
    write_csv(
        findings.coalesce(num_files), export_path, sep, escape=escape, options=options
    )
    sample = (
        get_first_findings(findings, sample_by).collect() if sample_by and total else []
    )
    result = CheckResult(
        findings,
        total,
        {kind: n for kind, n in zip(kinds, counts) if n},
        sample,
        export_path,
    )
    log.info("check %s: %s", "passed" if result.passed else "failed", result.describe())
    return result
