"""Metadata-driven loads and data-quality checks for official statistics, on PySpark."""

from tallyflow.operators.diff import ChangeLabels, count_changes, diff
from tallyflow.operators.digests import DigestTree, digest_diff
from tallyflow.operators.gate import CheckResult, gate
from tallyflow.operators.merge import MergeRule, preview_merge
from tallyflow.operators.reconcile import TotalRule
from tallyflow.operators.windows import WindowField, with_window_fields
from tallyflow.plans import build_datasets, read_document, run_document
from tallyflow.sinks.layout import Buckets
from tallyflow.sinks.table import Table

__all__ = [
    "Buckets",
    "ChangeLabels",
    "CheckResult",
    "DigestTree",
    "MergeRule",
    "Table",
    "TotalRule",
    "WindowField",
    "build_datasets",
    "count_changes",
    "diff",
    "digest_diff",
    "gate",
    "preview_merge",
    "read_document",
    "run_document",
    "with_window_fields",
]
