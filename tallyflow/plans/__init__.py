"""Parse and run dataflows declared in a JSON metadata document."""

from tallyflow.plans.document import read_document
from tallyflow.plans.runner import OutputFailed, Written, build_datasets, run_document

__all__ = ["OutputFailed", "Written", "build_datasets", "read_document", "run_document"]
