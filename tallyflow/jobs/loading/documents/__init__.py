"""The metadata documents that ship with the library."""

import json
from importlib import resources
from typing import Any


def document(name: str) -> dict[str, Any]:
    """Load the document `<name>.json` as a package resource, so it also works when the package is zipped."""
    return json.loads(
        resources.files(__name__).joinpath(f"{name}.json").read_text(encoding="utf-8")
    )
