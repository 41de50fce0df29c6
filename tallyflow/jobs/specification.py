"""DuckDB reference queries that specify each job's output independently of its Spark implementation.

Each query is a `.sql` file next to its job and reads the raw datasets as views. `{{ name }}` expands to the
fragment `name.sql` in this directory or next to the query. The tests run both the query and the job.
"""

from __future__ import annotations

import re
from pathlib import Path

_JOBS_DIR = Path(__file__).parent


def load_specification_sql(name: str, root: Path = _JOBS_DIR) -> str:
    """Load and expand the query or fragment `name`, searching under `root` and then in the jobs directory."""
    for path in (*root.rglob(f"{name}.sql"), *_JOBS_DIR.glob(f"{name}.sql")):
        template = path.read_text(encoding="utf-8")
        return re.sub(
            r"\{\{ (\w+) \}\}",
            lambda match: f"(\n{load_specification_sql(match[1], root)})",
            template,
        )
    raise FileNotFoundError(f"there is no {name}.sql under {root}")
