"""Pure-Python reference implementation of the yearly load, used to verify the Spark job."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

from tests.support import query_duckdb


class LoadModel:
    def __init__(self, folder: str):
        self.files = defaultdict(list)
        for year, *values in query_duckdb(folder, "FROM muni_population"):
            self.files[year].append(tuple(value or None for value in values))
        self.outputs = {"last": [], "historic": [], "merged": [], "raw": []}
        self.writes = []

    def run(self, year: int, day: date, files_only: bool = False) -> bool:
        """Load one year and return whether the run completed."""
        rows = [(*row, "demography", day) for row in self.files[year]]
        self.outputs["last"] = rows
        self.outputs["historic"] = self.outputs["historic"] + rows
        source_rows = [row for row in rows if row[2] not in (None, "Ambos sexos")]
        target_keys = {row[:3] for row in self.outputs["merged"] if None not in row[:3]}
        matched_rows = [row for row in source_rows if row[:3] in target_keys]
        updates = {row[:3]: row for row in matched_rows}
        if files_only or len(updates) < len(matched_rows):
            return False
        inserts = [row for row in source_rows if row[:3] not in target_keys]
        updated_count = sum(row[:3] in updates for row in self.outputs["merged"])
        self.outputs["merged"] = [
            updates.get(row[:3], row) for row in self.outputs["merged"]
        ] + inserts
        self.outputs["raw"] += source_rows
        version = len(self.writes) // 2
        self.writes.append(
            (
                "merged",
                version,
                year,
                "MERGE" if version else "WRITE",
                len(inserts),
                updated_count,
            )
        )
        self.writes.append(("raw", version, year, "WRITE", len(source_rows), 0))
        return True

    def backfill(self, day: date) -> list[tuple]:
        report = []
        for year in sorted(self.files):
            status = "loaded" if self.run(year, day) else "failed"
            report.append((year, status, *map(len, self.outputs.values())))
        return report

    def rows(self) -> list[tuple]:
        return [(name, *row) for name, rows in self.outputs.items() for row in rows]

    def inventory(self) -> list[tuple]:
        counts = Counter((row[0], row[-1]) for row in self.rows())
        null_key_counts = Counter(
            (row[0], row[-1]) for row in self.rows() if None in row[1:4]
        )
        return [
            (*group, count, null_key_counts[group]) for group, count in counts.items()
        ]
