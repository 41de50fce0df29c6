"""Small synthetic versions of every raw dataset, populated with edge-case values.

All text is synthetic test data, including the corrupted names, lines and JSON bodies.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.jobs.population import AGE_BANDS, ALL_AGES
from tallyflow.sources.datasets import SCHEMAS

MAX_LONG = 2**63 - 1
OTHER_SCHEMAS = {
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz
    """,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, props string",
}

PROVINCES = ["Norte", "Río/Mar, El", "Sur"]
EDGE_CASE_PROVINCES = [None, "", "NORTE", "Norte ", "01", "a=b%41:c", "é" * 200]
TOWNS = [
    "Álamo",
    "Brezo",
    "Cedro",
    "Cedros",
    "Duna",
    "Dunas del Sur",
    "Encina",
    "Fresno",
    "Haya",
    "Olmo",
]
EDGE_CASE_TOWNS = [
    None,
    "",
    " ",
    "..",
    "ÁLAMO",
    "A\N{COMBINING ACUTE ACCENT}lamo",
    "Ãlamo",
    " Brezo\N{NO-BREAK SPACE} ",
    'La "Vega"; 2',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "tab\there",
    "#hash",
    "🌲 pino",
    "￮",
    "municipio",
    "x" * 5_000,
]
SEXES = ["Ambos sexos", "Hombres", "Mujeres"]
EDGE_CASE_SEXES = [None, "", "Total", "hombres", "Hombres ", "No consta"]
EDGE_CASE_TOTALS = [
    None,
    "",
    "..",
    "n/d",
    "1234",
    " 12 ",
    "12,5",
    "12*",
    "-12",
    "+12",
    "012",
    "12.0",
    "1e3",
    "0",
    "-0",
    "3",
    "\t7\n",
    "+",
    "9" * 20,
    "12\N{NO-BREAK SPACE}",
    "1.234\n",
    str(MAX_LONG),
    str(-MAX_LONG - 1),
    "9.223.372.036.854.775.806",
    "١٢",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"datos":[1]}]',
    "12",
    '"{}"',
    "{}",
    '{"error":"no disponible","estado":503}',
    '{"datos":[{"anio":2020,"valor":1}',
    '{"datos":[{"anio":2020}]} x',
    '{"datos":[{"anio":2020}]}}',
    '{"a":1},"b":2',
    '{"a":1},{"datos":[1]}',
    "{'datos':[1]}",
    '{"datos":[{"valor":NaN}]}',
    '{"datos":[{"valor":01}]}',
    '{"datos":[1,]}',
    '{"datos":[],"sexo":"H"}',
    '{"datos":{"anio":1}}',
    '{"datos":"[1]"}',
    '{"Datos":[1]}',
    '{"datos":null}',
    ' {\n"datos" : [ 1, null, "{\\"anio\\":1}", [ {"anio":2} ], { } ] , "provincia" : 7 }\r\n',
    '{"datos":[{"anio":"2020","valor":1.0,"provisional":"true"},{"anio":3000000000,"valor":1e3,"provisional":0}]}',
    '{"datos":[{"anio":-0,"valor":9223372036854775808,"provisional":false},{"valor":1e999,"anio":2.5,"x":{"y":1}}]}',
    '{"provincia":"a\\"b\\\\","municipio":"\\u00c1\\n\\ud83c\\udf32","sexo":"","d\\u0061tos":[{"valor":-5,"a.b":[]}]}',
    '{"provincia":"{","municipio":["x"],"sexo":true,"datos":[{"anio":1}],"otros":[{"n":null},{"n":"null"}]}',
    '{"datos":[{"anio":2020,"valor":1}]}],"x":[1',
    '{"datos":[1]}],"complete":true} junk',
    '{"datos":[1]},"x"] junk',
]
DUPLICATE_FIELD_BODY = '{"sexo":"H","sexo":1,"datos":[1],"datos":[{"valor":1,"valor":"x","anio":null,"anio":2021}]}'
EDGE_CASE_PROPS = [
    None,
    "",
    "{}",
    '{"k": "7"}',
    '{"k": 7.0}',
    '{"k": 1e2}',
    '{"k": -7}',
    '{"k": 9223372036854775808}',
    '{"k": null}',
    '{"K": 1}',
    '{"x": {"k": 1}}',
    '{"k": 1',
    '{"k": 1} x',
    '[{"k": 1}]',
    "{'k': 1}",
    '{"k": 1},{"k": 2}',
    '{"k": [1]}',
    '{"k": 1, "x": }',
    ' {"x": "}", "k": 5} ',
    '{"k": true}',
    '{"k":2}],"x":[1',
    '{"k":3}],"complete":true} junk',
    '{"k": 4},{"closing": "x"}] junk',
    '{"k": 6, "closing": {}}',
]


def format_thousands(count: int) -> str:
    return f"{count:,}".replace(",", ".")


def write_dataset(output_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL({**SCHEMAS, **OTHER_SCHEMAS}[name]))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, output_dir / f"{name}.parquet")


def write_edge_case_datasets(output_dir: Path, seed: int = 1) -> str:
    generator = _DatasetGenerator(random.Random(seed))
    for name in (*SCHEMAS, *OTHER_SCHEMAS):
        write_dataset(output_dir, name, getattr(generator, name)())
    return str(output_dir)


class _DatasetGenerator:
    """Generates the rows of each dataset through a method of the same name."""

    def __init__(self, rng: random.Random):
        self.rng = rng

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.12):
        return (
            self.rng.choice(edge_cases)
            if self.rng.random() < edge_case_rate
            else default
        )

    def place(self) -> tuple:
        return self.mostly(
            self.rng.choice(PROVINCES), EDGE_CASE_PROVINCES
        ), self.mostly(self.rng.choice(TOWNS), EDGE_CASE_TOWNS)

    def moment(self, days: int = 365) -> datetime:
        offset = timedelta(
            days=self.rng.randrange(days), microseconds=self.rng.choice([0, 1, 123456])
        )
        return datetime(2025, 1, 1) + offset

    def figure_rows(self, *key) -> list[tuple]:
        men, women = self.rng.choice(
            [(500, 505), (500, 505), (520, 505), (2, 4), (15_000, 16_000)]
        )
        counts = zip(SEXES, (men + women, men, women))
        return [
            (
                *key,
                self.mostly(sex, EDGE_CASE_SEXES, 0.04),
                self.mostly(format_thousands(count), EDGE_CASE_TOTALS),
            )
            for sex, count in counts
            if self.rng.random() > 0.04
        ]

    def muni_population(self) -> list[tuple]:
        rows = []
        for year in (2017, 2019, 2020, 2022, 2023, 2024, 2025, 2031):
            places = [
                (p, t) for p in PROVINCES for t in TOWNS if self.rng.random() > 0.2
            ]
            places += [
                (self.rng.choice(PROVINCES), town)
                for town in EDGE_CASE_TOWNS
                if self.rng.random() > 0.2
            ]
            places += [
                (province, self.rng.choice(TOWNS)) for province in EDGE_CASE_PROVINCES
            ]
            year_rows = [
                row for place in places for row in self.figure_rows(year, *place)
            ]
            if year in (2020, 2024):
                year_rows += [
                    (*row[:4], self.mostly(row[4], EDGE_CASE_TOTALS, 0.5))
                    for row in self.rng.choices(year_rows, k=40)
                ]
            else:
                year_rows = list({row[:4]: row for row in year_rows}.values())
            rows += [
                *year_rows,
                (year, None, None, None, None),
                (year, None, "Olmo", "Hombres", "1"),
            ]
        return rows

    def age_population(self) -> list[tuple]:
        rows = []
        edge_case_sections = [None, "", "1", "🌲", "￮"]
        for section in [
            (*self.place(), self.mostly(f"{n % 9:02d}", edge_case_sections))
            for n in range(60)
        ]:
            for year in (2024, 2025):
                counts = {
                    (sex, band): self.rng.randint(1, 30)
                    for sex in SEXES[1:]
                    for band in AGE_BANDS
                }
                counts |= {
                    (sex, ALL_AGES): sum(counts[sex, band] for band in AGE_BANDS)
                    for sex in SEXES[1:]
                }
                counts |= {
                    (SEXES[0], band): counts[SEXES[1], band] + counts[SEXES[2], band]
                    for _, band in counts
                }
                counts["Hombres", "75+"] += self.rng.choice([0, 3])
                edge_case_rate = self.rng.choice([0, 0, 0.1, 0.5])
                for (sex, band), count in counts.items():
                    labels = self.mostly(
                        sex, EDGE_CASE_SEXES, edge_case_rate / 4
                    ), self.mostly(band, [None, "?"], edge_case_rate / 4)
                    rows.append(
                        (
                            year,
                            *section,
                            *labels,
                            self.mostly(
                                format_thousands(count),
                                EDGE_CASE_TOTALS,
                                edge_case_rate,
                            ),
                        )
                    )
        return rows + self.rng.choices(rows, k=100)

    def corrections(self) -> list[tuple]:
        rows = []
        for correction_id in self.rng.sample(range(-50, 1_000), 400):
            received_at = self.moment(400)
            delay_hours = self.rng.choice([0, 1, 24, 25, 168, 169, 2_000, -30])
            issued_at = self.mostly(
                received_at - timedelta(hours=delay_hours),
                [None, datetime(1500, 2, 28, 1)],
                0.06,
            )
            key = self.mostly(2025, [None, 2024]), *self.mostly(
                self.place(), [("Norte", "Olmo")], 0.4
            )
            sex = self.mostly(self.rng.choice(SEXES), EDGE_CASE_SEXES)
            total = self.mostly("1.005", [None, "505", *EDGE_CASE_TOTALS], 0.7)
            channel = self.mostly("web", ["", None])
            note = self.place()[1]
            rows.append(
                (correction_id, issued_at, received_at, *key, sex, total, channel, note)
            )
        return rows + self.rng.choices(rows, k=60) + [rows[0]] * 100

    def deliveries(self) -> list[tuple]:
        self.separators = {
            n: self.rng.choice([";", ",", "|", "\t", None, "", "^"])
            for n in range(1, 61)
        }
        replaced_ids = {
            1: 1,
            2: 3,
            3: 2,
            4: 3,
            5: 999,
            **{n: n - 1 for n in range(7, 19)},
            19: 10,
            20: 10,
            40: 41,
        }
        return [
            (
                n,
                self.mostly(2025, [2024]),
                "office",
                sep,
                self.moment(4),
                self.mostly(12, [None, 0]),
                replaced_ids.get(n),
            )
            for n, sep in self.separators.items()
        ]

    def delivery_lines(self) -> list[tuple]:
        default_columns = ["provincia", "municipio", "sexo", "total"]
        reordered_columns = ["SEXO", "total", "Provincia", "municipio", "total"]
        edge_case_headers = [
            reordered_columns,
            default_columns[:3],
            ["", *default_columns],
            ['"provincia', *default_columns[1:]],
        ]
        rows = []
        for delivery_id in range(3, 64):
            sep = self.separators.get(delivery_id) or ";"
            columns = self.mostly(default_columns, edge_case_headers, 0.4)
            header = self.mostly("", ["\N{ZERO WIDTH NO-BREAK SPACE}"]) + sep.join(
                columns
            )
            lines = [header]
            totals = self.rng.choice(
                [["1", "-20"], ["1", "1.234"], ["9" * 19], EDGE_CASE_TOTALS]
            )
            for _ in range(self.rng.choice([0, 12, 12, 30])):
                province, town = self.mostly(
                    ("Sur", self.rng.choice(TOWNS)), [self.place()], 0.3
                )
                values = dict(
                    zip(
                        default_columns,
                        (
                            province,
                            town,
                            self.rng.choice(SEXES),
                            self.rng.choice(totals),
                        ),
                    )
                )
                fields = [
                    self.field(values.get(column.lower()) or "", sep)
                    for column in columns
                ]
                ragged_lines = [sep.join(fields[:-1]), sep.join([*fields, ""])]
                edge_case_lines = [
                    "",
                    header,
                    " ",
                    *ragged_lines,
                    '"a"b' + sep,
                    'a"b',
                    '"open' + sep,
                    '""',
                ]
                lines.append(self.mostly(sep.join(fields), edge_case_lines, 0.2))
            rows += [
                (delivery_id, n, line)
                for n, line in enumerate(lines, 1)
                if n > 1 or delivery_id % 17
            ]
        return rows

    def field(self, value: str, sep: str) -> str:
        value = value.replace("\n", " ").replace("\r", " ")
        needs_quotes = sep in value or '"' in value or self.rng.random() < 0.2
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def muni_register(self) -> list[tuple]:
        centres = [None, (None, None, None), (3.0, 4.0, None), (float("nan"), 1.0, 2)]
        dirty_codes = [" 00001 ", "00001", "", " ", "123456", "00003\n", "é", "🌲", "￮"]
        codes = [None, [], [None], ["00002", "00001"], dirty_codes]
        edge_cases = [
            EDGE_CASE_PROVINCES,
            EDGE_CASE_TOWNS,
            [None, 0.0, float("nan")],
            [None, date(5, 1, 1)],
            centres,
            codes,
        ]
        rows = []
        for muni_id in range(120):
            defaults = [
                *self.place(),
                1.5,
                date(1959, 12, 31),
                (3.0, 4.0, 5),
                ["00001", "00002"],
            ]
            values = [
                self.mostly(value, choices, 0.3)
                for value, choices in zip(defaults, edge_cases)
            ]
            for edition in self.mostly((2024, 2025), [(2024,), (2025,), (2020,)], 0.2):
                rows.append(
                    (
                        muni_id,
                        edition,
                        *(
                            self.mostly(value, choices)
                            for value, choices in zip(values, edge_cases)
                        ),
                    )
                )
        return rows

    def name_changes(self) -> list[tuple]:
        change_types = ["renamed", "renamed", "merged", None]
        rows = []
        for change_id in self.rng.sample(range(-100, 900), 300):
            year = self.mostly(self.rng.randint(2010, 2032), [None])
            rows.append(
                (
                    change_id,
                    year,
                    *self.place(),
                    self.place()[1],
                    self.rng.choice(change_types),
                )
            )
        return rows

    def settlements(self) -> list[tuple]:
        parents = {
            0: None,
            1: 1,
            2: 3,
            3: 4,
            4: 2,
            5: 4,
            6: 5,
            7: 999,
            **{n: n - 1 for n in range(8, 45)},
        }
        parents |= {
            n: self.mostly(self.rng.randrange(n), [None, -1]) for n in range(45, 200)
        }
        return [
            (n, parent, "Sur", "unit", self.mostly("1", ["2", *EDGE_CASE_TOTALS]))
            for n, parent in parents.items()
        ]

    def series_docs(self) -> list[tuple]:
        points = [
            {"anio": 2024, "valor": 5},
            {"anio": 2025, "valor": 6, "provisional": True},
        ]
        series = [
            {
                "provincia": "Sur",
                "municipio": t,
                "unidad": {"escala": 1},
                "datos": points,
            }
            for t in EDGE_CASE_TOWNS
        ]
        valid_bodies = [
            json.dumps(body, ensure_ascii=n % 2) for n, body in enumerate(series)
        ]
        return [
            (n, self.moment(), body)
            for n, body in enumerate(
                [*valid_bodies, *EDGE_CASE_BODIES, DUPLICATE_FIELD_BODY]
            )
        ]

    def review_labels(self) -> list[tuple]:
        labels = [0, 0, 1, None, 7]
        return [
            (n, self.rng.randint(2019, 2025), *self.place(), self.rng.choice(labels))
            for n in range(150)
        ]

    def provinces(self) -> list[tuple]:
        return [
            (name, f"{n:02d}", "Costa" if n else "Monte")
            for n, name in enumerate([*PROVINCES, "Vacía"])
        ]

    def orders(self) -> list[tuple]:
        dates = [
            None,
            datetime(1998, 12, 31, 23, 59),
            datetime(1999, 1, 1),
            datetime(2000, 1, 1),
            datetime(2001, 5, 5),
        ]
        cases = [
            (status, order_date)
            for status in ("F", "O", "f", None)
            for order_date in dates
        ]
        return [
            (n, self.mostly(n, [None]), status, n / 4, order_date)
            for n, (status, order_date) in enumerate(cases)
        ]

    def events(self) -> list[tuple]:
        rows = [
            (n, datetime(2024, 3, 31, 2, 30), 1, "view", props)
            for n, props in enumerate(EDGE_CASE_PROPS)
        ]
        for event_type in ("error", "Error", None, "", "view", "view"):
            rows += [
                (0, ts, None, event_type, '{"k": 3}')
                for ts in (None, datetime(2024, 1, 1, 23, 59, 59, 999999))
            ]
        return rows
