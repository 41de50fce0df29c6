import json
from collections import Counter

from tallyflow import Table
from tallyflow.jobs.intake.deliveries import (
    csv_malformed_quarantine,
    delivery_ingest_to_table,
)
from tallyflow.jobs.intake.series import json_schema_discovery, json_series_flatten
from tests.support import assert_rows_equal, query_duckdb, collect_rows

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
}


class JsonObjectPairs(tuple):
    """A JSON object stored as key-value pairs to preserve duplicate keys."""


def parse_json_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            body or "",
            parse_constant=reject_constant,
            object_pairs_hook=JsonObjectPairs,
        )
    except ValueError:
        return None
    return value if isinstance(value, JsonObjectPairs) else None


def typed(fields, name, expected_type, bits=64):
    value = dict(fields).get(name) if isinstance(fields, JsonObjectPairs) else None
    in_range = expected_type is not int or (
        type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )
    return value if type(value) is expected_type and in_range else None


def test_series_flatten_matches_strict_parser(spark, dataset_dir, tmp_path):
    bodies = query_duckdb(dataset_dir, "SELECT fetch_id, body FROM series_docs")
    documents = {fetch_id: parse_json_object(body) for fetch_id, body in bodies}
    expected = [
        (
            fetch_id,
            point_no,
            *(typed(fields, name, str) for name in ("provincia", "municipio", "sexo")),
            typed(point, "anio", int, 32),
            typed(point, "valor", int),
            typed(point, "provisional", bool),
        )
        for fetch_id, fields in documents.items()
        for point_no, point in enumerate(typed(fields, "datos", list) or [], 1)
    ]
    assert_rows_equal(json_series_flatten(spark, dataset_dir, str(tmp_path)), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside")).select("fetch_id")
    assert_rows_equal(
        quarantined_df,
        [(fetch_id,) for fetch_id, fields in documents.items() if fields is None],
    )


def test_schema_discovery_matches_strict_parser(spark, dataset_dir):
    field_counts = Counter()
    for (body,) in query_duckdb(dataset_dir, "SELECT body FROM series_docs"):
        fields = list(parse_json_object(body) or [])
        arrays = [(name, value) for name, value in fields if type(value) is list]
        objects = [
            (name, item)
            for name, items in arrays
            for item in items
            if type(item) is JsonObjectPairs
        ]
        fields += [
            (f"{name}[].{nested_name}", value)
            for name, item in objects
            for nested_name, value in item
        ]
        field_counts.update(
            {(path, JSON_TYPES.get(type(value), "object")) for path, value in fields}
        )
    assert_rows_equal(
        json_schema_discovery(spark, dataset_dir),
        [(*field, count) for field, count in field_counts.items()],
    )


def test_every_data_line_is_either_accepted_or_quarantined(
    spark, awkward_dir, tmp_path
):
    quarantined_df = csv_malformed_quarantine(spark, awkward_dir, str(tmp_path))
    accepted_df = Table(spark, str(tmp_path / "accepted")).read()
    data_lines = query_duckdb(
        awkward_dir,
        "SELECT delivery_id, line_no FROM delivery_lines WHERE line_no > 1 AND line <> ''",
    )
    assert_rows_equal(
        quarantined_df.select("delivery_id", "line_no").union(
            accepted_df.select("delivery_id", "line_no")
        ),
        data_lines,
    )
    assert quarantined_df.select("reason").distinct().count() == 6


def test_ingestion_is_idempotent(spark, awkward_dir, tmp_path):
    def ingest():
        ingested_df = delivery_ingest_to_table(spark, awkward_dir, str(tmp_path))
        reasons_df = spark.read.parquet(str(tmp_path / "set_aside")).select("reason")
        return Counter(collect_rows(ingested_df)), Counter(collect_rows(reasons_df))

    row_counts, reason_counts = ingest()
    assert set(reason_counts) == {("bad_quoting",), ("null_key",)}
    assert ingest() == (row_counts, reason_counts)
