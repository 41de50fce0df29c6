"""Parse and validate an entire metadata document, so that errors are caught before any data is written."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from typing import Any, TypeVar

from tallyflow.errors import DocumentError
from tallyflow.operators.windows import FrameBounds, WindowField
from tallyflow.plans.parameters import SQL_LITERAL_PATTERN, Parameters, stringify_values
from tallyflow.plans.steps import (
    AddFields,
    Dataflow,
    Distinct,
    Field,
    FileOutput,
    Filter,
    Input,
    LatestPerKey,
    Output,
    Select,
    TableOutput,
    TableSource,
    Transformation,
    AddWindowFields,
)
from tallyflow.sinks.files import FILE_SAVE_MODES, FileSink
from tallyflow.sinks.layout import Buckets
from tallyflow.sinks.table import RETENTION
from tallyflow.sources.files import CSV_READERS, FileSource
from tallyflow.storage import is_uri

Document = Mapping[str, Any] | str | os.PathLike
_Part = TypeVar("_Part")

# `delta` is an alias for `table`. By default, tables are stored in TABLE_FOLDER under the base directory.
TABLE_TYPES = ("table", "delta")
TABLE_FOLDER = "data/delta"
TABLE_SAVE_MODES = ("merge", "append", "overwrite", "overwrite_partitions")

_PLACEHOLDER_PATTERN = re.compile(r"\{\{\s*(\w+)\s*\}\}")
_LITERAL_OR_CURRENT_DATE_PATTERN = re.compile(
    rf"{SQL_LITERAL_PATTERN}|(\bcurrent_date\s*\(\s*\))", re.I
)
_SQL_KEYS = ("expression", "filter", "columns")
# Config key for the extra column that each CSV reader can add.
_READER_COLUMN_OPTIONS = {"split": "line_column", "detect_encoding": "encoding_column"}
_REQUIRED = object()


def read_document(
    document: Document,
    parameters: Mapping[str, Any] | None = None,
    base_dir: str | None = None,
    table_root: str | None = None,
) -> list[Dataflow]:
    """Parse the dataflows of a document, given as a mapping or as the path of a JSON file.

    A `{{ name }}` placeholder in any value is substituted from `parameters`, falling back to the document's own
    `parameters`. This is plain text substitution, so the values must be trusted. Parameters with a declared type
    are never interpolated into SQL and must be bound as `:name` instead: see `Parameters`. `run_date` defaults to
    today and also replaces `current_date()`, so that all outputs use the same date. If `base_dir` is set, non-URI
    paths are resolved relative to it, even if they start with a slash.
    """
    if not isinstance(document, Mapping):
        document = json.loads(Path(document).read_text(encoding="utf-8"))
    raw_root = _Section(document, "document")
    resolved_params = Parameters.of(
        raw_root.get("parameters", dict, {}), parameters or {}
    )
    parser = _DocumentParser(resolved_params, base_dir, table_root)
    root = _Section(
        {
            "dataflows": _substitute_placeholders(
                raw_root.get("dataflows", list), resolved_params
            )
        },
        "document",
    )
    return [parser.dataflow(section) for section in root.sections("dataflows")]


def _substitute_placeholders(
    node: Any, parameters: Parameters, is_sql: bool = False
) -> Any:
    def resolve_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] not in parameters.text:
            raise DocumentError(
                f"no value for placeholder {placeholder[0]} in {node!r}"
            )
        if is_sql and placeholder[1] in parameters.typed:
            raise DocumentError(
                f"write :{placeholder[1]} instead of {placeholder[0]} in {node!r}"
            )
        return parameters.text[placeholder[1]]

    if isinstance(node, str):
        return _PLACEHOLDER_PATTERN.sub(resolve_placeholder, node)
    if isinstance(node, list):
        return [_substitute_placeholders(item, parameters, is_sql) for item in node]
    if isinstance(node, Mapping):
        return {
            key: _substitute_placeholders(item, parameters, key in _SQL_KEYS)
            for key, item in node.items()
        }
    return node


@dataclass(frozen=True)
class _Section:
    """A JSON object and its path within the document, which is used in error messages."""

    content: Any
    place: str

    def error(self, message: str) -> DocumentError:
        return DocumentError(f"{self.place}: {message}")

    def get(
        self,
        key: str,
        expected_type: type | tuple[type, ...] = str,
        default: Any = _REQUIRED,
    ) -> Any:
        if not isinstance(self.content, Mapping):
            raise self.error("expected an object")
        if key not in self.content:
            if default is _REQUIRED:
                raise self.error(f"{key!r} is missing")
            return default
        if not isinstance(self.content[key], expected_type):
            raise self.error(f"{key!r} cannot be {self.content[key]!r}")
        return self.content[key]

    def choice(
        self, key: str, allowed: tuple[str, ...], default: Any = _REQUIRED
    ) -> str:
        value = self.get(key, str, default).lower()
        if value not in allowed:
            raise self.error(
                f"unknown {key} {value!r}; use one of {', '.join(allowed)}"
            )
        return value

    def names(self, key: str, default: Any = _REQUIRED) -> tuple[str, ...] | None:
        """Read a string or a list of strings as a tuple. The list must be non-empty if the key is required."""
        value = self.get(key, (str, list), default)
        if value is default:
            return value
        names = (value,) if isinstance(value, str) else tuple(value)
        if not all(isinstance(name, str) and name for name in names) or (
            not names and default is _REQUIRED
        ):
            raise self.error(f"{key!r} must name at least one column, not {value!r}")
        return names

    def reach(self, key: str) -> FrameBounds | None:
        bounds = self.get(key, list, None)
        if bounds is not None and (
            len(bounds) != 2
            or not all(bound is None or type(bound) is int for bound in bounds)
        ):
            raise self.error(
                f"{key!r} must be a first and a last offset, each an integer or null, not {bounds!r}"
            )
        return bounds and tuple(bounds)

    def build(self, factory: Callable[..., _Part], *args: Any) -> _Part:
        """Call `factory`, re-raising any `ValueError` as a `DocumentError` that includes this section's path."""
        try:
            return factory(*args)
        except ValueError as error:
            raise self.error(str(error)) from error

    def options(self) -> dict[str, str]:
        return stringify_values(self.get("spark_options", dict, {}))

    def config(self) -> _Section:
        return _Section(self.get("config", dict), f"{self.place}.config")

    def sections(self, key: str) -> list[_Section]:
        return [
            _Section(item, f"{self.place}.{key}[{index}]")
            for index, item in enumerate(self.get(key, list))
        ]


@dataclass(frozen=True)
class _DocumentParser:
    parameters: Parameters
    base_dir: str | None
    table_root: str | None

    def dataflow(self, section: _Section) -> Dataflow:
        inputs = [self.input(entry) for entry in section.sections("inputs")]
        defined_names = {input_spec.name for input_spec in inputs}
        transformations = []
        for entry in section.sections("transformations"):
            transformations.append(
                self.transformation(entry, _resolve_input_name(entry, defined_names))
            )
            defined_names.add(entry.get("name"))
        outputs = [
            self.output(entry, _resolve_input_name(entry, defined_names))
            for entry in section.sections("outputs")
        ]
        return Dataflow(section.get("name"), inputs, transformations, outputs)

    def input(self, section: _Section) -> Input:
        name = section.get("name")
        config = section.config()
        if (
            section.choice("type", ("file", *TABLE_TYPES), "file") in TABLE_TYPES
            and "table" in config.content
        ):
            return Input(name, _parse_table_source(section, self.table_path(config)))
        path = self.path(config.get("path"))
        file_format = config.get("format")
        if file_format.lower() in TABLE_TYPES:
            return Input(name, _parse_table_source(section, path))
        options = section.options()
        schema = config.get("schema", str, None)
        reader = config.choice(
            "reader",
            ("spark", *(CSV_READERS if file_format.lower() == "csv" else ())),
            "spark",
        )
        for required_reader, key in _READER_COLUMN_OPTIONS.items():
            if key in config.content and required_reader != reader:
                raise config.error(f"{key!r} needs the reader {required_reader!r}")
        if reader == "spark":
            return Input(name, FileSource(path, file_format, options, schema))
        extra_col = config.get(_READER_COLUMN_OPTIONS[reader], str, None)
        return Input(
            name, section.build(CSV_READERS[reader], path, options, schema, extra_col)
        )

    def transformation(self, section: _Section, source: str) -> Transformation:
        step_type = section.choice(
            "type", ("add_fields", "filter", "select", "latest", "distinct", "window")
        )
        name = section.get("name")
        if step_type == "distinct":
            return Distinct(name, source)
        config = section.config()
        if step_type == "filter":
            return Filter(name, source, self.sql(config.get("filter")), self.parameters)
        if step_type == "select":
            return Select(
                name,
                source,
                [self.sql(expr) for expr in config.names("columns")],
                self.parameters,
            )
        if step_type == "latest":
            return LatestPerKey(
                name, source, config.names("keys"), config.names("order")
            )
        if step_type == "window":
            partition_by = config.names("partition_by", ())
            order_by = config.names("order_by")
            fields = [self.window_field(field) for field in config.sections("fields")]
            return AddWindowFields(
                name, source, partition_by, order_by, fields, self.parameters
            )
        fields = [
            Field(
                field.get("name"),
                self.sql(field.get("expression")),
                field.names("group_by", ()),
            )
            for field in config.sections("fields")
        ]
        return AddFields(name, source, fields, self.parameters)

    def window_field(self, field: _Section) -> WindowField:
        function = field.get("function").lower()
        expression = self.sql(field.get("expression", str, "")) or None
        frame_args = (
            field.get("offset", int, 1),
            field.reach("rows"),
            field.reach("range"),
        )
        return field.build(
            WindowField,
            field.get("name"),
            function,
            expression,
            *frame_args,
            field.get("tiles", int, None),
        )

    def output(self, section: _Section, source: str) -> Output:
        output_type = section.choice("type", ("file", *TABLE_TYPES))
        name = section.get("name")
        config = section.config()
        is_table = output_type != "file" or config.get("format").lower() in TABLE_TYPES
        save_mode = config.choice(
            "save_mode", TABLE_SAVE_MODES if is_table else FILE_SAVE_MODES
        )
        path = (
            self.path(config.get("path"))
            if output_type == "file"
            else self.table_path(config)
        )
        partition_by = config.names(
            "partition", _REQUIRED if save_mode == "overwrite_partitions" else ()
        )
        if not is_table:
            sink_args = section.options(), config.get("rebalance", bool, False)
            return FileOutput(
                name,
                source,
                FileSink(
                    path, config.get("format"), save_mode, partition_by, *sink_args
                ),
            )

        if section.options():
            raise section.error("a table output takes no spark_options")
        primary_key = config.names("primary_key") if save_mode == "merge" else ()
        buckets = None
        if config.content.keys() & {"buckets", "bucket_by"}:
            buckets = config.build(
                Buckets,
                config.names("bucket_by", primary_key),
                config.get("buckets", int, 1),
            )
        retention = timedelta(
            hours=config.get(
                "retain_hours", (int, float), RETENTION / timedelta(hours=1)
            )
        )
        compact_every = config.get("compact_every", int, None)
        if compact_every is not None and compact_every < 1:
            raise config.error("'compact_every' must be at least 1")
        settings = (
            buckets,
            retention,
            config.get("widen_types", bool, False),
            compact_every,
        )
        return TableOutput(
            name,
            source,
            path,
            save_mode,
            primary_key,
            self.parameters.text,
            partition_by,
            *settings,
        )

    def path(self, path: str) -> str:
        if self.base_dir is None or is_uri(path):
            return path
        return f"{str(self.base_dir).rstrip('/')}/{path.lstrip('/')}"

    def table_path(self, config: _Section) -> str:
        return f"{self.table_root or self.path(TABLE_FOLDER)}/{config.get('table')}"

    def sql(self, text: str) -> str:
        run_date_literal = f"DATE'{self.parameters.text['run_date']}'"
        return _LITERAL_OR_CURRENT_DATE_PATTERN.sub(
            lambda match: run_date_literal if match[1] else match[0], text
        )


def _parse_table_source(section: _Section, path: str) -> TableSource:
    option_names = {
        name.lower() for name in (*section.options(), *section.config().content)
    }
    if option_names & {"version", "versionasof", "timestampasof"}:
        raise section.error(
            "a table can be read only as it is now, not in an earlier version"
        )
    return TableSource(path)


def _resolve_input_name(section: _Section, defined_names: set[str]) -> str:
    name = section.get("input")
    if name not in defined_names:
        raise section.error(
            f"dataset {name!r} is not defined before this point of its dataflow"
        )
    return name
