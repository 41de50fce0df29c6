"""CSV parsing with column expressions, for readers that detect record boundaries themselves.

Follows the lenient grammar of Python's `csv` module: a quote opens a quoted value only at the start of a field,
and any text after the closing quote is appended to the value verbatim. Records end in LF or CRLF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    get,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyflow.functions.columns import prevent_inlining
from tallyflow.functions.encodings import get_codec_name, regex_literal

# Lowercased Spark reader options, grouped into file listing, CSV dialect and ignored options.
_LISTING_OPTIONS = (
    "basepath",
    "pathglobfilter",
    "recursivefilelookup",
    "modifiedbefore",
    "modifiedafter",
)
_DIALECT_OPTIONS = {
    "sep": "sep",
    "delimiter": "sep",
    "quote": "quote",
    "escape": "escape",
    "nullvalue": "null_value",
    "encoding": "encoding",
    "charset": "encoding",
}
_IGNORED_OPTIONS = ("multiline", "enforceschema")


def get_listing_options(options: Mapping[str, str]) -> dict[str, str]:
    return {
        name: value
        for name, value in options.items()
        if name.lower() in _LISTING_OPTIONS
    }


def raise_file_error(message: str, path: Column) -> Column:
    """Return an expression that fails the job when evaluated, with the file path in the error message."""
    return raise_error(concat(path, lit(f" {message}")))


def is_blank(record: Column) -> Column:
    return record.isin("", "\r")


@dataclass(frozen=True)
class CsvDialect:
    """CSV format settings. With `strict`, a wrong field count or failed cast fails the read instead of yielding nulls."""

    sep: str = ","
    quote: str = '"'
    escape: str = "\\"
    null_value: str = ""
    encoding: str = "utf-8"
    header: bool = False
    strict: bool = False

    def __post_init__(self):
        get_codec_name(self.encoding)
        if any(len(char) != 1 for char in (self.sep, self.quote, self.escape)):
            raise ValueError(
                "the separator, the quote and the escape must be one character each"
            )

    @classmethod
    def of(cls, options: Mapping[str, str]) -> CsvDialect:
        """Build a dialect from Spark reader options. Raises `ValueError` for unsupported options."""
        normalized = {name.lower(): value for name, value in options.items()}
        header = normalized.pop("header", "false").lower()
        mode = normalized.pop("mode", "permissive").lower()
        unsupported = normalized.keys() - {
            *_DIALECT_OPTIONS,
            *_LISTING_OPTIONS,
            *_IGNORED_OPTIONS,
        }
        if unsupported or mode not in ("permissive", "failfast"):
            raise ValueError(
                f"this CSV reader does not support {', '.join(sorted(unsupported)) or mode}"
            )
        settings = {
            _DIALECT_OPTIONS[name]: value
            for name, value in normalized.items()
            if name in _DIALECT_OPTIONS
        }
        return cls(**settings, header=header == "true", strict=mode == "failfast")

    def ends_quoted(self, line: Column, starts_quoted: bool = False) -> Column:
        """Check whether the line ends inside a quoted value, given whether it starts inside one."""
        sep, quote = map(regex_literal, (self.sep, self.quote))
        text = concat(lit(self.quote), line) if starts_quoted else line
        has_unclosed_quote = text.rlike(
            rf"(?s)\A(?:{self._field}{sep})*+{quote}{self._quoted}\z"
        )
        return when(line.contains(self.quote), has_unclosed_quote).otherwise(
            starts_quoted
        )

    def records(self, text: Column) -> Column:
        """Split CSV text into an array of records, skipping blank lines."""
        record_pattern = rf"(?s)\G((?:{self._field}{regex_literal(self.sep)})*+{self._field})(?:\n|\z)"
        return array_remove(
            array_remove(regexp_extract_all(text, lit(record_pattern), 1), ""), "\r"
        )

    def values(self, record: Column) -> Column:
        """Split a record into an array of unquoted field values."""
        sep, quote, escape = map(regex_literal, (self.sep, self.quote, self.escape))
        quoted_field_pattern = rf"(?s)\A{quote}({self._quoted}){quote}?(.*)"

        def unquote(field: Column) -> Column:
            unescaped = regexp_replace(
                regexp_extract(field, quoted_field_pattern, 1),
                f"{escape}([{quote}{escape}])",
                "$1",
            )
            value = concat(unescaped, regexp_extract(field, quoted_field_pattern, 2))
            return when(field.startswith(self.quote), value).otherwise(field)

        record = when(
            record.endswith("\r"), left(record, length(record) - 1)
        ).otherwise(record)
        raw_fields = regexp_extract_all(
            concat(record, lit(self.sep)), lit(rf"(?s)\G({self._field}){sep}"), 1
        )
        # Escaping the separator this way hits Java's single-character split fast path, which skips the regex engine.
        plain_fields = split(
            record, self.sep if self.sep.isalnum() else f"\\{self.sep}"
        )
        return when(
            record.contains(self.quote), transform(raw_fields, unquote)
        ).otherwise(plain_fields)

    def table(
        self,
        records_df: DataFrame,
        schema: str | StructType | None,
        extra_cols: Sequence[Column],
    ) -> DataFrame:
        """Parse the `_record` column of `records_df` into columns, followed by `extra_cols`.

        The input also needs `_path` (the source file) and `_first` (true for a file's first record). Without a
        schema, all columns are strings and mismatched headers fail the read. Empty strings become null.
        """
        values = col("_values")
        is_first = col("_first")
        path = col("_path")
        parsed_df = records_df.withColumn(
            "_values", prevent_inlining(self.values(col("_record")))
        )
        is_data_row = ~is_first if self.header else lit(True)
        if schema is None:
            (first_values,) = parsed_df.where(is_first).select(values).first() or ([],)
            names = _normalize_column_names(
                first_values if self.header else [""] * len(first_values)
            )
            schema = StructType([StructField(name, StringType()) for name in names])
            if self.header:
                header_mismatch = is_first & (
                    values != lit(first_values).cast("array<string>")
                )
                is_data_row = when(
                    header_mismatch,
                    raise_file_error("has a header that differs from the others", path),
                ).otherwise(is_data_row)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if self.strict:
            field_count_error = raise_file_error(
                f"has a record without exactly {len(schema)} fields", path
            )
            is_data_row = when(
                size(values) != len(schema), field_count_error
            ).otherwise(is_data_row)

        def cast_field(index: int, field: StructField) -> Column:
            text = when(
                ~get(values, index).isin("", self.null_value), get(values, index)
            )
            value = text.try_cast(field.dataType)
            if self.strict:
                value = coalesce(
                    value,
                    when(
                        text.isNotNull(),
                        raise_file_error(f"has an unreadable {field.name}", path),
                    ),
                )
            return value.alias(field.name)

        return parsed_df.where(is_data_row).select(
            *(cast_field(*entry) for entry in enumerate(schema)), *extra_cols
        )

    @property
    def _quoted(self) -> str:
        """Regex matching the contents of a quoted value, excluding the enclosing quotes."""
        quote = regex_literal(self.quote)
        escape = regex_literal(self.escape)
        return (
            f"(?:[^{quote}{escape}]++|{escape}{quote if escape == quote else '.?+'})*+"
        )

    @property
    def _field(self) -> str:
        quote = regex_literal(self.quote)
        return rf"(?:{quote}{self._quoted}{quote}?+)?+[^{regex_literal(self.sep)}\n]*+"


def _normalize_column_names(raw_names: Sequence[str]) -> list[str]:
    """Name empty columns `_c<index>` and suffix duplicate names with their index, as Spark's CSV reader does."""
    lowercase_names = [name.lower() for name in raw_names]
    return [
        (
            f"{name or '_c'}{index}"
            if not name or lowercase_names.count(name.lower()) > 1
            else name
        )
        for index, name in enumerate(raw_names)
    ]
