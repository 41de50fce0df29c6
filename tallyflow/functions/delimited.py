"""Parse delimited records whose separator varies by file, which `from_csv` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Match one RFC 4180 field and its trailing separator, anchored at the end of the previous match.
_FIELD_BEFORE_CHARACTER = r'\G("(?:[^"]++|"")*+"|[^"%1$s]*+)%1$s'
_FIELD_BEFORE_TEXT = r'\G("(?:[^"]++|"")*+"|(?:(?!%1$s)[^"])*+)%1$s'


def build_dialect_patterns(sep: Column) -> Column:
    """Build the regex patterns that `split_record` needs for a separator. Compute them once per file, not per line."""
    escaped_sep = regexp_replace(sep, r"[^\p{Alnum}]", r"\\$0")
    field_pattern = when(
        length(sep) == 1, format_string(_FIELD_BEFORE_CHARACTER, escaped_sep)
    ).otherwise(format_string(_FIELD_BEFORE_TEXT, escaped_sep))
    return struct(
        sep.alias("sep"), escaped_sep.alias("literal"), field_pattern.alias("field")
    )


def split_record(line: Column, dialect: Column) -> Column:
    """Split a line into raw fields, or return null if it violates RFC 4180 quoting."""
    raw_fields = regexp_extract_all(concat(line, dialect["sep"]), dialect["field"], 1)
    is_full_match = call_function("array_join", raw_fields, dialect["sep"]) == line
    return when(~line.contains('"'), split(line, dialect["literal"])).when(
        is_full_match, raw_fields
    )


def field_value(written: Column) -> Column:
    """Unquote a raw field without trimming it. Empty fields become null."""
    unquoted = replace(substring(written, 2, length(written) - 2), lit('""'), lit('"'))
    return (
        when(written.isin("", '""'), None)
        .when(written.startswith('"'), unquoted)
        .otherwise(written)
    )


def strip_byte_order_mark(line: Column) -> Column:
    return regexp_replace(line, rf"\A{BYTE_ORDER_MARK}", "")
