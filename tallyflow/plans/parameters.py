"""Run parameters: strings for placeholder substitution, and typed values bound to named SQL parameters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyflow.errors import DocumentError
from tallyflow.functions.columns import quoted
from tallyflow.operators.skew import join_lookup, with_group_aggregates

# SQL string literals and quoted identifiers, whose contents must not be treated as parameter markers or functions.
SQL_LITERAL_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_PARAMETER_MARKER_PATTERN = re.compile(rf"{SQL_LITERAL_PATTERN}|--.*|::|:(\w+)")

# Maps each type a document can declare to its accepted Python types and its string parser.
_PARAMETER_TYPES = {
    "text": ((str,), str),
    "integer": ((int,), int),
    "number": ((int, float, Decimal), Decimal),
    "boolean": ((bool,), {"true": True, "false": False}.__getitem__),
    "date": ((date, str), date.fromisoformat),
}


class Spelled(str):
    """An unparsed string value, such as a command-line argument, to be parsed as the type the document declares."""


def stringify_values(values: Mapping[str, Any]) -> dict[str, str]:
    """Convert values to strings for use in placeholders and Spark options."""
    return {
        name: str(value).lower() if isinstance(value, bool) else str(value)
        for name, value in values.items()
    }


@dataclass(frozen=True)
class Parameters:
    """Holds all run parameters as strings in `text`, and the parsed values of those with a declared type in `typed`.

    SQL references a typed value with a named parameter marker, `:name`. Spark binds it as a literal, which
    prevents SQL injection and allows the same predicate pushdown as an inline value.
    """

    text: Mapping[str, str] = field(default_factory=dict)
    typed: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls, declared: Mapping[str, Any], overrides: Mapping[str, Any]
    ) -> Parameters:
        """Apply `overrides` to the declared defaults and validate the result.

        Each declaration is either a default value or an object with a `type` and an optional `default`.
        """
        types = {
            name: entry.get("type")
            for name, entry in declared.items()
            if isinstance(entry, Mapping)
        }
        defaults = {
            name: entry.get("default") if name in types else entry
            for name, entry in declared.items()
        }
        values = {"run_date": date.today(), **defaults, **overrides}
        typed = {
            name: _parse_parameter(name, type_name, values[name])
            for name, type_name in types.items()
        }
        return cls(
            stringify_values(
                {
                    **values,
                    **typed,
                    "run_date": _parse_parameter(
                        "run_date", "date", values["run_date"]
                    ),
                }
            ),
            typed,
        )

    def where(self, df: DataFrame, predicate: str) -> DataFrame:
        if not self._named_in(predicate):
            return df.where(predicate)
        return self._query(df, "*", f"WHERE {predicate}")

    def select(self, df: DataFrame, expressions: Sequence[str]) -> DataFrame:
        select_list = "\n, ".join(expressions)
        return (
            self._query(df, select_list)
            if self._named_in(select_list)
            else df.selectExpr(*expressions)
        )

    def with_column(
        self, df: DataFrame, name: str, expression: str, group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a column from a SQL expression. With `group_by`, the expression is an aggregate over the row's group."""
        if not self._named_in(expression):
            value = expr(expression)
            return (
                with_group_aggregates(df, group_by, {name: value})
                if group_by
                else df.withColumn(name, value)
            )
        keys = ", ".join(map(quoted, group_by))
        value = f"({expression}\n) AS _bound"
        if group_by:
            df = join_lookup(
                df,
                self._query(df, f"{keys}, {value}", f"GROUP BY {keys}"),
                group_by,
                null_safe=True,
            )
        else:
            df = self._query(df, f"*, {value}")
        return df.withColumn(name, col("_bound")).drop("_bound")

    def _named_in(self, sql: str) -> bool:
        return any(
            match[1] in self.typed for match in _PARAMETER_MARKER_PATTERN.finditer(sql)
        )

    def _query(self, df: DataFrame, select_list: str, clause: str = "") -> DataFrame:
        def prepare_sql(sql: str) -> str:
            # Add a space before each marker, or Spark would turn `a-:b` with a negative value into a `--` comment.
            padded_sql = _PARAMETER_MARKER_PATTERN.sub(
                lambda match: f" {match[0]}" if match[1] in self.typed else match[0],
                sql,
            )
            return padded_sql.replace("{", "{{").replace("}", "}}")

        statement = (
            f"SELECT {prepare_sql(select_list)}\nFROM {{rows}} {prepare_sql(clause)}"
        )
        return df.sparkSession.sql(statement, dict(self.typed), rows=df)


def _parse_parameter(name: str, type_name: Any, value: Any) -> Any:
    if not isinstance(type_name, str) or type_name not in _PARAMETER_TYPES:
        raise DocumentError(
            f"parameter {name} has the unknown type {type_name!r}; use one of {', '.join(_PARAMETER_TYPES)}"
        )
    if value is None:
        raise DocumentError(f"parameter {name} needs a value")
    accepted_types, parse = _PARAMETER_TYPES[type_name]
    try:
        if type(value) in (*accepted_types, Spelled):
            return parse(stringify_values({name: value})[name])
    except (ValueError, KeyError, ArithmeticError):
        pass
    raise DocumentError(f"parameter {name} must be of type {type_name}, not {value!r}")
