"""Normalized join keys for matching different spellings of a name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return nullif(lower(trim(name)), lit(""))


def fold(name: Column | str) -> Column:
    """Lowercase a name, strip accents and normalize whitespace."""

    # Spark has no Unicode normalization. The UDF is nested so that it is pickled by value.
    @pandas_udf("string")
    def unaccented_lower(names: pd.Series) -> pd.Series:
        def normalize_text(text: str) -> str:
            return "".join(
                c
                for c in unicodedata.normalize("NFD", text)
                if unicodedata.category(c) != "Mn"
            ).lower()

        return names.map(normalize_text, na_action="ignore")

    non_ascii = when(
        octet_length(name) > length(name), col(name) if isinstance(name, str) else name
    )
    return trim(
        regexp_replace(
            coalesce(unaccented_lower(non_ascii), lower(name)),
            r"\p{IsWhite_Space}+",
            " ",
        )
    )
