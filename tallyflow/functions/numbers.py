"""Parsing of formatted counts and overflow-safe integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace

# Fits any 64-bit integer and leaves ten more digits of precision for sums.
WIDE_INTEGER = "decimal(28,0)"

# Canonical count format: no sign, no leading zeros, and dots as thousands separators.
CANONICAL_COUNT_PATTERN = r"\A(0|[1-9][0-9]{0,2}(\.[0-9]{3})*)\z"


def parse_grouped_integer(text: Column | str) -> Column:
    """Parse text such as `1.234` as a 64-bit integer, returning null if it is invalid.

    All dots are removed, so `1.5` parses as 15. A sign and surrounding ASCII whitespace are accepted.
    """
    return replace(text, lit("."), lit("")).try_cast("bigint")


def is_canonical_count(text: Column) -> Column:
    """Return true where the text is a parseable count in canonical format. The result is never null."""
    return parse_grouped_integer(text).isNotNull() & text.rlike(CANONICAL_COUNT_PATTERN)


def wide(number: Column | str) -> Column:
    """Cast an integer to a wide decimal so that addition and subtraction cannot overflow."""
    return (col(number) if isinstance(number, str) else number).cast(WIDE_INTEGER)


def exact_sum(number: Column | str) -> Column:
    """Sum a column as a 64-bit integer, where overflow gives null only if the final result does not fit.

    `try_sum` returns null when a partial sum overflows, which depends on row order.
    """
    return F.sum(wide(number)).try_cast("bigint")


def differs_materially(
    baseline: Column, value: Column, abs_threshold: int = 5, pct_threshold: int = 10
) -> Column:
    """Return true where `value` differs from `baseline` by more than both the absolute and percentage thresholds."""
    abs_diff = F.abs(wide(value) - wide(baseline))
    return (abs_diff > abs_threshold) & (
        abs_diff * 100 > F.abs(wide(baseline)) * pct_threshold
    )
