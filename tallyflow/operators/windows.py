"""Window functions that match Spark's results without sending a whole window partition to one task.

Row-based functions run on ranges of the sorted rows: see `with_row_frames`. Value-based functions (ranks and
RANGE frames) first aggregate peers, the rows with equal sort keys, into one row, so they also handle partitions
in which all rows tie.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    first,
    greatest,
    inline,
    lit,
    nvl,
    pmod,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tallyflow.functions.columns import column, columns, resolve_columns
from tallyflow.operators.ordered import (
    NON_NULL_AGGREGATES,
    WindowFrame,
    with_row_frames,
)
from tallyflow.operators.skew import join_lookup

RANKING_FUNCTIONS = (
    "row_number",
    "rank",
    "dense_rank",
    "percent_rank",
    "cume_dist",
    "ntile",
)
OFFSET_FUNCTIONS = ("lag", "lead")
AGGREGATE_FUNCTIONS = ("count", "count_if", "sum", "avg", "min", "max")

FrameBounds = tuple[int | None, int | None]

_SORT_KEY_PATTERN = re.compile(
    r"(.+?)(?:\s+(asc|desc))?(?:\s+nulls\s+(first|last))?", re.I
)


class SortKey(NamedTuple):
    name: str
    descending: bool = False
    nulls_first: bool = True

    @classmethod
    def of(cls, text: str) -> SortKey:
        """Parse a SQL-style sort key: `name [ASC | DESC] [NULLS FIRST | NULLS LAST]`."""
        name, direction, null_order = _SORT_KEY_PATTERN.fullmatch(text).groups("")
        descending = direction.lower() == "desc"
        return cls(
            name,
            descending,
            null_order.lower() == "first" if null_order else not descending,
        )

    def column(self) -> Column:
        direction = "desc" if self.descending else "asc"
        null_order = "first" if self.nulls_first else "last"
        return getattr(column(self.name), f"{direction}_nulls_{null_order}")()


@dataclass(frozen=True)
class WindowField:
    """Defines a column `name` that applies `function` to the SQL `expression` over an ordered window.

    `RANKING_FUNCTIONS` take no expression, and it is optional for `count`. `OFFSET_FUNCTIONS` look `offset` rows
    back or ahead. Aggregates use a `rows` or `range` frame, given as start and end offsets: negative means
    preceding and None means unbounded. Range offsets are in days for dates and seconds for timestamps. As in SQL,
    the default frame runs from the start of the partition through the current row's peers. `AGGREGATE_FUNCTIONS`
    support any frame; all other Spark aggregates require a bounded `rows` frame.

    `ntile` splits the partition into `tiles` buckets. `first_known` and `last_known` return the first and last
    non-null value in any `rows` frame, so `last_known` over (None, 0) forward-fills nulls.
    """

    name: str
    function: str
    expression: str | None = None
    offset: int = 1
    rows: FrameBounds | None = None
    range: FrameBounds | None = None
    tiles: int | None = None

    def __post_init__(self):
        start, end = self.reach
        is_positional = self.function in (*RANKING_FUNCTIONS, *OFFSET_FUNCTIONS)
        if (self.expression is None) != (
            self.function in RANKING_FUNCTIONS
        ) and self.function != "count":
            raise ValueError(
                f"{self.function} {'takes no' if self.expression else 'needs an'} expression"
            )
        if (self.rows and self.range) or (is_positional and (self.rows or self.range)):
            raise ValueError("only an aggregate has a reach, of either rows or a range")
        if None not in (start, end) and start > end:
            raise ValueError(f"a reach cannot end at {end} if it starts at {start}")
        if (self.function == "ntile") != (self.tiles is not None and self.tiles > 0):
            raise ValueError(
                "ntile, and no other function, needs a positive number of tiles"
            )
        if self.function in NON_NULL_AGGREGATES and not self.rows:
            raise ValueError(f"{self.function} needs a reach in rows")
        if (
            not is_positional
            and self.function not in (*AGGREGATE_FUNCTIONS, *NON_NULL_AGGREGATES)
            and not (self.rows and None not in self.rows)
        ):
            raise ValueError(
                f"{self.function} needs a bounded number of rows; only {', '.join(AGGREGATE_FUNCTIONS)} do without"
            )
        if self.rows and (
            (start is None and (end or 0) < -1) or (end is None and (start or 0) > 1)
        ):
            raise ValueError(
                "rows that reach to the group's end must also reach the current row or its neighbour"
            )

    @property
    def reach(self) -> FrameBounds:
        return self.rows or self.range or (None, 0)


def with_window_fields(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fields: Sequence[WindowField],
) -> DataFrame:
    """Add `fields`, computed over a window partitioned by `keys` and sorted by `order_by`.

    Null keys are treated as equal, and empty `keys` define a global window. Fields cannot reference each other,
    and each replaces any existing column with the same name. Ranks and counts are 64-bit integers.
    """
    keys, sort_keys = resolve_columns(df, keys), [SortKey.of(text) for text in order_by]
    sort_keys = [
        key._replace(name=resolve_columns(df, [key.name])[0]) for key in sort_keys
    ]
    row_frames, range_frames = {}, {}

    def register_frame(frame: WindowFrame, is_row_frame: bool) -> Column:
        name = f"_frame_{len(row_frames) + len(range_frames)}"
        (row_frames if is_row_frame else range_frames)[name] = frame
        return col(name)

    window_cols = {
        field.name: _build_window_column(field, df, register_frame) for field in fields
    }
    if row_frames:
        df = with_row_frames(df, keys, [key.column() for key in sort_keys], row_frames)
    if range_frames:
        df = _with_range_frames(df, keys, sort_keys, range_frames)
    return df.withColumns(window_cols).drop(*row_frames, *range_frames)


def _build_window_column(
    field: WindowField,
    df: DataFrame,
    register_frame: Callable[[WindowFrame, bool], Column],
) -> Column:
    """Build the expression for `field` from the intermediate frame columns returned by `register_frame`."""

    def aggregate(
        function: str, value: Column, bounds: FrameBounds = field.reach
    ) -> Column:
        if field.rows:
            return register_frame(WindowFrame(function, value, *bounds), True)
        return register_frame(
            WindowFrame(function, call_function(function, value), *bounds), False
        )

    def count(
        condition: Column = lit(True), bounds: FrameBounds = field.reach
    ) -> Column:
        return nvl(aggregate("sum", when(condition, 1), bounds), lit(0))

    value = expr(field.expression or "1")
    match field.function:
        case "row_number":
            return register_frame(WindowFrame("sum", value, None, 0), True)
        case "ntile":
            row_number, row_count = (
                register_frame(WindowFrame("sum", value, None, end), True)
                for end in (0, None)
            )
            return _ntile(row_number - 1, row_count, field.tiles)
        case "first_known" | "last_known":
            return aggregate(field.function, value)
        case "lag" | "lead":
            offset = field.offset if field.function == "lead" else -field.offset
            return register_frame(WindowFrame("first", value, offset, offset), True)
        case "rank":
            return count() - count(bounds=(0, 0)) + 1
        case "dense_rank":
            return register_frame(WindowFrame("sum", F.max(value), None, 0), False)
        case "percent_rank":
            return (count() - count(bounds=(0, 0))) / greatest(
                count(bounds=(None, None)) - 1, lit(1)
            )
        case "cume_dist":
            return count() / count(bounds=(None, None))
        case "count":
            return count(value.isNotNull())
        case "count_if":
            return count(value)
    result_type = df.agg(call_function(field.function, value)).schema[0].dataType
    if field.function == "avg":
        return try_divide(
            aggregate("sum", value.cast(result_type)), count(value.isNotNull())
        ).cast(result_type)
    return aggregate(field.function, value).cast(result_type)


def _ntile(row_index: Column, row_count: Column, num_buckets: int) -> Column:
    """Return the bucket for a zero-based `row_index`. As in SQL, the first buckets each get one remainder row."""
    size = call_function("div", row_count, lit(num_buckets))
    remainder = row_count % num_buckets
    large_bucket_index = when(
        row_index < remainder * (size + 1), call_function("div", row_index, size + 1)
    )
    return (
        large_bucket_index.otherwise(call_function("div", row_index - remainder, size))
        + 1
    )


def _with_range_frames(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[SortKey],
    frames: Mapping[str, WindowFrame],
) -> DataFrame:
    """Add a column for each RANGE frame. Each frame's `value` must be an aggregate over peer rows."""
    peer_keys = list(dict.fromkeys([*keys, *(key.name for key in sort_keys)]))
    peer_groups_df = df.groupBy(*columns(peer_keys)).agg(
        *(frame.value.alias(name) for name, frame in frames.items())
    )
    aggregates_by_bounds = defaultdict(dict)
    unbounded_frames = {}
    for name, frame in frames.items():
        if frame.start or frame.end:
            aggregates_by_bounds[frame.start, frame.end][name] = frame.function
        elif None in (frame.start, frame.end):
            unbounded_frames[name] = frame._replace(value=col(name))
    for bounds, aggregates in aggregates_by_bounds.items():
        if len(sort_keys) != 1:
            raise ValueError(
                "a range with offsets needs exactly one column to order by"
            )
        peer_groups_df = _aggregate_over_range(
            peer_groups_df, keys, sort_keys[0], bounds, aggregates
        )
    if unbounded_frames:
        peer_groups_df = with_row_frames(
            peer_groups_df, keys, [key.column() for key in sort_keys], unbounded_frames
        )
    return join_lookup(df, peer_groups_df, peer_keys, null_safe=True)


def _aggregate_over_range(
    peer_groups_df: DataFrame,
    keys: Sequence[str],
    sort_key: SortKey,
    bounds: FrameBounds,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Replace each column in `aggregates` with its sum, min or max over a RANGE frame of any size.

    Sort key values are split into bins as wide as the frame, so a frame covers a suffix of one bin and a prefix of
    the next. Each peer group emits a probe row at each frame boundary, which reads the running aggregate in its bin.
    """
    start, end = bounds
    sort_value = _numeric_order_key(
        sort_key, peer_groups_df.schema[sort_key.name].dataType
    )
    position = col("_at")
    role = col("_role")
    offsets = {
        role_id: offset
        for role_id, offset in ((-1, start), (0, 0), (1, end))
        if offset is not None
    }
    points = (
        struct(lit(role_id).alias("_role"), (sort_value + offset).alias("_at"))
        for role_id, offset in offsets.items()
    )
    points = peer_groups_df.select("*", inline(array(*points)))
    bin_start = lit(0)
    if None not in bounds:
        bin_start = (
            position - pmod(position, lit(end - start)) if start < end else position
        )
        # A frame that covers a single value, or only nulls, falls within one bin.
        points = points.where((role >= 0) | (position.isNotNull() & lit(start < end)))

    frames = {
        f"{name}_{side}": WindowFrame(
            function, when(role == 0, col(name)), *side_bounds
        )
        for name, function in aggregates.items()
        for side, side_bounds in (("onward", (0, None)), ("so_far", (None, 0)))
    }
    order_by = [SortKey("_at", nulls_first=sort_key.nulls_first).column(), role]
    probes_df = with_row_frames(
        points.withColumn("_cell", bin_start), [*keys, "_cell"], order_by, frames
    ).where(role != 0)

    def merge_partials(name: str) -> Column:
        partial_agg = when(role < 0, col(f"{name}_onward")).otherwise(
            col(f"{name}_so_far")
        )
        return (
            call_function(aggregates[name], partial_agg)
            if name in aggregates
            else first(name)
        ).alias(name)

    peer_keys = list(dict.fromkeys([*keys, sort_key.name]))
    return probes_df.groupBy(*columns(peer_keys)).agg(
        *(
            merge_partials(name)
            for name in peer_groups_df.columns
            if name not in peer_keys
        )
    )


def _numeric_order_key(sort_key: SortKey, data_type: DataType) -> Column:
    """Convert the sort key to an exact, ascending decimal in the same unit as the RANGE offsets."""
    value = column(sort_key.name)
    if isinstance(data_type, TimestampNTZType):
        value = value - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    elif isinstance(data_type, TimestampType):
        value = unix_micros(value) * expr("0.000001BD")
    elif isinstance(data_type, DateType):
        value = unix_date(value)
    elif not isinstance(data_type, IntegralType):
        raise ValueError(
            f"a range with offsets needs integers, dates or timestamps, not {data_type.simpleString()}"
        )
    value = value.cast("decimal(26,6)")
    return -value if sort_key.descending else value
