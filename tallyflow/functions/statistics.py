"""Statistics over small array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    get,
    shiftright,
    sort_array,
    transform,
)


def array_median(values: Column) -> Column:
    """Return the median of the non-null values in an array of doubles, or null if there are none."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1))
            + get(sorted_values, shiftright(size, 1))
        ) / 2

    # Bind the sorted array through `transform` so it is sorted once rather than once per reference.
    return transform(array(sort_array(array_compact(values))), median_of_sorted)[0]
