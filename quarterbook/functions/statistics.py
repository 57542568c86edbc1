"""Exact or deterministic medians, which Spark's built-ins do not provide for decimals and large groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column) -> Column:
    """Compute the median of a null-free array using its element type's arithmetic. Returns null for an empty array."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) / 2

    # Bind the sorted array to a lambda variable so it is sorted once rather than at every reference.
    return F.transform(F.array(F.sort_array(values)), compute_median)[0]


def rounded_median(value: Column, scale: int = 4) -> Column:
    """Aggregate small numbers to a deterministic median. Rounding bounds the number of Spark's per-value counters."""
    return F.median(F.round(value, scale))
