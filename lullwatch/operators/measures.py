"""Mergeable aggregates that support partial aggregation."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, zeroifnull

from lullwatch.functions.clock import as_column


class Measure(NamedTuple):
    """A per-row expression, its aggregate function, and a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[str, str], Column]


def sum_measure(value: Column | str) -> Measure:
    """Return a measure for the sum of the non-null values."""
    return Measure(
        as_column(value),
        F.sum,
        lambda left, right: zeroifnull(left) + zeroifnull(right),
    )


def max_measure(value: Column | str) -> Measure:
    """Return a measure for the maximum non-null value. For structs with a leading timestamp, this is the latest."""
    return Measure(as_column(value), F.max, greatest)


def min_measure(value: Column | str) -> Measure:
    """Return a measure for the minimum non-null value. For structs with a leading timestamp, this is the earliest."""
    return Measure(as_column(value), F.min, least)
