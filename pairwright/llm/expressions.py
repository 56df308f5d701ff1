"""Helpers for building column expressions that run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_temporary_aliases(names: Sequence[str]) -> tuple[list[Column], list[Column]]:
    """Return aliases that avoid collisions with an operator's columns, and aliases that restore ``names``."""
    quoted = (F.col("`" + name.replace("`", "``") + "`") for name in names)
    aliased = [column.alias(f"_carried{i}") for i, column in enumerate(quoted)]
    return aliased, [F.col(f"_carried{i}").alias(name) for i, name in enumerate(names)]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; inside a lambda Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array using an associative ``combine`` function.

    Each pass doubles the stride (Hillis-Steele). This takes O(n log n) work, whereas appending the
    running totals one at a time would copy the array n times.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)
