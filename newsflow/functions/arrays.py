"""Grouping inside one row's array, which spares per-article work an explode and a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``; a column used inside a lambda is recomputed per item."""
    return F.transform(F.array(value), body)[0]


def count_occurrences(items: Column, name: str) -> Column:
    """The distinct non-null items in sorted order, as ``array<struct<name, occurrences>>``."""

    def count_runs(ordered: Column) -> Column:
        starts = F.transform(
            ordered,
            lambda item, at: F.when(~item.eqNullSafe(F.get(ordered, at - 1)), at),
        )
        return let(
            F.array_compact(starts),
            lambda places: F.transform(
                places,
                lambda start, run: counted(ordered, start, F.get(places, run + 1)),
            ),
        )

    def counted(ordered: Column, start: Column, next_start: Column) -> Column:
        length = F.coalesce(next_start, F.size(ordered)) - start
        return F.struct(
            ordered[start].alias(name), length.cast("bigint").alias("occurrences")
        )

    return let(F.sort_array(items), count_runs)
