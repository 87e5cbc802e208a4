"""Partitioning for all-pairs comparison that co-locates every pair of rows with a low replication factor.

Each row ID is hashed to a point on a square grid whose side length, the ``order``, is prime. A *panel* holds the rows
on one line of that grid, with arithmetic modulo the order. Any two points share a line, and each point lies on
``order + 1`` lines. Each panel holds about ``1 / order`` of the rows, regardless of skew in their contents.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIN_ORDER = 7


def panel_order(row_count: int, max_panel_rows: int, cores: int) -> int:
    """Return the smallest allowed prime order at which a panel fits in a task and every core gets a panel."""
    min_order = max(
        _MIN_ORDER, math.ceil(row_count / max_panel_rows), math.ceil(math.sqrt(cores))
    )
    return next(
        n
        for n in count(min_order)
        if all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
    )


def partition_into_panels(df: DataFrame, order: int) -> DataFrame:
    """Replicate each row to its panels, with one panel per partition. Requires an ``id`` column."""
    x, y = (F.pmod(F.xxhash64(F.lit(axis), "id"), F.lit(order)) for axis in "xy")
    sloped_line_ids = F.transform(
        F.lit(list(range(order))), lambda slope: slope * order + (y + slope * x) % order
    )
    panel_ids = F.array_append(sloped_line_ids, order * order + x).cast("array<int>")
    return (
        df.withColumn("panel", F.explode(panel_ids))
        .repartitionById(order * (order + 1), "panel")
        .drop("panel")
    )
