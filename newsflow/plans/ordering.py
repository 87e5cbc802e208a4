"""Global row numbers and running totals that avoid a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.plans.staging import materialize, task_count


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and sort within each partition.

    Adds ``slice`` (the partition ID) and ``position`` (the row index within it), both zero-based. The result is
    materialized because the range boundaries are sampled and could change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The lower 33 bits of this ID hold the row index within the partition.
    position = F.monotonically_increasing_id() % 2**33
    return materialize(
        sorted_df.withColumns({"slice": F.spark_partition_id(), "position": position})
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, beginning at ``start``."""
    return with_row_number_and_last(df, order_by, name, start)[0]


def with_row_number_and_last(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Like ``with_row_number``, but also return the last row number assigned."""
    partitioned_df = range_partition(df, order_by)
    offset, row_count = _compute_partition_offsets(partitioned_df, F.count("*"))
    return (
        partitioned_df.select(
            *df.columns, (offset + F.col("position") + start).alias(name)
        ),
        start + row_count - 1,
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the inclusive running total of the integer column ``value_col``, ordered by ``order_by``."""
    partitioned_df = range_partition(df, order_by)
    window = (
        Window.partitionBy("slice")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = _compute_partition_offsets(partitioned_df, F.sum(value_col))[0] + F.sum(
        value_col
    ).over(window)
    # Assign one slice per task; hash partitioning would give some tasks several and leave others empty.
    return partitioned_df.repartitionById(task_count(df.sparkSession), "slice").select(
        *df.columns, total.alias(name)
    )


def _compute_partition_offsets(
    partitioned_df: DataFrame, agg_expr: Column
) -> tuple[Column, int]:
    """Return a column with ``agg_expr`` summed over all preceding partitions, and the grand total."""
    # Collects only one value per shuffle partition, regardless of table size.
    totals = dict(partitioned_df.groupBy("slice").agg(agg_expr).collect())
    offsets = accumulate(
        (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        ),
        initial=0,
    )
    return F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[slice]"
    ), sum(filter(None, totals.values()))
