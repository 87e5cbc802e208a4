"""First, last and top-k rows per key. Map-side reduction keeps skewed keys from overloading a single reducer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _pick_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _pick_per_key(df, keys, order_by, F.max_by)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values, F.struct(*order_by)).alias("picked"))
        .select(*keys, "picked.*")
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key, ordered by ``order_by``, with a one-based ``rank`` column.

    Spark plans this as a ``WindowGroupLimit``, so each map task emits at most ``k`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def collect_in_rank_order(column: str) -> Column:
    """Collect ``column`` into an array ordered by ``rank``. Intended for the small groups from ``top_k_per_key``."""
    return F.sort_array(F.collect_list(F.struct("rank", column)))[column]
