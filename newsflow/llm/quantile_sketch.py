"""Mergeable quantile sketches as tables of logarithmic buckets (DDSketch; Masson, Rim and Lee, VLDB 2019).

A sketch consists of the ``(*keys, bucket, n)`` rows for one key. Merging sums bucket counts, so the result is
independent of partitioning, and sketches can be combined across runs or rolled up without rereading the data.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per key from the non-null values of ``value_col``, clamped to at least ``MIN_INDEXABLE_VALUE``."""
    bucket = F.ceil(
        F.ln(F.greatest(value_col, F.lit(MIN_INDEXABLE_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's count ``n`` and one column per entry of ``quantiles``, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    ranked = merge(sketches, keys).withColumn(
        "rank", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    bucket_value = (
        F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * 2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    estimates = (
        F.min(F.when(F.col("rank") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), *estimates)
