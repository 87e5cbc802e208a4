"""Cap the number of rows scored per group of duplicate articles, without changing the results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.plans.joins import lookup_join
from newsflow.plans.ranking import top_k_per_key
from newsflow.plans.staging import materialize


def search_with_capped_duplicates(
    df: DataFrame, size: int, search: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``search`` for ``size`` neighbours on at most ``size + 1`` rows per group of duplicates.

    Duplicates differ only in ``id``. Ties are broken by lowest id, so a duplicate beyond the cap is never returned as
    a neighbour, and it can reuse the neighbours of the last duplicate searched (the ``twin`` column).
    """
    hashed = df.withColumn("copy", _row_hash(*df.drop("id").columns))
    ranked = top_k_per_key(
        hashed.select("copy", F.col("id").alias("twin")), ["copy"], ["twin"], size + 1
    )
    representatives = materialize(ranked.filter(F.col("rank") > size).drop("rank"))
    if representatives.isEmpty():
        return search(df)

    joined = lookup_join(hashed, representatives, "copy", spread_by="id", how="left")
    is_redundant = F.coalesce(F.col("id") > F.col("twin"), F.lit(False))
    results = materialize(search(joined.filter(~is_redundant).select(*df.columns)))
    neighbour_lookup = (
        results.withColumnRenamed("id", "twin")
        .join(representatives, "twin", "left_semi")
        .groupBy("twin")
        .agg(F.collect_list(F.struct(*results.drop("id").columns)).alias("neighbours"))
    )
    propagated = lookup_join(
        joined.filter(is_redundant).select("id", "twin"),
        neighbour_lookup,
        "twin",
        spread_by="id",
    )
    return results.unionByName(propagated.select("id", F.inline("neighbours")))


def split_redundant_duplicates(
    df: DataFrame, max_gap: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to score, and an edge from each skipped duplicate to the first in its time bucket.

    Used when linking rows whose ``at`` values are within ``max_gap``. Duplicates in one bucket are all linked, and any
    row linked to one of them is also linked to the first or the last, so only those two need scoring.
    """
    hashed = df.withColumn(
        "copy",
        _row_hash(*df.drop("id", "at").columns, F.floor(F.col("at") / max(max_gap, 1))),
    )
    order = F.struct("at", "id")
    bounds = hashed.groupBy("copy").agg(
        F.min_by("id", order).alias("first"), F.max_by("id", order).alias("last")
    )
    joined = materialize(
        lookup_join(
            hashed, bounds.filter("first != last"), "copy", spread_by="id", how="left"
        )
    )
    is_redundant = F.coalesce(
        (F.col("id") != F.col("first")) & (F.col("id") != F.col("last")), F.lit(False)
    )
    return joined.filter(~is_redundant).select(*df.columns), joined.filter(
        is_redundant
    ).select("id", "first")


def _row_hash(*columns: Column | str) -> Column:
    """Return a 128-bit hash, so that duplicates can be counted without shuffling their embeddings."""
    return F.struct(
        *(F.xxhash64(F.lit(seed), *columns).alias(f"half{seed}") for seed in (1, 2))
    )
