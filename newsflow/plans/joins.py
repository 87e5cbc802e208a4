"""Size-aware joins that broadcast small tables and fall back to salting to handle skewed keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.plans.staging import materialize, task_count

BROADCAST_LIMIT_SETTING = "spark.newsflow.broadcast.maxBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_ROW_OVERHEAD_BYTES = 48


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within the broadcast limit."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the limit. The size check scans it, so materialize it first."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, dim_df: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a dimension table with one row per join key.

    A small dimension is broadcast. Otherwise ``df`` is salted by ``spread_by``, a column that varies within a key,
    and each dimension row is replicated only for the salts its key uses: all for a hot key, one for a rare key.
    """
    return lookup_join_staged(df, materialize(dim_df), on, spread_by, how)


def lookup_join_staged(
    df: DataFrame, dim_df: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but for a dimension table that is already materialized."""
    if fits_broadcast(dim_df):
        return df.join(F.broadcast(dim_df), on, how)
    return salted_join(df, dim_df, on, spread_by, how)


def salted_join(
    df: DataFrame, dim_df: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Salt ``df`` and join it to a materialized dimension table that is too large to broadcast."""
    salted_df = materialize(
        df.withColumn(
            "salt", F.pmod(F.xxhash64(spread_by), F.lit(task_count(df.sparkSession)))
        )
    )
    replicated_dim_df = salted_df.select(on, "salt").distinct().join(dim_df, on)
    return salted_df.join(replicated_dim_df, [on, "salt"], how).drop("salt")


def prefilter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, on: str
) -> DataFrame:
    """Filter ``table_df`` to the keys of a materialized ``batch_df`` with a broadcast semi join.

    Return ``table_df`` unchanged if the keys exceed the broadcast limit. Call this before a shuffle to avoid
    shuffling the entire table for a small batch.
    """
    # Deduplication requires a shuffle, so try it only if the raw keys are too large to broadcast.
    for keys_df in (batch_df.select(on), batch_df.select(on).distinct()):
        if fits_broadcast(keys_df):
            return table_df.join(F.broadcast(keys_df), on, "left_semi")
    return table_df


def anti_join_batch(batch_df: DataFrame, table_df: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``batch_df`` whose join key is not in ``table_df``.

    ``batch_df`` must be materialized and unique on ``on``. Matching keys are computed once, however often the result
    is read. Full rows are shuffled only if the matching keys are too large to broadcast.
    """
    table_keys_df = table_df.select(on)
    filtered_keys_df = prefilter_by_batch_keys(table_keys_df, batch_df, on)
    if filtered_keys_df is table_keys_df:
        matched_df = broadcast_if_small(
            materialize(
                table_keys_df.distinct().join(batch_df.select(on), on, "left_semi")
            )
        )
    else:
        # These are a subset of the batch keys, which already passed the broadcast size check.
        matched_df = F.broadcast(materialize(filtered_keys_df.distinct()))
    return batch_df.join(matched_df, on, "left_anti")


def first_seq_per_new_key(
    batch_df: DataFrame, table_df: DataFrame, on: str
) -> DataFrame:
    """Return the minimum ``seq`` for each key in a materialized ``batch_df`` that is not in ``table_df``.

    Both sides may contain duplicate keys. A single aggregation with a map-side combine replaces a group-by and a join.
    """
    existing_df = prefilter_by_batch_keys(table_df.select(on), batch_df, on).withColumn(
        "seq", F.lit(None)
    )
    grouped = batch_df.select(on, "seq").unionByName(existing_df).groupBy(on)
    return (
        grouped.agg(
            F.min("seq").alias("seq"), F.every(F.isnotnull("seq")).alias("free")
        )
        .filter("free")
        .select("seq")
    )
