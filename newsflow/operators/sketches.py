"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions.json_text import parse_keywords
from newsflow.functions.text import clean_keywords
from newsflow.functions.times import parse_iso_time
from newsflow.operators.feeds import parse_polls
from newsflow.plans.staging import materialize, task_count, with_column_evaluated_once

# HyperLogLog with 2^14 registers: at most 16 KiB, with a standard error of 0.8%.
_HLL_BITS = 14


def estimate_distinct_links(polls: DataFrame) -> DataFrame:
    """Count ``sightings`` exactly and estimate distinct ``links`` per feed, then merge the sketches for a total row."""
    links = F.array_remove(F.col("entries.link"), "")
    feed_links = parse_polls(polls).select(
        "feed_url", F.explode_outer(links).alias("link")
    )
    per_feed = materialize(
        feed_links.groupBy(F.lit("feed").alias("scope"), "feed_url").agg(
            F.count("link").alias("sightings"),
            F.hll_sketch_agg("link", _HLL_BITS).alias("sketch"),
        )
    )
    total_sightings = F.coalesce(F.sum("sightings"), F.lit(0))
    overall = per_feed.select(
        F.lit("all"), F.lit("*"), total_sightings, F.hll_union_agg("sketch")
    )
    return (
        per_feed.union(overall)
        .withColumn("links", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def build_daily_keyword_sketches(articles: DataFrame) -> DataFrame:
    """Return the number of ``articles`` and an HLL ``sketch`` of their keywords per day and category."""
    exploded = articles.select(
        F.col("write_date").cast("date").alias("day"),
        "category",
        F.posexplode_outer(clean_keywords(F.col("keywords"))).alias("place", "keyword"),
    )
    return exploded.groupBy("day", "category").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("articles"),
        F.hll_sketch_agg("keyword", _HLL_BITS).alias("sketch"),
    )


def estimate_rolling_distinct_keywords(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Count articles and estimate distinct ``keywords`` per day and category over a trailing window of ``days``."""
    # This window does not skew: even the largest category has only one row per day.
    trailing_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "day",
        "category",
        F.sum("articles").over(trailing_window).alias("articles"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_window)).alias(
            "keywords"
        ),
    )


def find_heavy_hitter_keywords(records: DataFrame, support: float = 0.002) -> DataFrame:
    """Return every keyword whose share of all mentions is at least ``support``, and none below ``support / 2``.

    A frequent-items sketch with ``20 / support`` counters has an error below ``support / 4``, so a threshold of
    ``0.75 * support`` meets both guarantees. Sketches are merged in two stages so that no single task has to merge
    one sketch per input split.
    """
    num_counters = F.lit(int(20 / support))
    k = F.lit(int(2 / support))
    keywords = records.select(
        F.explode(parse_keywords(F.col("keywords"))).alias("keyword")
    ).dropna()
    num_groups = max(1, int(task_count(records.sparkSession) ** 0.5))
    partial_sketches = (
        keywords.withColumn("group", F.spark_partition_id() % num_groups)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("keyword"), num_counters
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    estimates = merged.select(F.inline(top_k).alias("keyword", "estimate"), "total")
    return estimates.filter(F.col("estimate") >= 0.75 * support * F.col("total"))


def landing_delay_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from publication to landing, in seconds, per landing day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    delay = (
        (F.col("landed_at") - parse_iso_time(F.col("write_date")))
        .cast("decimal(19,6)")
        .cast("double")
    )
    daily_stats = (
        with_column_evaluated_once(records, "delay", delay)
        .filter(F.col("delay").isNotNull())
        .groupBy(F.col("landed_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("records"),
            F.percentile_approx("delay", list(quantiles.values()), accuracy).alias(
                "at"
            ),
        )
    )
    return daily_stats.select(
        "day",
        "records",
        *(F.col("at")[i].alias(name) for i, name in enumerate(quantiles)),
    )
