"""Parse feed polls into entries, and track new links and title changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from newsflow.functions.rss import DEFAULT_FORMATS, parse_feed
from newsflow.functions.text import is_non_empty
from newsflow.plans.ordering import range_partition, with_running_total
from newsflow.plans.ranking import first_per_key
from newsflow.plans.staging import materialize, with_column_evaluated_once

POLL_ORDER = ("polled_at", "poll_id")
ENTRY_ORDER = (*POLL_ORDER, "item_no")


def parse_polls(
    polls: DataFrame, formats: Sequence[str] = DEFAULT_FORMATS
) -> DataFrame:
    """Replace ``feed_xml`` with its ``format`` and ``entries``, both null unless it parses as one of ``formats``."""
    parsed = with_column_evaluated_once(
        polls, "feed_xml", parse_feed(F.col("feed_xml"), formats)
    )
    return parsed.select("*", "feed_xml.*").drop("feed_xml")


def explode_entries(
    polls: DataFrame,
    metrics: Observation | str | None = None,
    formats: Sequence[str] = DEFAULT_FORMATS,
) -> DataFrame:
    """Return one row per feed entry, numbered from 1 within its poll.

    ``metrics`` receives the counts ``polls`` and ``unreadable_polls`` from the same pass.
    """
    parsed = parse_polls(polls, formats)
    if metrics is not None:
        unreadable_count = F.count_if(F.col("entries").isNull())
        parsed = parsed.observe(
            metrics,
            F.count("*").alias("polls"),
            unreadable_count.alias("unreadable_polls"),
        )
    poll_columns = ("poll_id", "feed_url", "polled_at")
    exploded = parsed.select(
        *poll_columns, "format", F.posexplode("entries").alias("place", "entry")
    )
    return exploded.select(
        *poll_columns, (F.col("place") + 1).alias("item_no"), "format", "entry.*"
    )


def sightings(polls: DataFrame, formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Return the feed entries with a non-empty link."""
    return (
        explode_entries(polls, formats=formats)
        .filter(is_non_empty(F.col("link")))
        .drop("format")
    )


def get_first_seen_entries(
    polls: DataFrame, formats: Sequence[str] = DEFAULT_FORMATS
) -> DataFrame:
    """Deduplicate entries by exact link across all feeds, keeping the earliest. Later edits are ignored."""
    return first_per_key(sightings(polls, formats), ["link"], ENTRY_ORDER)


def count_links_per_poll(polls: DataFrame) -> DataFrame:
    """Count the ``entries`` and ``new_links`` per poll, with the running total of new links in ``seen_links``."""
    poll_links = materialize(
        parse_polls(polls).select(*POLL_ORDER, F.col("entries.link").alias("links"))
    )
    links = poll_links.select(*POLL_ORDER, F.explode("links").alias("link")).filter(
        is_non_empty(F.col("link"))
    )
    new_links = (
        first_per_key(links, ["link"], POLL_ORDER)
        .groupBy("poll_id")
        .agg(F.count("*").alias("new_links"))
    )
    entry_counts = poll_links.select(
        *POLL_ORDER, F.array_size("links").cast("bigint").alias("entries")
    )
    counts = entry_counts.join(new_links, "poll_id", "left").fillna(
        0, ["entries", "new_links"]
    )
    return with_running_total(counts, POLL_ORDER, "new_links", "seen_links").drop(
        "polled_at"
    )


def build_title_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of polls in which a feed listed a link under the same title.

    A pinned link appears in every poll of its feed, so a window over a link's full history would be skewed. Instead,
    runs are detected within balanced range partitions (slices) and merged using one summary row per link and slice.
    """
    key = ["feed_url", "link"]
    entries = first_per_key(
        sightings(polls).select(*key, *ENTRY_ORDER, "title"),
        [*key, *POLL_ORDER],
        ["item_no"],
    )
    slice_window = Window.partitionBy(*key, "slice").orderBy("position")
    title_struct = F.struct("title")
    is_run_start = ~title_struct.eqNullSafe(F.lag(title_struct).over(slice_window))
    runs = (
        range_partition(entries, [*key, *POLL_ORDER])
        .withColumn("run", F.sum(is_run_start.cast("int")).over(slice_window))
        .groupBy(*key, "slice", "run", "title")
        .agg(F.min("polled_at").alias("valid_from"), F.count("*").alias("polls"))
    )

    link_window = Window.partitionBy(*key).orderBy("slice")
    continues_run = (
        F.col("opening").eqNullSafe(F.lag("closing").over(link_window)).cast("int")
    )
    offsets = (
        runs.groupBy(*key, "slice")
        .agg(
            F.min_by(title_struct, "run").alias("opening"),
            F.max_by(title_struct, "run").alias("closing"),
            F.max("run").alias("runs"),
        )
        .withColumn("new_runs", F.col("runs") - continues_run)
        .select(
            *key,
            "slice",
            (F.sum("new_runs").over(link_window) - F.col("runs")).alias("offset")
        )
    )

    versions = materialize(
        runs.join(offsets, [*key, "slice"])
        .groupBy(
            *key,
            (F.col("offset") + F.col("run")).cast("int").alias("version_no"),
            "title"
        )
        .agg(F.min("valid_from").alias("valid_from"), F.sum("polls").alias("polls"))
    )
    ends = versions.select(
        *key,
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to")
    )
    return versions.join(ends, [*key, "version_no"], "left").select(
        *key, "version_no", "title", "valid_from", "valid_to", "polls"
    )


def summarize_poll_health(polls: DataFrame) -> DataFrame:
    """Count the failed, unreadable and empty polls per feed, and report when it last returned entries."""
    parsed = parse_polls(polls.withColumn("answered", F.col("feed_xml").isNotNull()))
    entry_count = F.array_size("entries")
    return parsed.groupBy("feed_url").agg(
        F.count("*").alias("polls"),
        F.count_if(~F.col("answered")).alias("failed"),
        F.count_if(F.col("answered") & entry_count.isNull()).alias("unreadable"),
        F.count_if(entry_count == 0).alias("empty"),
        F.coalesce(F.sum(entry_count), F.lit(0)).alias("entries"),
        F.max(F.when(entry_count > 0, F.col("polled_at"))).alias("last_good_at"),
    )
