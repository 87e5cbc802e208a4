"""Streaming jobs that consume feed polls. Polls must arrive in chronological order.

Link deduplication and outage detection both look for long gaps between events with the same key. They first
aggregate each micro-batch to one row per key and time bucket (the ``stretch`` column), then compare only those rows.
A bucket is too short to contain such a gap. State is stored in a small table rather than in keyed state, which would
send every event for a hot key (a pinned link or a busy feed) to one task. The state table is written last, so a
retried batch starts from the same state.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.times import timedelta_to_micros, to_micros
from newsflow.operators.feeds import ENTRY_ORDER, POLL_ORDER, parse_polls, sightings
from newsflow.operators.pages import poll_feeds
from newsflow.plans.ordering import with_running_total
from newsflow.plans.staging import materialize
from newsflow.sources.table import Batch, Table
from newsflow.sources.web import Fetcher
from newsflow.streaming.runner import Runner


def publish_poll_stream(
    polls: DataFrame, publish: Callable[[DataFrame], None], runner: Runner
) -> StreamingQuery:
    """Pass each batch of polls to ``publish``, typically ``publish_new_articles``, whose outbox tracks every link."""
    return runner.each_batch(polls, lambda batch_df, batch: publish(batch_df))


def poll_live_feeds(
    feeds: DataFrame,
    fetcher: Fetcher,
    publish: Callable[[DataFrame], None],
    runner: Runner,
) -> StreamingQuery:
    """Poll every ``feed_url`` once per trigger interval and pass the results to ``publish``."""
    ticks = (
        feeds.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return runner.each_batch(
        ticks, lambda tick, batch: publish(poll_feeds(feeds, fetcher))
    )


def deduplicate_links(
    polls: DataFrame,
    state_table: Table,
    output_table: Table,
    runner: Runner,
    ttl: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Append each occurrence of a link to ``output_table`` unless the link was seen within the preceding ``ttl``.

    ``state_table`` stores when each link was last seen. A link is evicted as soon as its TTL expires.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state_table.has(batch):
            return
        # State rows have no poll_id, so they sort first in their time bucket and are never emitted again.
        occurrences = sightings(batch_df).unionByName(
            state_table.read(), allowMissingColumns=True
        )
        buckets = materialize(
            occurrences.groupBy("link", _time_bucket(ttl)).agg(
                F.min(F.struct(*ENTRY_ORDER, "title")).alias("first"),
                F.max("polled_at").alias("last_at"),
            )
        )
        prev_seen_at = F.lag("last_at").over(
            Window.partitionBy("link").orderBy("stretch")
        )
        is_new = F.coalesce(F.col("first.polled_at") > prev_seen_at + ttl, F.lit(True))
        first_occurrences = buckets.select("link", "first.*", is_new.alias("fresh"))
        output_table.append(
            first_occurrences.filter(F.col("fresh") & F.col("poll_id").isNotNull()),
            batch,
        )

        last_seen = buckets.groupBy("link").agg(F.max("last_at").alias("polled_at"))
        max_polled_at = (
            batch_df.select("polled_at")
            .union(buckets.select("last_at"))
            .agg(F.max("polled_at"))
            .scalar()
        )
        state_table.replace(
            last_seen.filter(F.col("polled_at") + ttl >= max_polled_at), batch
        )

    return runner.each_batch(polls, process_batch)


def watch_outages(
    polls: DataFrame,
    state_table: Table,
    alerts: Table,
    runner: Runner,
    max_gap: timedelta = timedelta(minutes=3),
) -> StreamingQuery:
    """Append a row to ``alerts`` when a feed's consecutive successful polls are more than ``max_gap`` apart.

    A poll is successful if it has entries. ``state_table`` stores each feed's last successful poll and the number of
    failed polls since then.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state_table.has(batch):
            return
        has_entries = F.coalesce(F.array_size("entries"), F.lit(0)) > 0
        flags = has_entries.alias("good"), (~has_entries).cast("bigint").alias(
            "bad_polls"
        )
        flagged = parse_polls(batch_df).select("feed_url", *POLL_ORDER, *flags)
        buckets = _aggregate_polls_by_bucket(
            flagged.unionByName(state_table.read().withColumn("good", F.lit(True))),
            max_gap,
        )
        alerts.append(_find_outages(buckets, max_gap), batch)
        state_table.replace(_get_last_successful_polls(buckets), batch)

    return runner.each_batch(polls, process_batch)


def _time_bucket(duration: timedelta) -> Column:
    return F.floor(to_micros(F.col("polled_at")) / timedelta_to_micros(duration)).alias(
        "stretch"
    )


def _aggregate_polls_by_bucket(polls: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the first and last successful poll per feed and time bucket, each with a running count of prior failures."""
    running_totals = with_running_total(
        materialize(polls), ["feed_url", *POLL_ORDER], "bad_polls", "bad_so_far"
    )
    prior_failures = F.col("bad_so_far") - F.col("bad_polls")
    successful_poll = F.when(
        F.col("good"), F.struct(*POLL_ORDER, prior_failures.alias("bad_before"))
    )
    return materialize(
        running_totals.groupBy("feed_url", _time_bucket(max_gap)).agg(
            F.min(successful_poll).alias("first"),
            F.max(successful_poll).alias("last"),
            F.max("bad_so_far").alias("bad_so_far"),
        )
    )


def _find_outages(buckets: DataFrame, max_gap: timedelta) -> DataFrame:
    prev_success = F.lag("last").over(Window.partitionBy("feed_url").orderBy("stretch"))
    gaps = buckets.dropna(subset="first").select(
        "feed_url",
        prev_success["polled_at"].alias("last_good_at"),
        F.col("first.polled_at").alias("resumed_at"),
        (F.col("first.bad_before") - prev_success["bad_before"]).alias("bad_polls"),
    )
    return gaps.filter(F.col("resumed_at") > F.col("last_good_at") + max_gap)


def _get_last_successful_polls(buckets: DataFrame) -> DataFrame:
    latest = buckets.groupBy("feed_url").agg(
        F.max("last").alias("last"), F.max("bad_so_far").alias("bad_so_far")
    )
    failures_since_success = F.col("bad_so_far") - F.col("last.bad_before")
    feeds_with_success = latest.dropna(subset="last")
    return feeds_with_success.select(
        "feed_url",
        "last.polled_at",
        "last.poll_id",
        failures_since_success.alias("bad_polls"),
    )
