"""Extract articles from feed polls and web pages and publish them as messages."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.names import raw_file_name
from newsflow.functions.rss import DEFAULT_FORMATS
from newsflow.operators.feeds import ENTRY_ORDER, get_first_seen_entries, sightings
from newsflow.operators.messages import encode
from newsflow.operators.pages import attach_content, poll_feeds
from newsflow.plans.joins import anti_join_batch
from newsflow.plans.ordering import with_row_number_and_last
from newsflow.plans.staging import materialize
from newsflow.rules import BODY_CLASS
from newsflow.sources.keys import KeyIndex
from newsflow.sources.table import Batch, Table
from newsflow.sources.web import Fetcher

log = logging.getLogger(__name__)


def publish_new_articles(
    polls: DataFrame,
    fetcher: Fetcher,
    outbox: Table,
    css_class: str = BODY_CLASS,
    formats: Sequence[str] = DEFAULT_FORMATS,
) -> None:
    """Publish one message for each link not yet in the outbox, with sequence numbers in arrival order.

    Links are deduplicated against the outbox itself, so each is fetched and published once across reruns. Failed
    fetches are not retried.
    """
    new_entries = _filter_new_rows(
        materialize(get_first_seen_entries(polls, formats)), outbox, "link"
    )
    entries, last_seq = with_row_number_and_last(
        new_entries, ENTRY_ORDER, "seq", start=outbox.highest("seq") + 1
    )
    messages = encode(attach_content(entries, fetcher, css_class)).withColumnRenamed(
        "polled_at", "sent_at"
    )
    outbox.append(messages, highest=last_seq)


def forward_messages(
    outbox: Table, send: Callable[[DataFrame], None], destination: str
) -> None:
    """Call ``send`` with the messages not yet delivered to ``destination``.

    Delivery is at least once: a crash right after sending causes a resend, which is safe because loading is idempotent.
    """
    checkpoint = outbox.last_batch(f"forwarded to {destination}")
    max_seq = outbox.highest("seq")
    if max_seq > max(checkpoint.number, 0):
        send(outbox.read().filter(F.col("seq").between(checkpoint.number + 1, max_seq)))
        outbox.mark(Batch(checkpoint.writer, max_seq))


def dump_raw_articles(
    polls: DataFrame,
    fetcher: Fetcher,
    raw_table: Table,
    css_class: str = BODY_CLASS,
    formats: Sequence[str] = DEFAULT_FORMATS,
) -> int:
    """Save each new link's entry and crawled text, unenriched. Returns the number of distinct links in the polls."""
    entries = materialize(get_first_seen_entries(polls, formats))
    articles = attach_content(
        _filter_new_rows(entries, raw_table, "link"), fetcher, css_class
    )
    polled_at = F.col("polled_at")
    records = articles.withColumn("file_name", raw_file_name(F.col("title"), polled_at))
    raw_table.append(records.withColumn("fetch_day", polled_at.cast("date")))
    link_count = entries.count()
    log.info("Processed %d distinct links.", link_count)
    return link_count


def crawl(
    feeds: DataFrame,
    fetcher: Fetcher,
    polls: Table,
    responses: Table,
    seen: DataFrame | None = None,
    formats: Sequence[str] = DEFAULT_FORMATS,
) -> None:
    """Poll each ``feed_url`` once and fetch the linked pages, recording every response and failure.

    Skips any ``url`` that already has a recorded response or appears in ``seen``. If the previous crawl was interrupted
    after polling, its pending pages are fetched first.
    """

    def fetch_pending_pages() -> None:
        batch = polls.passed_on("crawl")
        if responses.has(batch):
            return
        urls = (
            sightings(polls.read_last_batch("crawl"), formats)
            .select(F.col("link").alias("url"))
            .distinct()
        )
        unseen = materialize(
            urls
            if seen is None
            else urls.join(seen.select("url").distinct(), "url", "left_anti")
        )
        pages = fetcher(_filter_new_rows(unseen, responses, "url"))
        first_id = responses.highest("fetch_id") + 1
        pages, last_id = with_row_number_and_last(
            pages, ["fetched_at", "url"], "fetch_id", first_id
        )
        responses.append(pages, batch, highest=last_id)

    fetch_pending_pages()
    last_poll_id = polls.highest("poll_id")
    new_polls = poll_feeds(feeds, fetcher, last_poll_id + 1)
    polls.append(
        new_polls, polls.next_batch("crawl"), highest=last_poll_id + new_polls.count()
    )
    fetch_pending_pages()


def _filter_new_rows(batch: DataFrame, table: Table, key: str) -> DataFrame:
    return (
        anti_join_batch(batch, KeyIndex(table, key).near(batch), key)
        if table.version().parts
        else batch
    )
