"""Queries for feed parsing, page crawling and article publishing."""

from pyspark.sql import DataFrame, Observation, SparkSession

from newsflow.jobs.extract import crawl, dump_raw_articles, publish_new_articles
from newsflow.operators import feeds, pages
from newsflow.operators.messages import deserialize_messages
from newsflow.plans.staging import materialize
from newsflow.queries.workspace import Workspace
from newsflow.sources import layouts
from newsflow.sources.dataset import read_table
from newsflow.sources.web import Fetcher, HttpFetcher, RecordedFetcher


def make_recorded_fetcher(spark: SparkSession, data_dir: str) -> Fetcher:
    return RecordedFetcher(read_table(spark, data_dir, "page_responses"))


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_polls", spread=True)


def extract_feed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per link from its first feed entry and crawled text, then read the messages back."""
    outbox_table = Workspace(spark, data_dir).table(layouts.OUTBOX)
    publish_new_articles(
        read_polls(spark, data_dir),
        make_recorded_fetcher(spark, data_dir),
        outbox_table,
    )
    return deserialize_messages(outbox_table.read().select("payload")).select(
        "link", "title", "summary", "published", "author", "content"
    )


def raw_article_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new, unenriched articles as JSON partitioned by fetch day, then read them back."""
    raw_table = Workspace(spark, data_dir).table(layouts.RAW_ARTICLES)
    dump_raw_articles(
        read_polls(spark, data_dir), make_recorded_fetcher(spark, data_dir), raw_table
    )
    return raw_table.read().select(
        "link", "fetch_day", "file_name", "title", "author", "content"
    )


def feed_entries(
    spark: SparkSession, data_dir: str, metrics: Observation | str = "feed_polls"
) -> DataFrame:
    """Parse each poll into one five-field row per entry. Unparseable polls are counted in the observed ``metrics``."""
    return feeds.explode_entries(read_polls(spark, data_dir), metrics).drop(
        "feed_url", "polled_at", "format"
    )


def page_fetch(
    spark: SparkSession, data_dir: str, fetcher: Fetcher | None = None
) -> DataFrame:
    """Fetch each distinct feed link once, recording failures as rows. Pass ``HttpFetcher()`` to make live requests."""
    urls_df = (
        feeds.sightings(read_polls(spark, data_dir))
        .selectExpr("link AS url")
        .distinct()
    )
    return pages.fetch_pages(
        materialize(urls_df), fetcher or make_recorded_fetcher(spark, data_dir)
    )


def live_feed_crawl(
    spark: SparkSession, data_dir: str, fetcher: Fetcher | None = None
) -> DataFrame:
    """Poll the dataset's feeds over HTTP, fetch pages not listed in earlier polls, and return all responses.

    Makes live requests by default. Without network access, each feed yields one row with the error ``'request'``.
    """
    workspace = Workspace(spark, data_dir)
    history_df = read_polls(spark, data_dir)
    polls_table = workspace.table(layouts.POLLS)
    responses_table = workspace.table(layouts.RESPONSES)
    crawl(
        history_df,
        fetcher or HttpFetcher(),
        polls_table,
        responses_table,
        seen=feeds.sightings(history_df).selectExpr("link AS url"),
    )
    polls_df = polls_table.read().selectExpr(
        "'feed'", "feed_url", "polled_at", "http_status", "length(feed_xml)"
    )
    pages_df = responses_table.read().selectExpr(
        "'page'", "url", "fetched_at", "http_status", "length(html)"
    )
    responses_df = polls_df.union(pages_df).toDF(
        "kind", "url", "fetched_at", "http_status", "characters"
    )
    return responses_df.withColumn("error", pages.fetch_error())


def body_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every recorded page, regardless of HTTP status."""
    responses_df = read_table(spark, data_dir, "page_responses", spread=True)
    return pages.extract_bodies(responses_df.select("fetch_id", "url", "html"))


def seen_link_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new link count and cumulative distinct link count for each poll."""
    return feeds.count_links_per_poll(read_polls(spark, data_dir))


def feed_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed link's title history with validity intervals. Only the first title is published."""
    return feeds.build_title_history(read_polls(spark, data_dir))


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed, unparseable and empty polls per feed. Publishing skips these silently."""
    return feeds.summarize_poll_health(read_polls(spark, data_dir))


def crawl_health_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch failures and empty extractions per host, which can indicate blocking or a layout change."""
    return pages.summarize_health_by_host(
        read_table(spark, data_dir, "page_responses", spread=True)
    )


def crawl_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover article text from later retries when the first crawl failed."""
    return pages.find_recovered_pages(read_table(spark, data_dir, "page_responses"))
