"""Article pages: fetching, text extraction and crawl health metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.html_text import (
    extract_body_paragraphs,
    join_paragraphs,
    extract_page_body,
)
from newsflow.functions.names import extract_host
from newsflow.plans.joins import lookup_join, broadcast_if_small
from newsflow.plans.ordering import with_row_number
from newsflow.plans.staging import materialize, with_column_evaluated_once
from newsflow.rules import BODY_CLASS
from newsflow.sources.web import Fetcher


def fetch_error() -> Column:
    """Return ``'request'`` if there was no response, ``'http'`` for an HTTP error status, and null otherwise."""
    return F.when(F.col("http_status").isNull(), "request").when(
        F.col("http_status") >= 400, "http"
    )


def poll_feeds(feeds: DataFrame, fetcher: Fetcher, first_id: int = 1) -> DataFrame:
    """Fetch each distinct ``feed_url`` once and return one poll per feed. ``feed_xml`` is null on failure."""
    polls = fetcher(feeds.select(F.col("feed_url").alias("url")).distinct()).select(
        F.col("url").alias("feed_url"),
        F.col("fetched_at").alias("polled_at"),
        F.when(fetch_error().isNull(), F.col("html")).alias("feed_xml"),
        "http_status",
    )
    return with_row_number(polls, ["polled_at", "feed_url"], "poll_id", first_id)


def fetch_pages(urls: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Add ``http_status``, ``error`` and ``html`` to rows with distinct URLs. ``html`` is empty on failure."""
    responses = fetcher(urls.select("url")).select("url", "http_status", "html")
    usable_html = F.coalesce(F.when(fetch_error().isNull(), F.col("html")), F.lit(""))
    return urls.join(responses, "url", "left").select(
        *urls.columns,
        "http_status",
        fetch_error().alias("error"),
        usable_html.alias("html"),
    )


def attach_content(
    entries: DataFrame, fetcher: Fetcher, css_class: str = BODY_CLASS
) -> DataFrame:
    """Add the crawled ``content`` to entries with distinct links. If a fetch fails, the entry is kept with ``''``."""
    pages = fetch_pages(entries.withColumn("url", F.col("link")), fetcher)
    return pages.select(
        *entries.columns, extract_page_body(F.col("html"), css_class).alias("content")
    )


def extract_bodies(pages: DataFrame, css_class: str = BODY_CLASS) -> DataFrame:
    """Replace ``html`` with the number of body ``paragraphs`` and their text as ``content``."""
    parsed = with_column_evaluated_once(
        pages, "texts", extract_body_paragraphs(F.col("html"), css_class)
    )
    return parsed.withColumns(
        {"paragraphs": F.size("texts"), "content": join_paragraphs("texts")}
    ).drop("html", "texts")


def summarize_health_by_host(responses: DataFrame) -> DataFrame:
    """Count failed and empty responses per host, and compute the fraction that was usable."""
    error_types = {
        "request_errors": "request",
        "http_errors": "http",
        "empty_bodies": "empty",
    }
    body = extract_page_body(F.when(fetch_error().isNull(), F.col("html")))
    classified = responses.select(
        "url", F.coalesce(fetch_error(), F.when(body == "", "empty")).alias("fault")
    )
    return classified.groupBy(extract_host(F.col("url")).alias("host")).agg(
        F.count("*").alias("responses"),
        F.count_distinct("url").alias("urls"),
        *(
            F.count_if(F.col("fault") == error_type).alias(name)
            for name, error_type in error_types.items()
        ),
        (F.count_if(F.col("fault").isNull()) / F.count("*")).alias("usable_share"),
    )


def find_recovered_pages(responses: DataFrame) -> DataFrame:
    """For each URL whose first fetch failed, return its first successful content, if any, and the prior failure count.

    Attempts are compared without the ``html`` column, which is read only for each such URL's first success.
    """
    attempts = responses.select(
        "url",
        "fetch_id",
        F.struct("fetched_at", "fetch_id").alias("attempt"),
        fetch_error().isNotNull().alias("failed"),
    )
    initially_failed = materialize(
        attempts.groupBy("url")
        .agg(
            F.min_by("failed", "attempt").alias("first_failed"),
            F.min(F.when(~F.col("failed"), F.col("attempt"))).alias("success"),
        )
        .filter("first_failed")
    )
    failure_counts = (
        lookup_join(
            attempts.filter("failed"), initially_failed, "url", spread_by="fetch_id"
        )
        .filter(F.col("success").isNull() | (F.col("attempt") < F.col("success")))
        .groupBy("url")
        .agg(F.count("*").alias("failed_attempts"))
    )
    successes = responses.join(
        broadcast_if_small(initially_failed.select("success.fetch_id").dropna()),
        "fetch_id",
        "left_semi",
    )
    content = extract_page_body(F.col("html")).alias("content")
    recovered = successes.select(
        "url", F.col("fetched_at").alias("recovered_at"), content
    )
    return failure_counts.join(recovered, "url", "left")
