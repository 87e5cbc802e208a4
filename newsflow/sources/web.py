"""URL fetchers. Each takes materialized, distinct ``url`` values and returns at most one response row per URL."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.names import extract_host
from newsflow.functions.times import local_now
from newsflow.plans.joins import prefilter_by_batch_keys
from newsflow.plans.ranking import first_per_key
from newsflow.plans.staging import materialize, task_count

Fetcher = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = "url string, fetched_at timestamp_ntz, http_status int, html string"
USER_AGENT = "Mozilla/5.0 (compatible; newsflow/0.1)"
_PAGES_PER_BATCH = 32


class Client(Protocol):
    """HTTP client interface required by ``HttpFetcher``."""

    def get(self, url: str) -> tuple[int, str]:
        """Return the response's status code and body, or raise if no response is received."""


@dataclass(frozen=True)
class RecordedFetcher:
    """Fetcher that returns the earliest recorded response for each URL."""

    responses: DataFrame

    def __call__(self, urls: DataFrame) -> DataFrame:
        earliest = first_per_key(
            prefilter_by_batch_keys(self.responses, urls, "url"),
            ["url"],
            ["fetched_at", "fetch_id"],
        )
        return earliest.join(urls, "url", "left_semi").drop("fetch_id")


def create_http_session() -> Any:
    """Create a session using the optional ``requests`` dependency."""
    import requests

    return requests.Session()


class HttpClient:
    """HTTP client that holds the connection pool for a single task."""

    def __init__(self, user_agent: str = USER_AGENT, timeout_seconds: float = 10.0):
        self.session = create_http_session()
        self.session.headers["User-Agent"] = user_agent
        self.timeout_seconds = timeout_seconds

    def get(self, url: str) -> tuple[int, str]:
        response = self.session.get(url, timeout=self.timeout_seconds)
        if "charset" not in response.headers.get("Content-Type", "").lower():
            # Without a declared charset, requests defaults to Latin-1, which garbles Korean text.
            response.encoding = (
                "utf-8" if _is_utf8(response.content) else response.apparent_encoding
            )
        return response.status_code, response.text


@dataclass(frozen=True)
class HttpFetcher:
    """Fetcher that requests each URL on the executors, with one client per task and no retries.

    Each host's URLs are hashed into ``host_connections`` buckets. One task processes each bucket and waits
    ``host_pause`` seconds between requests, which limits the load per host regardless of cluster size.
    ``connections`` caps concurrent requests across all hosts. Responses are materialized, so reading them again
    never repeats a request.
    """

    new_client: Callable[[], Client] = HttpClient
    connections: int | None = None
    host_connections: int = 4
    host_pause: float = 0.0

    def __call__(self, urls: DataFrame) -> DataFrame:
        num_partitions = self.connections or task_count(urls.sparkSession)
        bucket = F.pmod(F.xxhash64("url"), F.lit(self.host_connections))
        partitioned = urls.select(
            "url", extract_host(F.col("url")).alias("host")
        ).repartition(num_partitions, "host", bucket)
        return materialize(
            partitioned.sortWithinPartitions("host", "url").mapInPandas(
                self._request_all, RESPONSE_SCHEMA
            )
        )

    def _request_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        responses = self._responses(
            row for batch in batches for row in zip(batch["url"], batch["host"])
        )
        while chunk := list(islice(responses, _PAGES_PER_BATCH)):
            yield pd.DataFrame(
                chunk, columns=["url", "fetched_at", "http_status", "html"]
            )

    def _responses(self, url_host_pairs: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        client, last_host = self.new_client(), None
        for url, host in url_host_pairs:
            if host == last_host:
                time.sleep(self.host_pause)
            yield _fetch_url(client, url)
            last_host = host


def _fetch_url(client: Client, url: str) -> tuple:
    fetched_at = local_now()
    try:
        return (url, fetched_at, *client.get(url))
    except Exception:
        return url, fetched_at, None, None


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True
