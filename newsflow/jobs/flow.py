"""End-to-end pipeline from feed polls to daily reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.jobs.extract import forward_messages, publish_new_articles
from newsflow.jobs.ingest import Sinks, load, quarantine_invalid
from newsflow.jobs.report import save_reports_on
from newsflow.operators.enrichment import Enricher
from newsflow.operators.messages import to_articles
from newsflow.sources.table import Table
from newsflow.sources.web import Fetcher


def collect_and_report(
    polls: DataFrame,
    fetcher: Fetcher,
    enrich: Enricher,
    outbox: Table,
    quarantine: Table,
    sinks: Sinks,
    reports: Table,
) -> None:
    """Publish new articles, load valid messages, quarantine invalid ones, and write reports for the affected dates.

    Reruns are idempotent and only enrich messages that no earlier run finished loading.
    """

    def process_messages(messages: DataFrame) -> None:
        quarantine_invalid(messages, quarantine)
        loaded = load(enrich(to_articles(messages).filter(F.col("is_valid"))), sinks)
        save_reports_on(loaded.select("write_date"), sinks.landing.read(), reports)

    publish_new_articles(polls, fetcher, outbox)
    forward_messages(outbox, process_messages, destination=sinks.journal.path)
