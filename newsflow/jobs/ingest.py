"""Load messages into the store, the search index and the landing folder.

No transaction spans the sinks, so each load first writes its enriched articles, ids and outcomes to a write-ahead
journal, then writes the sinks from it under a single batch number. After an interruption, the journal's last batch
is replayed unchanged to the sinks that missed it, so the model is not called again and no id is assigned twice.

A load does not scan the sinks. It reads the maximum id from their manifests and uses key indexes to look up URLs,
file names and processed messages.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.times import local_now, time_literal
from newsflow.operators.enrichment import Enricher
from newsflow.operators.index import document_id, to_documents
from newsflow.operators.landing import find_new_records, to_records, with_file_name
from newsflow.operators.messages import find_invalid_messages, to_articles
from newsflow.operators.outcomes import with_outcomes
from newsflow.operators.store import check_constraints, find_new_urls, with_new_ids
from newsflow.plans.joins import anti_join_batch
from newsflow.plans.staging import staged
from newsflow.rules import EMBEDDING_SIZE
from newsflow.sources.keys import KeyIndex
from newsflow.sources.table import Batch, Table

_WRITER = "load"
# Reject reasons that retrying the model call may resolve.
_RETRYABLE_REASONS = ("no_embedding", "bad_embedding")


@dataclass(frozen=True)
class Sinks:
    """Target tables for a load. Sinks set to ``None`` are skipped.

    ``landing_key`` is the deduplication key for landing records: ``'file_name'`` (date and title) or ``'link'``.
    """

    journal: Table
    store: Table | None = None
    index: Table | None = None
    landing: Table | None = None
    embedding_size: int = EMBEDDING_SIZE
    landing_key: str = "file_name"


def ingest(
    messages: DataFrame, enrich: Enricher, sinks: Sinks, *batches: Batch
) -> DataFrame:
    """Validate messages, fill in defaults, enrich and load them, and return their journal rows. Replays are idempotent.

    Messages processed by an earlier load are dropped before enrichment. Those the store rejected only for a missing or
    invalid embedding are retried.
    """
    if not sinks.journal.version().parts:
        return load(enrich(to_articles(messages)), sinks, *batches)
    with staged(
        to_articles(messages).withColumn("finished_as", _message_key())
    ) as articles:
        processed_keys = KeyIndex(sinks.journal, "finished_as", lasting=True).near(
            articles
        )
        return load(
            enrich(anti_join_batch(articles, processed_keys, "finished_as")),
            sinks,
            *batches
        )


def load(articles: DataFrame, sinks: Sinks, *batches: Batch) -> DataFrame:
    """Load enriched articles with unique ``seq`` values and return their journal rows.

    The first valid article per new URL is inserted into the store, and exactly those rows are indexed. The first
    article per new landing key is written to the landing folder regardless of the store outcome. Landing keys remain
    reserved after archiving. ``batches`` are also recorded in the journal.
    """
    replay_last_batch(sinks)
    with staged(
        with_file_name(check_constraints(articles, sinks.embedding_size))
    ) as checked:
        journal_rows, last_id = _build_journal_rows(checked, sinks)
        sinks.journal.append(
            journal_rows, sinks.journal.next_batch(_WRITER), *batches, highest=last_id
        )
    replay_last_batch(sinks)
    return sinks.journal.read_last_batch(_WRITER)


def replay_last_batch(sinks: Sinks) -> None:
    """Write the journal's last batch to each sink that is missing it, in order: store, index, landing folder."""
    batch = sinks.journal.passed_on(_WRITER)
    sink_transforms = (
        (sinks.store, _store_rows),
        (sinks.index, _index_rows),
        (sinks.landing, _landing_rows),
    )
    for sink, transform in sink_transforms:
        if sink and not sink.has(batch):
            sink.append(
                transform(sinks.journal.read_last_batch(_WRITER)),
                batch,
                highest=sinks.journal.highest("id"),
            )


def quarantine_invalid(messages: DataFrame, quarantine: Table) -> None:
    """Quarantine invalid messages with their reason and raw payload, skipping those already quarantined."""
    quarantine.append(
        find_invalid_messages(messages).join(quarantine.read(), "seq", "left_anti")
    )


def partition_by_validity(
    articles: DataFrame, target: Table, embedding_size: int = EMBEDDING_SIZE
) -> None:
    """Dry-run the store's constraints, writing articles to ``accepted`` and ``refused`` partitions."""
    status = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("refused")
    target.replace(
        check_constraints(articles, embedding_size).withColumn("verdict", status)
    )


def get_max_assigned_id(*tables: Table | None) -> int:
    """Return the highest id ever assigned in any of the tables. Every job assigns new ids above this value."""
    last_id = 0
    for table in filter(None, tables):
        last_id = table.highest("id", at_least=last_id)
    return last_id


def _build_journal_rows(checked: DataFrame, sinks: Sinks) -> tuple[DataFrame, int]:
    """Return the journal rows for a staged batch and the new maximum id."""
    landing_rows = checked.select("seq").limit(0)
    last_id = get_max_assigned_id(sinks.journal, sinks.store, sinks.index)
    inserts = landing_rows.withColumn("id", F.col("seq"))
    if sinks.store:
        inserts, last_id = with_new_ids(
            find_new_urls(checked, KeyIndex(sinks.store, "url").near(checked)), last_id
        )
    if sinks.landing:
        existing_keys = KeyIndex(sinks.landing, sinks.landing_key, lasting=True).near(
            checked.withColumnRenamed("url", "link")
        )
        landing_rows = find_new_records(checked, existing_keys, sinks.landing_key)
    processed_key = F.when(
        F.col("reject_reason").isin(*_RETRYABLE_REASONS), None
    ).otherwise(_message_key())
    audit_columns = {
        "loaded_at": time_literal(local_now()),
        "finished_as": processed_key,
    }
    return (
        with_outcomes(checked, inserts, landing_rows).withColumns(audit_columns),
        last_id,
    )


def _message_key() -> Column:
    """Build a key from ``seq`` and an article hash, so a new topic's reused offsets are not mistaken for a replay."""
    return F.concat_ws(
        " ", "seq", F.xxhash64("url", "title", "writer", "write_date", "content")
    )


def _store_rows(journal: DataFrame) -> DataFrame:
    return journal.filter(F.col("store_status") == "inserted")


def _index_rows(journal: DataFrame) -> DataFrame:
    return to_documents(_store_rows(journal), document_id(uuid.uuid4().hex[:16]))


def _landing_rows(journal: DataFrame) -> DataFrame:
    return to_records(journal.filter("landed"))
