"""Queries that decode messages and load them into the store, the search index and the landing folder."""

from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json_text import parse_embedding, parse_keywords
from newsflow.functions.times import format_iso_time
from newsflow.jobs.ingest import (
    Sinks,
    replay_last_batch,
    ingest,
    load,
    quarantine_invalid,
    partition_by_validity,
)
from newsflow.jobs.store import upsert_corrections
from newsflow.models.lexicon import Lexicon
from newsflow.models.offline import OfflineModels
from newsflow.operators.enrichment import Enricher, RecordedReplies
from newsflow.operators.landing import (
    find_name_collisions,
    find_new_records,
    with_file_name,
)
from newsflow.operators.messages import decode, to_articles, deduplicate_messages
from newsflow.operators.outcomes import count_outcomes, with_outcomes
from newsflow.operators.store import check_constraints, find_new_urls
from newsflow.plans.staging import materialize
from newsflow.queries.workspace import STORED_EMBEDDING_SIZE, Workspace
from newsflow.sources import layouts
from newsflow.sources.dataset import read_table
from newsflow.sources.table import Batch, Table, Version


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages", spread=True)


def make_recorded_enricher(spark: SparkSession, data_dir: str) -> Enricher:
    return RecordedReplies(read_table(spark, data_dir, "model_replies"))


def read_enriched_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_recorded_enricher(spark, data_dir)(
        to_articles(read_messages(spark, data_dir))
    )


def read_loaded_articles(sinks: Sinks) -> DataFrame:
    """Return the store rows inserted by loads, each with the ``seq`` of its source message."""
    inserted = sinks.journal.read().filter(F.col("store_status") == "inserted")
    return sinks.store.read().join(inserted.select("id", "seq"), "id")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate and deduplicate messages, replacing invalid ones with the error placeholder."""
    return deduplicate_messages(decode(read_messages(spark, data_dir).drop("sent_at")))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their failure reasons, so they can be inspected and replayed."""
    quarantine = Workspace(spark, data_dir).table(layouts.QUARANTINE)
    quarantine_invalid(read_messages(spark, data_dir), quarantine)
    return quarantine.read()


def article_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize messages into articles, filling in defaults for a missing writer, content or date."""
    articles = (
        to_articles(read_messages(spark, data_dir))
        .withColumnRenamed("url", "link")
        .drop("sent_at", "is_valid")
    )
    return articles.withColumn("write_date_text", format_iso_time(F.col("write_date")))


def article_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw model replies into a category, keywords and an embedding, each with its own fallback."""
    messages = deduplicate_messages(
        read_table(spark, data_dir, "topic_messages").select("seq")
    )
    enriched = make_recorded_enricher(spark, data_dir)(messages)
    return enriched.select(
        "seq",
        "category",
        "keywords",
        F.size("embedding").alias("embedding_size"),
        "failed_calls",
    )


def store_rejects(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Validate enriched articles against the store constraints and return the rejected rows with their reasons."""
    validated = Workspace(spark, data_dir).table(layouts.CHECKED_ARTICLES)
    partition_by_validity(
        read_enriched_articles(spark, data_dir), validated, embedding_size
    )
    rejected = validated.read().filter(F.col("verdict") == "refused")
    return rejected.select("seq", "url", F.col("reject_reason").alias("reason"))


def store_insert_new(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Insert the first valid article for each new URL into the store and return the inserted rows."""
    workspace = Workspace(spark, data_dir)
    sinks = Sinks(
        workspace.table(layouts.JOURNAL),
        store=workspace.copy_store(),
        embedding_size=embedding_size,
    )
    load(read_enriched_articles(spark, data_dir), sinks)
    return read_loaded_articles(sinks).select(
        "url",
        "seq",
        "id",
        "title",
        "writer",
        "write_date",
        "category",
        "content",
        "keywords",
        "embedding",
    )


def landing_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first article for each new file name (date and title) to landing and return the new records."""
    workspace = Workspace(spark, data_dir)
    landing = workspace.copy_landing()
    load(
        read_enriched_articles(spark, data_dir),
        Sinks(workspace.table(layouts.JOURNAL), landing=landing),
    )
    return (
        landing.read()
        .dropna(subset="seq")
        .select(
            *(
                "file_name",
                "seq",
                "title",
                "writer",
                "write_date",
                "category",
                "content",
                "link",
            ),
            parse_keywords(F.col("keywords")).alias("keywords"),
            F.size(parse_embedding(F.col("embedding"))).alias("embedding_size"),
        )
    )


def load_status(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Dry-run a load: count the outcomes for each sink without writing to any of them."""
    articles = with_file_name(
        check_constraints(read_enriched_articles(spark, data_dir), embedding_size)
    )
    validated = materialize(articles.select("seq", "url", "file_name", "reject_reason"))
    store_inserts = find_new_urls(
        validated, read_table(spark, data_dir, "article_store")
    )
    landing_inserts = find_new_records(
        validated, read_table(spark, data_dir, "landing_files")
    )
    return count_outcomes(with_outcomes(validated, store_inserts, landing_inserts))


def landing_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct articles that share a landing file name. Only the first would be included in the report."""
    return find_name_collisions(
        to_articles(read_messages(spark, data_dir)).filter("is_valid")
    )


def ingest_messages(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Ingest all messages into the three sinks and return the outcome for each message."""
    sinks = Workspace(spark, data_dir).copy_sinks(embedding_size)
    outcomes = ingest(
        read_messages(spark, data_dir), make_recorded_enricher(spark, data_dir), sinks
    )
    is_indexed = (F.col("store_status") == "inserted").alias("indexed")
    return outcomes.select(
        "seq", "url", "write_date", "store_status", is_indexed, "file_name", "landed"
    )


def ingest_messages_offline(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Ingest all messages using the offline models instead of the hosted model and return the new store rows."""
    sinks = Workspace(spark, data_dir).copy_sinks(embedding_size)
    models = OfflineModels(
        Lexicon(read_table(spark, data_dir, "category_terms")), embedding_size
    )
    ingest(read_messages(spark, data_dir), models, sinks)
    return read_loaded_articles(sinks).select(
        "url", "seq", "id", "category", "keywords", "embedding"
    )


def store_upsert_corrections(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Upsert the latest message per URL into the store, applying the edits that the insert-only load ignores."""
    store = Workspace(spark, data_dir).copy_store()
    changes = upsert_corrections(
        read_enriched_articles(spark, data_dir), store, embedding_size
    )
    merged = store.read().join(changes, "id", "left").fillna("unchanged", ["action"])
    return merged.select("url", "id", "action", "seq", "title", "content")


class SinkUnavailable(Exception):
    """Raised to simulate a sink write failure when testing crash recovery."""


class UnavailableSink(Table):
    """A fault-injection table that allows reads but raises ``SinkUnavailable`` on append."""

    def __init__(self, table: Table):
        super().__init__(
            table.spark,
            table.path,
            table.schema.toDDL(),
            table.file_format,
            table.partition_by,
        )

    def append(
        self, df: DataFrame, *batches: Batch, highest: int | None = None
    ) -> None:
        raise SinkUnavailable(self.path)


def ingest_crash_recovery(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Simulate crash recovery: fail the index write, then the landing write, then recover and redeliver all messages.

    Each restart reopens the tables from their paths. Returns the items appended to each sink, with their row counts.
    """
    workspace = Workspace(spark, data_dir)
    messages = read_messages(spark, data_dir)
    enricher = make_recorded_enricher(spark, data_dir)
    initial_sinks = workspace.copy_sinks(embedding_size)
    initial_versions = [
        sink.version()
        for sink in (initial_sinks.store, initial_sinks.index, initial_sinks.landing)
    ]

    def reopen_sinks(unavailable: str | None = None) -> Sinks:
        tables = map(
            workspace.table,
            (layouts.JOURNAL, layouts.STORE, layouts.INDEX, layouts.LANDING),
        )
        sinks = Sinks(*tables, embedding_size)
        return (
            replace(
                sinks, **{unavailable: UnavailableSink(getattr(sinks, unavailable))}
            )
            if unavailable
            else sinks
        )

    with suppress(SinkUnavailable):
        ingest(messages, enricher, reopen_sinks(unavailable="index"))
    with suppress(SinkUnavailable):
        replay_last_batch(reopen_sinks(unavailable="landing"))
    replay_last_batch(reopen_sinks())
    ingest(messages, enricher, reopen_sinks())

    new_items = _read_new_sink_items(reopen_sinks(), *initial_versions).groupBy(
        "sink", "item"
    )
    return new_items.agg(
        F.min("title").alias("title"),
        F.count("*").alias("copies"),
        F.min("id").alias("id"),
    )


def _read_new_sink_items(
    sinks: Sinks,
    store_version: Version,
    index_version: Version,
    landing_version: Version,
) -> DataFrame:
    """Return the rows appended to each sink since its given version."""
    appended_dfs = (
        sinks.store.read_appended(store_version).select(
            F.lit("store"), "url", "title", "id"
        ),
        sinks.index.read_appended(index_version).select(
            F.lit("index"), "doc.url", "doc.title", "id"
        ),
        sinks.landing.read_appended(landing_version).select(
            F.lit("landing"), "file_name", "title", F.lit(None)
        ),
    )
    return reduce(DataFrame.union, appended_dfs).toDF("sink", "item", "title", "id")
