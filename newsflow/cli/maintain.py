"""Maintenance commands for the article store, the search index and the trained models."""

from argparse import Namespace
from hashlib import sha256

from pyspark.sql import SparkSession

from newsflow.cli.collect import CONNECTIONS_OPTION
from newsflow.cli.options import (
    ARCHIVE_OPTION,
    INDEX_OPTION,
    JOURNAL_OPTION,
    LANDING_OPTION,
    REPORTS_OPTION,
    STORE_OPTION,
    EMBEDDING_SIZE_OPTION,
    command,
    open_journal,
    required_option,
)
from newsflow.cli.report import LANDING_OPEN_FORMAT_OPTION, open_landing
from newsflow.jobs.export import sync_engine
from newsflow.jobs.index import delete_orphans, rebuild, repair
from newsflow.jobs.purge import Purge
from newsflow.jobs.store import reclassify, restore_from_archive
from newsflow.models.lexicon import Lexicon
from newsflow.models.trained import TrainedModels
from newsflow.schemas import ARTICLE_STORE, CATEGORY_TERMS
from newsflow.sources import layouts
from newsflow.sources.dataset import read_rows
from newsflow.sources.search_engine import BulkEngine, LoggingEngine
from newsflow.sources.table import Table


@command("reconcile", STORE_OPTION, INDEX_OPTION)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Delete orphaned search documents and log them in INDEX/_deleted."""
    delete_orphans(
        *_open_store_and_index(spark, args),
        layouts.DELETED_DOCUMENTS.at(spark, f"{args.index}/_deleted"),
    )


@command("repair-index", STORE_OPTION, INDEX_OPTION)
def repair_index(spark: SparkSession, args: Namespace) -> None:
    """Insert, update and delete search documents so the index matches the store."""
    repair(*_open_store_and_index(spark, args)).groupBy("action").count().show()


@command("rebuild-index", STORE_OPTION, INDEX_OPTION)
def rebuild_index(spark: SparkSession, args: Namespace) -> None:
    """Fully rebuild the search index from the store."""
    rebuild(*_open_store_and_index(spark, args))


@command(
    "sync-engine",
    INDEX_OPTION,
    required_option("--engine", "an engine's index url, or a table to log actions in"),
    CONNECTIONS_OPTION,
)
def sync_search_engine(spark: SparkSession, args: Namespace) -> None:
    """Send document inserts, updates and deletes since the last sync to a search engine."""
    if args.engine.startswith(("http://", "https://")):
        engine = BulkEngine(args.engine, connections=args.connections)
    else:
        engine = LoggingEngine(layouts.ENGINE_ACTIONS.at(spark, args.engine))
    exports = layouts.EXPORTS.at(
        spark, f"{args.index}/_exports/{sha256(args.engine.encode()).hexdigest()[:16]}"
    )
    sync_engine(layouts.INDEX.at(spark, args.index), engine, exports).groupBy(
        "action"
    ).count().show()


@command(
    "purge",
    STORE_OPTION,
    INDEX_OPTION,
    LANDING_OPTION,
    LANDING_OPEN_FORMAT_OPTION,
    ARCHIVE_OPTION,
    REPORTS_OPTION,
)
def purge(spark: SparkSession, args: Namespace) -> None:
    """Purge deleted articles from all sinks and log them in STORE/_purged. Run before reconciling the index."""
    archive = layouts.ARCHIVE.at(spark, args.archive)
    reports = layouts.REPORTS.at(spark, args.reports)
    purge_log = layouts.PURGED.at(spark, f"{args.store}/_purged")
    deletions = Purge(
        *_open_store_and_index(spark, args),
        open_landing(spark, args),
        archive,
        reports,
        purge_log,
    ).run()
    deletions.groupBy("sink").count().show()


@command(
    "reclassify",
    STORE_OPTION,
    INDEX_OPTION,
    required_option("--lexicon", "the weighted word list"),
)
def reclassify_articles(spark: SparkSession, args: Namespace) -> None:
    """Assign categories to unclassified articles in both the store and the index."""
    reclassify(
        *_open_store_and_index(spark, args),
        Lexicon(read_rows(spark, args.lexicon, CATEGORY_TERMS)),
    )


@command(
    "restore",
    ARCHIVE_OPTION,
    STORE_OPTION,
    JOURNAL_OPTION,
    INDEX_OPTION,
    EMBEDDING_SIZE_OPTION,
)
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore archived articles missing from the store. Rejected records are written to STORE/_unrestorable."""
    archived = read_rows(spark, args.archive, layouts.ARCHIVE.schema)
    rejected_table = layouts.UNRESTORABLE.at(spark, f"{args.store}/_unrestorable")
    store, index = _open_store_and_index(spark, args)
    restore_from_archive(
        archived,
        store,
        rejected_table,
        args.embedding_size,
        open_journal(spark, args),
        index,
    )


@command(
    "train",
    STORE_OPTION,
    required_option("--models", "a new folder for the models"),
    EMBEDDING_SIZE_OPTION,
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier, a keyword extractor and an embedding model on the store, for use with 'ingest --trained'."""
    TrainedModels.fit(
        read_rows(spark, args.store, ARTICLE_STORE), args.embedding_size
    ).save(spark, args.models)


COMMANDS = (
    reconcile,
    repair_index,
    rebuild_index,
    sync_search_engine,
    purge,
    reclassify_articles,
    restore,
    train,
)


def _open_store_and_index(spark: SparkSession, args: Namespace) -> tuple[Table, Table]:
    return layouts.STORE.at(spark, args.store), layouts.INDEX.at(spark, args.index)
