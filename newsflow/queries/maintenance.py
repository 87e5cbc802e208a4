"""Audits and repairs that keep the store, the search index and the folders consistent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.jobs.export import sync_engine
from newsflow.jobs.index import delete_orphans, rebuild, repair
from newsflow.jobs.purge import Purge
from newsflow.jobs.store import reclassify, restore_from_archive
from newsflow.models.lexicon import Lexicon
from newsflow.operators.index import detect_drift
from newsflow.operators.outcomes import find_partially_loaded_urls
from newsflow.queries.workspace import (
    STORED_EMBEDDING_SIZE,
    Workspace,
    read_landing_records,
)
from newsflow.sources import layouts
from newsflow.sources.dataset import read_table
from newsflow.sources.search_engine import LoggingEngine


def reconcile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete search documents whose article is no longer in the store and return the action for every document."""
    workspace = Workspace(spark, data_dir)
    return delete_orphans(
        workspace.copy_store(),
        workspace.copy_index(),
        workspace.table(layouts.DELETED_DOCUMENTS),
    )


def index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search index from the store and return its documents."""
    workspace = Workspace(spark, data_dir)
    index = workspace.table(layouts.INDEX)
    rebuild(workspace.copy_store(), index)
    return index.read().select("id", "index_id", "doc.*")


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the store and the index: orphaned, missing, duplicate and stale documents."""
    return detect_drift(
        read_table(spark, data_dir, "search_index"),
        read_table(spark, data_dir, "article_store"),
    )


def index_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the index to match the store and return each article's repair action and single remaining document."""
    workspace = Workspace(spark, data_dir)
    index = workspace.copy_index()
    repair_plan = repair(workspace.copy_store(), index)
    return repair_plan.join(
        index.read().select("id", "doc.title", "doc.category"), "id"
    )


def search_engine_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the index to an empty search engine, repair the index, then return the changes sent by a second sync."""
    workspace = Workspace(spark, data_dir)
    index = workspace.copy_index()
    exports = workspace.table(layouts.EXPORTS)
    engine = LoggingEngine(workspace.table(layouts.ENGINE_ACTIONS))
    sync_engine(index, engine, exports)
    initial_delivery_count = engine.deliveries()
    repair(workspace.copy_store(), index)
    sync_engine(index, engine, exports)

    changes = (
        engine.received.read()
        .filter(F.col("delivery") >= initial_delivery_count)
        .drop("doc")
    )
    item_key = F.when(
        F.col("action") == "create", F.col("id").cast("string")
    ).otherwise(F.col("index_id"))
    change_details = changes.join(
        engine.documents().select("index_id", "doc.title", "doc.category"),
        "index_id",
        "left",
    )
    return change_details.select(
        "action", item_key.alias("item"), "id", "title", "category"
    )


def deleted_article_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate store deletions to the index, landing folder, archive and reports, and return the purged items."""
    workspace = Workspace(spark, data_dir)
    tables = (
        workspace.copy_store(),
        workspace.copy_index(),
        workspace.copy_landing(),
        workspace.copy_archive(),
    )
    return Purge(
        *tables, workspace.table(layouts.REPORTS), workspace.table(layouts.PURGED)
    ).run()


def sink_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that are present in some but not all of the three sinks."""
    return find_partially_loaded_urls(
        read_table(spark, data_dir, "article_store"),
        read_table(spark, data_dir, "search_index"),
        read_landing_records(spark, data_dir),
        read_table(spark, data_dir, "archive_records"),
    )


def store_reclassify_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify unclassified articles with the lexicon, update the store and index, and return all store rows."""
    workspace = Workspace(spark, data_dir)
    store = workspace.copy_store()
    changes = reclassify(
        store,
        workspace.copy_index(),
        Lexicon(read_table(spark, data_dir, "category_terms")),
    )
    return (
        store.read()
        .join(changes, "id", "left")
        .select(
            "id",
            "category",
            F.col("docs_updated").isNotNull().alias("changed"),
            F.coalesce("docs_updated", F.lit(0)).alias("docs_updated"),
        )
    )


def store_restore_from_archive(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Restore archived articles missing from the store, without calling a model, and return the restored rows."""
    workspace = Workspace(spark, data_dir)
    store = workspace.copy_store()
    archive = read_table(spark, data_dir, "archive_records")
    restored = restore_from_archive(
        archive, store, workspace.table(layouts.UNRESTORABLE), embedding_size
    )
    restored_articles = store.read().join(restored, "id")
    return restored_articles.select(
        "url",
        "id",
        "file_name",
        "title",
        "writer",
        "write_date",
        "category",
        "keywords",
    )
