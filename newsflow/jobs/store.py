"""Store maintenance beyond the insert-only load: upserts, reclassification and restores.

Only files that contain a changed row are rewritten.

Jobs that add articles take the store's ``journal`` and ``index``, if it has them. An interrupted load has already
reserved its URLs and ids in the journal, so it is replayed first. Ids recorded in either table are never reused.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.jobs.ingest import Sinks, replay_last_batch, get_max_assigned_id
from newsflow.models.lexicon import Lexicon
from newsflow.operators.landing import with_parsed_fields
from newsflow.operators.store import (
    check_constraints,
    find_upsert_candidates,
    find_duplicate_url_ids,
    with_new_ids,
)
from newsflow.plans.joins import lookup_join, broadcast_if_small
from newsflow.plans.ranking import first_per_key
from newsflow.plans.staging import materialize
from newsflow.rules import EMBEDDING_SIZE, UNCLASSIFIED
from newsflow.sources import layouts
from newsflow.sources.table import Table


def upsert_corrections(
    articles: DataFrame,
    store: Table,
    embedding_size: int = EMBEDDING_SIZE,
    journal: Table | None = None,
    index: Table | None = None,
) -> DataFrame:
    """Upsert the latest valid version of each URL, preserving existing ids.

    Stored rows are deduplicated by URL, keeping the lowest id. Duplicates are moved unchanged to ``shadowed_articles``.
    Returns ``(id, seq, action)`` for the rows that were ``inserted`` or ``updated``.
    """
    last_id = _recover_store_and_get_max_id(store, journal, index)
    stored = store.read()
    shadowed = shadowed_articles(store)
    duplicate_ids = materialize(find_duplicate_url_ids(stored))
    if not duplicate_ids.isEmpty():
        shadowed.append(
            stored.join(
                broadcast_if_small(
                    duplicate_ids.join(shadowed.read(), "id", "left_anti")
                ),
                "id",
            )
        )
        stored = stored.join(broadcast_if_small(duplicate_ids), "id", "left_anti")
    candidates = materialize(
        find_upsert_candidates(check_constraints(articles, embedding_size), stored)
    )
    updates = candidates.filter(F.col("id").isNotNull()).withColumn(
        "action", F.lit("updated")
    )
    inserts, last_id = with_new_ids(
        candidates.filter(F.col("id").isNull()).drop("id"), last_id
    )
    changes = updates.unionByName(inserts.withColumn("action", F.lit("inserted")))
    store.exchange(duplicate_ids.union(updates.select("id")), changes, highest=last_id)
    return changes.select("id", "seq", "action")


def shadowed_articles(store: Table) -> Table:
    return layouts.SHADOWED_ARTICLES.at(store.spark, f"{store.path}/_shadowed")


def reclassify(store: Table, index: Table, lexicon: Lexicon) -> DataFrame:
    """Classify the unclassified articles and write their new categories to both the index and the store.

    Returns ``(id, docs_updated)`` for the changed articles. The index is written first: if the job fails between the
    two writes, the articles are still unclassified in the store, so the next run reapplies the same changes.
    """
    stored, documents = store.read(), index.read()
    is_unclassified = F.col("category") == UNCLASSIFIED
    predictions = lexicon.classify(stored.filter(is_unclassified), "id")
    changes = materialize(
        predictions.filter(~is_unclassified).select(
            "id", F.col("category").alias("new_category")
        )
    )
    if not changes.isEmpty():
        doc = F.col("doc").withField(
            "category", F.coalesce("new_category", "doc.category")
        )
        ids = changes.select("id")
        category = F.coalesce("new_category", "category")
        index.rewrite(
            ids,
            lambda df, _: lookup_join(df, changes, "id", "index_id", "left").withColumn(
                "doc", doc
            ),
        )
        store.rewrite(
            ids,
            lambda df, _: df.join(broadcast_if_small(changes), "id", "left").withColumn(
                "category", category
            ),
        )
    doc_counts = (
        documents.filter(F.col("doc").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("docs_updated"))
    )
    return (
        changes.select("id").join(doc_counts, "id", "left").fillna(0, ["docs_updated"])
    )


def restore_from_archive(
    archive: DataFrame,
    store: Table,
    unrestorable: Table,
    embedding_size: int = EMBEDDING_SIZE,
    journal: Table | None = None,
    index: Table | None = None,
) -> DataFrame:
    """Restore the first valid archived record for each URL missing from the store, reusing its saved enrichment.

    Records that violate the store's constraints go to ``unrestorable``. Returns ``(file_name, id)`` per restored row.
    """

    def records_to_articles(records: DataFrame) -> DataFrame:
        articles = with_parsed_fields(records).withColumnRenamed("link", "url")
        return articles.withColumn("keywords", F.coalesce("keywords", F.array()))

    last_id = _recover_store_and_get_max_id(store, journal, index)
    stored = store.read()
    order_by = ["landed_at", "file_name"]
    checked = check_constraints(records_to_articles(archive), embedding_size)
    check_results = materialize(checked.select(*order_by, "url", "reject_reason"))
    is_valid = F.col("reject_reason").isNull()
    rejected = check_results.filter(~is_valid).select("file_name", "reject_reason")
    unrestorable.replace(archive.join(broadcast_if_small(rejected), "file_name"))

    missing = first_per_key(check_results.filter(is_valid), ["url"], order_by).join(
        stored, "url", "left_anti"
    )
    inserts, last_id = with_new_ids(missing.select(*order_by), last_id, order_by)
    restored = inserts.select("file_name", "id")
    store.append(
        records_to_articles(archive.join(broadcast_if_small(restored), "file_name")),
        highest=last_id,
    )
    return restored


def _recover_store_and_get_max_id(
    store: Table, journal: Table | None, index: Table | None
) -> int:
    """Replay the journal's last batch to the store if needed, and return the highest id assigned in any table."""
    if journal:
        replay_last_batch(Sinks(journal, store))
    return get_max_assigned_id(store, journal, index)
