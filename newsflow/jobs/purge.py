"""Propagate deletions from the store to every other copy, so that a restore or backfill cannot undo them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.jobs.archive import Landing
from newsflow.jobs.report import save_reports_on
from newsflow.operators.index import flag_orphans
from newsflow.operators.landing import union_archive_and_landing, with_day
from newsflow.plans.joins import lookup_join, broadcast_if_small
from newsflow.plans.staging import materialize
from newsflow.sources.table import Batch, Table

_LISTED, _REMOVED = "listed", "removed"


@dataclass(frozen=True)
class Purge:
    """Removes deleted articles from the index, the landing records, the archive and the reports.

    A URL counts as deleted if it is missing from the store and an indexed document shows it was previously stored.
    Articles that the store rejected or never received are kept. Items are logged in ``purged`` before removal, so an
    interrupted purge can resume and later purges can detect a deleted article that lands again.
    """

    store: Table
    index: Table
    landing: Landing
    archive: Table
    reports: Table
    purged: Table

    def run(self) -> DataFrame:
        """Run the purge and return ``(sink, item, url, data_date)`` for each document and file it found and removed."""
        self._remove_listed()
        self.purged.append(self._find(), self.purged.next_batch(_LISTED))
        self._remove_listed()
        return self.purged.read_last_batch(_LISTED)

    def _find(self) -> DataFrame:
        # Loads write the store first, so read the index first to avoid flagging a newly loaded document as an orphan.
        documents = self.index.read()
        stored = self.store.existing().read()
        orphan_ids = materialize(
            flag_orphans(documents, stored).filter("orphan").select("index_id")
        )
        orphans = materialize(
            documents.select("index_id", "id", "doc.url").join(
                broadcast_if_small(orphan_ids), "index_id"
            )
        )
        candidate_urls = orphans.filter("id IS NOT NULL AND url != ''").select("url")
        candidate_urls = candidate_urls.union(self.purged.read().select("url"))
        deleted_urls = candidate_urls.distinct().join(
            stored.select("url").distinct(), "url", "left_anti"
        )
        copies = (
            orphans.select(
                F.lit("index"), "index_id", "url", F.lit(None).cast("string")
            )
            .union(
                self.landing.read().select(
                    F.lit("landing"), "file_name", "link", "write_date"
                )
            )
            .union(
                self.archive.read().select(
                    F.lit("archive"), "file_name", "link", "write_date"
                )
            )
            .toDF("sink", "item", "url", "write_date")
        )
        return with_day(
            lookup_join(copies, deleted_urls, "url", spread_by="item")
        ).withColumnRenamed("day", "data_date")

    def _remove_listed(self) -> None:
        removal_batch = Batch(_REMOVED, self.purged.last_batch(_LISTED).number)
        if self.purged.has(removal_batch):
            return
        pending_deletes = self.purged.read_last_batch(_LISTED)
        for sink, key in (
            ("index", "index_id"),
            ("landing", "file_name"),
            ("archive", "file_name"),
        ):
            delete_keys = pending_deletes.filter(F.col("sink") == sink).select(
                F.col("item").alias(key)
            )
            if not delete_keys.isEmpty():
                getattr(self, sink).remove(delete_keys)
        remaining = union_archive_and_landing(self.archive.read(), self.landing.read())
        save_reports_on(pending_deletes.select("data_date"), remaining, self.reports)
        self.purged.mark(removal_batch)
