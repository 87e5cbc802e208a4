"""Incrementally sync the index to an external search engine, including deletions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.index import compute_fingerprints
from newsflow.plans.joins import broadcast_if_small
from newsflow.plans.ranking import last_per_key
from newsflow.sources.search_engine import Engine
from newsflow.sources.table import Batch, Table

_PLANNED, _SENT = "planned", "sent"


def sync_engine(index: Table, engine: Engine, export_log: Table) -> DataFrame:
    """Send the changes since the exports recorded in ``export_log`` and return their ``(action, index_id, id)``.

    Changes are detected by fingerprint, so only changed documents are exported. Each export is logged before it is
    sent. After an interruption, the next run resends the documents whose delivery is unconfirmed. Every action is keyed
    by ``index_id``, so resending creates no duplicates.
    """
    documents = index.existing().read()
    batch = export_log.next_batch(_PLANNED)
    latest = last_per_key(export_log.read(), ["index_id"], ["export_no"]).select(
        "index_id", F.struct("*").alias("last")
    )
    is_unconfirmed = F.col("last.export_no") > export_log.last_batch(_SENT).number
    action = (
        F.when(F.col("fingerprint").isNull(), "delete")
        .when(
            F.col("last.fingerprint").isNull()
            | (is_unconfirmed & (F.col("last.action") == "create")),
            "create",
        )
        .otherwise("update")
    )
    changes = (
        compute_fingerprints(documents)
        .join(latest, "index_id", "full")
        .filter(
            is_unconfirmed | ~F.col("fingerprint").eqNullSafe(F.col("last.fingerprint"))
        )
        .withColumns({"action": action, "export_no": F.lit(batch.number)})
        .withColumn(
            "id",
            F.when(F.col("action") == "delete", F.col("last.id")).otherwise(
                F.col("id")
            ),
        )
    )
    export_log.append(changes, batch)
    planned = export_log.read_last_batch(_PLANNED).select("action", "index_id", "id")
    if not planned.isEmpty():
        upserts = documents.join(broadcast_if_small(planned.drop("id")), "index_id")
        engine(
            upserts.unionByName(
                planned.filter("action = 'delete'"), allowMissingColumns=True
            )
        )
    export_log.mark(Batch(_SENT, batch.number))
    return planned
