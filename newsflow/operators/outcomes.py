"""Per-article load outcomes and reconciliation across sinks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_outcomes(
    validated: DataFrame, store_inserts: DataFrame, landing_inserts: DataFrame
) -> DataFrame:
    """Add ``store_status`` and ``landed``, given the seqs to write to the store and to the landing folder.

    The inserts were selected on a narrow projection and are joined back on the unique ``seq``, so even a URL that
    appears in a third of all messages causes no skew here. Any other columns of ``store_inserts`` are preserved.
    """
    status = F.when(F.col("reject_reason").isNotNull(), "rejected").when(
        F.col("inserted"), "inserted"
    )
    return (
        validated.join(store_inserts.withColumn("inserted", F.lit(True)), "seq", "left")
        .join(landing_inserts.withColumn("landed", F.lit(True)), "seq", "left")
        .withColumns(
            {
                "store_status": status.otherwise("duplicate"),
                "landed": F.col("landed").isNotNull(),
            }
        )
        .drop("inserted")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return outcome counts as seven ``(sink, status, n)`` rows. Each message is counted once per sink."""
    status = F.col("store_status")
    landed = F.col("landed")
    conditions = {
        ("store", "inserted"): status == "inserted",
        ("store", "duplicate"): status == "duplicate",
        ("store", "rejected"): status == "rejected",
        ("index", "indexed"): status == "inserted",
        ("index", "skipped"): status != "inserted",
        ("landing", "landed"): landed,
        ("landing", "name_taken"): ~landed,
    }
    counts = (
        F.struct(
            F.lit(sink).alias("sink"),
            F.lit(name).alias("status"),
            F.count_if(condition).alias("n"),
        )
        for (sink, name), condition in conditions.items()
    )
    return outcomes.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def find_partially_loaded_urls(
    store: DataFrame, index: DataFrame, landing: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return URLs missing from the store, the index, or both the landing and archive folders, with per-sink counts."""
    sinks = {
        "index_docs": index.select("doc.url"),
        "landed_files": landing.select(F.col("link").alias("url")),
        "archived_files": archive.select(F.col("link").alias("url")),
    }
    occurrences = reduce(
        lambda acc, sink: acc.unionByName(
            sinks[sink].withColumn(sink, F.lit(True)), allowMissingColumns=True
        ),
        sinks,
        store.select("url", "id"),
    )
    counts = (
        occurrences.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.min("id").alias("id"), *(F.count(sink).alias(sink) for sink in sinks))
    )
    return counts.filter(
        "id IS NULL OR index_docs = 0 OR landed_files + archived_files = 0"
    )
