"""Build search index documents and reconcile them with the store.

Comparisons use a 64-bit fingerprint per field, computed during the scan, so they never shuffle article text.
Each compares two versions of one field, so a hash collision hides a difference with probability 2^-64.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.times import format_iso_time, parse_iso_time
from newsflow.plans.joins import lookup_join
from newsflow.schemas import ARTICLE_FIELDS

_LIST_FIELDS = ("keywords", "embedding")


def to_documents(articles: DataFrame, index_id: Column) -> DataFrame:
    """Convert stored articles to search documents with the same fields, formatting the date as an ISO string."""
    fields = (
        format_iso_time(F.col(name)).alias(name) if name == "write_date" else name
        for name in ARTICLE_FIELDS
    )
    return articles.select(
        index_id.alias("index_id"), "id", F.struct(*fields).alias("doc")
    )


def document_id(prefix: str) -> Column:
    """Return ``<prefix>-<id>``. Documents with different prefixes never share an ``index_id``."""
    return F.concat(F.lit(f"{prefix}-"), F.col("id").cast("string"))


def flag_orphans(index: DataFrame, store: DataFrame) -> DataFrame:
    """Return ``(index_id, id, orphan)``, flagging documents whose id is null or not in the store."""
    ids = index.select("index_id", "id")
    orphan_ids = (
        ids.select("id").dropna().distinct().join(store.select("id"), "id", "left_anti")
    )
    flagged = lookup_join(
        ids,
        orphan_ids.withColumn("orphan", F.lit(True)),
        "id",
        spread_by="index_id",
        how="left",
    )
    return flagged.select(
        "index_id", "id", F.coalesce("orphan", F.col("id").isNull()).alias("orphan")
    )


def compute_fingerprints(index: DataFrame) -> DataFrame:
    """Return ``(index_id, id, fingerprint)``, hashing the raw values of all nine document fields."""
    fingerprint = F.xxhash64(*map(_fingerprint, ("id", *ARTICLE_FIELDS)))
    return index.select("index_id", "id", "doc.*").select(
        "index_id", "id", fingerprint.alias("fingerprint")
    )


def detect_drift(index: DataFrame, store: DataFrame) -> DataFrame:
    """Compare the index with the store, returning one row per id and problem.

    The problem is ``orphan``, ``missing``, ``doubled`` or ``stale``. Stale rows list the differing ``fields``.
    """
    # An id's documents all match the store on a field if and only if their min and max fingerprints do.
    documents = (
        _document_fields(index)
        .select("id", *(_fingerprint(name).alias(name) for name in ARTICLE_FIELDS))
        .groupBy("id")
        .agg(
            F.count("*").alias("docs"),
            *(F.array(F.min(name), F.max(name)).alias(name) for name in ARTICLE_FIELDS),
        )
    )
    stored = store.select(
        "id",
        F.struct(*(_fingerprint(name).alias(name) for name in ARTICLE_FIELDS)).alias(
            "stored"
        ),
    )
    mismatches = (
        F.when(F.col(name) != F.array_repeat(f"stored.{name}", 2), name)
        for name in sorted(ARTICLE_FIELDS)
    )
    compared = documents.join(stored, "id", "full").select(
        "id",
        F.col("stored").isNotNull().alias("stored"),
        F.coalesce("docs", F.lit(0)).alias("docs"),
        F.concat_ws(",", *mismatches).alias("fields"),
    )
    problems = F.array(
        F.when(~F.col("stored"), "orphan"),
        F.when(F.col("docs") == 0, "missing"),
        F.when(F.col("stored") & (F.col("docs") > 1), "doubled"),
        F.when(F.col("stored") & (F.col("fields") != ""), "stale"),
    )
    exploded = compared.select(
        "id", F.explode(problems).alias("problem"), "docs", "fields"
    ).dropna(subset="problem")
    return exploded.withColumn(
        "fields", F.when(F.col("problem") == "stale", F.col("fields")).otherwise("")
    )


def build_repair_plan(index: DataFrame, store: DataFrame) -> DataFrame:
    """Plan the changes that leave each stored id with exactly one correct document.

    Each row has the ``action``, the document to keep and the number of duplicates to delete.
    """
    fingerprint = F.xxhash64(*map(_fingerprint, ARTICLE_FIELDS))
    documents = (
        _document_fields(index)
        .select(
            "id",
            F.struct("index_id", fingerprint.alias("fingerprint")).alias("document"),
        )
        .groupBy("id")
        .agg(F.min("document").alias("kept"), F.count("*").alias("docs"))
    )
    action = (
        F.when(F.col("kept").isNull(), "inserted")
        .when(F.col("kept.fingerprint") == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    compared = store.select("id", fingerprint.alias("stored")).join(
        documents, "id", "left"
    )
    return compared.select(
        "id",
        action.alias("action"),
        F.col("kept.index_id").alias("kept_index_id"),
        F.coalesce(F.col("docs") - 1, F.lit(0)).alias("copies_deleted"),
    )


def _document_fields(index: DataFrame) -> DataFrame:
    fields = index.filter(F.col("id").isNotNull()).select("index_id", "id", "doc.*")
    return fields.withColumn("write_date", parse_iso_time(F.col("write_date")))


def _fingerprint(name: str) -> Column:
    # xxhash64 skips nulls, so also hash whether the array is null and which of its elements are.
    if name in _LIST_FIELDS:
        return F.xxhash64(
            name, F.isnull(name), F.transform(name, lambda item: item.isNull())
        )
    return F.xxhash64(name)
