"""Article store rules: constraint validation, deduplication by URL and id assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.vectors import is_valid_vector
from newsflow.plans.joins import first_seq_per_new_key
from newsflow.plans.ordering import with_row_number_and_last
from newsflow.plans.ranking import last_per_key
from newsflow.rules import EMBEDDING_SIZE, STORE_LIMITS

_REQUIRED_FIELDS = ("title", "writer", "write_date", "category", "content", "url")


def check_constraints(
    articles: DataFrame, embedding_size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Add ``reject_reason``: the first store constraint that an article violates, or null."""
    embedding = F.col("embedding")
    reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"no_{name}") for name in _REQUIRED_FIELDS),
        *(
            F.when(F.length(name) > limit, f"{name}_too_long")
            for name, limit in STORE_LIMITS.items()
        ),
        F.when(embedding.isNull() | (F.size(embedding) == 0), "no_embedding"),
        F.when(~is_valid_vector(embedding, embedding_size), "bad_embedding"),
    )
    return articles.withColumn("reject_reason", reason)


def find_new_urls(validated: DataFrame, store: DataFrame) -> DataFrame:
    """Return the ``seq`` of the first non-rejected article for each URL that is not yet in the store."""
    return first_seq_per_new_key(
        validated.filter(F.col("reject_reason").isNull()), store, "url"
    )


def with_new_ids(
    df: DataFrame, after: int, order_by: Sequence[str] = ("seq",)
) -> tuple[DataFrame, int]:
    """Assign consecutive ids from ``after + 1``, ordered by ``order_by``. Return the DataFrame and the last id."""
    return with_row_number_and_last(df, order_by, "id", start=after + 1)


def find_duplicate_url_ids(store: DataFrame) -> DataFrame:
    """Return the ``id`` of each row whose URL is also stored under a lower id, as can happen in an imported store."""
    return store.select("id").join(
        store.groupBy("url").agg(F.min("id").alias("id")), "id", "left_anti"
    )


def find_upsert_candidates(validated: DataFrame, store: DataFrame) -> DataFrame:
    """Return the latest valid, non-rejected article per URL, if it is new or its title or content has changed.

    ``id`` is the stored id, or null for a new URL. Stored text is compared by digest, so it is never shuffled.
    """
    digest = F.concat(F.sha2("title", 256), F.sha2("content", 256))
    latest = last_per_key(
        validated.filter(F.col("is_valid") & F.col("reject_reason").isNull()),
        ["url"],
        ["seq"],
    )
    stored = store.select("url", "id", digest.alias("stored_digest"))
    return (
        latest.join(stored, "url", "left")
        .filter(~digest.eqNullSafe(F.col("stored_digest")))
        .drop("stored_digest")
    )
