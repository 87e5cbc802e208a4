"""Shared helpers for corpus operators: input tables, deduplication by id, staging and batched text processing."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.plans.joins import broadcast_if_small
from newsflow.plans.staging import staged, with_settings, materialize_as_parquet
from newsflow.sources.dataset import read_parquet, table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SLICE_BYTES = 2**20
_LOW_FOOTPRINT_CONF = {
    # Delete shuffle files after each step, so they do not build up on local disks until a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of ``CORPUS_TABLES`` from a dataset directory."""
    return read_parquet(
        spark,
        table_path(data_dir, table_name),
        CORPUS_TABLES[table_name],
        spread=table_name == "documents",
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)`` to avoid name collisions with intermediate columns. Null text becomes empty."""
    return documents.select(F.col("doc_id").cast("bigint"), text_or_empty())


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, dropping null ids and keeping the row whose text sorts first.

    The ids are checked for duplicates first, to avoid shuffling the text when they are already unique.
    """
    valid_docs = documents.filter(F.isnotnull("doc_id"))
    if (
        valid_docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return valid_docs
    row_structs = valid_docs.select(F.struct("*").alias("row"))
    sort_key = F.struct("row.text", F.col("row").cast("string"))
    return (
        row_structs.groupBy("row.doc_id")
        .agg(F.min_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against the single-column DataFrame ``ids``, preserving the schema."""
    excluded = broadcast_if_small(stage(ids.toDF("doc_id")))
    return documents.join(
        excluded, documents["doc_id"] == excluded["doc_id"], "left_anti"
    )


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back, so the result survives executor loss."""
    with with_settings(rows.sparkSession, _LOW_FOOTPRINT_CONF):
        return materialize_as_parquet(rows)


@contextmanager
def stage_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but for large intermediate results that are only needed inside a ``with`` block."""
    with with_settings(rows.sparkSession, _LOW_FOOTPRINT_CONF), staged(
        rows
    ) as staged_rows:
        yield staged_rows


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    def __reduce__(self):
        return pickle.loads, (bytes(self),)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``text``. A single text is never split."""
    for batch in batches:
        if batch.num_rows:
            slice_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // size
            )
            offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(offsets, offsets[1:])
            )


def map_text_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict],
    schema: str,
    size: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to ``rows`` in slices from ``slice_text_batches``, to limit memory use per task."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(batch_fn(batch))
            for batch in slice_text_batches(batches, size)
        )

    return rows.mapInArrow(map_partition, schema)


def build_sparse_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a batch from the given columns and fill the rest with nulls, for tasks that emit two kinds of rows."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )
