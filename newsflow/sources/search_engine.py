"""Search engine connectors. Each document has nine top-level fields and is keyed by the engine's ``_id``."""

import os
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.json_text import to_json_object
from newsflow.plans.staging import task_count
from newsflow.schemas import ARTICLE_FIELDS, DOCUMENT
from newsflow.sources.table import Table
from newsflow.sources.web import create_http_session

# Applies ``(action, index_id, id, doc)`` rows and raises on failure. Must be idempotent.
Engine = Callable[[DataFrame], None]


@dataclass(frozen=True)
class LoggingEngine:
    """An engine that logs actions to a table, numbered by ``delivery``, instead of sending them to a server."""

    received: Table

    def __call__(self, actions: DataFrame) -> None:
        batch = self.received.next_batch("deliveries")
        self.received.append(actions.withColumn("delivery", F.lit(batch.number)), batch)

    def deliveries(self) -> int:
        return self.received.next_batch("deliveries").number

    def documents(self) -> DataFrame:
        actions = self.received.read()
        latest = actions.groupBy("index_id").agg(F.max("delivery").alias("delivery"))
        return (
            actions.join(latest, latest.columns)
            .filter("action != 'delete'")
            .select("index_id", "id", "doc")
        )


@dataclass(frozen=True)
class BulkEngine:
    """Sends newline-delimited ``_bulk`` requests from the executors to the index at ``index_url``.

    If the environment variable ``key_variable`` is set on the executors, it is sent as the ``Authorization`` header.
    """

    index_url: str
    key_variable: str = "NEWSFLOW_ENGINE_AUTHORIZATION"
    batch_size: int = 200
    connections: int | None = None
    timeout_seconds: float = 60.0
    new_session: Callable[[], Any] = create_http_session

    def __call__(self, actions: DataFrame) -> None:
        is_delete = F.col("action") == "delete"
        op_type = F.when(is_delete, "delete").otherwise("index")
        action_line = F.to_json(
            F.create_map(op_type, F.struct(F.col("index_id").alias("_id")))
        )
        lines = F.concat_ws(
            "\n",
            action_line,
            F.when(~is_delete, to_json_object("id", *ARTICLE_FIELDS)),
            F.lit(""),
        )
        payloads = actions.select("*", "doc.*").select(lines.alias("lines"))
        num_tasks = self.connections or task_count(actions.sparkSession)
        payloads.repartition(num_tasks).mapInArrow(self._post_all, "sent bigint").agg(
            F.sum("sent")
        ).first()

    def _post_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(self.new_session()) as session:
            session.headers["Content-Type"] = "application/x-ndjson"
            if self.key_variable in os.environ:
                session.headers["Authorization"] = os.environ[self.key_variable].strip()
            for batch in batches:
                for offset in range(0, batch.num_rows, self.batch_size):
                    self._post(
                        session,
                        batch["lines"].slice(offset, self.batch_size).to_pylist(),
                    )
                yield pa.record_batch({"sent": [batch.num_rows]})

    def _post(self, session: Any, lines: list[str]) -> None:
        url = f"{self.index_url.rstrip('/')}/_bulk"
        response = session.post(
            url, data="".join(lines).encode(), timeout=self.timeout_seconds
        )
        response.raise_for_status()
        failures = [
            result
            for item in response.json()["items"]
            for result in item.values()
            if "error" in result
        ]
        if failures:
            raise RuntimeError(
                f"The search engine refused {len(failures)} actions, first: {failures[0]}"
            )


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read index rows from a dump with one ``{"_id": ..., "_source": {...}}`` per line."""
    hits = spark.read.schema(f"_id string, _source struct<id bigint, {DOCUMENT}>").json(
        path, mode="FAILFAST"
    )
    return hits.select(
        F.col("_id").alias("index_id"),
        "_source.id",
        F.col("_source").dropFields("id").alias("doc"),
    )


def to_flat_documents(index_df: DataFrame) -> DataFrame:
    """Flatten index rows for a search engine connector, which should use ``index_id`` as the document key."""
    return index_df.select("index_id", "id", "doc.*")
