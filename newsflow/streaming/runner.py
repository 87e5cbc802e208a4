"""Helpers for starting streaming queries and inspecting the state store of a stopped query."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newsflow.plans.staging import task_count, with_settings
from newsflow.sources.folder import Folder
from newsflow.sources.table import Batch

log = logging.getLogger(__name__)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
# Applied unless the caller configured a provider. Some queries keep state indefinitely, so it may outgrow the heap.
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Joins open one state store per partition instead of four. Existing checkpoints keep their original format.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Tracking the state row count for progress metrics requires a lookup before every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store preallocates megabytes of disk space, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Runner:
    """Starts a streaming query with a checkpoint location and trigger.

    The query triggers every ``interval`` or, if ``drain`` is set, processes all available input and stops.
    """

    checkpoint: str
    drain: bool = False
    interval: timedelta = timedelta(seconds=60)

    def branch(self, name: str) -> "Runner":
        """Return a runner with a nested checkpoint location, for another query in the same job."""
        return Runner(f"{self.checkpoint}/{name}", self.drain, self.interval)

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, Batch], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a batch identifier that is stable across retries.

        The identifier includes the query ID, so a query restarted with a new checkpoint is not mistaken for a retry.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                Folder(batch_df.sparkSession, self.checkpoint).read_text("metadata")
            )["id"]
            handler(batch_df, Batch(f"stream {query_id}", batch_id))

        return self._start(
            stream.sparkSession,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def to_folder(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet directory with exactly-once semantics."""
        return self._start(
            stream.sparkSession,
            stream.writeStream.format("parquet").option("path", path),
        )

    def state(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read the ``key`` and ``value`` rows of the query's last stateful operator, as of the latest batch."""
        return spark.read.format("statestore").options(**options).load(self.checkpoint)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger_interval = f"{self.interval // timedelta(milliseconds=1)} milliseconds"
        trigger = (
            {"availableNow": True}
            if self.drain
            else {"processingTime": trigger_interval}
        )
        # A query copies the session's settings when it starts, so they can be restored immediately afterwards.
        settings = {
            "spark.sql.shuffle.partitions": str(task_count(spark)),
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }
        if spark.conf.get(_STATE_STORE_SETTING, None) is None:
            # An availableNow run may end before Spark's periodic snapshot, forcing the next run to replay the changelog.
            defaults = _ROCKSDB_STATE_CONFIG | {
                _CHANGELOG_SETTING: "false" if self.drain else "true"
            }
            settings |= {
                key: spark.conf.get(key, value) for key, value in defaults.items()
            }
        with with_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def await_all(queries: Sequence[StreamingQuery]) -> int:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error.

    Logs a warning for each batch that drops rows behind the watermark. Returns the total number of dropped rows.
    """
    active, last_logged_batch, num_late_rows = (
        list(queries),
        dict.fromkeys(queries, -1),
        0,
    )
    try:
        while active:
            active = [query for query in active if not query.awaitTermination(1)]
            for query in queries:
                for progress in query.recentProgress:
                    num_dropped = sum(
                        operator.numRowsDroppedByWatermark
                        for operator in progress.stateOperators
                    )
                    if num_dropped and progress.batchId > last_logged_batch[query]:
                        log.warning(
                            "Batch %d dropped %d rows that came too far out of order.",
                            progress.batchId,
                            num_dropped,
                        )
                        last_logged_batch[query], num_late_rows = (
                            progress.batchId,
                            num_late_rows + num_dropped,
                        )
    finally:
        for query in queries:
            query.stop()
    return num_late_rows
