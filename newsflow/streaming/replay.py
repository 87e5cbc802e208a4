"""Replay recorded tables through a streaming job, for backfills and restart testing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.plans.staging import scratch_folder
from newsflow.streaming.runner import await_all

DEFAULT_NUM_BATCHES = 3


class Replay:
    """Replays a table's rows, unchanged, as a file stream in batches of roughly equal size, ordered by ``order``.

    ``order`` is an integer expression. Rows with the same value arrive in the same batch. Each batch is selected with
    a range filter, so no sort is needed and it is written and read with full parallelism.
    """

    def __init__(
        self, df: DataFrame, order: Column, num_batches: int = DEFAULT_NUM_BATCHES
    ):
        quantiles = [
            batch_number / num_batches for batch_number in range(1, num_batches + 1)
        ]
        self._ends = (
            df.agg(F.percentile_approx(order, quantiles)).first()[0]
            or [0] * num_batches
        )
        self._rows, self._order = df, order
        self._inbox = scratch_folder(df.sparkSession, "inbox")
        self.deliveries = num_batches

    def deliver(self, batch_index: int) -> None:
        batch_df = self._rows
        if batch_index > 0:
            batch_df = batch_df.filter(self._order > self._ends[batch_index - 1])
        if batch_index < self.deliveries - 1:
            batch_df = batch_df.filter(self._order <= self._ends[batch_index])
        batch_df.write.mode("append").parquet(self._inbox)

    def stream(self) -> DataFrame:
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self._inbox
        )


def run_with_restarts(
    start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]],
    *replays: Replay
) -> int:
    """Restart the job on the replay streams after each batch is delivered, and wait for it to process all input.

    Returns the number of rows dropped as late.
    """
    num_late_rows = 0
    for batch_index in range(replays[0].deliveries):
        for replay in replays:
            replay.deliver(batch_index)
        queries = start_job(*(replay.stream() for replay in replays))
        num_late_rows += await_all(
            [queries] if isinstance(queries, StreamingQuery) else queries
        )
    return num_late_rows
