"""Streaming jobs that consume the message topic."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.json_text import to_json_object
from newsflow.functions.text import is_non_empty
from newsflow.functions.times import hour_start, parse_iso_time, to_event_time
from newsflow.jobs.ingest import Sinks, replay_last_batch, ingest
from newsflow.models.text_classifier import TextClassifier
from newsflow.operators.enrichment import Enricher
from newsflow.operators.messages import decode, to_articles, deduplicate_messages
from newsflow.plans.joins import anti_join_batch
from newsflow.plans.staging import materialize
from newsflow.schemas import MESSAGE_FIELDS
from newsflow.sources.keys import KeyIndex
from newsflow.sources.table import Batch, Table
from newsflow.streaming.runner import Runner

# Default limit on how far a sender's clock may lag.
DISORDER = timedelta(days=2)


def ingest_continuously(
    messages: DataFrame,
    enrich: Enricher,
    sinks: Sinks,
    runner: Runner,
    print_articles: bool = False,
) -> StreamingQuery:
    """Run batch ingestion on every micro-batch. A retried batch is replayed from the journal without calling the model.

    ``print_articles`` prints each decoded article in full as a JSON line, collecting one partition at a time.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if sinks.journal.has(batch):
            replay_last_batch(sinks)
        else:
            ingest(batch_df, enrich, sinks, batch)
        if print_articles:
            for (line,) in (
                decode(batch_df)
                .select(to_json_object("seq", *MESSAGE_FIELDS))
                .toLocalIterator()
            ):
                print(line)

    return runner.each_batch(messages, process_batch)


def monitor_messages(
    messages: DataFrame, counts: Table, runner: Runner
) -> StreamingQuery:
    """Upsert hourly counts of deliveries and of distinct, invalid and incomplete messages into ``counts``.

    There is no watermark, so late rows are never dropped, but every ``seq`` stays in the state store indefinitely.
    """
    is_valid = F.col("is_valid")
    flags = {
        "messages": F.lit(True),
        "invalid": ~is_valid,
        "no_author": is_valid & ~is_non_empty(F.col("author")),
        "no_content": is_valid & ~is_non_empty(F.col("content")),
        "bad_date": is_valid & parse_iso_time(F.col("published")).isNull(),
    }
    deduplicated = deduplicate_messages(
        _deduplicate_within_partitions(
            decode(messages).withColumns(flags).select("seq", "sent_at", *flags)
        )
    )
    events = deduplicated.unionByName(
        messages.select("sent_at", F.lit(True).alias("deliveries")),
        allowMissingColumns=True,
    )
    hourly_counts = events.groupBy(
        hour_start(F.col("sent_at")).alias("hour_start")
    ).agg(*(F.count_if(name).alias(name) for name in ("deliveries", *flags)))

    def upsert_counts(batch_df: DataFrame, batch: Batch) -> None:
        updates = materialize(batch_df)
        counts.exchange(updates.select("hour_start"), updates, batch)

    return runner.each_batch(hourly_counts, upsert_counts, "update")


def join_with_replies(
    messages: DataFrame,
    replies: DataFrame,
    early: timedelta = timedelta(minutes=1),
    patience: timedelta = timedelta(minutes=5),
    lateness: timedelta = DISORDER,
) -> DataFrame:
    """Left join each distinct message to its reply, if timestamped between ``early`` before and ``patience`` after it.

    An unmatched message is emitted as unanswered once both watermarks pass its reply deadline. ``lateness`` is the
    watermark delay for both streams. Rows that arrive later are dropped and reported by ``await_all``.
    """
    delay = f"{lateness.total_seconds()} seconds"
    watermarked_messages = (
        _deduplicate_within_partitions(messages.select("seq", "sent_at"))
        .withColumn("sent", to_event_time(F.col("sent_at")))
        .withWatermark("sent", delay)
        .dropDuplicates(["seq", "sent"])
    )
    watermarked_replies = replies.select(
        F.col("seq").alias("reply_to"),
        "replied_at",
        "category_reply",
        "keyword_reply",
        to_event_time(F.col("replied_at")).alias("replied"),
    ).withWatermark("replied", delay)
    in_time_range = F.col("replied").between(
        F.col("sent") - early, F.col("sent") + patience
    )
    is_answered = F.col("reply_to").isNotNull().alias("answered")
    return watermarked_messages.join(
        watermarked_replies, (F.col("seq") == F.col("reply_to")) & in_time_range, "left"
    ).select(
        "seq", "sent_at", is_answered, "replied_at", "category_reply", "keyword_reply"
    )


def union_pending_messages(emitted: DataFrame, runner: Runner) -> DataFrame:
    """Union the output of a stopped ``join_with_replies`` stream with its pending messages, marked as unanswered."""
    buffered = runner.state(emitted.sparkSession, joinSide="left").select(
        "value.seq", "value.sent_at"
    )
    pending = buffered.join(emitted, "seq", "left_anti").withColumn(
        "answered", F.lit(False)
    )
    return emitted.unionByName(pending, allowMissingColumns=True)


def score_categories(
    messages: DataFrame, model_path: str, predictions: Table, runner: Runner
) -> StreamingQuery:
    """Append a saved classifier's predicted category for each valid message that has not been scored yet."""
    classifier = TextClassifier.load(messages.sparkSession, model_path)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        texts = materialize(
            to_articles(batch_df).filter("is_valid").select("seq", "content")
        )
        unscored = anti_join_batch(
            texts, KeyIndex(predictions, "seq").near(texts), "seq"
        )
        predictions.append(classifier.predict(unscored, "seq"), batch)

    return runner.each_batch(messages, process_batch)


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Deduplicate locally to reduce skew. Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
