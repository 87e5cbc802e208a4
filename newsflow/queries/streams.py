"""Streaming jobs that replay recorded tables in several chunks, stopping and restarting after each chunk."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.replies import validate_label
from newsflow.functions.times import to_micros
from newsflow.jobs.extract import publish_new_articles
from newsflow.jobs.ingest import get_max_assigned_id
from newsflow.models.text_classifier import TextClassifier
from newsflow.operators.enrichment import RecordedReplies
from newsflow.operators.landing import parse_landing_files
from newsflow.operators.messages import deserialize_messages
from newsflow.queries.enrichment import read_texts
from newsflow.queries.extract import make_recorded_fetcher
from newsflow.queries.ingest import read_loaded_articles
from newsflow.queries.workspace import STORED_EMBEDDING_SIZE, Workspace
from newsflow.sources import layouts
from newsflow.sources.dataset import read_table
from newsflow.streaming import feeds, keywords, messages
from newsflow.streaming.replay import Replay, run_with_restarts


def extract_feed_articles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed polls and publish each link once."""
    workspace = Workspace(spark, data_dir)
    fetcher = make_recorded_fetcher(spark, data_dir)
    outbox = workspace.table(layouts.OUTBOX)
    run_with_restarts(
        lambda polls: feeds.publish_poll_stream(
            polls,
            lambda df: publish_new_articles(df, fetcher, outbox),
            workspace.runner(),
        ),
        _replay_by_timestamp(spark, data_dir, "feed_polls", "polled_at"),
    )
    return deserialize_messages(outbox.read().select("poll_id", "payload")).select(
        "link", "poll_id", "title", "published", "content"
    )


def ingest_messages_stream(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Ingest the topic into the three sinks and return the new store rows with their search document counts."""
    workspace = Workspace(spark, data_dir)
    enrich = RecordedReplies(
        read_table(spark, data_dir, "model_replies"), small_batches=True
    )
    sinks = workspace.copy_sinks(embedding_size)
    # New rows get IDs above the current maximum, so this filter lets reads skip the sinks' pre-existing files.
    is_new = F.col("id") > get_max_assigned_id(sinks.store, sinks.index)
    run_with_restarts(
        lambda topic: messages.ingest_continuously(
            topic, enrich, sinks, workspace.runner()
        ),
        _replay_topic(spark, data_dir),
    )
    doc_counts = (
        sinks.index.read()
        .filter(is_new)
        .groupBy("id")
        .agg(F.count("*").alias("index_docs"))
    )
    articles = (
        read_loaded_articles(sinks)
        .filter(is_new)
        .join(doc_counts, "id", "left")
        .fillna(0, ["index_docs"])
    )
    return articles.select(
        "url", "seq", "id", "title", "writer", "write_date", "index_docs"
    )


def stream_link_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed links, expiring each link's state five minutes after it was last seen."""
    workspace = Workspace(spark, data_dir)
    deduplicated = workspace.table(layouts.DEDUPLICATED_FEED_ITEMS)
    run_with_restarts(
        lambda polls: feeds.deduplicate_links(
            polls,
            workspace.table(layouts.LINK_DEDUP_STATE),
            deduplicated,
            workspace.runner(),
        ),
        _replay_by_timestamp(spark, data_dir, "feed_polls", "polled_at"),
    )
    return deduplicated.read()


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages: periods longer than three minutes in which a feed delivered nothing."""
    workspace = Workspace(spark, data_dir)
    alerts = workspace.table(layouts.OUTAGES)
    run_with_restarts(
        lambda polls: feeds.watch_outages(
            polls, workspace.table(layouts.FEED_STATE), alerts, workspace.runner()
        ),
        _replay_by_timestamp(spark, data_dir, "feed_polls", "polled_at"),
    )
    return alerts.read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of redelivered, invalid and incomplete messages."""
    workspace = Workspace(spark, data_dir)
    counts = workspace.table(layouts.HOURLY_COUNTS)
    run_with_restarts(
        lambda topic: messages.monitor_messages(topic, counts, workspace.runner()),
        _replay_topic(spark, data_dir),
    )
    return counts.read()


def stream_reply_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the message stream with the model reply stream, waiting up to five minutes for each reply."""
    workspace = Workspace(spark, data_dir)
    join_replies = partial(messages.join_with_replies, lateness=timedelta(minutes=1))
    run_with_restarts(
        lambda topic, replies: workspace.runner().to_folder(
            join_replies(topic, replies), workspace.path("pairs")
        ),
        _replay_by_timestamp(
            spark, data_dir, "topic_messages", "sent_at", unused=("payload",)
        ),
        _replay_by_timestamp(
            spark, data_dir, "model_replies", "replied_at", unused=("embedding",)
        ),
    )
    return messages.union_pending_messages(
        spark.read.parquet(workspace.path("pairs")), workspace.runner()
    )


def stream_daily_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each day's top ten keywords as files arrive, instead of waiting for the nightly report."""
    workspace = Workspace(spark, data_dir)
    reports = workspace.table(layouts.REPORTS)
    run_with_restarts(
        lambda files: keywords.update_daily_reports(
            parse_landing_files(files), reports, workspace.runner()
        ),
        _replay_by_timestamp(spark, data_dir, "landing_files", "landed_at"),
    )
    return reports.read().drop("report_date")


def stream_keyword_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords over sliding six-hour windows of publication time. Windows that are still open are included."""
    workspace = Workspace(spark, data_dir)
    output_path = workspace.path("windows")
    run_with_restarts(
        lambda files: keywords.count_keywords_by_window(
            parse_landing_files(files),
            output_path,
            workspace.path("aside"),
            workspace.runner(),
        ),
        _replay_by_timestamp(spark, data_dir, "landing_files", "landed_at"),
    )
    return spark.read.parquet(output_path).unionByName(
        keywords.read_open_windows(spark, workspace.runner())
    )


def stream_keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of continuous coverage of a keyword. Bursts that are still open are included."""
    workspace = Workspace(spark, data_dir)
    run_with_restarts(
        lambda records: keywords.detect_bursts(
            records, workspace.path("bursts"), workspace.runner()
        ),
        _replay_by_timestamp(
            spark,
            data_dir,
            "archive_records",
            "landed_at",
            unused=("content", "embedding"),
        ),
    )
    return spark.read.parquet(workspace.path("bursts")).unionByName(
        keywords.read_open_bursts(spark, workspace.runner())
    )


def stream_category_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify streamed messages with a saved self-trained model, and join the hosted model's labels for comparison."""
    workspace = Workspace(spark, data_dir)
    predictions = workspace.table(layouts.PREDICTIONS)
    TextClassifier.fit(read_texts(spark, data_dir)).save(workspace.path("model"))
    run_with_restarts(
        lambda topic: messages.score_categories(
            topic, workspace.path("model"), predictions, workspace.runner()
        ),
        _replay_topic(spark, data_dir),
    )
    replies = read_table(spark, data_dir, "model_replies")
    hosted_labels = replies.select(
        "seq", validate_label(F.col("category_reply")).alias("hosted")
    )
    return predictions.read().join(hosted_labels, "seq", "left")


def _replay_by_timestamp(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    timestamp_col: str,
    unused: tuple[str, ...] = (),
) -> Replay:
    return Replay(
        read_table(spark, data_dir, table_name).drop(*unused),
        to_micros(F.col(timestamp_col)),
    )


def _replay_topic(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(read_table(spark, data_dir, "topic_messages"), F.col("seq"))
