"""Streaming keyword reports, updated incrementally from landing records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.json_text import parse_keywords
from newsflow.functions.times import from_event_time, parse_iso_time, to_event_time
from newsflow.operators.keywords import mentions
from newsflow.operators.landing import with_day
from newsflow.operators.reports import count_keywords_by_day, top_keywords_by_day
from newsflow.plans.staging import materialize, with_column_evaluated_once
from newsflow.sources.appends import stream_appended_rows
from newsflow.sources.table import Batch, Table
from newsflow.streaming.runner import Runner

WINDOW_LENGTH, WINDOW_STEP = "6 hours", "1 hour"
LATE_ALLOWANCE = timedelta(hours=24)
EARLY_ALLOWANCE = timedelta(hours=1)
MIN_WINDOW_FILES = 2

BURST_GAP = timedelta(hours=6)
MIN_BURST_MENTIONS = 3

# Default limit on how far records may arrive out of landing-time order. ``await_all`` reports rows dropped as late.
WATERMARK_DELAY = timedelta(minutes=1)


def stream_landing_records(landing: Table) -> DataFrame:
    """Stream every record appended to a landing table exactly once, even if it has since been archived."""
    return with_day(stream_appended_rows(landing))


def update_daily_reports(
    records: DataFrame, reports: Table, runner: Runner
) -> StreamingQuery:
    """Overwrite the report partition of every day affected by a micro-batch, regardless of its age.

    Counts only increase, so a day's new top keywords are among its stored top keywords and those just updated.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        updates = materialize(batch_df)
        existing = reports.read().select(
            F.col("data_date").alias("day"), "keyword", "count"
        )
        candidates = existing.join(
            updates.select("day").distinct(), "day", "left_semi"
        ).unionByName(updates)
        counts = candidates.groupBy("day", "keyword").agg(F.max("count").alias("count"))
        reports.replace_partitions(top_keywords_by_day(counts), batch)

    return runner.each_batch(count_keywords_by_day(records), process_batch, "update")


def count_keywords_by_window(
    records: DataFrame,
    output_path: str,
    rejected_path: str,
    runner: Runner,
    disorder: timedelta = WATERMARK_DELAY,
) -> list[StreamingQuery]:
    """Count files per keyword in sliding windows of publication time, writing each window once it has closed.

    Whether a file is on time depends on its own landing time, not on its micro-batch. All other files are written to
    ``rejected_path``. The watermark delay covers both the late and early allowances, so on-time files are never dropped.
    """
    timestamped = with_column_evaluated_once(
        records, "written_at", parse_iso_time(F.col("write_date"))
    )
    in_range = F.col("written_at").between(
        F.col("landed_at") - LATE_ALLOWANCE, F.col("landed_at") + EARLY_ALLOWANCE
    )
    is_on_time = F.coalesce(in_range, F.lit(False))
    counts = (
        _extract_watermarked_mentions(
            timestamped.filter(is_on_time),
            "written_at",
            LATE_ALLOWANCE + EARLY_ALLOWANCE + disorder,
        )
        .groupBy(F.window("at", WINDOW_LENGTH, WINDOW_STEP), "keyword")
        .count()
    )
    return [
        runner.to_folder(_to_window_rows(counts), output_path),
        runner.branch("aside").to_folder(
            timestamped.filter(~is_on_time).drop("written_at"), rejected_path
        ),
    ]


def read_open_windows(spark: SparkSession, runner: Runner) -> DataFrame:
    """Read the partial counts of open windows from the ``count_keywords_by_window`` state store."""
    return _to_window_rows(runner.state(spark).select("key.*", "value.count"))


def detect_bursts(
    records: DataFrame,
    ended_path: str,
    runner: Runner,
    disorder: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Detect bursts of keyword mentions using session windows, writing each burst once its session has closed.

    Sessions are merged within each partition before the shuffle, so even a hot keyword shuffles few rows.
    """
    session_window = F.session_window("at", f"{BURST_GAP.total_seconds()} seconds")
    sessions = (
        _extract_watermarked_mentions(records, "landed_at", disorder)
        .groupBy(session_window, "keyword")
        .count()
    )
    return runner.to_folder(_to_burst_rows(sessions), ended_path)


def read_open_bursts(spark: SparkSession, runner: Runner) -> DataFrame:
    """Read the bursts that are still open from the ``detect_bursts`` state store."""
    return _to_burst_rows(runner.state(spark).select("value.*"))


def _extract_watermarked_mentions(
    records: DataFrame, time_col: str, delay: timedelta
) -> DataFrame:
    parsed = records.withColumn("keywords", parse_keywords(F.col("keywords")))
    keyword_mentions = mentions(parsed, to_event_time(F.col(time_col)).alias("at"))
    return keyword_mentions.withWatermark("at", f"{delay.total_seconds()} seconds")


def _to_window_rows(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("count") >= MIN_WINDOW_FILES).select(
        from_event_time(F.col("window.start")).alias("window_start"),
        "keyword",
        F.col("count").alias("files"),
    )


def _to_burst_rows(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("count") >= MIN_BURST_MENTIONS).select(
        "keyword",
        from_event_time(F.col("session_window.start")).alias("started_at"),
        (from_event_time(F.col("session_window.end")) - BURST_GAP).alias("ended_at"),
        F.col("count").alias("mentions"),
    )
