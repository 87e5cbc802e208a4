"""Commands that run the monitoring streams. Each stores its checkpoints and tables under one output folder."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from newsflow.cli.collect import SOURCE_OPTION
from newsflow.cli.options import (
    LANDING_OPTION,
    TRIGGER_OPTIONS,
    Option,
    command,
    option,
    required_option,
)
from newsflow.schemas import FEED_POLLS, MODEL_REPLIES
from newsflow.sources import layouts
from newsflow.sources.dataset import stream_rows
from newsflow.sources.table import Table
from newsflow.sources.topic import open_topic
from newsflow.streaming import feeds, keywords, messages
from newsflow.streaming.runner import Runner, await_all

POLLS_OPTION = required_option("--polls", "a folder that receives feed polls")
OUTPUT_OPTIONS = (
    required_option("--output", "the folder for this stream's results and progress"),
    *TRIGGER_OPTIONS,
)


def _watermark_delay_option(default: timedelta) -> Option:
    description = "seconds by which rows may be out of order; later ones are dropped and logged (default: %(default)s)"
    return option(
        "--disorder",
        description,
        type=lambda text: timedelta(seconds=float(text)),
        default=default,
    )


@command("watch-links", POLLS_OPTION, *OUTPUT_OPTIONS)
def watch_links(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate feed links, emitting only those not seen in the last five minutes."""
    state = _table(spark, args, layouts.LINK_DEDUP_STATE)
    output_table = _table(spark, args, layouts.DEDUPLICATED_FEED_ITEMS)
    polls = stream_rows(spark, args.polls, FEED_POLLS)
    feeds.deduplicate_links(
        polls, state, output_table, _build_runner(args)
    ).awaitTermination()


@command("watch-outages", POLLS_OPTION, *OUTPUT_OPTIONS)
def watch_outages(spark: SparkSession, args: Namespace) -> None:
    """Record an outage whenever a feed delivers no data for more than three minutes."""
    state = _table(spark, args, layouts.FEED_STATE)
    alerts = _table(spark, args, layouts.OUTAGES)
    feeds.watch_outages(
        stream_rows(spark, args.polls, FEED_POLLS), state, alerts, _build_runner(args)
    ).awaitTermination()


@command("watch-messages", SOURCE_OPTION, *OUTPUT_OPTIONS)
def watch_messages(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of redelivered, invalid and incomplete messages."""
    counts = _table(spark, args, layouts.HOURLY_COUNTS)
    messages.monitor_messages(
        open_topic(args.source).stream(spark), counts, _build_runner(args)
    ).awaitTermination()


@command(
    "watch-replies",
    SOURCE_OPTION,
    required_option("--replies", "a folder that receives model replies"),
    _watermark_delay_option(messages.DISORDER),
    *OUTPUT_OPTIONS,
)
def watch_replies(spark: SparkSession, args: Namespace) -> None:
    """Join each message with its model reply if the reply arrives within five minutes."""
    replies = stream_rows(spark, args.replies, MODEL_REPLIES)
    joined = messages.join_with_replies(
        open_topic(args.source).stream(spark), replies, lateness=args.disorder
    )
    await_all([_build_runner(args).to_folder(joined, f"{args.output}/pairs")])


@command(
    "watch-categories",
    SOURCE_OPTION,
    required_option("--models", "the folder that 'train' wrote"),
    *OUTPUT_OPTIONS,
)
def watch_categories(spark: SparkSession, args: Namespace) -> None:
    """Classify each message with the classifier saved by 'train'."""
    message_stream = open_topic(args.source).stream(spark)
    predictions = _table(spark, args, layouts.PREDICTIONS)
    messages.score_categories(
        message_stream, f"{args.models}/classifier", predictions, _build_runner(args)
    ).awaitTermination()


@command("watch-reports", LANDING_OPTION, *OUTPUT_OPTIONS)
def watch_reports(spark: SparkSession, args: Namespace) -> None:
    """Continuously update the top ten keywords for each day."""
    reports = _table(spark, args, layouts.REPORTS)
    keywords.update_daily_reports(
        _read_landing_stream(spark, args), reports, _build_runner(args)
    ).awaitTermination()


@command(
    "watch-windows",
    LANDING_OPTION,
    _watermark_delay_option(keywords.WATERMARK_DELAY),
    *OUTPUT_OPTIONS,
)
def watch_windows(spark: SparkSession, args: Namespace) -> None:
    """Count keywords over sliding six-hour windows of publication time."""
    windows_path = f"{args.output}/windows"
    side_output_path = f"{args.output}/aside"
    await_all(
        keywords.count_keywords_by_window(
            _read_landing_stream(spark, args),
            windows_path,
            side_output_path,
            _build_runner(args),
            args.disorder,
        )
    )


@command(
    "watch-bursts",
    LANDING_OPTION,
    _watermark_delay_option(keywords.WATERMARK_DELAY),
    *OUTPUT_OPTIONS,
)
def watch_bursts(spark: SparkSession, args: Namespace) -> None:
    """Detect and record keyword bursts (periods of continuous coverage)."""
    await_all(
        [
            keywords.detect_bursts(
                _read_landing_stream(spark, args),
                f"{args.output}/bursts",
                _build_runner(args),
                args.disorder,
            )
        ]
    )


COMMANDS = (
    watch_links,
    watch_outages,
    watch_messages,
    watch_replies,
    watch_categories,
    watch_reports,
    watch_windows,
    watch_bursts,
)


def _build_runner(args: Namespace) -> Runner:
    return Runner(
        f"{args.output}/progress", args.drain, timedelta(seconds=args.interval)
    )


def _table(spark: SparkSession, args: Namespace, layout: layouts.TableLayout) -> Table:
    return layout.at(spark, f"{args.output}/{layout.name}")


def _read_landing_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return keywords.stream_landing_records(layouts.LANDING.at(spark, args.landing))
