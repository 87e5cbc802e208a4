"""Tests for streaming state retention and eviction, and for consistent results across failures and batch boundaries."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newsflow.functions.times import to_micros
from newsflow.operators.landing import parse_landing_files
from newsflow.plans.staging import with_settings
from newsflow.queries import streams, streams_sql
from newsflow.queries.workspace import Workspace
from newsflow.sources.dataset import read_table
from newsflow.sources.folder import Folder
from newsflow.streaming import feeds, keywords, messages
from newsflow.streaming.replay import Replay, run_with_restarts
from newsflow.streaming.runner import Runner
from tests.support.builders import (
    NOON,
    article,
    document,
    landing_file,
    payload,
    record,
    write_dataset,
)
from tests.support.compare import assert_matches_sql, assert_same_rows


def make_replay(
    workspace: Workspace, table_name: str, time_col: str, num_batches: int
) -> Replay:
    return Replay(
        read_table(workspace.spark, workspace.data_dir, table_name),
        to_micros(F.col(time_col)),
        num_batches,
    )


def test_streaming_ingest_result_excludes_existing_rows_via_filter_pushdown(
    spark, tmp_path, capsys
):
    message = (1, NOON, payload(link="https://a.example/new"))
    data_dir = write_dataset(
        tmp_path,
        topic_messages=[message, message, (2, NOON, None)],
        model_replies=[(seq, NOON, None, None, [1.0] * 64) for seq in (1, 2)],
        article_store=[article(1), article(1)],
        search_index=[
            document("orphan", article(40)),
            document("unnumbered", article(None)),
        ],
    )
    ingested_df = streams.ingest_messages_stream(spark, data_dir)
    ingested_df.explain("formatted")
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert len(pushed_filters) == 3 and all(
        "GreaterThan(id,40)" in filters for filters in pushed_filters
    )
    expected = [("https://a.example/new", 1, 41, 1), ("", 2, 42, 1)]
    assert_same_rows(ingested_df.select("url", "seq", "id", "index_docs"), expected)


@pytest.mark.parametrize(
    "moment", [datetime(1970, 1, 1), datetime(1500, 1, 1), datetime(9999, 1, 1)]
)
def test_extreme_event_times_do_not_drop_rows(spark, tmp_path, moment):
    data_dir = write_dataset(
        tmp_path,
        topic_messages=[(1, moment, ""), (2, NOON, "")],
        model_replies=[(1, moment, "경제", None, None)],
        landing_files=[
            landing_file(name, moment, write_date=moment.isoformat()) for name in "ab"
        ],
        archive_records=[
            record(file_name=name, landed_at=moment, archived_at=NOON) for name in "abc"
        ],
    )
    assert_matches_sql(
        streams.stream_reply_join(spark, data_dir),
        data_dir,
        streams_sql.MESSAGES_WITH_REPLIES,
    )
    assert_matches_sql(
        streams.stream_keyword_windows(spark, data_dir),
        data_dir,
        streams_sql.SLIDING_KEYWORD_COUNTS,
    )
    assert_matches_sql(
        streams.stream_keyword_bursts(spark, data_dir),
        data_dir,
        streams_sql.KEYWORD_BURSTS,
    )


def test_emits_closed_windows_and_routes_late_files_to_side_output(spark, tmp_path):
    later = NOON + timedelta(days=3)
    files = [landing_file("a"), landing_file("b"), landing_file("late", later)]
    files += [landing_file(name, later, write_date=later.isoformat()) for name in "cd"]
    workspace = Workspace(spark, write_dataset(tmp_path, landing_files=files))
    run_with_restarts(
        lambda df: keywords.count_keywords_by_window(
            parse_landing_files(df),
            workspace.path("closed"),
            workspace.path("aside"),
            workspace.runner(),
        ),
        make_replay(workspace, "landing_files", "landed_at", 3),
    )
    expected_windows = [
        (NOON - timedelta(hours=offset), "news", 2) for offset in range(6)
    ]
    assert_same_rows(spark.read.parquet(workspace.path("closed")), expected_windows)
    assert keywords.read_open_windows(spark, workspace.runner()).count() == 6
    assert_same_rows(
        spark.read.parquet(workspace.path("aside")).select("file_name"), [("late",)]
    )


def test_emits_burst_only_after_it_ends(spark, tmp_path):
    hours = [0, 6, 12, 19, 20, 21]
    records = [
        record(
            file_name=str(hour),
            landed_at=NOON + timedelta(hours=hour),
            archived_at=NOON,
        )
        for hour in hours
    ]
    workspace = Workspace(spark, write_dataset(tmp_path, archive_records=records))
    run_with_restarts(
        lambda df: keywords.detect_bursts(
            df, workspace.path("ended"), workspace.runner()
        ),
        make_replay(workspace, "archive_records", "landed_at", 3),
    )
    assert_same_rows(
        spark.read.parquet(workspace.path("ended")),
        [("news", NOON, NOON + timedelta(hours=12), 3)],
    )
    assert_same_rows(
        keywords.read_open_bursts(spark, workspace.runner()).select("started_at"),
        [(NOON + timedelta(hours=19),)],
    )


@pytest.mark.parametrize(
    ("disorder", "dropped"), [(timedelta(minutes=1), 1), (timedelta(days=9), 0)]
)
def test_counts_late_records_dropped_by_watermark(
    spark, tmp_path, caplog, disorder, dropped
):
    day_offsets = {"1": 5, "2": 6, "3": 0}
    records = [
        record(file_name=name, landed_at=NOON + timedelta(days), archived_at=NOON)
        for name, days in day_offsets.items()
    ]
    workspace = Workspace(spark, write_dataset(tmp_path, archive_records=records))
    start_query = partial(
        keywords.detect_bursts,
        ended_path=workspace.path("ended"),
        runner=workspace.runner(),
        disorder=disorder,
    )
    replay = Replay(
        read_table(spark, workspace.data_dir, "archive_records"),
        F.col("file_name").cast("int"),
    )
    assert (
        run_with_restarts(start_query, replay)
        == caplog.text.count("dropped 1 rows")
        == dropped
    )
    assert "RocksDB" in Folder(spark, workspace.runner().checkpoint).read_text(
        "offsets/0"
    )


def test_reply_join_emits_unmatched_message_after_watermark_passes(spark, tmp_path):
    message_rows = [(seq, NOON + timedelta(hours=seq), "") for seq in range(3)]
    reply_rows = [(1, message_rows[1][1], "경제", None, None)]
    workspace = Workspace(
        spark,
        write_dataset(tmp_path, topic_messages=message_rows, model_replies=reply_rows),
    )
    join_replies = partial(messages.join_with_replies, lateness=timedelta(minutes=1))
    run_with_restarts(
        lambda topic_df, replies_df: workspace.runner().to_folder(
            join_replies(topic_df, replies_df), workspace.path("pairs")
        ),
        make_replay(workspace, "topic_messages", "sent_at", 2),
        make_replay(workspace, "model_replies", "replied_at", 2),
    )
    emitted_df = spark.read.parquet(workspace.path("pairs"))
    assert_same_rows(emitted_df.select("seq", "answered"), [(0, False), (1, True)])
    assert messages.union_pending_messages(emitted_df, workspace.runner()).count() == 3


def assert_reply_join_handles_edge_cases(
    spark, data_dir: Path, runner: Runner, first_run_settings: dict[str, str]
) -> None:
    later = NOON + timedelta(minutes=2)
    message_rows = [
        (1, NOON, ""),
        (1, NOON, ""),
        (2, NOON, None),
        (3, later, ""),
        (None, later, ""),
    ]
    reply_rows = [
        (1, NOON, None, None, None),
        (2, later, "경제", "", None),
        (None, later, "경제", None, None),
    ]
    workspace = Workspace(
        spark,
        write_dataset(data_dir, topic_messages=message_rows, model_replies=reply_rows),
    )
    settings_per_run = iter([first_run_settings, {}])

    def start_query(topic_df, replies_df):
        with with_settings(spark, next(settings_per_run)):
            return runner.to_folder(
                messages.join_with_replies(topic_df, replies_df),
                workspace.path("pairs"),
            )

    run_with_restarts(
        start_query,
        make_replay(workspace, "topic_messages", "sent_at", 2),
        make_replay(workspace, "model_replies", "replied_at", 2),
    )
    result_df = messages.union_pending_messages(
        spark.read.parquet(workspace.path("pairs")), runner
    )
    assert_matches_sql(result_df, workspace.data_dir, streams_sql.MESSAGES_WITH_REPLIES)


def test_drained_join_leaves_one_state_store_per_partition_and_no_changelogs(
    spark, tmp_path
):
    assert_reply_join_handles_edge_cases(
        spark, tmp_path, Runner(str(tmp_path / "progress"), drain=True), {}
    )
    state_dir = tmp_path / "progress" / "state"
    assert not list(state_dir.rglob("*.changelog"))
    assert {snapshot.parent for snapshot in state_dir.glob("0/0/**/*.zip")} == {
        state_dir / "0" / "0"
    }


def test_join_resumes_from_changelogs_in_separate_state_stores(spark, tmp_path):
    first_run_settings = {
        "spark.sql.streaming.join.stateFormatVersion": "2",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    assert_reply_join_handles_edge_cases(
        spark,
        tmp_path,
        Runner(str(tmp_path / "progress"), drain=True),
        first_run_settings,
    )
    assert list(tmp_path.glob("progress/state/0/0/left-*/*.changelog"))
