"""Tests for reading an on-disk landing folder and for the Kafka and database connector row formats."""

from datetime import UTC, datetime

import pytest

from newsflow.operators.landing import parse_landing_files
from newsflow.plans.staging import task_count
from newsflow.queries.reports import landing_scan
from newsflow.sources.database import from_database_rows, to_database_rows
from newsflow.sources.dataset import read_table
from newsflow.sources.landing_folder import read_landing_folder
from newsflow.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.support.builders import landing_file
from tests.support.compare import assert_same_rows


def test_read_landing_folder_preserves_file_names_and_malformed_files(spark, tmp_path):
    (tmp_path / "20240102_속보 a+b%.json").write_text(landing_file("unused")[2])
    # Deliberately truncated JSON.
    (tmp_path / "cut.json").write_text('{"title": "a",')
    (tmp_path / "empty.json").write_text("")
    (tmp_path / "notes.txt").write_text("not an article")
    records_df = parse_landing_files(read_landing_folder(spark, str(tmp_path))).select(
        "file_name", "title", "unreadable_text"
    )
    expected = [
        ("20240102_속보 a+b%.json", "제목", None),
        ("cut.json", None, '{"title": "a",'),
        ("empty.json", None, ""),
    ]
    assert_same_rows(records_df, expected)
    assert (
        landing_scan(spark, "unused", folder=str(tmp_path))
        .filter("NOT readable")
        .count()
        == 2
    )


def test_open_topic_parses_and_validates_uris():
    assert open_topic("kafka://a:9092,b:9092/news") == KafkaTopic(
        "a:9092,b:9092", "news"
    )
    assert open_topic("hdfs:///news/topic") == FolderTopic("hdfs:///news/topic")
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_converts_kafka_records_to_messages(spark):
    sent_at = datetime(2024, 1, 1, 15, tzinfo=UTC)
    rows = [
        (0, 7, sent_at, "가".encode()),
        (1, 7, sent_at, b"\xff"),
        (0, 8, sent_at, None),
    ]
    records_df = spark.createDataFrame(
        rows, "partition int, offset bigint, timestamp timestamp, value binary"
    )
    messages = from_kafka_records(records_df).orderBy("seq").collect()
    assert [message.payload for message in messages] == ["가", "\ufffd", None]
    assert {message.sent_at for message in messages} == {datetime(2024, 1, 2)}


def test_articles_round_trip_through_database_format(spark, awkward):
    articles_df = read_table(spark, awkward, "article_store")
    assert_same_rows(from_database_rows(to_database_rows(articles_df)), articles_df)


def test_read_landing_folder_packs_small_files_into_few_partitions(spark, tmp_path):
    files = [(f"{i}.json", str(i)) for i in range(200 * task_count(spark))]
    for name, body in files:
        (tmp_path / name).write_text(body)
    files_df = read_landing_folder(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() <= 2 * task_count(spark)
    assert_same_rows(files_df.select("file_name", "body"), files)
