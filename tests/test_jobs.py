"""Tests for jobs that write tables: output contents, crash recovery and idempotency."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import Observation

from newsflow.functions.times import local_now
from newsflow.jobs import ingest, store
from newsflow.operators.feeds import explode_entries
from newsflow.operators.index import detect_drift
from newsflow.queries.extract import read_polls
from newsflow.queries.ingest import read_enriched_articles, read_messages
from newsflow.queries.workspace import Workspace
from newsflow.schemas import MESSAGE_FIELDS, RECORD_FIELDS
from newsflow.sources import layouts
from newsflow.sources.dataset import read_table
from tests.support import plain
from tests.support.builders import (
    NOON,
    article,
    document,
    payload,
    record,
    vector,
    write_dataset,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def work(spark, awkward) -> Workspace:
    return Workspace(spark, awkward)


def test_unreadable_polls_are_counted(spark, awkward):
    metrics = Observation()
    polls = plain.polls(awkward)
    explode_entries(read_polls(spark, awkward), metrics).collect()
    assert metrics.get == {
        "polls": len(polls),
        "unreadable_polls": sum(not poll.readable for poll in polls),
    }


def test_load_writes_to_all_three_sinks(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        topic_messages=[
            (1, NOON, payload(title="x" * 201)),
            (2, NOON, payload()),
            (3, NOON, payload(title="b", link="b")),
        ],
        model_replies=[
            (1, NOON, None, None, vector(1)),
            (2, NOON, "경제", "가, 나", vector(0.5)),
        ],
        search_index=[document("orphan", article(900))],
    )
    sinks = Workspace(spark, data_dir).copy_sinks(64)
    outcomes = ingest.load(read_enriched_articles(spark, data_dir), sinks)
    assert_same_rows(
        outcomes.select("seq", "reject_reason"),
        [(1, "title_too_long"), (2, None), (3, "no_embedding")],
    )

    (stored,) = sinks.store.read().toArrow().to_pylist()
    fields = {
        "title": "제목",
        "writer": "Unknown",
        "content": "요약",
        "keywords": ["가", " 나"],
        "embedding": vector(0.5),
    }
    assert (
        stored == article(stored["id"], url="https://a.example/1", **fields)
        and stored["id"] > 900
    )
    assert_same_rows(
        detect_drift(sinks.index.read(), sinks.store.read()), [(900, "orphan", 1, "")]
    )

    landing_records = [
        json.loads(row.value)
        for row in spark.read.text(sinks.landing.read().inputFiles()).collect()
    ]
    by_seq = {row["seq"]: row for row in landing_records}
    assert all(
        local_now() - row.landed_at < timedelta(hours=1)
        for row in sinks.landing.read().collect()
    )
    assert all(
        isinstance(by_seq[seq][name], str)
        for seq in (1, 2, 3)
        for name in RECORD_FIELDS
    )
    assert (by_seq[2]["keywords"], by_seq[3]["keywords"], by_seq[3]["embedding"]) == (
        '["가"," 나"]',
        "[]",
        "[]",
    )


def test_sinks_do_not_skip_load_with_new_journal(spark, awkward, work):
    articles = read_enriched_articles(spark, awkward)
    target = work.table(layouts.STORE)
    for name, batch in (("old", articles.limit(0)), ("new", articles)):
        ingest.load(
            batch,
            ingest.Sinks(
                layouts.JOURNAL.at(spark, work.path(name)), target, embedding_size=64
            ),
        )
    assert not target.read().isEmpty()


def test_partition_by_validity_writes_each_message_once(spark, awkward, work):
    checked_table = work.table(layouts.CHECKED_ARTICLES)
    ingest.partition_by_validity(
        read_enriched_articles(spark, awkward), checked_table, 64
    )
    assert checked_table.partition_folders(
        "accepted"
    ) and checked_table.partition_folders("refused")
    assert_same_rows(
        checked_table.read().select("seq"),
        read_messages(spark, awkward).select("seq").distinct(),
    )


@pytest.mark.parametrize("job", ["correct", "restore"])
@pytest.mark.parametrize("event", ["stopped", "deleted"])
def test_upsert_and_restore_avoid_id_and_url_collisions_with_journaled_load(
    spark, tmp_path, job, event
):
    loaded_url = "https://a.example/loaded"
    other_url = "https://a.example/other"
    links = {1: loaded_url, 2: other_url, 3: loaded_url}
    timestamps = {"landed_at": NOON, "archived_at": NOON}
    data_dir = write_dataset(
        tmp_path,
        topic_messages=[(seq, NOON, payload(link=link)) for seq, link in links.items()],
        model_replies=[(seq, NOON, "경제", "news", vector(1.0)) for seq in links],
        archive_records=[
            record(file_name=f"{seq}.json", link=links[seq], **timestamps)
            for seq in (2, 3)
        ],
    )
    work = Workspace(spark, data_dir)
    articles = read_enriched_articles(spark, data_dir)
    journal = work.table(layouts.JOURNAL)
    store_table = work.table(layouts.STORE)
    # Load into a scratch table to simulate a crash between the journal write and the store write.
    target = (
        layouts.STORE.at(spark, work.path("stand-in"))
        if event == "stopped"
        else store_table
    )
    assigned_id = (
        ingest.load(
            articles.filter("seq = 1"), ingest.Sinks(journal, target, embedding_size=64)
        )
        .first()
        .id
    )
    if event == "deleted":
        store_table.replace(store_table.read().limit(0))

    if job == "correct":
        store.upsert_corrections(articles.filter("seq > 1"), store_table, 64, journal)
    else:
        records = read_table(spark, data_dir, "archive_records")
        store.restore_from_archive(
            records, store_table, work.table(layouts.UNRESTORABLE), 64, journal
        )
    ingest.replay_last_batch(ingest.Sinks(journal, store_table))

    rows = store_table.read().orderBy("url").collect()
    assert [row.url for row in rows] == [loaded_url, other_url]
    assert [row.id == assigned_id for row in rows] == [event == "stopped", False]
