"""Tests for incremental jobs, which must be idempotent and scale with the changed data rather than table size."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from newsflow.jobs import store
from newsflow.models.offline import OfflineModels
from newsflow.operators.messages import to_articles
from newsflow.queries.ingest import ingest_crash_recovery
from newsflow.queries.workspace import Workspace
from newsflow.schemas import TOPIC_MESSAGES
from newsflow.sources import keys, layouts
from newsflow.sources.dataset import read_table
from tests.support.builders import (
    NOON,
    article,
    document,
    landing_file,
    payload,
    record,
    vector,
    write_dataset,
)
from tests.support.compare import assert_same_rows

MODELS = OfflineModels(embedding_size=64)


def messages(spark, *seqs: int, **fields: str) -> DataFrame:
    rows = [
        (
            n,
            NOON,
            payload(
                **{"title": f"title {n}", "link": f"https://a.example/{n}", **fields}
            ),
        )
        for n in seqs
    ]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_crash_recovery_reads_only_newly_appended_sink_files(spark, tmp_path):
    message = (1, NOON, payload(title="new", link="https://a.example/new"))
    data_dir = write_dataset(
        tmp_path,
        topic_messages=[
            message,
            message,
            (2, NOON, None),
            (3, NOON, payload(title="old")),
        ],
        model_replies=[(seq, NOON, None, None, vector(1.0)) for seq in (1, 2, 3)],
        article_store=[article(1), article(1), article(2, url=None, title=None)],
        search_index=[document("orphan", article(40), url=None)],
        landing_files=[landing_file("20240102_old.json")] * 2,
    )
    appended_df = ingest_crash_recovery(spark, data_dir)
    assert appended_df.inputFiles() and all(
        "/write=append-2-" in file for file in appended_df.inputFiles()
    )
    store_rows = [("https://a.example/new", "new", 1, 41), ("", "오류 발생", 1, 42)]
    landing_rows = [
        ("20240102_new.json", "new", 1, None),
        ("20240102_오류_발생.json", "오류 발생", 1, None),
    ]
    expected = {"store": store_rows, "index": store_rows, "landing": landing_rows}
    assert_same_rows(
        appended_df, [(sink, *row) for sink, rows in expected.items() for row in rows]
    )


@pytest.fixture
def tidy(spark, tmp_path) -> Workspace:
    """Create a store and an index of four files each, in sync except for an orphan document with the next id."""
    articles = [
        article(id, category="미분류", content="증시") if id == 7 else article(id)
        for id in range(1, 41)
    ]
    documents = [document(f"doc-{row['id']}", row) for row in (*articles, article(41))]
    archive_records = [
        record(
            file_name="a.json",
            link="https://a.example/archived",
            landed_at=NOON,
            archived_at=NOON,
        )
    ]
    tables = {
        "article_store": articles,
        "search_index": documents,
        "archive_records": archive_records,
    }
    workspace = Workspace(
        spark, write_dataset(tmp_path, **tables, category_terms=[("증시", "경제", 1)])
    )
    for layout, source in (
        (layouts.STORE, "article_store"),
        (layouts.INDEX, "search_index"),
    ):
        workspace.table(layout).append(
            read_table(spark, workspace.data_dir, source).repartitionByRange(4, "id")
        )
    return workspace


def test_corrected_and_restored_articles_do_not_reuse_orphan_ids(spark, tidy):
    store_table = tidy.table(layouts.STORE)
    index_table = tidy.table(layouts.INDEX)
    upserted_df = store.upsert_corrections(
        MODELS(to_articles(messages(spark, 900))), store_table, 64, index=index_table
    )
    assert upserted_df.first().id == 42
    store_table.replace(store_table.read().filter("id < 42"))
    archive_df = read_table(spark, tidy.data_dir, "archive_records")
    restored_df = store.restore_from_archive(
        archive_df, store_table, tidy.table(layouts.UNRESTORABLE), 64, index=index_table
    )
    assert restored_df.first().id > 41
