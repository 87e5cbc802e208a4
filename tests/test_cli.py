"""End-to-end tests that run CLI commands in sequence, as a deployment would."""

import json

import pytest

from newsflow.cli import build_parser, main
from newsflow.operators.index import detect_drift
from newsflow.schemas import TOPIC_MESSAGES
from newsflow.sources import layouts
from tests.support.builders import (
    NOON,
    item,
    landing_file,
    page,
    payload,
    rss,
    write_dataset,
)
from tests.support.compare import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Write a two-article dataset and return a CLI runner that expands ``@name`` to a path in its directory."""
    feed = rss(
        *(
            item(title=link, link=link, description="요약", dc_date="2024-01-02")
            for link in ("a", "b")
        )
    )
    write_dataset(
        tmp_path,
        feed_polls=[(1, "feed", NOON, feed)],
        page_responses=[(1, "a", NOON, 200, page("증시 요약"))],
        category_terms=[("증시", "경제", 1)],
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


EXTRACT = "extract --polls @feed_polls.parquet --responses @page_responses.parquet --outbox @outbox"
SINKS = "--store @store --index @index --landing @landing"


def test_pipeline_from_extract_to_nightly_job(spark, run, tmp_path):
    run(f"{EXTRACT} --topic @topic")
    run(f"{EXTRACT} --topic @topic")
    assert spark.read.parquet(str(tmp_path / "topic")).count() == 2
    run(
        f"ingest --source @topic {SINKS} --lexicon @category_terms.parquet --checkpoint @progress --drain --print"
    )
    store_df = (
        layouts.STORE.at(spark, tmp_path / "store")
        .read()
        .selectExpr("url", "category", "size(embedding)")
    )
    assert_same_rows(store_df, [("a", "경제", 1536), ("b", "미분류", 1536)])

    run(f"nightly --date 2024-01-03 {SINKS} --archive @archive --reports @reports")
    run("backfill --landing @landing --archive @archive --reports @rebuilt")
    for name in ("reports", "rebuilt"):
        reports_df = layouts.REPORTS.at(spark, tmp_path / name).read()
        assert_same_rows(
            reports_df.select("keyword", "count"), [("요약", 2), ("증시", 1)]
        )
    assert layouts.LANDING.at(spark, tmp_path / "landing").read().isEmpty()

    run("restore --archive @archive --store @restored --index @index")
    run(
        "archive-by-day --date 2024-01-03 --landing @landing --archive @archive --compacted @compacted"
    )
    assert layouts.STORE.at(spark, tmp_path / "restored").read().count() == 2
    assert layouts.COMPACT_ARCHIVE.at(spark, tmp_path / "compacted").read().count() == 2


def test_maintenance_commands(spark, run, tmp_path):
    run(EXTRACT)
    run(f"ingest --source @outbox {SINKS} --embedding-size 8")
    run("train --store @store --models @models --embedding-size 8")
    run(
        "correct --source @outbox --store @store --index @index --trained @models --embedding-size 8"
    )
    run("quarantine --source @outbox --quarantine @quarantine")
    for job in (
        "reclassify --lexicon @category_terms.parquet",
        "reconcile",
        "repair-index",
        "rebuild-index",
    ):
        run(f"{job} --store @store --index @index")
    run("sync-engine --index @index --engine @engine")
    assert layouts.ENGINE_ACTIONS.at(spark, tmp_path / "engine").read().count() == 2
    run(f"purge {SINKS} --archive @archive --reports @reports")
    run("compact store --table @store")
    run("export store --table @store --target @exported")
    run("import store --table @copy --source @exported")
    imported_df = layouts.STORE.at(spark, tmp_path / "copy").read()
    assert_same_rows(
        imported_df.select("url", "category"), [("a", "경제"), ("b", "미분류")]
    )
    assert detect_drift(
        layouts.INDEX.at(spark, tmp_path / "index").read(), imported_df
    ).isEmpty()


def test_keyword_streams_handle_landing_compaction_and_archiving(spark, run, tmp_path):
    run(EXTRACT)
    run(f"ingest --source @outbox {SINKS} --embedding-size 8")
    run("compact landing --table @landing")
    for stream in ("reports", "windows", "bursts"):
        run(f"watch-{stream} --landing @landing --output @{stream} --drain")
    run("archive --landing @landing --archive @archive")
    run("watch-reports --landing @landing --output @reports --drain")
    reports_df = layouts.REPORTS.at(spark, tmp_path / "reports" / "reports").read()
    assert_same_rows(reports_df.select("keyword", "count"), [("요약", 2), ("증시", 1)])


def test_poll_and_message_streams(spark, run, tmp_path):
    run(f"{EXTRACT} --topic @topic")
    run("train --store @article_store.parquet --models @models --embedding-size 8")
    for name in ("feed_polls", "model_replies"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).write.parquet(
            str(tmp_path / name)
        )
    streams = {
        "links": "--polls @feed_polls",
        "outages": "--polls @feed_polls",
        "messages": "--source @topic",
        "replies": "--source @topic --replies @model_replies",
        "categories": "--source @topic --models @models",
    }
    for name, source_args in streams.items():
        run(f"watch-{name} {source_args} --output @{name} --drain")
    assert (
        layouts.DEDUPLICATED_FEED_ITEMS.at(
            spark, tmp_path / "links" / "fresh_sightings"
        )
        .read()
        .count()
        == 2
    )
    assert (
        layouts.HOURLY_COUNTS.at(spark, tmp_path / "messages" / "hourly_counts")
        .read()
        .first()
        .messages
        == 2
    )
    assert (
        layouts.PREDICTIONS.at(spark, tmp_path / "categories" / "predictions")
        .read()
        .count()
        == 2
    )


def test_report_reads_json_landing_directory(run, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.json").write_text(
        landing_file("unused", keywords='["금리"]')[2]
    )
    run(
        "report --date 2024-01-03 --landing @files --landing-form json --reports @reports"
    )
    assert "금리" in capsys.readouterr().out


def test_repeated_nightly_runs_archive_each_json_file_once(spark, run, tmp_path):
    def write_landing_file(name: str, **fields: str) -> None:
        (tmp_path / "files" / name).write_text(
            landing_file(name, **fields)[2] if fields else ""
        )

    nightly_command = "nightly --landing @files --landing-form json --archive @archive --reports @reports --date"
    (tmp_path / "files").mkdir()
    write_landing_file("first.json", keywords='["금리"]')
    write_landing_file("early.json", keywords='["early"]', write_date="2024-01-03")
    write_landing_file("empty.json")
    run(f"{nightly_command} 2024-01-03")
    write_landing_file("second.json", keywords='["증시"]', write_date="2024-01-03")
    for date in ("2024-01-03", "2024-01-04", "2024-01-04"):
        run(f"{nightly_command} {date}")
    archive_df = (
        layouts.ARCHIVE.at(spark, tmp_path / "archive").read().select("file_name")
    )
    assert_same_rows(
        archive_df, [(file.name,) for file in (tmp_path / "files").iterdir()]
    )
    reports_df = (
        layouts.REPORTS.at(spark, tmp_path / "reports")
        .read()
        .selectExpr("day(report_date)", "keyword")
    )
    assert_same_rows(reports_df, [(3, "금리"), (4, "증시")])


def test_ingest_with_batch_limit_prints_all_articles_untruncated(
    spark, run, tmp_path, capsys
):
    contents = {seq: f"기사 {seq} " * 30 for seq in range(45)}
    messages = [
        (seq, NOON, payload(content=content)) for seq, content in contents.items()
    ]
    spark.createDataFrame(messages, TOPIC_MESSAGES).repartition(2).write.parquet(
        str(tmp_path / "topic")
    )
    run(
        f"ingest --source @topic {SINKS} --embedding-size 8 --checkpoint @progress --drain --print --batch-limit 1"
    )
    printed = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert_same_rows(
        [(article["seq"], article["content"]) for article in printed], contents.items()
    )
    assert (
        layouts.JOURNAL.at(spark, tmp_path / "store" / "_journal").version().number == 2
    )


def test_index_imports_search_hits_and_exports_flat_documents(spark, run, tmp_path):
    (tmp_path / "hits.json").write_text(
        '{"_id": "x", "_score": 1, "_source": {"id": 7, "keywords": ["a"]}}'
    )
    run("import index --table @index --source @hits.json --json")
    run("export index --table @index --target @flat --format json")
    assert spark.read.json(str(tmp_path / "flat")).first().asDict() == {
        "index_id": "x",
        "id": 7,
        "keywords": ["a"],
    }


def test_query_and_dump_raw_commands(spark, run, tmp_path):
    run("query extract.seen_link_count --data @ --output @result")
    run(
        "dump-raw --polls @feed_polls.parquet --responses @page_responses.parquet --dump @dump"
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().seen_links == 2
    assert layouts.RAW_ARTICLES.at(spark, tmp_path / "dump").read().count() == 2


@pytest.mark.parametrize(
    "line",
    [
        "report --landing a --reports b",
        "report --date 01/03 --landing a --reports b",
        "query no.such --data a",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
