"""Tests for crawling and hosted-model calls, using the real HTTP client with mock responses and a dummy API key."""

import json
import sys
import time
from contextlib import nullcontext
from dataclasses import replace
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from newsflow.jobs.extract import crawl, publish_new_articles
from newsflow.jobs.replies import collect_responses, read_saved_replies
from newsflow.models.hook import apply_model
from newsflow.models.hosted import CATEGORY_PROMPT, HostedModel
from newsflow.queries import enrichment, extract
from newsflow.queries.shared_sql import ARTICLES
from newsflow.schemas import SEARCH_INDEX, TOKEN_RANKS
from newsflow.sources import layouts
from newsflow.sources.search_engine import BulkEngine
from newsflow.sources.web import USER_AGENT, HttpClient, HttpFetcher
from newsflow.streaming.feeds import poll_live_feeds
from newsflow.streaming.runner import Runner
from tests.support import plain
from tests.support.builders import (
    NOON,
    article,
    document,
    item,
    page,
    payload,
    rss,
    write_dataset,
)
from tests.support.compare import assert_same_rows, run_sql
from tests.support.http import mock_responses

cloudpickle.register_pickle_by_value(sys.modules["tests"])

FEED, OLD, NEW, GONE, DOWN = (
    f"https://a.example/{name}" for name in ("feed", "old", "new", "gone", "down")
)
SITE_RESPONSES = {
    FEED: (200, rss(*(item(link=link) for link in (OLD, NEW, NEW, GONE, DOWN)))),
    OLD: (200, page("옛 기사")),
    NEW: (200, page("새 기사")),
    GONE: (404, page("not found")),
}


def make_mock_site_client() -> HttpClient:
    def handle_request(request):
        assert request.headers["User-Agent"] == USER_AGENT
        return SITE_RESPONSES[request.url]

    client = HttpClient()
    mock_responses(client.session, handle_request)
    return client


def make_mock_model_session():
    def handle_request(request):
        body = json.loads(request.body)
        if request.url.endswith("/v1/embeddings"):
            vectors = [
                {"index": i, "embedding": [0.5, len(text) / 2]}
                for i, text in enumerate(body["input"])
            ]
            return (
                (429, "")
                if "busy" in body["input"]
                else (200, json.dumps({"data": vectors[::-1]}))
            )
        prompt, text = (message["content"] for message in body["messages"])
        reply = (
            "카테고리: 경제"
            if prompt == CATEGORY_PROMPT
            else f"{text},{request.headers.get('Authorization')}"
        )
        return 200, json.dumps({"choices": [{"message": {"content": reply}}]})

    return mock_responses(HttpClient().session, handle_request)


MODEL = HostedModel(
    "https://model.example/v1/", "chat", "embed", new_session=make_mock_model_session
)


def test_live_crawl_records_every_response_for_new_links(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        feed_polls=[(1, FEED, NOON, rss(item(link=OLD))), (2, DOWN, NOON, None)],
    )
    result = extract.live_feed_crawl(
        spark, data_dir, HttpFetcher(make_mock_site_client)
    )
    expected = [
        ("feed", FEED, 200, None),
        ("feed", DOWN, None, "request"),
        ("page", NEW, 200, None),
        ("page", GONE, 404, "http"),
        ("page", DOWN, None, "request"),
    ]
    assert_same_rows(result.select("kind", "url", "http_status", "error"), expected)


def test_second_crawl_polls_again_without_refetching_pages(spark, tmp_path):
    polls = layouts.POLLS.at(spark, tmp_path / "polls")
    responses = layouts.RESPONSES.at(spark, tmp_path / "responses")
    for _ in range(2):
        crawl(
            spark.createDataFrame([(FEED,)], "feed_url string"),
            HttpFetcher(make_mock_site_client),
            polls,
            responses,
        )
    assert_same_rows(polls.read().select("poll_id"), [(1,), (2,)])
    expected = [
        (DOWN, None),
        *((url, SITE_RESPONSES[url][1]) for url in (OLD, NEW, GONE)),
    ]
    assert_same_rows(responses.read().select("url", "html"), expected)


def test_live_feeds_are_polled_repeatedly(spark, tmp_path):
    fetcher = HttpFetcher(make_mock_site_client)
    outbox = layouts.OUTBOX.at(spark, tmp_path / "outbox")
    feeds = spark.createDataFrame([(FEED,)], "feed_url string")
    runner = Runner(str(tmp_path / "progress"), interval=timedelta(0))
    stream = poll_live_feeds(
        feeds,
        fetcher,
        lambda polls: publish_new_articles(polls, fetcher, outbox),
        runner,
    )
    try:
        deadline = time.monotonic() + 120
        while len(stream.recentProgress) < 2 and not stream.awaitTermination(1):
            assert time.monotonic() < deadline
    finally:
        stream.stop()
    published = [
        (row.link, json.loads(row.payload)["content"])
        for row in outbox.read().collect()
    ]
    assert_same_rows(
        published, [(OLD, "옛 기사"), (NEW, "새 기사"), (GONE, ""), (DOWN, "")]
    )


def test_hosted_calls_fail_independently(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        topic_messages=[(1, NOON, payload()), (2, NOON, payload(content="busy"))],
    )
    successful, throttled = (
        enrichment.hosted_model_enrich(spark, data_dir, MODEL).orderBy("seq").collect()
    )
    assert (successful.category_reply, successful.keyword_reply) == (
        "카테고리: 경제",
        "요약,None",
    )
    assert (successful.embedding, successful.errors) == ([0.5, 1], [])
    assert (throttled.keyword_reply, throttled.embedding) == ("busy,None", None)
    assert throttled.replied_at and throttled.errors[0].startswith("embedding: 429")


def test_hosted_model_enriches_articles(spark):
    enriched = MODEL(spark.createDataFrame([(1, "busy")], "seq bigint, content string"))
    assert_same_rows(
        enriched.select("category", "keywords", "embedding"),
        [("경제", ["busy", "None"], [])],
    )


def test_hosted_input_is_truncated_by_model_tokens(spark):
    model = replace(MODEL, vocabulary=spark.createDataFrame([(0, b"aa")], TOKEN_RANKS))
    reply = model.ask(
        spark.createDataFrame([(1, "a" * 12_000)], "seq bigint, content string")
    ).first()
    assert reply.keyword_reply == "a" * 10_000 + ",None"


@pytest.mark.parametrize("large", [False, True])
def test_hosted_calls_are_deduplicated_by_text(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    call_count = spark.sparkContext.accumulator(0)

    def make_counting_session():
        session = make_mock_model_session()
        session.hooks["response"].append(lambda response, **kwargs: call_count.add(1))
        return session

    texts = [*["wire story"] * 50, "own story", "", None]
    articles = spark.createDataFrame(
        list(enumerate(texts)), "seq bigint, content string"
    )
    vocabulary = spark.createDataFrame([(0, b"st")], TOKEN_RANKS)
    replies = replace(
        MODEL, new_session=make_counting_session, vocabulary=vocabulary, connections=1
    ).ask(articles)
    expected = [(seq, f"{text or ''},None") for seq, text in enumerate(texts)]
    for _ in range(2):
        assert_same_rows(replies.select("seq", "keyword_reply"), expected)
    assert call_count.value == 2 * 3 + 1


@pytest.mark.parametrize(
    ("statuses", "succeeds"),
    [
        ([429, None, 200], True),
        ([503, 503, 503], False),
        ([None] * 3, False),
        ([401], False),
    ],
)
def test_only_transient_errors_are_retried(monkeypatch, statuses, succeeds):
    pending_statuses, delays = list(statuses), []

    def handle_request(request):
        if (status := pending_statuses.pop(0)) is None:
            raise ConnectionError("reset")
        return status, json.dumps({"data": [{"embedding": [0.5]}]})

    monkeypatch.setattr(time, "sleep", delays.append)
    embed = MODEL._connect(mock_responses(HttpClient().session, handle_request))[
        "embedding"
    ]
    with nullcontext() if succeeds else pytest.raises(OSError):
        assert embed(["text"]) == [[0.5]]
    assert (
        not pending_statuses
        and len(delays) == len(statuses) - 1
        and delays == sorted(delays)
    )


@pytest.mark.parametrize(("asked", "least"), [("7", 7), ("86400", 60), ("soon", 0.5)])
def test_backoff_respects_retry_after_header_up_to_max_delay(monkeypatch, asked, least):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    MODEL._send(
        lambda: SimpleNamespace(status_code=429, headers={"Retry-After": asked})
    )
    assert least <= delays[0] <= 1.5 * least


def test_api_key_is_read_from_environment(monkeypatch):
    monkeypatch.setenv(MODEL.key_variable, "made-up")
    assert MODEL._connect(make_mock_model_session())["keywords"](["text"]) == [
        "text,Bearer made-up"
    ]


def test_model_is_initialized_once_per_task(spark):
    init_count = spark.sparkContext.accumulator(0)

    def make_model():
        init_count.add(1)
        return lambda text: str(1 // int(text))

    articles = spark.range(0, 100, 1, 2).selectExpr("id", "string(id) AS content")
    replies = apply_model(articles, "id", make_model).collect()
    assert [row.id for row in replies if row.error] == [0]
    assert len(replies) == 100 and init_count.value == 2


def test_reply_type_mismatch_fails_only_affected_row(spark):
    articles = spark.range(0, 3, 1, 1).selectExpr("id", "string(id) AS content")
    replies = apply_model(
        articles,
        "id",
        lambda: {"0": [1.5], "1": {"error": "quota"}}.get,
        "array<float>",
    )
    expected = [(0, [1.5], True), (1, None, False), (2, None, False)]
    assert_same_rows(replies.selectExpr("id", "reply", "error IS NULL"), expected)


def test_hosted_input_is_truncated_by_bytes_without_vocabulary(spark):
    reply = MODEL.ask(
        spark.createDataFrame([(1, "가" * 3000)], "seq bigint, content string")
    ).first()
    assert reply.keyword_reply == "가" * 1666 + "\ufffd,None"


def test_vocabulary_path_is_read_from_session_config(spark, awkward, set_conf):
    set_conf("spark.newsflow.model.vocabulary", f"{awkward}/token_ranks.parquet")
    assert HostedModel.from_session(spark).vocabulary.count() == len(
        plain.table(awkward, "token_ranks")
    )


def test_only_rejected_input_in_batch_fails_and_is_retried(spark, tmp_path):
    inputs, outputs = (
        layout.at(spark, tmp_path / layout.name)
        for layout in (layouts.MODEL_INPUTS, layouts.MODEL_ANSWERS)
    )
    articles = spark.createDataFrame(
        [(1, "ab"), (2, "busy"), (3, "abcdef"), (4, "ab")], "seq bigint, content string"
    )
    for _ in range(2):
        collect_responses(
            articles, replace(MODEL, connections=1, retries=0), inputs, outputs
        )
    assert outputs.read().count() == 3 * 3 + 1
    replies = read_saved_replies(inputs, outputs).selectExpr(
        "seq", "embedding[1]", "size(errors)"
    )
    assert_same_rows(replies, [(1, 1.0, 0), (2, None, 1), (3, 3.0, 0), (4, 1.0, 0)])


def test_dry_run_lists_three_requests_per_distinct_input(spark, data_dir):
    ranks = {
        row.token_bytes: row.token_rank for row in plain.table(data_dir, "token_ranks")
    }
    contents = sorted(
        run_sql(data_dir, f"WITH {ARTICLES} SELECT seq, content FROM articles")[1]
    )
    truncated_inputs = [
        (seq, plain.byte_pair_tokens(content, ranks)[:5000])
        for seq, content in contents
    ]
    by_input = plain.group_by(
        truncated_inputs, lambda row: b"".join(row[1]).decode(errors="replace")
    )
    expected = [
        (group[0][0], task, text, len(group), len(group[0][1]), limit)
        for text, group in by_input.items()
        for task, limit in (("category", None), ("keywords", 100), ("embedding", None))
    ]
    assert_same_rows(enrichment.hosted_model_requests(spark, data_dir), expected)


def test_fetcher_enforces_per_host_connection_limit_and_delay(spark):
    urls = spark.range(12).selectExpr(
        "concat('https://', if(id < 8, 'busy', string(id)), '.example/', id) AS url"
    )
    responses = HttpFetcher(
        make_mock_site_client, connections=8, host_connections=1, host_pause=0.1
    )(urls)
    times = sorted(
        row.fetched_at for row in responses.filter("url LIKE '%busy%'").collect()
    )
    assert responses.count() == 12 and len(times) == 8
    assert min(
        later - earlier for earlier, later in zip(times, times[1:])
    ) >= timedelta(seconds=0.1)


def test_bulk_engine_sends_full_documents_and_deletes_and_raises_on_rejection(spark):
    def handle_request(request):
        lines = [json.loads(line) for line in request.body.decode().splitlines()]
        assert (
            request.url == "https://engine.example/news/_bulk"
            and request.body.endswith(b"\n")
            and len(lines) == 3
        )
        assert len(lines[lines.index({"index": {"_id": "a"}}) + 1]) == 9
        is_rejected = {"delete": {"_id": "locked"}} in lines
        return 200, json.dumps(
            {
                "items": [
                    {
                        "delete": (
                            {"error": "read-only"} if is_rejected else {"status": 404}
                        )
                    }
                ]
            }
        )

    def send_actions(delete_id: str) -> None:
        rows = [
            document("a", article(1)) | {"action": "create"},
            {"index_id": delete_id, "action": "delete"},
        ]
        engine(spark.createDataFrame(rows, f"action string, {SEARCH_INDEX}"))

    engine = BulkEngine("https://engine.example/news/", connections=1)
    engine = replace(
        engine, new_session=lambda: mock_responses(HttpClient().session, handle_request)
    )
    send_actions("gone already")
    with pytest.raises(PythonException, match="refused 1 actions"):
        send_actions("locked")
