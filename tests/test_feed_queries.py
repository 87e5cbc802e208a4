"""Check feed and page queries against reference implementations that use Python's XML and HTML parsers."""

from collections import Counter
from datetime import timedelta
from itertools import groupby, takewhile

import regex

from newsflow.queries import analytics, extract, reports, streams
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows


def test_feed_entries(spark, data_dir):
    expected = [
        (
            poll.poll_id,
            entry.item_no,
            entry.title,
            entry.link,
            entry.summary,
            entry.published,
            entry.author,
        )
        for poll in plain.polls(data_dir)
        for entry in poll.entries
    ]
    assert_same_rows(extract.feed_entries(spark, data_dir), expected)


def test_extract_feed_articles(spark, data_dir):
    articles = plain.load_crawled_articles(data_dir)
    expected = [
        (a.link, a.title, a.summary, a.published, a.author, a.content) for a in articles
    ]
    assert_same_rows(extract.extract_feed_articles(spark, data_dir), expected)


def test_extract_feed_articles_stream(spark, data_dir):
    expected = [
        (a.link, a.poll.poll_id, a.title, a.published, a.content)
        for a in plain.load_crawled_articles(data_dir)
    ]
    assert_same_rows(streams.extract_feed_articles_stream(spark, data_dir), expected)


def test_raw_dump(spark, data_dir):
    def build_file_name(article):
        slug = regex.sub(r"[^\p{L}\p{N} _-]", "", (article.title or "")[:30])
        return f"{article.poll.polled_at:%Y%m%d_%H%M%S}_{slug}.json"

    articles = plain.load_crawled_articles(data_dir)
    expected = [
        (
            a.link,
            a.poll.polled_at.date(),
            build_file_name(a),
            a.title,
            a.author,
            a.content,
        )
        for a in articles
    ]
    assert_same_rows(extract.raw_article_dump(spark, data_dir), expected)


def test_page_fetch(spark, data_dir):
    expected = {
        entry.link: (None, "request", "") for entry in plain.sightings(data_dir)
    }
    for row in reversed(plain.responses(data_dir)):
        if row.url in expected:
            error = (
                "request" if row.http_status is None else "http" if row.failed else None
            )
            expected[row.url] = (
                row.http_status,
                error,
                "" if error else row.html or "",
            )
    assert_same_rows(
        extract.page_fetch(spark, data_dir),
        [(url, *outcome) for url, outcome in expected.items()],
    )


def test_body_extract(spark, data_dir):
    expected = [
        (row.fetch_id, row.url, len(plain.paragraphs(row.html)), row.body)
        for row in plain.responses(data_dir)
    ]
    assert_same_rows(extract.body_extract(spark, data_dir), expected)


def test_seen_link_count(spark, data_dir, as_if_large):
    seen_links, expected = set(), []
    for poll in plain.polls(data_dir):
        new_links = {entry.link for entry in poll.entries if entry.link} - seen_links
        seen_links |= new_links
        expected.append(
            (poll.poll_id, len(poll.entries), len(new_links), len(seen_links))
        )
    assert_same_rows(extract.seen_link_count(spark, data_dir), expected)


def test_title_history(spark, data_dir, as_if_large):
    expected = []
    for key, entries in plain.group_by(
        plain.sightings(data_dir), lambda entry: (entry.poll.feed_url, entry.link)
    ).items():
        first_per_poll = [
            group[0]
            for group in plain.group_by(
                entries, lambda entry: entry.poll.poll_id
            ).values()
        ]
        runs = [
            list(run) for _, run in groupby(first_per_poll, lambda entry: entry.title)
        ]
        starts = [run[0].poll.polled_at for run in runs] + [None]
        expected += [
            (*key, i + 1, run[0].title, starts[i], starts[i + 1], len(run))
            for i, run in enumerate(runs)
        ]
    assert_same_rows(extract.feed_title_history(spark, data_dir), expected)


def test_poll_health(spark, data_dir):
    expected = [
        (
            feed_url,
            len(polls),
            sum(poll.feed_xml is None for poll in polls),
            sum(poll.feed_xml is not None and not poll.readable for poll in polls),
            sum(poll.readable and not poll.entries for poll in polls),
            sum(len(poll.entries) for poll in polls),
            max((poll.polled_at for poll in polls if poll.entries), default=None),
        )
        for feed_url, polls in plain.group_by(
            plain.polls(data_dir), lambda poll: poll.feed_url
        ).items()
    ]
    assert_same_rows(extract.feed_poll_health(spark, data_dir), expected)


def test_crawl_health(spark, data_dir):
    expected = []
    responses = plain.responses(data_dir)
    by_host = plain.group_by(
        responses,
        lambda row: regex.split("[/:?#]", row.url.partition("://")[2])[0].lower(),
    )
    for host, rows in by_host.items():
        request_errors = sum(row.http_status is None for row in rows)
        failures = sum(row.failed for row in rows)
        empty_bodies = sum(not row.failed and not row.body for row in rows)
        usable_rate = (len(rows) - failures - empty_bodies) / len(rows)
        url_count = len({row.url for row in rows})
        expected.append(
            (
                host,
                len(rows),
                url_count,
                request_errors,
                failures - request_errors,
                empty_bodies,
                usable_rate,
            )
        )
    assert_same_rows(extract.crawl_health_by_host(spark, data_dir), expected)


def test_retry_recovery(spark, data_dir, as_if_large):
    expected = [
        (
            url,
            len(list(takewhile(lambda row: row.failed, rows))),
            *next(
                ((row.fetched_at, row.body) for row in rows if not row.failed),
                (None, None),
            ),
        )
        for url, rows in plain.group_by(
            plain.responses(data_dir), lambda row: row.url
        ).items()
        if rows[0].failed
    ]
    assert_same_rows(extract.crawl_retry_recovery(spark, data_dir), expected)


def test_feed_to_report(spark, data_dir):
    valid_articles = [
        a
        for a in plain.load_crawled_articles(data_dir)
        if None not in (a.title, a.summary, a.published)
    ]
    expected = []
    by_day = plain.group_by(
        valid_articles,
        lambda a: (plain.parse_iso_timestamp(a.published) or a.poll.polled_at).date(),
    )
    for day, articles in by_day.items():
        counts = Counter(
            term
            for a in articles
            for term in plain.frequent_terms(a.content or a.summary)
        )
        expected += [
            (day, rank, *pair) for rank, pair in enumerate(plain.top(counts, 10), 1)
        ]
    assert_same_rows(reports.feed_to_report(spark, data_dir), expected)


def test_link_deduplication_with_ttl(spark, data_dir):
    last_seen, expected = {}, []
    for entry in plain.sightings(data_dir):
        polled_at = entry.poll.polled_at
        if entry.link not in last_seen or polled_at - last_seen[entry.link] > timedelta(
            minutes=5
        ):
            expected.append(
                (entry.poll.poll_id, entry.item_no, entry.link, polled_at, entry.title)
            )
        last_seen[entry.link] = polled_at
    assert_same_rows(streams.stream_link_dedup_expiring(spark, data_dir), expected)


def test_feed_outages(spark, data_dir, as_if_large):
    expected = []
    for feed_url, polls in plain.group_by(
        plain.polls(data_dir), lambda poll: poll.feed_url
    ).items():
        healthy_polls = [
            (index, poll.polled_at) for index, poll in enumerate(polls) if poll.entries
        ]
        expected += [
            (feed_url, gap_start, gap_end, next_index - index - 1)
            for (index, gap_start), (next_index, gap_end) in zip(
                healthy_polls, healthy_polls[1:]
            )
            if gap_end - gap_start > timedelta(minutes=3)
        ]
    assert_same_rows(streams.stream_feed_outages(spark, data_dir), expected)


def test_distinct_link_estimates_are_within_tolerance(spark, data_dir):
    links = {("feed", poll.feed_url): [] for poll in plain.polls(data_dir)} | {
        ("all", "*"): []
    }
    for entry in plain.sightings(data_dir):
        links["feed", entry.poll.feed_url].append(entry.link)
        links["all", "*"].append(entry.link)
    rows = collect_rows(analytics.approx_link_count(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(urls)) for key, urls in links.items()]
    )
    for scope, feed_url, _, estimate in rows:
        exact_count = len(set(links[scope, feed_url]))
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
