"""Check graph, tokenization and approximate queries against brute-force results, within their error bounds."""

import math
from collections import Counter
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest

from newsflow.queries import analytics, enrichment
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows


def test_byte_pair_truncation(spark, data_dir):
    ranks = {
        row.token_bytes: row.token_rank for row in plain.table(data_dir, "token_ranks")
    }
    expected = []
    for row in plain.table(data_dir, "article_store"):
        tokens = plain.byte_pair_tokens(row.content, ranks)
        expected.append(
            (
                row.id,
                len(tokens),
                len(tokens) > 5000,
                b"".join(tokens[:5000]).decode(errors="replace"),
            )
        )
    assert_same_rows(enrichment.token_truncate_bpe(spark, data_dir), expected)


def test_textrank_keywords(spark, data_dir):
    actual_by_id = plain.group_by(
        sorted(collect_rows(enrichment.extract_keywords_textrank(spark, data_dir))),
        lambda row: row[0],
    )
    for row in plain.table(data_dir, "article_store"):
        terms = plain.terms(row.content)
        edges = {
            edge: 1
            for a, b in zip(terms, terms[1:])
            if a != b
            for edge in ((a, b), (b, a))
        }
        scores = plain.compute_pagerank(set(terms), edges, base=0.15)
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [rank for _, rank, _, _ in actual_by_id[row.id]] == list(
            range(1, len(top_scores) + 1)
        )
        assert len({keyword for _, _, keyword, _ in actual_by_id[row.id]}) == len(
            top_scores
        )
        assert [score for *_, score in actual_by_id[row.id]] == pytest.approx(
            top_scores, rel=1e-3
        )
        assert [
            scores[keyword] for _, _, keyword, _ in actual_by_id[row.id]
        ] == pytest.approx(top_scores, rel=1e-3)


def test_keyword_centrality(spark, data_dir):
    keyword_sets = [
        plain.clean_keywords(row.keywords)
        for row in plain.table(data_dir, "article_store")
    ]
    edges = Counter(
        pair for keywords in keyword_sets for pair in permutations(keywords, 2)
    )
    degrees = Counter(keyword for keyword, _ in edges)
    rows = collect_rows(analytics.keyword_centrality(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], degrees.items())
    expected_scores = plain.compute_pagerank(
        degrees, edges, base=0.15 / max(len(degrees), 1)
    )
    assert {keyword: score for keyword, _, score in rows} == pytest.approx(
        expected_scores, rel=1e-3
    )


def test_story_clusters(spark, data_dir):
    assert_same_rows(analytics.story_clusters(spark, data_dir), plain.stories(data_dir))


def test_approximate_neighbours_reach_90_percent_recall(spark, data_dir):
    rows, unit_vectors = plain.load_articles_with_unit_embeddings(data_dir)
    similarities = (unit_vectors @ unit_vectors.T).round(12)
    index_by_id = {row.id: i for i, row in enumerate(rows)}
    expected_pairs = {
        (row.id, rows[j].id)
        for row, scores in zip(rows, similarities)
        for j in [
            j for j in np.argsort(-scores, kind="stable")[:6] if rows[j] is not row
        ][:5]
        if scores[j] >= 0.75
    }
    actual = collect_rows(analytics.approx_related_articles(spark, data_dir))
    assert len(expected_pairs & {row[:2] for row in actual}) >= 0.9 * len(
        expected_pairs
    )
    assert len({row[:2] for row in actual}) == len(actual)
    for article_id, pairs in plain.group_by(actual, lambda row: row[0]).items():
        pairs.sort(key=lambda row: (-row[3], row[1]))
        assert [rank for _, _, rank, _ in pairs] == [1, 2, 3, 4, 5][: len(pairs)]
        for _, related_id, _, similarity in pairs:
            assert related_id != article_id and similarity >= 0.75
            assert math.isclose(
                similarity,
                similarities[index_by_id[article_id], index_by_id[related_id]],
            )


def test_weekly_distinct_keyword_estimates_are_within_tolerance(spark, data_dir):
    by_day = plain.group_by(
        plain.table(data_dir, "article_store"),
        lambda row: (row.write_date.date(), row.category),
    )
    rows = collect_rows(analytics.approx_weekly_distinct_keywords(spark, data_dir))
    assert_same_rows([row[:2] for row in rows], by_day)
    for day, category, article_count, estimate in rows:
        window_rows = [
            row
            for offset in range(7)
            for row in by_day[day - timedelta(days=offset), category]
        ]
        exact_count = len(
            {
                keyword
                for row in window_rows
                for keyword in plain.clean_keywords(row.keywords)
            }
        )
        assert article_count == len(window_rows)
        assert abs(estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_top_keyword_estimates_are_within_tolerance(spark, data_dir):
    keyword_lists = [
        plain.parse_json_array(row.keywords) or []
        for row in plain.table(data_dir, "archive_records")
    ]
    counts = Counter(
        keyword
        for keywords in keyword_lists
        for keyword in keywords
        if keyword is not None
    )
    rows = collect_rows(analytics.approx_top_keywords(spark, data_dir))
    assert {
        keyword for keyword, n in counts.items() if n >= 0.002 * counts.total()
    } <= {row[0] for row in rows}
    for keyword, estimate, total in rows:
        assert total == counts.total()
        assert counts[keyword] >= 0.001 * total >= abs(estimate - counts[keyword])


def test_landing_delay_quantiles(spark, data_dir):
    dated_rows = [
        row
        for row in plain.table(data_dir, "archive_records")
        if plain.parse_iso_timestamp(row.write_date)
    ]
    by_day = plain.group_by(dated_rows, lambda row: row.landed_at.date())
    rows = collect_rows(analytics.approx_landing_delay(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(day, len(records)) for day, records in by_day.items()],
    )
    for day, n, *estimates in rows:
        delays = sorted(
            (row.landed_at - plain.parse_iso_timestamp(row.write_date)).total_seconds()
            for row in by_day[day]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in delays[
                    max(math.floor((quantile - 0.005) * n) - 1, 0) : math.ceil(
                        (quantile + 0.005) * n
                    )
                ]
            )
