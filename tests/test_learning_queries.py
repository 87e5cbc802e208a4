"""Tests for the ML queries: well-formed output on every dataset and held-out accuracy on the larger sample."""

from datetime import datetime

import numpy as np
import pytest

from newsflow.queries import learning, streams
from newsflow.queries.shared_sql import ARTICLES, CATEGORY_LITERALS
from newsflow.rules import CATEGORIES, UNCLASSIFIED
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows, run_sql

TEST_START_DATE = datetime(2023, 12, 30)


@pytest.fixture(scope="module")
def large(samples) -> str:
    return str(samples / "sf0.1")


def get_split(row) -> str:
    return (
        "unlabelled"
        if row.category not in CATEGORIES
        else "train" if row.write_date < TEST_START_DATE else "test"
    )


def assert_deterministic(pairs) -> None:
    assert all(
        len(set(map(repr, group))) == 1
        for group in plain.group_by(pairs, lambda pair: repr(pair[0])).values()
    )


def held_out_accuracy(rows: list[tuple]) -> float:
    return np.mean([row[2] == row[3] for row in rows if row[1] == "test"])


def test_text_classifier_predicts_only_training_labels(spark, data_dir):
    store = {row.id: row for row in plain.table(data_dir, "article_store")}
    rows = collect_rows(learning.category_text_model(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(row.id, get_split(row), row.category) for row in store.values()],
    )
    assert {row[3] for row in rows} <= (
        {row[2] for row in rows if row[1] == "train"} or {UNCLASSIFIED}
    )
    assert_deterministic([(store[row[0]].content, row[3]) for row in rows])


def test_embedding_classifier_predicts_only_training_labels(spark, data_dir):
    store = {
        row.id: row
        for row in plain.table(data_dir, "article_store")
        if plain.is_full(row.embedding)
    }
    rows = collect_rows(learning.category_embedding_model(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(row.id, get_split(row), row.category) for row in store.values()],
    )
    assert {row[3] for row in rows} <= (
        {row[2] for row in rows if row[1] == "train"} or {UNCLASSIFIED}
    )
    assert all(0 <= row[4] <= 1 for row in rows)
    assert_deterministic([(store[row[0]].embedding, row[3:]) for row in rows])


def test_keyword_model_selects_up_to_five_terms_from_content(spark, data_dir):
    held_out = [
        row
        for row in plain.table(data_dir, "article_store")
        if row.write_date >= TEST_START_DATE
    ]
    predictions = plain.group_by(
        sorted(collect_rows(learning.keyword_model(spark, data_dir))),
        lambda row: row[0],
    )
    assert set(predictions) <= {row.id for row in held_out}
    for row in held_out:
        terms, true_keywords = set(plain.terms(row.content)), {
            k.lower() for k in plain.clean_keywords(row.keywords)
        }
        assert [pred[1] for pred in predictions[row.id]] == [1, 2, 3, 4, 5][
            : len(terms)
        ]
        assert len({pred[2] for pred in predictions[row.id]} & terms) == len(
            predictions[row.id]
        )
        assert all(
            is_hit == (keyword in true_keywords)
            for _, _, keyword, is_hit in predictions[row.id]
        )
    assert_deterministic(
        [(row.content, [pred[2] for pred in predictions[row.id]]) for row in held_out]
    )


def test_learned_embeddings_are_unit_or_zero_vectors(spark, data_dir):
    texts = {row.id: row.content for row in plain.table(data_dir, "article_store")}
    rows = collect_rows(learning.embedding_text_model(spark, data_dir))
    assert sorted(id for id, _ in rows) == sorted(texts)
    for _, embedding in rows:
        assert plain.is_full(embedding)
        assert not any(embedding) or np.linalg.norm(embedding) == pytest.approx(
            1, abs=1e-5
        )
    assert_deterministic([(texts[id], embedding) for id, embedding in rows])


def check_topics(spark, data_dir: str) -> None:
    articles, vectors = plain.load_articles_with_unit_embeddings(data_dir)
    rows = sorted(collect_rows(learning.topic_clusters(spark, data_dir)))
    assert [row[0] for row in rows] == [row.id for row in articles]
    if not rows:
        return

    def compute_centroid_distances(assignments: list) -> tuple[np.ndarray, np.ndarray]:
        clusters, labels = np.unique(assignments, return_inverse=True)
        dists = np.stack(
            [
                ((vectors - vectors[labels == i].mean(axis=0)) ** 2).sum(axis=1)
                for i in range(len(clusters))
            ]
        )
        return dists[labels, np.arange(len(vectors))], dists.min(axis=0)

    assigned_dists, nearest_dists = compute_centroid_distances([row[1] for row in rows])
    assert {row[1] for row in rows} <= set(range(17))
    assert [row[2] for row in rows] == pytest.approx(assigned_dists, abs=1e-9)
    assert np.mean(assigned_dists <= nearest_dists + 1e-12) >= 0.97
    assert (
        assigned_dists.sum()
        <= 1.03
        * compute_centroid_distances([row.category for row in articles])[0].sum()
    )
    assert_deterministic(
        [(article.embedding, row[1]) for article, row in zip(articles, rows)]
    )


def test_topic_clusters_converge_with_inertia_comparable_to_categories(spark, data_dir):
    check_topics(spark, data_dir)


def test_streamed_predictions_cover_each_valid_message(spark, data_dir):
    sql = f"""WITH {ARTICLES} SELECT seq, if(category_reply IN ({CATEGORY_LITERALS}), category_reply, NULL), content
              FROM articles LEFT JOIN model_replies USING (seq) WHERE is_valid"""
    expected = sorted(run_sql(data_dir, sql)[1])
    rows = sorted(collect_rows(streams.stream_category_scoring(spark, data_dir)))
    assert [(seq, hosted) for seq, _, hosted in rows] == [row[:2] for row in expected]
    assert {row[1] for row in rows} <= set(CATEGORIES)
    assert_deterministic([(message[2], row[1]) for message, row in zip(expected, rows)])


def test_text_classifier_accuracy(spark, large):
    assert (
        held_out_accuracy(collect_rows(learning.category_text_model(spark, large)))
        >= 0.75
    )


def test_embedding_classifier_accuracy(spark, large):
    assert (
        held_out_accuracy(collect_rows(learning.category_embedding_model(spark, large)))
        >= 0.75
    )


def test_streamed_predictions_agree_with_hosted_model(spark, large):
    rows = collect_rows(streams.stream_category_scoring(spark, large))
    assert (
        np.mean([predicted == hosted for _, predicted, hosted in rows if hosted])
        >= 0.75
    )


def test_keyword_model_outperforms_term_frequency_baseline(spark, large):
    held_out = [
        row
        for row in plain.table(large, "article_store")
        if row.write_date >= TEST_START_DATE
    ]
    baseline_hits = sum(
        len(
            set(plain.frequent_terms(row.content))
            & {k.lower() for k in plain.clean_keywords(row.keywords)}
        )
        for row in held_out
    )
    assert (
        learning.keyword_model(spark, large).filter("is_hit").count()
        >= 1.15 * baseline_hits
    )


def test_learned_embeddings_cluster_by_category(spark, large):
    category_by_id = {
        row.id: row.category for row in plain.table(large, "article_store")
    }
    embedded = [
        row
        for row in collect_rows(learning.embedding_text_model(spark, large))
        if any(row[1])
    ]
    assert len(embedded) >= 0.95 * len(category_by_id)
    labelled = [
        (category_by_id[id], vector)
        for id, vector in embedded
        if category_by_id[id] in CATEGORIES
    ]
    labels, vectors = map(np.array, zip(*labelled))
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -2)
    assert np.mean(labels[similarities.argmax(axis=1)] == labels) >= 0.6


def test_topic_clusters_on_large_sample(spark, large):
    check_topics(spark, large)
