"""Tests for the models on a small synthetic store: basic predictions and save/load round trips."""

from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from newsflow.models import text_embedder
from newsflow.models.embedding_classifier import EmbeddingClassifier
from newsflow.models.evaluation import accuracy
from newsflow.models.offline import OfflineModels
from newsflow.models.text_classifier import TextClassifier
from newsflow.models.text_embedder import TextEmbedder
from newsflow.models.topics import find_topics
from newsflow.models.trained import TrainedModels
from newsflow.sources.dataset import read_table
from tests.support.builders import article, vector, write_dataset
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    economy = [
        article(id, content="오늘 오늘 증시 금리", keywords=[" 증시"])
        for id in range(6)
    ]
    sport_fields = {
        "content": "오늘 오늘 야구",
        "category": "스포츠",
        "keywords": ["야구"],
        "embedding": vector(0, 1),
    }
    sport = [article(id, **sport_fields) for id in range(6, 10)]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("store"), article_store=economy + sport
    )
    return read_table(spark, data_dir, "article_store")


def test_trained_models_enrich_new_text_before_and_after_reload(spark, store, tmp_path):
    models = TrainedModels.fit(store, embedding_size=8)
    texts = spark.createDataFrame(
        [(1, "오늘 야구 오늘"), (2, ""), (3, "unseen")], "seq bigint, content string"
    )
    sport, empty, unseen = models(texts).orderBy("seq").collect()
    assert (sport.category, sport.keywords, len(sport.embedding)) == (
        "스포츠",
        ["야구", "오늘"],
        8,
    )
    assert (empty.category, empty.keywords, empty.embedding) == ("경제", [], [0.0] * 8)
    assert (unseen.keywords, unseen.embedding) == (["unseen"], [0.0] * 8)
    models.save(spark, str(tmp_path))
    assert_same_rows(TrainedModels.load(spark, str(tmp_path))(texts), models(texts))


def test_embedding_classifier_save_load_round_trip(spark, store, tmp_path):
    classifier = EmbeddingClassifier.fit(store)
    classifier.save(spark, str(tmp_path))
    assert classifier.predict(store).filter("predicted != category").isEmpty()
    assert_same_rows(
        EmbeddingClassifier.load(spark, str(tmp_path)).predict(store),
        classifier.predict(store),
    )


@pytest.mark.parametrize(
    ("rows", "label", "confidence"),
    [("false", "미분류", 0.0), ("id > 5", "스포츠", 1.0)],
)
def test_classifiers_with_fewer_than_two_labels(store, rows, label, confidence):
    text_predictions = TextClassifier.fit(store.filter(rows)).predict(store, "id")
    assert_same_rows(text_predictions.select("predicted").distinct(), [(label,)])
    embedding_predictions = (
        EmbeddingClassifier.fit(store.filter(rows))
        .predict(store)
        .select("predicted", "confidence")
    )
    assert_same_rows(embedding_predictions.distinct(), [(label, confidence)])


def test_embedder_with_empty_vocabulary_returns_zero_vectors(store):
    assert (
        TextEmbedder.fit(store.limit(1), 4).embed(store, "id").first().embedding
        == [0.0] * 4
    )


@pytest.mark.parametrize("size", [64, 1536])
def test_embedder_keeps_all_terms_shared_by_two_articles(spark, size):
    shared = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)][:6000]
    texts = [
        (id, " ".join([*shared[id // 2 :: 30], f"only{shared[id]}"]))
        for id in range(60)
    ]
    embedder = TextEmbedder.fit(
        spark.createDataFrame(texts, "id bigint, content string").coalesce(1), size
    )
    assert_same_rows(
        embedder.terms.filter("exists(vector, x -> x != 0)").select("term"),
        [(term,) for term in shared],
    )


def test_short_articles_share_term_vectors_and_match_small_block_embeddings(
    spark, monkeypatch
):
    content_expr = "concat(repeat('aa ', int(id % 3)), 'b', chr(97 + id % 7), ' c', chr(97 + id % 11 % 4)) AS content"
    texts = spark.range(5000, numPartitions=1).selectExpr("id", content_expr)
    posting_counts = []
    original_per_block = text_embedder._per_block

    def spy_per_block(postings, *args):
        posting_counts.append(postings.count())
        return original_per_block(postings, *args)

    def compute_similarities() -> np.ndarray:
        rows = (
            TextEmbedder.fit(texts, 4, passes=1)
            .embed(texts, "id")
            .filter("id % 100 = 0")
            .collect()
        )
        vectors = np.array([row.embedding for row in sorted(rows)])
        return vectors @ vectors.T

    monkeypatch.setattr(text_embedder, "_per_block", spy_per_block)
    single_block_similarities = compute_similarities()
    assert posting_counts == [12, 12]
    monkeypatch.setattr(text_embedder, "_NUMBERS_PER_BLOCK", 1)
    assert compute_similarities() == pytest.approx(single_block_similarities, abs=1e-4)
    assert posting_counts[2:] == [36, 36]


def test_offline_models_return_full_size_embedding_for_every_article(spark):
    texts = spark.createDataFrame(
        [(1, ""), (2, "증시 증시 금리")], "seq bigint, content string"
    )
    empty, non_empty = OfflineModels()(texts).orderBy("seq").collect()
    assert (empty.keywords, empty.embedding) == ([], [0.0] * 1536)
    assert (non_empty.keywords, len(non_empty.embedding)) == (["증시", "금리"], 1536)
    assert sum(value**2 for value in non_empty.embedding) == pytest.approx(1)


def test_fewer_distinct_vectors_than_topics(store):
    topics = find_topics(store, 64)
    assert topics.centres.count() == 2
    assert {row.distance for row in topics.members.collect()} == {0.0}


def test_accuracy_is_reported_per_label_and_overall(spark):
    rows = [
        ("test", "경제", "경제"),
        ("test", "경제", "정치"),
        ("test", "정치", "경제"),
        ("train", "정치", "정치"),
    ]
    report = accuracy(
        spark.createDataFrame(rows, "subset string, category string, predicted string")
    )
    assert_same_rows(report, [("경제", 2, 0.5), ("정치", 1, 0.0), ("*", 3, 1 / 3)])
