"""Queries that train models on the store to replace hosted model calls. Each model is saved and reloaded before use."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.vectors import is_valid_vector
from newsflow.jobs.ingest import ingest
from newsflow.models.embedding_classifier import EmbeddingClassifier
from newsflow.models.evaluation import accuracy, with_train_test_split, written_before
from newsflow.models.keyword_picker import KeywordPicker, with_known_keywords
from newsflow.models.text_classifier import TextClassifier
from newsflow.models.text_embedder import TextEmbedder
from newsflow.models.topics import find_topics
from newsflow.models.trained import TrainedModels
from newsflow.plans.staging import materialize
from newsflow.queries.analytics import read_store
from newsflow.queries.enrichment import read_texts
from newsflow.queries.ingest import read_loaded_articles, read_messages
from newsflow.queries.workspace import STORED_EMBEDDING_SIZE, TEST_START_DATE, Workspace

log = logging.getLogger(__name__)


def category_text_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train a text classifier on articles before ``test_from``, classify all articles and report test accuracy."""
    model_path = Workspace(spark, data_dir).path("model")
    articles = with_train_test_split(read_texts(spark, data_dir), test_from)
    TextClassifier.fit(articles.filter(F.col("subset") == "train")).save(model_path)
    predicted = TextClassifier.load(spark, model_path).predict(articles, "id")
    predictions = materialize(
        articles.select("id", "subset", "category").join(predicted, "id")
    )
    accuracy(predictions).write.parquet(f"{model_path}/accuracy")
    for row in sorted(spark.read.parquet(f"{model_path}/accuracy").collect()):
        log.info(
            "Test accuracy for %s: %.3f over %d articles",
            row.category,
            row.accuracy,
            row.articles,
        )
    return predictions


def category_embedding_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_START_DATE,
    embedding_size: int = STORED_EMBEDDING_SIZE,
) -> DataFrame:
    """Train on articles before ``test_from`` and predict categories from all valid embeddings, saving a model call."""
    model_path = Workspace(spark, data_dir).path("model")
    valid_articles = read_store(spark, data_dir).filter(
        is_valid_vector(F.col("embedding"), embedding_size)
    )
    articles = with_train_test_split(valid_articles, test_from).select(
        "id", "subset", "category", "embedding"
    )
    EmbeddingClassifier.fit(articles.filter(F.col("subset") == "train")).save(
        spark, model_path
    )
    return (
        EmbeddingClassifier.load(spark, model_path).predict(articles).drop("embedding")
    )


def keyword_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Train on articles before ``test_from``, predict five keywords per test article and flag the correct ones."""
    model_path = Workspace(spark, data_dir).path("model")
    articles = read_texts(spark, data_dir)
    KeywordPicker.fit(articles.filter(written_before(test_from))).save(model_path)
    test_set = articles.filter(~written_before(test_from))
    predictions = (
        KeywordPicker.load(spark, model_path)
        .pick(test_set, "id")
        .join(with_known_keywords(test_set), "id")
    )
    return predictions.select(
        "id",
        "rank",
        "keyword",
        F.array_contains("known", F.col("keyword")).alias("is_hit"),
    )


def embedding_text_model(
    spark: SparkSession, data_dir: str, size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Train a ``size``-dimensional embedding model on the stored article text only, then embed every article."""
    model_path = Workspace(spark, data_dir).path("model")
    articles = read_texts(spark, data_dir)
    TextEmbedder.fit(articles, size).save(spark, model_path)
    return TextEmbedder.load(spark, model_path).embed(articles, "id")


def ingest_messages_trained(
    spark: SparkSession, data_dir: str, size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Train all three models on the store, use them to ingest the messages and return the new store rows."""
    workspace = Workspace(spark, data_dir)
    TrainedModels.fit(read_texts(spark, data_dir), size).save(
        spark, workspace.path("models")
    )
    sinks = workspace.copy_sinks(size)
    ingest(
        read_messages(spark, data_dir),
        TrainedModels.load(spark, workspace.path("models")),
        sinks,
    )
    return read_loaded_articles(sinks).select(
        "url", "seq", "id", "category", "keywords", "embedding"
    )


def topic_clusters(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Cluster the stored embeddings into topics to cross-check the fixed categories, and save the centroids."""
    topics = find_topics(read_store(spark, data_dir), embedding_size)
    topics.centres.write.parquet(Workspace(spark, data_dir).path("centres"))
    return topics.members
