"""Queries for model input preparation and enrichment that requires no training."""

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions.text import model_input, extract_model_terms, word_count
from newsflow.jobs.replies import collect_responses
from newsflow.models.byte_pairs import truncate_to_tokens
from newsflow.models.hook import LeadWordsModel, Model, apply_model
from newsflow.models.hosted import CATEGORY_PROMPT, KEYWORD_PROMPT, HostedModel
from newsflow.models.lexicon import Lexicon
from newsflow.models.term_weights import (
    extract_tfidf_keywords,
    most_frequent_terms,
    sparse_hashed_embedding,
)
from newsflow.models.textrank import textrank_keywords
from newsflow.operators.enrichment import summarize_call_health
from newsflow.operators.messages import to_articles
from newsflow.queries.ingest import read_messages
from newsflow.queries.workspace import STORED_EMBEDDING_SIZE, Workspace
from newsflow.rules import EMBEDDING_SIZE, MODEL_INPUT_TOKENS
from newsflow.sources import layouts
from newsflow.sources.dataset import read_table
from newsflow.sources.folder import Folder
from newsflow.sources.recorder import RecordingSession, read_recorded_texts


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_store", spread=True)


def token_truncate_words(
    spark: SparkSession, data_dir: str, limit: int = MODEL_INPUT_TOKENS
) -> DataFrame:
    """Truncate each article's model input to ``limit`` word tokens, leaving the stored text unchanged."""
    articles_df = read_texts(spark, data_dir).withColumn(
        "tokens", word_count(F.col("content"))
    )
    is_truncated = (F.col("tokens") > limit).alias("truncated")
    return articles_df.select(
        "id",
        "tokens",
        is_truncated,
        model_input(F.col("content"), limit).alias("model_input"),
    )


def token_truncate_bpe(
    spark: SparkSession, data_dir: str, limit: int = MODEL_INPUT_TOKENS
) -> DataFrame:
    """Truncate each article's model input to ``limit`` BPE tokens, matching a hosted model's tokenization."""
    return truncate_to_tokens(
        read_texts(spark, data_dir), read_table(spark, data_dir, "token_ranks"), limit
    )


def classify_category_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each article into one category using a weighted lexicon."""
    return Lexicon(read_table(spark, data_dir, "category_terms")).classify(
        read_texts(spark, data_dir), "id"
    )


def extract_keywords_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's five most frequent terms as keywords."""
    top_terms = most_frequent_terms(extract_model_terms(F.col("content")))
    exploded_df = read_texts(spark, data_dir).select(
        "id", F.posexplode(top_terms).alias("place", "item")
    )
    return exploded_df.selectExpr(
        "id", "place + 1 AS rank", "item.term AS keyword", "item.occurrences"
    )


def extract_keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's top five terms by TF-IDF, which keeps common words out of reports."""
    return extract_tfidf_keywords(read_texts(spark, data_dir))


def extract_keywords_textrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's top five terms by running TextRank on its term adjacency graph."""
    return textrank_keywords(read_texts(spark, data_dir))


def embed_text_hashed(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Embed each article in ``size`` dimensions using feature hashing and return the nonzero entries."""
    sparse_vector = sparse_hashed_embedding(extract_model_terms(F.col("content")), size)
    return read_texts(spark, data_dir).select("id", F.inline(sparse_vector))


def model_hook_apply(
    spark: SparkSession, data_dir: str, new_model: Callable[[], Model] = LeadWordsModel
) -> DataFrame:
    """Apply a custom model to all articles. Exceptions are captured per row in the ``error`` column."""
    return apply_model(read_texts(spark, data_dir), "id", new_model)


def hosted_model_enrich(
    spark: SparkSession, data_dir: str, model: HostedModel | None = None
) -> DataFrame:
    """Request each message's category, keywords and embedding from a hosted model and store the raw responses.

    Defaults to the model configured in the session. If none is configured, every call is recorded as failed.
    """
    replies_table = Workspace(spark, data_dir).table(layouts.REPLIES)
    model = model or HostedModel.from_session(
        spark, read_table(spark, data_dir, "token_ranks")
    )
    replies_table.append(model.ask(to_articles(read_messages(spark, data_dir))))
    return replies_table.read()


def hosted_model_requests(
    spark: SparkSession, data_dir: str, **model_kwargs: Any
) -> DataFrame:
    """Dry-run the hosted model and return the requests it would send, with token and message counts.

    Each distinct text is sent once per enrichment task. ``model_kwargs`` are passed to ``HostedModel``.
    """
    workspace = Workspace(spark, data_dir)
    vocabulary_df = read_table(spark, data_dir, "token_ranks")
    inputs_table = workspace.table(layouts.MODEL_INPUTS)
    recording_uri = Folder(spark, workspace.path("received")).uri()
    dry_run_kwargs = {
        "vocabulary": vocabulary_df,
        "new_session": partial(RecordingSession, recording_uri),
    }
    model = HostedModel(
        "recorder", "chat", "embedding", **dry_run_kwargs | model_kwargs
    )
    collect_responses(
        to_articles(read_messages(spark, data_dir)),
        model,
        inputs_table,
        workspace.table(layouts.MODEL_ANSWERS),
    )

    instruction = F.col("instruction")
    task = F.when(instruction == CATEGORY_PROMPT, "category").when(
        instruction == KEYWORD_PROMPT, "keywords"
    )
    key_columns = {"task": task.otherwise("embedding"), "digest": F.sha2("text", 256)}
    # Deduplicate because a Spark task retried after executor loss records its requests twice.
    requests_df = (
        read_recorded_texts(spark, recording_uri)
        .withColumns(key_columns)
        .dropDuplicates(list(key_columns))
    )
    input_stats_df = (
        inputs_table.read()
        .groupBy("digest")
        .agg(
            F.min("seq").alias("seq"),
            F.count("*").alias("messages"),
            F.min_by("input_tokens", "seq").alias("input_tokens"),
        )
    )
    joined_df = requests_df.join(input_stats_df, "digest").withColumnRenamed(
        "text", "model_input"
    )
    return joined_df.select(
        "seq", "task", "model_input", "messages", "input_tokens", "reply_limit"
    )


def model_call_health(
    spark: SparkSession, data_dir: str, embedding_size: int = STORED_EMBEDDING_SIZE
) -> DataFrame:
    """Count failed calls and malformed responses per day for each of the three enrichment tasks."""
    return summarize_call_health(
        read_table(spark, data_dir, "model_replies"), embedding_size
    )
