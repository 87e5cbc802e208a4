"""Client for a hosted language model that serves the common ``/chat/completions`` and ``/embeddings`` endpoints."""

import logging
import os
import random
import time
from collections.abc import Callable, Iterator
from contextlib import closing, suppress
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsflow.functions.batches import slice_by_text_size
from newsflow.functions.times import local_now
from newsflow.models.byte_pairs import truncate_to_tokens
from newsflow.models.hook import BatchModel, attempt, to_batch_model
from newsflow.operators.enrichment import parse_replies
from newsflow.plans.joins import lookup_join
from newsflow.plans.ranking import last_per_key
from newsflow.plans.staging import materialize, task_count
from newsflow.rules import CATEGORIES, KEYWORDS_PER_ARTICLE, MODEL_INPUT_TOKENS
from newsflow.schemas import MODEL_ANSWERS, TOKEN_RANKS
from newsflow.sources.dataset import read_rows
from newsflow.sources.web import create_http_session

log = logging.getLogger(__name__)

CATEGORY_PROMPT = f"Name the category of the news article. Answer with just one of these: {', '.join(CATEGORIES)}"
KEYWORD_PROMPT = (
    f"List the {KEYWORDS_PER_ARTICLE} most important keywords of the news article, in its own language, "
    "separated by commas. Answer with nothing else."
)
TASKS = ("category", "keywords", "embedding")
_MAX_BACKOFF_SECONDS = 60
# Transient HTTP errors that do not indicate a bad request: timeouts, rate limits and server errors.
_RETRYABLE_STATUSES = frozenset((408, 429, *range(500, 600)))


@dataclass(frozen=True)
class HostedModel:
    """Client that requests the category, keywords and embedding of each distinct text. Calls fail independently.

    Executors read the API key from the environment variable named by ``key_variable``, keeping it out of query plans
    and logs. ``connections`` limits concurrent requests, and one request embeds up to ``embedding_batch`` texts.

    Text is truncated to ``input_tokens`` tokens using the model's ``vocabulary``. Without a vocabulary, each byte
    counts as one token, which truncates more than necessary but stays within the limit for any model.

    The store rejects articles without an embedding, so rate limits, server errors and connection errors are retried
    up to ``retries`` times before the call is recorded as failed.
    """

    base_url: str
    chat_model: str
    embedding_model: str
    key_variable: str = "NEWSFLOW_MODEL_KEY"
    timeout_seconds: float = 60.0
    retries: int = 2
    retry_seconds: float = 0.5
    connections: int | None = None
    vocabulary: DataFrame | None = None
    input_tokens: int = MODEL_INPUT_TOKENS
    category_reply_tokens: int | None = None
    keyword_reply_tokens: int | None = 100
    embedding_batch: int = 32
    new_session: Callable[[], Any] = create_http_session

    @classmethod
    def from_session(
        cls, spark: SparkSession, vocabulary: DataFrame | None = None
    ) -> "HostedModel":
        """Build a client from ``spark.newsflow.model.url``, ``.chat``, ``.embedding`` and ``.vocabulary`` (a path)."""
        url, chat, embedding, path = (
            spark.conf.get(f"spark.newsflow.model.{name}", "")
            for name in ("url", "chat", "embedding", "vocabulary")
        )
        if not url:
            log.warning(
                "spark.newsflow.model.url is not set, so every model call will be recorded as failed."
            )
        return cls(
            url,
            chat,
            embedding,
            vocabulary=read_rows(spark, path, TOKEN_RANKS) if path else vocabulary,
        )

    def __call__(self, articles: DataFrame) -> DataFrame:
        articles = materialize(articles)
        return parse_replies(
            articles.join(self.ask(articles).drop("replied_at", "errors"), "seq")
        )

    def ask(self, articles: DataFrame) -> DataFrame:
        """Return the raw replies for each ``seq``. A failed call produces a null reply and a message in ``errors``.

        The replies are materialized, so later actions do not repeat the API calls.
        """
        inputs = materialize(self.inputs(articles))
        replies = pivot_replies(materialize(self.send(build_requests(inputs))))
        return lookup_join(
            inputs.select("seq", "digest"), replies, "digest", spread_by="seq"
        ).drop("digest")

    def inputs(self, articles: DataFrame) -> DataFrame:
        """Return ``(seq, model_input, input_tokens, digest)`` for each article. Identical inputs share a digest."""
        vocabulary = self.vocabulary or articles.sparkSession.createDataFrame(
            [], TOKEN_RANKS
        ).limit(0)
        return truncate_to_tokens(
            articles.selectExpr("seq AS id", "content"), vocabulary, self.input_tokens
        ).select(
            F.col("id").alias("seq"),
            "model_input",
            F.least("tokens", F.lit(self.input_tokens)).alias("input_tokens"),
            F.sha2("model_input", 256).alias("digest"),
        )

    def send(self, requests: DataFrame) -> DataFrame:
        """Send the requests from ``build_requests``. Every action resends them, so write or materialize the result."""
        partitioned = requests.repartition(
            self.connections or task_count(requests.sparkSession), "digest"
        )
        # Drop the vocabulary from the task closure, because a DataFrame cannot be serialized.
        model = replace(self, vocabulary=None)
        arrow_schema = to_arrow_schema(StructType.fromDDL(MODEL_ANSWERS))
        return partitioned.mapInArrow(
            lambda batches: model._answer(batches, arrow_schema), MODEL_ANSWERS
        )

    def _answer(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.new_session()) as session:
            models = self._connect(session)
            for batch, task in ((batch, task) for batch in batches for task in TASKS):
                column, size = (
                    ("embedding", self.embedding_batch)
                    if task == "embedding"
                    else ("reply", 1)
                )
                for chunk in slice_by_text_size(
                    batch.filter(pc.equal(batch["task"], task)), "model_input", size
                ):
                    results = attempt(
                        models[task],
                        chunk["model_input"].to_pylist(),
                        schema.field(column).type,
                        size,
                    )
                    rows = [
                        {
                            "digest": digest,
                            "task": task,
                            "replied_at": local_now(),
                            column: reply,
                            "error": error,
                        }
                        for digest, (reply, error) in zip(
                            chunk["digest"].to_pylist(), results
                        )
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    def _send(self, request: Callable[[], Any]) -> Any:
        """Send a request, retrying transient errors with exponential backoff. Jitter staggers retries across tasks."""
        for attempt in range(self.retries):
            delay = self.retry_seconds * 2**attempt
            with suppress(OSError):
                response = request()
                if response.status_code not in _RETRYABLE_STATUSES:
                    return response
                retry_after = response.headers.get("Retry-After", "")
                delay = (
                    max(delay, int(retry_after)) if retry_after.isdecimal() else delay
                )
            time.sleep(min(delay, _MAX_BACKOFF_SECONDS) * random.uniform(1, 1.5))
        return request()

    def _connect(self, session: Any) -> dict[str, BatchModel]:
        """Configure session authentication and return a batch model for each of ``TASKS``."""
        if self.key_variable in os.environ:
            session.headers["Authorization"] = (
                f"Bearer {os.environ[self.key_variable].strip()}"
            )

        def post(endpoint: str, **payload: Any) -> dict:
            if not self.base_url:
                raise ConnectionError("no model url is set")
            url = f"{self.base_url.rstrip('/')}/{endpoint}"
            response = self._send(
                lambda: session.post(url, json=payload, timeout=self.timeout_seconds)
            )
            response.raise_for_status()
            return response.json()

        def chat(prompt: str, text: str, max_tokens: int | None) -> str:
            messages = [
                {"role": "system", "content": prompt},
                {"role": "user", "content": text},
            ]
            options = {} if max_tokens is None else {"max_tokens": max_tokens}
            response = post(
                "chat/completions", model=self.chat_model, messages=messages, **options
            )
            return response["choices"][0]["message"]["content"]

        def embed(texts: list[str]) -> list[list[float]]:
            vectors = post("embeddings", model=self.embedding_model, input=texts)[
                "data"
            ]
            return [
                vector["embedding"]
                for vector in sorted(vectors, key=lambda vector: vector.get("index", 0))
            ]

        return {
            "category": to_batch_model(
                lambda text: chat(CATEGORY_PROMPT, text, self.category_reply_tokens)
            ),
            "keywords": to_batch_model(
                lambda text: chat(KEYWORD_PROMPT, text, self.keyword_reply_tokens)
            ),
            "embedding": embed,
        }


def build_requests(inputs: DataFrame) -> DataFrame:
    """Deduplicate the inputs and return one ``(digest, model_input, task)`` row per input for each of ``TASKS``."""
    texts = inputs.select("digest", "model_input").dropDuplicates(["digest"])
    return texts.withColumn("task", F.explode(F.lit(list(TASKS))))


def pivot_replies(replies: DataFrame) -> DataFrame:
    """Pivot to one row per ``digest`` with the three replies and the latest ``errors`` of tasks without a reply."""
    attempts = replies.withColumn("answered", F.isnull("error"))
    return (
        last_per_key(attempts, ["digest", "task"], ["answered", "replied_at"])
        .groupBy("digest")
        .agg(
            F.max("replied_at").alias("replied_at"),
            F.max(F.when(F.col("task") == "category", F.col("reply"))).alias(
                "category_reply"
            ),
            F.max(F.when(F.col("task") == "keywords", F.col("reply"))).alias(
                "keyword_reply"
            ),
            F.first("embedding", ignorenulls=True).alias("embedding"),
            F.sort_array(F.collect_list(F.concat("task", F.lit(": "), "error"))).alias(
                "errors"
            ),
        )
    )
