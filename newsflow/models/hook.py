"""Inference on article text with any Python model, with per-record error isolation."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from newsflow.functions.text import model_input

Model = Callable[[str], Any]
BatchModel = Callable[[list[str]], Sequence[Any]]
# (reply, None) on success, or (None, error message) on failure.
CallResult = tuple[pa.Scalar | None, str | None]


def apply_model(
    articles: DataFrame,
    key: str,
    model_factory: Callable[[], Model | BatchModel],
    reply_type: str = "string",
    batch_size: int | None = None,
) -> DataFrame:
    """Call a model on each article and return ``(key, reply, error)``. ``model_factory`` runs once per task.

    If ``batch_size`` is set, the model must accept a list of up to that many texts and return one reply per text.
    """
    schema = (
        StructType([articles.schema[key]])
        .add("reply", DataType.fromDDL(reply_type))
        .add("error", "string")
    )
    arrow_schema = to_arrow_schema(schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_factory() if batch_size else to_batch_model(model_factory())
        for batch in batches:
            results = attempt(
                model,
                batch["text"].to_pylist(),
                arrow_schema.field("reply").type,
                batch_size or 1,
            )
            yield pa.record_batch([batch[key], *zip(*results)], arrow_schema)

    return articles.select(
        key, model_input(F.coalesce("content", F.lit(""))).alias("text")
    ).mapInArrow(predict, schema)


def to_batch_model(model: Model) -> BatchModel:
    return lambda texts: [model(text) for text in texts]


def attempt(
    model: BatchModel, texts: list[str], reply_type: pa.DataType, batch_size: int
) -> Iterator[CallResult]:
    """Yield ``(reply, error)`` for each text. A failed batch is retried one text at a time to isolate bad records."""
    for start in range(0, len(texts), batch_size):
        batch = texts[start : start + batch_size]
        try:
            replies = [
                pa.scalar(reply, reply_type)
                for _, reply in zip(batch, model(batch), strict=True)
            ]
        except Exception as error:
            failure = [(None, str(error) or type(error).__name__)]
            yield from (
                attempt(model, batch, reply_type, 1) if len(batch) > 1 else failure
            )
        else:
            yield from (
                (reply, None) if reply.is_valid else (None, "no answer")
                for reply in replies
            )


class LeadWordsModel:
    """Example model that returns the first five words of a text and raises on empty or oversized input."""

    max_characters = 10_000

    def __call__(self, text: str) -> str:
        words = text.split(maxsplit=5)[:5]
        if not words:
            raise ValueError("empty input")
        if len(text) > self.max_characters:
            raise TimeoutError("timeout")
        return ", ".join(words)
