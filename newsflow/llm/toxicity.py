"""Toxicity scoring with a bidirectional recurrent network over characters and words.

Spark draws a bounded sample of the labelled documents, ``toxicity_model`` is fitted on it, and the fixed-size model is
broadcast to score all windows of all documents in one pass without a shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm import toxicity_model
from newsflow.llm.corpus import (
    map_text_batches,
    deduplicate_by_id,
    share,
    stage,
    select_texts,
)
from newsflow.llm.toxicity_model import ToxicityModel


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 16 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    The stratified sample is capped at ``max_documents`` whole texts and ``max_bytes`` of text, with half of each budget
    per class. Documents are sampled by a hash of the id, and the scores are corrected for the true class priors.

    Null labels and labels without a matching document are ignored, and conflicting labels resolve to toxic. Documents
    are deduplicated with ``deduplicate_by_id``. If either class has no examples, every text gets the same score: the
    smoothed fraction of toxic examples.
    """
    texts_df = select_texts(deduplicate_by_id(documents))
    labelled_df = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .dropna()
    )
    labelled_df = stage(
        labelled_df.join(texts_df, "doc_id", "left_semi").withColumn(
            "draw", F.xxhash64("doc_id", F.lit(seed))
        )
    )
    clean_df, toxic_df = (
        labelled_df.filter(condition).orderBy("draw").limit(max_documents // 2)
        for condition in ("NOT toxic", "toxic")
    )
    candidates_df = stage(
        texts_df.join(F.broadcast(clean_df.union(toxic_df)), "doc_id").withColumn(
            "bytes", F.octet_length("text")
        )
    )

    byte_budget = dict.fromkeys((False, True), max_bytes // 2)
    over_budget_ids = []
    for row in sorted(
        candidates_df.select("draw", "doc_id", "toxic", "bytes").collect()
    ):
        if row.bytes <= byte_budget[row.toxic]:
            byte_budget[row.toxic] -= row.bytes
        else:
            over_budget_ids.append(row.doc_id)
    excluded_df = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(over_budget_ids, pa.int64())})
    )
    sample = (
        candidates_df.join(F.broadcast(excluded_df), "doc_id", "left_anti")
        .toArrow()
        .sort_by("draw")
    )

    is_toxic = sample["toxic"].to_numpy().astype(bool)
    model = toxicity_model.fit(sample["text"].combine_chunks(), is_toxic, seed=seed)
    class_counts = dict(labelled_df.groupBy("toxic").count().collect())
    if 0 < is_toxic.sum() < len(is_toxic):
        model.weights["output_bias"] += math.log(
            class_counts[True]
            / is_toxic.sum()
            * (~is_toxic).sum()
            / class_counts[False]
        )
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row: the maximum toxicity probability over the text's overlapping windows.

    The score depends only on the text. Null text is treated as empty and scored as one empty window. Duplicate rows and
    rows with a null id are each scored. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = share(documents.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "score": np.round(broadcast_model.value.score(batch["text"]), 6),
        }

    return map_text_batches(
        select_texts(documents), score_batch, "doc_id bigint, score double", size=2**21
    )
