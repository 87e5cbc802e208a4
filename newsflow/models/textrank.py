"""TextRank keyword extraction over each article's graph of adjacent terms (Mihalcea and Tarau, 2004)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.text import extract_model_terms
from newsflow.rules import KEYWORDS_PER_ARTICLE

_DAMPING = 0.85
# The error shrinks by the damping factor per iteration. A fixed count keeps scores independent of other articles.
_ITERATIONS = 80


def textrank_keywords(
    articles: DataFrame, size: int = KEYWORDS_PER_ARTICLE
) -> DataFrame:
    """Return the top ``size`` keywords per article as ``(id, rank, keyword, score)``.

    Each graph is small, so a task scores a whole batch of them at once.
    """
    tokenized = articles.select(
        "id", extract_model_terms(F.col("content")).alias("terms")
    )
    return tokenized.mapInArrow(
        lambda batches: (_extract_top_terms(batch, size) for batch in batches),
        "id bigint, rank int, keyword string, score double",
    )


def _extract_top_terms(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    tokens = batch["terms"].flatten()
    article = pc.list_parent_indices(batch["terms"]).to_numpy()
    encoded = tokens.dictionary_encode()
    term = (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )
    _, first_occurrence, node = np.unique(
        article * (len(tokens) + 1) + term, return_index=True, return_inverse=True
    )
    is_edge = (article[1:] == article[:-1]) & (node[1:] != node[:-1])
    score = _compute_textrank_scores(
        node[:-1][is_edge], node[1:][is_edge], len(first_occurrence)
    )

    node_article = article[first_occurrence]
    rank = (
        np.arange(len(node_article)) - np.searchsorted(node_article, node_article) + 1
    )
    top_nodes = np.lexsort((-score, node_article))[rank <= size]
    return pa.record_batch(
        {
            "id": batch["id"].take(node_article[top_nodes]),
            "rank": rank[rank <= size].astype(np.int32),
            "keyword": tokens.take(first_occurrence[top_nodes]),
            "score": score[top_nodes],
        }
    )


def _compute_textrank_scores(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    edge_keys = np.sort(
        np.concatenate([left * num_nodes + right, right * num_nodes + left])
    )
    target, source = np.divmod(
        edge_keys[np.diff(edge_keys, prepend=-1) != 0], max(num_nodes, 1)
    )
    out_weight = _DAMPING / np.maximum(np.bincount(source, minlength=num_nodes), 1)
    score = np.ones(num_nodes)
    for _ in range(_ITERATIONS):
        score = (
            1 - _DAMPING + np.bincount(target, (score * out_weight)[source], num_nodes)
        )
    return score
