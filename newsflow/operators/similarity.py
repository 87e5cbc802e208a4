"""Exact nearest neighbour search and story clustering by embedding cosine similarity within a time window."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.matrices import to_matrix, normalize_rows
from newsflow.functions.text import clean_keywords
from newsflow.functions.times import timedelta_to_micros, to_micros
from newsflow.functions.vectors import is_nonzero_vector
from newsflow.operators.copies import (
    search_with_capped_duplicates,
    split_redundant_duplicates,
)
from newsflow.operators.graph import connected_components, to_star_edges
from newsflow.plans.joins import lookup_join
from newsflow.plans.ranking import top_k_per_key
from newsflow.plans.tiles import max_rows_per_block, tile_by_time
from newsflow.rules import EMBEDDING_SIZE

NEIGHBOUR_SCHEMA = "id bigint, related_id bigint, similarity double"

# Larger than the floating-point error of a cosine, but smaller than the typical effect of changing a stored value.
_ROUNDING_TOLERANCE = 1e-14


def find_recent_neighbours(
    articles: DataFrame,
    embedding_size: int = EMBEDDING_SIZE,
    size: int = 5,
    lookback: timedelta = timedelta(hours=72),
    max_block_size: int | None = None,
) -> DataFrame:
    """Return each article's ``size`` nearest neighbours in its category, written up to ``lookback`` before it."""
    block_size = max_block_size or max_rows_per_block(embedding_size)
    window_micros = timedelta_to_micros(lookback)

    def score_tile(
        queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        queries, candidates, pair_mask = _prune_to_time_window(
            queries, candidates, window_micros
        )
        return top_k_in_tile(queries, candidates, embedding_size, size, pair_mask)

    def search(df: DataFrame) -> DataFrame:
        return rank_neighbours(
            tile_by_time(df, lookback, block_size).score(score_tile, NEIGHBOUR_SCHEMA),
            size,
        )

    vectors = _filter_usable_embeddings(articles, embedding_size).select(
        "id", F.col("category").alias("group"), "at", "embedding"
    )
    return search_with_capped_duplicates(vectors, size, search)


def cluster_stories(
    articles: DataFrame,
    embedding_size: int = EMBEDDING_SIZE,
    min_similarity: float = 0.8,
    max_gap: timedelta = timedelta(hours=48),
    max_block_size: int | None = None,
) -> DataFrame:
    """Cluster articles into stories, the connected components of a similarity graph.

    An edge joins two similar articles that share a keyword and were written within ``max_gap`` of each other. Each tile
    emits only its connectivity, as at most one edge per article, regardless of how many pairs match.
    """
    block_size = max_block_size or max_rows_per_block(embedding_size)
    window_micros = timedelta_to_micros(max_gap)

    def find_edges(
        queries: pa.RecordBatch, candidates: pa.RecordBatch
    ) -> dict[str, np.ndarray]:
        queries, candidates, pair_mask = _prune_to_time_window(
            queries, candidates, window_micros
        )
        left, right = (
            normalize_rows(to_matrix(side["embedding"], embedding_size))
            for side in (queries, candidates)
        )
        query_idx, candidate_idx = np.nonzero(
            (left @ right.T >= min_similarity - _ROUNDING_TOLERANCE) & pair_mask
        )
        ids, node_idx = np.unique(
            np.concatenate([queries["id"], candidates["id"]]), return_inverse=True
        )
        return to_star_edges(
            ids, node_idx[query_idx], node_idx[len(queries) + candidate_idx]
        )

    keywords = F.sort_array(clean_keywords(F.col("keywords"))).alias("keywords")
    vectors = _filter_usable_embeddings(articles, embedding_size).select(
        "id", "at", "embedding", keywords
    )
    to_score, duplicate_edges = split_redundant_duplicates(
        vectors.filter(F.size("keywords") > 0), window_micros
    )
    exploded = to_score.select(
        "id", "at", "embedding", F.explode("keywords").alias("group")
    )
    tiling = tile_by_time(exploded, max_gap, block_size).within_angle(
        min_similarity, embedding_size
    )
    edges = tiling.score(find_edges, "node bigint, root bigint")
    components = connected_components(edges.union(duplicate_edges))
    members = articles.join(components.toDF("id", "root"), "id", "left").select(
        "id", "write_date", F.coalesce("root", "id").alias("story_id")
    )
    story_stats = members.groupBy("story_id").agg(
        F.count("*").alias("story_size"), F.min("write_date").alias("story_start")
    )
    return lookup_join(members, story_stats, "story_id", spread_by="id").select(
        "id", "story_id", "story_size", "story_start"
    )


def rank_neighbours(pairs: DataFrame, size: int) -> DataFrame:
    """Merge the per-tile results into each article's top ``size`` neighbours. Ties go to the lower id."""
    return top_k_per_key(pairs, ["id"], [F.desc("similarity"), "related_id"], size)


def top_k_in_tile(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    embedding_size: int,
    size: int,
    pair_mask: np.ndarray | bool = True,
) -> dict[str, np.ndarray]:
    """Return each query's ``size`` most similar candidates allowed by ``pair_mask``, excluding self-matches.

    ``candidates`` must be sorted by id.
    """
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    left, right = (
        normalize_rows(to_matrix(side["embedding"], embedding_size))
        for side in (queries, candidates)
    )
    scores = left @ right.T
    np.copyto(
        scores,
        -np.inf,
        where=np.logical_not(pair_mask) | (query_ids[:, None] == candidate_ids),
    )

    # Rounding in a matrix product depends on a vector's position in the matrix. To make duplicates tie exactly,
    # treat scores within the tolerance as equal, then rescore the selected pairs individually.
    query_rows = np.arange(len(query_ids))
    selected_pairs = [np.empty((2, 0), dtype=int)]
    for _ in range(min(size, len(candidate_ids))):
        max_scores = scores.max(axis=1)
        best_idx = (scores >= max_scores[:, None] - _ROUNDING_TOLERANCE).argmax(axis=1)
        selected_pairs.append(np.stack([query_rows, best_idx])[:, max_scores > -np.inf])
        scores[query_rows, best_idx] = -np.inf
    query_idx, candidate_idx = np.concatenate(selected_pairs, axis=1)
    similarity = (left[query_idx] * right[candidate_idx]).sum(axis=1).clip(-1, 1)
    return {
        "id": query_ids[query_idx],
        "related_id": candidate_ids[candidate_idx],
        "similarity": similarity,
    }


def _filter_usable_embeddings(articles: DataFrame, embedding_size: int) -> DataFrame:
    valid_articles = articles.filter(
        is_nonzero_vector(F.col("embedding"), embedding_size)
    )
    return valid_articles.withColumn("at", to_micros(F.col("write_date")))


def _prune_to_time_window(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, window_micros: int
) -> tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]:
    """Prune rows that cannot match on group or time, and return both batches with a mask of the eligible pairs."""
    earliest, latest = pc.min_max(queries["at"]).as_py().values()
    candidate_ts = candidates["at"].to_numpy()
    in_window = (candidate_ts >= earliest - window_micros) & (candidate_ts <= latest)
    candidates = candidates.filter(
        pc.and_(in_window, pc.is_in(candidates["group"], queries["group"]))
    )
    queries = queries.filter(pc.is_in(queries["group"], candidates["group"]))

    query_group, candidate_group = (
        pc.index_in(side["group"], queries["group"]).to_numpy()
        for side in (queries, candidates)
    )
    query_ts = queries["at"].to_numpy()[:, None]
    candidate_ts = candidates["at"].to_numpy()
    return (
        queries,
        candidates,
        (query_group[:, None] == candidate_group)
        & (candidate_ts <= query_ts)
        & (candidate_ts >= query_ts - window_micros),
    )
