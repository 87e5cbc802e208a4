"""Approximate nearest neighbour search over the whole store, using random-hyperplane LSH (Charikar, 2002).

In each hash table, an article's bucket (cell) is given by the signs of its projections, one per hyperplane. Only
articles that share a bucket are compared. The number of hyperplanes per table grows logarithmically with the store
size to keep buckets small. The number of tables is derived from the target recall with a data-independent formula,
so no data is sampled or collected.

Shuffling by bucket replicates each embedding once per table. If partitioning into panels needs fewer replicas, that is
used instead, and each task builds all the tables for its own panel. Both strategies compare the same pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.matrices import from_matrix, to_matrix, normalize_rows
from newsflow.functions.vectors import is_nonzero_vector
from newsflow.operators.copies import search_with_capped_duplicates
from newsflow.operators.similarity import (
    NEIGHBOUR_SCHEMA,
    top_k_in_tile,
    rank_neighbours,
)
from newsflow.plans.panels import partition_into_panels, panel_order
from newsflow.plans.staging import materialize
from newsflow.plans.tiles import max_rows_per_block, tile_by_cell
from newsflow.rules import EMBEDDING_SIZE

_BLOCKS_PER_PANEL = 72
_STRIP_SIZE = 256


def approximate_neighbours(
    articles: DataFrame,
    embedding_size: int = EMBEDDING_SIZE,
    size: int = 5,
    min_similarity: float = 0.75,
    recall: float = 0.96,
    max_block_size: int | None = None,
    cell_size: int = 1024,
) -> DataFrame:
    """Return up to ``size`` approximate nearest neighbours per article, with exact cosine similarities.

    A pair at the ``min_similarity`` threshold is found with probability ``recall``, which rises for more similar pairs.
    """
    block_size = max_block_size or max_rows_per_block(embedding_size)
    score_tile = partial(
        _top_k_above_threshold,
        embedding_size=embedding_size,
        size=size,
        min_similarity=min_similarity,
    )

    def search(vectors: DataFrame) -> DataFrame:
        vectors = materialize(vectors)
        count = vectors.count()
        planes, tables = choose_lsh_params(count, cell_size, min_similarity, recall)
        order = panel_order(
            count,
            _BLOCKS_PER_PANEL * block_size,
            vectors.sparkSession.sparkContext.defaultParallelism,
        )
        if order + 1 < tables:
            panel_search = _PanelSearch(
                embedding_size, planes, tables, size, min_similarity, block_size
            )
            pairs = partition_into_panels(vectors, order).mapInArrow(
                panel_search.neighbours, NEIGHBOUR_SCHEMA
            )
        else:
            add_buckets = partial(_with_lsh_buckets, embedding_size, planes, tables)
            hashed = materialize(
                vectors.mapInArrow(
                    add_buckets,
                    "id bigint, embedding array<float>, cells array<bigint>",
                )
            )
            bucket_members = hashed.select(
                "id", F.explode("cells").alias("cell"), "embedding"
            )
            pairs = tile_by_cell(bucket_members, block_size).score(
                score_tile, NEIGHBOUR_SCHEMA
            )
        # Several tasks may emit the same pair. Repartition by id so deduplication and ranking share one shuffle.
        return rank_neighbours(pairs.repartition("id").distinct(), size)

    valid_articles = articles.filter(
        is_nonzero_vector(F.col("embedding"), embedding_size)
    )
    return search_with_capped_duplicates(
        valid_articles.select("id", "embedding"), size, search
    )


def choose_lsh_params(
    num_articles: int, cell_size: int, min_similarity: float, recall: float
) -> tuple[int, int]:
    """Return the number of hyperplanes per table and the number of hash tables.

    A random hyperplane separates two vectors with probability ``angle / pi``.
    """
    planes = math.ceil(math.log2(max(num_articles / cell_size, 1)))
    collision_prob = (1 - math.acos(min_similarity) / math.pi) ** planes
    return planes, (
        1
        if collision_prob >= recall
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _with_lsh_buckets(
    width: int, planes: int, tables: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = _compute_lsh_buckets(
            to_matrix(batch["embedding"], width), planes, tables
        ).T.astype(np.int64)
        yield batch.append_column(
            "cells", from_matrix(buckets + (np.arange(tables) << planes))
        )


def _compute_lsh_buckets(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """Return each vector's bucket in each hash table, with shape ``(tables, len(vectors))``."""
    buckets = np.empty((tables, len(vectors)), np.min_scalar_type(2**planes - 1))
    for table in range(tables):
        hash_bits = (
            vectors
            @ np.random.default_rng(table).standard_normal((vectors.shape[1], planes))
            > 0
        )
        buckets[table] = hash_bits @ (1 << np.arange(planes))
    return buckets


def _top_k_above_threshold(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    embedding_size: int,
    size: int,
    min_similarity: float,
) -> dict[str, np.ndarray]:
    top_k = top_k_in_tile(queries, candidates, embedding_size, size)
    return {
        name: values[top_k["similarity"] >= min_similarity]
        for name, values in top_k.items()
    }


class _TopKNeighbours:
    """Tracks the top ``size`` neighbours of each row in a panel, most similar first. Empty slots have row index -1."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, size: int, min_similarity: float
    ):
        self.ids, self.vectors = ids, vectors
        self.rows = np.full((len(ids), size), -1, np.int32)
        self.scores = np.full((len(ids), size), float(min_similarity))

    def offer(self, query: np.ndarray, candidate: np.ndarray) -> None:
        """Compute exact scores for distinct row pairs and merge them into the top k. Ties go to the lower id."""
        is_new = (self.rows[query] != candidate[:, None]).all(axis=1)
        query, candidate = query[is_new], candidate[is_new]
        left, right = (
            normalize_rows(self.vectors[side].astype(np.float64))
            for side in (query, candidate)
        )
        query_rows = np.unique(query)
        size = self.rows.shape[1]
        query_idx = np.concatenate([query, query_rows.repeat(size)])
        neighbour_idx = np.concatenate([candidate, self.rows[query_rows].ravel()])
        scores = np.concatenate(
            [(left * right).sum(axis=1).clip(-1, 1), self.scores[query_rows].ravel()]
        )
        sort_order = np.lexsort(
            (self.ids[neighbour_idx], neighbour_idx < 0, -scores, query_idx)
        )
        top_idx = sort_order[
            np.searchsorted(query_idx[sort_order], query_rows)[:, None]
            + np.arange(size)
        ]
        self.rows[query_rows], self.scores[query_rows] = (
            neighbour_idx[top_idx],
            scores[top_idx],
        )

    def articles(self, rows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"id": self.ids[rows], "embedding": from_matrix(self.vectors[rows])}
        )

    def pairs(self) -> pa.RecordBatch:
        row, slot = np.nonzero(self.rows >= 0)
        related_ids = self.ids[self.rows[row, slot]]
        return pa.record_batch(
            {
                "id": self.ids[row],
                "related_id": related_ids,
                "similarity": self.scores[row, slot],
            }
        )


@dataclass(frozen=True)
class _PanelSearch:
    """Compares articles that share a bucket within a panel. Pairs are prefiltered in float32 before exact scoring."""

    width: int
    planes: int
    tables: int
    size: int
    min_similarity: float
    block_size: int

    def neighbours(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = self._read(batches)
        if not len(ids) or not self.size:
            return
        unit_vectors, buckets = np.empty_like(vectors), []
        for rows in _chunks(np.arange(len(ids)), self.block_size):
            block = vectors[rows].astype(np.float64)
            unit_vectors[rows] = normalize_rows(block)
            buckets.append(_compute_lsh_buckets(block, self.planes, self.tables))
        top_k = _TopKNeighbours(ids, vectors, self.size, self.min_similarity)
        for table_buckets in zip(*buckets):
            pending_pairs, num_pending = [], 0
            for pairs in self._promising(
                np.concatenate(table_buckets), unit_vectors, top_k
            ):
                pending_pairs.append(pairs)
                num_pending += len(pairs[0])
                if num_pending >= self.block_size:
                    top_k.offer(*map(np.concatenate, zip(*pending_pairs)))
                    pending_pairs, num_pending = [], 0
            if pending_pairs:
                top_k.offer(*map(np.concatenate, zip(*pending_pairs)))
        yield top_k.pairs()

    def _read(self, batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        """Return the panel's sorted, distinct ids and their vectors."""
        ids = [np.empty(0, np.int64)]
        vectors = [np.empty((0, self.width), np.float32)]
        for batch in batches:
            ids.append(batch["id"].to_numpy().astype(np.int64))
            vectors.append(to_matrix(batch["embedding"], self.width).astype(np.float32))
        ids = np.concatenate(ids)
        vectors = np.concatenate(vectors)
        ids, first_idx = np.unique(ids, return_index=True)
        return ids, vectors[first_idx]

    def _promising(
        self, buckets: np.ndarray, unit_vectors: np.ndarray, top_k: _TopKNeighbours
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row pairs that share a bucket in one hash table and could enter the top k."""
        tolerance = (self.width + 4) * np.finfo(np.float32).eps
        kth_scores = top_k.scores[:, -1]
        sort_order = np.argsort(buckets, kind="stable")
        for bucket_members in np.split(
            sort_order, np.flatnonzero(np.diff(buckets[sort_order])) + 1
        ):
            for candidates in _chunks(bucket_members, self.block_size):
                right = unit_vectors[candidates].T
                for queries in _chunks(bucket_members, _STRIP_SIZE):
                    thresholds = (kth_scores[queries] - tolerance).astype(np.float32)
                    matches = np.flatnonzero(
                        unit_vectors[queries] @ right >= thresholds[:, None]
                    )
                    if len(matches) > 4 * self.size * len(queries):
                        yield self._best_of_crowd(queries, candidates, top_k)
                        continue
                    query = queries[matches // len(candidates)]
                    candidate = candidates[matches % len(candidates)]
                    not_self = top_k.ids[query] != top_k.ids[candidate]
                    yield query[not_self], candidate[not_self]

    def _best_of_crowd(
        self, queries: np.ndarray, candidates: np.ndarray, top_k: _TopKNeighbours
    ) -> tuple[np.ndarray, np.ndarray]:
        top_pairs = top_k_in_tile(
            top_k.articles(queries), top_k.articles(candidates), self.width, self.size
        )
        return (
            queries[np.searchsorted(top_k.ids[queries], top_pairs["id"])],
            candidates[np.searchsorted(top_k.ids[candidates], top_pairs["related_id"])],
        )


def _chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))
