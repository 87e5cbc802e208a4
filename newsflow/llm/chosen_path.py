"""Chosen Path candidate search (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).

Each set is embedded as ``TOKENS`` MinHash tokens. A run starts with all sets in one bucket and splits it recursively:
it samples about ``1 / threshold`` token positions, and sets that share a sampled token go to the same child bucket. A
similar pair therefore shares about one path at every depth, while dissimilar pairs are separated. Small buckets are
compared by brute force, and runs are repeated until the recall estimated from their depths meets the target.

Spark splits buckets until they fit in a task, and each task finishes the recursion locally.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsflow.functions.matrices import from_matrix
from newsflow.llm import words
from newsflow.llm.corpus import build_sparse_batch, stage
from newsflow.operators.graph import to_star_edges
from newsflow.plans.joins import lookup_join_staged

TOKENS = 128
# ``brief`` packs four bits of each token, and ``bits`` packs one bit of each of the first 64 tokens.
SKETCH_COLUMNS = "tokens array<int>, brief binary, bits bigint"
_TYPICAL_DEPTH = 7
_EDGE_SCHEMA = pa.schema(dict.fromkeys(("node", "root", "depth"), pa.int64()))


def sketch(items: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    """Compute ``SKETCH_COLUMNS`` for the non-empty sets of 64-bit ``items`` delimited by ``offsets``."""
    low = items.astype(np.uint32)
    high = (items >> 32).astype(np.uint32)
    min_hashes = np.empty((len(offsets) - 1, TOKENS), np.uint64)
    permuted = np.empty_like(low)
    for position, multiplier in enumerate(
        words.mix64(np.arange(TOKENS, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        np.multiply(low if position % 2 else high, multiplier, out=permuted)
        min_hashes[:, position] = np.minimum.reduceat(permuted, offsets[:-1])
    tokens = words.mix64(min_hashes).astype(np.int32)
    packed = (tokens[:, TOKENS // 2 :] << 4 | tokens[:, : TOKENS // 2] & 15).astype(
        np.uint8
    )
    bits = np.packbits(packed & 1, axis=1).view(np.int64).ravel()
    return {
        "tokens": from_matrix(tokens),
        "brief": words.rows_as_binary(packed),
        "bits": bits,
    }


class SimilaritySearchConfig(NamedTuple):
    """Settings for finding pairs with similarity ``threshold`` at a recall of ``target_recall``.

    Buckets of up to ``bucket_size`` sets are compared by brute force. No bucket above ``task_size`` is sent to a task.
    """

    threshold: float = 0.8
    target_recall: float = 0.999
    bucket_size: int = 128
    task_size: int = 4096
    seed: int = 0


def find_candidate_edges(sets: DataFrame, search: SimilaritySearchConfig) -> DataFrame:
    """Return edges whose connected components group similar sets. A bucket yields at most one edge per member.

    ``sets`` must be staged and contain ``set_id`` and ``SKETCH_COLUMNS``.
    """
    cut = min_matching_tokens(search.threshold, (1 - search.target_recall) / 10)

    def meets_recall(depths: list[int]) -> bool:
        return expected_recall(search.threshold, cut, depths) >= search.target_recall

    edge_dfs, depths = [], []
    while not meets_recall(depths):
        # Runs execute in parallel. Their depth is not known yet, so assume the maximum seen so far.
        n_runs = next(
            n
            for n in count(1)
            if meets_recall(depths + [max(depths, default=_TYPICAL_DEPTH)] * n)
        )
        run_ids = F.explode(
            F.sequence(F.lit(len(depths)), F.lit(len(depths) + n_runs - 1))
        )
        roots = sets.withColumn("path", run_ids).withColumn(
            "path", F.xxhash64("path", F.lit(search.seed))
        )
        edge_dfs.append(stage(_descend(roots, search, cut)))
        depths += [edge_dfs[-1].agg(F.max("depth")).first()[0] or 1] * n_runs
    return reduce(DataFrame.union, edge_dfs).select("node", "root").dropna()


def expected_recall(similarity: float, cut: int, depths: list[int]) -> float:
    """Return the probability that a pair with the given similarity is found.

    The pair must share at least ``cut`` tokens and stay in a common bucket throughout at least one run.
    """
    match_rate = np.arange(TOKENS + 1) / TOKENS
    p_missed = np.ones(TOKENS + 1)
    p_extra_child, n_children = math.modf(1 / similarity)
    for depth in depths:
        p_collide = np.ones(TOKENS + 1)
        for _ in range(depth):
            p_collide = 1 - (1 - match_rate * p_collide) ** n_children * (
                1 - p_extra_child * match_rate * p_collide
            )
        p_missed *= 1 - p_collide
    return float((_match_count_pmf(similarity) * (1 - p_missed))[cut:].sum())


def min_matching_tokens(similarity: float, miss_rate: float) -> int:
    """Return the matching-token cutoff that a pair of this similarity misses with probability at most ``miss_rate``."""
    return int(
        np.searchsorted(np.cumsum(_match_count_pmf(similarity)), miss_rate, "right")
    )


def _match_count_pmf(similarity: float) -> np.ndarray:
    coefficients = np.array(
        [math.comb(TOKENS, n_matches) for n_matches in range(TOKENS + 1)], float
    )
    return (
        coefficients
        * similarity ** np.arange(TOKENS + 1)
        * (1 - similarity) ** np.arange(TOKENS, -1, -1)
    )


def _descend(buckets: DataFrame, search: SimilaritySearchConfig, cut: int) -> DataFrame:
    """Split buckets recursively until every run finishes, and return the edges and the depths reached.

    Splitting cannot shrink a dense bucket of mostly similar sets, so it is passed on intact for exact comparison.
    """
    small_dfs, dense_dfs = [], []
    for depth in count(1):
        members = _split_buckets(buckets, search.threshold).withColumn(
            "depth", F.lit(depth).cast("bigint")
        )
        oversized = stage(
            members.groupBy("path").count().where(F.col("count") > search.task_size)
        )
        if oversized.isEmpty():
            small_dfs.append(members)
            break
        with_counts = lookup_join_staged(
            members, oversized, "path", spread_by="set_id", how="left"
        )
        small_dfs.append(with_counts.where(F.isnull("count")))
        large = stage(with_counts.where(F.isnotnull("count")).drop("count"))
        dense_roots = stage(
            _estimate_bucket_similarity(large)
            .where(F.col("likeness") >= _density_threshold(cut))
            .select("path", "root")
        )
        with_roots = lookup_join_staged(
            large, dense_roots, "path", spread_by="set_id", how="left"
        )
        dense_dfs.append(
            with_roots.where(F.isnotnull("root")).select("set_id", "root", "depth")
        )
        buckets = with_roots.where(F.isnull("root")).drop("root")
    task_rows = reduce(
        DataFrame.union,
        (df.select("path", "depth", "set_id", "brief") for df in small_dfs),
    )
    sorted_rows = task_rows.repartition("path").sortWithinPartitions("path", "set_id")
    local_edges = sorted_rows.mapInArrow(
        partial(_process_sorted_buckets, search, cut), from_arrow_schema(_EDGE_SCHEMA)
    )
    return reduce(DataFrame.union, dense_dfs, local_edges)


def _split_buckets(buckets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to its child buckets. The path hash determines the child count and sampled token positions."""
    p_extra_child, n_children = math.modf(1 / threshold)
    n_children = int(n_children) + (
        F.pmod(F.xxhash64("path"), F.lit(2**20)) < p_extra_child * 2**20
    ).cast("int")
    token = F.col("tokens")[
        F.pmod(F.xxhash64("path", "child"), F.lit(TOKENS)).cast("int")
    ]
    exploded = buckets.withColumn("child", F.explode(F.sequence(F.lit(1), n_children)))
    return exploded.withColumn("path", F.xxhash64("path", "child", token)).drop("child")


def _estimate_bucket_similarity(members: DataFrame) -> DataFrame:
    """Return each bucket's minimum id and mean pairwise similarity, estimated from the bias of its sketch bits."""
    squared_bias = " + ".join(
        f"pow(2 * sum(getbit(bits, {bit})) / count(*) - 1, 2)" for bit in range(64)
    )
    return members.groupBy("path").agg(
        F.min("set_id").alias("root"),
        F.expr(f"({squared_bias}) / 64").alias("likeness"),
    )


def _density_threshold(cut: int) -> float:
    return min(cut / TOKENS, 0.9)


def _process_sorted_buckets(
    search: SimilaritySearchConfig, cut: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search batches sorted by bucket, buffering the last bucket of each because it may continue in the next batch."""
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        paths = members["path"].to_numpy()
        last_bucket_start = np.searchsorted(paths, paths[-1])
        yield from _search_buckets_locally(
            members.slice(0, last_bucket_start), search, cut
        )
        pending = [members.slice(last_bucket_start)]
    for members in pending:
        yield from _search_buckets_locally(members, search, cut)


def _search_buckets_locally(
    members: pa.RecordBatch, search: SimilaritySearchConfig, cut: int
) -> Iterator[pa.RecordBatch]:
    """Finish the recursion for complete buckets in memory, one level at a time.

    Uses the 4-bit signatures in ``brief``, whose hash collisions can only add candidates.
    """
    packed = words.to_byte_buffer(members["brief"])[0].reshape(-1, TOKENS // 2)
    signatures = np.hstack([packed & 15, packed >> 4])
    ids, id_idx = np.unique(members["set_id"].to_numpy(), return_inverse=True)
    path = members["path"].to_numpy().view(np.uint64)
    row = np.arange(len(signatures))
    depth = members["depth"].to_numpy().copy()
    pairs = [np.zeros((2, 0), np.int64)]
    while len(row):
        starts = np.flatnonzero(words.differs_from_previous(path))
        sizes = np.diff(starts, append=len(row))
        bucket, rank = words.enumerate_groups(sizes)
        is_large = sizes[bucket] > search.bucket_size
        pairs += _brute_force_pairs(
            signatures, row[~is_large], (sizes[bucket] - rank)[~is_large], cut
        )

        large = np.flatnonzero(is_large)
        bucket = bucket[is_large]
        peer = starts[bucket] + (rank[large] + sizes[bucket] // 2) % sizes[bucket]
        similarity = np.bincount(
            bucket,
            (signatures[row[large]] == signatures[row[peer]]).mean(axis=1)
            / sizes[bucket],
        )
        is_dense = similarity[bucket] >= _density_threshold(cut)
        pairs.append(row[np.stack([large, starts[bucket]])[:, is_dense]])
        path, row = _split_rows(
            signatures, path[large[~is_dense]], row[large[~is_dense]], search.threshold
        )
        depth[row] += 1
    yield build_sparse_batch(
        _EDGE_SCHEMA, **to_star_edges(ids, *id_idx[np.hstack(pairs)])
    )
    yield build_sparse_batch(_EDGE_SCHEMA, depth=np.unique(depth)[-1:])


def _brute_force_pairs(
    signatures: np.ndarray, row: np.ndarray, remaining: np.ndarray, cut: int
) -> Iterator[np.ndarray]:
    """Yield the row pairs within each bucket that match on at least ``cut`` tokens.

    ``remaining`` is the distance from each row to the end of its bucket.
    """
    left = np.arange(len(row))
    for distance in range(1, remaining.max(initial=0)):
        left = left[remaining[left] > distance]
        pair = np.stack([row[left], row[left + distance]])
        yield pair[
            :,
            (signatures[pair[0]] == signatures[pair[1]]).sum(axis=1, dtype=np.uint8)
            >= cut,
        ]


def _split_rows(
    signatures: np.ndarray, path: np.ndarray, row: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Assign rows to child buckets and sort them by path. This is the NumPy counterpart of ``_split_buckets``."""
    p_extra_child, n_children = math.modf(1 / threshold)
    parent, child = words.enumerate_groups(
        int(n_children) + (words.mix64(path) / 2.0**64 < p_extra_child)
    )
    branch = words.mix64(words.mix64(path[parent]) + child.astype(np.uint64))
    row = row[parent]
    path = branch + signatures[row, branch % TOKENS]
    order = np.argsort(path, kind="stable")
    return path[order], row[order]
