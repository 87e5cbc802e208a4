"""Exact Jaccard verification of candidate groups.

Similarities are computed with matrix products over size-bounded tiles. Matching pairs are counted and reduced to
spanning edges within each tile, so they are never materialised as rows. The core members of a large near-duplicate
group are not compared with each other: they are close enough to a consensus set that the triangle inequality
guarantees they match, so such a group is processed in linear time.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm import words
from newsflow.llm.corpus import map_text_batches, stage
from newsflow.operators.graph import to_star_edges
from newsflow.plans.joins import lookup_join_staged, broadcast_if_small
from newsflow.plans.ranking import top_k_per_key

_SHINGLES_PER_BLOCK = 500_000
_COLUMNS_PER_CHUNK = 4096
_CONSENSUS_SAMPLE_SIZE = 15


def find_links_within_groups(
    members: DataFrame, threshold: float, shingle_words: int, block_size: int
) -> DataFrame:
    """Return one or more ``(set_id, root, partners)`` rows for each set that is linked to another in its group.

    ``members`` must be staged and have ``set_id``, ``group_id``, ``copies``, ``n_shingles`` and ``text`` columns. A set
    is in the same connected component as each of its roots, and its ``partners`` values sum to the total ``copies`` of
    all other sets it is directly linked to.
    """
    members = _mark_core_members(members, threshold, shingle_words, block_size)
    compare = partial(_compare_tiles, threshold, shingle_words)
    tile_links = _tiles(members).mapInArrow(
        compare, "set_id bigint, root bigint, partners bigint"
    )
    return tile_links.union(
        members.filter("in_core").selectExpr(
            "set_id", "core_id", "core_copies - copies"
        )
    )


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, along with per-text offsets."""
    tokens = words.split_words(texts)
    offsets = words.counts_to_offsets(np.maximum(tokens.counts(), size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[words.concat_ranges(offsets[:-1], tokens.counts())] = tokens.hashes()
    shingles = words.hash_grams(padded, size)[words.window_starts(offsets, size)]
    offsets = words.counts_to_offsets(np.diff(offsets) - size + 1)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = words.differs_from_previous(shingles)
    is_first[offsets[:-1]] = True
    return shingles[is_first], words.counts_to_offsets(is_first)[offsets]


def _mark_core_members(
    members: DataFrame, threshold: float, shingle_words: int, block_size: int
) -> DataFrame:
    """Add an ``in_core`` flag to each member, along with its group's core totals and block counts.

    Jaccard distance is a metric, so all sets within half the maximum distance of a reference set are linked to each
    other. For groups larger than ``block_size``, the reference is a consensus set: the shingles chosen by majority vote
    over a small sample of members.
    """

    def compute_consensus(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frequencies = (
                np.unique_counts(build_shingle_sets(sample.values, shingle_words)[0])
                for sample in batch["texts"]
            )
            majority = [
                shingles[2 * counts > counts.max()].tobytes()
                for shingles, counts in frequencies
            ]
            yield pa.record_batch(
                {
                    "group_id": batch["group_id"],
                    "consensus": pa.array(majority, pa.binary()),
                }
            )

    def select_core_ids(batch: pa.RecordBatch) -> dict:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        references = [
            np.frombuffer(ref.as_buffer(), np.uint64) for ref in batch["consensus"]
        ]
        overlap = np.array(
            [
                np.isin(row, ref).sum()
                for row, ref in zip(np.split(shingles, offsets[1:]), references)
            ]
        )
        similarity = overlap / (np.diff(offsets) + list(map(len, references)) - overlap)
        return {
            "set_id": batch["set_id"].filter(similarity > (1 + threshold) / 2 + 1e-9)
        }

    large_groups = stage(
        members.groupBy("group_id")
        .count()
        .filter(F.col("count") > block_size)
        .select("group_id")
    )
    core_ids = members.select("set_id").limit(0)
    if not large_groups.isEmpty():
        candidates = lookup_join_staged(
            members, large_groups, "group_id", spread_by="set_id"
        )
        samples = top_k_per_key(
            candidates, ["group_id"], [F.xxhash64("set_id")], _CONSENSUS_SAMPLE_SIZE
        ).groupBy("group_id")
        sample_texts = samples.agg(F.collect_list("text").alias("texts"))
        consensus_sets = stage(
            sample_texts.mapInArrow(
                compute_consensus, "group_id bigint, consensus binary"
            )
        )
        with_consensus = lookup_join_staged(
            candidates, consensus_sets, "group_id", spread_by="set_id"
        )
        core_ids = broadcast_if_small(
            stage(map_text_batches(with_consensus, select_core_ids, "set_id bigint"))
        )
    flagged = members.join(
        core_ids.withColumn("in_core", F.lit(True)), "set_id", "left"
    ).fillna(False, ["in_core"])
    block_fraction = (
        f"greatest(1 / {block_size}, least(n_shingles / {_SHINGLES_PER_BLOCK}, 1))"
    )
    group_totals = flagged.groupBy("group_id").agg(
        F.expr("min(set_id) FILTER (WHERE in_core) AS core_id"),
        F.expr("sum(copies) FILTER (WHERE in_core) AS core_copies"),
        F.expr(f"ceil(sum(if(in_core, {block_fraction}, 0))) AS core_blocks"),
        F.expr(f"ceil(sum(if(in_core, 0, {block_fraction}))) AS outer_blocks"),
    )
    return lookup_join_staged(
        flagged, stage(group_totals), "group_id", spread_by="set_id"
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Hash each group into bounded blocks and collect the ``members`` of each block pair, except core-core pairs."""
    in_core = F.col("in_core")
    outer_blocks = F.col("outer_blocks")
    set_hash = F.xxhash64("set_id")
    block = F.when(in_core, outer_blocks + F.pmod(set_hash, "core_blocks")).otherwise(
        F.pmod(set_hash, outer_blocks)
    )
    n_partner_blocks = outer_blocks + F.when(in_core, 0).otherwise(F.col("core_blocks"))
    member = F.struct(
        "set_id", "copies", F.expr("sign(block - partner) AS side"), "text"
    )
    return (
        members.filter(outer_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .groupBy(
            "group_id", F.least("block", "partner"), F.greatest("block", "partner")
        )
        .agg(F.collect_list(member).alias("members"))
        .select("members")
    )


def _compare_tiles(
    threshold: float, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            tile_links = [
                _compare_tile(tile.values, threshold, shingle_words)
                for tile in batch["members"]
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_links, axis=1)), ["set_id", "root", "partners"]
            )


def _compare_tile(
    members: pa.StructArray, threshold: float, shingle_words: int
) -> np.ndarray:
    """Return the id, component root (lowest connected id) and partner count of each linked member of a tile."""
    members = members.sort(by="set_id")
    ids, copies, side = (
        members.field(name).to_numpy() for name in ("set_id", "copies", "side")
    )
    shingles, offsets = build_shingle_sets(members.field("text"), shingle_words)
    set_sizes = np.diff(offsets)
    intersections = _count_intersections(shingles, set_sizes)
    adjacency = (
        intersections / (set_sizes[:, None] + set_sizes - intersections) >= threshold
    ) & (side[:, None] == -side)
    np.fill_diagonal(adjacency, False)
    star_edges = to_star_edges(np.arange(len(ids)), *np.nonzero(np.triu(adjacency)))
    roots = ids.copy()
    roots[star_edges["node"]] = ids[star_edges["root"]]
    return np.stack([ids, roots, adjacency @ copies])[:, adjacency.any(axis=1)]


def _count_intersections(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, valid only off the diagonal.

    Only shingles that occur at least twice get a column in the incidence matrix.
    """
    order = np.argsort(shingles)
    is_first = words.differs_from_previous(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    row = np.repeat(np.arange(len(set_sizes)), set_sizes)[order[is_shared]]
    column = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((len(set_sizes), len(set_sizes)))
    for first_column in range(0, column.max(initial=-1) + 1, _COLUMNS_PER_CHUNK):
        start, end = np.searchsorted(
            column, [first_column, first_column + _COLUMNS_PER_CHUNK]
        )
        incidence = np.zeros(
            (len(set_sizes), column[end - 1] - first_column + 1), np.float32
        )
        incidence[row[start:end], column[start:end] - first_column] = 1
        intersections += incidence @ incidence.T
    return intersections
