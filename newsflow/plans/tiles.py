"""Blockwise comparison of embeddings.

Rows are packed into blocks of bounded size. A *tile* pairs a query block with a candidate block; a task scores it
with matrix multiplication and emits only the relevant results. Row pairs are never materialized as Spark rows, and a
group of any size is distributed across the cluster as tiles of equal cost.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions.matrices import to_matrix, normalize_rows
from newsflow.functions.times import timedelta_to_micros
from newsflow.plans.joins import lookup_join
from newsflow.plans.ordering import with_row_number
from newsflow.plans.staging import materialize, task_count

_MAX_BLOCK_ROWS = 8192
_MAX_BLOCK_ELEMENTS = 2**20
_STRIP_SIZE = 256

TileScorer = Callable[[pa.RecordBatch, pa.RecordBatch], dict[str, np.ndarray]]


@dataclass(frozen=True)
class Tiling:
    """``blocks`` has columns ``(block, rows)``; ``tiles`` lists ``(query_block, candidate_block)`` pairs to score."""

    blocks: DataFrame
    tiles: DataFrame

    def within_angle(self, min_cosine: float, embedding_size: int) -> "Tiling":
        """Prune tiles in which no pair of vectors can reach a cosine similarity of ``min_cosine``.

        Each block has a bounding cone around its mean direction. The angular gap between two cones is a lower bound
        on the angle between their vectors.
        """

        def compute_cones(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cones = (
                    _bounding_cone(
                        to_matrix(rows.values.field("embedding"), embedding_size)
                    )
                    for rows in batch["rows"]
                )
                yield pa.record_batch(
                    [batch["block"], *map(list, zip(*cones))],
                    ["block", "axis", "radius"],
                )

        cones_df = materialize(
            self.blocks.mapInArrow(
                compute_cones, "block bigint, axis array<double>, radius double"
            )
        )
        pairs_df = self.tiles.join(
            cones_df.withColumnRenamed("block", "query_block"), "query_block"
        )
        pairs_df = pairs_df.join(
            cones_df.toDF("candidate_block", "other_axis", "other_radius"),
            "candidate_block",
        )
        cosine_sql = "aggregate(zip_with(axis, other_axis, (x, y) -> x * y), 0D, (total, term) -> total + term)"
        gap = F.expr(
            f"acos(greatest(least({cosine_sql}, 1), -1)) - radius - other_radius"
        )
        return Tiling(
            self.blocks,
            pairs_df.filter(gap <= math.acos(min_cosine) + 1e-6).select(
                *self.tiles.columns
            ),
        )

    def score(self, scorer: TileScorer, schema: str) -> DataFrame:
        """Call ``scorer`` with each chunk of a tile's queries and all of its candidates, the latter sorted by ID."""

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in zip(batch["queries"], batch["candidates"]):
                    queries, candidates = (
                        pa.RecordBatch.from_struct_array(block.values) for block in tile
                    )
                    candidates = candidates.sort_by("id")
                    for start in range(0, len(queries), _STRIP_SIZE):
                        yield pa.record_batch(
                            scorer(queries.slice(start, _STRIP_SIZE), candidates)
                        )

        # Set the partition count explicitly: a tile costs far more to compute than its size in bytes suggests.
        num_partitions = task_count(self.tiles.sparkSession)
        joined_df = (
            self.tiles.repartition(num_partitions, "query_block")
            .join(
                self.blocks.toDF("query_block", "queries").hint("merge"), "query_block"
            )
            .repartition(num_partitions, "candidate_block")
            .join(
                self.blocks.toDF("candidate_block", "candidates").hint("merge"),
                "candidate_block",
            )
        )
        return joined_df.select("queries", "candidates").mapInArrow(score_tiles, schema)


def _bounding_cone(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    axis = normalize_rows(normalize_rows(vectors).sum(axis=0, keepdims=True))[0]
    return axis, (
        math.acos((normalize_rows(vectors) @ axis).min().clip(-1, 1))
        if axis.any()
        else math.pi
    )


def max_rows_per_block(embedding_size: int) -> int:
    """Return the maximum row count that keeps a block within a few megabytes."""
    return min(_MAX_BLOCK_ROWS, _MAX_BLOCK_ELEMENTS // embedding_size)


def tile_by_time(df: DataFrame, lookback: timedelta, max_block_size: int) -> Tiling:
    """Tile ``(id, group, at, embedding)`` rows, pairing each with all rows in its group up to ``lookback`` earlier.

    ``at`` is in microseconds. Blocks are ordered by group and time, so small groups share a block, and each block is
    paired only with blocks in its lookback window. A tile may also contain other pairs, which the scorer must mask.
    """
    order_by = ["group", "at", "id"]
    numbered_df = with_row_number(df, order_by, "row", start=0)
    # Larger blocks are replicated to fewer tiles, but each task should still get several blocks.
    block_size = min(
        max_block_size,
        max(_STRIP_SIZE, numbered_df.count() // (8 * task_count(df.sparkSession))),
    )
    block_rows = F.sort_array(F.collect_list(F.struct("row", *df.columns)))
    sort_key = F.struct("group", "at")
    blocks_df = materialize(
        numbered_df.groupBy(F.expr(f"row div {block_size}").alias("block")).agg(
            block_rows.alias("rows"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    tiles_df = _reachable_blocks(
        materialize(blocks_df.drop("rows")), timedelta_to_micros(lookback)
    )
    return Tiling(blocks_df.select("block", "rows"), tiles_df)


def _reachable_blocks(bounds_df: DataFrame, lookback_micros: int) -> DataFrame:
    def to_bucket(bound: str) -> Column:
        return F.floor(F.col(f"{bound}.at") / max(lookback_micros, 1))

    # Only a block's first group can extend into earlier blocks; those in range end in the same or previous time bucket.
    earliest_df = (
        bounds_df.select(
            "block",
            "last.group",
            F.explode(F.array(to_bucket("last"), to_bucket("last") + 1)).alias("cell"),
        )
        .groupBy("group", "cell")
        .agg(F.min("block").alias("earliest"))
    )
    # Rows with identical timestamps must be paired, even if some fall in later blocks.
    latest_df = bounds_df.groupBy(F.col("first").alias("last")).agg(
        F.max("block").alias("latest")
    )
    candidates_df = (
        bounds_df.withColumns(
            {"group": F.col("first.group"), "cell": to_bucket("first")}
        )
        .join(earliest_df, ["group", "cell"], "left")
        .join(latest_df, "last", "left")
        .select(
            F.col("block").alias("query_block"),
            (F.col("first.at") - lookback_micros).alias("horizon"),
            F.explode(
                F.sequence(F.least("block", "earliest"), F.greatest("block", "latest"))
            ).alias("block"),
        )
    )
    reachable_df = candidates_df.join(bounds_df, "block").filter(
        "block >= query_block OR last.at >= horizon"
    )
    return reachable_df.select("query_block", F.col("block").alias("candidate_block"))


def tile_by_cell(df: DataFrame, max_block_size: int) -> Tiling:
    """Tile ``(id, cell, embedding)`` rows to cover all pairs within a cell. Oversized cells are split by ID hash."""
    cells_df = materialize(
        df.groupBy("cell").agg(F.ceil(F.count("*") / max_block_size).alias("parts"))
    )
    blocks_df = (
        lookup_join(df, cells_df, "cell", spread_by="id")
        .groupBy(
            F.struct(
                "cell", F.pmod(F.xxhash64("id", "cell"), "parts").alias("part")
            ).alias("block")
        )
        .agg(F.collect_list(F.struct("id", "embedding")).alias("rows"))
    )
    cell_blocks = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda n: F.struct("cell", n.alias("part")),
    )
    queries_df = cells_df.withColumn("query_block", F.explode(cell_blocks))
    return Tiling(
        blocks_df,
        queries_df.select(
            "query_block", F.explode(cell_blocks).alias("candidate_block")
        ),
    )
