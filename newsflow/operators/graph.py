"""Connected components and PageRank as iterative joins, truncating lineage via the shared checkpoint directory."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.plans.joins import (
    fits_broadcast,
    lookup_join,
    lookup_join_staged,
    salted_join,
)
from newsflow.plans.staging import materialize, materialize_as_parquet

_EDGES_PER_CHUNK = 4096
_STEPS_PER_CHECKPOINT = 7


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in ``edges``, where the root is the lowest node id in its component.

    Each iteration contracts every node into the first node of its neighbourhood, until no edges remain. The first
    iteration orders by id, which resolves stars and cliques immediately. Later ones each use a new pseudorandom order,
    under which any graph shrinks by a constant factor (Bögeholz, Brand and Todor, 2020). Skew from high-degree nodes
    is handled by map-side aggregation and salted joins.
    """
    edges = materialize_as_parquet(edges.toDF("node", "other"))
    mappings: list[DataFrame] = []
    while not (mappings and edges.isEmpty()):
        order = (
            F.xxhash64("other", F.lit(len(mappings))) if mappings else F.col("other")
        )
        endpoints = F.explode(F.array("node", "other"))
        pairs = edges.select("*", endpoints.alias("member")).select(
            "member", endpoints.alias("other")
        )
        mappings.append(
            materialize_as_parquet(
                pairs.groupBy("member").agg(F.min_by("other", order).alias("leader"))
            )
        )
        contracted = _relabel_nodes(edges, mappings[-1], "node", "other")
        edges = materialize_as_parquet(contracted.filter("node != other").distinct())

    labels = mappings[0].toDF("node", "label")
    for mapping in mappings[1:]:
        labels = _relabel_nodes(labels, mapping, "label")
    labels = materialize_as_parquet(labels)
    roots = materialize_as_parquet(
        labels.groupBy("label").agg(F.min("node").alias("root"))
    )
    return lookup_join_staged(labels, roots, "label", spread_by="node").select(
        "node", "root"
    )


def _relabel_nodes(pairs: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Relabel the nodes in ``columns`` using ``mapping``, leaving unmapped nodes unchanged.

    Joins are salted by the opposite endpoint to handle high-degree nodes, so no column is overwritten until all
    lookups are done.
    """
    df, can_broadcast = pairs, fits_broadcast(mapping)
    for column in columns:
        lookup, (salt_key,) = mapping.toDF(column, f"{column}_leader"), set(
            pairs.columns
        ) - {column}
        df = (
            df.join(F.broadcast(lookup), column, "left")
            if can_broadcast
            else salted_join(df, lookup, column, salt_key, "left")
        )
    return df.withColumns(
        {column: F.coalesce(f"{column}_leader", column) for column in columns}
    ).select(pairs.columns)


def to_star_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce in-memory edges, given as indices into the sorted ``ids``, to one ``(node, root)`` edge per non-root."""
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    is_non_root = root != np.arange(len(ids))
    return {"node": ids[is_non_root], "root": ids[root[is_non_root]]}


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_chunk: int = _EDGES_PER_CHUNK,
) -> DataFrame:
    """Return ``(node, neighbours, score)`` for undirected ``edges``, each listed once as ``(node, node, weight)``.

    An undirected graph's transition matrix has real eigenvalues, so Chebyshev acceleration applies and needs about a
    third as many steps as power iteration. Iteration stops when the residual guarantees that every score is within the
    relative ``tolerance``. The edges of a high-degree node are split into chunks that are processed by different tasks.
    """
    edges = edges.toDF("node", "target", "weight")
    directed_edges = materialize(edges.union(edges.select("target", "node", "weight")))
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("neighbours"),
            F.sum("weight").alias("strength"),
            F.ceil(F.count("*") / edges_per_chunk).alias("chunks"),
        )
    )
    num_nodes, total_strength = (
        value or 1 for value in nodes.agg(F.count("*"), F.sum("strength")).first()
    )
    transition = F.struct(
        "target", (damping * F.col("weight") / F.col("strength")).alias("share")
    )
    edge_chunks = materialize(
        lookup_join(directed_edges, nodes, "node", spread_by="target")
        .groupBy("node", F.pmod(F.xxhash64("target"), "chunks").alias("chunk"))
        .agg(F.collect_list(transition).alias("outflows"))
    )

    teleport = (1 - damping) / num_nodes
    initial_score = teleport + damping * F.col("strength") / total_strength
    state = nodes.withColumns({"score": initial_score, "next": initial_score})
    step_weights = _chebyshev_weights(damping)
    steps = _STEPS_PER_CHECKPOINT
    while True:
        for _ in range(steps):
            state = _pagerank_step(state, edge_chunks, teleport, next(step_weights))
        state = materialize(state)
        error = _error_bound(state, teleport, damping)
        if error <= 0.9 * tolerance:
            return state.select("node", "neighbours", "score")
        reduction_per_step = (1 + math.sqrt(1 - damping**2)) / damping
        steps = min(
            _STEPS_PER_CHECKPOINT,
            math.ceil(math.log(2 * error / tolerance, reduction_per_step)),
        )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _pagerank_step(
    state: DataFrame, edge_chunks: DataFrame, teleport: float, step_weight: float
) -> DataFrame:
    # Pass each node's columns through a zero-weight self-loop, so the plan references the previous state only once.
    state_columns = ("neighbours", "strength", "chunks", "score", "next")
    contributions = (
        state.selectExpr("*", "explode(sequence(0, chunks - 1)) AS chunk")
        .join(edge_chunks, ["node", "chunk"])
        .selectExpr(
            "node",
            *state_columns,
            "inline(array_append(outflows, struct(node AS target, 0D AS share)))",
        )
    )
    aggregated = contributions.groupBy("target").agg(
        F.expr(f"{teleport!r}D + sum(next * share) AS inflow"),
        *(
            F.expr(f"max({name}) FILTER (WHERE node = target) AS {name}")
            for name in state_columns
        ),
    )
    return aggregated.selectExpr(
        "target AS node",
        *state_columns[:3],
        "abs(inflow - next) AS residual",
        f"score + {step_weight!r}D * (inflow - score) AS next",
        "next AS score",
    )


def _error_bound(state: DataFrame, teleport: float, damping: float) -> float:
    # Solving for a uniform residual of ``teleport`` gives the scores themselves, and solving for one proportional to
    # strength gives strength / (1 - damping). Both bound the relative error; use the tighter bound.
    by_teleport = F.max("residual") / teleport
    by_strength = F.max(F.expr("residual / strength")) * F.max(
        F.col("strength") / F.greatest("score", F.lit(teleport))
    )
    return (
        state.agg(F.least(by_teleport, by_strength / (1 - damping))).first()[0] or 0.0
    )
