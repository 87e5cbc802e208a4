"""Temperature mixing of sources, in built-in functions only.

A source's weight is its share of the tokens raised to an exponent between 0 (equal weights) and 1 (the natural mix).
The exponent is found by bisection, and the weights are then met by reading each source in permuted blocks until its
part of the token budget is spent. Only ids and token counts are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.corpus import WORD_PATTERN, deduplicate_by_id, stage, text_or_empty
from newsflow.plans.joins import lookup_join, broadcast_if_small
from newsflow.plans.ordering import with_running_total

_BISECTIONS_PER_PASS = 7
_BISECTION_PASSES = 3


@dataclass(frozen=True)
class MixConfig:
    """What a mix should be like.

    ``evenness`` is the least entropy of the weights, as a share of the entropy of equal weights. ``max_epochs`` limits
    how often a source is repeated, and wins where the two conflict. ``budget`` is the number of tokens to draw: by
    default as many as the corpus has, and never more than ``max_epochs`` times that. ``tokens`` names a column of token
    counts, in which null counts as 0; without it, words are counted.
    """

    evenness: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    tokens: str | None = None
    block_documents: int = 64
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.evenness <= 1
            or self.max_epochs <= 0
            or self.block_documents < 1
            or (self.budget or 0) < 0
        ):
            raise ValueError(f"Not a possible mix: {self}")


def mix_sources(documents: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """The documents, with all their columns, each as often as ``plan_mix`` draws it."""
    documents = deduplicate_by_id(documents)
    draws = broadcast_if_small(
        stage(_build_mix_plan(documents, recipe).select("doc_id"))
    )
    return documents.join(draws, documents["doc_id"] == draws["doc_id"]).select(
        documents["*"]
    )


def plan_mix(documents: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """One row per draw: ``(doc_id, source, n_tokens, epoch, block, progress, weight, exponent)``.

    Each source is dealt into blocks and read in a new order of blocks in every epoch. All epochs but its last are
    whole. The last ends at the document boundary nearest to the source's budget, which is thus met to within half a
    document. ``progress`` is the share of that budget spent at the middle of the draw: sorting by it interleaves the
    sources at their weights. The result depends on the seed, but not on partitioning.

    Ids are made unique by ``one_per_id``. A null source is a source like any other. A document without tokens, as with
    a null text, is never drawn. Other columns are ignored, and an empty table gives no rows.
    """
    return _build_mix_plan(deduplicate_by_id(documents), recipe)


def _build_mix_plan(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    tokens = (
        F.col(recipe.tokens)
        if recipe.tokens
        else F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    )
    source_key = F.to_json(F.array(F.col("source").cast("string"))).alias("source_key")
    counted = documents.select(
        "doc_id", "source", source_key, tokens.cast("bigint").alias("n_tokens")
    )
    sizes = stage(counted).filter("n_tokens > 0")
    totals = sizes.groupBy("source_key").agg(
        F.sum("n_tokens").alias("source_tokens"),
        F.ceil(F.count("*") / recipe.block_documents).alias("blocks"),
    )
    dealt = stage(
        lookup_join(
            sizes,
            _with_weights(stage(totals), recipe),
            "source_key",
            spread_by="doc_id",
        )
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(recipe.seed)), "blocks"))
        .filter("quota > 0")
    )
    in_block = Window.partitionBy("source_key", "block").orderBy(
        F.xxhash64(F.lit(recipe.seed), "doc_id"), "doc_id"
    )
    return (
        dealt.withColumn(
            "middle", F.sum("n_tokens").over(in_block) - F.col("n_tokens") / 2
        )
        .join(_permute_blocks(dealt, recipe.seed), ["source_key", "block"])
        .withColumn(
            "progress", (F.col("spent_before") + F.col("middle")) / F.col("quota")
        )
        .filter("progress <= 1")
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "progress",
            "weight",
            "exponent",
        )
    )


def _with_weights(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add the ``exponent``, each source's normalised ``weight``, and its ``quota`` of tokens."""
    summary = sources.agg(
        F.count("*"), F.sum("source_tokens"), F.min("source_tokens")
    ).first()
    count, total, smallest = (value or 1 for value in summary)
    budget = min(
        total if recipe.budget is None else recipe.budget, recipe.max_epochs * total
    )
    # Both grow with the exponent's fall: the entropy, and the epochs of the smallest source, which has the most.
    is_even = F.col("entropy") >= recipe.evenness * math.log(count) - 1e-12
    repeats_too_often = (
        budget * F.pow(F.lit(smallest), F.col("exponent") - 1) / F.col("mass")
        > recipe.max_epochs
    )
    exponent, mass = _bisect(
        sources, is_even | repeats_too_often, round_up_if=repeats_too_often
    )
    weight = F.pow("source_tokens", F.lit(exponent)) / mass
    quota = F.round(weight * budget).cast("bigint")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect(
    sources: DataFrame, may_rise: Column, round_up_if: Column
) -> tuple[float, float]:
    """The exponent in [0, 1] at which ``may_rise`` turns false, with the sum of the powers there.

    One aggregation evaluates every midpoint that the next few halvings could visit, so the sources stay in the cluster
    however many there are.
    """
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    power = F.pow("source_tokens", "exponent")
    entropy = F.ln(F.sum(power)) - F.sum(power * F.ln(power)) / F.sum(power)
    for _ in range(_BISECTION_PASSES):
        grid = F.transform(
            F.sequence(F.lit(0), F.lit(steps)),
            lambda step: low + (high - low) * step / steps,
        )
        tried = sources.withColumn("exponent", F.explode(grid)).groupBy("exponent")
        found = tried.agg(F.sum(power).alias("mass"), entropy.alias("entropy"))
        points = sorted(
            found.select(
                "exponent", "mass", may_rise.alias("rise"), round_up_if.alias("up")
            ).collect()
        )
        if not points:
            return 1.0, 1.0
        if points[-1].rise:
            return points[-1].exponent, points[-1].mass
        below, above = 0, steps
        while above - below > 1:
            middle = (below + above) // 2
            below, above = (middle, above) if points[middle].rise else (below, middle)
        low, high = points[below].exponent, points[above].exponent
    chosen = points[above if points[below].up else below]
    return chosen.exponent, chosen.mass


def _permute_blocks(dealt: DataFrame, seed: int) -> DataFrame:
    """``(source_key, block, epoch, spent_before)`` for each reading of a block that begins within the quota."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("source_tokens")).cast("int") - 1
    )
    readings = stage(
        dealt.groupBy("source_key", "block", "quota", "source_tokens")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("turn", F.xxhash64("source_key", "epoch", "block", F.lit(seed)))
    )
    # One running total over all sources, in balanced slices, stands in for a window that a hot source would fill.
    summed = with_running_total(
        readings, ["source_key", "epoch", "turn", "block"], "block_tokens", "spent"
    )
    summed = stage(summed.withColumn("spent", F.col("spent") - F.col("block_tokens")))
    origins = summed.groupBy("source_key").agg(F.min("spent").alias("origin"))
    placed = lookup_join(summed, origins, "source_key", spread_by="turn").filter(
        "spent - origin < quota"
    )
    return placed.selectExpr(
        "source_key", "block", "epoch", "spent - origin AS spent_before"
    )
