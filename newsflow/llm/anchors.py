"""Find candidate positions of duplicate spans by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A text is a sequence of symbols (words or bytes). A window's anchor is its n-gram with the minimum hash. This depends
only on the window's contents, so identical windows have the same anchor at the same offset, and a window whose anchor
is unique in the corpus cannot be a duplicate. Adjacent windows usually share an anchor, so anchors are sparse.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm import words
from newsflow.llm.corpus import map_text_batches, stage, stage_temporarily

_SYMBOLS_PER_CHUNK = 2**16

# Anchors are the largest shuffle, so the position, both lead offsets and the hot-key flag are packed into one integer.
_MAX_GRAMS = 2**12
_POSITION_RADICES = (2**32, _MAX_GRAMS, _MAX_GRAMS, 2)


class Alphabet(NamedTuple):
    """Tokenization and n-gram hashing for one type of symbol.

    ``symbols_of`` returns the concatenated symbols of all texts and their boundary offsets. ``hash_grams`` returns the
    hash of the n-gram of length ``gram`` at each position.
    """

    symbols_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    hash_grams: Callable[[np.ndarray], np.ndarray]
    gram: int


class Seeds(NamedTuple):
    """Occurrences of shared anchors, each at ``position`` in the text of ``row``.

    A seed represents the windows that start ``least_lead`` to ``most_lead`` symbols before it. ``crowded`` flags hot
    keys: anchors too frequent for a single task to process.
    """

    row: np.ndarray
    position: np.ndarray
    least_lead: np.ndarray
    most_lead: np.ndarray
    crowded: np.ndarray


def find_seeds(
    texts: DataFrame, alphabet: Alphabet, window: int, hot_key_threshold: int
) -> DataFrame:
    """Return ``(doc_id, seeds)`` for texts containing a repeated anchor. Decode ``seeds`` with ``unpack_seeds``."""
    if not 0 < window - alphabet.gram < _MAX_GRAMS:
        raise ValueError(
            f"A repeat must be 1 to {_MAX_GRAMS - 1} symbols longer than its anchor."
        )

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        symbols, bounds = alphabet.symbols_of(batch["text"])
        chunk_results = []
        for start in range(0, len(symbols) + 1, _SYMBOLS_PER_CHUNK):
            chunk = symbols[start : start + _SYMBOLS_PER_CHUNK + window - 1]
            hashes = alphabet.hash_grams(chunk)
            positions, *leads = winnow(
                hashes, np.clip(bounds - start, 0, len(chunk)), alphabet.gram, window
            )
            chunk_results.append((hashes[positions], start + positions, *leads))
        anchor_hashes, positions, *leads = map(np.concatenate, zip(*chunk_results))
        rows = np.searchsorted(bounds, positions, "right") - 1
        packed_positions = np.ravel_multi_index(
            (positions - bounds[rows], *leads, 0), _POSITION_RADICES
        )
        return {
            "anchor": anchor_hashes.view(np.int64),
            "doc_id": batch["doc_id"].take(rows),
            "place": packed_positions,
        }

    # Stage both sides of the join so they are plain shuffles, which lets adaptive query execution split skewed keys.
    with (
        stage_temporarily(
            map_text_batches(
                texts, extract_anchors, "anchor bigint, doc_id bigint, place bigint"
            )
        ) as anchors,
        stage_temporarily(
            anchors.groupBy("anchor").count().filter("count > 1")
        ) as repeated,
    ):
        seed = F.col("place") + (F.col("count") > hot_key_threshold).cast("int")
        return stage(
            anchors.join(repeated, "anchor")
            .groupBy("doc_id")
            .agg(F.collect_list(seed).alias("seeds"))
        )


def join_seeds(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Inner-join texts with their seeds, sorting within partitions so that task retries are deterministic."""
    return texts.join(seeds, "doc_id").sortWithinPartitions("doc_id")


def winnow(
    hashes: np.ndarray, bounds: np.ndarray, gram: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's position and its min and max offset within its windows. Ties pick the leftmost n-gram."""
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    width, grams_per_window = 1, window - gram + 1
    while width < grams_per_window:
        step = min(width, grams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    starts = words.window_starts(bounds, window)
    window_anchors = rolling_min.astype(np.uint32)[starts]
    run_starts = np.flatnonzero(words.differs_from_previous(window_anchors))
    positions = window_anchors[run_starts].astype(np.int64)
    return (
        positions,
        positions - starts[np.roll(run_starts, -1) - 1],
        positions - starts[run_starts],
    )


def unpack_seeds(packed_seeds: pa.ListArray, chunk_size: int) -> list[Seeds]:
    """Unpack a ``seeds`` column into chunks of at most ``chunk_size`` seeds."""
    rows = words.enumerate_groups(pc.list_value_length(packed_seeds).to_numpy())[0]
    *position_fields, hot_key_flags = np.unravel_index(
        packed_seeds.flatten().to_numpy(), _POSITION_RADICES
    )
    fields = (rows, *position_fields, hot_key_flags == 1)
    return [
        Seeds(*(field[i : i + chunk_size] for field in fields))
        for i in range(0, len(rows), chunk_size)
    ]


def merge_spans(spans: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Merge overlapping or adjacent ``(start, end)`` spans, grouped by ``doc_id`` and the ``within`` columns."""
    window_spec = Window.partitionBy("doc_id", *within).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.repartition("doc_id").withColumn(
        "after_gap", F.col("start") > prev_max_end
    )
    numbered = flagged.withColumn("run", F.count_if("after_gap").over(window_spec))
    merged = numbered.groupBy("doc_id", *within, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.drop("run")


def outside_spans_mask(spans: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the symbols outside ``spans``, for texts delimited by ``bounds``. Null lists count as empty."""
    text_offsets = np.repeat(
        bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = (
        text_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    return ~words.span_coverage_mask(bounds[-1], starts, ends)
