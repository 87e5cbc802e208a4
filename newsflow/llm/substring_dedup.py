"""Word-level substring deduplication using seed-and-extend matching.

Seeds are grouped by anchors selected through winnowing, and each seed stores its left and right context. All seeds
of an anchor are extended together, which finds each seed's earliest match without an all-pairs comparison. Contiguous
matches are then merged into maximal repeats. Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsflow.llm import anchors, words
from newsflow.llm.corpus import (
    map_text_batches,
    deduplicate_by_id,
    build_sparse_batch,
    stage,
    slice_text_batches,
    select_texts,
)

_SEEDS_PER_CHUNK = 20_000
# Each row is either a seed to be shuffled by ``key`` or a completed match.
_SEED_OR_MATCH_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("key", "doc_id", "start", "end", "source_id", "shift"), pa.int64()
        ),
        "seed": pa.binary(),
    }
)


def remove_repeats(
    documents: DataFrame, min_words: int = 20, anchor_words: int = 8, crowd: int = 1000
) -> DataFrame:
    """Remove each sequence of ``min_words`` words that also occurs in a lower doc_id or earlier in the same text.

    Returns ``(doc_id, n_words, n_removed, text)``. Retained words keep their trailing whitespace. Matching uses the
    original input, so the first occurrence is always retained. ``anchor_words`` and ``crowd`` (the hot-anchor
    threshold) affect performance only.

    Rows are first deduplicated with ``deduplicate_by_id``. Null text is treated as empty, and no words are removed
    from texts shorter than ``min_words``. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(deduplicate_by_id(documents))
    repeats = _find_repeats(texts, min_words, anchor_words, crowd)
    spans = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return map_text_batches(
        texts.join(spans, "doc_id", "left"), _remove_word_spans, schema
    )


def find_repeats(
    documents: DataFrame, min_words: int = 20, anchor_words: int = 8, crowd: int = 1000
) -> DataFrame:
    """Return the spans that ``remove_repeats`` removes, as ``(doc_id, start, end, source_id, source_start)``.

    Offsets are in words, end exclusive. The source is an earlier occurrence, but not necessarily the first. A span
    extends until it stops matching its source or a span from another source supersedes it.
    """
    return _find_repeats(
        select_texts(deduplicate_by_id(documents)), min_words, anchor_words, crowd
    )


def _find_repeats(
    texts: DataFrame, min_words: int, anchor_words: int, crowd: int
) -> DataFrame:
    n_context = min_words - anchor_words
    scalars = [("anchor", "u8"), ("doc_id", "i8"), ("position", "i8"), ("crowded", "?")]
    # ``open[lead]`` is true while the window starting ``lead`` words before the anchor is unmatched.
    layout = np.dtype(
        [
            *scalars,
            ("open", "?", (n_context + 1,)),
            ("left", "u8", (n_context,)),
            ("right", "u8", (n_context,)),
        ]
    )

    alphabet = anchors.Alphabet(
        _hash_words, partial(words.hash_grams, size=anchor_words), anchor_words
    )
    matches = (
        anchors.join_seeds(texts, anchors.find_seeds(texts, alphabet, min_words, crowd))
        .mapInArrow(
            partial(_extend_map_side, layout, anchor_words),
            from_arrow_schema(_SEED_OR_MATCH_SCHEMA),
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_extend_by_anchor, layout, anchor_words),
            from_arrow_schema(_SEED_OR_MATCH_SCHEMA),
        )
    )
    repeats = anchors.merge_spans(
        matches.drop("key", "seed"), within=["source_id", "shift"]
    )
    return stage(
        repeats.selectExpr(
            "doc_id", "start", "end", "source_id", "start + shift AS source_start"
        )
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_spans = words.split_words(texts)
    return word_spans.hashes(), word_spans.bounds


def _extend_map_side(
    layout: np.dtype, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match seeds map-side first, so that only one copy of a repeated passage per slice is shuffled."""
    for batch in slice_text_batches(batches):
        hashes, bounds = _hash_words(batch["text"])
        ngram_hashes = words.hash_grams(hashes, anchor_words)
        for chunk in anchors.unpack_seeds(batch["seeds"], _SEEDS_PER_CHUNK):
            doc_start = bounds[chunk.row, None]
            doc_end = bounds[chunk.row + 1, None]
            anchor_idx = doc_start + chunk.position[:, None]
            leads = np.arange(layout["open"].shape[0])
            seeds = np.zeros(len(anchor_idx), layout)
            seeds["anchor"], seeds["crowded"] = (
                ngram_hashes[anchor_idx[:, 0]],
                chunk.crowded,
            )
            seeds["doc_id"], seeds["position"] = (
                batch["doc_id"].to_numpy()[chunk.row],
                chunk.position,
            )
            seeds["open"] = (leads >= chunk.least_lead[:, None]) & (
                leads <= chunk.most_lead[:, None]
            )
            for side, idx in (
                ("left", anchor_idx - leads[1:]),
                ("right", anchor_idx + anchor_words + leads[:-1]),
            ):
                seeds[side] = np.where(
                    (idx >= doc_start) & (idx < doc_end),
                    hashes.take(idx, mode="clip"),
                    0,
                )
            matches, unmatched = _extend_seeds(seeds, anchor_words)
            yield matches
            yield _assign_shuffle_keys(unmatched)


def _assign_shuffle_keys(seeds: np.ndarray) -> pa.RecordBatch:
    """Key seeds by anchor. Hot anchors are split by unmatched window hash to reduce skew without losing matches."""
    regular_seeds = seeds[~seeds["crowded"]]
    hot_seeds = seeds[seeds["crowded"]]
    seed_idx, lead = np.nonzero(hot_seeds["open"])
    exploded = hot_seeds[seed_idx]
    exploded["open"] = lead[:, None] == np.arange(exploded["open"].shape[1])
    keys = np.append(
        regular_seeds["anchor"], _label_extensions(hot_seeds)[seed_idx, lead]
    )
    payload = np.append(regular_seeds, exploded)
    # Zero out context words that no unmatched window covers, so the shuffle data compresses better.
    payload["left"] *= np.logical_or.accumulate(payload["open"][:, :0:-1], axis=1)[
        :, ::-1
    ]
    payload["right"] *= np.logical_or.accumulate(payload["open"][:, :-1], axis=1)[
        :, ::-1
    ]
    return build_sparse_batch(
        _SEED_OR_MATCH_SCHEMA,
        key=keys.view(np.int64),
        seed=words.rows_as_binary(payload),
    )


def _extend_by_anchor(
    layout: np.dtype, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend a stream of seeds sorted by key, buffering only the last key's unmatched seeds between batches."""
    pending, pending_key = np.zeros(0, layout), 0
    for batch in batches:
        yield pa.record_batch(
            batch.filter(batch["seed"].is_null()).columns, schema=_SEED_OR_MATCH_SCHEMA
        )
        batch = batch.filter(batch["seed"].is_valid())
        if batch.num_rows:
            keys = np.append(
                np.full(len(pending), pending_key), batch["key"].to_numpy()
            )
            seeds = np.append(
                pending, words.to_byte_buffer(batch["seed"])[0].view(layout)
            )
            pending_key = keys[-1]
            yield _extend_seeds(seeds[keys != pending_key], anchor_words)[0]
            matches, pending = _extend_seeds(seeds[keys == pending_key], anchor_words)
            yield matches


def _label_extensions(seeds: np.ndarray) -> np.ndarray:
    """Hash each seed's window per ``lead``: the anchor, ``lead`` words to its left and the remainder to its right."""
    left = [seeds["anchor"]]
    right = [~seeds["anchor"]]
    for step in range(seeds["left"].shape[1]):
        left.append(words.mix64(left[-1]) + seeds["left"][:, step])
        right.append(words.mix64(right[-1]) + seeds["right"][:, step])
    return words.mix64(np.column_stack(left)) + np.column_stack(right[::-1])


def _extend_seeds(
    seeds: np.ndarray, anchor_words: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Match each seed window to its earliest occurrence. Return the matches and the seeds with unmatched windows."""
    seeds = seeds[np.lexsort((seeds["position"], seeds["doc_id"]))]
    seed_idx, lead = np.nonzero(seeds["open"])
    _, first_idx, inverse = np.unique(
        _label_extensions(seeds)[seed_idx, lead], return_index=True, return_inverse=True
    )
    earliest_idx = seed_idx[first_idx][inverse]
    is_duplicate = earliest_idx != seed_idx
    seeds["open"][seed_idx[is_duplicate], lead[is_duplicate]] = False
    pairs = np.sort(seed_idx[is_duplicate] * len(seeds) + earliest_idx[is_duplicate])
    duplicate, source = (
        seeds[idx]
        for idx in np.divmod(pairs[words.differs_from_previous(pairs)], len(seeds))
    )

    def count_matching_words(side: str) -> np.ndarray:
        return np.logical_and.accumulate(
            (duplicate[side] == source[side]) & (duplicate[side] != 0), axis=1
        ).sum(axis=1)

    matches = build_sparse_batch(
        _SEED_OR_MATCH_SCHEMA,
        key=duplicate["anchor"].view(np.int64)
        ^ duplicate["doc_id"]
        ^ duplicate["position"] << 32,
        doc_id=duplicate["doc_id"],
        start=duplicate["position"] - count_matching_words("left"),
        end=duplicate["position"] + anchor_words + count_matching_words("right"),
        source_id=source["doc_id"],
        shift=source["position"] - duplicate["position"],
    )
    return matches, seeds[seeds["open"].any(axis=1)]


def _remove_word_spans(batch: pa.RecordBatch) -> dict:
    word_spans = words.split_words(batch["text"])
    offsets = words.to_byte_buffer(batch["text"])[1]
    keep_mask = anchors.outside_spans_mask(batch["spans"], word_spans.bounds)
    row_idx = word_spans.owners()
    ends = np.minimum(
        np.append(word_spans.starts, offsets[-1])[1:], offsets[row_idx + 1]
    )
    data = word_spans.data[
        words.span_coverage_mask(
            offsets[-1], word_spans.starts[keep_mask], ends[keep_mask]
        )
    ]
    return {
        "doc_id": batch["doc_id"],
        "n_words": word_spans.counts(),
        "n_removed": np.bincount(row_idx[~keep_mask], minlength=batch.num_rows),
        "text": words.from_bytes(
            data,
            words.counts_to_offsets((ends - word_spans.starts) * keep_mask)[
                word_spans.bounds
            ],
            pa.string(),
        ),
    }
