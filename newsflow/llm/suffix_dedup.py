"""Exact substring deduplication with a sparse suffix array, built by a distributed merge sort.

The array indexes only the suffixes that start at shared anchors, which is enough to find every duplicate (see
``anchors``). Each task sorts its suffixes and shuffles them as front-coded runs, one per prefix bucket. A loser tree
merges a bucket's runs and also yields the longest common prefix (LCP) of adjacent suffixes. The LCPs and the few bytes
preceding each suffix determine exactly which strings are equal: hashes are only used for partitioning.

With too many buckets, runs would shrink to single suffixes. The shuffle therefore uses as many levels as needed to
split each sorted sequence at most ``fan_out`` ways: each level merges its runs and splits them into finer buckets.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsflow.llm import anchors, suffix_runs, words
from newsflow.llm.corpus import (
    map_text_batches,
    deduplicate_by_id,
    build_sparse_batch,
    stage,
    slice_text_batches,
    select_texts,
)
from newsflow.plans.staging import task_count

# Each row is either a run to shuffle to its ``bucket``, or a duplicate span to remove.
_RUN_OR_SPAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("bucket", "size", "doc_id", "start", "end"), pa.int64()),
        "run": pa.binary(),
    }
)


class _SuffixSortConfig(NamedTuple):
    """Suffix length (``depth``), bucketing prefix length (``head``) and target suffixes per task (``run_size``)."""

    depth: int
    head: int
    run_size: int

    @property
    def entry(self) -> np.dtype:
        """The dtype of suffix metadata: location, LCP with the previous suffix (``shared``), and the seed's windows."""
        window_fields = [
            ("least_lead", "i2"),
            ("most_lead", "i2"),
            ("before", "u1", (self.depth - self.head,)),
        ]
        return np.dtype(
            [
                ("doc_id", "i8"),
                ("position", "i4"),
                ("shared", "i2"),
                ("crowded", "?"),
                *window_fields,
            ]
        )


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    run_size: int = 50_000,
    fan_out: int = 512,
    crowd: int = 1000,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs in a lower doc_id or starts earlier in the same text.

    Returns ``(doc_id, n_bytes, spans, kept, text)``: the maximal removed spans of the UTF-8 text (end exclusive), the
    remaining bytes, and those bytes decoded with U+FFFD for any truncated character. Substrings are matched against the
    original input and never cross documents. The other parameters affect performance only, not the result.

    Rows are first deduplicated with ``deduplicate_by_id``. Null text is treated as empty, and text shorter than
    ``min_bytes`` is unchanged. Other columns are ignored, and empty input returns no rows.
    """
    if anchor_bytes <= 0 or anchor_bytes % 8:
        raise ValueError("anchor_bytes must be a positive multiple of 8.")

    def hash_anchors(data: np.ndarray) -> np.ndarray:
        return words.hash_grams(
            words.sliding_uint64(data).copy(), anchor_bytes // 8, step=8
        )

    texts_df = select_texts(deduplicate_by_id(documents))
    seeds_df = anchors.find_seeds(
        texts_df,
        anchors.Alphabet(words.to_byte_buffer, hash_anchors, anchor_bytes),
        min_bytes,
        crowd,
    )
    duplicates_df = _merge_sort(
        texts_df,
        seeds_df,
        _SuffixSortConfig(min_bytes, anchor_bytes, run_size),
        fan_out,
    )
    spans_by_doc = anchors.merge_spans(
        duplicates_df.select("doc_id", "start", "end")
    ).groupBy("doc_id")
    spans_df = stage(
        spans_by_doc.agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
    )
    joined_df = texts_df.join(spans_df, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return map_text_batches(joined_df, _remove_byte_spans, schema).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def _merge_sort(
    texts_df: DataFrame, seeds_df: DataFrame, shape: _SuffixSortConfig, fan_out: int
) -> DataFrame:
    """Run a distributed merge sort on the suffixes at the seed positions, and return the duplicate spans found."""
    num_suffixes = seeds_df.agg(F.sum(F.size("seeds"))).first()[0] or 0
    num_tasks = max(
        2 * num_suffixes // shape.run_size, task_count(texts_df.sparkSession)
    )
    num_levels = math.ceil(math.log(num_tasks, fan_out)) or 1
    level_fan_out = math.ceil(num_tasks ** (1 / num_levels))
    df = anchors.join_seeds(texts_df, seeds_df).mapInArrow(
        partial(_sort_into_runs, shape, level_fan_out),
        from_arrow_schema(_RUN_OR_SPAN_SCHEMA),
    )
    for level in range(1, num_levels + 1):
        # Before the last level, each bucket is spread over several tasks, each reading a subset of source partitions.
        source_group = F.expr(
            f"spark_partition_id() div {level_fan_out ** (level - 1)}"
        )
        target_partition = F.pmod(
            F.col("bucket") + source_group * level_fan_out**level,
            F.lit(level_fan_out**num_levels),
        )
        shuffled_df = (
            df.withColumn("task", target_partition.cast("int"))
            .repartitionById(level_fan_out**num_levels, "task")
            .drop("task")
        )
        merge_fn = partial(
            _merge_bucket,
            shape,
            level_fan_out ** (level + 1) if level < num_levels else None,
        )
        df = shuffled_df.sortWithinPartitions("run").mapInArrow(
            merge_fn, from_arrow_schema(_RUN_OR_SPAN_SCHEMA)
        )
    return df


def _sort_into_runs(
    shape: _SuffixSortConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes into runs, deduplicating map-side so that only one copy of a passage per run is shuffled."""
    for suffixes, entries in _gather_suffixes(shape, batches):
        order = suffix_runs.argsort_rows(suffixes)
        suffixes = suffixes[order]
        entries = entries[order]
        entries["shared"] = suffix_runs.common_prefix_lengths(suffixes)
        spans, keep_mask = _find_repeats(entries, shape.depth)
        yield spans
        suffixes, entries = _split_skewed_anchors(
            suffixes[keep_mask], entries[keep_mask]
        )
        order = suffix_runs.argsort_rows(suffixes)
        yield _split_into_runs(suffixes[order], entries[order], shape, buckets)


def _gather_suffixes(
    shape: _SuffixSortConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield suffixes and their entries in chunks of about ``run_size``. Bytes outside every window are zeroed."""
    depth = shape.depth
    entry_dtype = shape.entry
    run_size = shape.run_size
    lookback = depth - shape.head
    buffer = []
    num_buffered = 0
    for batch in slice_text_batches(batches):
        data, offsets = words.to_byte_buffer(batch["text"])
        context_view = sliding_window_view(
            np.pad(data, (lookback, depth)), lookback + depth
        )
        for seeds in anchors.unpack_seeds(batch["seeds"], run_size):
            relative_pos = np.arange(-lookback, depth, dtype=np.int16)
            entries = np.zeros(len(seeds.row), entry_dtype)
            entries["doc_id"] = batch["doc_id"].to_numpy()[seeds.row]
            for field in ("position", "least_lead", "most_lead", "crowded"):
                entries[field] = getattr(seeds, field)
            contexts = context_view[offsets[seeds.row] + seeds.position]
            contexts *= (relative_pos >= -entries["most_lead"][:, None]) & (
                relative_pos < depth - entries["least_lead"][:, None]
            )
            entries["before"] = contexts[:, :lookback]
            buffer.append((contexts[:, lookback:], entries))
            if (num_buffered := num_buffered + len(entries)) >= run_size:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, num_buffered = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _split_skewed_anchors(
    suffixes: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand skewed anchors into one suffix per window, so that each window is bucketed by its full content."""
    is_skewed = entries["crowded"]
    lookback = entries["before"].shape[1]
    entry_idx, window_idx = words.enumerate_groups(
        (entries["most_lead"] - entries["least_lead"] + 1)[is_skewed]
    )
    expanded = entries[is_skewed][entry_idx]
    lead = expanded["least_lead"] + window_idx
    windows = sliding_window_view(
        np.hstack([entries["before"][is_skewed], suffixes[is_skewed]]),
        suffixes.shape[1],
        axis=1,
    )
    expanded["position"] -= lead
    expanded["least_lead"] = expanded["most_lead"] = expanded["before"] = 0
    return np.vstack(
        [suffixes[~is_skewed], windows[entry_idx, lookback - lead]]
    ), np.append(entries[~is_skewed], expanded)


def _split_into_runs(
    suffixes: np.ndarray, entries: np.ndarray, shape: _SuffixSortConfig, buckets: int
) -> pa.RecordBatch:
    """Hash-partition sorted suffixes into one compressed run per bucket: entries, then front-coded suffixes."""
    depth = shape.depth
    starts = np.arange(len(entries)) * shape.depth
    prefix_hashes = words.hash_spans(
        suffixes.ravel(),
        starts,
        starts + np.where(entries["crowded"], depth, shape.head),
    )
    bucket_ids = (prefix_hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    suffixes, entries, bucket_ids = suffixes[order], entries[order], bucket_ids[order]
    is_run_start = words.differs_from_previous(bucket_ids)
    run_offsets = np.append(np.flatnonzero(is_run_start), len(bucket_ids))
    entries["shared"] = np.where(
        is_run_start, 0, suffix_runs.common_prefix_lengths(suffixes)
    )
    encoded = suffix_runs.front_code(suffixes, entries["shared"])
    byte_offsets = words.counts_to_offsets(depth - entries["shared"])
    compress = zstandard.ZstdCompressor(level=1).compress
    runs = [
        compress(
            entries[lo:hi].tobytes()
            + encoded[byte_offsets[lo] : byte_offsets[hi]].tobytes()
        )
        for lo, hi in pairwise(run_offsets)
    ]
    return build_sparse_batch(
        _RUN_OR_SPAN_SCHEMA,
        bucket=bucket_ids[is_run_start],
        size=np.diff(run_offsets),
        run=runs,
    )


def _merge_bucket(
    shape: _SuffixSortConfig, buckets: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one bucket, a bounded number of suffixes at a time.

    Suffixes that may still be a first occurrence are split into finer ``buckets`` or, at the last level, carried over
    to the next merge.
    """
    buffered_runs, num_buffered = [], 0

    def flush(is_final: bool) -> Iterator[pa.RecordBatch]:
        suffixes, entries = _merge_runs(buffered_runs, shape.entry, shape.depth)
        spans, keep_mask = _find_repeats(entries, shape.depth)
        yield spans
        buffered_runs.clear()
        if buckets:
            yield _split_into_runs(
                suffixes[keep_mask], entries[keep_mask], shape, buckets
            )
        elif not is_final:
            buffered_runs.extend(
                _split_into_runs(
                    suffixes[keep_mask], entries[keep_mask], shape, 1
                ).to_pylist()
            )

    for batch in batches:
        yield pa.record_batch(
            batch.filter(batch["run"].is_null()).columns, schema=_RUN_OR_SPAN_SCHEMA
        )
        for run in batch.select(["size", "run"]).drop_null().to_pylist():
            if num_buffered >= shape.run_size:
                yield from flush(is_final=False)
                num_buffered = 0
            buffered_runs.append(run)
            num_buffered += run["size"]
    if buffered_runs:
        yield from flush(is_final=True)


def _merge_runs(
    runs: list[dict], entry_dtype: np.dtype, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    entry_buffers = []
    decoded_runs = []
    for run in runs:
        payload = decompress(run["run"])
        entries_end = run["size"] * entry_dtype.itemsize
        entry_buffers.append(payload[:entries_end])
        run_lcps = np.frombuffer(entry_buffers[-1], entry_dtype)["shared"].tolist()
        decoded_runs.append(
            suffix_runs.front_decode(payload[entries_end:], run_lcps, depth)
        )
    run_indices, suffixes, merged_lcps = zip(*suffix_runs.merge_runs(decoded_runs))
    entries = np.empty(len(run_indices), entry_dtype)
    entries[np.argsort(run_indices, kind="stable")] = np.frombuffer(
        b"".join(entry_buffers), entry_dtype
    )
    entries["shared"] = merged_lcps
    return np.frombuffer(b"".join(suffixes), np.uint8).reshape(-1, depth), entries


def _find_repeats(entries: np.ndarray, depth: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the duplicate spans among suffix-sorted entries, and a mask of entries that still hold a first occurrence.

    Two windows with the same lead are equal if their suffixes lie in one LCP interval with a common prefix of
    ``depth - lead`` bytes and the preceding ``lead`` bytes match. All windows of an entry overlap, so its duplicate
    windows form a single span.
    """
    reversed_context = entries["before"][:, ::-1]
    context_order = suffix_runs.argsort_rows(reversed_context)
    context_lcps = suffix_runs.common_prefix_lengths(reversed_context[context_order])
    suffix_lcps = entries["shared"].copy()
    context_rank = np.argsort(context_order)
    corpus_order = np.lexsort((entries["position"], entries["doc_id"]))
    min_lead = entries["least_lead"][corpus_order]
    max_lead = entries["most_lead"][corpus_order]
    dup_counts, min_dup_lead, max_dup_lead = np.zeros((3, len(entries)), np.int64)
    for lead in range(reversed_context.shape[1] + 1):
        active_idx = corpus_order[(min_lead <= lead) & (lead <= max_lead)]
        interval_ids = np.cumsum(suffix_lcps < depth - lead)[active_idx]
        window_keys = (
            interval_ids * (len(entries) + 1)
            + np.cumsum(context_lcps < lead)[context_rank[active_idx]]
        )
        order = np.argsort(window_keys)
        first_occurrences = np.minimum.reduceat(
            order, np.flatnonzero(words.differs_from_previous(window_keys[order]))
        )
        dup_idx = np.delete(active_idx, first_occurrences)
        min_dup_lead[dup_idx[dup_counts[dup_idx] == 0]] = lead
        max_dup_lead[dup_idx] = lead
        dup_counts[dup_idx] += 1
    has_duplicates = dup_counts > 0
    doc_id = entries["doc_id"][has_duplicates]
    position = entries["position"][has_duplicates].astype(np.int64)
    start = position - max_dup_lead[has_duplicates]
    end = position - min_dup_lead[has_duplicates] + depth
    spans = build_sparse_batch(
        _RUN_OR_SPAN_SCHEMA,
        bucket=(doc_id ^ position) % 2**31,
        doc_id=doc_id,
        start=start,
        end=end,
    )
    return spans, dup_counts <= entries["most_lead"] - entries["least_lead"]


def _remove_byte_spans(batch: pa.RecordBatch) -> dict:
    data, offsets = words.to_byte_buffer(batch["text"])
    keep_mask = anchors.outside_spans_mask(batch["spans"], offsets)
    remaining_bytes = words.from_bytes(
        data[keep_mask],
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
        pa.binary(),
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": batch["spans"],
        "kept": remaining_bytes,
    }
