"""Byte-pair encoding (BPE) token counting and truncation, using a supplied vocabulary to match a hosted model."""

import heapq
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.batches import slice_by_text_size
from newsflow.plans.joins import fits_broadcast, lookup_join
from newsflow.rules import MODEL_INPUT_TOKENS

# Pre-tokenization splits text into pieces before every space. Tokens never cross a piece boundary.
_PIECE_PATTERN = " [^ ]*|[^ ]+"
_PIECE_CACHE_SIZE = 2**16
_MAX_CACHED_PIECE_LENGTH = 32

Splitter = Callable[[str], list[int]]


def truncate_to_tokens(
    articles: DataFrame, vocabulary: DataFrame, limit: int = MODEL_INPUT_TOKENS
) -> DataFrame:
    """Truncate each article to ``limit`` tokens and return ``(id, tokens, truncated, model_input)``.

    A character split by truncation is replaced with a single U+FFFD. The vocabulary is broadcast when it fits, which
    avoids a shuffle. Otherwise it is joined, so each article row carries only the tokens that occur in its text.
    """
    texts, broadcast_ranks = (
        articles.select("id", "content").fillna("", ["content"]),
        None,
    )
    if fits_broadcast(vocabulary):
        ranks = {bytes(row.token_bytes): row.token_rank for row in vocabulary.collect()}
        broadcast_ranks = articles.sparkSession.sparkContext.broadcast(ranks)
    else:
        texts = texts.join(_lookup_ranks_per_text(texts, vocabulary), "id", "left")

    def truncate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shared_splitter = (
            _make_cached_splitter(broadcast_ranks.value) if broadcast_ranks else None
        )
        for batch in batches:
            splitter = shared_splitter or _make_cached_splitter(
                dict(
                    zip(
                        batch["ranks"].keys.to_pylist(),
                        batch["ranks"].items.to_pylist(),
                    )
                )
            )
            for chunk in slice_by_text_size(batch, "content"):
                yield pa.record_batch(
                    {
                        "id": chunk["id"],
                        **_truncate_batch(chunk["content"], splitter, limit),
                    }
                )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        truncate_partition,
        f"id {id_type}, tokens int, truncated boolean, model_input string",
    )


def _lookup_ranks_per_text(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    max_token_length = vocabulary.agg(F.max(F.length("token_bytes"))).first()[0] or 1
    pieces = F.array_distinct(
        F.regexp_extract_all("content", F.lit(_PIECE_PATTERN), 0)
    ).cast("array<binary>")
    max_span_length = F.least(
        F.lit(max_token_length), F.length("piece") - F.col("start") + 1
    )
    spans = (
        texts.select("id", F.explode(pieces).alias("piece"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("piece"))))
        .withColumn("size", F.explode(F.sequence(F.lit(1), max_span_length)))
        .select("id", F.substring("piece", "start", "size").alias("token_bytes"))
    )
    matched_tokens = lookup_join(
        spans, vocabulary, "token_bytes", spread_by="id"
    ).distinct()
    entries = F.collect_list(F.struct("token_bytes", "token_rank"))
    return matched_tokens.groupBy("id").agg(F.map_from_entries(entries).alias("ranks"))


def _make_cached_splitter(ranks: Mapping[bytes, int]) -> Splitter:
    """Build a splitter that caches only short pieces, to bound memory usage. Long pieces rarely repeat."""

    def split(piece: str) -> list[int]:
        return token_lengths(piece.encode(), ranks)

    cached_split = lru_cache(maxsize=_PIECE_CACHE_SIZE)(split)
    return lambda piece: (
        cached_split(piece) if len(piece) <= _MAX_CACHED_PIECE_LENGTH else split(piece)
    )


def _truncate_batch(texts: pa.Array, splitter: Splitter, limit: int) -> dict:
    """Count tokens and truncate texts using array operations. Only distinct pieces are tokenized in Python."""
    words = pc.split_pattern(texts, " ")
    word_offsets = words.offsets.to_numpy()
    encoded_words = words.flatten().dictionary_encode()
    # Every word except the first in a text has a leading space, which is part of its piece.
    has_leading_space = np.ones(len(encoded_words), np.int64)
    has_leading_space[word_offsets[:-1]] = 0
    pieces = pa.array(
        encoded_words.indices.to_numpy() * 2 + has_leading_space
    ).dictionary_encode()
    distinct_words = encoded_words.dictionary.to_pylist()
    lengths = [
        splitter(" " * (code % 2) + distinct_words[code // 2])
        for code in pieces.dictionary.to_pylist()
    ]
    tokens = pa.array(lengths, pa.large_list(pa.int32())).take(pieces.indices)
    offsets = tokens.offsets.to_numpy()[word_offsets]
    token_sizes = tokens.values.to_numpy()
    is_truncated = np.diff(offsets) > limit
    truncated_texts = [
        texts[row]
        .as_py()
        .encode()[: token_sizes[offsets[row] : offsets[row] + limit].sum()]
        .decode(errors="replace")
        for row in np.flatnonzero(is_truncated)
    ]
    model_inputs = pc.replace_with_mask(
        texts, pa.array(is_truncated), pa.array(truncated_texts, texts.type)
    )
    return {
        "tokens": np.diff(offsets).astype(np.int32),
        "truncated": is_truncated,
        "model_input": model_inputs,
    }


def token_lengths(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return each token's byte length after applying BPE merges, lowest rank first and leftmost on ties."""
    end_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    merge_heap: list[tuple[int, int, int]] = []

    def push_merge_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if piece[start:end] in ranks:
                heapq.heappush(merge_heap, (ranks[piece[start:end]], start, end))

    for boundary in range(1, len(piece)):
        push_merge_candidate(boundary)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        boundary = end_by_start.get(start)
        if end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_merge_candidate(start)
            push_merge_candidate(end)
    return [end - start for start, end in end_by_start.items()]
